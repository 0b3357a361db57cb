"""Distance logs, alerts and start-up checks for range finder and robot telemetry."""

from tallyhouse.plans.sensors.history import (
    battery_startup_check,
    distance_log_backfill,
    distance_quantiles_approx,
    jump_alerts,
)
from tallyhouse.plans.sensors.monitor import (
    range_monitor_expiring_stream,
    range_monitor_stream,
)
from tallyhouse.plans.sensors.streams import (
    device_latest_reading_stream,
    hourly_alert_counts_stream,
    proximity_alert_outbox,
    proximity_episodes_stream,
    threshold_alerts_stream,
)

__all__ = [
    "battery_startup_check",
    "device_latest_reading_stream",
    "distance_log_backfill",
    "distance_quantiles_approx",
    "hourly_alert_counts_stream",
    "jump_alerts",
    "proximity_alert_outbox",
    "proximity_episodes_stream",
    "range_monitor_expiring_stream",
    "range_monitor_stream",
    "threshold_alerts_stream",
]
