"""Calibration, brightest-direction detection and servo commands for light trackers."""

from tallyhouse.plans.trackers.calibration import (
    calibration_coverage,
    light_baseline_deltas,
    light_calibration,
    light_calibration_stream,
)
from tallyhouse.plans.trackers.directions import (
    light_direction,
    light_direction_stream,
    tracker_servo_commands,
)

__all__ = [
    "calibration_coverage",
    "light_baseline_deltas",
    "light_calibration",
    "light_calibration_stream",
    "light_direction",
    "light_direction_stream",
    "tracker_servo_commands",
]
