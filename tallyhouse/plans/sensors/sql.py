"""Independent DuckDB SQL reference queries that define the expected results of the sensor jobs."""

_READINGS = "(SELECT DISTINCT * FROM sensor_readings)"

_DISTANCE_READINGS = f"""(
    SELECT device_id, seq, ts, received_at, (echo_stop - echo_start) * 34300 / 2 AS distance_cm
    FROM {_READINGS} WHERE metric = 'distance' AND isfinite(echo_start) AND isfinite(echo_stop)
)"""

_MEASUREMENTS = f"""(
    SELECT device_id, seq, ts, metric,
        CASE metric WHEN 'distance' THEN (echo_stop - echo_start) * 34300 / 2 ELSE value END AS measure,
        (CASE metric WHEN 'distance' THEN 12 WHEN 'sonar' THEN 96 WHEN 'battery' THEN 140 END)::DOUBLE AS min_value
    FROM {_READINGS}
    WHERE metric IS NOT NULL AND isfinite(measure) AND NOT (metric = 'battery' AND measure = 0)
)"""

DISTANCE_LOG = f"""
SELECT device_id, seq, ts, distance_cm, row_number() OVER (PARTITION BY device_id ORDER BY seq) AS reading_no
FROM {_DISTANCE_READINGS}"""

JUMPS = f"""
SELECT device_id, seq, ts, distance_cm, lag(distance_cm) OVER (PARTITION BY device_id ORDER BY seq) AS previous_cm
FROM {_DISTANCE_READINGS} QUALIFY distance_cm > previous_cm + 2"""

BATTERY_STARTUPS = f"""
WITH gaps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY device_id ORDER BY seq) AS gap
    FROM {_READINGS}
), runs AS (
    SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY device_id ORDER BY seq) AS run FROM gaps
)
SELECT device_id, min(seq) AS start_seq, arg_min(ts, seq) AS started_at,
    arg_min(value, seq) FILTER (metric = 'battery' AND isfinite(value) AND value != 0) AS battery,
    CASE WHEN battery IS NULL THEN 'unready' WHEN battery < 140 THEN 'dead' ELSE 'ok' END AS status
FROM runs GROUP BY device_id, run HAVING bool_or(metric = 'battery')"""

PROXIMITY_MESSAGES = f"""
SELECT device_id, seq, ts, distance_cm, 'You seem to be too close to something.' AS message
FROM {_DISTANCE_READINGS} WHERE distance_cm < 12"""

THRESHOLD_ALERTS = f"SELECT * FROM {_MEASUREMENTS} WHERE measure < min_value"

HOURLY_ALERT_COUNTS = f"""
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, metric, count(*) AS readings,
    count(*) FILTER (measure < min_value) AS alerts, min(measure) AS lowest_measure
FROM {_MEASUREMENTS} WHERE min_value IS NOT NULL GROUP BY ALL"""

LATEST_READINGS = f"""
SELECT device_id, metric, seq, ts, measure FROM {_MEASUREMENTS}
QUALIFY seq = max(seq) OVER (PARTITION BY device_id, metric)"""

PROXIMITY_EPISODES = f"""
WITH gaps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY device_id ORDER BY ts, seq) AS gap
    FROM {_DISTANCE_READINGS} WHERE distance_cm < 12
), episodes AS (
    SELECT *, count(*) FILTER (gap > 10000000) OVER (PARTITION BY device_id ORDER BY ts, seq) AS episode
    FROM gaps
)
SELECT device_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS readings,
    min(distance_cm) AS closest_cm
FROM episodes GROUP BY device_id, episode"""


def _monitor_log_sql(readings_sql: str, partition_keys: str) -> str:
    return f"""
SELECT * EXCLUDE (received_at), distance_cm < 12 AS too_close,
    NOT late AND coalesce(
        distance_cm > lag(distance_cm) OVER (PARTITION BY {partition_keys}, late ORDER BY reading_no) + 2, false
    ) AS jump
FROM (
    SELECT *, row_number() OVER arrival AS reading_no, max(seq) OVER arrival > seq AS late
    FROM {readings_sql} WINDOW arrival AS (PARTITION BY {partition_keys} ORDER BY received_at, seq)
)"""


MONITOR_LOG = _monitor_log_sql(_DISTANCE_READINGS, "device_id")

_ON_TIME_DISTANCES_BY_SESSION = f"""(
    SELECT * EXCLUDE (gap), max(received_at) FILTER (gap IS NULL OR gap > 3600000000) OVER (
        PARTITION BY device_id ORDER BY received_at, seq
    ) AS awake_since
    FROM (
        SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
            PARTITION BY device_id ORDER BY received_at, seq
        ) AS gap
        FROM {_DISTANCE_READINGS} WHERE epoch_us(received_at) - epoch_us(ts) <= 600000000
    )
)"""

EXPIRING_MONITOR_LOG = f"""
SELECT * EXCLUDE (awake_since), awake_since
FROM ({_monitor_log_sql(_ON_TIME_DISTANCES_BY_SESSION, "device_id, awake_since")})"""
