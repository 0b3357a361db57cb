"""Independent DuckDB SQL reference queries for the tracker jobs."""

_CHANNELS = ("north", "sw", "ne", "se", "nw", "south", "head")

_BINNED_READINGS = """(
    SELECT DISTINCT *,
        CASE WHEN az IS NOT NULL THEN floor((alt::DOUBLE + 2.5) / 5)::INT END AS alt_bin,
        CASE WHEN alt IS NOT NULL THEN floor((az::DOUBLE + 5) / 10)::INT END AS az_bin
    FROM light_readings
)"""
_SWEEP_SAMPLES = (
    f"(SELECT * FROM {_BINNED_READINGS} WHERE phase = 'sweep' AND alt_bin IS NOT NULL)"
)
_TRACKING_READINGS = f"(SELECT * FROM {_BINNED_READINGS} WHERE phase = 'track')"

CALIBRATION = f"""
SELECT device_id, alt_bin, az_bin, seq, {", ".join(_CHANNELS)}, count(*) OVER cell AS samples
FROM {_SWEEP_SAMPLES} WINDOW cell AS (PARTITION BY device_id, alt_bin, az_bin)
QUALIFY seq = max(seq) OVER cell"""

BASELINES = f"SELECT * EXCLUDE (samples) FROM ({CALIBRATION})"


def _baseline_deltas_sql(join_condition: str) -> str:
    delta_columns = ", ".join(
        f"t.{name} - s.{name} AS {name}_delta" for name in _CHANNELS
    )
    return f"""(
    SELECT t.device_id, t.seq, t.ts, t.alt, t.az, t.alt_bin, t.az_bin, {delta_columns}
    FROM {_TRACKING_READINGS} t LEFT JOIN {_SWEEP_SAMPLES} s
        ON s.device_id = t.device_id AND s.alt_bin = t.alt_bin AND s.az_bin = t.az_bin AND {join_condition}
    QUALIFY row_number() OVER (PARTITION BY t.device_id, t.seq ORDER BY s.seq DESC) = 1
)"""


def _fired_flags_sql(join_condition: str) -> str:
    return f"""(
    SELECT *, north_delta + south_delta + nw_delta + se_delta + ne_delta + sw_delta IS NOT NULL AS usable,
        greatest(north_delta, south_delta, nw_delta, se_delta, ne_delta, sw_delta) AS top,
        usable AND north_delta - south_delta > 100 AND top - north_delta < 10 AS n,
        usable AND south_delta - north_delta > 100 AND top - south_delta < 10 AS s,
        usable AND nw_delta - se_delta > 100 AND top - nw_delta < 5 AS nw,
        usable AND se_delta - nw_delta > 100 AND top - se_delta < 5 AS se,
        usable AND ne_delta - sw_delta > 100 AND top - ne_delta < 5 AS ne,
        usable AND sw_delta - ne_delta > 100 AND top - sw_delta < 5 AS sw
    FROM {_baseline_deltas_sql(join_condition)}
)"""


BASELINE_DELTAS = f"SELECT * EXCLUDE (ts, alt, az) FROM {_baseline_deltas_sql('true')}"

DOMINANT_DIRECTIONS = f"""
SELECT device_id, seq,
    CASE WHEN usable THEN concat_ws(',', if(n, 'N', NULL), if(s, 'S', NULL), if(nw, 'NW', NULL),
        if(se, 'SE', NULL), if(ne, 'NE', NULL), if(sw, 'SW', NULL)) END AS directions,
    CASE WHEN usable THEN 2 * (s::INT + se::INT + sw::INT - n::INT - nw::INT - ne::INT) END AS alt_offset,
    CASE WHEN usable THEN 2 * (se::INT + ne::INT - nw::INT - sw::INT) END AS az_offset
FROM {_fired_flags_sql("true")}"""

HOURLY_DIRECTION_COUNTS = f"""
SELECT device_id, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(*) AS readings,
    count(*) FILTER (NOT usable) AS unusable,
    count(*) FILTER (n) AS fired_n, count(*) FILTER (s) AS fired_s,
    count(*) FILTER (nw) AS fired_nw, count(*) FILTER (se) AS fired_se,
    count(*) FILTER (ne) AS fired_ne, count(*) FILTER (sw) AS fired_sw
FROM {_fired_flags_sql("true")} GROUP BY ALL"""

SERVO_COMMANDS = f"""
SELECT device_id, seq,
    CASE WHEN usable THEN alt2 + if(ne AND alt2 > 0, -2, if(sw AND alt2 < 90, 2, 0)) END AS next_alt,
    CASE WHEN usable THEN az2 + if(sw AND az2 > 0, -2, if(ne AND az2 < 120, 2, 0)) END AS next_az
FROM (
    SELECT *, alt + if(n AND alt > 0, -2, if(s AND alt < 90, 2, 0)) AS alt1,
        alt1 + if(nw AND alt1 > 0, -2, if(se AND alt1 < 90, 2, 0)) AS alt2,
        az + if(nw AND az > 0, -2, if(se AND az < 120, 2, 0)) AS az2
    FROM {_fired_flags_sql("s.seq < t.seq")}
)"""

CALIBRATION_COVERAGE = f"""
SELECT device_id,
    count(DISTINCT (alt_bin, az_bin)) FILTER (
        phase = 'sweep' AND alt_bin BETWEEN 0 AND 18 AND az_bin BETWEEN 0 AND 12
    ) AS calibrated_cells,
    247 - calibrated_cells AS missing_cells,
    count(*) FILTER (phase = 'track') AS track_readings,
    count(*) FILTER (phase = 'track' AND samples IS NULL) AS uncalibrated_readings
FROM {_BINNED_READINGS} LEFT JOIN ({CALIBRATION}) USING (device_id, alt_bin, az_bin) GROUP BY device_id"""
