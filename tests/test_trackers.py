from datetime import UTC, datetime

from tallyhouse.plans import trackers
from tallyhouse.plans.trackers import sql
from tallyhouse.plans.trackers.calibration import CHANNELS
from tests.support import append_input_rows, parametrize_jobs, collect_sorted_tuples


def make_reading(seq, phase, alt=0, az=0, **channels):
    row = {
        "device_id": 1,
        "seq": seq,
        "ts": datetime(2024, 6, 3, tzinfo=UTC),
        "phase": phase,
        "alt": alt,
        "az": az,
    }
    return row | dict.fromkeys(CHANNELS, 0) | channels


@parametrize_jobs(
    {
        trackers.light_calibration: sql.CALIBRATION,
        trackers.light_calibration_stream: sql.BASELINES,
        trackers.light_baseline_deltas: sql.BASELINE_DELTAS,
        trackers.calibration_coverage: sql.CALIBRATION_COVERAGE,
        trackers.light_direction: sql.DOMINANT_DIRECTIONS,
        trackers.light_direction_stream: sql.HOURLY_DIRECTION_COUNTS,
        trackers.tracker_servo_commands: sql.SERVO_COMMANDS,
    }
)
def test_job_matches_sql(compare_on_every_input, job, query):
    compare_on_every_input(job, query)


def test_only_directions_near_peak_brightness_are_dominant(spark, tmp_path):
    rows = [
        make_reading(1, "sweep"),
        make_reading(2, "track", north=300, nw=297, ne=295, head=900),
        make_reading(3, "track", north=100),
        make_reading(4, "track", north=300, sw=None),
        make_reading(5, "track", alt=3, north=300),
    ]
    directions_df = trackers.light_direction(
        spark, append_input_rows(tmp_path, "light_readings", rows)
    )
    assert collect_sorted_tuples(directions_df.drop("device_id")) == [
        (2, "N,NW", -4, -2),
        (3, "", 0, 0),
        (4, None, None, None),
        (5, None, None, None),
    ]


def test_servo_commands_are_clamped_and_use_only_earlier_sweeps(spark, tmp_path):
    bright_fields = {"alt": 1, "az": 0, "north": 300, "nw": 300}
    rows = [
        make_reading(1, "track", **bright_fields),
        make_reading(2, "sweep"),
        make_reading(3, "track", **bright_fields),
        make_reading(4, "sweep", north=300, nw=300),
        make_reading(5, "track", **bright_fields),
    ]
    commands_df = trackers.tracker_servo_commands(
        spark, append_input_rows(tmp_path, "light_readings", rows)
    )
    assert collect_sorted_tuples(commands_df.drop("device_id")) == [
        (1, None, None),
        (3, -1, 0),
        (5, 1, 0),
    ]


def test_coverage_counts_grid_cells_and_readings_without_a_baseline(spark, tmp_path):
    sweep_rows = [
        make_reading(1, "sweep"),
        make_reading(2, "sweep", alt=2, az=4),
        make_reading(3, "sweep", alt=95),
    ]
    track_rows = [
        make_reading(4, "track"),
        make_reading(5, "track", alt=93),
        make_reading(6, "track", az=5),
        make_reading(7, "track", az=None),
    ]
    coverage_df = trackers.calibration_coverage(
        spark,
        append_input_rows(tmp_path, "light_readings", sweep_rows + track_rows * 2),
    )
    assert collect_sorted_tuples(coverage_df) == [(1, 1, 246, 4, 2)]
