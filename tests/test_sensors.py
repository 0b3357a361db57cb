from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from unittest.mock import patch

import pytest

from tallyhouse.plans import sensors
from tallyhouse.plans.sensors import monitor, sql
from tallyhouse.plans.sensors.history import QUANTILES
from tallyhouse.sources.stored import read_table
from tests.support import (
    append_input_rows,
    parametrize_jobs,
    run_sql,
    collect_sorted_tuples,
)

START_TIME = datetime(2024, 6, 3, 23, 59, 50, tzinfo=UTC)


def make_distance_reading(seq, distance_cm, offset_seconds, device_id=1, delay=0):
    return {
        "device_id": device_id,
        "seq": seq,
        "ts": START_TIME + timedelta(seconds=offset_seconds),
        "received_at": START_TIME + timedelta(seconds=offset_seconds + delay),
        "metric": "distance",
        "echo_start": 0.0,
        "echo_stop": None if distance_cm is None else distance_cm / 17150,
    }


@parametrize_jobs(
    {
        sensors.distance_log_backfill: sql.DISTANCE_LOG,
        sensors.jump_alerts: sql.JUMPS,
        sensors.battery_startup_check: sql.BATTERY_STARTUPS,
        sensors.proximity_alert_outbox: sql.PROXIMITY_MESSAGES,
        sensors.threshold_alerts_stream: sql.THRESHOLD_ALERTS,
        sensors.hourly_alert_counts_stream: sql.HOURLY_ALERT_COUNTS,
        sensors.device_latest_reading_stream: sql.LATEST_READINGS,
        sensors.proximity_episodes_stream: sql.PROXIMITY_EPISODES,
        sensors.range_monitor_stream: sql.MONITOR_LOG,
        sensors.range_monitor_expiring_stream: sql.EXPIRING_MONITOR_LOG,
    }
)
def test_job_matches_reference_sql(compare_on_every_input, job, query):
    compare_on_every_input(job, query)


def test_approximate_quantiles_are_observed_distances_within_rank_tolerance(
    spark, data_dir
):
    distances_by_device = defaultdict(list)
    for row in run_sql(
        f"{sql.DISTANCE_LOG} ORDER BY distance_cm", data_dir
    ).to_pylist():
        distances_by_device[row["device_id"]].append(row["distance_cm"])
    quantile_rows = sensors.distance_quantiles_approx(spark, data_dir).collect()
    assert {row.device_id: row.readings for row in quantile_rows} == {
        device_id: len(distances)
        for device_id, distances in distances_by_device.items()
    }
    for row in quantile_rows:
        for name, probability in QUANTILES.items():
            distances = distances_by_device[row.device_id]
            min_rank = bisect_left(distances, row[name]) + 1
            max_rank = bisect_right(distances, row[name])
            tolerance = 0.01 * len(distances) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= probability * len(distances)
                <= max_rank + tolerance
            )


def test_monitor_flags_readings_and_writes_side_tables(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    append_input_rows(
        data_dir,
        "sensor_readings",
        [
            make_distance_reading(1, 10, 0),
            make_distance_reading(2, None, 3),
            make_distance_reading(4, 20, 9),
        ],
    )
    sensors.range_monitor_stream(spark, data_dir, output_dir)
    second_batch = [
        make_distance_reading(2, None, 3),
        make_distance_reading(4, 20, 9),
        make_distance_reading(3, 90, 6, delay=5),
        make_distance_reading(5, 23, 12),
    ]
    log_df = sensors.range_monitor_stream(
        spark, append_input_rows(data_dir, "sensor_readings", second_batch), output_dir
    )

    assert collect_sorted_tuples(
        log_df, "reading_no", "seq", "late", "too_close", "jump"
    ) == [
        (1, 1, False, True, False),
        (2, 4, False, False, True),
        (3, 3, True, False, False),
        (4, 5, False, False, True),
    ]
    for table, expected_seqs in {
        "outbox": [1],
        "camera_triggers": [4, 5],
        "unusable": [2],
        "devices": [5],
    }.items():
        assert collect_sorted_tuples(
            read_table(spark, f"{output_dir}/{table}"), "seq"
        ) == [(seq,) for seq in expected_seqs]


def test_monitor_emits_alerts_without_rereading_log(spark, tmp_path):
    rows = [
        make_distance_reading(1, 10, 0),
        make_distance_reading(2, None, 3),
        make_distance_reading(4, 20, 9),
        make_distance_reading(3, -5, 6, delay=5),
    ]
    with patch.object(
        monitor, "proximity_messages", wraps=monitor.proximity_messages
    ) as messages_spy:
        sensors.range_monitor_stream(
            spark,
            append_input_rows(tmp_path / "in", "sensor_readings", rows * 2),
            f"{tmp_path}/out",
        )
    assert not [
        path
        for path in messages_spy.call_args.args[0].inputFiles()
        if "/out/log/" in path
    ]
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/out/outbox"), "seq"
    ) == [(1,), (3,)]


def test_expiring_monitor_evicts_idle_devices_and_drops_stale_readings(spark, tmp_path):
    def process_batch(*rows):
        data_dir = append_input_rows(tmp_path / "in", "sensor_readings", rows)
        log_df = sensors.range_monitor_expiring_stream(
            spark, data_dir, f"{tmp_path}/out", idle_seconds=100, max_delay_seconds=10
        )
        state_df = read_table(spark, f"{tmp_path}/out/devices")
        return collect_sorted_tuples(
            log_df, "device_id", "seq", "reading_no", "jump"
        ), collect_sorted_tuples(state_df, "device_id")

    log_rows, active_devices = process_batch(
        make_distance_reading(1, 20, 0),
        make_distance_reading(2, 30, 3, delay=11),
        make_distance_reading(1, 20, 200, device_id=2),
    )
    assert (log_rows, active_devices) == ([(1, 1, 1, False), (2, 1, 1, False)], [(2,)])

    log_rows, active_devices = process_batch(
        make_distance_reading(3, 40, 5),
        make_distance_reading(4, 50, 201),
        make_distance_reading(2, 50, 202, device_id=2),
    )
    assert log_rows == [
        (1, 1, 1, False),
        (1, 4, 1, False),
        (2, 1, 1, False),
        (2, 2, 2, True),
    ]
    assert active_devices == [(1,), (2,)]
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/out/refused"), "seq", "reason"
    ) == [(2, "stale"), (3, "overtaken")]


def test_jump_alerts_detect_increase_over_previous_valid_reading_by_seq(
    spark, tmp_path
):
    rows = [
        make_distance_reading(1, 50, 9),
        make_distance_reading(2, None, 0),
        make_distance_reading(5, 52.1, 3),
        make_distance_reading(6, 54, 4),
        make_distance_reading(7, 10, 5),
    ]
    data_dir = append_input_rows(
        tmp_path,
        "sensor_readings",
        [*rows * 2, make_distance_reading(8, 99, 6, device_id=2)],
    )
    (jump,) = collect_sorted_tuples(
        sensors.jump_alerts(spark, data_dir), "seq", "distance_cm", "previous_cm"
    )
    assert jump == pytest.approx((5, 52.1, 50))


def test_startup_status_uses_first_ready_battery_reading(spark, tmp_path):
    def make_battery_reading(seq, value, offset_seconds):
        return make_distance_reading(seq, None, offset_seconds) | {
            "metric": "battery",
            "value": value,
        }

    first_run = [
        make_distance_reading(1, 50, 0),
        make_battery_reading(2, 0, 1),
        make_battery_reading(3, 139, 601),
        make_battery_reading(4, 160, 602),
    ]
    later_runs = [
        make_battery_reading(5, 140, 1203),
        make_battery_reading(6, 0, 2000),
        make_distance_reading(7, 50, 3000),
    ]
    startups_df = sensors.battery_startup_check(
        spark, append_input_rows(tmp_path, "sensor_readings", first_run + later_runs)
    )
    assert collect_sorted_tuples(startups_df, "start_seq", "battery", "status") == [
        (1, 139, "dead"),
        (5, 140, "ok"),
        (6, None, "unready"),
    ]


def test_late_reading_merges_two_episodes_across_midnight(spark, tmp_path):
    def process_batch(*rows):
        data_dir = append_input_rows(tmp_path / "in", "sensor_readings", rows)
        return collect_sorted_tuples(
            sensors.proximity_episodes_stream(spark, data_dir, f"{tmp_path}/out"),
            "readings",
        )

    assert process_batch(
        make_distance_reading(1, 5, 5), make_distance_reading(3, 5, 25)
    ) == [(1,), (1,)]
    assert process_batch(
        make_distance_reading(2, 5, 15, delay=900), make_distance_reading(3, 5, 25)
    ) == [(3,)]


def test_alert_rules_can_be_overridden(spark, tmp_path):
    data_dir = append_input_rows(
        tmp_path,
        "sensor_readings",
        [make_distance_reading(1, 40, 0), make_distance_reading(2, 60, 3)],
    )
    rules_df = spark.sql("SELECT 'distance' AS metric, 50D AS min_value")
    assert collect_sorted_tuples(
        sensors.threshold_alerts_stream(spark, data_dir, rules=rules_df),
        "seq",
        "min_value",
    ) == [(1, 50)]
    with pytest.raises(ValueError, match="each metric once"):
        sensors.threshold_alerts_stream(spark, data_dir, rules=rules_df.union(rules_df))
