"""Test that streaming jobs match their batch results across incremental input and repeated restarts."""

import threading
import time

import pytest

from tallyhouse.plans import networks, outbreak, sensors, trackers
from tallyhouse.plans.networks import sql as networks_sql
from tallyhouse.plans.outbreak import sql as outbreak_sql
from tallyhouse.plans.sensors import sql as sensors_sql
from tallyhouse.plans.trackers import sql as trackers_sql
from tallyhouse.sources.stored import LoadId, VersionedTable, read_table
from tallyhouse.streaming.copies import deduplicate_across_batches
from tallyhouse.streaming.runner import TriggerConfig
from tests.support import (
    assert_matches_sql,
    append_input_rows,
    read_input_rows,
    run_sql,
    run_with_crashes,
    collect_sorted_tuples,
)


def any_order(row):
    return 0


def arrival_order(row):
    return row["received_at"], row["seq"]


def sweeps_first(row):
    return row["phase"] != "sweep"


@pytest.mark.parametrize(
    ("job", "query", "table", "order"),
    [
        (
            outbreak.continent_daily_totals_stream,
            outbreak_sql.CONTINENT_DAILY_TOTALS,
            "daily_cases",
            any_order,
        ),
        (
            networks.cooccurrence_stream,
            networks_sql.DATED_EDGES,
            "survey_answers",
            any_order,
        ),
        (
            sensors.proximity_alert_outbox,
            sensors_sql.PROXIMITY_MESSAGES,
            "sensor_readings",
            any_order,
        ),
        (
            sensors.threshold_alerts_stream,
            sensors_sql.THRESHOLD_ALERTS,
            "sensor_readings",
            any_order,
        ),
        (
            sensors.hourly_alert_counts_stream,
            sensors_sql.HOURLY_ALERT_COUNTS,
            "sensor_readings",
            any_order,
        ),
        (
            sensors.device_latest_reading_stream,
            sensors_sql.LATEST_READINGS,
            "sensor_readings",
            any_order,
        ),
        (
            sensors.proximity_episodes_stream,
            sensors_sql.PROXIMITY_EPISODES,
            "sensor_readings",
            any_order,
        ),
        (
            sensors.range_monitor_stream,
            sensors_sql.MONITOR_LOG,
            "sensor_readings",
            arrival_order,
        ),
        (
            sensors.range_monitor_expiring_stream,
            sensors_sql.EXPIRING_MONITOR_LOG,
            "sensor_readings",
            arrival_order,
        ),
        (
            trackers.light_calibration_stream,
            trackers_sql.BASELINES,
            "light_readings",
            any_order,
        ),
        (
            trackers.light_direction_stream,
            trackers_sql.HOURLY_DIRECTION_COUNTS,
            "light_readings",
            sweeps_first,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_sql_across_restarts_and_micro_batches(
    spark, awkward_dir, tmp_path, job, query, table, order
):
    rows = sorted(read_input_rows(awkward_dir, table), key=order)
    chunk_size = len(rows) // 3
    data_dir = append_input_rows(tmp_path / "in", table, rows[:chunk_size])
    output_dir = str(tmp_path / "out")
    job(spark, data_dir, output_dir)
    append_input_rows(data_dir, table, rows[chunk_size : 2 * chunk_size])
    append_input_rows(data_dir, table, rows[2 * chunk_size :])

    result_df = run_with_crashes(
        lambda: job(spark, data_dir, output_dir, TriggerConfig(files_per_batch=1))
    )

    assert_matches_sql(result_df, query, data_dir)


def test_stream_returns_empty_table_without_input_and_resumes_on_new_files(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "sensor_readings.parquet").mkdir()
    assert (
        sensors.range_monitor_stream(spark, str(tmp_path), f"{tmp_path}/out").count()
        == 0
    )
    append_input_rows(
        tmp_path, "sensor_readings", read_input_rows(awkward_dir, "sensor_readings")
    )
    log_df = sensors.range_monitor_stream(spark, str(tmp_path), f"{tmp_path}/out")
    assert_matches_sql(log_df, sensors_sql.MONITOR_LOG, awkward_dir)


def test_processing_time_trigger_ingests_new_files_while_running(
    spark, awkward_dir, tmp_path
):
    data_dir = append_input_rows(tmp_path / "in", "sensor_readings", [])
    outbox = VersionedTable(spark, f"{tmp_path}/out/outbox")
    expected_count = run_sql(sensors_sql.PROXIMITY_MESSAGES, awkward_dir).num_rows
    stream_thread = threading.Thread(
        target=sensors.proximity_alert_outbox,
        args=(spark, data_dir, f"{tmp_path}/out", TriggerConfig(every="1 second")),
    )

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert stream_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.2)

    stream_thread.start()
    try:
        wait_until(outbox.exists)
        append_input_rows(
            data_dir, "sensor_readings", read_input_rows(awkward_dir, "sensor_readings")
        )
        wait_until(lambda: outbox.read().count() == expected_count)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join()


def test_deduplication_emits_only_new_readings_and_keeps_state_compact(spark, tmp_path):
    emitted_batches = []
    write_batch = deduplicate_across_batches(
        lambda batch_df, load_id: emitted_batches.append(
            collect_sorted_tuples(batch_df, "device_id", "seq")
        ),
        str(tmp_path),
    )

    def process_readings(device_id, sequence_numbers):
        readings_df = spark.createDataFrame(
            [(device_id, seq) for seq in sequence_numbers],
            "device_id bigint, seq bigint",
        )
        write_batch(
            readings_df.selectExpr("*", "timestamp_seconds(0) AS ts"),
            LoadId("feed", len(emitted_batches)),
        )
        return [seq for _, seq in emitted_batches[-1]]

    boundary_values = [-(2**63), -32769, -1, 0, 7, 8, 32767, 32768, 2**63 - 1]
    assert process_readings(1, boundary_values * 2) == boundary_values
    assert process_readings(1, [*boundary_values, *range(5000)]) == [
        seq for seq in range(5000) if seq not in boundary_values
    ]
    assert process_readings(2, [7]) == [7]
    assert read_table(spark, str(tmp_path)).count() == 7


def test_deduplication_does_not_recompute_batch_to_update_state(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def make_reading(seq):
        rows_read.add(1)
        return 1, seq % 40

    readings_df = spark.createDataFrame(
        spark.sparkContext.range(50).map(make_reading), "device_id bigint, seq bigint"
    )
    write_batch = deduplicate_across_batches(
        lambda batch_df, load_id: batch_df.collect(), str(tmp_path)
    )
    write_batch(
        readings_df.selectExpr("*", "timestamp_seconds(0) AS ts"), LoadId("feed")
    )
    assert rows_read.value == 50
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path)).selectExpr("bitmap_count(_seen)")
    ) == [(40,)]


def test_deduplication_state_tracks_duplicates_per_day_and_excludes_null_keys(
    spark, tmp_path
):
    emitted_batches = []
    write_batch = deduplicate_across_batches(
        lambda batch_df, load_id: emitted_batches.append(
            collect_sorted_tuples(batch_df, "device_id", "seq")
        ),
        str(tmp_path),
    )

    def process_readings(*readings):
        readings_df = spark.createDataFrame(
            list(readings), "device_id bigint, seq bigint, day int"
        )
        write_batch(
            readings_df.selectExpr("*", "timestamp_seconds(day * 86400) AS ts"),
            LoadId("feed", len(emitted_batches)),
        )
        return emitted_batches[-1]

    duplicate_rows = [(1, 5, day) for day in (0, 1, 3)]
    null_key_rows = [(None, 5, 0), (1, None, 0)]
    assert process_readings(*duplicate_rows) == [(1, 5)]
    assert process_readings(*duplicate_rows) == []
    assert process_readings() == []
    assert process_readings(*null_key_rows * 2) == [(None, 5), (1, None)]
    assert process_readings(*null_key_rows, (1, 5, 2)) == [(None, 5), (1, None), (1, 5)]


def test_byte_limit_splits_backlog_into_multiple_micro_batches(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        data_dir = append_input_rows(
            tmp_path / "in",
            "sensor_readings",
            read_input_rows(awkward_dir, "sensor_readings"),
        )
    outbox_df = sensors.proximity_alert_outbox(
        spark, data_dir, f"{tmp_path}/out", TriggerConfig(bytes_per_batch=1)
    )
    assert_matches_sql(outbox_df, sensors_sql.PROXIMITY_MESSAGES, awkward_dir)
    assert (tmp_path / "out" / "progress" / "commits" / "1").exists()
