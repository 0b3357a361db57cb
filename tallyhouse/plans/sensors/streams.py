"""Streaming sensor jobs whose results do not depend on arrival order.

Duplicates are counted once and late readings are never dropped. Each stream checkpoints to
``progress``, alongside its tables in the output directory, and resumes from there.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.times import floor_timestamp, floor_to_utc_hour
from tallyhouse.operators.ordered import OrderedGroups, preceding_max
from tallyhouse.operators.relational import latest_values
from tallyhouse.plans.sensors.readings import (
    READING_KEYS,
    apply_rules,
    is_too_close,
    extract_measurements,
    proximity_messages,
    extract_distance_readings,
)
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.stored import (
    LoadId,
    VersionedTable,
    partition_by_id_block,
    partition_by_utc_day,
)
from tallyhouse.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    stream_input_table,
)
from tallyhouse.streaming.sinks import maintain_aggregate_table, run_deduplicated_stream

EPISODE_GAP_SECONDS = 10


def proximity_alert_outbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Queue one alert in ``outbox`` for every reading closer than 12 cm. This job does not send them."""
    output_dir = resolve_output_dir(spark, output_dir)
    messages = proximity_messages(
        extract_distance_readings(
            stream_input_table(spark, data_dir, "sensor_readings", pace)
        )
    )
    outbox = VersionedTable(spark, f"{output_dir}/outbox", partition_by_utc_day("ts"))
    return run_deduplicated_stream(messages, outbox.append, outbox, output_dir, pace)


def threshold_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Append every reading below its metric's threshold to ``alerts``.

    Pass ``rules``, a DataFrame of ``metric`` and ``min_value``, to replace the default thresholds.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    flagged_df = apply_rules(
        stream_input_table(spark, data_dir, "sensor_readings", pace), rules
    )
    alerts = VersionedTable(spark, f"{output_dir}/alerts", partition_by_utc_day("ts"))
    return run_deduplicated_stream(
        flagged_df.filter("alert").drop("alert"),
        alerts.append,
        alerts,
        output_dir,
        pace,
    )


def _aggregate_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start", "metric").agg(
        F.sum("readings").alias("readings"),
        F.sum("alerts").alias("alerts"),
        F.min("lowest_measure").alias("lowest_measure"),
    )


def hourly_alert_counts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Incrementally maintain fleet-wide ``counts`` of readings and alerts per metric and UTC hour."""
    output_dir = resolve_output_dir(spark, output_dir)
    counts = VersionedTable(spark, f"{output_dir}/counts")
    readings = apply_rules(
        stream_input_table(spark, data_dir, "sensor_readings", pace), rules
    ).select(
        *READING_KEYS,
        "ts",
        floor_to_utc_hour("ts").alias("hour_start"),
        "metric",
        lit(1).alias("readings"),
        col("alert").cast("int").alias("alerts"),
        col("measure").alias("lowest_measure"),
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        counts.merge(batch_df, _aggregate_hourly_counts, load_id)

    return run_deduplicated_stream(readings, process_batch, counts, output_dir, pace)


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy("device_id", "metric").agg(
        *latest_values("seq", ["ts", "measure"])
    )


def device_latest_reading_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert the ``latest`` reading per device and metric. A late, older reading never overwrites a newer one."""
    output_dir = resolve_output_dir(spark, output_dir)
    readings = extract_measurements(
        stream_input_table(spark, data_dir, "sensor_readings", pace)
    )
    latest = VersionedTable(
        spark, f"{output_dir}/latest", partition_by_id_block("device_id")
    )
    return maintain_aggregate_table(
        readings, _get_latest_readings, latest, f"{output_dir}/progress", pace
    )


def _aggregate_episodes(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("readings").alias("readings"),
        F.min("closest_cm").alias("closest_cm"),
    ).drop("episode")


def merge_episodes(intervals: DataFrame) -> DataFrame:
    """Merge each device's episodes that overlap or are at most ``EPISODE_GAP_SECONDS`` apart."""
    # Pre-aggregate into gap-sized time buckets: intervals that start in the same bucket always share an episode.
    bucket = floor_timestamp("started_at", EPISODE_GAP_SECONDS).alias("episode")
    bucketed = OrderedGroups.of(
        _aggregate_episodes(intervals.groupBy("device_id", bucket)),
        ["device_id"],
        ["started_at"],
    )
    sessionized = bucketed.sessions(
        "episode",
        "started_at",
        "started_at",
        preceding_max("ended_at"),
        EPISODE_GAP_SECONDS,
    )
    return _aggregate_episodes(sessionized.groupBy("device_id", "episode"))


def proximity_episodes_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Sessionize too-close readings at most 10 seconds apart into ``episodes``, one per obstacle.

    A late reading can extend an episode or merge two into one.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    episodes = VersionedTable(
        spark, f"{output_dir}/episodes", partition_by_utc_day("ended_at")
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        intervals = batch_df.selectExpr(
            "device_id",
            "ts AS started_at",
            "ts AS ended_at",
            "1 AS readings",
            "distance_cm AS closest_cm",
        )
        affected_days = set()
        if episodes.exists() and (batch_days := episodes.partitions_of(intervals)):
            # Prune partitions: episodes that ended before the day preceding the earliest new reading cannot change.
            affected_days = {
                day for day in episodes.partitions() if day >= min(batch_days) - 1
            }
            intervals = intervals.unionByName(episodes.read(affected_days))
        episodes.replace(merge_episodes(intervals), load_id, affected_days)

    too_close_df = extract_distance_readings(
        stream_input_table(spark, data_dir, "sensor_readings", pace)
    ).filter(is_too_close())
    return run_deduplicated_stream(
        too_close_df, process_batch, episodes, output_dir, pace
    )
