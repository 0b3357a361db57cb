"""Streaming range monitor: logs every distance, queues proximity alerts and triggers the camera on jumps.

Files must arrive in ``received_at`` order; the monitor sorts rows within each micro-batch. State is
one row per device: its reading count and its highest-``seq`` reading, which is also the last one
that was not late. That row is prepended to the device's rows in the next micro-batch, so a hot
device can still be split across tasks, which a per-key state function would not allow.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tallyhouse.functions.times import is_session_start
from tallyhouse.operators.ordered import OrderedGroups, preceding_max, running_sum
from tallyhouse.operators.relational import latest_values
from tallyhouse.plans.sensors.readings import (
    READING_KEYS,
    has_echo,
    is_jump,
    is_metric,
    is_too_close,
    proximity_messages,
    extract_distance_readings,
)
from tallyhouse.session import cached, resolve_output_dir, run_concurrently
from tallyhouse.sources.stored import (
    LoadId,
    VersionedTable,
    partition_by_id_block,
    partition_by_utc_day,
)
from tallyhouse.streaming.copies import deduplicate_across_batches
from tallyhouse.streaming.runner import (
    UNBOUNDED_TRIGGER,
    TriggerConfig,
    run_stream,
    stream_input_table,
)
from tallyhouse.streaming.sinks import run_deduplicated_stream

LOG_COLUMNS = [
    *READING_KEYS,
    "ts",
    "distance_cm",
    "reading_no",
    "late",
    "too_close",
    "jump",
]
DEFAULT_IDLE_SECONDS = 3600
DEFAULT_MAX_DELAY_SECONDS = 600

_ARRIVAL_ORDER = ["is_new", "received_at", "seq"]


def _union_with_device_state(readings: DataFrame, devices: VersionedTable) -> DataFrame:
    """Union the new readings, each with a ``count`` of 1, with their devices' state rows."""
    new_df = readings.withColumns({"is_new": lit(True), "count": lit(1)})
    if not devices.exists():
        return new_df
    state_df = devices.read(devices.partitions_of(readings)).withColumnRenamed(
        "reading_no", "count"
    )
    return new_df.unionByName(
        state_df.withColumn("is_new", lit(False)), allowMissingColumns=True
    )


def _number_and_flag_readings(ordered_groups: OrderedGroups) -> DataFrame:
    """Assign ``reading_no`` to the new readings and add the ``late``, ``too_close`` and ``jump`` flags."""
    folded = ordered_groups.fold(
        reading_no=running_sum("count"), top=preceding_max(struct("seq", "distance_cm"))
    )
    is_late = coalesce(col("top.seq") > col("seq"), lit(False))
    flags = {
        "late": is_late,
        "too_close": is_too_close(),
        "jump": ~is_late & coalesce(is_jump(col("top.distance_cm")), lit(False)),
    }
    return (
        folded.rows().filter("is_new").withColumns(flags).drop("is_new", "count", "top")
    )


def _aggregate_device_state(
    logged: DataFrame, keys: Sequence[str] = ("device_id",)
) -> DataFrame:
    return logged.groupBy(*keys).agg(
        F.max("reading_no").alias("reading_no"),
        F.max("received_at").alias("received_at"),
        *latest_values("seq", ["distance_cm"]),
    )


def _daily_table(spark: SparkSession, output_dir: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/{name}", partition_by_utc_day("ts"))


def _select_camera_triggers(logged: DataFrame) -> DataFrame:
    return logged.filter("jump").select(*READING_KEYS, "ts", "distance_cm")


def range_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = UNBOUNDED_TRIGGER,
    progress_dir: str | None = None,
) -> DataFrame:
    """Run the range monitor without state expiry and return the ``log`` table.

    Also writes an ``outbox`` of alerts, ``camera_triggers``, the ``unusable`` distance rows, and the
    ``devices`` state table, from which a restart recovers each device's count and last distance.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    log, outbox, camera_triggers, unusable = (
        _daily_table(spark, output_dir, name)
        for name in ("log", "outbox", "camera_triggers", "unusable")
    )
    devices = VersionedTable(
        spark, f"{output_dir}/devices", partition_by_id_block("device_id")
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        readings = extract_distance_readings(batch_df, "received_at")
        combined_df = _union_with_device_state(readings, devices)
        logged = log.append(
            _number_and_flag_readings(
                OrderedGroups.of(combined_df, ["device_id"], _ARRIVAL_ORDER)
            ),
            load_id,
        )
        run_concurrently(
            spark,
            lambda: unusable.append(batch_df.filter(~has_echo()), load_id),
            lambda: outbox.append(proximity_messages(readings), load_id),
            lambda: camera_triggers.append(_select_camera_triggers(logged), load_id),
            lambda: devices.merge(logged, _aggregate_device_state, load_id),
        )

    distances = (
        stream_input_table(spark, data_dir, "sensor_readings", pace)
        .filter(is_metric("distance"))
        .drop("value")
    )
    dedup_handler = deduplicate_across_batches(process_batch, f"{output_dir}/seen")
    return run_stream(
        distances, dedup_handler, log, progress_dir or f"{output_dir}/progress", pace
    ).select(*LOG_COLUMNS)


def range_monitor_expiring_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = UNBOUNDED_TRIGGER,
    idle_seconds: int = DEFAULT_IDLE_SECONDS,
    max_delay_seconds: int = DEFAULT_MAX_DELAY_SECONDS,
) -> DataFrame:
    """Run the range monitor with state expiry, so batches do not slow down over time as devices churn.

    A device's state is evicted after more than ``idle_seconds`` of inactivity. When it reports again,
    its count restarts in a new session, identified by ``awake_since``.

    Readings that arrive too late are neither logged nor alerted on. They are quarantined in ``refused``
    with a ``reason`` and a ``too_close`` flag. A reading is ``stale`` if it was received more than
    ``max_delay_seconds`` after its event time, so a device whose clock lags by more than that has all
    its readings rejected. It is ``overtaken`` if it was received more than ``max_delay_seconds`` before
    a reading logged by an earlier batch.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    log, outbox, camera_triggers, refused = (
        _daily_table(spark, output_dir, name)
        for name in ("log", "outbox", "camera_triggers", "refused")
    )
    devices = VersionedTable(spark, f"{output_dir}/devices")
    session_keys = ["device_id", "awake_since"]

    def get_active_device_state(logged: DataFrame) -> DataFrame:
        combined_df = (
            logged.unionByName(devices.read(), allowMissingColumns=True)
            if devices.exists()
            else logged
        )
        max_received_at = combined_df.agg(F.max("received_at")).scalar()
        return _aggregate_device_state(combined_df, session_keys).filter(
            ~is_session_start(max_received_at, "received_at", idle_seconds)
        )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        reason = when(is_session_start("received_at", "ts", max_delay_seconds), "stale")
        if devices.exists():
            max_received_at = coalesce(
                devices.read().agg(F.max("received_at")).scalar(), "received_at"
            )
            reason = reason.when(
                is_session_start(max_received_at, "received_at", max_delay_seconds),
                "overtaken",
            )
        flagged_df = batch_df.withColumns(
            {"reason": reason, "too_close": is_too_close()}
        )
        refused.append(flagged_df.filter("reason IS NOT NULL"), load_id)
        on_time_df = flagged_df.filter("reason IS NULL").select(
            *batch_df.columns, col("received_at").alias("awake_since")
        )
        by_device = OrderedGroups.of(
            _union_with_device_state(on_time_df, devices), ["device_id"], _ARRIVAL_ORDER
        )
        last_seen = preceding_max("received_at")
        with cached(
            by_device.sessions(
                "awake_since", "awake_since", "received_at", last_seen, idle_seconds
            )
        ) as sessionized:
            logged = log.append(
                _number_and_flag_readings(
                    OrderedGroups.of(sessionized, session_keys, _ARRIVAL_ORDER)
                ),
                load_id,
            )
        run_concurrently(
            spark,
            lambda: outbox.append(proximity_messages(logged), load_id),
            lambda: camera_triggers.append(_select_camera_triggers(logged), load_id),
            lambda: devices.replace(get_active_device_state(logged), load_id),
        )

    readings = extract_distance_readings(
        stream_input_table(spark, data_dir, "sensor_readings", pace), "received_at"
    )
    return run_deduplicated_stream(
        readings, process_batch, log, output_dir, pace
    ).select(*LOG_COLUMNS, "awake_since")
