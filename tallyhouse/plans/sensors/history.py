"""Batch reports over historical sensor readings, ordered by each device's sequence number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, min_by, percentile_approx, when

from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.ordered import OrderedGroups, previous_non_null, running_count
from tallyhouse.plans.sensors.readings import (
    MIN_BATTERY,
    READING_KEYS,
    is_jump,
    is_metric,
    extract_distance_readings,
)
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.stored import write_table

RESTART_GAP_SECONDS = 600
QUANTILES = {"p05_cm": 0.05, "p50_cm": 0.5, "p95_cm": 0.95}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _group_by_device(readings: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(readings, ["device_id"], ["seq"], drop_copies=True)


def _read_distance_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_distance_readings(read_input(spark, data_dir, "sensor_readings"))


def distance_log_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``distance_log``, numbering each device's readings in sequence order, including late arrivals."""
    log_df = (
        _group_by_device(_read_distance_readings(spark, data_dir))
        .fold(reading_no=running_count())
        .rows()
    )
    return write_table(log_df, f"{resolve_output_dir(spark, output_dir)}/distance_log")


def jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that exceed the device's previous distance by more than 2 cm. Decreases never alert."""
    readings = (
        _group_by_device(_read_distance_readings(spark, data_dir))
        .fold(previous_cm=previous_non_null("distance_cm"))
        .rows()
    )
    return readings.filter(is_jump(col("previous_cm")))


def battery_startup_check(
    spark: SparkSession, data_dir: str, pause_seconds: int = RESTART_GAP_SECONDS
) -> DataFrame:
    """Classify each start-up as ``ok``, ``dead`` or ``unready`` from its first valid battery reading.

    A start-up is detected whenever a device reports after an inactivity gap longer than ``pause_seconds``.
    """
    is_valid = is_metric("battery") & is_finite("value") & (col("value") != 0)
    readings = read_input(spark, data_dir, "sensor_readings").select(
        *READING_KEYS,
        "ts",
        is_metric("battery").alias("is_battery"),
        when(is_valid, col("value")).alias("charge"),
    )
    sessionized = _group_by_device(readings).sessions(
        "start_seq", "seq", "ts", previous_non_null("ts"), pause_seconds
    )
    startups = sessionized.groupBy("device_id", "start_seq").agg(
        min_by("ts", "seq").alias("started_at"),
        min_by("charge", when(col("charge").isNotNull(), col("seq"))).alias("battery"),
        bool_or("is_battery").alias("has_meter"),
    )
    battery = col("battery")
    status = (
        when(battery.isNull(), "unready")
        .when(battery < MIN_BATTERY, "dead")
        .otherwise("ok")
    )
    return startups.filter("has_meter").drop("has_meter").withColumn("status", status)


def distance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each device's 5th, 50th and 95th distance percentiles using mergeable sketches."""
    percentiles = percentile_approx(
        "distance_cm", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    by_device = (
        _read_distance_readings(spark, data_dir)
        .dropDuplicates(READING_KEYS)
        .groupBy("device_id")
    )
    return by_device.agg(
        count("*").alias("readings"),
        *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
