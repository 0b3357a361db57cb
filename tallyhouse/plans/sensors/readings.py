"""Measurement extraction and alert rules for raw sensor rows.

All transformations are row-wise and work on both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.cleaning import has_duplicates
from tallyhouse.operators.skew import dimension_join
from tallyhouse.sources.inputs import validate_schema, create_literal_df

# Deduplication key: rows that match on these columns are the same reading.
READING_KEYS = ["device_id", "seq"]

SPEED_OF_SOUND_CM_PER_SECOND = 34300

# Alert thresholds: distances in centimetres, sonar in range units, battery in tenths of a volt.
TOO_CLOSE_CM = 12.0
JUMP_THRESHOLD_CM = 2.0
MIN_SONAR = 96.0
MIN_BATTERY = 140.0
PROXIMITY_MESSAGE = "You seem to be too close to something."

RULE_COLUMNS = {"metric": "string", "min_value": "double"}
DEFAULT_RULES = [
    ("distance", TOO_CLOSE_CM),
    ("sonar", MIN_SONAR),
    ("battery", MIN_BATTERY),
]


def echo_distance() -> Column:
    """Return the distance to the obstacle in centimetres, using half the echo's round-trip time."""
    return (col("echo_stop") - col("echo_start")) * SPEED_OF_SOUND_CM_PER_SECOND / 2


def is_metric(name: str) -> Column:
    return col("metric") == name


def has_echo() -> Column:
    return is_finite("echo_start") & is_finite("echo_stop")


def is_too_close() -> Column:
    return col("distance_cm") < TOO_CLOSE_CM


def is_jump(previous_cm: Column) -> Column:
    return col("distance_cm") > previous_cm + JUMP_THRESHOLD_CM


def extract_distance_readings(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute ``distance_cm`` for distance rows with valid echo times. Duplicates are not removed."""
    valid_df = raw_df.filter(is_metric("distance") & has_echo())
    return valid_df.select(
        *READING_KEYS, "ts", echo_distance().alias("distance_cm"), *extra_cols
    )


def proximity_messages(readings: DataFrame) -> DataFrame:
    too_close_df = readings.filter(is_too_close())
    return too_close_df.select(
        *READING_KEYS, "ts", "distance_cm", lit(PROXIMITY_MESSAGE).alias("message")
    )


def extract_measurements(raw_df: DataFrame) -> DataFrame:
    """Return rows with a valid ``measure``. Battery values of 0 are dropped, as the meter is not ready yet."""
    measure = when(is_metric("distance"), echo_distance()).otherwise(col("value"))
    measurements = raw_df.select(
        *READING_KEYS, "ts", "metric", measure.alias("measure")
    )
    is_unready = is_metric("battery") & (col("measure") == 0)
    return measurements.filter(
        col("metric").isNotNull() & is_finite("measure") & ~is_unready
    )


def build_default_rules(spark: SparkSession) -> DataFrame:
    return create_literal_df(spark, DEFAULT_RULES, RULE_COLUMNS)


def apply_rules(raw_df: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Inner join measurements to their metric's rule, adding ``min_value`` and an ``alert`` flag."""
    if rules is None:
        rules = build_default_rules(raw_df.sparkSession)
    elif has_duplicates(rules, ["metric"]):
        raise ValueError("alert rules must name each metric once")
    joined_df = dimension_join(
        extract_measurements(raw_df),
        validate_schema(rules, RULE_COLUMNS, "alert rules"),
        ["metric"],
        "inner",
    )
    is_alert = col("measure") < col("min_value")
    return joined_df.select(
        *READING_KEYS, "ts", "metric", "measure", "min_value", is_alert.alias("alert")
    )
