"""Ambient light baselines for tracker calibration.

After each startup, a tracker sweeps a grid of servo positions and records seven channels at each
position. Later readings are corrected using the baseline of the nearest grid cell.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from tallyhouse.functions.numbers import round_to_step_count
from tallyhouse.operators.relational import latest_values
from tallyhouse.operators.skew import SkewedGroups, find_skewed_groups, lookup_join
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.stored import VersionedTable, partition_by_id_block, write_table
from tallyhouse.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    stream_input_table,
)
from tallyhouse.streaming.sinks import maintain_aggregate_table

# Deduplication key: rows that match on these columns are the same reading.
READING_KEYS = ["device_id", "seq"]
CELL_KEYS = ["device_id", "alt_bin", "az_bin"]
CHANNELS = ["north", "sw", "ne", "se", "nw", "south", "head"]

# Servo range and sweep step size, in degrees.
MAX_ALT, ALT_STEP = 90, 5
MAX_AZ, AZ_STEP = 120, 10


def with_grid_cell(df: DataFrame) -> DataFrame:
    """Add the nearest cell's bins, which may be outside the grid. Both are null if either angle is null."""
    has_angles = col("alt").isNotNull() & col("az").isNotNull()
    return df.withColumns(
        {
            "alt_bin": when(has_angles, round_to_step_count("alt", ALT_STEP)),
            "az_bin": when(has_angles, round_to_step_count("az", AZ_STEP)),
        }
    )


def in_phase(phase: str) -> Column:
    return col("phase") == phase


def extract_sweep_samples(df: DataFrame) -> DataFrame:
    sweeps = with_grid_cell(df.filter(in_phase("sweep")).dropna(subset=["alt", "az"]))
    return sweeps.select(*CELL_KEYS, "seq", *CHANNELS)


def extract_tracking_readings(df: DataFrame) -> DataFrame:
    return with_grid_cell(df.filter(in_phase("track"))).drop("phase")


def latest_samples(samples: DataFrame) -> DataFrame:
    """Return the latest sample per cell by ``seq``, so a partial sweep updates only the cells it covered."""
    return samples.groupBy(*CELL_KEYS).agg(*latest_values("seq", CHANNELS))


def with_baseline(
    readings: DataFrame,
    calibration: DataFrame,
    skewed_groups: SkewedGroups | None = None,
) -> DataFrame:
    """Add a ``baseline`` struct with the channel values of the reading's cell, or null if uncalibrated."""
    baselines = calibration.select(*CELL_KEYS, struct(*CHANNELS).alias("baseline"))
    return lookup_join(
        readings, baselines, CELL_KEYS, spread_by=["seq"], heavy=skewed_groups
    )


def calibrate_readings(df: DataFrame, calibration: DataFrame) -> DataFrame:
    """Deduplicate the tracking readings and join each to its ``baseline``."""
    readings = extract_tracking_readings(df)
    return with_baseline(
        readings.dropDuplicates(READING_KEYS),
        calibration,
        find_skewed_groups(readings, CELL_KEYS),
    )


def baseline_delta(channel: str) -> Column:
    """Return the channel value minus its baseline."""
    return expr(f"bigint({channel}) - baseline.{channel}")


def light_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``calibration`` table with a baseline and sample count per tracker and cell."""
    samples = extract_sweep_samples(
        read_input(spark, data_dir, "light_readings")
    ).dropDuplicates(READING_KEYS)
    cells = samples.groupBy(*CELL_KEYS).agg(
        *latest_values("seq", CHANNELS), count("*").alias("samples")
    )
    return write_table(cells, f"{resolve_output_dir(spark, output_dir)}/calibration")


def light_calibration_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Incrementally update the ``calibration`` table as trackers restart and sweep again."""
    output_dir = resolve_output_dir(spark, output_dir)
    samples = extract_sweep_samples(
        stream_input_table(spark, data_dir, "light_readings", pace)
    )
    calibration_table = VersionedTable(
        spark, f"{output_dir}/calibration", partition_by_id_block("device_id")
    )
    return maintain_aggregate_table(
        samples, latest_samples, calibration_table, f"{output_dir}/progress", pace
    )


def light_baseline_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the cell's ambient light baseline from all seven channels of each tracking reading."""
    df = read_input(spark, data_dir, "light_readings")
    deltas = [
        baseline_delta(channel).try_cast("int").alias(f"{channel}_delta")
        for channel in CHANNELS
    ]
    readings = calibrate_readings(df, latest_samples(extract_sweep_samples(df)))
    return readings.select(*READING_KEYS, "alt_bin", "az_bin", *deltas)


def calibration_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count grid cells and readings without a baseline, to identify trackers that need a new sweep."""
    is_sample = in_phase("sweep") & col("alt_bin").isNotNull()
    df = with_grid_cell(read_input(spark, data_dir, "light_readings")).select(
        *CELL_KEYS,
        "seq",
        is_sample.alias("is_sample"),
        in_phase("track").alias("tracking"),
    )
    cells = (
        df.dropDuplicates(READING_KEYS)
        .groupBy(*CELL_KEYS)
        .agg(
            (count_if("is_sample") > 0).alias("calibrated"),
            count_if("tracking").alias("readings"),
        )
    )
    max_alt_bin = MAX_ALT // ALT_STEP
    max_az_bin = MAX_AZ // AZ_STEP
    on_grid = col("alt_bin").between(0, max_alt_bin) & col("az_bin").between(
        0, max_az_bin
    )
    calibrated_cells = count_if(col("calibrated") & on_grid)
    return cells.groupBy("device_id").agg(
        calibrated_cells.alias("calibrated_cells"),
        ((max_alt_bin + 1) * (max_az_bin + 1) - calibrated_cells).alias(
            "missing_cells"
        ),
        F.sum("readings").alias("track_readings"),
        F.sum(when(col("calibrated"), 0).otherwise(col("readings"))).alias(
            "uncalibrated_readings"
        ),
    )
