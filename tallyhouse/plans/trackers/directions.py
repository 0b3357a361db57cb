"""Dominant light directions and servo commands derived from calibrated readings."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, greatest, lit, struct, when

from tallyhouse.functions.times import floor_to_utc_hour
from tallyhouse.operators.ordered import OrderedGroups, previous_non_null
from tallyhouse.plans.trackers.calibration import (
    CELL_KEYS,
    MAX_ALT,
    MAX_AZ,
    READING_KEYS,
    calibrate_readings,
    baseline_delta,
    in_phase,
    latest_samples,
    extract_sweep_samples,
    extract_tracking_readings,
    with_baseline,
    with_grid_cell,
)
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.stored import (
    LoadId,
    VersionedTable,
    partition_by_utc_day,
    write_table,
)
from tallyhouse.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    stream_input_table,
)
from tallyhouse.streaming.sinks import run_deduplicated_stream


class Direction(NamedTuple):
    name: str
    channel: str
    opposite: str
    # Tolerance: to fire, the channel's delta must be less than this far below the largest delta.
    slack: int
    alt_move: int
    az_move: int

    @property
    def fired(self) -> str:
        return f"fired_{self.name.lower()}"


# The six directions, in the order their servo moves are applied.
DIRECTIONS = [
    Direction("N", "north", "south", 10, -2, 0),
    Direction("S", "south", "north", 10, 2, 0),
    Direction("NW", "nw", "se", 5, -2, -2),
    Direction("SE", "se", "nw", 5, 2, 2),
    Direction("NE", "ne", "sw", 5, -2, 2),
    Direction("SW", "sw", "ne", 5, 2, -2),
]
# To fire, a direction's delta must exceed the opposite channel's by more than this.
MARGIN = 100

_COUNT_COLUMNS = [
    "readings",
    "unusable",
    *(direction.fired for direction in DIRECTIONS),
]


def with_fired_flags(readings: DataFrame) -> DataFrame:
    """Add a ``fired_`` flag per direction, and mark a reading ``unusable`` if any of its six deltas is null."""
    deltas = {
        direction.channel: baseline_delta(direction.channel) for direction in DIRECTIONS
    }
    annotated_df = readings.withColumns(
        {
            "unusable": greatest(*(value.isNull() for value in deltas.values())),
            "brightest": greatest(*deltas.values()),
        }
    )

    def is_fired(direction: Direction) -> Column:
        delta = deltas[direction.channel]
        exceeds_opposite = delta > deltas[direction.opposite] + MARGIN
        return (
            ~col("unusable")
            & exceeds_opposite
            & (delta > col("brightest") - direction.slack)
        )

    return annotated_df.withColumns(
        {direction.fired: is_fired(direction) for direction in DIRECTIONS}
    ).drop("brightest")


def _null_if_unusable(**columns: Column) -> list[Column]:
    return [
        when(~col("unusable"), column).alias(name) for name, column in columns.items()
    ]


def compute_dominant_directions(readings: DataFrame) -> DataFrame:
    """Return the fired ``directions`` and net servo offsets for each calibrated reading."""
    fired_names = [
        when(col(direction.fired), direction.name) for direction in DIRECTIONS
    ]
    indicators = {
        direction: col(direction.fired).cast("int") for direction in DIRECTIONS
    }
    result_columns = _null_if_unusable(
        directions=concat_ws(",", *fired_names),
        alt_offset=sum(
            fired * direction.alt_move for direction, fired in indicators.items()
        ),
        az_offset=sum(
            fired * direction.az_move for direction, fired in indicators.items()
        ),
    )
    return with_fired_flags(readings).select(*READING_KEYS, *result_columns)


def _write_calibration(df: DataFrame, output_dir: str) -> DataFrame:
    return write_table(
        latest_samples(extract_sweep_samples(df)), f"{output_dir}/calibration"
    )


def light_direction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``calibration`` table, then each reading's dominant ``directions`` and net offsets."""
    df = read_input(spark, data_dir, "light_readings")
    output_dir = resolve_output_dir(spark, output_dir)
    readings = calibrate_readings(df, _write_calibration(df, output_dir))
    return write_table(
        compute_dominant_directions(readings), f"{output_dir}/directions"
    )


def _adjusted_angle(
    angle_col: str, offset: int, max_angle: int, fired_col: str
) -> Column:
    can_move = col(angle_col) > 0 if offset < 0 else col(angle_col) < max_angle
    return when(col(fired_col) & can_move, col(angle_col) + offset).otherwise(
        col(angle_col)
    )


def tracker_servo_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next servo position for each reading, skipping a move if the servo is at its limit.

    Calibration is point-in-time: each reading uses the latest preceding sweep sample for its cell.
    """
    channels = [direction.channel for direction in DIRECTIONS]
    df = with_grid_cell(
        read_input(spark, data_dir, "light_readings").filter(
            in_phase("sweep") | in_phase("track")
        )
    )
    df = df.select(
        *CELL_KEYS, "seq", "alt", "az", *channels, in_phase("track").alias("tracking")
    )
    sample = when(~col("tracking") & col("alt_bin").isNotNull(), struct(*channels))
    cell_groups = OrderedGroups.of(df, CELL_KEYS, ["seq"], drop_copies=True)
    positions = with_fired_flags(
        cell_groups.fold(baseline=previous_non_null(sample)).rows().filter("tracking")
    )
    for direction in DIRECTIONS:
        positions = positions.withColumns(
            {
                "alt": _adjusted_angle(
                    "alt", direction.alt_move, MAX_ALT, direction.fired
                ),
                "az": _adjusted_angle("az", direction.az_move, MAX_AZ, direction.fired),
            }
        )
    return positions.select(
        *READING_KEYS, *_null_if_unusable(next_alt=col("alt"), next_az=col("az"))
    )


def _aggregate_hourly_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(col(name).cast("bigint")).alias(name) for name in _COUNT_COLUMNS]
    return counts.groupBy("device_id", "hour_start").agg(*sums)


def light_direction_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain streaming ``counts`` of fired directions per tracker and UTC hour.

    The ``calibration`` table is written from all sweeps at startup and is not refreshed while the stream runs.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    calibration = _write_calibration(
        read_input(spark, data_dir, "light_readings"), output_dir
    )
    counts_table = VersionedTable(
        spark, f"{output_dir}/counts", partition_by_utc_day("hour_start")
    )

    def merge_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        flagged_df = with_fired_flags(with_baseline(batch_df, calibration))
        counts_table.merge(
            flagged_df.withColumns(
                {"hour_start": floor_to_utc_hour("ts"), "readings": lit(1)}
            ),
            _aggregate_hourly_counts,
            load_id,
        )

    readings = extract_tracking_readings(
        stream_input_table(spark, data_dir, "light_readings", pace)
    ).drop("alt", "az")
    return run_deduplicated_stream(
        readings, merge_batch, counts_table, output_dir, pace
    )
