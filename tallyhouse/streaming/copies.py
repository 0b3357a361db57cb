"""Streaming deduplication of device readings, no matter how late duplicates arrive.

The deduplication key is ``device_id`` plus the device's counter ``seq``; duplicates have the same ``ts``.
Seen keys are stored as one bitmap per day, device and block of 32,768 sequence numbers, so each
micro-batch reads a few state rows per device instead of the keys of all earlier readings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_or_agg,
    expr,
    pmod,
    shiftright,
)

from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import cached
from tallyhouse.sources.stored import LoadId, VersionedTable, partition_by_utc_day
from tallyhouse.streaming.runner import BatchWriter

_BLOCK_KEYS = ["_day", "device_id", "_block"]
_BLOCK_BITS = 15
_IS_SEEN_EXPR = "bit_get(int(conv(hex(substr(_seen, int(_bit div 8) + 1, 1)), 16, 10)), int(_bit % 8)) = 1"


def _with_bitmap_position(readings_df: DataFrame) -> DataFrame:
    return readings_df.withColumns(
        {
            "_day": expr(partition_by_utc_day("ts")),
            "_block": shiftright("seq", _BLOCK_BITS),
            "_bit": pmod("seq", 1 << _BLOCK_BITS),
        }
    )


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(_BLOCK_KEYS).agg(bitmap_or_agg("_seen").alias("_seen"))


def deduplicate_across_batches(write_batch: BatchWriter, state_dir: str) -> BatchWriter:
    """Wrap ``write_batch`` so that it receives readings deduplicated within and across micro-batches.

    The state is updated last, so retrying a partially processed batch yields the same new readings.
    """

    def write_new_readings(batch_df: DataFrame, load_id: LoadId) -> None:
        state_table = VersionedTable(batch_df.sparkSession, state_dir, "_day")
        indexed_df = _with_bitmap_position(batch_df)
        new_df = indexed_df
        if state_table.exists():
            # Hint a sort-merge join: bitmaps are far smaller on disk than in memory, so Spark might broadcast them.
            bitmaps_df = state_table.read(state_table.partitions_of(indexed_df)).hint(
                "merge"
            )
            new_df = lookup_join(
                indexed_df, bitmaps_df, _BLOCK_KEYS, spread_by=["seq"]
            ).filter(f"({_IS_SEEN_EXPR}) IS NOT TRUE")
        with cached(
            new_df.select(batch_df.columns).dropDuplicates(["device_id", "seq"])
        ) as deduplicated_df:
            write_batch(deduplicated_df, load_id)
        state_table.merge(
            indexed_df.groupBy(_BLOCK_KEYS).agg(
                bitmap_construct_agg("_bit").alias("_seen")
            ),
            _merge_bitmaps,
            load_id,
        )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        # Cache the micro-batch: otherwise every action rescans its files, with no column pruning.
        with cached(batch_df) as cached_df:
            write_new_readings(cached_df, load_id)

    return process_batch
