"""Common streaming sinks that incrementally update a versioned table. Each returns the final snapshot."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.sources.stored import LoadId, VersionedTable
from tallyhouse.streaming.copies import deduplicate_across_batches
from tallyhouse.streaming.runner import TriggerConfig, BatchWriter, run_stream


def run_deduplicated_stream(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    table: VersionedTable,
    output_dir: str,
    trigger: TriggerConfig,
) -> DataFrame:
    """Write deduplicated device readings, with state (``seen``) and checkpoint (``progress``) under ``output_dir``."""
    return run_stream(
        stream_df,
        deduplicate_across_batches(write_batch, f"{output_dir}/seen"),
        table,
        f"{output_dir}/progress",
        trigger,
    )


def maintain_aggregate_table(
    stream_df: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame],
    table: VersionedTable,
    checkpoint_dir: str,
    trigger: TriggerConfig,
) -> DataFrame:
    """Incrementally maintain ``table`` as ``reduce_fn`` of all rows so far. The input is not deduplicated."""

    def merge_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        table.merge(batch_df, reduce_fn, load_id)

    return run_stream(stream_df, merge_batch, table, checkpoint_dir, trigger)
