"""Read a table as a stream and write its micro-batches to versioned tables.

Spark's checkpoint records which files make up each batch, and a versioned table records the last
batch it committed. Together they give exactly-once semantics: a stream can stop at any point, even
between the writes of one batch, and resume without losing or duplicating rows. Arbitrarily late rows
are accepted, so no watermark could bound Spark's state store. State is kept in the versioned tables
instead, and only the partitions affected by a batch are read.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import to_ddl_schema
from tallyhouse.sources import schemas
from tallyhouse.sources.files import Folder
from tallyhouse.sources.inputs import input_path
from tallyhouse.sources.stored import LoadId, VersionedTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings. By default the stream processes all available data and stops.

    Set ``every`` to an interval such as ``"1 minute"`` to keep it running. Batch size is limited by
    ``files_per_batch`` if set, otherwise by ``bytes_per_batch``, so a restart does not reprocess a whole backlog.
    """

    every: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int | None = 256 << 30


DEFAULT_TRIGGER = TriggerConfig()
UNBOUNDED_TRIGGER = TriggerConfig(bytes_per_batch=None)

BatchWriter = Callable[[DataFrame, LoadId], None]


def stream_parquet(
    spark: SparkSession, path: str, schema: Mapping[str, str], trigger: TriggerConfig
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, oldest file first."""
    reader = spark.readStream.schema(to_ddl_schema(schema))
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    elif trigger.bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", trigger.bytes_per_batch)
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return reader.parquet(path)


def stream_input_table(
    spark: SparkSession, data_dir: str, table: str, trigger: TriggerConfig
) -> DataFrame:
    """Read an input table from ``data_dir`` as a stream, using its declared schema."""
    return stream_parquet(
        spark, input_path(data_dir, table), schemas.SCHEMAS_BY_TABLE[table], trigger
    )


def run_stream(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    target_table: VersionedTable,
    checkpoint_dir: str,
    trigger: TriggerConfig,
) -> DataFrame:
    """Call ``write_batch`` with each micro-batch and its load id, then read ``target_table`` once the query stops."""
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is persisted in the checkpoint, so it is stable across restarts.
        write_batch(
            batch_df,
            LoadId(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
            ),
        )

    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.trigger(**trigger_options).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target_table.exists():
        write_batch(spark.createDataFrame([], stream_df.schema), LoadId("no input yet"))
    return target_table.read()
