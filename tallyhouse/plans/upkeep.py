"""Read, export and maintain the tables written by the jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.inputs import create_literal_df
from tallyhouse.sources.stored import VersionedTable, read_table

__all__ = [
    "compact_table",
    "export_table",
    "parquet_folders",
    "read_table",
    "unused_folders",
]


def parquet_folders(spark: SparkSession, path: str) -> DataFrame:
    """List the Parquet directories in a table's current version, so external tools can read them in place."""
    folders = [(folder,) for folder in VersionedTable(spark, path).parquet_folders()]
    return create_literal_df(spark, folders, {"folder": "string"})


def export_table(spark: SparkSession, path: str, parquet_dir: str) -> DataFrame:
    """Export a table's current version to a new, plain Parquet directory for external tools."""
    read_table(spark, path).write.parquet(parquet_dir)
    return spark.read.parquet(parquet_dir)


def compact_table(spark: SparkSession, path: str, max_folders: int = 1) -> DataFrame:
    """Compact the small files left by repeated appends. Stop the table's writer first."""
    table = VersionedTable(spark, path)
    table.compact(max_folders)
    return table.read()


def unused_folders(spark: SparkSession, path: str) -> DataFrame:
    """List the directories that a table no longer needs, without deleting them."""
    folders = [(folder,) for folder in VersionedTable(spark, path).unused_folders()]
    return create_literal_df(spark, folders, {"folder": "string"})
