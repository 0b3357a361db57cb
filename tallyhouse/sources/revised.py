"""Merge-on-read tables that upsert groups of rows without rewriting the other groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.skew import dimension_join
from tallyhouse.sources.stored import LoadId, VersionedTable

# After this many revisions, the table is compacted in a single rewrite that drops superseded rows.
MAX_REVISIONS = 100

_REVISIONS, _BASES = "revisions", "bases"


class RevisionedTable:
    """An append-only table whose reads return the latest ``revision`` of each group, as defined by ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._table = VersionedTable(spark, path)
        self._keys = list(keys)

    def exists(self) -> bool:
        return self._table.exists()

    def revise(self, updates_df: DataFrame) -> DataFrame:
        """Upsert whole groups by key from ``updates_df`` and return the rows as written."""
        last_revision = self._table.last_load(_REVISIONS) or 0
        if last_revision - self._base() >= MAX_REVISIONS:
            self._table.replace(
                self.read().withColumn("revision", lit(last_revision)),
                LoadId(_BASES, last_revision),
            )
        return self._table.append(
            updates_df.withColumn("revision", lit(last_revision + 1)),
            LoadId(_REVISIONS, last_revision + 1),
        )

    def read(self) -> DataFrame:
        """Return the current rows. They are selected without a shuffle as long as few groups have been revised."""
        df = self._table.read()
        columns = df.drop("revision").columns
        if self._table.last_load(_REVISIONS) == self._base():
            return df.select(columns)
        latest_revisions = (
            df.filter(col("revision") > self._base())
            .groupBy(self._keys)
            .agg(F.max("revision").alias("latest"))
        )
        return (
            dimension_join(df, latest_revisions, self._keys)
            .filter("latest IS NULL OR revision = latest")
            .select(columns)
        )

    def _base(self) -> int:
        """Return the base revision, which holds every group not superseded by a later revision."""
        return self._table.last_load(_BASES) or 1
