"""Versioned Parquet tables with atomic commits and idempotent writes.

Spark's ``overwrite`` deletes a table before it writes the new one, and ``append`` duplicates rows when
a job is rerun. Every write here therefore goes to a new Parquet directory and is then committed by a
small version file that lists the table's current data directories and the loads applied to it::

    TABLE/data/00000002-9f2c41d7/partition=19876/part-....parquet
    TABLE/versions/00000002.json

Files are never modified or deleted. A table supports a single writer and any number of concurrent readers.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.columns import to_ddl_schema, quoted
from tallyhouse.operators.skew import repartition_for_write
from tallyhouse.session import cached
from tallyhouse.sources.files import Folder
from tallyhouse.sources.inputs import validate_schema

MAX_FOLDERS_PER_PARTITION = 100

_COMPACTED_SUFFIX = "-gathered"


def partition_by_month(name: str) -> str:
    """Return a partition expression for the month of a date or TIMESTAMP_NTZ column."""
    return f"year({quoted(name)}) * 100 + month({quoted(name)})"


def partition_by_utc_day(name: str) -> str:
    """Return a partition expression for the UTC day of a timestamp, in days since the Unix epoch."""
    return f"floor(unix_seconds({quoted(name)}) / 86400)"


def partition_by_id_block(
    name: str, block_size: int = 1024, num_buckets: int = 1024
) -> str:
    """Return a partition expression that buckets contiguous id ranges, so that small tables have few files."""
    return f"pmod({quoted(name)} div {block_size}, {num_buckets})"


@dataclass(frozen=True)
class LoadId:
    """Idempotency key for a write. Load numbers increase monotonically within a source, such as a stream."""

    source: str
    number: int = 0


@dataclass
class _TableVersion:
    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    # Data directory -> partition value.
    folders: dict[str, int] = field(default_factory=dict)
    # Source -> its latest load number and the data directories written by that load.
    loads: dict[str, dict] = field(default_factory=dict)


def _version_file_path(number: int) -> str:
    return f"versions/{number:08}.json"


class VersionedTable:
    """A versioned Parquet table.

    ``partition_by`` is a SQL expression that evaluates to a non-null integer. It is fixed when the
    table is created, and lets later updates read and write only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, path)
        latest_version = self._count_versions()
        self._known = (
            self._open(_version_file_path(latest_version))
            if latest_version
            else _TableVersion(partition_by=partition_by)
        )

    @property
    def partition_by(self) -> str | None:
        return self._current().partition_by

    def exists(self) -> bool:
        return self._current().number > 0

    def last_load(self, source: str) -> int | None:
        """Return the latest committed load number for ``source``, or None if there is none."""
        return self._current().loads.get(source, {}).get("number")

    def has(self, load: LoadId | None) -> bool:
        last_load_number = self.last_load(load.source) if load else None
        return last_load_number is not None and last_load_number >= load.number

    def partitions(self) -> set[int]:
        return set(self._current().folders.values())

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in ``df``."""
        if self.partition_by is None:
            return {0}
        return {
            partition
            for (partition,) in df.selectExpr(self.partition_by).distinct().collect()
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the returned DataFrame."""
        if not self.exists():
            raise FileNotFoundError(f"no stored table at {self._folder.path}")
        folders = self._known.folders
        return self._scan(
            [
                name
                for name in folders
                if partitions is None or folders[name] in partitions
            ]
        )

    def parquet_folders(self) -> list[str]:
        """Return the current version's Parquet directories. A fully overwritten, unpartitioned table has one."""
        if not self.exists():
            raise FileNotFoundError(f"no stored table at {self._folder.path}")
        return [f"{self._folder.path}/{name}" for name in self._known.folders]

    def replace(
        self,
        df: DataFrame,
        load: LoadId | None = None,
        partitions: Collection[int] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``.

        ``check`` validates the written rows before the commit and can raise to abort it.
        """
        if self.has(load):
            return
        folders = self._current().folders
        retained_folders = {
            name: partition
            for name, partition in folders.items()
            if partitions is not None and partition not in partitions
        }
        self._publish(df, retained_folders, load, check)

    def append(self, df: DataFrame, load: LoadId | None = None) -> DataFrame:
        """Append ``df`` unless ``load`` is already committed, and return the rows added by that load.

        Partitioned tables periodically compact recent appends, rewriting each at most once, so that
        a stream can append indefinitely.
        """
        if self.has(load):
            last_load = self._known.loads[load.source]
            return self._scan(
                last_load["folders"] if last_load["number"] == load.number else []
            )
        appended_df = self._scan(self._publish(df, self._current().folders, load))
        if self.partition_by:
            self._gather(
                [name for name in self._known.folders if _COMPACTED_SUFFIX not in name],
                MAX_FOLDERS_PER_PARTITION,
            )
        return appended_df

    def merge(
        self,
        df: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        load: LoadId | None = None,
    ) -> None:
        """Upsert ``df`` into the table. ``reduce_fn`` must reduce each key's rows to one row of the same schema."""
        if self.has(load):
            return
        if not self.exists():
            self.replace(reduce_fn(df), load)
            return
        with cached(reduce_fn(df)) as updates_df:
            affected_partitions = self.partitions_of(updates_df)
            self.replace(
                reduce_fn(self.read(affected_partitions).unionByName(updates_df)),
                load,
                affected_partitions,
            )

    def compact(self, max_folders: int = 1) -> None:
        """Compact the partitions that span more than ``max_folders`` data directories."""
        self._gather(list(self._current().folders), max_folders)

    def unused_folders(self) -> list[str]:
        """Return the directories of superseded or aborted writes, for a retention job to delete."""
        version = self._current()
        referenced_folders = [
            *version.folders,
            *(
                name
                for last_load in version.loads.values()
                for name in last_load["folders"]
            ),
        ]
        referenced_write_dirs = {name.split("/")[1] for name in referenced_folders}
        return [
            f"{self._folder.path}/data/{write_dir}"
            for write_dir in self._folder.names("data")
            if write_dir not in referenced_write_dirs
            and int(write_dir.partition("-")[0]) <= version.number
        ]

    def _gather(self, candidate_folders: list[str], max_folders: int) -> None:
        folders = self._known.folders
        folder_counts = Counter(folders[name] for name in candidate_folders)
        if folders_to_compact := {
            name
            for name in candidate_folders
            if folder_counts[folders[name]] > max_folders
        }:
            retained_folders = {
                name: partition
                for name, partition in folders.items()
                if name not in folders_to_compact
            }
            self._publish(
                self._scan(folders_to_compact),
                retained_folders,
                None,
                suffix=_COMPACTED_SUFFIX,
            )

    def _open(self, name: str) -> _TableVersion:
        return _TableVersion(**json.loads(self._folder.read_text(name)))

    def _count_versions(self) -> int:
        """Return the latest version number. Versions are contiguous, so binary search avoids a directory listing."""
        upper_bound = 1
        while self._folder.exists(_version_file_path(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self._folder.exists(_version_file_path(number)),
        )

    def _next_version_file(self) -> str:
        return _version_file_path(self._known.number + 1)

    def _current(self) -> _TableVersion:
        while self._folder.exists(self._next_version_file()):
            self._known = self._open(self._next_version_file())
        return self._known

    def _scan(
        self, folders: Collection[str], schema: dict[str, str] | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(to_ddl_schema(schema or self._known.columns))
        return reader.parquet(*(f"{self._folder.path}/{name}" for name in folders))

    def _write(self, df: DataFrame, suffix: str) -> dict[str, int]:
        write_dir = f"data/{self._known.number + 1:08}-{uuid.uuid4().hex[:8]}{suffix}"
        path = f"{self._folder.path}/{write_dir}"
        if self._known.partition_by is None:
            df.write.parquet(path)
            return {write_dir: 0}
        partitioned_df = repartition_for_write(
            df.withColumn("partition", expr(self._known.partition_by)), "partition"
        )
        partitioned_df.write.partitionBy("partition").parquet(path)
        partition_dirs = [
            entry
            for entry in self._folder.names(write_dir)
            if entry.startswith("partition=")
        ]
        return {
            f"{write_dir}/{entry}": int(entry.partition("=")[2])
            for entry in partition_dirs
        }

    def _publish(
        self,
        df: DataFrame,
        kept: dict[str, int],
        load: LoadId | None,
        check: Callable[[DataFrame], None] | None = None,
        suffix: str = "",
    ) -> list[str]:
        """Write ``df``, commit it with the ``kept`` directories as the next version, and return the new directories."""
        previous_version = self._known
        version_file = self._next_version_file()
        if kept:
            df = validate_schema(df, previous_version.columns, self._folder.path)
        schema = dict(df.dtypes)
        new_folders = self._write(df, suffix)
        if check:
            check(self._scan(new_folders, schema))
        loads = dict(previous_version.loads)
        if load:
            loads[load.source] = {"number": load.number, "folders": list(new_folders)}
        version = _TableVersion(
            previous_version.number + 1,
            schema,
            previous_version.partition_by,
            kept | new_folders,
            loads,
        )
        self._folder.create_text(version_file, json.dumps(asdict(version)))
        self._known = version
        return list(new_folders)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the versioned table at ``path`` with ``df`` and return the committed snapshot."""
    table = VersionedTable(df.sparkSession, path)
    table.replace(df)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the versioned table at ``path``."""
    return VersionedTable(spark, path).read()
