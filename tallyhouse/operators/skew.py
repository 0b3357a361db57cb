"""Skew detection, and joins, sorts and writes that split skewed groups across tasks.

Sampling only affects how work is partitioned. Results never depend on the sample.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, quoted, unique_column_name
from tallyhouse.session import materialize

ROWS_PER_SPLIT_CONF = "spark.tallyhouse.pieceRows"
DEFAULT_ROWS_PER_SPLIT = 50_000
SAMPLES_PER_SPLIT = 20
# Cap on the number of splits. Beyond it, splits grow larger than the configured size.
MAX_PIECES = 32_768
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
SMALL_INPUT_BYTES = 16 * 1024 * 1024
MAX_TASK_BYTES = 2 * 1024 * 1024 * 1024

# Spark's size estimate for a row with a single long column.
_LONG_ROW_BYTES = 16
# Splits are hash-partitioned, so each task needs many of them to balance the load.
_SPLITS_PER_TASK = 16
# Cap the task count because Spark estimates an input of unknown size at Long.MaxValue bytes.
_MAX_TASKS = 1 << 30


def piece_rows(spark: SparkSession) -> int:
    """Return the configured minimum number of rows per split."""
    return int(spark.conf.get(ROWS_PER_SPLIT_CONF, str(DEFAULT_ROWS_PER_SPLIT)))


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys)) or 0})"


def group_hash(keys: Sequence[str]) -> Column:
    return expr(_hash_sql(keys))


def _is_in_groups(keys: Sequence[str], key_hashes: Iterable[int]) -> Column:
    return expr(
        f"{_hash_sql(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)})"
    )


@dataclass(frozen=True)
class SkewedGroups:
    """Split counts for skewed groups, by key hash. Each split has about ``rows_per_piece`` rows."""

    pieces: dict[int, int]
    rows_per_piece: int

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def holds(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true for rows in a skewed group."""
        return _is_in_groups(keys, self.pieces)

    def piece_count(self, keys: Sequence[str]) -> Column:
        """Return the number of splits for a row's group, or 1 if the group is not skewed.

        Counts are rounded up to a power of two, so a few set lookups cover any number of groups.
        """
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.pieces.items():
            hashes_by_count[1 << (count - 1).bit_length()].append(key_hash)
        split_count = when(~self.holds(keys), 1)
        for count, key_hashes in hashes_by_count.items():
            split_count = split_count.when(_is_in_groups(keys, key_hashes), count)
        return split_count


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``df.explain("cost")``."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _input_bytes(df: DataFrame) -> int:
    """Sum the sizes of the plan's leaf nodes. The estimate for ``df`` itself multiplies the sides of each join."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a shuffle."""
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    return max(
        spark.sparkContext.defaultParallelism,
        *(int(spark.conf.get(name) or 1) for name in conf_keys),
    )


@dataclass(frozen=True)
class Sample:
    """A table's ``rows`` sampled at fraction ``rate``, reusable for several estimates of its key distribution."""

    rows: DataFrame
    rate: float = 1.0

    @classmethod
    def of(cls, source: "DataFrame | Sample") -> "Sample":
        return source if isinstance(source, Sample) else cls(source)

    @classmethod
    def take(cls, df: DataFrame, columns: Sequence[str]) -> "Sample":
        """Scan ``columns`` once and materialize a sample large enough to plan splits. Small inputs are used as is."""
        full_sample = cls(df.select(*columns))
        rows_per_split = piece_rows(df.sparkSession)
        if full_sample.stands_for_at_most(rows_per_split):
            return full_sample
        rate = min(1.0, SAMPLES_PER_SPLIT / rows_per_split)
        return cls(materialize(full_sample.thinned(rate, seed=2)), rate)

    def stands_for_at_most(self, max_rows: int) -> bool:
        """Check whether the source table has at most ``max_rows`` rows, using plan statistics to avoid a job."""
        single_column_df = self.rows.select(lit(0).cast("long"))
        return (
            min(_estimated_bytes(single_column_df), _input_bytes(single_column_df))
            <= self.rate * max_rows * _LONG_ROW_BYTES
        )

    def thinned(self, rate: float, seed: int) -> DataFrame:
        """Downsample to a fraction ``rate`` of the source table."""
        return self.rows.sample(fraction=min(1.0, rate / self.rate), seed=seed)

    def union(self, other: "Sample") -> "Sample":
        rate = min(self.rate, other.rate)
        return Sample(
            self.thinned(rate, seed=3).unionByName(other.thinned(rate, seed=3)), rate
        )


def find_skewed_groups(
    source: DataFrame | Sample, keys: Sequence[str], max_rows: int | None = None
) -> SkewedGroups:
    """Estimate which groups should be split from a small sample of the key columns.

    A group is skewed if it has more than ``max_rows`` rows or, by default, if it exceeds both the
    split size and a quarter of the average rows per task. Sampling is skipped for inputs no larger
    than about one split, and for streaming inputs, which cannot be sampled.
    """
    sample = Sample.of(source)
    spark = sample.rows.sparkSession
    rows_per_split = max_rows or piece_rows(spark)
    if sample.rows.isStreaming or sample.stands_for_at_most(rows_per_split):
        return SkewedGroups({}, rows_per_split)
    rate = min(sample.rate, SAMPLES_PER_SPLIT / rows_per_split)
    group_sizes = dict(
        sample.thinned(rate, seed=0)
        .select(group_hash(keys).alias("group"))
        .rollup("group")
        .agg((F.count("*") / rate).alias("size"))
        .filter(col("size") > rows_per_split)
        .orderBy(desc("size"), "group")
        .limit(1 + MAX_PIECES)
        .collect()
    )
    total_rows = group_sizes.pop(None, 0)
    rows_per_task = 0 if max_rows else total_rows / get_shuffle_task_count(spark)
    group_sizes = {
        key_hash: size
        for key_hash, size in group_sizes.items()
        if size > rows_per_task / 4
    }
    rows_per_split = math.ceil(
        max(
            rows_per_split,
            rows_per_task / _SPLITS_PER_TASK,
            sum(group_sizes.values()) / MAX_PIECES,
        )
    )
    return SkewedGroups(
        {
            key_hash: math.ceil(size / rows_per_split)
            for key_hash, size in group_sizes.items()
            if size > rows_per_split
        },
        rows_per_split,
    )


def _assign_salt(
    heavy: SkewedGroups, keys: Sequence[str], spread_by: Sequence[str]
) -> Column:
    # The input partition ID spreads exact duplicates across salts and, unlike a random number, stays
    # the same when a failed task is retried.
    return pmod(
        F.hash(spark_partition_id(), *map(quoted, spread_by)), heavy.piece_count(keys)
    )


def _explode_salts(heavy: SkewedGroups, keys: Sequence[str]) -> Column:
    return explode(sequence(lit(0), heavy.piece_count(keys) - 1))


def _check_key_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``TypeError`` if a join key has different types on the two sides.

    Equal values of different types hash differently, so the sides would disagree on which keys are skewed.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"join key {key} is {left_types[key]} on one side and {right_types[key]} on the other"
            )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = (),
    heavy: SkewedGroups | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table of any size that has at most one row per key.

    Fact rows with a skewed key are salted, and the matching lookup row is replicated for every salt.
    ``spread_by`` names columns that vary within a key, which balances the splits. Pass ``heavy`` if
    the skewed groups can be detected on a cheaper input than ``facts``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    _check_key_types(facts, lookup, keys)
    if heavy is None:
        heavy = find_skewed_groups(facts, keys)
    if not heavy:
        return facts.join(lookup, list(keys), how)
    salt_col = unique_column_name("salt", facts, lookup)
    facts = facts.withColumn(salt_col, _assign_salt(heavy, keys, spread_by))
    lookup = lookup.withColumn(salt_col, _explode_salts(heavy, keys))
    return facts.join(lookup, [*keys, salt_col], how).drop(salt_col)


def is_broadcastable(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Check whether ``df`` fits the broadcast row and byte limits. Bytes are measured on rows serialized as JSON."""
    row_sizes = df.select(octet_length(to_json(struct("*"))).alias("width")).limit(
        max_rows + 1
    )
    row_count, total_bytes = row_sizes.agg(F.count("*"), F.sum("width")).first()
    return row_count <= max_rows and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def make_dimension_joiner(
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable `dimension_join` for multiple fact tables, measuring the dimension only once."""
    if is_broadcastable(dimension, max_broadcast_rows):
        return lambda facts: facts.join(broadcast(dimension), list(keys), how)
    return lambda facts: lookup_join(facts, dimension, keys, how)


def dimension_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join to a dimension table, using a broadcast join if its measured size is small and a salted join otherwise."""
    return make_dimension_joiner(dimension, keys, how, max_broadcast_rows)(facts)


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int | None = None,
    samples: Sequence[Sample] | None = None,
) -> DataFrame:
    """Perform a many-to-many inner equi-join that handles skew on either or both sides.

    Skewed keys are salted so that their matches are split into tiles of about ``tile_rows`` rows from
    each side. Pass ``samples`` to reuse existing samples of the two sides.
    """
    _check_key_types(left, right, keys)
    left_skew, right_skew = (
        find_skewed_groups(side, keys, tile_rows) for side in samples or (left, right)
    )
    left_columns = left.columns
    right_columns = right.columns
    salt_cols = []
    if left_skew:
        left = left.withColumn("_tile_row", _assign_salt(left_skew, keys, left_columns))
        right = right.withColumn("_tile_row", _explode_salts(left_skew, keys))
        salt_cols.append("_tile_row")
    if right_skew:
        right = right.withColumn(
            "_tile_column", _assign_salt(right_skew, keys, right_columns)
        )
        left = left.withColumn("_tile_column", _explode_salts(right_skew, keys))
        salt_cols.append("_tile_column")
    if salt_cols:
        # Spark plans by input size, so it would broadcast or coalesce tiles with small inputs but large join output.
        left, right = (
            side.repartition(
                get_shuffle_task_count(side.sparkSession), *keys, *salt_cols
            )
            for side in (left, right)
        )
        right = right.hint("merge")
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def sort_rows(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort globally, breaking ties by input partition ID so that a skewed sort key can span multiple tasks."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores ahead of expensive per-row work."""
    if _input_bytes(df) > SMALL_INPUT_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def coalesce_to_large_partitions(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` for work with a large partial aggregate per task, keeping tasks small enough to retry cheaply."""
    return df.coalesce(
        max(
            get_shuffle_task_count(df.sparkSession),
            min(_input_bytes(df) // MAX_TASK_BYTES, _MAX_TASKS),
        )
    )


def repartition_for_write(df: DataFrame, name: str) -> DataFrame:
    """Repartition by column ``name`` to write few files per value while splitting skewed values across tasks.

    Small inputs skip the rebalance hint, which would leave a single task writing every file sequentially.
    """
    if _input_bytes(df) <= SMALL_INPUT_BYTES:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, name)
    return df.hint("rebalance", name)
