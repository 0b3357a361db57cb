"""Skew-tolerant window functions: running totals, row numbers and lags over ordered groups.

A standard window sends each group to a single task. Here, skewed groups are first range-partitioned
into slices at sampled boundaries. The window runs within each slice, and the contribution of earlier
slices is joined in from a summary with one row per slice. Other groups are not split, and if no group
is skewed the plan is a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    last,
    least,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, to_column
from tallyhouse.functions.numbers import add_present
from tallyhouse.functions.times import MICROSECOND_FORMATS, is_session_start
from tallyhouse.operators.binning import bucketize_columns
from tallyhouse.operators.skew import (
    SAMPLES_PER_SPLIT,
    SkewedGroups,
    Sample,
    find_skewed_groups,
    group_hash,
    get_shuffle_task_count,
)
from tallyhouse.session import materialize


def _sort_key(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return struct(group_hash(keys).alias("_group"), *order_by)


def sample_range_boundaries(
    source: DataFrame | Sample,
    keys: Sequence[str],
    order_by: Sequence[str],
    skewed_groups: SkewedGroups,
) -> list[str]:
    """Sample ascending range boundaries for the skewed groups, one per split. Long runs of ties yield duplicates.

    The boundaries become literals in the plan, so a retried task assigns every row to the same slice.
    """
    fraction = min(1.0, SAMPLES_PER_SPLIT / skewed_groups.rows_per_piece)
    sample_df = (
        Sample.of(source).thinned(fraction, seed=1).filter(skewed_groups.holds(keys))
    )
    sort_keys_df = sample_df.select(_sort_key(keys, order_by).alias("at"))
    boundaries_df = (
        sort_keys_df.withColumn(
            "rank", row_number().over(Window.partitionBy("at._group").orderBy("at"))
        )
        .filter(col("rank") % min(SAMPLES_PER_SPLIT, skewed_groups.rows_per_piece) == 0)
        .select("at._group", "rank", to_json("at", MICROSECOND_FORMATS))
    )
    return [boundary for _, _, boundary in sorted(boundaries_df.collect())]


def with_slice_id(
    df: DataFrame,
    output_column: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    skewed_groups: SkewedGroups,
    boundaries: Sequence[str],
) -> DataFrame:
    """Add a slice ID that increases with ``order_by`` within each skewed group and is null for other groups.

    Rows equal to a boundary get their own odd-numbered slice.
    """
    keyed_df = df.withColumn(
        output_column, when(skewed_groups.holds(keys), _sort_key(keys, order_by))
    )
    return bucketize_columns(keyed_df, {output_column: list(dict.fromkeys(boundaries))})


class WindowFrame(Enum):
    """The window frame: either all preceding rows, or all rows through the current row and its ties."""

    EARLIER = auto()
    THROUGH_TIES = auto()

    def of(self, window: WindowSpec) -> WindowSpec:
        if self is WindowFrame.EARLIER:
            return window.rowsBetween(Window.unboundedPreceding, -1)
        return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate that can be computed per slice and then merged.

    ``combine`` merges the partial results of an earlier and a later slice. For order-dependent
    aggregates, ``summarize`` replaces ``aggregate`` outside a window and also receives the sort key.
    """

    value: Column
    frame: WindowFrame
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    summarize: Callable[[Column, Column], Column] | None = None

    def of_slice(self, sort_key: Column) -> Column:
        return (
            self.summarize(self.value, sort_key)
            if self.summarize
            else self.aggregate(self.value)
        )


def running_sum(value: ColumnOrName) -> WindowAggregate:
    """Return the cumulative sum through the current row and its ties; null until the first non-null value."""
    return WindowAggregate(
        to_column(value), WindowFrame.THROUGH_TIES, F.sum, add_present
    )


def running_count() -> WindowAggregate:
    """Return the cumulative count, which equals the 1-based row number if the ordering has no ties."""
    return running_sum(lit(1))


def running_max(value: ColumnOrName) -> WindowAggregate:
    """Return the cumulative maximum through the current row and its ties."""
    return WindowAggregate(to_column(value), WindowFrame.THROUGH_TIES, F.max, greatest)


def running_min(value: ColumnOrName) -> WindowAggregate:
    """Return the cumulative minimum through the current row and its ties."""
    return WindowAggregate(to_column(value), WindowFrame.THROUGH_TIES, F.min, least)


def preceding_max(value: ColumnOrName) -> WindowAggregate:
    """Return the maximum value before the current row. The ordering must have no ties."""
    return WindowAggregate(to_column(value), WindowFrame.EARLIER, F.max, greatest)


def previous_non_null(value: ColumnOrName) -> WindowAggregate:
    """Return the last non-null value before the current row. The ordering must have no ties."""
    return WindowAggregate(
        to_column(value),
        WindowFrame.EARLIER,
        aggregate=lambda values: last(values, ignorenulls=True),
        combine=lambda earlier, later: coalesce(later, earlier),
        summarize=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``. Chained `fold` calls share one shuffle.

    >>> groups = OrderedGroups.of(readings, ["device_id"], ["seq"])
    >>> groups.fold(reading_no=running_count(), previous_cm=previous_non_null("distance_cm")).rows()
    """

    df: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    heavy: SkewedGroups
    # The window partition columns, and whether the rows are already partitioned by them.
    parts: Sequence[str]
    shuffled: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sample_from: DataFrame | Sample | None = None,
        drop_copies: bool = False,
    ) -> "OrderedGroups":
        """Detect skew and plan the slices. Null keys form a group; empty ``keys`` make the whole table one group.

        ``sample_from`` is a cheaper DataFrame with a similar distribution of keys and sort values, such
        as the inputs of the join that produces ``df``. Passing it marks ``df`` as expensive, so ``df`` is
        materialized before slicing, since both the slices and their summary scan it. ``drop_copies``
        deduplicates on ``keys`` and ``order_by``, which adds a shuffle only if duplicates are very frequent.
        """
        sample_source = df if sample_from is None else sample_from
        skewed_groups = find_skewed_groups(sample_source, keys)
        boundaries = (
            sample_range_boundaries(sample_source, keys, order_by, skewed_groups)
            if skewed_groups
            else []
        )
        has_many_ties = len(set(boundaries)) < len(boundaries)
        partition_columns = list(keys)
        if drop_copies and has_many_ties:
            df = df.dropDuplicates([*keys, *order_by])
        if skewed_groups and sample_from is not None:
            df = materialize(df)
        if skewed_groups:
            df = with_slice_id(df, "_slice", keys, order_by, skewed_groups, boundaries)
            partition_columns.append("_slice")
        if skewed_groups and not drop_copies:
            # Slices containing only ties get their results entirely from the summary, so they
            # can be salted across tasks no matter how large they are.
            df = df.withColumn("_lane", when(_is_tie_slice(), spark_partition_id()))
            partition_columns.append("_lane")
        groups = cls(df, keys, order_by, skewed_groups, partition_columns)
        if drop_copies and not has_many_ties:
            return replace(
                groups,
                df=groups._in_parts().dropDuplicates([*partition_columns, *order_by]),
                shuffled=True,
            )
        return groups

    def fold(self, **aggregates: WindowAggregate) -> "OrderedGroups":
        """Add a column for each window aggregate. Later calls may reference columns added by earlier ones."""
        window = Window.partitionBy(*self.parts).orderBy(*self.order)
        df = self._in_parts().withColumns(
            {
                name: agg.aggregate(agg.value).over(agg.frame.of(window))
                for name, agg in aggregates.items()
            }
        )
        return replace(
            self,
            df=self._carry_into(df, aggregates) if self.heavy else df,
            shuffled=True,
        )

    def sessions(
        self,
        output_column: str,
        label: ColumnOrName,
        time_column: str,
        previous_time: WindowAggregate,
        gap_seconds: int,
    ) -> DataFrame:
        """Sessionize the rows, writing the ``label`` of each session's first row to ``output_column``.

        A new session starts when ``time_column`` is more than ``gap_seconds`` after the result of the
        ``previous_time`` aggregate. Labels must increase with the sort order.
        """
        start_label = when(
            is_session_start(time_column, "_since", gap_seconds), to_column(label)
        )
        return (
            self.fold(_since=previous_time)
            .fold(**{output_column: running_max(start_label)})
            .rows()
            .drop("_since")
        )

    def rows(self) -> DataFrame:
        return self.df.drop("_slice", "_lane")

    def _in_parts(self) -> DataFrame:
        if self.shuffled or not self.parts:
            return self.df
        if not self.heavy:
            return self.df.repartition(*self.parts)
        # An explicit partition count stops AQE from coalescing slices that look small because they compress well.
        return self.df.repartition(
            get_shuffle_task_count(self.df.sparkSession), *self.parts
        )

    def _carry_into(
        self, windowed_df: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        # Struct equality is null-safe, so groups with null keys still match in the join.
        join_key = struct(*self.keys, "_slice")
        summary_df = (
            self.df.filter(self.heavy.holds(self.keys))
            .groupBy("_slice", *self.keys)
            .agg(
                *(
                    agg.of_slice(struct(*self.order)).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        prefixes = struct(
            *(
                self._carried(col(name), agg).alias(name)
                for name, agg in aggregates.items()
            )
        )
        prefixes_df = summary_df.select(
            join_key.alias("_slice_id"), prefixes.alias("_carried")
        )
        merged_columns = {}
        for name, agg in aggregates.items():
            prefix = col("_carried")[name]
            merged_columns[name] = when(_is_tie_slice(), prefix).otherwise(
                agg.combine(prefix, col(name))
            )
        # Safe to broadcast: the summary has about two rows per boundary, and the number of boundaries is capped.
        joined_df = windowed_df.join(
            broadcast(prefixes_df), join_key == col("_slice_id"), "left"
        )
        return joined_df.withColumns(merged_columns).drop("_slice_id", "_carried")

    def _carried(self, slice_result: Column, agg: WindowAggregate) -> Column:
        """Return the prefix aggregate to merge into a slice's rows, given that slice's own ``slice_result``."""
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        prefix = agg.aggregate(slice_result).over(WindowFrame.EARLIER.of(window))
        if agg.frame is WindowFrame.EARLIER:
            return prefix
        return when(_is_tie_slice(), agg.combine(prefix, slice_result)).otherwise(
            prefix
        )


def _is_tie_slice() -> Column:
    return col("_slice") % 2 == 1


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str = "row_num",
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must have no ties."""
    return (
        OrderedGroups.of(df, keys, order_by)
        .fold(**{output_column: running_count()})
        .rows()
    )
