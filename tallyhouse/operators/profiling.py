"""Single-pass column profiling with one output row per column. Null, NaN, infinity and '' count as missing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.cleaning import missing_to_null
from tallyhouse.operators.skew import coalesce_to_large_partitions

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14
# The approximate median has a relative rank error of at most 1 / _MEDIAN_ACCURACY.
_MEDIAN_ACCURACY = 1000


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _aggregate_per_column(
    df: DataFrame, build_stats: Callable[[Column, StructField], list[Column]]
) -> DataFrame:
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            *build_stats(col(quoted(field.name)), field)
        )
        for field in df.schema
    ]
    return (
        missing_to_null(df)
        .agg(array(*column_stats).alias("rows"))
        .select(inline("rows"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, missing-value count and missing fraction (0 to 1)."""

    def build_stats(column: Column, field: StructField) -> list[Column]:
        missing_count = count("*") - count(column)
        return [
            lit(field.dataType.simpleString()).alias("data_type"),
            missing_count.alias("missing_rows"),
            try_divide(missing_count, count("*")).alias("missing_fraction"),
        ]

    return _aggregate_per_column(df, build_stats)


def sketch_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count, approximate distinct count and approximate median."""
    numeric_names = numeric_columns(df)

    def build_stats(column: Column, field: StructField) -> list[Column]:
        sketch = hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), _SKETCH_BITS
        )
        median = (
            percentile_approx(column, 0.5, _MEDIAN_ACCURACY)
            if field.name in numeric_names
            else lit(None)
        )
        return [
            count(column).alias("present_rows"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
            median.cast("double").alias("approx_median"),
        ]

    # A single task merges the sketches from every partition, so keep the partition count low.
    return _aggregate_per_column(coalesce_to_large_partitions(df), build_stats)
