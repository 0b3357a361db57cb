"""Helpers for dropping columns, deduplicating rows and selecting the top k."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    max_by,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName

_BUCKETS_PER_RANK = 200


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise ``ValueError`` if a column does not exist."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(f"no such columns: {', '.join(missing_columns)}")
    return df.drop(*columns)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group. Null keys are treated as equal.

    Spark keeps only the first row per group in each task before the shuffle, so skewed groups are
    reduced on the map side.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def top_k_distinct(
    df: DataFrame, measure: str, tie_breakers: Sequence[Column], k: int
) -> DataFrame:
    """Return the ``k`` distinct rows with the highest ``measure`` (nulls last), ranked in ``place``.

    Deduplicating the whole table would require a full shuffle. The maxima of the hash buckets are
    distinct values, so the k-th largest is a lower bound for the top k. Only rows at or above that
    threshold are deduplicated.
    """
    bucket = pmod(xxhash64(measure), lit(k * _BUCKETS_PER_RANK))
    bucket_maxima = (
        df.groupBy(bucket)
        .agg(F.max(measure).alias("peak"))
        .orderBy(desc("peak"))
        .limit(k)
    )
    threshold = bucket_maxima.agg(when(count("peak") == k, F.min("peak"))).scalar()
    order_by = [desc_nulls_last(measure), *tie_breakers]
    top_k_df = (
        df.filter(threshold.isNull() | (col(measure) >= threshold))
        .distinct()
        .orderBy(*order_by)
        .limit(k)
    )
    return top_k_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def latest_values(order_col: str, columns: Sequence[str]) -> list[Column]:
    """Build aggregates that take ``order_col`` and ``columns``, nulls included, from each group's latest row.

    Rows that tie on ``order_col`` must be exact duplicates.
    """
    return [
        F.max(order_col).alias(order_col),
        *(max_by(name, order_col).alias(name) for name in columns),
    ]
