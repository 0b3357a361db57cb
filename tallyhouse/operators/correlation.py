"""Pearson correlation between all numeric columns, using pairwise-complete rows."""

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    broadcast,
    col,
    count,
    covar_pop,
    lit,
    posexplode_outer,
    rint,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, quoted
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.profiling import numeric_columns
from tallyhouse.sources.inputs import create_literal_df

_PAIR_COLUMNS = {"feature_a": "string", "feature_b": "string", "pair": "int"}


def has_variation(value: ColumnOrName) -> Column:
    """Aggregate function: check for at least two distinct values. A nonzero variance could be rounding error."""
    return F.min(value) < F.max(value)


def correlation_from_moments(
    covariance: Column, variance_x: Column, variance_y: Column
) -> Column:
    """Compute the correlation from its moments, clamped to [-1, 1], or null if it is undefined."""
    r = finite_or_null(try_divide(covariance, sqrt(variance_x) * sqrt(variance_y)))
    return when(F.abs(r) > 1, signum(r)).otherwise(r)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: compute Pearson's r, or null if either input is constant. Inputs must be non-null."""
    return when(
        has_variation(x) & has_variation(y),
        correlation_from_moments(covar_pop(x, y), var_pop(x), var_pop(y)),
    )


def cast_to_finite_doubles(columns: Iterable[str]) -> list[Column]:
    return [
        finite_or_null(col(quoted(name)).cast("double")).alias(name) for name in columns
    ]


def pair_index[Position: (int, Column)](
    first: Position, second: Position, num_columns: int
) -> Position:
    """Encode two column positions as a single row-major index."""
    return first * num_columns + second


def explode_column_pairs(
    df: DataFrame, columns: Sequence[str], with_self: bool = False
) -> DataFrame:
    """Explode each row into one ``pair``, ``x``, ``y`` row per column pair where both values are present.

    Aggregating by pair keeps the generated code small regardless of the number of columns.
    """
    values_df = df.select(array(*cast_to_finite_doubles(columns)).alias("values"))
    x_df = values_df.select(
        "values", posexplode_outer("values").alias("a", "x")
    ).filter(col("x").isNotNull())
    xy_df = x_df.select("a", "x", posexplode_outer("values").alias("b", "y"))
    a, b = col("a"), col("b")
    pairs_df = xy_df.filter((a <= b if with_self else a < b) & col("y").isNotNull())
    return pairs_df.select(pair_index(a, b, len(columns)).alias("pair"), "x", "y")


def attach_pair_names(
    results_df: DataFrame, columns: Sequence[str], positions: Iterable[tuple[int, int]]
) -> DataFrame:
    """Join results keyed by ``pair`` to the column names of each pair in ``positions``, defaulting ``n`` to 0."""
    rows = [
        (columns[a], columns[b], pair_index(min(a, b), max(a, b), len(columns)))
        for a, b in positions
    ]
    # Safe to broadcast: there is at most one result per column pair.
    named_df = create_literal_df(results_df.sparkSession, rows, _PAIR_COLUMNS).join(
        broadcast(results_df), "pair", "left"
    )
    return named_df.drop("pair").fillna({"n": 0})


def correlation_pairs(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute ``n`` and ``r`` for every ordered pair ``feature_a``, ``feature_b``, including self-pairs."""
    columns = columns or numeric_columns(df)
    grouped_pairs = explode_column_pairs(df, columns, with_self=True).groupBy("pair")
    results_df = grouped_pairs.agg(count("*").alias("n"), pearson("x", "y").alias("r"))
    named_df = attach_pair_names(
        results_df, columns, product(range(len(columns)), repeat=2)
    )
    return named_df.withColumn(
        "r", when(col("feature_a") == col("feature_b"), rint("r")).otherwise(col("r"))
    )


def correlation_matrix(pairs_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot correlation pairs into a square matrix with a row and a column for each of ``columns``."""
    pivot_exprs = [
        F.max(when(col("feature_b") == name, col("r"))).alias(name) for name in columns
    ]
    matrix_df = pairs_df.groupBy(col("feature_a").alias("feature")).agg(*pivot_exprs)
    return matrix_df.orderBy(array_position(lit(list(columns)), col("feature")))


def sort_by_correlation(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.orderBy(asc_nulls_last("r"), "feature_a", "feature_b")


def filter_strong_pairs(pairs_df: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs whose signed ``r`` exceeds ``threshold``, in ascending order of ``r``."""
    return sort_by_correlation(pairs_df.filter(col("r") > threshold).drop("n"))
