"""Spearman and Kendall rank correlation between columns, using pairwise-complete rows."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, count_if, expr, when

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.binning import bucketize_columns
from tallyhouse.operators.categories import look_up_codes
from tallyhouse.operators.correlation import (
    cast_to_finite_doubles,
    correlation_from_moments,
    attach_pair_names,
    pair_index,
    explode_column_pairs,
    pearson,
)
from tallyhouse.operators.inversions import count_discordant_pairs
from tallyhouse.operators.ordered import OrderedGroups, running_sum
from tallyhouse.operators.profiling import numeric_columns
from tallyhouse.operators.skew import coalesce_to_large_partitions
from tallyhouse.session import materialize
from tallyhouse.sources.inputs import create_literal_df


def _to_weighted_points(pairs_df: DataFrame) -> DataFrame:
    """Return the distinct ``x``, ``y`` points of each column pair, with their row count as ``weight``."""
    return materialize(
        pairs_df.groupBy("pair", "x", "y").agg(count("*").alias("weight"))
    )


def _with_feature_names(results_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return attach_pair_names(results_df, columns, combinations(range(len(columns)), 2))


def _build_rank_dictionary(numeric_df: DataFrame) -> DataFrame:
    """Map each column's distinct values to their average rank among the rows where each other column is non-null.

    Ranks start at 0.5 and are stored in the ``code`` array in column order.
    """
    columns = numeric_df.columns
    flag_names = [f"with_{position}" for position in range(len(columns))]
    not_null_flags = [
        col(quoted(name)).isNotNull().alias(flag)
        for name, flag in zip(columns, flag_names)
    ]
    unpivoted_df = (
        numeric_df.select("*", *not_null_flags)
        .unpivot(flag_names, None, "column_name", "value")
        .dropna()
    )
    counts_df = unpivoted_df.groupBy("column_name", "value").agg(
        *(count_if(flag).alias(flag) for flag in flag_names)
    )
    groups = OrderedGroups.of(materialize(counts_df), ["column_name"], ["value"])
    cumulative_df = groups.fold(
        **{f"through_{flag}": running_sum(flag) for flag in flag_names}
    ).rows()
    ranks = array(*(expr(f"through_{flag} - {flag} / 2") for flag in flag_names))
    return materialize(
        cumulative_df.select("column_name", "value", ranks.alias("code"))
    )


def spearman(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute ``n`` and Spearman's ``rho`` for each column pair. Tied values get their average rank.

    Only distinct values are ranked, and each column is sorted once for all of its pairs.
    """
    columns = columns or numeric_columns(df)
    numeric_df = df.select(*cast_to_finite_doubles(columns))
    ranks_df = look_up_codes(numeric_df, columns, _build_rank_dictionary(numeric_df))
    pairs_sql = ", ".join(
        f"({pair_index(a, b, len(columns))} AS pair, {quoted(columns[a])}[{b}] AS x, {quoted(columns[b])}[{a}] AS y)"
        for a, b in combinations(range(len(columns)), 2)
    )
    pairs_df = ranks_df.selectExpr(f"inline(array({pairs_sql}))").dropna()
    return _with_feature_names(
        pairs_df.groupBy("pair").agg(
            count("*").alias("n"), pearson("x", "y").alias("rho")
        ),
        columns,
    )


def _num_row_pairs(row_count: Column) -> Column:
    """Return ``row_count`` choose 2 as a decimal, since it overflows 64 bits above about four billion rows."""
    row_count = row_count.cast("decimal(18,0)")
    return (row_count * (row_count - 1) / 2).cast("decimal(37,0)")


def count_row_pairs(points_df: DataFrame, is_range: Column | None = None) -> DataFrame:
    """Count concordant, discordant and tied row pairs and compute ``tau`` from each column pair's weighted points.

    For binned points, ``is_range`` indicates whether a ``value`` may represent several distinct numbers;
    ``unsure_x`` and ``unsure_y`` then count the ties that may be artifacts of binning.
    """
    unpivoted_df = points_df.unpivot(["pair", "weight"], ["x", "y"], "side", "value")
    ties_df = unpivoted_df.groupBy("pair", "side", "value").agg(
        _num_row_pairs(F.sum("weight")).alias("ties")
    )
    tie_aggs = []
    for side in ("x", "y"):
        ties = when(col("side") == side, col("ties")).otherwise(0)
        tie_aggs.append(F.sum(ties).alias(f"tied_{side}"))
        if is_range is not None:
            tie_aggs.append(
                F.sum(when(is_range, ties).otherwise(0)).alias(f"unsure_{side}")
            )
    totals_df = points_df.groupBy("pair").agg(
        F.sum("weight").alias("n"),
        F.sum(_num_row_pairs(col("weight"))).alias("tied_both"),
    )
    # Safe to broadcast: each DataFrame has one row per column pair.
    counts_df = reduce(
        lambda left, right: left.join(broadcast(right), "pair"),
        [
            totals_df,
            ties_df.groupBy("pair").agg(*tie_aggs),
            count_discordant_pairs(points_df),
        ],
    )
    untied_x, untied_y = (
        _num_row_pairs(col("n")) - col(f"tied_{side}") for side in ("x", "y")
    )
    concordant = untied_x - col("tied_y") + col("tied_both") - col("discordant")
    tau = correlation_from_moments(
        (concordant - col("discordant")).cast("double"), untied_x, untied_y
    )
    return counts_df.withColumns(
        {
            "untied_x": untied_x,
            "untied_y": untied_y,
            "concordant": concordant,
            "tau": tau,
        }
    )


def kendall(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute ``n``, the ``concordant`` and ``discordant`` counts (as decimals) and exact tau-b per column pair."""
    columns = columns or numeric_columns(df)
    counts_df = count_row_pairs(_to_weighted_points(explode_column_pairs(df, columns)))
    named_df = _with_feature_names(
        counts_df.select("pair", "n", "concordant", "discordant", "tau"), columns
    )
    return named_df.fillna(0, ["concordant", "discordant"])


def _assign_quantile_bins(numeric_df: DataFrame, num_bins: int) -> DataFrame:
    """Replace each value with its quantile bin. Odd bins hold a single value, so frequent values stay exact."""
    probabilities = [i / num_bins for i in range(1, num_bins)]
    quantiles = numeric_df.approxQuantile(
        [quoted(name) for name in numeric_df.columns], probabilities, 0.25 / num_bins
    )
    boundaries = [
        [repr(boundary) for boundary in sorted(set(column_quantiles))]
        for column_quantiles in quantiles
    ]
    return bucketize_columns(numeric_df, dict(zip(numeric_df.columns, boundaries)))


def _tau_error_bound(counts: Row) -> float:
    """Return an upper bound on the binned tau's error, assuming every ambiguous tie is an artifact of binning."""
    ambiguous_ties = float(counts.unsure_x + counts.unsure_y)
    if counts.tau is None:
        return math.inf if ambiguous_ties else 0.0
    min_denominator = math.sqrt(counts.untied_x) * math.sqrt(counts.untied_y)
    max_denominator = math.sqrt(counts.untied_x + counts.unsure_x) * math.sqrt(
        counts.untied_y + counts.unsure_y
    )
    return ambiguous_ties / min_denominator + abs(counts.tau) * (
        1 - min_denominator / max_denominator
    )


def kendall_approx(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    tolerance: float = 0.02,
    num_bins: int = 256,
) -> DataFrame:
    """Compute ``n`` and a ``tau`` within ``tolerance`` of Kendall's tau-b for each column pair.

    Each task pre-aggregates its rows on a grid of quantile bins, so shuffle size does not grow with the table.
    The grid also gives an error bound; pairs whose bound exceeds ``tolerance`` fall back to the exact computation.
    """
    columns = columns or numeric_columns(df)
    numeric_df = coalesce_to_large_partitions(
        df.select(*cast_to_finite_doubles(columns))
    )
    grid_df = _to_weighted_points(
        explode_column_pairs(_assign_quantile_bins(numeric_df, num_bins), columns)
    )
    estimates = count_row_pairs(grid_df, is_range=col("value") % 2 == 0).collect()
    accepted_rows = [
        (row.pair, row.n, row.tau)
        for row in estimates
        if _tau_error_bound(row) <= tolerance
    ]
    results_df = create_literal_df(
        df.sparkSession, accepted_rows, {"pair": "int", "n": "bigint", "tau": "double"}
    )
    if fallback_pairs := [
        row.pair for row in estimates if _tau_error_bound(row) > tolerance
    ]:
        points_df = _to_weighted_points(
            explode_column_pairs(df, columns).filter(col("pair").isin(fallback_pairs))
        )
        results_df = results_df.unionByName(
            count_row_pairs(points_df).select(*results_df.columns)
        )
    return _with_feature_names(results_df, columns)
