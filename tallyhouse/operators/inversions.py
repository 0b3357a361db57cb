"""Count discordant pairs of points exactly, without enumerating the pairs.

Two points are discordant if one has the smaller ``x`` and the larger ``y``. A large point set is
range-partitioned into vertical strips, and separately into horizontal strips, each small enough for
one task. Every pair falls into one of three cases:

* Same vertical strip: the pair is counted within that strip.
* Otherwise, same horizontal strip: it is counted there, using the vertical strip ID as ``x``.
* Otherwise, the points are in grid cells that share neither strip. The cells form a much smaller
  point set, to which the same algorithm is applied recursively.
"""

import sys
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, zeroifnull

from tallyhouse.operators.ordered import sample_range_boundaries, with_slice_id
from tallyhouse.operators.skew import find_skewed_groups, piece_rows
from tallyhouse.session import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The strip size grows by this factor at each level, which guarantees termination for any input.
_STRIP_GROWTH = 2


def count_weighted_inversions(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> int:
    """Sum the weight products of the discordant pairs in one strip, in O(n log n) time.

    Points are sorted by ``x``, then radix-partitioned on the rank of ``y``, most significant bit first.
    Among points with the same higher bits, each one with a 0 is discordant with all earlier ones with a 1.
    """
    x_order = np.lexsort((y, x))
    ranks = np.unique(y, return_inverse=True)[1][x_order]
    weights = weights[x_order]
    overflow_safe_dtype = np.int64 if weights.sum() < 2**32 else object
    total = 0
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        is_bit_set = (ranks >> bit) & 1 == 1
        ones_before = np.cumsum(weights * is_bit_set) - weights * is_bit_set
        is_block_start = np.diff(ranks >> (bit + 1), prepend=-1) != 0
        ones_before -= np.maximum.accumulate(ones_before * is_block_start)
        total += int(
            np.dot(
                ones_before[~is_bit_set].astype(overflow_safe_dtype),
                weights[~is_bit_set].astype(overflow_safe_dtype),
            )
        )
        partition_order = np.argsort(is_bit_set, kind="stable")
        ranks = ranks[partition_order]
        weights = weights[partition_order]
    return total


def _count_strip_inversions(strip: pa.Table) -> pa.Table:
    count = count_weighted_inversions(
        *(strip[name].to_numpy() for name in ("x", "y", "weight"))
    )
    return pa.table(
        {
            "pair": strip["pair"][:1],
            "discordant": pa.array([Decimal(count)], pa.decimal128(38)),
        }
    )


def _assign_strips(
    points_df: DataFrame, family_id: int, strip: str, x_column: str
) -> DataFrame:
    return points_df.selectExpr(
        "pair",
        f"{family_id} AS family",
        f"{strip} AS strip",
        f"double({x_column}) AS x",
        "y",
        "weight",
    )


def count_discordant_pairs(points_df: DataFrame) -> DataFrame:
    """Compute the ``discordant`` count per ``pair`` from its distinct ``x``, ``y`` points and their ``weight``.

    ``points_df`` is scanned several times and should be materialized.
    """
    strip_dfs = []
    rows_per_strip = piece_rows(points_df.sparkSession)
    while skewed_groups := find_skewed_groups(points_df, ["pair"], rows_per_strip):
        bucketed_df = points_df
        for strip_column, order_by in (
            ("vertical", ["x", "y"]),
            ("horizontal", ["y", "x"]),
        ):
            sliced_df = with_slice_id(
                bucketed_df,
                strip_column,
                ["pair"],
                order_by,
                skewed_groups,
                sample_range_boundaries(points_df, ["pair"], order_by, skewed_groups),
            )
            bucketed_df = sliced_df.withColumn(
                strip_column, zeroifnull(shiftright(strip_column, 1))
            )
        strip_dfs.append(_assign_strips(bucketed_df, len(strip_dfs), "vertical", "x"))
        skewed_df = bucketed_df.filter(skewed_groups.holds(["pair"]))
        strip_dfs.append(
            _assign_strips(skewed_df, len(strip_dfs), "horizontal", "vertical")
        )
        grid_cells = skewed_df.groupBy(
            "pair", col("vertical").alias("x"), col("horizontal").alias("y")
        )
        points_df = materialize(grid_cells.agg(F.sum("weight").alias("weight")))
        rows_per_strip = rows_per_strip * _STRIP_GROWTH
    strip_dfs.append(_assign_strips(points_df, len(strip_dfs), "0", "x"))
    grouped_strips = reduce(DataFrame.unionByName, strip_dfs).groupBy(
        "pair", "family", "strip"
    )
    counts_df = grouped_strips.applyInArrow(
        _count_strip_inversions, "pair int, discordant decimal(38,0)"
    )
    return counts_df.groupBy("pair").agg(F.sum("discordant").alias("discordant"))
