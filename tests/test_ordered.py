import math
import re
from bisect import bisect_left, bisect_right
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, when

from tallyhouse.operators import ordered
from tallyhouse.operators.binning import bucketize_columns
from tallyhouse.operators.ordered import OrderedGroups, with_row_number
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("small_pieces")

# The first two group keys collide because nulls do not affect the hash.
GROUP_KEYS = [("hot", None), (None, "hot"), ("hot", None), (None, None)]


def create_grouped_df(spark, order_values, order_type):
    rng = Random(0)
    rows = [
        (
            *rng.choice([*GROUP_KEYS, ("cold", str(rng.randrange(40)))]),
            order,
            rng.choice([None, None, rng.randrange(99)]),
        )
        for order in order_values
    ]
    return spark.createDataFrame(
        rows, f"a string, b string, at {order_type}, value bigint"
    )


def test_running_aggregates_with_ties_match_native_window(spark):
    order_values = (
        [None, math.nan, -math.inf, -0.0, 0.0] * 20
        + [7.5] * 400
        + [float(n % 150) for n in range(500)]
    )
    df = create_grouped_df(spark, order_values, "double")
    groups = OrderedGroups.of(df, ["a", "b"], ["at"]).fold(
        total=ordered.running_sum("value"),
        most=ordered.running_max("value"),
        least=ordered.running_min("value"),
    )
    window = Window.partitionBy("a", "b").orderBy("at")
    expected = df.select(
        "*",
        F.sum("value").over(window).alias("total"),
        F.max("value").over(window).alias("most"),
        F.min("value").over(window).alias("least"),
    )
    assert groups.heavy
    assert_same_rows(groups.rows().toArrow(), expected.toArrow())


def test_preceding_aggregates_match_native_window_across_all_null_slices(spark):
    df = create_grouped_df(
        spark,
        [f"{prefix}{n}" for prefix in ('"', "\\", "é", "🎬") for n in range(250)],
        "string",
    )
    sparse_value = when(col("value") < 5, col("value"))
    groups = OrderedGroups.of(df, ["a", "b"], ["at"]).fold(
        last=ordered.previous_non_null(sparse_value),
        most=ordered.preceding_max(sparse_value),
    )
    preceding_window = (
        Window.partitionBy("a", "b")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumns(
        {
            "last": last(sparse_value, True).over(preceding_window),
            "most": F.max(sparse_value).over(preceding_window),
        }
    )
    assert groups.heavy
    assert_same_rows(groups.rows().toArrow(), expected.toArrow())


def test_window_partition_size_is_bounded_for_skewed_groups_and_ties(spark):
    df = spark.range(0, 6000, 1, 30).selectExpr(
        "'one' AS key", "IF(id % 2 = 0, 3000, id) AS at"
    )
    sliced_df = OrderedGroups.of(df, ["key"], ["at"]).df
    assert (
        sliced_df.groupBy("_slice", "_lane").count().agg(F.max("count")).first()[0]
        <= 100
    )


def test_unrepresentative_sample_does_not_affect_correctness(spark):
    groups = OrderedGroups.of(
        spark.range(500), [], ["id"], sample_from=spark.range(400, 9000)
    )
    assert collect_sorted_tuples(
        groups.fold(number=ordered.running_count()).rows()
    ) == [(n, n + 1) for n in range(500)]


@pytest.mark.parametrize("flood", [0, 3000])
def test_removes_duplicates_with_and_without_skew(spark, flood):
    df = spark.range(2000 + flood).selectExpr(
        "id >= 0 AS key", "IF(id < 2000, id % 1000, 77) AS at"
    )
    numbered_df = (
        OrderedGroups.of(df, ["key"], ["at"], drop_copies=True)
        .fold(number=ordered.running_count())
        .rows()
    )
    assert collect_sorted_tuples(numbered_df, "at", "number") == [
        (n, n + 1) for n in range(1000)
    ]
    assert bool(
        re.search(r"hashpartitioning\([^)]*at#", get_physical_plan(numbered_df))
    ) == bool(flood)


def test_unskewed_groups_use_native_window(spark):
    plan = get_physical_plan(
        with_row_number(
            spark.range(1000).selectExpr("id % 500 AS key", "id"), ["key"], ["id"]
        )
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("cut_count", [0, 1, 7, 8, 5000])
def test_bucket_indices_match_bisect(spark, cut_count):
    boundaries = list(range(0, 3 * cut_count, 3))
    values_df = spark.range(-2, 3 * cut_count + 2).selectExpr("id", "id AS place")
    bucketed_df = bucketize_columns(
        values_df, {"place": list(map(str, boundaries))}
    ).filter("place >= 0")
    assert collect_sorted_tuples(bucketed_df) == [
        (n, bisect_left(boundaries, n) + bisect_right(boundaries, n))
        for n in range(-2, 3 * cut_count + 2)
    ]
