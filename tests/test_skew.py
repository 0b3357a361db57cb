from contextlib import contextmanager

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators import skew
from tallyhouse.operators.categories import build_category_dictionary, look_up_codes
from tallyhouse.operators.skew import (
    dimension_join,
    find_skewed_groups,
    join_on_keys,
    lookup_join,
    sort_rows,
)
from tallyhouse.session import materialize
from tests.support import get_physical_plan, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("small_pieces")


@contextmanager
def settings(spark, values):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs shuffle like large ones."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


@pytest.fixture
def facts(spark):
    return spark.range(3000).selectExpr(
        "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN id ELSE 7 END AS key", "id"
    )


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_split_count_is_bounded_for_skewed_groups(facts, monkeypatch):
    assert len(find_skewed_groups(facts, ["key"]).pieces) == 2
    monkeypatch.setattr(skew, "MAX_PIECES", 10)
    assert sum(find_skewed_groups(facts, ["key"]).pieces.values()) <= 12


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join_and_balances_partitions(
    spark, plain_shuffles, facts, how
):
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS found")
    joined_df = lookup_join(facts, lookup_df, ["key"], how, spread_by=["id"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        facts.join(lookup_df, "key", how)
    )
    assert get_max_partition_fraction(joined_df) < 0.3


def test_join_balances_partitions_when_key_is_skewed_on_both_sides(
    spark, plain_shuffles
):
    left_df = spark.range(400).selectExpr("IF(id < 200, 0, id % 50) AS key", "id AS a")
    right_df = spark.range(300).selectExpr("id div 200 AS key", "id AS b")
    joined_df = join_on_keys(left_df, right_df, ["key"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert get_max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("join", [lookup_join, join_on_keys])
def test_rejects_mismatched_join_key_types(spark, facts, join):
    with pytest.raises(TypeError, match="bigint on one side and int on the other"):
        join(facts, spark.sql("SELECT 7 AS key"), ["key"])


def test_dimension_is_broadcast_only_within_row_limit(spark, plain_shuffles, facts):
    dimension_df = spark.range(100).selectExpr("id AS key", "-id AS found")
    broadcast_join_df, shuffle_join_df = (
        dimension_join(facts, dimension_df, ["key"], max_broadcast_rows=row_limit)
        for row_limit in (100, 99)
    )
    assert "Broadcast" in get_physical_plan(
        broadcast_join_df
    ) and "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert collect_sorted_tuples(broadcast_join_df) == collect_sorted_tuples(
        shuffle_join_df
    )


def test_sort_distributes_identical_rows_across_partitions(spark, plain_shuffles):
    assert (
        get_max_partition_fraction(
            sort_rows(
                spark.range(0, 4000, 1, 16).selectExpr("least(id, 5) AS key"), "key"
            )
        )
        < 0.3
    )


def test_repartition_for_write_splits_skewed_key_unless_input_is_small(
    spark, monkeypatch
):
    df = spark.range(0, 16_000, 1, 16).selectExpr("id >= 0 AS day", "id")
    assert get_max_partition_fraction(skew.repartition_for_write(df, "day")) == 1
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 1000)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100"}):
        assert get_max_partition_fraction(skew.repartition_for_write(df, "day")) < 0.3


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10_000])
def test_category_codes_follow_code_point_order_with_either_join_strategy(
    spark, max_broadcast_bytes
):
    texts = ["b", "B", None, "a", "🎬", "Ａ"] + ["b"] * 100
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    encoded_df = look_up_codes(
        df, ["text"], materialize(build_category_dictionary(df)), max_broadcast_bytes
    )
    assert [code for _, code in collect_sorted_tuples(encoded_df)] == [
        2,
        0,
        None,
        1,
        4,
        3,
    ] + [2] * 100
