import pytest

from tallyhouse.llm.membership import KeyFilter
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("words", "most_strangers"), [(1, 98_000), (250, 4_500), (None, 5)]
)
def test_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, words, most_strangers
):
    df = spark.range(100_000).selectExpr(
        "id AS `odd.key`", "'mine' AS _slot", "'mine' AS _bits"
    )
    key_filter = KeyFilter.of(df.filter("`odd.key` % 50 = 0"), "odd.key", words)
    candidates_df = key_filter.possible_members(df)
    keys = set(candidates_df.toArrow()["odd.key"].to_pylist())
    assert keys >= set(range(0, 100_000, 50)) and len(keys) <= 2_000 + most_strangers
    assert key_filter.certain_strangers(df).count() == 100_000 - len(keys)
    assert (
        candidates_df.columns == df.columns
        and key_filter.table.count() <= key_filter.words
    )


def test_filter_uses_broadcast_join_without_shuffle(spark):
    plan = get_physical_plan(
        KeyFilter.of(spark.range(10), "id")
        .stored()
        .possible_members(spark.range(1_000))
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_empty_filter_matches_no_rows(spark):
    assert (
        KeyFilter.of(spark.range(0), "id").possible_members(spark.range(10)).collect()
        == []
    )
