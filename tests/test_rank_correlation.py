from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.operators.correlation import correlation_pairs
from tallyhouse.operators.inversions import count_weighted_inversions
from tallyhouse.operators.rank_correlation import (
    count_row_pairs,
    kendall,
    kendall_approx,
    spearman,
)
from tallyhouse.operators.regression import linear_fit
from tests.support import collect_sorted_tuples


def brute_force_kendall_tau(x, y):
    dx, dy = (
        np.sign(np.subtract.outer(np.asarray(values), np.asarray(values)))
        for values in (x, y)
    )
    untied_product = np.abs(dx).sum() * np.abs(dy).sum()
    return (dx * dy).sum() / np.sqrt(untied_product) if untied_product else None


def test_statistics_match_known_values_and_exclude_rows_with_nulls(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 2), (2, 1), (2, 4), (5, 9), (NULL, 3) AS points(x, y)"
    )
    assert correlation_pairs(df).where(
        "feature_a < feature_b"
    ).first().r == pytest.approx(0.919255, abs=1e-6)
    assert spearman(df).first().rho == pytest.approx(0.632456, abs=1e-6)
    assert collect_sorted_tuples(kendall(df)) == [
        ("x", "y", 4, 4, 1, pytest.approx(0.547723, abs=1e-6))
    ]
    assert linear_fit(df, "x", "y").first()[1:3] == pytest.approx(
        (1.888889, -0.722222), abs=1e-6
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 6),
            st.integers(0, 20),
            st.sampled_from([1, 2, 7, 2**31, 2**40]),
        )
    )
)
def test_inversion_count_matches_brute_force(points):
    expected = sum(
        w1 * w2
        for (x1, y1, w1), (x2, y2, w2) in combinations(points, 2)
        if (x1 - x2) * (y1 - y2) < 0
    )
    assert (
        count_weighted_inversions(*np.array(points, dtype=np.int64).reshape(-1, 3).T)
        == expected
    )


def test_tau_is_exact_across_multiple_partitioning_levels(spark, small_pieces):
    rng = np.random.default_rng(1)
    x = np.where(rng.random(1500) < 1 / 3, 0, rng.normal(size=1500))
    y = np.round(x + rng.normal(size=1500), 2)
    result = kendall(spark.createDataFrame(pd.DataFrame({"x": x, "y": y}))).first()
    assert result.tau == pytest.approx(brute_force_kendall_tau(x, y), abs=1e-12)


def test_pair_counts_stay_exact_beyond_64_bits(spark):
    weight = 10**13 + 1
    points_df = spark.sql(
        f"SELECT 0 AS pair, *, {weight} AS weight FROM VALUES (1D, 1D), (2D, 3D), (3D, 2D) AS t(x, y)"
    )
    counts = count_row_pairs(points_df).first()
    assert (counts.concordant, counts.discordant, counts.tau) == (
        2 * weight**2,
        weight**2,
        pytest.approx(1 / 3),
    )


def test_approximate_tau_falls_back_to_exact_when_complete_rows_share_one_bin(spark):
    df = spark.range(20_000).selectExpr(
        "id AS x", "IF(id BETWEEN 5 AND 9, -id, NULL) AS y"
    )
    assert collect_sorted_tuples(kendall_approx(df)) == [
        ("x", "y", 5, pytest.approx(-1))
    ]
