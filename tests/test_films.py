import math

import numpy as np
import pandas as pd
import pytest

from tallyhouse.plans import films
from tallyhouse.plans.films import sql
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.stored import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_input_rows,
    parametrize_jobs,
    read_input_rows,
    run_sql,
    collect_sorted_tuples,
)
from tests.test_rank_correlation import brute_force_kendall_tau


def load_encoded_films(data_dir):
    return run_sql(sql.ENCODED_FILMS, data_dir).to_pandas().astype(float)


@parametrize_jobs(
    {
        films.movie_column_profile: sql.COLUMN_PROFILE,
        films.movie_prepare: sql.PREPARED_FILMS,
        films.top_grossing_movies: sql.TOP_GROSSING,
        films.movie_category_encoding: sql.ENCODED_FILMS,
        films.numeric_correlation_matrix: sql.NUMERIC_CORRELATION_MATRIX,
        films.mixed_correlation_matrix: sql.MIXED_CORRELATION_MATRIX,
        films.mixed_correlation_pairs: sql.CORRELATION_PAIRS,
        films.spearman_correlations: sql.SPEARMAN_CORRELATIONS,
        films.kendall_budget_gross: sql.BUDGET_GROSS_TAU,
        films.budget_gross_fit: sql.BUDGET_GROSS_REGRESSION,
        films.company_budget_gross_fit: sql.COMPANY_REGRESSIONS,
        films.budget_gross_bins: sql.BUDGET_GROSS_BINS,
    }
)
def test_job_matches_reference_sql(compare_on_every_input, job, query):
    compare_on_every_input(job, query)


def test_csv_pipeline_writes_all_output_tables(spark, data_dir, tmp_path):
    write_csv(read_input(spark, data_dir, "movies"), f"{tmp_path}/csv")
    strong_pairs_df = films.find_revenue_drivers(
        spark, f"{tmp_path}/csv", f"{tmp_path}/out"
    )
    assert_matches_sql(strong_pairs_df, sql.STRONG_PAIRS, data_dir)
    assert strong_pairs_df.toPandas()["r"].is_monotonic_increasing
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/out/movies"), sql.TYPED_FILMS, data_dir
    )
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/out/profile"), sql.COLUMN_PROFILE, data_dir
    )
    assert read_table(spark, f"{tmp_path}/out/correlation_matrix").toPandas().shape == (
        12,
        13,
    )


def test_prepared_films_are_sorted_by_gross_descending(spark, awkward_dir):
    gross = films.movie_prepare(spark, awkward_dir).toArrow()["gross"]
    assert (
        gross.to_pylist()
        == run_sql(sql.PREPARED_FILMS, awkward_dir)["gross"].to_pylist()
    )


def test_top_grossing_fills_remaining_ranks_with_null_gross_films(spark, tmp_path):
    rows = [{"title": "b"}, {"title": "a"}, {}, *[{"title": "z", "gross": -3.9}] * 9]
    top_df = films.top_grossing_movies(
        spark, append_input_rows(tmp_path, "movies", rows)
    )
    assert collect_sorted_tuples(top_df, "place", "title", "gross") == [
        (1, "z", -3),
        (2, "a", None),
        (3, "b", None),
        (4, None, None),
    ]


def test_approximate_profile_is_within_tolerance(spark, data_dir):
    movies = run_sql(sql.TYPED_FILMS, data_dir).to_pandas()
    profile = films.movie_profile_approx(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(movies)
    for name, non_null_count, distinct_count, median in profile:
        values = movies[name].dropna()
        assert non_null_count == len(values)
        assert distinct_count == pytest.approx(values.nunique(), rel=0.05, abs=2)
        if values.empty or values.dtype == object:
            assert median is None
        else:
            assert (values == median).any()
            assert max((values < median).mean(), (values > median).mean()) <= 0.51


def test_approximate_kendall_tau_is_within_tolerance(spark, data_dir):
    movies = load_encoded_films(data_dir)
    estimates = films.kendall_correlations_approx(spark, data_dir).collect()
    assert len(estimates) == 15
    for a, b, n, tau in estimates:
        complete_pairs = movies[[a, b]].dropna()
        exact_tau = brute_force_kendall_tau(complete_pairs[a], complete_pairs[b])
        assert n == len(complete_pairs)
        assert tau == (
            None if exact_tau is None else pytest.approx(exact_tau, abs=0.02)
        )


@pytest.fixture
def three_films_dir(tmp_path):
    return append_input_rows(
        tmp_path,
        "movies",
        [{"budget": x, "gross": y} for x, y in [(1, 5), (2, 1), (6, 9)]],
    )


@pytest.mark.parametrize(
    "tables", ["three_films_dir", "awkward_dir", "sample_dir", "large_sample_dir"]
)
def test_confidence_band_matches_numpy_bootstrap(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    x, y = load_encoded_films(data_dir)[["budget", "gross"]].dropna().to_numpy().T
    rng = np.random.default_rng(0)
    resamples = (rng.integers(len(x), size=len(x)) for _ in range(3000))
    coefficients = np.array(
        [
            np.polyfit(x[indices], y[indices], 1)
            for indices in resamples
            if np.ptp(x[indices]) > 0
        ]
    )

    band = films.budget_gross_confidence_band(spark, data_dir).toPandas()

    assert list(band["point"]) == list(range(100))
    np.testing.assert_allclose(band["budget"], np.linspace(x.min(), x.max(), 100))
    np.testing.assert_allclose(
        band["fitted_gross"], np.polyval(np.polyfit(x, y, 1), band["budget"])
    )
    predictions = coefficients[:, :1] * band["budget"].to_numpy() + coefficients[:, 1:]
    for name, quantiles in {
        "lower_gross": (0.005, 0.06),
        "upper_gross": (0.94, 0.995),
    }.items():
        lower, upper = np.quantile(predictions, quantiles, axis=0)
        assert band[name].between(lower - 1e-9, upper + 1e-9).all()


def test_confidence_band_is_independent_of_row_order_and_file_layout(
    spark, large_sample_dir, tmp_path
):
    rows = read_input_rows(large_sample_dir, "movies")[::-1]
    for file_index in range(3):
        append_input_rows(tmp_path, "movies", rows[file_index::3])
    data_dirs = large_sample_dir, str(tmp_path)
    assert_same_rows(
        *(
            films.budget_gross_confidence_band(spark, data_dir).toArrow()
            for data_dir in data_dirs
        )
    )


def test_kendall_stores_pair_counts_as_decimals(spark, three_films_dir, tmp_path):
    result_df = films.kendall_budget_gross(spark, three_films_dir, f"{tmp_path}/out")
    stored_df = read_table(spark, f"{tmp_path}/out/kendall").select(
        "concordant", "discordant"
    )
    assert collect_sorted_tuples(result_df) == [
        (3, 2, 1, pytest.approx(1 / 3))
    ] and collect_sorted_tuples(stored_df) == [(2, 1)]
    assert all(sql_type.startswith("decimal(38") for _, sql_type in stored_df.dtypes)


def test_correlation_pairs_are_sorted_ascending_with_nulls_last(spark, three_films_dir):
    correlations = [
        row.r for row in films.mixed_correlation_pairs(spark, three_films_dir).collect()
    ]
    assert correlations == pytest.approx(
        [16 / math.sqrt(14 * 32)] * 2 + [1, 1] + [None] * 140
    )


def test_confidence_band_is_empty_without_two_distinct_budgets(
    spark, tmp_path, sample_dir
):
    data_dir = append_input_rows(
        tmp_path, "movies", [{"budget": 5.1, "gross": 1}, {"budget": 5.9, "gross": 2}]
    )
    band_df = films.budget_gross_confidence_band(spark, data_dir)
    assert band_df.isEmpty()
    assert (
        band_df.dtypes == films.budget_gross_confidence_band(spark, sample_dir).dtypes
    )


def load_eligible_movies(data_dir):
    movies = pd.DataFrame(read_input_rows(data_dir, "movies"))
    measures = movies[["budget", "votes", "gross"]]
    return movies[
        ((measures > 0) & (measures < math.inf)).all(axis=1) & movies["year"].notna()
    ]


def test_revenue_model_beats_budget_and_votes_baseline_on_holdout(spark, sample_dir):
    def build_design_matrix(movies):
        return np.column_stack(
            [np.ones(len(movies)), np.log(movies["budget"]), np.log(movies["votes"])]
        )

    train = load_eligible_movies(sample_dir).query("year < 2018")
    weights = np.linalg.lstsq(build_design_matrix(train), np.log(train["gross"]))[0]
    holdout = films.gross_revenue_model(spark, sample_dir).toPandas()
    assert len(holdout) == len(load_eligible_movies(sample_dir)) - len(train)
    log_gross = np.log(holdout["gross"])
    assert np.linalg.norm(
        np.log(holdout["predicted_gross"]) - log_gross
    ) < np.linalg.norm(build_design_matrix(holdout) @ weights - log_gross)


def test_revenue_model_ignores_holdout_labels_and_can_be_reloaded(
    spark, awkward_dir, tmp_path
):
    predictions = films.gross_revenue_model(
        spark, awkward_dir, f"{tmp_path}/out"
    ).toPandas()["predicted_gross"]
    assert len(predictions) == len(
        load_eligible_movies(awkward_dir).query("year >= 2018")
    )
    assert predictions.between(0, math.inf, inclusive="neither").all()

    rows = read_input_rows(awkward_dir, "movies")
    holdout_rows = [
        rows[index] | {"gross": 1.0}
        for index in load_eligible_movies(awkward_dir).query("year >= 2018").index
    ]
    train_rows = [row for row in rows if row["year"] and row["year"] < 2018]
    retrained_df = films.gross_revenue_model(
        spark, append_input_rows(tmp_path / "all", "movies", train_rows + holdout_rows)
    )
    holdout_dir = append_input_rows(tmp_path / "newer", "movies", holdout_rows)
    reloaded_df = films.predict_with_revenue_model(
        spark, holdout_dir, f"{tmp_path}/out/model"
    )
    for result_df in (retrained_df, reloaded_df):
        np.testing.assert_allclose(
            sorted(result_df.toPandas()["predicted_gross"]),
            sorted(predictions),
            rtol=1e-6,
        )


@pytest.mark.parametrize("older_films", [0, 1])
def test_revenue_model_with_zero_or_one_training_rows(spark, tmp_path, older_films):
    film = {"budget": 10, "votes": 10, "gross": 30}
    data_dir = append_input_rows(
        tmp_path,
        "movies",
        [film | {"year": 2000}] * older_films + [film | {"year": 2020}],
    )
    predictions = collect_sorted_tuples(
        films.gross_revenue_model(spark, data_dir), "predicted_gross"
    )
    assert predictions == [pytest.approx((30,))] * older_films
