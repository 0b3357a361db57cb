"""Film revenue analysis: correlations and linear regression of revenue on budget."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.correlation import (
    correlation_matrix,
    correlation_pairs,
    filter_strong_pairs,
    sort_by_correlation,
)
from tallyhouse.operators.profiling import numeric_columns, profile_columns
from tallyhouse.operators.rank_correlation import kendall, kendall_approx, spearman
from tallyhouse.operators.regression import confidence_band, linear_fit, scatter_bins
from tallyhouse.plans.films.preparation import (
    encode_films,
    load_film_csv,
    prepare_films,
    read_films,
)
from tallyhouse.session import materialize, resolve_output_dir, run_concurrently
from tallyhouse.sources.stored import write_table


def numeric_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric film columns, for a heat map."""
    films = read_films(spark, data_dir)
    return correlation_matrix(correlation_pairs(films), numeric_columns(films))


def mixed_correlation_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, sorted ascending. Strings are label-encoded."""
    encoded_df = encode_films(
        read_films(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return sort_by_correlation(correlation_pairs(encoded_df))


def mixed_correlation_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the Pearson correlation matrix of all film columns, for a heat map. Strings are label-encoded."""
    encoded_df = encode_films(
        read_films(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return correlation_matrix(correlation_pairs(encoded_df), encoded_df.columns)


def spearman_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations of the numeric film columns, which are robust to outliers such as blockbusters."""
    return spearman(read_films(spark, data_dir))


def kendall_budget_gross(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the exact Kendall's tau-b of budget and revenue, with concordant and discordant pair counts.

    The ``kendall`` output table stores the counts as exact decimals. The returned DataFrame casts them
    to 64-bit integers, which can overflow to null from about 4.3 billion films.
    """
    kendall_df = kendall(read_films(spark, data_dir), ["budget", "gross"])
    written_df = write_table(
        kendall_df, f"{resolve_output_dir(spark, output_dir)}/kendall"
    )
    pair_counts = [
        col(name).try_cast("bigint").alias(name)
        for name in ("concordant", "discordant")
    ]
    return written_df.select("n", *pair_counts, "tau")


def kendall_correlations_approx(
    spark: SparkSession, data_dir: str, tolerance: float = 0.02
) -> DataFrame:
    """Approximate Kendall's tau-b for every pair of numeric film columns, to within ``tolerance``."""
    return kendall_approx(read_films(spark, data_dir), tolerance=tolerance)


def budget_gross_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of revenue on budget across all films."""
    return linear_fit(read_films(spark, data_dir), "budget", "gross")


def company_budget_gross_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of revenue on budget per company. Films with a null company form their own group."""
    return linear_fit(read_films(spark, data_dir), "budget", "gross", ["company"])


def budget_gross_confidence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the regression of revenue on budget at 100 budget values, with a 95% bootstrap confidence band."""
    return confidence_band(read_films(spark, data_dir), "budget", "gross")


def budget_gross_bins(
    spark: SparkSession,
    data_dir: str,
    budget_width: int = 10_000_000,
    gross_width: int = 50_000_000,
) -> DataFrame:
    """Count films per budget and revenue bin, for a binned scatter plot."""
    bin_counts = scatter_bins(
        read_films(spark, data_dir), "budget", "gross", budget_width, gross_width
    )
    return bin_counts.withColumnRenamed("count", "films")


def find_revenue_drivers(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Load film CSV files and return the column pairs, strings included, with correlation above ``threshold``.

    Writes the loaded table, its category dictionary, the column ``profile``, the full
    ``correlation_matrix`` and the ``strong_pairs`` table.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    movies = load_film_csv(spark, csv_path, output_dir)
    encoded_df = encode_films(prepare_films(movies), output_dir)
    pairs = materialize(correlation_pairs(encoded_df))
    strong_pairs, *_ = run_concurrently(
        spark,
        lambda: write_table(
            filter_strong_pairs(pairs, threshold), f"{output_dir}/strong_pairs"
        ),
        lambda: write_table(
            correlation_matrix(pairs, encoded_df.columns),
            f"{output_dir}/correlation_matrix",
        ),
        lambda: write_table(profile_columns(movies), f"{output_dir}/profile"),
    )
    return sort_by_correlation(strong_pairs)
