"""Rates, rankings and totals over the daily case panel.

Death counts are imported as strings and parsed with `parse_count`. Rows with a null continent are
regional totals: they appear in rankings but are excluded from sums. Rows are not deduplicated.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallyhouse.functions.numbers import percent_of
from tallyhouse.functions.parsing import parse_count
from tallyhouse.functions.text import contains_ignore_case
from tallyhouse.functions.times import to_timestamp_ntz
from tallyhouse.operators.cleaning import nans_to_null
from tallyhouse.operators.skew import sort_rows
from tallyhouse.sources.inputs import read_input

DEFAULT_LOCATION = "United States"
DEFAULT_RUN_DATE = date(2024, 7, 1)


def with_numeric_counts(cases: DataFrame) -> DataFrame:
    """Parse the death counts as numbers and replace NaN with null."""
    parsed_counts = {name: parse_count(name) for name in ("total_deaths", "new_deaths")}
    return nans_to_null(cases).withColumns(parsed_counts)


def has_continent() -> Column:
    return col("continent").isNotNull()


def _read_case_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_numeric_counts(read_input(spark, data_dir, "daily_cases"))


def _build_daily_series(
    panel: DataFrame, location: str, *columns: Column | str
) -> DataFrame:
    matching_df = panel.filter(contains_ignore_case("location", location))
    return sort_rows(
        matching_df.select("location", "date", *columns), "location", "date"
    )


def _rank_locations(panel: DataFrame, run_date: date, metric_col: str) -> DataFrame:
    previous_day_df = panel.filter(
        col("date") == to_timestamp_ntz(run_date - timedelta(days=1))
    )
    percentage = percent_of(metric_col, "population").alias("percentage")
    return sort_rows(
        previous_day_df.select("location", "population", metric_col, percentage),
        desc("percentage"),
    )


def _new_count_aggregates() -> list[Column]:
    return [
        F.sum("new_cases").alias("total_cases"),
        F.sum("new_deaths").alias("total_deaths"),
    ]


def case_panel_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core columns of the raw case panel, sorted by location and date."""
    extract = read_input(spark, data_dir, "daily_cases").select(
        "location", "date", "total_cases", "new_cases", "total_deaths", "population"
    )
    return sort_rows(extract, "location", "date")


def case_fatality_rate(
    spark: SparkSession, data_dir: str, location: str = DEFAULT_LOCATION
) -> DataFrame:
    """Return deaths per 100 cases by date, for locations whose name contains ``location``."""
    rate = percent_of("total_deaths", "total_cases").alias("percentage")
    return _build_daily_series(
        _read_case_panel(spark, data_dir), location, "total_cases", "total_deaths", rate
    )


def infection_rate(
    spark: SparkSession, data_dir: str, location: str = DEFAULT_LOCATION
) -> DataFrame:
    """Return cases per 100 people by date, for locations whose name contains ``location``."""
    rate = percent_of("total_cases", "population").alias("percentage")
    return _build_daily_series(
        _read_case_panel(spark, data_dir), location, "population", "total_cases", rate
    )


def infection_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank locations by cases per 100 people on the day before ``run_date``."""
    return _rank_locations(_read_case_panel(spark, data_dir), run_date, "total_cases")


def death_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank locations by deaths per 100 people on the day before ``run_date``."""
    return _rank_locations(_read_case_panel(spark, data_dir), run_date, "total_deaths")


def peak_infection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's peak case count and infection rate, with one row per distinct population value."""
    peaks = (
        _read_case_panel(spark, data_dir)
        .groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("total_cases"),
            F.max(percent_of("total_cases", "population")).alias("percentage"),
        )
    )
    return peaks.orderBy(desc("percentage"), "location", "population")


def continent_peak_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank continents by the highest death count of any single location, not by the continent total."""
    by_continent = (
        _read_case_panel(spark, data_dir).filter(has_continent()).groupBy("continent")
    )
    return by_continent.agg(F.max("total_deaths").alias("peak_deaths")).orderBy(
        desc("peak_deaths"), "continent"
    )


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global case and death totals as a single row."""
    return (
        _read_case_panel(spark, data_dir)
        .filter(has_continent())
        .agg(*_new_count_aggregates())
    )


def daily_global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global new cases and deaths by date, with deaths per 100 cases."""
    daily_totals = (
        _read_case_panel(spark, data_dir)
        .filter(has_continent())
        .groupBy("date")
        .agg(*_new_count_aggregates())
    )
    return daily_totals.withColumn(
        "death_percentage", percent_of("total_deaths", "total_cases")
    ).orderBy("date")
