"""Loading, profiling and preparing the film dataset.

Null, NaN, infinity and empty strings are treated as missing, and monetary values are truncated to
integers. The dataset has no primary key, so duplicate rows are kept unless a job states otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from tallyhouse.functions.numbers import truncate_to_long
from tallyhouse.functions.text import year_prefix
from tallyhouse.operators.categories import build_category_dictionary, encode_categories
from tallyhouse.operators.cleaning import missing_to_null
from tallyhouse.operators.profiling import profile_columns, sketch_columns
from tallyhouse.operators.relational import top_k_distinct
from tallyhouse.operators.skew import sort_rows
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.csv_files import load_csv
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.schemas import MOVIES
from tallyhouse.sources.stored import write_table


def prepare_films(movies: DataFrame) -> DataFrame:
    """Convert missing values to null, truncate monetary values and add the release date prefix as ``yearcorrect``."""
    return missing_to_null(movies).withColumns(
        {
            "budget": truncate_to_long("budget"),
            "gross": truncate_to_long("gross"),
            "yearcorrect": year_prefix("released"),
        }
    )


def read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_films(read_input(spark, data_dir, "movies"))


def encode_films(films: DataFrame, output_dir: str) -> DataFrame:
    """Write the category ``dictionary`` and use it to label-encode the string columns."""
    return encode_categories(
        films, write_table(build_category_dictionary(films), f"{output_dir}/dictionary")
    )


def load_film_csv(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load film CSV files into the typed ``movies`` table, quarantining bad records in ``malformed``."""
    output_dir = resolve_output_dir(spark, output_dir)
    return load_csv(
        spark,
        csv_path,
        MOVIES,
        f"{output_dir}/movies",
        f"{output_dir}/malformed",
        missing_to_null,
    )


def movie_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and missing-value rate of each film column."""
    return profile_columns(read_input(spark, data_dir, "movies"))


def movie_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and medians of all film columns, for sizing dictionaries and plots."""
    return sketch_columns(read_input(spark, data_dir, "movies"))


def movie_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared films, deduplicated and sorted by descending revenue."""
    return sort_rows(read_films(spark, data_dir).distinct(), desc("gross"))


def top_grossing_movies(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the highest-grossing distinct films, ranked in ``place``."""
    key_columns = ["title", "released", "company", "budget"]
    films = read_films(spark, data_dir).select(*key_columns, "gross")
    return top_k_distinct(
        films, "gross", [asc_nulls_last(name) for name in key_columns], places
    )


def movie_category_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode the prepared films' string columns in sorted order, -1 if missing. Writes the ``dictionary``."""
    return encode_films(
        read_films(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
