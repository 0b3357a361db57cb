"""Missing-value normalization, donor imputation and duplicate detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.functions.columns import quoted
from tallyhouse.functions.numbers import finite_or_null, nan_to_null
from tallyhouse.functions.text import empty_to_null
from tallyhouse.operators.ordered import OrderedGroups, running_count, running_min
from tallyhouse.operators.skew import join_on_keys, lookup_join, piece_rows

FLOATING_TYPES = ("double", "float")
# Rows per side of a tile in the donor candidate join; each tile outputs the square of this number.
_SIBLING_TILE_ROWS = 1000


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            name: nan_to_null(quoted(name))
            for name, sql_type in df.dtypes
            if sql_type in FLOATING_TYPES
        }
    )


def missing_to_null(df: DataFrame) -> DataFrame:
    """Normalize missing values by replacing NaN, infinity and empty strings with null."""
    cleaners = {
        "string": empty_to_null,
        **dict.fromkeys(FLOATING_TYPES, finite_or_null),
    }
    return df.withColumns(
        {
            name: cleaners[sql_type](quoted(name))
            for name, sql_type in df.dtypes
            if sql_type in cleaners
        }
    )


def find_donor_candidates(
    df: DataFrame, key: str, row_id: str, value_column: str
) -> DataFrame:
    """Pair each row missing ``value_column`` with the ``donor_id`` and ``donor_value`` of all other rows with its key.

    The output has one row per recipient and candidate, so it is intended for review only.
    `impute_from_donors` does not compute it.
    """
    recipients_df = df.filter(col(key).isNotNull() & col(value_column).isNull()).select(
        key, row_id
    )
    donors_df = df.filter(col(key).isNotNull()).select(
        key, col(row_id).alias("donor_id"), col(value_column).alias("donor_value")
    )
    tile_rows = min(_SIBLING_TILE_ROWS, piece_rows(df.sparkSession))
    return join_on_keys(recipients_df, donors_df, [key], tile_rows).filter(
        col(row_id) != col("donor_id")
    )


def impute_from_donors(
    df: DataFrame, key: str, row_id: str, value_column: str
) -> DataFrame:
    """Fill nulls in ``value_column`` from the non-null row with the same key and the lowest ``row_id``.

    ``donor_id`` records the source row. Rows with a null key are neither donors nor recipients.
    Only rows with a missing value are joined; the rest are not shuffled.
    """
    has_key = col(key).isNotNull()
    has_value = col(value_column).isNotNull()
    donors_df = (
        df.filter(has_key & has_value)
        .groupBy(key)
        .agg(F.min(struct(row_id, value_column)).alias("_donor"))
    )
    imputed_df = lookup_join(
        df.filter(has_key & ~has_value), donors_df, [key], spread_by=[row_id]
    )
    imputed_df = imputed_df.withColumns(
        {value_column: col("_donor")[value_column], "donor_id": col("_donor")[row_id]}
    )
    return df.filter(~has_key | has_value).unionByName(
        imputed_df.drop("_donor"), allowMissingColumns=True
    )


def find_duplicates(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return all rows except the one with the lowest ``row_id`` per group, adding ``row_num`` and ``kept_id``."""
    groups = OrderedGroups.of(df, keys, [row_id])
    numbered_df = groups.fold(
        row_num=running_count(), kept_id=running_min(row_id)
    ).rows()
    return numbered_df.filter(col("row_num") > 1)


def has_duplicates(df: DataFrame, keys: Sequence[str]) -> bool:
    return not df.groupBy(*keys).count().filter(col("count") > 1).isEmpty()
