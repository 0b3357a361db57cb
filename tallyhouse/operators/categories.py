"""Dictionary-encode string columns, including high-cardinality ones, as sorted category codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.operators.skew import (
    MAX_BROADCAST_BYTES,
    find_skewed_groups,
    lookup_join,
)
from tallyhouse.session import materialize

MISSING_CODE = -1
# Hash table overhead per dictionary entry, excluding the value itself.
_ENTRY_BYTES = 96


def string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def build_category_dictionary(df: DataFrame) -> DataFrame:
    """Return ``(column_name, value, code)`` for each string column's distinct values, coded from 0 in code point order."""
    unpivoted_df = df.unpivot(
        [], [quoted(name) for name in string_columns(df)], "column_name", "value"
    )
    distinct_df = materialize(unpivoted_df.dropna().distinct())
    return with_row_number(distinct_df, ["column_name"], ["value"], "code").withColumn(
        "code", col("code") - 1
    )


def look_up_codes(
    df: DataFrame,
    columns: Sequence[str],
    dictionary_df: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Replace ``columns`` with the ``code`` matching their ``column_name`` and ``value``, or null if unmatched.

    The dictionary is scanned once per column and should be materialized. A column's entries are
    broadcast if their estimated size is small enough, and otherwise joined with skewed values salted.
    """
    entry_bytes = octet_length(col("value").cast("string")) + _ENTRY_BYTES
    bytes_by_column = dict(
        dictionary_df.groupBy("column_name").agg(F.sum(entry_bytes)).collect()
    )
    encoded_df = df
    for name in columns:
        codes_df = dictionary_df.filter(col("column_name") == name).select(
            col("value").alias(name), col("code").alias("_code")
        )
        if bytes_by_column.get(name, 0) <= max_broadcast_bytes:
            encoded_df = encoded_df.join(broadcast(codes_df), name, "left")
        else:
            # Hint a sort-merge join, since Spark might still broadcast based on the compressed file size.
            encoded_df = lookup_join(
                encoded_df,
                codes_df.hint("merge"),
                [name],
                heavy=find_skewed_groups(df, [name]),
            )
        encoded_df = encoded_df.withColumn(name, col("_code")).drop("_code")
    return encoded_df.select(*map(quoted, df.columns))


def encode_categories(df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Replace string columns with their codes from a stored dictionary. Null and unseen values map to -1."""
    columns = string_columns(df)
    return look_up_codes(df, columns, dictionary_df).fillna(
        MISSING_CODE, [quoted(name) for name in columns]
    )
