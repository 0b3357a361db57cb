"""Strict parsing of manually entered text into numbers and dates.

Spark's casts are too lenient for manual input (``12d``, ``2024-5``, stray tabs), so the text is
trimmed of spaces and validated against a regex first. The parsers are built as SQL strings so that
views and very wide projections can use them too. Invalid input yields null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted

DIGITS_PATTERN = r"\A[0-9]+\z"
SIGNED_DIGITS_PATTERN = r"\A[+-]?[0-9]+\z"
COUNT_PATTERN = r"\A[+-]?[0-9]{1,15}\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_PATTERN_BY_TYPE = {
    "bigint": SIGNED_DIGITS_PATTERN,
    "double": DECIMAL_PATTERN,
    "date": ISO_DATE_PATTERN,
}


def parse_count_sql(expr: str) -> str:
    """Build SQL that parses the SQL expression ``expr`` as a count. Blank text parses as 0."""
    return (
        f"CASE WHEN trim({expr}) = '' THEN 0L "
        f"WHEN trim({expr}) RLIKE r'{COUNT_PATTERN}' THEN CAST(trim({expr}) AS bigint) END"
    )


def parse_count(col_name: str) -> Column:
    """Parse a string column as a count. Blank text parses as 0."""
    return F.expr(parse_count_sql(quoted(col_name)))


def parse_cell_sql(expr: str, sql_type: str) -> str:
    """Build SQL that casts an already validated sheet cell to ``sql_type``. Strings are not trimmed."""
    return (
        f"IF(trim({expr}) = '', NULL, {expr})"
        if sql_type == "string"
        else f"try_cast({expr} AS {sql_type})"
    )


def try_parse_cell_sql(expr: str, sql_type: str) -> str:
    """Build SQL that validates a sheet cell and parses it as a ``bigint``, finite ``double`` or ``date``."""
    value = parse_cell_sql(expr, sql_type)
    is_valid = f"trim({expr}) RLIKE r'{_PATTERN_BY_TYPE[sql_type]}'"
    if sql_type == "double":
        is_valid += f" AND abs({value}) < double('inf')"
    return f"IF({is_valid}, {value}, NULL)"
