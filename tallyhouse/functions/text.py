"""String comparison, splitting and recoding expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    instr,
    lit,
    lower,
    nullif,
    rtrim,
    size,
    split,
    substr,
    substring_index,
    try_element_at,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, to_column


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(to_column(text), lit(""))


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether ``text`` contains ``substring``, ignoring case. The match is literal, not a pattern."""
    return lower(text).contains(lower(lit(substring)))


def equals_normalized(text: ColumnOrName, other: str) -> Column:
    """Compare for equality, ignoring case and trailing spaces as desktop databases do."""
    return lower(rtrim(text)) == lower(rtrim(lit(other)))


def recode(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace values using ``mapping``, ignoring case and trailing spaces. Unmatched values are unchanged."""
    replacements = [
        when(equals_normalized(text, old), new) for old, new in mapping.items()
    ]
    return coalesce(*replacements, to_column(text))


def split_first(text: ColumnOrName, separator: str = ",") -> tuple[Column, Column]:
    """Return the text before and after the first separator, or the whole text and null if there is none."""
    position = instr(text, separator)
    return substring_index(text, separator, 1), when(
        position > 0, substr(text, position + len(separator))
    )


def pieces(text: ColumnOrName) -> Column:
    """Split the text on commas and periods, keeping empty parts."""
    return split(text, "[,.]")


def split_from_right(text: ColumnOrName, count: int, max_parts: int) -> list[Column]:
    """Return the last ``count`` parts of the text, in their original order and untrimmed.

    Missing and empty parts are null. Text with more than ``max_parts`` parts is too ambiguous to
    split and yields all nulls.
    """
    parts = pieces(text)
    return [
        when(size(parts) <= max_parts, empty_to_null(try_element_at(parts, lit(index))))
        for index in range(-count, 0)
    ]


def year_prefix(date_text: ColumnOrName) -> Column:
    """Return the first four characters, which are the year in a year-first date string."""
    return F.substring(date_text, 1, 4)
