"""Parsing and scoring of ranks in a selected questionnaire cell, which holds either ``text`` or a ``number``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    rint,
    split,
    split_part,
    transform,
    trim,
    when,
)

from tallyhouse.functions.parsing import DIGITS_PATTERN, SIGNED_DIGITS_PATTERN

# Ranks below LOW_BELOW score negative points for an option; ranks above HIGH_ABOVE score positive points.
LOW_BELOW, HIGH_ABOVE = 6, 10
SIGNED_POINTS = 5


def _parse_number(text: Column, pattern: str) -> Column:
    return when(trim(text).rlike(pattern), text.cast("double"))


def parse_integer_rank(
    text: Column, number: Column, first: Column | int, last: Column | int
) -> Column:
    """Return the rank if the cell holds a single integer between ``first`` and ``last`` inclusive, else null."""
    rank = coalesce(number, _parse_number(text, DIGITS_PATTERN))
    return when(rank.between(first, last) & (rank == rint(rank)), rank.cast("int"))


def band_points(
    text: Column, number: Column, first: Column | int, last: Column | int
) -> Column:
    """Score a rank as ``last + 1 - rank`` if it is between ``first`` and ``last`` inclusive, else 0."""
    return coalesce(last + 1 - parse_integer_rank(text, number, first, last), lit(0))


def parse_number_list(text: Column, number: Column) -> Column:
    """Parse a comma-separated cell into an array of numbers, with null for each invalid item."""
    parsed_items = transform(
        split(text, ","), lambda item: _parse_number(item, SIGNED_DIGITS_PATTERN)
    )
    return coalesce(parsed_items, array(number))


def _rank_to_signed_points(rank: Column) -> Column:
    return (
        when(rank < LOW_BELOW, -SIGNED_POINTS)
        .when(rank > HIGH_ABOVE, SIGNED_POINTS)
        .otherwise(0)
    )


def signed_points(text: Column, number: Column) -> Column:
    """Return the signed points for a number, or their sum over a list's first two items. Other text scores 0."""
    first, second = (
        _parse_number(split_part(text, lit(","), lit(n)), SIGNED_DIGITS_PATTERN)
        for n in (1, 2)
    )
    return when(
        text.contains(","),
        _rank_to_signed_points(first) + _rank_to_signed_points(second),
    ).otherwise(_rank_to_signed_points(number))
