"""Array expressions with no built-in Spark equivalent."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    transform,
)

Combine = Callable[[Column, Column], Column]

_SCAN_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), lambda x: body(x))[0]


def _scan_by_appending(values: Column, initial: Column, combine: Combine) -> Column:
    return aggregate(
        values,
        F.array(initial),
        lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
    )


def prefix_scan(values: Column, combine: Combine) -> Column:
    """Compute the inclusive prefix scan of an integer array using ``combine``, with 0 as the initial value.

    Each append copies the accumulated array, so long arrays are scanned in chunks.
    """

    def split_into_chunks(array: Column) -> Column:
        starts = sequence(lit(1), greatest(size(array), lit(1)), lit(_SCAN_CHUNK_SIZE))
        return transform(starts, lambda start: F.slice(array, start, _SCAN_CHUNK_SIZE))

    def scan_chunks(chunks: Column, carries: Column) -> Column:
        return transform(
            chunks,
            lambda chunk, i: F.slice(
                _scan_by_appending(chunk, carries[i], combine), 2, _SCAN_CHUNK_SIZE
            ),
        )

    def scan(chunks: Column) -> Column:
        totals = transform(
            chunks,
            lambda chunk: aggregate(chunk, lit(0), lambda acc, x: combine(acc, x)),
        )
        return let(
            _scan_by_appending(totals, lit(0), combine),
            lambda carries: scan_chunks(chunks, carries),
        )

    return flatten(let(let(values, split_into_chunks), scan))
