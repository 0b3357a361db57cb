"""Telling which rows of a huge table have their key in another table, without shuffling the huge one.

The keys are folded into a Bloom filter of fixed size, in which each key sets four bits of one 64-bit
word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). It is a table with a
row for each word in use, so it is safe to broadcast however many keys there are. All is SQL.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.functions.columns import quoted, unique_column_name
from tallyhouse.session import materialize

# Lets about 3% of other keys through when it holds 8 million, and all of them once it is full.
FILTER_WORDS = 1 << 20

_BITS_PER_KEY, _PLACE_BITS = 4, 6


def _slot_and_mask(key: str, words: int) -> tuple[Column, Column]:
    hashed = xxhash64(quoted(key))
    places = (
        shiftright(hashed, _PLACE_BITS * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (call_function("shiftleft", lit(1).cast("long"), place) for place in places)
    return shiftrightunsigned(hashed, _PLACE_BITS * _BITS_PER_KEY) % words, reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )


@dataclass(frozen=True)
class KeyFilter:
    """``table`` has at most ``words`` rows ``(slot, bits)``. Screened rows need a ``key`` of the members' type."""

    table: DataFrame
    key: str
    words: int

    @classmethod
    def of(cls, members: DataFrame, key: str, words: int | None = None) -> "KeyFilter":
        """The filter of a column of ``members``, whose values may repeat."""
        words = words or FILTER_WORDS
        slot, mask = _slot_and_mask(key, words)
        return cls(
            members.groupBy(slot.alias("slot")).agg(bit_or(mask).alias("bits")),
            key,
            words,
        )

    def stored(self) -> "KeyFilter":
        """The same filter, computed once for several uses."""
        return KeyFilter(materialize(self.table), self.key, self.words)

    def possible_members(self, rows: DataFrame) -> DataFrame:
        """Every row whose key is a member, and a few others, which an exact join must sort out."""
        return self._screen(rows, "left_semi")

    def certain_strangers(self, rows: DataFrame) -> DataFrame:
        """The rows that `possible_members` leaves out."""
        return self._screen(rows, "left_anti")

    def _screen(self, rows: DataFrame, how: str) -> DataFrame:
        slot, mask = _slot_and_mask(self.key, self.words)
        stored_slot = unique_column_name("slot", rows)
        bits = unique_column_name("bits", rows)
        is_set = (slot == col(stored_slot)) & (bitwise_not(bits).bitwiseAND(mask) == 0)
        return rows.join(broadcast(self.table.toDF(stored_slot, bits)), is_set, how)
