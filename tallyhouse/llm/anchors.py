"""Minimizer-based suffix sampling and range partitioning for repeated substring search.

A window is a substring of the minimum length that counts as a repeat. Its anchor (minimizer) is the
position of its n-gram with the smallest hash. This depends only on the window's bytes, so identical
windows have anchors at the same offset, and sorting only the suffixes at anchors still groups them.
Adjacent windows usually share an anchor: with 400-byte windows, about one suffix in 185 is sorted.

Suffixes are range-partitioned by their core, the prefix contained in all of the suffix's windows. If a
hot core would skew a partition, its windows are re-anchored closer to their starts, giving longer cores.
Re-anchoring also depends only on the window's bytes, so no repeat is missed.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

# Odd 64-bit multipliers, one per 8-byte word of an n-gram.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93],
    np.uint64,
)
_POSITION_MASK = np.uint64((1 << 24) - 1)
_WINDOW_BATCH_SIZE = 1 << 15
MIN_WINDOW, MAX_WINDOW = 8, 1 << 20


class AnchoredSpan(NamedTuple):
    """A byte range ``start:end`` of a text in which every window is anchored at ``anchor``."""

    start: int
    anchor: int
    end: int
    core: bytes


@dataclass(frozen=True)
class AnchorPlan:
    """Anchor selection settings. ``hot_cores`` and ``splitters`` affect only partitioning, never the results."""

    window: int
    hot_cores: frozenset[bytes] = frozenset()
    splitters: tuple[bytes, ...] = ()

    def __post_init__(self) -> None:
        if not MIN_WINDOW <= self.window <= MAX_WINDOW:
            raise ValueError(
                f"a repeat must be from {MIN_WINDOW} to {MAX_WINDOW} bytes long"
            )

    @cached_property
    def gram(self) -> int:
        return 8 * min(len(_HASH_MULTIPLIERS), max(1, self.window // 16))

    @cached_property
    def grains(self) -> tuple[int, ...]:
        """Maximum number of windows per anchor, initially and after each split of a hot core."""
        grams_per_window = self.window - self.gram + 1
        return grams_per_window, round(grams_per_window**0.5), 1

    def range_of(self, core: bytes) -> int:
        return bisect_right(self.splitters, core)

    def anchored(self, text: bytes) -> Iterator[AnchoredSpan]:
        """Yield spans that together cover every window of ``text`` exactly once."""
        for offset in range(0, len(text) - self.window + 1, _WINDOW_BATCH_SIZE):
            anchors = self._anchor_of_each_window(
                text[offset : offset + _WINDOW_BATCH_SIZE + self.window - 1]
            )
            run_starts = [
                0,
                *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(),
            ]
            for start, stop, anchor in zip(
                run_starts,
                [*run_starts[1:], len(anchors)],
                anchors[run_starts].tolist(),
            ):
                yield from self._cooled(
                    text, offset + start, offset + stop - 1, offset + anchor, 0
                )

    def _anchor_of_each_window(self, chunk: bytes) -> np.ndarray:
        num_grams = len(chunk) - self.gram + 1
        words = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,)).copy()
        hashes = sum(
            words[offset : offset + num_grams] * multiplier
            for offset, multiplier in zip(range(0, self.gram, 8), _HASH_MULTIPLIERS)
        )
        minimizers = hashes & ~_POSITION_MASK | np.arange(num_grams, dtype=np.uint64)
        width, grams_per_window = 1, self.grains[0]
        while step := min(width, grams_per_window - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        return minimizers & _POSITION_MASK

    def _cooled(
        self, text: bytes, first: int, last: int, anchor: int, level: int
    ) -> Iterator[AnchoredSpan]:
        """Yield spans for the windows starting at ``first`` through ``last``, recursively splitting hot cores."""
        core = text[anchor : anchor + self.window - self.grains[level] + 1]
        if core not in self.hot_cores or self.grains[level] == 1:
            yield AnchoredSpan(first, anchor, last + self.window, core)
            return
        stride = self.grains[level + 1]
        for sub_anchor in range(
            anchor - (anchor - first) // stride * stride, last + stride, stride
        ):
            yield from self._cooled(
                text,
                max(first, sub_anchor - stride + 1),
                min(last, sub_anchor),
                sub_anchor,
                level + 1,
            )
