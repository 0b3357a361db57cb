"""Apply a vocabulary's BPE merges to a batch of words, in the same order as during training.

All words share one doubly linked list of tokens, and an inverted index maps the rank of each
mergeable pair to its positions. Ranks are processed lowest first. Each iteration merges the positions
of one rank in a few vectorized operations, then indexes only the new pairs formed with their neighbors.
"""

from collections.abc import Mapping, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Sentinels for positions without a token: word boundaries, and tokens removed by a merge.
_BOUNDARY, _MERGED_AWAY = -1, -2
_NO_MERGE = (1 << 31) - 1
_INDEX_BATCH_SIZE = 1 << 17


def _pack_pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Pack two token ids into one integer, which is negative if either id is a negative sentinel."""
    return left << 32 | right


class MergeTable(NamedTuple):
    """BPE lookup tables: token ``ranks``, the id of each byte, and sorted ``pairs`` with their ``merged`` token ids."""

    ranks: Mapping[bytes, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "MergeTable":
        """Build the table, treating every split of a token into two vocabulary tokens as a merge."""
        merges = [
            (_pack_pair(ranks[token[:split]], ranks[token[split:]]), rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        # Append a sentinel greater than every pair so that binary search results stay in bounds.
        pairs, merged = zip(
            *sorted(merges), (_pack_pair(_NO_MERGE, _NO_MERGE), _NO_MERGE)
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int64)
        return cls(
            ranks, byte_ids, np.array(pairs, np.int64), np.array(merged, np.int32)
        )

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NO_MERGE`` (greater than any rank) if it has none."""
        pair_keys = _pack_pair(left, right)
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.merged[indices], _NO_MERGE
        )


class _MergeReplayer:
    """Merges ``tokens`` in place. Expects a boundary sentinel before the first word and after every word."""

    def __init__(self, tokens: np.ndarray, table: MergeTable):
        last = len(tokens) - 1
        self.tokens = tokens
        self.table = table
        self.before = np.arange(-1, last)
        self.after = np.arange(1, last + 2)
        self.word = np.cumsum(tokens == _BOUNDARY, dtype=np.int32)
        # Current rank of the pair starting at each position, used to detect stale index entries.
        self.rank_at = np.full(len(tokens), _NO_MERGE, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        for start in range(0, last, _INDEX_BATCH_SIZE):
            self._index(np.arange(start, min(last, start + _INDEX_BATCH_SIZE)))

    def run(self) -> None:
        while self.due:
            rank = heappop(self.due)
            candidates = np.concatenate(self.positions.pop(rank))
            positions = candidates[self.rank_at[candidates] == rank]
            if not len(positions):
                continue
            positions.sort()
            repeats_within_word = (
                self.word[positions[1:]] == self.word[positions[:-1]]
            ).any()
            batch = (
                self._leftmost_first(positions, rank)
                if repeats_within_word
                else positions
            )
            self._merge(batch, rank)
            if batch[-1] < positions[-1]:
                self._list(rank, positions[positions > batch[-1]])

    def _leftmost_first(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return the positions that can be merged as one batch with the same result as merging left to right.

        In a run of overlapping pairs, such as ``aaaa``, every other pair is merged. The batch ends at the
        first merge that may create a lower-ranked pair, since that pair takes priority over the rest.
        """
        indices = np.arange(len(positions))
        overlaps = np.append(False, self.after[positions[:-1]] == positions[1:])
        disjoint = positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]
        left_ranks = self.table.rank_of(self.tokens[self.before[disjoint]], rank)
        right_ranks = self.table.rank_of(
            rank, self.tokens[self.after[self.after[disjoint]]]
        )
        ends_batch = (np.minimum(left_ranks, right_ranks) < rank) | (
            self.table.rank_of(rank, rank) < rank
        )
        return disjoint[: ends_batch.argmax() + 1] if ends_batch.any() else disjoint

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        left_neighbors = self.before[positions]
        pair_ends = self.after[positions]
        right_neighbors = self.after[pair_ends]
        self.tokens[positions], self.tokens[pair_ends], self.rank_at[pair_ends] = (
            rank,
            _MERGED_AWAY,
            _NO_MERGE,
        )
        self.after[positions], self.before[right_neighbors] = right_neighbors, positions
        self._index(np.concatenate([left_neighbors, positions]))

    def _index(self, positions: np.ndarray) -> None:
        """Index the pairs currently starting at ``positions`` by their merge rank."""
        self.rank_at[positions] = ranks = self.table.rank_of(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        group_starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[group_starts].tolist(), group_starts, [*group_starts[1:], len(ranks)]
        ):
            if rank != _NO_MERGE:
                self._list(rank, positions[start:end])

    def _list(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self.positions:
            heappush(self.due, rank)
        self.positions.setdefault(rank, []).append(positions)


def replay_merges(words: Sequence[bytes], table: MergeTable) -> pa.ListArray:
    """Return the token ids of each word. A word in the vocabulary maps to a single id, and an empty word to none."""
    if not words:
        return pa.array([], pa.list_(pa.int32()))
    whole_word_ids = np.array([table.ranks.get(word, -1) for word in words])
    word_bytes = [word[:1] if word in table.ranks else word for word in words]
    starts = np.cumsum([0, *map(len, word_bytes)])
    tokens = table.byte_ids[np.frombuffer(b"".join(word_bytes), np.uint8)]
    tokens[starts[:-1][whole_word_ids >= 0]] = whole_word_ids[whole_word_ids >= 0]
    tokens = np.insert(tokens, starts, _BOUNDARY)
    _MergeReplayer(tokens, table).run()
    offsets = np.cumsum(tokens >= 0, dtype=np.int32)[tokens == _BOUNDARY]
    return pa.ListArray.from_arrays(offsets, tokens[tokens >= 0].astype(np.int32))
