"""Map and reduce sides of a distributed string merge sort that uses longest common prefixes (LCPs).

The map side sorts and front-codes its strings, so shared prefixes are shuffled only once. The reduce
side merges the sorted runs with an LCP-aware loser tree that skips known prefixes in each comparison
(Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting", 2020).
"""

import struct
from collections.abc import Iterable, Iterator, Sequence

import zstandard

# An entry in a sorted run: (LCP length with the previous string, string, payload).
Entry = tuple[int, bytes, bytes]

# Entry header: (LCP length, suffix length, payload length).
_LENGTHS_FORMAT = "<III"
_EXHAUSTED: Entry = (-1, b"", b"")


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the length of the longest common prefix, assuming the first ``known`` bytes match."""
    limit, step = min(len(left), len(right)), 16
    while known < limit:
        end = min(limit, known + step)
        if diff_bits := int.from_bytes(left[known:end]) ^ int.from_bytes(
            right[known:end]
        ):
            return end - (diff_bits.bit_length() + 7) // 8
        known, step = end, step * 8
    return limit


def write_run(strings: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Sort ``(string, payload)`` pairs and serialize them as a front-coded, compressed run."""
    headers, chunks, previous = [], [], b""
    for string, payload in sorted(strings):
        lcp = common_prefix(previous, string)
        headers.append(
            struct.pack(_LENGTHS_FORMAT, lcp, len(string) - lcp, len(payload))
        )
        chunks += string[lcp:], payload
        previous = string
    return zstandard.compress(b"".join([len(headers).to_bytes(4), *headers, *chunks]))


def read_run(run: bytes) -> Iterator[Entry]:
    buffer, string = zstandard.decompress(run), b""
    offset = 4 + int.from_bytes(buffer[:4]) * struct.calcsize(_LENGTHS_FORMAT)
    for lcp, suffix_length, payload_length in struct.iter_unpack(
        _LENGTHS_FORMAT, buffer[4:offset]
    ):
        payload_offset = offset + suffix_length
        string = string[:lcp] + buffer[offset:payload_offset]
        offset = payload_offset + payload_length
        yield lcp, string, buffer[payload_offset:offset]


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs, yielding each entry with its LCP length relative to the previous string.

    Each tree node stores the run that lost there, and ``lcps`` stores the LCP length between that
    run's head and the winner. Two heads being compared therefore have LCPs relative to the same
    smaller string: the longer LCP wins without a string comparison, and on a tie the comparison
    starts after the shared prefix.
    """
    if not runs:
        return
    lcps, strings, payloads = map(list, zip(*(next(run, _EXHAUSTED) for run in runs)))

    def compare_heads(left: int, right: int) -> tuple[int, int]:
        known = lcps[left]
        if known != lcps[right] or known < 0:
            return (left, right) if known > lcps[right] else (right, left)
        lcp = common_prefix(strings[left], strings[right], known)
        winner, loser = (
            (left, right)
            if strings[left][lcp : lcp + 1] <= strings[right][lcp : lcp + 1]
            else (right, left)
        )
        lcps[loser] = lcp
        return winner, loser

    num_runs = len(runs)
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while lcps[winner] >= 0:
        yield lcps[winner], strings[winner], payloads[winner]
        lcps[winner], strings[winner], payloads[winner] = next(runs[winner], _EXHAUSTED)
        node = num_runs + winner
        while node := node // 2:
            winner, losers[node] = compare_heads(winner, losers[node])
