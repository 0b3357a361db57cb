"""Exact removal of long duplicate substrings, using a sparse suffix array built by distributed merge sort.

Each task sorts the anchored suffixes of its texts and emits a front-coded run for each range partition.
Each range merges its runs with a loser tree and detects repeats from the longest common prefix (LCP)
lengths that the merge yields. Matching compares raw bytes, never hashes.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, replace
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.anchors import AnchorPlan
from tallyhouse.llm.arrays import let, prefix_scan
from tallyhouse.llm.string_merge import (
    Entry,
    common_prefix,
    merge_runs,
    read_run,
    write_run,
)
from tallyhouse.llm.texts import join_by_text, iter_arrow_values, text_bytes, text_key
from tallyhouse.operators.skew import get_shuffle_task_count
from tallyhouse.session import materialize

MIN_REPEAT_BYTES = 400
# A task uses about five times this much memory while merging. Smaller ranges produce shorter runs.
TEXT_BYTES_PER_RANGE = 32 << 20
MAX_RANGES = 1 << 20

_RANGES_PER_TASK = 2
_SAMPLES_PER_RANGE = 64
_SUFFIXES_PER_SORT = 40_000
_KEY_BYTES, _PLACE_BYTES = 16, 4
_SPANS_DDL = "array<struct<start:int,end:int>>"

# The text key, start offset and exclusive end offset of a repeated byte span.
Span = tuple[bytes, int, int]
_SPAN_TYPE = pa.struct(
    {"text_key": pa.binary(), "start": pa.int32(), "end": pa.int32()}
)
_SHUFFLE_SCHEMA = pa.schema(
    {"range": pa.int32(), "run": pa.binary(), "settled": pa.list_(_SPAN_TYPE)}
)
_SPAN_DDL = "text_key binary, start int, end int"
_SHUFFLE_DDL = (
    "range int, run binary, settled array<struct<text_key:binary,start:int,end:int>>"
)


class _SuffixSortBuffer:
    """A map-side suffix buffer. Duplicates are recorded as repeats locally, and only one copy is shuffled."""

    def __init__(self) -> None:
        # (suffix, preceding bytes) -> (range id, text key, anchor) of the first occurrence.
        self.waiting: dict[tuple[bytes, bytes], tuple[int, bytes, int]] = {}
        self.copied: set[tuple[bytes, bytes]] = set()
        self.settled: list[Span] = []

    def add(
        self, key: bytes, text: bytes, start: int, anchor: int, end: int, range_id: int
    ) -> None:
        content = text[anchor:end], text[start:anchor]
        if content not in self.waiting:
            self.waiting[content] = range_id, key, anchor
            return
        if content not in self.copied:
            self.copied.add(content)
            _, first_key, first_anchor = self.waiting[content]
            self._settle(
                first_key,
                first_anchor - (anchor - start),
                first_anchor + (end - anchor),
            )
        self._settle(key, start, end)

    def _settle(self, key: bytes, start: int, end: int) -> None:
        if (
            self.settled
            and (last := self.settled[-1])[0] == key
            and last[1] <= start <= last[2]
        ):
            self.settled[-1] = key, last[1], max(last[2], end)
        else:
            self.settled.append((key, start, end))

    def __len__(self) -> int:
        return len(self.waiting) + len(self.settled)

    def parcels(self) -> pa.RecordBatch:
        """Return one sorted run per range, with the locally resolved spans distributed round-robin across rows."""
        by_range = defaultdict(list)
        for (suffix, left_context), (range_id, key, anchor) in self.waiting.items():
            by_range[range_id].append(
                (suffix, key + anchor.to_bytes(_PLACE_BYTES) + left_context)
            )
        resolved_spans = [
            self.settled[i :: len(by_range)] for i in range(len(by_range))
        ]
        return pa.record_batch(
            [list(by_range), list(map(write_run, by_range.values())), resolved_spans],
            _SHUFFLE_SCHEMA,
        )


def _emit_sorted_runs(
    batches: Iterator[pa.RecordBatch], plan: AnchorPlan
) -> Iterator[pa.RecordBatch]:
    buffer = _SuffixSortBuffer()
    for batch in batches:
        for key, text in zip(
            batch["text_key"].to_pylist(), iter_arrow_values([batch["text"]])
        ):
            for start, anchor, end, core in plan.anchored(text):
                buffer.add(key, text, start, anchor, end, plan.range_of(core))
                if len(buffer) >= _SUFFIXES_PER_SORT:
                    yield buffer.parcels()
                    buffer = _SuffixSortBuffer()
    yield buffer.parcels()


@dataclass
class _Suffix:
    """A candidate suffix and the length of its repeat to the left and right of its anchor."""

    payload: bytes
    backwards: bytes
    left: int = 0
    right: int = 0

    @classmethod
    def of(cls, payload: bytes) -> "_Suffix":
        return cls(payload, payload[: _KEY_BYTES + _PLACE_BYTES - 1 : -1])

    def span(self) -> Span:
        anchor = int.from_bytes(self.payload[_KEY_BYTES : _KEY_BYTES + _PLACE_BYTES])
        return self.payload[:_KEY_BYTES], anchor - self.left, anchor + self.right


def _merge_suffix_sets(
    first: list[_Suffix], second: list[_Suffix], depth: int, window: int
) -> list[_Suffix]:
    """Merge two sets of suffixes that all share their first ``depth`` bytes, and record their repeats.

    Both sets are sorted by their reversed left context (the bytes before the anchor). A suffix's
    longest leftward match is therefore with an adjacent entry, and no other pairs need comparing.
    """
    smaller, larger = sorted((first, second), key=len)
    for suffix in smaller:
        index = bisect_left(larger, suffix.backwards, key=attrgetter("backwards"))
        for neighbour in larger[max(0, index - 1) : index + 1]:
            left_length = common_prefix(suffix.backwards, neighbour.backwards)
            if left_length + depth >= window:
                for matched in (suffix, neighbour):
                    matched.left, matched.right = max(matched.left, left_length), max(
                        matched.right, depth
                    )
        larger.insert(index, suffix)
    return larger


def _find_repeats(suffix_array: Iterable[Entry], plan: AnchorPlan) -> Iterator[Span]:
    """Yield repeated spans by traversing the LCP intervals bottom-up."""
    # Stack of open intervals, each with the length of its common prefix with the previous one.
    intervals: list[tuple[int, list[_Suffix]]] = []

    def close_intervals(min_depth: int) -> Iterator[Span]:
        while len(intervals) > 1 and intervals[-1][0] >= min_depth:
            (depth, inner), (outer_depth, outer) = intervals.pop(), intervals.pop()
            intervals.append(
                (outer_depth, _merge_suffix_sets(outer, inner, depth, plan.window))
            )
        if intervals and min_depth < plan.gram:
            yield from (suffix.span() for suffix in intervals.pop()[1] if suffix.right)

    for lcp, _, payload in suffix_array:
        yield from close_intervals(lcp)
        intervals.append((lcp, [_Suffix.of(payload)]))
    yield from close_intervals(0)


def _sample_cores(sample: DataFrame, plan: AnchorPlan) -> DataFrame:
    """Return the core of each distinct suffix that the sampled texts would emit."""

    def extract_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in iter_arrow_values(batch["text"] for batch in batches):
            core_by_substring = {
                text[start:end]: core for start, _, end, core in plan.anchored(text)
            }
            yield pa.record_batch(
                {
                    "stretch": list(core_by_substring),
                    "core": list(core_by_substring.values()),
                }
            )

    cores = sample.mapInArrow(extract_cores, "stretch binary, core binary")
    return materialize(
        cores.select(xxhash64("stretch"), "core").distinct().select("core")
    )


def plan_sort(
    texts: DataFrame, window: int, text_bytes_per_range: int = TEXT_BYTES_PER_RANGE
) -> AnchorPlan:
    """Sample the ``text`` column to find hot (skewed) cores and range splitters, at most one of each per range."""
    plan = AnchorPlan(window)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0]
    if not total_bytes:
        return plan
    num_ranges = min(
        MAX_RANGES,
        max(
            _RANGES_PER_TASK * get_shuffle_task_count(texts.sparkSession),
            total_bytes // text_bytes_per_range,
        ),
    )
    expected_suffixes = 2 * total_bytes / plan.grains[0]
    sample = materialize(
        texts.select("text").sample(
            min(1.0, num_ranges * _SAMPLES_PER_RANGE / expected_suffixes), 0
        )
    )
    for level, _ in enumerate(plan.grains, 1):
        cores = _sample_cores(sample, plan)
        cores_per_range = max(1, math.ceil(cores.count() / num_ranges))
        hot_cores = {
            core
            for core, _ in cores.groupBy("core")
            .count()
            .filter(col("count") > cores_per_range)
            .collect()
        }
        if not hot_cores or level == len(plan.grains):
            break
        plan = replace(plan, hot_cores=plan.hot_cores | hot_cores)
    sorted_cores = cores.orderBy("core").withColumn(
        "place", monotonically_increasing_id()
    )
    splitters = (
        sorted_cores.filter(col("place") % cores_per_range == cores_per_range - 1)
        .select("core")
        .collect()
    )
    return replace(plan, splitters=tuple(sorted({core for (core,) in splitters})))


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or are adjacent."""

    def merge(starts: Column, max_ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(max_ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            max_ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        spans["start"],
        lambda starts: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: merge(starts, max_ends),
        ),
    )


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    text: str = "text",
    text_bytes_per_range: int = TEXT_BYTES_PER_RANGE,
) -> DataFrame:
    """Return ``(text_key, spans)`` for each distinct text with repeats; see `remove_repeats`."""
    texts = docs.select(
        text_key(text).alias("text_key"), text_bytes(text).alias("text")
    )
    texts = texts.filter(octet_length("text") >= min_bytes)
    broadcast_plan = docs.sparkSession.sparkContext.broadcast(
        astuple(plan_sort(texts, min_bytes, text_bytes_per_range))
    )

    def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _emit_sorted_runs(batches, AnchorPlan(*broadcast_plan.value))

    def merge_range(range_runs: pa.Table) -> pa.Table:
        suffix_array = merge_runs(
            [read_run(run) for run in range_runs["run"].to_pylist()]
        )
        repeats = pa.array(
            _find_repeats(suffix_array, AnchorPlan(min_bytes)), _SPAN_TYPE
        )
        return pa.Table.from_struct_array(
            pa.concat_arrays(
                [repeats, range_runs["settled"].combine_chunks().flatten()]
            )
        )

    # Sort for determinism, so that a retried task emits the same runs to the same ranges.
    runs = texts.sortWithinPartitions("text_key").mapInArrow(emit_runs, _SHUFFLE_DDL)
    runs = runs.repartitionById(get_shuffle_task_count(docs.sparkSession), "range")
    spans = runs.groupBy("range").applyInArrow(merge_range, _SPAN_DDL)
    by_text = spans.groupBy("text_key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    return by_text.withColumn("spans", _merge_spans(col("spans")))


def _remove_spans(content: Column, spans: Column) -> Column:
    def concat_remaining(full_text: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], octet_length(full_text))
        pieces = zip_with(
            starts,
            ends,
            lambda start, end: full_text.substr(start + 1, end - start).cast("string"),
        )
        return array_join(pieces, "").cast("binary")

    return let(content, concat_remaining)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    text: str = "text",
    text_bytes_per_range: int = TEXT_BYTES_PER_RANGE,
) -> DataFrame:
    """Add ``repeats``, the maximal ``(start, end)`` spans of repeated UTF-8 bytes, and ``kept``, the remaining bytes.

    A byte is repeated if it lies in a substring of ``min_bytes`` bytes that also occurs elsewhere, in the
    same text or another; substrings never cross texts. Every occurrence is removed, so duplicate texts and
    rows of at least that length lose all their bytes. Shorter, empty and null texts lose none. A span boundary
    may split a multi-byte character, which is why ``kept`` is binary. Ids are ignored, empty input gives
    empty output, and other columns are preserved unless they have one of the two new names.
    """

    def build_columns(match: Column) -> dict[str, Column]:
        spans = coalesce(match["spans"], array().cast(_SPANS_DDL))
        return {"repeats": spans, "kept": _remove_spans(text_bytes(text), spans)}

    return join_by_text(
        docs,
        text,
        find_repeated_spans(docs, min_bytes, text, text_bytes_per_range),
        build_columns,
    )
