import hashlib
import os
import random
from collections import Counter
from itertools import groupby
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm import jobs, string_merge
from tallyhouse.llm.anchors import AnchorPlan
from tallyhouse.llm.repeats import plan_sort, remove_repeats
from tallyhouse.llm.string_merge import merge_runs, read_run, write_run
from tests.llm.corpus import (
    create_documents_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    prose,
)
from tests.support import read_input_rows, collect_sorted_tuples


def brute_force_repeats(texts, width):
    """Map each distinct text to its maximal repeated spans and the bytes left after removing them."""
    window_counts = Counter(
        hash(text[pos : pos + width])
        for text in texts
        for pos in range(len(text) - width + 1)
    )
    results = {}
    for text in set(texts):
        covered = bytearray(len(text))
        for pos in range(len(text) - width + 1):
            if window_counts[hash(text[pos : pos + width])] > 1:
                covered[pos : pos + width] = b"\1" * width
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(text)), covered.__getitem__)
            if is_covered
        ]
        results[text] = [(run[0], run[-1] + 1) for run in runs], bytes(
            b for b, is_covered in zip(text, covered) if not is_covered
        )
    return results


def assert_matches_brute_force(spark, rows, width, **options):
    result = remove_repeats(
        create_documents_df(spark, rows), width, **options
    ).collect()
    expected = brute_force_repeats([(text or "").encode() for _, text in rows], width)
    assert Counter(row[:2] for row in result) == Counter(rows)
    for row in result:
        assert (list(map(tuple, row.repeats)), row.kept) == expected[
            (row.text or "").encode()
        ]


@settings(deadline=None)
@given(st.lists(st.lists(st.text("ab", max_size=40).map(str.encode)), max_size=9))
def test_loser_tree_sorts_and_yields_common_prefix_lengths(runs):
    merged = list(
        merge_runs(
            [
                read_run(write_run((string, string[::-1]) for string in run))
                for run in runs
            ]
        )
    )
    sorted_strings = sorted(string for run in runs for string in run)
    pairs = zip([b"", *sorted_strings], sorted_strings)
    assert merged == [
        (len(os.path.commonprefix(pair)), pair[1], pair[1][::-1]) for pair in pairs
    ]


def test_loser_tree_reads_shared_prefix_only_once_per_run():
    runs = [
        write_run((b"p" * 100 + bytes([n, run]), b"") for n in range(50))
        for run in range(4)
    ]
    with patch.object(
        string_merge, "common_prefix", wraps=string_merge.common_prefix
    ) as common_prefix_spy:
        assert len(list(merge_runs([read_run(run) for run in runs]))) == 200
    assert (
        sum(call.args[2] < 100 for call in common_prefix_spy.call_args_list)
        == len(runs) - 1
    )


@given(
    st.text("ab", max_size=120).map(str.encode), st.integers(8, 50), st.integers(0, 2)
)
def test_anchored_spans_cover_each_window_once_even_with_hot_cores(
    text, width, hot_core_rounds
):
    plan = AnchorPlan(width)
    for _ in range(hot_core_rounds):
        plan = AnchorPlan(
            width, plan.hot_cores | {span.core for span in plan.anchored(text)}
        )
    starts, anchor_by_window = [], {}
    for start, anchor, end, core in plan.anchored(text):
        for pos in range(start, end - width + 1):
            starts.append(pos)
            assert anchor_by_window.setdefault(
                text[pos : pos + width], (anchor - pos, core)
            ) == (anchor - pos, core)
    assert starts == list(range(len(text) - width + 1))


def test_boundary_lengths_overlaps_and_edge_case_rows(spark):
    passage = prose(1, 200).encode("ascii", "ignore").decode()
    texts = [
        *(f"<{passage[:399]}>", f"[{passage[:399]}]"),
        *(f"<{passage[400:800]}>", f"é{passage[400:800]}è", f"ũ{passage[400:800]}ê"),
        *("x" * 400, "y" * 401, "ab" * 40_000, "short", "short"),
        *(prose(2, 100) + " and again " + prose(2, 100), prose(904, 9_000)[-3_000:]),
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *make_edge_case_rows()], 400)


@pytest.mark.parametrize("width", [8, 21, 64])
def test_overlapping_repeats_across_many_range_partitions(spark, width):
    rng = random.Random(width)
    fragments = [
        "".join(rng.choices("abcd", k=rng.randint(1, width))) for _ in range(25)
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 14)))) for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, width, text_bytes_per_range=100)


def test_passage_shared_by_all_texts_does_not_skew_range_partitions(spark):
    rng = random.Random(0)
    passage = prose(3, 70).encode("ascii", "ignore").decode()[:390]
    rows = [
        (n, f"{rng.getrandbits(40):040b}{passage}{rng.getrandbits(40):040b}")
        for n in range(600)
    ]
    plan = plan_sort(
        create_documents_df(spark, rows).select(col("text").cast("binary")), 400, 10_000
    )
    spans_per_range = Counter(
        plan.range_of(span.core)
        for _, text in rows
        for span in plan.anchored(text.encode())
    )
    assert (
        plan.hot_cores and max(spans_per_range.values()) < spans_per_range.total() / 5
    )
    assert_matches_brute_force(spark, rows, 400, text_bytes_per_range=10_000)


def test_extra_columns_and_empty_table(spark):
    assert preserves_conflicting_columns(
        remove_repeats(create_documents_df(spark, make_edge_case_rows()))
    )
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_input_rows(sample_dir, "documents")
    }
    results = brute_force_repeats(list(texts.values()), 400)
    expected = []
    for doc_id, text in texts.items():
        spans, remaining_bytes = results[text]
        expected.append(
            (
                doc_id,
                len(text),
                len(text) - len(remaining_bytes),
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert collect_sorted_tuples(jobs.repeated_passages(spark, sample_dir)) == sorted(
        expected
    )
