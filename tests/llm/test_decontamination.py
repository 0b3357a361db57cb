import random
from collections import Counter
from unittest.mock import patch

import pytest

from tallyhouse.llm import jobs, membership, sql
from tallyhouse.llm.decontamination import drop_contaminated, mark_contamination
from tallyhouse.llm.positional_index import PositionalIndex
from tallyhouse.llm.texts import anti_join_by_text, text_key
from tallyhouse.operators import skew
from tests.llm.corpus import (
    create_documents_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    run_corpus_sql,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples


def make_numbered_words(prefix, first, last):
    return " ".join(f"{prefix}{n}" for n in range(first, last + 1))


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


BENCHMARK_ITEMS = [
    (2, make_numbered_words("q", 1, 20)),
    (10, make_numbered_words("q", 1, 13)),
    (3, "Été SHORT"),
]
BENCHMARK_ITEMS += [(4, "?!"), (5, None), (None, "nameless")]
# Maps each text to its expected (n_words, n_hit, item_ids, contaminated).
CASES = {
    make_numbered_words("q", 1, 12): (12, 0, [], False),
    make_numbered_words("Q", 1, 13).replace(" ", ",\n"): (13, 13, ["10", "2"], True),
    make_numbered_words("q", 2, 16)
    + " x "
    + make_numbered_words("q", 8, 20): (29, 28, ["2"], True),
    make_numbered_words("q", 3, 15)
    + " "
    + make_numbered_words("w", 1, 247): (260, 13, ["2"], True),
    make_numbered_words("q", 3, 15)
    + " "
    + make_numbered_words("w", 1, 248): (261, 13, ["2"], False),
    make_numbered_words("q", 1, 6)
    + " x "
    + make_numbered_words("q", 7, 13): (14, 0, [], False),
    "Été short, Été short": (4, 4, ["3"], True),
    "été short": (2, 0, [], False),
    "nameless": (1, 1, [], True),
    "?!": (0, 0, [], False),
    None: (0, 0, [], False),
}


def test_mark_contamination_matches_expected_with_many_duplicates(spark, small_pieces):
    rows = [
        *enumerate(CASES),
        *[(None, make_numbered_words("Q", 1, 13).replace(" ", ",\n"))] * 200,
    ]
    marked_df = mark_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, BENCHMARK_ITEMS * 2),
    )
    result = marked_df.collect()
    assert Counter(row[:2] for row in result) == Counter(
        rows
    ) and preserves_conflicting_columns(marked_df)
    for row in result:
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == CASES[
            row.text
        ]


def test_drop_contaminated_preserves_clean_and_edge_case_rows(spark):
    docs_df = create_documents_df(spark, [*enumerate(CASES), *make_edge_case_rows()])
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, BENCHMARK_ITEMS))
    assert Counter(clean_df.collect()) == Counter(
        row for row in docs_df.collect() if not CASES.get(row.text, [0])[-1]
    )


@pytest.mark.parametrize("filter_words", [1, membership.FILTER_WORDS])
def test_anti_join_is_exact_when_keys_exceed_broadcast_limit(
    spark, small_pieces, filter_words
):
    rows = [
        *((n, f"text {n}") for n in range(600)),
        *[(None, "text 0"), (None, "text 1")] * 100,
        (7, None),
    ]
    docs_df = create_documents_df(spark, rows)
    excluded_keys_df = docs_df.filter("doc_id % 2 = 0").select(
        text_key("text").alias("text_key")
    )
    with patch.object(skew, "MAX_BROADCAST_BYTES", 0), patch.object(
        membership, "FILTER_WORDS", filter_words
    ):
        result_df = anti_join_by_text(docs_df, "text", excluded_keys_df)
    excluded_texts = {f"text {n}" for n in range(0, 600, 2)}
    assert result_df.columns == docs_df.columns
    assert Counter(row[:2] for row in result_df.collect()) == Counter(
        row for row in rows if row[1] not in excluded_texts
    )


def test_empty_tables(spark):
    assert (
        mark_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert collect_sorted_tuples(
        mark_contamination(
            create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
        ),
        "n_hit",
    ) == [(0,)]


@pytest.mark.parametrize(
    ("slop", "broadcast_bytes", "slots"),
    [(0, 0, 1), (2, skew.MAX_BROADCAST_BYTES, membership.FILTER_WORDS)],
)
def test_search_matches_brute_force_with_any_broadcast_and_filter_size(
    spark, tmp_path, slop, broadcast_bytes, slots
):
    rng = random.Random(slop)
    texts = list(
        {
            tuple(rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randint(1, 40)))
            for _ in range(40)
        }
    )
    phrases = [rng.choices("abcdef", k=rng.randint(0, 5)) for _ in range(40)]
    expected = []
    for phrase_id, terms in enumerate(phrases):
        for doc_id, words in enumerate(texts):
            for start in (pos for pos, word in enumerate(words) if [word] == terms[:1]):
                windows = [
                    words[pos : pos + slop + 1]
                    for pos in range(start, start + len(terms))
                ]
                if all(term in window for term, window in zip(terms, windows)):
                    last_pos = max(
                        pos + window.index(term)
                        for pos, (term, window) in enumerate(zip(terms, windows), start)
                    )
                    expected.append((phrase_id, doc_id, start, last_pos + 1))
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    PositionalIndex.build(docs_df, str(tmp_path / "index"))
    phrases_df = spark.createDataFrame(
        enumerate(phrases), "phrase_id int, terms array<string>"
    )
    with patch.object(skew, "MAX_BROADCAST_BYTES", broadcast_bytes), patch.object(
        membership, "FILTER_WORDS", slots
    ):
        matches_df = PositionalIndex.open(spark, str(tmp_path / "index")).search(
            phrases_df, slop
        )
    doc_matches_df = matches_df.join(
        docs_df.select("doc_id", text_key("text").alias("text_key")), "text_key"
    )
    assert expected and collect_sorted_tuples(
        doc_matches_df, "phrase_id", "doc_id", "start", "end"
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("slop", "broadcast_bytes"), [(0, skew.MAX_BROADCAST_BYTES), (2, 0)]
)
def test_finds_matches_at_every_offset_in_long_text(spark, slop, broadcast_bytes):
    phrase = (
        make_numbered_words("q", 1, 6)
        + " x" * slop
        + " "
        + make_numbered_words("q", 7, 13)
    )
    docs_df = create_documents_df(spark, [(n, "w " * n + phrase) for n in range(300)])
    with patch.object(skew, "MAX_BROADCAST_BYTES", broadcast_bytes):
        marked_df = mark_contamination(
            docs_df, create_benchmark_df(spark, BENCHMARK_ITEMS), slop=slop
        )
    assert collect_sorted_tuples(marked_df, "doc_id", "n_hit", "item_ids") == [
        (n, 13 + slop, ["10", "2"]) for n in range(300)
    ]


def test_long_nested_and_overlapping_matches_count_each_word_once_with_edge_case_rows(
    spark,
):
    items = [
        (1, make_numbered_words("q", 1, 300)),
        (2, "q1 q2"),
        (2, "q5 q6"),
        (None, make_numbered_words("q", 299, 302)),
        (3, None),
    ]
    text = make_numbered_words("w", 1, 100) + " " + make_numbered_words("q", 1, 310)
    docs_df = create_documents_df(
        spark, [(None, text), (1, text), (1, text), (1, ""), (2, None)]
    )
    marked_df = mark_contamination(
        docs_df, create_benchmark_df(spark, items), window_words=300
    )
    contaminated = (410, 302, ["1", "2"])
    clean = (0, 0, [])
    expected = [
        (None, *contaminated),
        (1, *clean),
        (1, *contaminated),
        (1, *contaminated),
        (2, *clean),
    ]
    assert (
        collect_sorted_tuples(marked_df, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_search_does_not_shuffle_by_term_or_phrase_id(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    index = PositionalIndex.build(create_documents_df(session, [(1, "a b c d")]))
    matches_df = index.search(
        session.createDataFrame(
            [(1, ["b", "c", "d"])], "phrase_id int, terms array<string>"
        )
    )
    shuffles = [
        line
        for line in get_physical_plan(matches_df).splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not [
        line for line in shuffles if "term#" in line or "phrase_id#" in line
    ]
    assert collect_sorted_tuples(matches_df, "start", "end") == [(1, 4)]


def test_job_matches_reference_sql_without_python_udfs(spark, sample_dir):
    overlap_df = jobs.benchmark_overlap(spark, sample_dir)
    assert_same_rows(
        overlap_df.toArrow(), run_corpus_sql(sql.BENCHMARK_OVERLAP_SQL, sample_dir)
    )
    assert "Python" not in get_physical_plan(overlap_df)
