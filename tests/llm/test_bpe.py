import hashlib
import struct

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bpe, jobs
from tallyhouse.llm.merges import MergeTable, replay_merges
from tallyhouse.llm.word_splitting import SPLIT_PATTERN, build_word_splitter
from tests.llm.corpus import (
    create_documents_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    prose,
)
from tests.support import read_input_rows, collect_sorted_tuples

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_vocabulary()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=30)),
)
def test_replay_merges_matches_tiktoken_for_arbitrary_rank_order(tokens, words):
    vocabulary = bpe.Vocabulary(
        BYTE_RANKS | {token.encode(): 256 + i for i, token in enumerate(tokens)}
    )
    token_ids = replay_merges(
        [word.encode() for word in words], MergeTable.of(vocabulary.ranks)
    )
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    assert token_ids.to_pylist() == [encode(word) for word in words]


def test_newly_formed_lower_rank_pair_merges_before_remaining_pairs():
    merge_table = MergeTable.of(BYTE_RANKS | {b"aba": 256, b"ab": 257})
    assert replay_merges([b"abab", b"abbab"], merge_table).to_pylist() == [
        [256, ord("b")],
        [257, ord("b"), 257],
    ]


@pytest.mark.parametrize("unit", ["a", "the", "=-"])
def test_replay_merges_matches_tiktoken_for_very_long_words(vocabulary, unit):
    word = unit * 10_001
    token_ids = replay_merges([word.encode()], MergeTable.of(vocabulary.ranks))
    assert token_ids.to_pylist() == [
        build_tiktoken_encoding(vocabulary).encode_ordinary(word)
    ]


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S+|\s"])
@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.text("'''  \n\u00a0strevlmdé1½.😀", max_size=12), min_size=1, max_size=4
    )
)
def test_word_splitter_matches_regex(pattern, texts):
    expected = [
        [word.encode() for word in regex.findall(pattern, text)] for text in texts
    ]
    assert (
        build_word_splitter(pattern)([text.encode() for text in texts]).to_pylist()
        == expected
    )


@pytest.mark.parametrize("max_lexicon_words", [0, 50, bpe.MAX_LEXICON_WORDS])
def test_edge_case_texts_match_tiktoken_and_round_trip_for_any_lexicon_size(
    spark, vocabulary, max_lexicon_words
):
    whitespace_text = "it's  a\u00a0b\x1c\x85\u2028 \u3000c   \n\n 12½ <|endoftext|>"
    rows = [
        *make_edge_case_rows(),
        (1, "a" * 5_000),
        (2, whitespace_text),
        (3, "".join(map(chr, range(0x3000)))),
    ]
    encoded_df = bpe.encode(
        create_documents_df(spark, rows),
        vocabulary,
        max_lexicon_words=max_lexicon_words,
    )
    decoded_rows = bpe.decode(encoded_df, vocabulary).collect()
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    assert len(decoded_rows) == len(rows) and preserves_conflicting_columns(encoded_df)
    for row in decoded_rows:
        assert row.token_ids == encode(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_token_ids_stay_aligned_with_rows_when_task_spans_multiple_replay_batches(
    spark, vocabulary
):
    rows = [*((doc_id, prose(doc_id, 2_000) * 50) for doc_id in range(20)), (20, None)]
    result = bpe.encode(
        create_documents_df(spark, rows).coalesce(1), vocabulary, max_lexicon_words=50
    ).toArrow()
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    for (_, text), token_ids in zip(
        rows, result.sort_by("doc_id")["token_ids"], strict=True
    ):
        assert token_ids.values.to_numpy().tolist() == encode(text or "")


def test_encode_and_decode_packed_ids_match_tiktoken(spark, vocabulary):
    result_df = bpe.encode_and_decode(
        create_documents_df(spark, make_edge_case_rows()), vocabulary
    )
    encode = build_tiktoken_encoding(vocabulary).encode
    assert result_df.count() == len(
        make_edge_case_rows()
    ) and preserves_conflicting_columns(result_df)
    for row in result_df.collect():
        assert [
            token for (token,) in struct.iter_unpack("<I", row.packed_ids)
        ] == encode(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_null_and_unknown_ids_decode_to_null(spark):
    token_ids_df = spark.createDataFrame(
        [([104, 105],), ([],), (None,), ([104, None],), ([999],)],
        "token_ids array<int>",
    )
    assert [
        row.decoded
        for row in bpe.decode(token_ids_df, bpe.Vocabulary(BYTE_RANKS)).collect()
    ] == [b"hi", b"", *[None] * 3]


def test_empty_table(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_round_trip_job_digests_match_tiktoken(spark, sample_dir, vocabulary):
    expected = []
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    for doc in read_input_rows(sample_dir, "documents"):
        token_ids = encode(doc["text"])
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), doc["text"].encode()
        expected.append(
            (
                doc["doc_id"],
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_tuples(jobs.token_round_trip(spark, sample_dir)) == sorted(
        expected
    )
