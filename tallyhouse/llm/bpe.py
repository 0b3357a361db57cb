"""Byte-level BPE encoding and decoding by replaying a vocabulary's merges over the words of a corpus.

The corpus is first reduced to its distinct words, and the merges are replayed in training order over
batches of many thousands of words. Texts are then encoded by lookup in the resulting size-limited
lexicon. Rare words missing from the lexicon are encoded with the same replay in the task that reads
them, so texts are never shuffled and the token ids do not depend on the lexicon size.
"""

import base64
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, log2, octet_length

from tallyhouse.functions.columns import unique_column_name
from tallyhouse.llm.merges import MergeTable, replay_merges
from tallyhouse.llm.texts import (
    iter_arrow_values,
    batch_by_bytes,
    map_text_stream,
    text_bytes,
)
from tallyhouse.llm.word_splitting import SPLIT_PATTERN, build_word_splitter
from tallyhouse.session import materialize

MAX_LEXICON_WORDS = 500_000
MAX_LEXICON_WORD_BYTES = 32
# A replay has a fixed cost per rank it encounters, so batch the rare words of several text blocks to amortize it.
_BLOCKS_PER_REPLAY = 8
_REPLAY_BYTES = 3 << 19
_DECODE_BATCH_ROWS = 512


@dataclass(frozen=True)
class Vocabulary:
    """A mapping of tokens to ranks. A token's rank is its id, and lower ranks are merged first."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. The file is only needed on the driver."""
        lines = map(
            bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines())
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def count_words(
    docs: DataFrame, pattern: str = SPLIT_PATTERN, text_col: str = "text"
) -> DataFrame:
    """Return each distinct ``word`` (as bytes) with its ``occurrences``, pre-aggregating before the shuffle."""
    split_words = build_word_splitter(pattern)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batch_by_bytes(iter_arrow_values(batch[0] for batch in batches)):
            yield pa.record_batch(
                split_words(block).flatten().value_counts().flatten(),
                ["word", "occurrences"],
            )

    partial_counts_df = docs.select(text_bytes(text_col).alias("text")).mapInArrow(
        count_partition, "word binary, occurrences long"
    )
    return partial_counts_df.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _most_frequent_words(counts_df: DataFrame, max_words: int) -> DataFrame:
    """Return up to ``max_words`` of the most frequent words, taking whole frequency buckets to avoid a sort."""
    short_words_df = counts_df.filter(octet_length("word") <= MAX_LEXICON_WORD_BYTES)
    bucketed_df = materialize(
        short_words_df.select("word", floor(8 * log2("occurrences")).alias("band"))
    )
    total_words = 0
    for bucket, num_words in sorted(
        bucketed_df.groupBy("band").count().collect(), reverse=True
    ):
        total_words += num_words
        if total_words > max_words:
            return bucketed_df.filter(col("band") > bucket).select("word")
    return bucketed_df.select("word")


def _build_lexicon(words_df: DataFrame, merges: Broadcast) -> list[pa.Array]:
    """Encode a bounded set of words on the executors and collect the words and their token ids to the driver."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batch_by_bytes(
            iter_arrow_values(batch["word"] for batch in batches), _REPLAY_BYTES
        ):
            yield pa.record_batch(
                {"word": block, "ids": replay_merges(block, MergeTable(*merges.value))}
            )

    repartitioned_df = words_df.repartition(
        words_df.sparkSession.sparkContext.defaultParallelism, "word"
    )
    lexicon = repartitioned_df.mapInArrow(
        encode_partition, "word binary, ids array<int>"
    ).toArrow()
    return [
        lexicon["word"].combine_chunks(),
        lexicon["ids"].combine_chunks().cast(pa.list_(pa.int32())),
    ]


def _encode_words(
    words: pa.Array, lexicon_words: pa.Array, lexicon_ids: pa.Array, merges: MergeTable
) -> pa.ListArray:
    """Look up each word's token ids in the lexicon, falling back to replaying the merges."""
    is_used = pc.is_in(lexicon_words, words.unique())
    known_words = lexicon_words.filter(is_used)
    # Known words get the first dictionary indices, so the remaining entries are the rare words.
    dict_encoded = pa.concat_arrays([known_words, words]).dictionary_encode()
    rare_blocks = batch_by_bytes(
        dict_encoded.dictionary[len(known_words) :].to_pylist(), _REPLAY_BYTES
    )
    ids_by_index = pa.concat_arrays(
        [
            lexicon_ids.filter(is_used),
            *(replay_merges(block, merges) for block in rare_blocks),
        ]
    )
    return ids_by_index.take(dict_encoded.indices[len(known_words) :])


def _encode_blocks(
    blocks: Iterable[pa.ListArray], encode_words: Callable[[pa.Array], pa.ListArray]
) -> Iterator[pa.ListArray]:
    """Encode blocks of pre-tokenized texts (lists of words) into blocks of token id lists."""
    dict_encoded = (
        (texts.offsets, texts.flatten().dictionary_encode()) for texts in blocks
    )
    for batch in batched(dict_encoded, _BLOCKS_PER_REPLAY):
        ids = encode_words(pa.concat_arrays([words.dictionary for _, words in batch]))
        for text_offsets, words in batch:
            ids_per_word = ids.take(words.indices)
            ids = ids[len(words.dictionary) :]
            yield pa.ListArray.from_arrays(
                ids_per_word.offsets.take(text_offsets), ids_per_word.values
            )


def _build_encoder(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str, max_lexicon_words: int
) -> Callable[[Iterable[list[bytes]]], Iterator[pa.ListArray]]:
    """Build and broadcast the corpus lexicon, and return a function that encodes text blocks on the executors."""
    sc = docs.sparkSession.sparkContext
    split_words = build_word_splitter(vocabulary.pattern)
    merges = sc.broadcast(tuple(MergeTable.of(vocabulary.ranks)))
    frequent_words_df = _most_frequent_words(
        count_words(docs, vocabulary.pattern, text_col), max_lexicon_words
    )
    lexicon = sc.broadcast(_build_lexicon(frequent_words_df, merges))

    def encode_words(words: pa.Array) -> pa.ListArray:
        return _encode_words(words, *lexicon.value, MergeTable(*merges.value))

    return lambda blocks: _encode_blocks(map(split_words, blocks), encode_words)


def _build_decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.ListArray], pa.Array]:
    token_lookup = spark.sparkContext.broadcast(
        (
            pa.array(vocabulary.ranks.values(), pa.int32()),
            pa.array(vocabulary.ranks.keys(), pa.binary()),
        )
    )

    def decode_block(ids: pa.ListArray) -> pa.Array:
        vocab_ids, vocab_tokens = token_lookup.value
        offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()])
        tokens = vocab_tokens.take(pc.index_in(ids.flatten(), vocab_ids))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    return decode_block


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    max_lexicon_words: int = MAX_LEXICON_WORDS,
) -> DataFrame:
    """Add a ``token_ids`` column with the BPE encoding of each full text, without special tokens.

    Null or empty text yields no ids, duplicate rows are each encoded, and empty input gives empty output.
    Ties between equal pairs merge leftmost first. Other columns are preserved, but an existing ``token_ids``
    is overwritten. The broadcast lexicon holds at most ``max_lexicon_words`` words of up to 32 bytes each.
    """
    encode_blocks = _build_encoder(docs, vocabulary, text_col, max_lexicon_words)
    return docs.withColumn(
        "token_ids", map_text_stream(text_col, encode_blocks, "array<int>")
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column of bytes. It is null if the id array is null or contains a null or unknown id."""
    decode_block = _build_decoder(encoded_df.sparkSession, vocabulary)

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from (
                decode_block(ids.slice(offset, _DECODE_BATCH_ROWS))
                for offset in range(0, len(ids), _DECODE_BATCH_ROWS)
            )

    return encoded_df.withColumn(
        "decoded", decode_udf(col(token_ids_col).cast("array<int>"))
    )


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    max_lexicon_words: int = MAX_LEXICON_WORDS,
) -> DataFrame:
    """Run `encode` and then `decode` in a single Python worker, which uses far less memory than two.

    Adds ``decoded`` and ``packed_ids``, the token ids packed as little-endian unsigned 32-bit integers.
    """
    encode_blocks = _build_encoder(docs, vocabulary, text_col, max_lexicon_words)
    decode_block = _build_decoder(docs.sparkSession, vocabulary)

    def round_trip(blocks: Iterator[list[bytes]]) -> Iterator[pa.Array]:
        for ids in encode_blocks(blocks):
            packed_ids = pa.array(
                [row_ids.values.to_numpy().astype("<u4").tobytes() for row_ids in ids]
            )
            yield pa.StructArray.from_arrays(
                [packed_ids, decode_block(ids)], ["packed_ids", "decoded"]
            )

    struct_col = unique_column_name("both", docs)
    round_trip_df = docs.withColumn(
        struct_col,
        map_text_stream(
            text_col, round_trip, "struct<packed_ids:binary,decoded:binary>"
        ),
    )
    return round_trip_df.withColumns(
        {name: col(struct_col)[name] for name in ("packed_ids", "decoded")}
    ).drop(struct_col)
