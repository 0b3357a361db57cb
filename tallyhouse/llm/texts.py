"""Shared helpers for text operators: word extraction, content hash keys and batched Arrow UDFs."""

from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from tallyhouse.functions.columns import (
    ColumnOrName,
    to_column,
    quoted,
    unique_column_name,
)
from tallyhouse.llm.membership import KeyFilter
from tallyhouse.operators.skew import (
    find_skewed_groups,
    is_broadcastable,
    lookup_join,
    piece_rows,
)
from tallyhouse.session import materialize

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_BYTES = 1 << 20

# Documents are much larger than typical rows, so far fewer duplicates are enough to cause skew.
_DUPLICATES_PER_SPLIT = 500


def text_or_empty(text: ColumnOrName) -> Column:
    return coalesce(to_column(text).cast("string"), lit(""))


def text_bytes(text: ColumnOrName) -> Column:
    return text_or_empty(text).cast("binary")


def text_key(text: ColumnOrName) -> Column:
    """Return the first 128 bits of the text's SHA-256. Unlike an id, it is never null and identifies one text."""
    return unhex(substring(sha2(text_bytes(text), 256), 1, 32))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. The slower ``translate`` is needed only for non-ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def extract_words(text: ColumnOrName) -> Column:
    """Split a text into an array of words, preserving case."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def batch_by_bytes(
    texts: Iterable[bytes], block_bytes: int = BLOCK_BYTES
) -> Iterator[list[bytes]]:
    """Group whole texts into blocks in input order, yielding each block once it reaches ``block_bytes``."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text) + 1
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def iter_arrow_values(arrays: Iterable[pa.Array]) -> Iterator:
    """Yield values from Arrow arrays one at a time, to avoid holding a second copy of a batch in memory."""
    return (value.as_py() for array in arrays for value in array)


def map_text_stream(
    text: ColumnOrName,
    func: Callable[[Iterator[list[bytes]]], Iterable[pa.Array]],
    return_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to each task's ordered stream of UTF-8 text blocks. It may read ahead."""

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(batch_by_bytes(iter_arrow_values(batches)))

    # Mark as nondeterministic so Spark does not re-evaluate the UDF in every filter and expression that uses it.
    return process_batches.asNondeterministic()(text_bytes(text))


def map_text_blocks(
    text: ColumnOrName, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to one block of UTF-8 texts at a time. It must return one value per text."""
    return map_text_stream(text, lambda blocks: map(func, blocks), return_type)


def _join_with_skew_handling(
    df: DataFrame, lookup_df: DataFrame, key_col: str, how: str
) -> DataFrame:
    skewed_groups = find_skewed_groups(
        df, [key_col], min(_DUPLICATES_PER_SPLIT, piece_rows(df.sparkSession))
    )
    return lookup_join(df, lookup_df, [key_col], how, heavy=skewed_groups)


def join_by_text(
    docs: DataFrame,
    text: str,
    results_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results_df`` on the text hash and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching row as a struct, which is null if there is no match.
    ``results_df`` must have at most one row per ``text_key``. Heavily duplicated texts are salted.
    """
    key_col = unique_column_name("key", docs)
    result_col = unique_column_name("found", docs)
    lookup_df = results_df.select(
        col("text_key").alias(key_col),
        struct(*results_df.drop("text_key").columns).alias(result_col),
    )
    joined_df = _join_with_skew_handling(
        docs.withColumn(key_col, text_key(text)), lookup_df, key_col, "left"
    )
    return joined_df.withColumns(build_columns(col(result_col))).drop(
        key_col, result_col
    )


def anti_join_by_text(docs: DataFrame, text: str, excluded_df: DataFrame) -> DataFrame:
    """Return, unchanged, the rows whose text hash is not among the distinct ``text_key`` values in ``excluded_df``.

    If the keys are too large to broadcast, a membership filter is applied first so that only possible
    matches are shuffled.
    """
    key_col = unique_column_name("key", docs)
    keyed_df = docs.withColumn(key_col, text_key(text))
    keys_df = materialize(excluded_df.select(col("text_key").alias(key_col)))
    if is_broadcastable(keys_df):
        unmatched_df = keyed_df.join(broadcast(keys_df), key_col, "left_anti")
    else:
        key_filter = KeyFilter.of(keys_df, key_col).stored()
        false_positives_df = _join_with_skew_handling(
            key_filter.possible_members(keyed_df), keys_df, key_col, "left_anti"
        )
        unmatched_df = key_filter.certain_strangers(keyed_df).unionByName(
            false_positives_df
        )
    return unmatched_df.select(*map(quoted, docs.columns))
