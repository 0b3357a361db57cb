"""Detect benchmark contamination in training documents using a positional index of the documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from tallyhouse.llm.positional_index import PositionalIndex
from tallyhouse.llm.texts import (
    join_by_text,
    extract_words,
    anti_join_by_text,
    lower_ascii,
    text_key,
    text_or_empty,
)
from tallyhouse.operators.skew import join_on_keys
from tallyhouse.session import materialize

WINDOW_WORDS = 13
# A document is contaminated when at least 1 / WORDS_PER_HIT of its words match the benchmark.
WORDS_PER_HIT = 20


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``(item_id, terms, phrase_id)`` for each sliding word window (n-gram). Shorter items yield one window."""
    words_df = benchmark.select(
        "item_id", extract_words(lower_ascii(text_or_empty("text"))).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window_words))
    windows_df = words_df.filter(size("words") > 0).select(
        "item_id", explode(windows).alias("terms")
    )
    return windows_df.withColumn("phrase_id", text_key(array_join("terms", " ")))


def compute_overlap_by_text(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    slop: int = 0,
) -> DataFrame:
    """Return ``(text_key, n_words, n_hit, item_ids, contaminated)`` for each indexed text that has words.

    A word counts as a hit if it is part of a match for any window of ``benchmark``, which has the
    columns ``item_id`` and ``text``. A match may contain up to ``slop`` inserted words. Items without
    words produce no windows. Items with a null id contribute hits but are omitted from ``item_ids``.
    """
    windows = materialize(build_benchmark_windows(benchmark, window_words).distinct())
    matches = materialize(
        index.search(windows.select("phrase_id", "terms").distinct(), slop)
    )
    # Matches can overlap, so count only the words not already covered by a preceding match.
    preceding_rows = (
        Window.partitionBy("text_key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Materialize the counts so that no task holds the sorted matches while also running the joins below.
    hit_counts = materialize(
        matches.withColumn(
            "first_new", greatest("start", F.max("end").over(preceding_rows))
        )
        .filter("first_new < end")
        .groupBy("text_key")
        .agg(F.sum(col("end") - col("first_new")).alias("n_hit"))
    )
    item_ids = (
        join_on_keys(
            matches.select("text_key", "phrase_id").distinct(),
            windows.drop("terms"),
            ["phrase_id"],
        )
        .groupBy("text_key")
        .agg(sort_array(collect_set(col("item_id").cast("string"))).alias("item_ids"))
    )
    overlap = (
        index.lengths()
        .join(hit_counts, "text_key", "left")
        .join(item_ids, "text_key", "left")
        .fillna({"n_hit": 0})
    )
    return overlap.withColumn(
        "contaminated", words_per_hit * col("n_hit") >= col("n_words")
    )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **match_options: int
) -> DataFrame:
    """Add the columns from `compute_overlap_by_text`, forwarding ``match_options`` to it.

    ``item_ids`` is a sorted array of distinct strings. Null texts and texts without words are never
    contaminated, and neither is any text if the benchmark is empty. Long texts are indexed in full.
    Document ids are ignored, so duplicate texts and rows get the same result. Empty input produces
    empty output. Existing columns are preserved unless they share a name with a new column.
    """

    def build_output_columns(match: Column) -> dict[str, Column]:
        defaults = {
            "n_words": lit(0),
            "n_hit": lit(0),
            "item_ids": array(),
            "contaminated": lit(False),
        }
        return {
            name: coalesce(match[name], default) for name, default in defaults.items()
        }

    overlap = compute_overlap_by_text(
        PositionalIndex.build(docs, text=text), benchmark, **match_options
    )
    return join_by_text(docs, text, overlap, build_output_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **match_options: int
) -> DataFrame:
    """Drop the rows that `mark_contamination` would flag and return the rest unchanged."""
    overlap = compute_overlap_by_text(
        PositionalIndex.build(docs, text=text), benchmark, **match_options
    )
    return anti_join_by_text(docs, text, overlap.filter("contaminated"))
