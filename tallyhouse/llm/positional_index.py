"""A positional inverted index with phrase and proximity search, implemented with Spark SQL functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    forall,
    greatest,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.membership import KeyFilter
from tallyhouse.llm.texts import extract_words, lower_ascii, text_key
from tallyhouse.operators.skew import dimension_join, is_broadcastable, join_on_keys
from tallyhouse.session import materialize, new_scratch_dir

# Candidates are prefiltered on this many of a phrase's rarest terms before its common terms are looked up.
_SCREENING_TERMS = 2
# Posting lists are intersected in buckets of this many words, so that long texts do not create large groups.
_BUCKET_WORDS = 128


def _hash_term(word: str) -> Column:
    return xxhash64(lower_ascii(col(word)))


def _position_bucket(position: Column) -> Column:
    return floor(position / _BUCKET_WORDS)


def _group_postings_by_bucket(postings: DataFrame, max_offset: int) -> DataFrame:
    """Collect the postings in each bucket (``stretch``) and up to ``max_offset`` words past it into a ``term_at`` map.

    The aggregation also deduplicates the postings of identical texts before the shuffle.
    """
    position = col("position")
    buckets = sequence(
        _position_bucket(greatest(position - max_offset, lit(0))),
        _position_bucket(position),
    )
    return (
        postings.withColumn("stretch", explode(buckets))
        .groupBy("text_key", "stretch")
        .agg(map_from_entries(collect_set(struct("position", "term"))).alias("term_at"))
    )


def _find_term_position(phrase_term: Column, slop: int) -> Column:
    """Return the first position in ``term_at`` that matches ``phrase_term`` for a phrase at ``start``, or null."""
    expected = col("start") + phrase_term["offset"]
    allowed = sequence(
        expected, when(phrase_term["offset"] > 0, expected + slop).otherwise(expected)
    )
    return array_min(
        F.filter(
            allowed,
            lambda position: try_element_at("term_at", position) == phrase_term["term"],
        )
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index whose ``postings`` have one ``(text_key, position, term)`` row per word.

    A term is the 64-bit hash of the ASCII-lowercased word, which is much faster to scan for than a string.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, text: str = "text"
    ) -> "PositionalIndex":
        """Write the postings of all texts, without a shuffle, to the new directory ``path`` or a scratch directory."""
        # Passing the key through a generator stops codegen from rehashing the text for every word.
        keyed = docs.select(
            explode(array(text_key(text))).alias("text_key"), col(text).alias("text")
        )
        words = keyed.select(
            "text_key", posexplode(extract_words("text")).alias("position", "term")
        )
        path = path or new_scratch_dir(docs.sparkSession)
        words.withColumn("term", _hash_term("term")).write.parquet(
            path, compression="zstd"
        )
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return ``(text_key, n_words)`` for each distinct text with at least one word."""
        return self.postings.groupBy("text_key").agg(
            (F.max("position").cast("long") + 1).alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return all matches ``(phrase_id, text_key, start, end)`` for ``(phrase_id, terms)`` rows with unique ids.

        A phrase matches where its first term occurs and each later term occurs at its own offset
        from that position, or up to ``slop`` words later. ``end`` is the position after the last
        matched word. A phrase with no terms never matches.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        by_rarity = materialize(self._rarest_first(phrases))
        (max_terms,) = by_rarity.agg(F.max(size("terms"))).first()
        max_offset = (max_terms or 1) - 1 + slop
        starts = self._starts(
            by_rarity.select("phrase_id", inline(F.slice("terms", 1, 1))), slop
        )
        rarest_terms = by_rarity.withColumn(
            "terms", F.slice("terms", 1, _SCREENING_TERMS)
        )
        return self._intersect(
            self._intersect(starts, rarest_terms, slop, max_offset),
            by_rarity,
            slop,
            max_offset,
        )

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        """Return the postings of ``terms``, plus a few false positives that later joins on ``term`` remove."""
        return KeyFilter.of(terms, "term").possible_members(self.postings)

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's ``terms`` as ``(frequency, offset, term)``, sorted by ascending corpus frequency."""
        terms = phrases.select("phrase_id", posexplode("terms").alias("offset", "term"))
        terms = terms.withColumn("term", _hash_term("term"))
        frequencies = materialize(
            self._lists_of(terms).groupBy("term").agg(count("*").alias("frequency"))
        )
        return (
            dimension_join(terms, frequencies, ["term"])
            .groupBy("phrase_id")
            .agg(
                sort_array(collect_list(struct("frequency", "offset", "term"))).alias(
                    "terms"
                )
            )
        )

    def _starts(self, terms: DataFrame, slop: int) -> DataFrame:
        """Return candidate start positions for each phrase, derived from the posting list of one of its terms."""
        expected_position = explode(sequence(col("position") - slop, "position"))
        # Deduplicate before the join fans each posting out to every phrase that contains its term.
        positions = (
            self._lists_of(terms)
            .select("text_key", "term", expected_position.alias("due"))
            .distinct()
        )
        if is_broadcastable(terms):
            joined = positions.join(broadcast(terms), "term")
        else:
            joined = join_on_keys(materialize(positions), terms, ["term"])
        starts = joined.select(
            "phrase_id", "text_key", (col("due") - col("offset")).alias("start")
        )
        return starts.filter("start >= 0")

    def _intersect(
        self, candidates: DataFrame, phrases: DataFrame, slop: int, max_offset: int
    ) -> DataFrame:
        """Keep the candidates that appear in the offset-adjusted posting list of each of their phrase's ``terms``.

        No term is more than ``max_offset`` words after the start, so one row holds all postings a candidate needs.
        """
        candidates = materialize(candidates.select("phrase_id", "text_key", "start"))
        postings = self._lists_of(phrases.select(inline("terms")))
        # Common terms occur in every text, so filter out texts with no candidate before the shuffle.
        postings = KeyFilter.of(candidates, "text_key").possible_members(postings)

        def join_terms(df: DataFrame) -> DataFrame:
            return dimension_join(df, phrases, ["phrase_id"], "inner")

        def join_postings(df: DataFrame) -> DataFrame:
            bucketed = df.withColumn("stretch", _position_bucket(col("start")))
            return bucketed.join(
                _group_postings_by_bucket(postings, max_offset), ["text_key", "stretch"]
            )

        # Join broadcastable terms last to avoid shuffling them with every candidate.
        if is_broadcastable(phrases):
            joined = join_terms(join_postings(candidates))
        else:
            joined = join_postings(join_terms(candidates))
        positions = transform(
            "terms", lambda phrase_term: _find_term_position(phrase_term, slop)
        )
        matches = joined.filter(forall(positions, isnotnull))
        return matches.select(
            "phrase_id", "text_key", "start", (array_max(positions) + 1).alias("end")
        )
