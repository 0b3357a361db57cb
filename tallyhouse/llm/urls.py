"""Allowing or blocking pages by their URL, in SQL functions alone.

Explicit rules decide first. Every other URL is judged by a logistic regression on hashed character
n-grams of its host and path, which is trained from a small table of labelled URLs.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exp,
    explode,
    flatten,
    from_json,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName, quoted, unique_column_name
from tallyhouse.llm.arrays import let
from tallyhouse.llm.texts import lower_ascii, text_or_empty
from tallyhouse.operators.skew import dimension_join
from tallyhouse.session import materialize

NGRAM_LENGTHS = (3, 4, 5)
NUM_HASH_BUCKETS = 1 << 14
MAX_TRAINING_URLS = 4_000
TRAINING_ITERATIONS = 15

_STEP, _DAMPING, _PENALTY = 3.0, 1e-3, 1e-5
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_host(url: ColumnOrName) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased; else empty."""
    return lower_ascii(regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: ColumnOrName) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 2)


def hash_ngrams(url: ColumnOrName, buckets: int) -> Column:
    """The distinct buckets of a URL's n-grams, and bucket 0, which every URL has and so acts as the intercept."""

    def grams_of(part: str, value: Column) -> Column:
        def hashes(characters: Column, length: int) -> Column:
            return transform(
                characters,
                lambda _, n: xxhash64(lit(part), F.slice(characters, n + 1, length)),
            )

        characters = split(concat(lit("^"), value, lit("$")), "")
        return let(
            characters,
            lambda bound: concat(*(hashes(bound, length) for length in NGRAM_LENGTHS)),
        )

    grams = concat(
        grams_of("host", extract_host(url)), grams_of("path", extract_path(url))
    )
    return array_prepend(
        array_distinct(
            transform(grams, lambda h: (pmod(h, buckets - 1) + 1).cast("int"))
        ),
        0,
    )


@dataclass(frozen=True)
class UrlModel:
    """One weight for each bucket. A URL's features are its buckets, scaled to unit length."""

    weights: Sequence[float]

    def block_probability(self, url: ColumnOrName) -> Column:
        return let(hash_ngrams(url, len(self.weights)), self._probability)

    def _probability(self, features: Column) -> Column:
        weights = from_json(
            lit(json.dumps([round(weight, 5) for weight in self.weights])),
            "array<double>",
        )
        margin = aggregate(
            features, lit(0.0), lambda total, bucket: total + weights[bucket]
        )
        return 1 / (1 + exp(-margin / sqrt(size(features))))

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_urls: int = MAX_TRAINING_URLS,
        buckets: int = NUM_HASH_BUCKETS,
        rounds: int = TRAINING_ITERATIONS,
    ) -> "UrlModel":
        """Train on at most ``max_urls`` distinct rows ``(url, blocked)``, drawn by hash.

        Each round is one aggregation that gives the gradient of the penalised log loss, and an
        AdaGrad step. Rows with a null label are left out. Without rows, every URL scores 0.5.
        """
        known = (
            labelled.select("url", col("blocked").cast("int"))
            .dropna(subset="blocked")
            .distinct()
        )
        drawn = known.orderBy(xxhash64("url"), "blocked").limit(max_urls)
        examples = materialize(
            drawn.select(hash_ngrams("url", buckets).alias("features"), "blocked")
        ).coalesce(1)
        count = examples.count()
        features = col("features")
        weights = [0.0] * buckets
        squares = [0.0] * buckets
        for _ in range(rounds if count else 0):
            error = (
                (cls(weights)._probability(features) - col("blocked"))
                / sqrt(size(features))
                / count
            )
            errors = examples.select(features, error.alias("error")).select(
                explode(features), "error"
            )
            for bucket, slope in errors.groupBy("col").sum("error").collect():
                slope += _PENALTY * weights[bucket]
                squares[bucket] += slope * slope
                weights[bucket] -= (
                    _STEP * slope / (math.sqrt(squares[bucket]) + _DAMPING)
                )
        return cls(weights)


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each ``host`` that has any, the ``rules`` of itself and of the domains above it."""
    listed = rules.dropna(subset=["host", "verdict"]).select(
        lower_ascii(col("host")).alias("domain"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    name = concat("domain", "path")
    # The greatest of these structs is the rule that wins.
    rule = struct(F.length(name).alias("length"), "verdict", name.alias("name"), "path")
    by_domain = listed.groupBy("domain").agg(collect_set(rule).alias("rules"))
    deepest = listed.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, deepest + 1))
        )
    )
    fitting = dimension_join(
        hosts.withColumn("domain", explode(domains)), by_domain, ["domain"], "inner"
    )
    return fitting.groupBy("host").agg(flatten(collect_list("rules")).alias("rules"))


def apply_rules(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` that fits with its ``verdict``, both null if none does.

    ``rules`` has any number of rows ``(host, path, verdict)``, where the verdict is ``allow`` or
    ``block``. A rule fits its host and all subdomains if the URL's path starts with its own. The
    longest rule wins, and of equally long ones a blocking one. A null or malformed URL has an empty
    host and path.
    """
    key = unique_column_name("host", pages)
    found = unique_column_name("rules", pages)
    by_host = materialize(
        _rules_by_host(pages.select(extract_host(url).alias("host")).distinct(), rules)
    )
    joined = dimension_join(
        pages.withColumn(key, extract_host(url)), by_host.toDF(key, found), [key]
    )
    best = let(
        extract_path(url),
        lambda path: array_max(
            F.filter(found, lambda rule: path.startswith(rule["path"]))
        ),
    )
    added = {
        "host": col(key),
        "path": extract_path(url),
        "rule": best["name"],
        "verdict": best["verdict"],
    }
    return (
        joined.select(*map(quoted, pages.columns), key, found)
        .withColumns(added)
        .drop(key, found)
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    labelled: DataFrame | None = None,
    threshold: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Add the columns of `apply_rules` and a model's ``block_probability``, which decides where no rule does.

    The model learns from ``labelled``, as `UrlModel.fit` takes it. Without that table it learns from
    the URLs that the rules decide, and so extends them to their look-alikes. It blocks above the
    ``threshold``, so with nothing to learn from it allows everything. Null, long and repeated URLs
    are judged like any others, and an empty table stays empty. Other columns are kept unless they
    have one of the new names.
    """
    own_url = unique_column_name("url", pages)
    ruled = apply_rules(pages.withColumn(own_url, col(url)), rules, own_url)
    if labelled is None:
        labelled = ruled.select(
            col(own_url).alias("url"), (col("verdict") == "block").alias("blocked")
        )
    scored = ruled.withColumn(
        "block_probability", UrlModel.fit(labelled).block_probability(own_url)
    ).drop(own_url)
    by_model = when(col("block_probability") > threshold, "block").otherwise("allow")
    return scored.withColumn("verdict", coalesce("verdict", by_model))
