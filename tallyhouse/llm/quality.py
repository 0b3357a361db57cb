"""Document quality scoring based on the fraction of text in good lines.

A linear-chain conditional random field (CRF) labels each line good or bad, using surface features of the
line and its two neighbours. A document's score is the mean of its lines' forward-backward marginals,
weighted by line length. No feature depends on a specific language's vocabulary.
"""

import math
import operator
from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.llm.crf import ChainCRF
from tallyhouse.llm.texts import map_text_blocks
from tallyhouse.operators.skew import dimension_join

MIN_QUALITY_SCORE = 0.7
MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_LINES = 80_000

# Map each byte to a character class: lowercase or non-ASCII (a), uppercase (A), digit, space, punctuation or symbol (#).
_CHAR_CLASSES = {
    ascii_lowercase: "a",
    ascii_uppercase: "A",
    digits: "0",
    whitespace: " ",
    ".,;:'\"()-": ".",
    "!?": "!",
}
_CHAR_CLASS_TABLE = bytes(
    ord(
        next(
            (
                char_class
                for chars, char_class in _CHAR_CLASSES.items()
                if chr(byte) in chars
            ),
            "a" if byte > 127 else "#",
        )
    )
    for byte in range(256)
)


def _extract_line_features(line: bytes, is_repeated: bool) -> tuple[float, ...]:
    """Return the features of a non-blank line, each ranging from 0 to about 1."""
    char_classes = line.translate(_CHAR_CLASS_TABLE)
    words = line.split()
    num_bytes = len(line)
    num_words = len(words)
    num_uppercase = char_classes.count(b"A")
    return (
        1.0,
        math.log(num_bytes) / 8,
        1 / num_words,
        min(1.0, num_bytes / num_words / 16),
        num_uppercase / max(1, num_uppercase + char_classes.count(b"a")),
        char_classes.count(b"0") / num_bytes,
        char_classes.count(b"#") / num_bytes,
        char_classes.count(b"# ") / num_words,
        min(1.0, char_classes.count(b"!") / num_words),
        min(1.0, char_classes.count(b".") / num_words),
        sum(map(operator.eq, words, words[1:])) / num_words,
        1 - len(set(words)) / num_words,
        1 - (len(set(pairwise(words))) + 1) / num_words,
        char_classes.startswith(b"A"),
        char_classes.endswith(b"."),
        char_classes.endswith(b"#"),
        is_repeated,
    )


_NUM_FEATURES = len(_extract_line_features(b".", False))


def _non_blank_lines(text: bytes) -> list[bytes]:
    return [line for line in map(bytes.strip, text.splitlines()) if line]


def _build_feature_matrix(lines: list[bytes]) -> np.ndarray:
    def iter_features() -> Iterator[tuple[float, ...]]:
        seen = set()
        for line in lines:
            yield _extract_line_features(line, line in seen)
            seen.add(line)

    return np.fromiter(iter_features(), (np.float32, _NUM_FEATURES), len(lines))


def _add_neighbour_features(
    line_features: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Append the previous and next lines' features to each line's own, zero-padded at sequence boundaries."""
    ends = np.cumsum(lengths)[lengths > 0]
    prev_features = np.roll(line_features, 1, axis=0)
    next_features = np.roll(line_features, -1, axis=0)
    prev_features[ends - lengths[lengths > 0]], next_features[ends - 1] = 0, 0
    return np.hstack([line_features, prev_features, next_features], dtype=np.float64)


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> DataFrame:
    def featurize(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_build_feature_matrix(_non_blank_lines(text)).ravel() for text in texts],
            pa.list_(pa.float32()),
        )

    quality = col("quality").cast("int")
    consistent_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(quality).alias("quality"), F.max(quality).alias("highest"))
        .filter("quality = highest")
    )
    matched_labels = dimension_join(
        docs.select("doc_id"), consistent_labels, ["doc_id"], "inner"
    ).distinct()
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    featurized = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            xxhash64("doc_id", "text").alias("draw"),
            "quality",
            map_text_blocks("text", featurize, "array<float>"),
        )
        .toDF("draw", "quality", "features")
        .withColumn("lines", (size("features") / _NUM_FEATURES).cast("long"))
    )
    # Document ids may be duplicated, so reapply the limit before the single-partition window counts lines.
    limited = (
        featurized.filter(col("lines").between(1, max_lines // 10))
        .orderBy("draw")
        .limit(max_documents)
    )
    cumulative_lines = F.sum("lines").over(
        Window.orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    )
    return limited.withColumn("fits", cumulative_lines <= max_lines).filter("fits")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> ChainCRF:
    """Train a CRF on the ``docs`` ``(doc_id, text)`` labelled 1 or 0 in ``labels`` ``(doc_id, quality)``.

    The hash-based sample has at most ``max_documents`` whole documents and ``max_lines`` lines, and
    skips documents longer than a tenth of ``max_lines``. Lines inherit their document's label, and
    documents are concatenated in pairs so that the model also sees label transitions. Null and conflicting
    labels are ignored. If there are no labelled lines, the model classifies every line as good.
    """
    sample = (
        _sample_training_docs(docs, labels, max_documents, max_lines)
        .toArrow()
        .sort_by("draw")
    )
    if not len(sample):
        return ChainCRF(10 * np.eye(3 * _NUM_FEATURES)[0], np.zeros((2, 2)))
    line_features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    lengths = sample["lines"].to_numpy()
    chain_lengths = np.add.reduceat(lengths, np.arange(0, len(lengths), 2))
    return ChainCRF.fit(
        _add_neighbour_features(line_features, chain_lengths),
        np.repeat(sample["quality"].to_numpy(), lengths),
        chain_lengths,
    )


def _score_texts(texts: list[bytes], model: ChainCRF) -> pa.Array:
    lines_per_text = [_non_blank_lines(text) for text in texts]
    lengths = np.array([len(lines) for lines in lines_per_text])
    features = _add_neighbour_features(
        np.concatenate([_build_feature_matrix(lines) for lines in lines_per_text]),
        lengths,
    )
    scores = [
        (
            (
                min(1.0, np.average(line_scores, weights=[len(line) for line in lines]))
                if lines
                else 0.0
            ),
            line_scores,
        )
        for lines, line_scores in zip(
            lines_per_text,
            np.split(model.marginals(features, lengths), np.cumsum(lengths)[:-1]),
        )
    ]
    return pa.array(
        scores,
        pa.struct({"score": pa.float64(), "line_scores": pa.list_(pa.float64())}),
    )


def score_quality(text: ColumnOrName, model: ChainCRF) -> Column:
    """Return a struct with the text's ``score``, from 0 to 1, and the ``line_scores`` of its non-blank lines.

    Null, empty and blank texts score 0, and long texts are scored in full without truncation.
    The score depends only on the text, so duplicate texts and rows get the same score.
    """
    return map_text_blocks(
        text,
        lambda texts: _score_texts(texts, model),
        "struct<score:double,line_scores:array<double>>",
    )


def drop_low_quality(
    docs: DataFrame,
    model: ChainCRF,
    min_score: float = MIN_QUALITY_SCORE,
    text: str = "text",
) -> DataFrame:
    """Keep the rows whose `score_quality` score is at least ``min_score``, unchanged and including duplicates."""
    return docs.filter(score_quality(text, model)["score"] >= min_score)
