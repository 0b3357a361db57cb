"""Detect license tags and notices in texts, and score how permissively each text is licensed.

An Aho-Corasick automaton matches all phrases in a single pass over a text's words, ignoring case
and punctuation. The text after an identifier tag is parsed as a license expression.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.license_expressions import (
    PRECEDENCE,
    evaluate,
    to_postfix,
    tokenize_expression,
)
from tallyhouse.llm.texts import map_text_blocks

# Normalized tags that precede a license expression.
IDENTIFIER_TAGS = ("spdx license identifier", "valid license identifier")

# Normalized phrases from common notices, mapped to their license family.
NOTICE_PHRASES = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "released into the public domain": "public-domain",
}

# Reuse score per license family, from unrestricted (1) to not licensed (0). A starting point, not legal advice.
FAMILY_SCORES = {
    **dict.fromkeys(["public-domain", "cc0", "unlicense", "0bsd"], 1.0),
    **dict.fromkeys(["mit", "bsd", "isc", "zlib", "apache", "cc-by"], 0.9),
    **dict.fromkeys(["mpl", "epl", "lgpl", "cc-by-sa"], 0.6),
    **dict.fromkeys(["gpl", "gfdl"], 0.4),
    "agpl": 0.3,
    **dict.fromkeys(["cc-by-nc", "cc-by-nd"], 0.1),
    "reserved": 0.0,
}

# Minimum score for a license that carries an exception from each family.
EXCEPTION_SCORES = dict.fromkeys(
    ["classpath", "gcc", "llvm", "autoconf", "bison", "font", "linux-syscall"], 0.6
)

_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(
            pa.struct({"word": pa.int64(), "phrase": pa.string(), "label": pa.string()})
        ),
        "tags": pa.list_(
            pa.struct(
                {
                    "word": pa.int64(),
                    "postfix": pa.list_(pa.string()),
                    "score": pa.float64(),
                }
            )
        ),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
    }
)
# Lowercases ASCII letters and maps every non-word byte to a space.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_TAG_SEPARATOR = re.compile(rb"""[ \t:="']*""")


@dataclass(frozen=True)
class LicensePolicy:
    """Phrases to match and scores to assign. ``unknown_score`` applies to unknown licenses and texts with no matches."""

    phrases: Mapping[str, str] = field(default_factory=NOTICE_PHRASES.copy)
    family_scores: Mapping[str, float] = field(default_factory=FAMILY_SCORES.copy)
    exception_scores: Mapping[str, float] = field(default_factory=EXCEPTION_SCORES.copy)
    unknown_score: float = 0.5

    def family(self, name: str) -> str:
        """Return an identifier's family by longest prefix match, e.g. ``cc-by-nc`` for ``cc-by-nc-sa-4.0``."""
        families = (*self.family_scores, *self.exception_scores)
        return max(
            (prefix for prefix in families if f"{name}-".startswith(f"{prefix}-")),
            key=len,
            default="unknown",
        )

    def is_known(self, name: str) -> bool:
        return self.family(name) != "unknown"

    def score(self, name: str) -> float:
        return self.family_scores.get(self.family(name), self.unknown_score)

    def with_exception(self, score: float, exception: str) -> float:
        return max(score, self.exception_scores.get(self.family(exception), 0.0))


def _join_padded(words: list[bytes]) -> str:
    """Join and pad words with spaces so that phrases match only whole words. Each byte decodes to one character."""
    return f" {b' '.join(words).decode('latin-1')} "


class _LicenseScanner:
    def __init__(self, policy: LicensePolicy):
        self.policy = policy
        self.automaton = ahocorasick.Automaton()
        for phrase in (*policy.phrases, *IDENTIFIER_TAGS):
            words = phrase.encode().translate(_WORD_TRANSLATION_TABLE).split()
            self.automaton.add_word(_join_padded(words), (phrase, len(words)))
        self.automaton.make_automaton()

    def places(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """Yield ``(start, end, phrase)`` for each match, including overlaps, as word offsets with ``end`` exclusive."""
        padded_text = _join_padded(words)
        word_count = 0
        prev_end = 0
        for end, (phrase, phrase_length) in self.automaton.iter(padded_text):
            word_count += padded_text.count(" ", prev_end, end)
            prev_end = end
            yield word_count - phrase_length, word_count, phrase

    def tags(self, text: bytes, matches: list[tuple[int, int, str]]) -> list[dict]:
        if not matches:
            return []
        is_word_byte = np.frombuffer(
            text.translate(_WORD_TRANSLATION_TABLE) + b" ", np.uint8
        ) != ord(" ")
        word_ends = np.flatnonzero(is_word_byte[:-1] & ~is_word_byte[1:]) + 1
        tags = []
        for start, end, _ in matches:
            tokens = tokenize_expression(
                text, _TAG_SEPARATOR.match(text, word_ends[end - 1]).end()
            )
            postfix = to_postfix(tokens, self.policy.is_known) or ["unknown"]
            score = evaluate(postfix, self.policy.score, self.policy.with_exception)
            tags.append({"word": start, "postfix": postfix, "score": score})
        return tags

    def scan(self, text: bytes) -> dict:
        policy = self.policy
        words = text.translate(_WORD_TRANSLATION_TABLE).split()
        matches = sorted(self.places(words), key=lambda match: (match[0], -match[1]))
        tags = self.tags(
            text, [match for match in matches if match[2] in IDENTIFIER_TAGS]
        )
        labels = {
            policy.family(name)
            for tag in tags
            for name in tag["postfix"]
            if name not in PRECEDENCE
        }
        notices = []
        scores = [tag["score"] for tag in tags]
        last_scored_end = 0
        for start, end, phrase in matches:
            if label := policy.phrases.get(phrase):
                notices.append({"word": start, "phrase": phrase, "label": label})
                labels.add(label)
                if end > last_scored_end:
                    scores.append(policy.score(label))
                    last_scored_end = end
        score = min(scores, default=policy.unknown_score)
        return {
            "n_words": len(words),
            "notices": notices,
            "tags": tags,
            "labels": sorted(labels),
            "score": score,
        }


def scan_licenses(
    docs: DataFrame, policy: LicensePolicy = LicensePolicy(), text: str = "text"
) -> DataFrame:
    """Add a ``license`` struct column without a shuffle.

    The struct contains ``n_words``; the matched ``notices`` and ``tags``, each with the zero-based
    index of its first word; their sorted ``labels``; and their minimum ``score``, since all of them
    apply. A phrase nested in a longer one is reported, but only the longer one is scored. A malformed
    tag is treated as an unknown license. Null and empty texts have zero words and, like any text with
    no matches, get the policy's unknown score. Long texts are scanned in full, duplicate rows are
    scanned independently, and empty input produces empty output. An existing ``license`` column is
    overwritten and all other columns are preserved.
    """

    def scan_block(texts: list[bytes]) -> pa.Array:
        return pa.array(map(_LicenseScanner(policy).scan, texts), _SCAN_RESULT_TYPE)

    return docs.withColumn(
        "license",
        map_text_blocks(
            text, scan_block, from_arrow_type(_SCAN_RESULT_TYPE).simpleString()
        ),
    )
