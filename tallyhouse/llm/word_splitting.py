"""Pre-tokenization: split texts into the words that a byte-level tokenizer encodes independently."""

from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex

# The pre-tokenization pattern for the public 50k rank files, and the English contraction suffixes it splits off.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@cache
def _build_char_class_table() -> np.ndarray:
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[slice(*match.span())] = char_class
    return char_classes


def _split_by_char_class(kind_of: np.ndarray, texts: list[bytes]) -> pa.ListArray:
    """Compute the matches of `SPLIT_PATTERN` with vectorized operations over all characters."""
    decoded = [text.decode(errors="replace") for text in texts]
    # Pad so that every rule can look ahead three characters.
    joined = "".join(decoded) + "   "
    text_starts = np.cumsum([0, *map(len, decoded)])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    char_classes = kind_of[code_points]
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[text_starts] = True
    is_word_start = np.append(True, char_classes[1:] != char_classes[:-1])

    # Split off the last whitespace character before a word, and attach it to that word if it is a plain space.
    is_last_space = (
        (char_classes[:-1] == _SPACE) & is_word_start[1:] & ~is_text_start[1:]
    )
    is_word_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    is_word_start[:-1] |= is_last_space
    is_word_start |= is_text_start

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTION_SUFFIXES:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[
                (code_points[positions + offset] == ord(letter))
                & ~is_text_start[positions + offset]
            ]
        is_word_start[positions + 1], is_word_start[positions + 1 + len(suffix)] = (
            False,
            True,
        )

    word_starts = np.flatnonzero(is_word_start[: text_starts[-1] + 1])
    encoded = joined.encode()
    offsets = np.flatnonzero(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80)[
        word_starts
    ].astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(encoded)],
    )
    return pa.ListArray.from_arrays(np.searchsorted(word_starts, text_starts), words)


def _split_by_pattern(pattern: regex.Pattern, texts: list[bytes]) -> pa.ListArray:
    matches_per_text = (
        pattern.finditer(text.decode(errors="replace")) for text in texts
    )
    return pa.array(
        [[match[0] for match in matches] for matches in matches_per_text],
        pa.list_(pa.binary()),
    )


def build_word_splitter(pattern: str) -> Callable[[list[bytes]], pa.ListArray]:
    """Return a function that splits UTF-8 texts into words, as bytes. Invalid bytes are decoded as U+FFFD."""
    if pattern == SPLIT_PATTERN:
        return partial(_split_by_char_class, _build_char_class_table())
    return partial(_split_by_pattern, regex.compile(pattern))
