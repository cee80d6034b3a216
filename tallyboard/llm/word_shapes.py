"""Tokenize a chunk of texts into words and symbols, and extract word shape features.

A token is a run of letters and digits, or any other single non-whitespace character. Its *form* is
its word shape: the pattern of case and digits, or the symbol itself. All operations are vectorized
over the chunk's code points.
"""

import string
import sys
from functools import cache
from typing import NamedTuple

import numpy as np

# CODE forms mix letters and digits. Each ASCII symbol has its own form; the rest share RARE_SIGN.
(
    LOWER,
    CAPITALISED,
    UPPER,
    MIXED_CASE,
    DIGITS,
    CODE,
    UPPER_CODE,
    RARE_SIGN,
    FIRST_SIGN,
) = range(9)
NUM_FORMS = FIRST_SIGN + len(string.punctuation)

_SPACE = 0
_SMALL = 1
_CAPITAL = 2
_DIGIT = 4
_SIGN = 8
# Word form lookup table, indexed by the bitwise OR of the word's character classes.
_WORD_FORM = np.array(
    [RARE_SIGN, LOWER, UPPER, MIXED_CASE, DIGITS, CODE, UPPER_CODE, CODE]
)
_SIGN_FORM = np.array(
    [FIRST_SIGN + string.punctuation.find(chr(code_point)) for code_point in range(128)]
)
_HASH_BASE = 0x9E3779B97F4A7C15
_CASE_BIT = 0x20


class Tokens(NamedTuple):
    """Parallel arrays with one entry per token. Offsets are in code points within each text."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    form: np.ndarray
    word_hash: np.ndarray
    is_glued: np.ndarray
    opens_line: np.ndarray


def tokenize(texts: list[str]) -> Tokens:
    """Tokenize all texts in order. ``is_glued`` marks tokens with no preceding whitespace."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    classes = _character_classes().take(code_points)
    in_word = (classes & (_SMALL | _CAPITAL | _DIGIT)) > 0
    continues_word = in_word[:-1] & in_word[1:]
    start = np.flatnonzero((classes != _SPACE) & ~np.append(False, continues_word))
    end = 1 + np.flatnonzero((classes != _SPACE) & ~np.append(continues_word, False))

    class_mask = np.bitwise_or.reduceat(classes, start)
    form = _WORD_FORM.take(class_mask % _SIGN)
    form[(form == MIXED_CASE) & (classes[start] == _CAPITAL)] = CAPITALISED
    symbol_indices = np.flatnonzero(class_mask == _SIGN)
    form[symbol_indices] = _SIGN_FORM.take(
        code_points[start[symbol_indices]], mode="clip"
    )

    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(start, text_starts))
    )
    is_line_start = np.zeros(len(start) + 1, bool)
    is_line_start[0] = is_line_start[
        np.searchsorted(start, np.flatnonzero(code_points == ord("\n")))
    ] = True
    return Tokens(
        text=text_indices,
        start=start - text_starts[text_indices],
        end=end - text_starts[text_indices],
        form=form,
        word_hash=_word_hashes(code_points, start, end),
        is_glued=classes[start - 1] != _SPACE,
        opens_line=is_line_start[:-1],
    )


def _word_hashes(
    code_points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Compute each token's polynomial hash from prefix sums, ignoring the case of Latin letters."""
    powers = np.cumprod(np.full(len(code_points) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros_like(powers)
    np.cumsum(powers[:-1] * (code_points | _CASE_BIT), out=prefix_sums[1:])
    aligned_hashes = (prefix_sums[end] - prefix_sums[start]) * powers[
        len(code_points) - start
    ]
    return aligned_hashes * np.uint64(pow(_HASH_BASE, -len(code_points), 2**64))


@cache
def _character_classes() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    predicates = (
        np.strings.isspace,
        np.strings.isdecimal,
        np.strings.isupper,
        np.strings.isalpha,
    )
    classes = np.array([_SPACE, _DIGIT, _CAPITAL, _SMALL], np.uint8)
    return np.select(
        [predicate(characters) for predicate in predicates], classes, np.uint8(_SIGN)
    )
