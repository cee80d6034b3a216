"""Word-by-word byte-level BPE encoding that runs the merges once per distinct word."""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from tallyboard.llm.tasks import from_byte_buffers, concat_ranges, to_byte_buffers

_MAX_CACHED_WORD_LENGTH = 32
_MAX_SPACE_CODE_POINT = 0x3000
_TWO_BYTE_CHARACTERS = range(0x80, 0x800)


def _table(size: int, members: list[int]) -> np.ndarray:
    return np.isin(np.arange(size), members)


_IS_ASCII_LETTER = _table(256, list(string.ascii_letters.encode()))
_IS_PUNCTUATION = _table(256, list(string.punctuation.encode()))
_MAY_START_SPACE = _table(
    256,
    [
        chr(code_point).encode()[0]
        for code_point in range(_MAX_SPACE_CODE_POINT + 1)
        if chr(code_point).isspace()
    ],
)
_IS_TWO_BYTE_LETTER = _table(
    256 * 256,
    [
        int.from_bytes(chr(code_point).encode())
        for code_point in _TWO_BYTE_CHARACTERS
        if chr(code_point).isalpha()
    ],
).reshape(256, 256)


def _find_safe_split_points(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Find the offsets where text can be split without changing its byte-level BPE token ids.

    It is safe to split before the last character of a whitespace run, which attaches to the next
    word, and between a letter and a punctuation mark.
    """
    space_offsets = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    space_offsets = space_offsets[
        ~_MAY_START_SPACE[data[space_offsets + 1]]
        & ~np.isin(space_offsets + 1, offsets, kind="table")
    ]
    punct_offsets = 2 + np.flatnonzero(_IS_PUNCTUATION[data[2:]])
    prev_byte = data[punct_offsets - 1]
    second_prev_byte = data[punct_offsets - 2]
    follows_letter = (
        _IS_ASCII_LETTER[prev_byte] | _IS_TWO_BYTE_LETTER[second_prev_byte, prev_byte]
    )
    return np.concatenate([space_offsets, punct_offsets[follows_letter]])


class WordTranslator:
    """Replaces each word in a text with the bytes that ``translate`` returns for it.

    Caches up to ``capacity`` results and evicts the newest first (LIFO), since frequent words tend
    to be seen early. Broadcast the instance so that each worker reuses its cache across tasks.
    """

    def __init__(
        self,
        translate: Callable[[list[bytes]], Iterable[bytes]],
        capacity: int = 600_000,
    ) -> None:
        self._translate = translate
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        offsets, data = to_byte_buffers(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[_find_safe_split_points(offsets, data)] = is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = from_byte_buffers(starts, data).dictionary_encode()
        translations = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        return concat_ranges(
            translations.take(words.indices), np.searchsorted(starts, offsets)
        )

    def _look_up(self, words: list[bytes]) -> pa.BinaryArray:
        translations = list(map(self._known.get, words))
        cache_misses = [i for i, value in enumerate(translations) if value is None]
        while self._known and len(self._known) + len(cache_misses) > self._capacity:
            self._known.popitem()
        for i, value in zip(
            cache_misses, self._translate([words[i] for i in cache_misses])
        ):
            translations[i] = value
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[i]] = value
        return pa.array(translations, pa.binary())
