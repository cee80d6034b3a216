"""Compute the longest common subsequence (LCS) in linear memory with Hirschberg's algorithm."""

from collections.abc import Sequence

import numpy as np


def find_lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of one longest common subsequence, in ascending order.

    Values found on only one side cannot match and are dropped first. For two pages from the same
    template the filtered sequences are usually equal, which skips dynamic programming entirely.
    """
    common = set(left).intersection(right)
    indices = [i for i, value in enumerate(left) if value in common]
    left_common = [left[i] for i in indices]
    right_common = [value for value in right if value in common]
    if left_common == right_common:
        return indices
    return [
        indices[i] for i in _hirschberg(np.array(left_common), np.array(right_common))
    ]


def _hirschberg(left: np.ndarray, right: np.ndarray) -> list[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left_inner = left[prefix_len : len(left) - suffix_len]
    right_inner = right[prefix_len : len(right) - suffix_len]
    if len(left_inner) <= 1 or not len(right_inner):
        indices = np.flatnonzero(np.isin(left_inner, right_inner)).tolist()
    else:
        mid = len(left_inner) // 2
        suffix_scores = _lcs_prefix_lengths(left_inner[mid:][::-1], right_inner[::-1])[
            ::-1
        ]
        split = np.argmax(
            _lcs_prefix_lengths(left_inner[:mid], right_inner) + suffix_scores
        )
        indices = _hirschberg(left_inner[:mid], right_inner[:split])
        indices += [mid + i for i in _hirschberg(left_inner[mid:], right_inner[split:])]
    return [
        *range(prefix_len),
        *(prefix_len + i for i in indices),
        *range(len(left) - suffix_len, len(left)),
    ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.argmin(np.append(left[:min_len] == right[:min_len], False)))


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        extended = lengths[:-1] + (right == value)
        lengths[1:] = np.maximum.accumulate(np.maximum(lengths[1:], extended))
    return lengths
