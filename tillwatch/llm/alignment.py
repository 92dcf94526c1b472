"""Longest common subsequence (LCS) in linear memory (Hirschberg, 1975)."""

from collections.abc import Sequence

import numpy as np


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the ascending indices in ``left`` of a longest common subsequence with ``right``."""
    common = set(left) & set(right)
    positions = [position for position, item in enumerate(left) if item in common]
    left = [left[position] for position in positions]
    right = [item for item in right if item in common]

    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left, right = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    middle = [positions[prefix_len + i] for i in _hirschberg_align(left, right)]
    return positions[:prefix_len] + middle + positions[len(positions) - suffix_len :]


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _hirschberg_align(left: list[int], right: list[int]) -> list[int]:
    """Bisect ``left``, find the optimal split of ``right``, and align both halves recursively."""
    if len(left) < 2 or not right:
        return [0] if left and left[0] in right else []
    mid = len(left) // 2
    lengths = (
        _lcs_lengths(left[:mid], right)
        + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    split = int(lengths.argmax())
    tail_indices = longest_common_subsequence(left[mid:], right[split:])
    return longest_common_subsequence(left[:mid], right[:split]) + [
        mid + i for i in tail_indices
    ]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_items = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_items == item))
        )
    return lengths
