"""Exact edit distances between token sequences, using bit-parallel dynamic programming (Myers, 1999)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np


def _prefix_edit_distances(
    pattern: Sequence[int], text: Sequence[int], free_start: bool
) -> list[int]:
    """Return the pattern's edit distance to each text prefix or, with `free_start`, to that prefix's closest suffix."""
    token_masks: dict[int, int] = defaultdict(int)
    for position, token in enumerate(pattern):
        token_masks[token] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distances = [len(pattern)]
    for token in text:
        match_mask = token_masks.get(token, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distances.append(
            distances[-1] + bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        )
        horiz_pos = horiz_pos << 1 | (not free_start)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return distances


def edit_distance(one: np.ndarray, other: np.ndarray) -> int:
    """Return the Levenshtein distance (minimum insertions, deletions and substitutions) between two sequences."""
    for _ in ("front", "back"):
        min_len = min(len(one), len(other))
        prefix_len = np.append(one[:min_len] != other[:min_len], True).argmax()
        one = one[prefix_len:][::-1]
        other = other[prefix_len:][::-1]
    return (
        _prefix_edit_distances(one.tolist(), other.tolist(), False)[-1]
        if len(one)
        else len(other)
    )


def closest_passage(
    pattern: Sequence[int], text: Sequence[int], max_edits: int
) -> tuple[int, int, int] | None:
    """Return (edits, start, end) of the pattern's first best match in the text, or None if it exceeds `max_edits`."""
    distances = _prefix_edit_distances(pattern, text, True)
    min_edits = min(distances)
    if min_edits > max_edits:
        return None
    end = distances.index(min_edits)
    window = text[max(end - len(pattern) - min_edits, 0) : end]
    return (
        min_edits,
        end
        - _prefix_edit_distances(pattern[::-1], window[::-1], False).index(min_edits),
        end,
    )
