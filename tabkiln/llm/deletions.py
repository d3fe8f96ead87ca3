"""Blocking keys for edit-distance joins. Token sequences within the edit threshold always share a key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tabkiln.llm.arrays import (
    GOLDEN_RATIO_64,
    SPLITMIX_MULTIPLIERS,
    expand_group_indices,
    mix64,
)

HASH_BASE_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class RollingHashes:
    """Polynomial hashes over a batch of sequences, using prefix sums to hash any slice in constant time."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, max_edits: int):
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        self.max_edits = max_edits
        self._sums = np.append(
            np.uint64(0), np.cumsum(tokens * _powers(GOLDEN_RATIO_64, len(tokens)))
        )
        self._shifts = _powers(HASH_BASE_INVERSE, len(tokens) + 1)

    def _part(
        self, start: np.ndarray, end: np.ndarray, origin: np.ndarray
    ) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._shifts[origin]

    def segments(self, selection: np.ndarray) -> np.ndarray:
        """Return a row of segment keys per selected sequence. Sequences within `max_edits` share at least one key.

        If the shorter sequence is split into `max_edits + 1` segments, at least one segment is unchanged, and the
        number of edits on either side of it bounds its shift (Li et al., 2011).
        """
        starts = self.starts[selection]
        max_edits = self.max_edits
        keys = []
        for length_diff in range(max_edits + 1):
            shorter_len = np.maximum(self.lengths[selection] - length_diff, 0)
            for seg_idx in range(max_edits + 1):
                low, high = (
                    shorter_len * i // (max_edits + 1) for i in (seg_idx, seg_idx + 1)
                )
                segment_tag = (shorter_len * (max_edits + 1) + seg_idx).view(
                    np.uint64
                ) * SPLITMIX_MULTIPLIERS[0]
                for shift in range(
                    max(-seg_idx, length_diff - max_edits + seg_idx),
                    min(seg_idx, length_diff + max_edits - seg_idx) + 1,
                ):
                    start, end = (
                        starts + np.clip(bound + shift, 0, self.lengths[selection])
                        for bound in (low, high)
                    )
                    keys.append(mix64(self._part(start, end, start) + segment_tag))
        return np.column_stack(keys).view(np.int64)

    def variants(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all deletion variants as (sequence indices, hashes, gaps), for 0 through `max_edits` deletions.

        A gap is the position in the variant where a token was deleted. The number of edits between two sequences that
        share a variant is their combined gap count, with shared gaps counted once (Bocek, Hunt and Stiller, 2007).
        """
        seq_idx = np.arange(len(self.starts))
        hashes = self._part(self.starts, self.starts + self.lengths, self.starts)
        gaps = np.empty((len(seq_idx), 0), np.int32)
        last_gap = np.zeros(len(seq_idx), np.int64)
        yield seq_idx, hashes.view(np.int64), gaps
        for num_deleted in range(self.max_edits):
            parent_idx, gap_offset = expand_group_indices(
                self.lengths[seq_idx] - num_deleted - last_gap
            )
            seq_idx = seq_idx[parent_idx]
            last_gap = last_gap[parent_idx] + gap_offset
            origin = self.starts[seq_idx] + num_deleted
            end = self.starts[seq_idx] + self.lengths[seq_idx]
            del_pos = origin + last_gap
            hashes = (
                hashes[parent_idx]
                - self._part(del_pos, end, origin)
                + self._part(del_pos + 1, end, origin + 1)
            )
            gaps = np.column_stack([gaps[parent_idx], last_gap.astype(np.int32)])
            yield seq_idx, hashes.view(np.int64), gaps


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base))
