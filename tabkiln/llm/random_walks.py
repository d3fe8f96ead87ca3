"""Locality-sensitive hashing (LSH) for edit distance, by sampling the CGK embedding (Chakraborty et al., 2016).

The embedding is a random walk over a sequence. Each step emits the current word, and a random bit derived from the
step and that word decides whether to advance. Two such walks quickly resynchronise after an edit, so a small edit
distance maps to a small Hamming distance, and a few sampled coordinates of the embedding form a hash key.

An item's key consists of the sampled coordinates that its walk reaches before the item ends. The window of the same
length at each position of a text is hashed the same way. One walk per start position covers all window lengths, since
a shorter window's embedding is a prefix of a longer one's. A walk is pruned once its key is not a prefix of any item's
key, which does not affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tabkiln.llm.arrays import expand_group_indices, counts_to_offsets

# One coordinate is sampled per interval of the embedding. Intervals grow, so recall barely drops for long items.
INITIAL_INTERVAL_WIDTH = 3
INTERVAL_GROWTH_FACTOR = 1.5

SLOTS_PER_KEY = 16
GOES_ON, ENDS_HERE = np.uint8(1), np.uint8(2)


class Sequences(NamedTuple):
    """Flattened sequences of odd word hashes. Sequence i starts at `words[starts[i]]` and has a trailing 0 sentinel."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, lengths: np.ndarray) -> Sequences:
        words = np.insert(
            hashes.astype(np.uint32) | np.uint32(1), np.cumsum(lengths), 0
        )
        return cls(words, counts_to_offsets(lengths + 1)[:-1], lengths)

    def at(self, index: int) -> np.ndarray:
        return self.words[self.starts[index] : self.starts[index] + self.lengths[index]]


class WalkTable(NamedTuple):
    """A single LSH table: a random embedding, its sampled coordinates, and the items indexed by hash key.

    `legs` holds the per-step random multipliers for each segment between sampled coordinates. `slots` is an approximate
    membership filter over the keys and their prefixes. `reached` is aligned with the sorted `keys` and holds the word
    offset of each item's last sampled coordinate.
    """

    legs: list[np.ndarray]
    slots: np.ndarray
    keys: np.ndarray
    items: np.ndarray
    reached: np.ndarray

    @classmethod
    def draw(cls, items: Sequences, rng: np.random.Generator) -> WalkTable:
        segments, prefixes = [], []
        positions = items.starts.copy()
        keys = np.zeros(len(items.starts), np.uint32)
        last_offsets = np.zeros(len(positions), np.int64)
        for num_steps in _sample_segment_lengths(rng):
            multipliers = rng.integers(
                2**32, size=num_steps, dtype=np.uint32
            ) | np.uint32(1)
            words = _advance_walks(items.words, positions, multipliers)
            active = words != 0
            if not active.any():
                break
            prefixes.append(keys[active])
            keys[active], last_offsets[active] = (
                _extend_hash_keys(keys, words)[active],
                (positions - items.starts)[active],
            )
            segments.append(multipliers)

        slots = np.zeros(
            2 ** max((SLOTS_PER_KEY * sum(map(len, prefixes))).bit_length(), 16),
            np.uint8,
        )
        for prefix_keys in prefixes[1:]:
            slots[_slot_index(prefix_keys, slots)] |= GOES_ON
        slots[_slot_index(keys, slots)] |= ENDS_HERE
        order = np.argsort(keys)
        return cls(segments, slots, keys[order], order, last_offsets[order])

    def collisions(self, texts: Sequences) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, item index and approximate start offset for each window that matches an item's key."""
        positions = np.arange(len(texts.words))
        keys = np.zeros(len(texts.words), np.uint32)
        candidate_positions = [positions[:0]]
        candidate_keys = [keys[:0]]
        for multipliers in self.legs:
            keys = _extend_hash_keys(
                keys, _advance_walks(texts.words, positions, multipliers)
            )
            flags = self.slots.take(_slot_index(keys, self.slots))
            completed = np.flatnonzero(flags >= ENDS_HERE)
            active = np.flatnonzero((flags & GOES_ON).view(bool))
            candidate_positions.append(positions[completed])
            candidate_keys.append(keys[completed])
            positions = positions.take(active)
            keys = keys.take(active)
            if not len(positions):
                break

        positions = np.concatenate(candidate_positions)
        keys = np.concatenate(candidate_keys)
        first_match = np.searchsorted(self.keys, keys)
        window_idx, match_rank = expand_group_indices(
            np.searchsorted(self.keys, keys, "right") - first_match
        )
        entry_idx = first_match[window_idx] + match_rank
        positions = positions[window_idx]
        text_idx = np.searchsorted(texts.starts, positions, "right") - 1
        return (
            text_idx,
            self.items[entry_idx],
            positions - texts.starts[text_idx] - self.reached[entry_idx],
        )


def _sample_segment_lengths(rng: np.random.Generator) -> Iterator[int]:
    start = 0
    width = float(INITIAL_INTERVAL_WIDTH)
    previous = 0
    while True:
        coordinate = start + int(rng.integers(int(width)))
        yield coordinate - previous
        start = start + int(width)
        width = width * INTERVAL_GROWTH_FACTOR
        previous = coordinate


def _advance_walks(
    words: np.ndarray, positions: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Step `positions` in place once per multiplier and return the words reached. Walks never pass a 0 sentinel."""
    for multiplier in multipliers:
        positions += words.take(positions) * multiplier >> 31
    return words.take(positions)


def _extend_hash_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    return ((keys ^ keys >> 15) + words) * np.uint32(0x9E3779B1)


def _slot_index(keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return keys >> 33 - len(slots).bit_length()
