"""Vectorised NumPy helpers for converting batches of text to bytes, tokens and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**19
CHUNK_ROWS = 4096

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of consecutive groups."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each group. Empty groups sum to 0."""
    return np.diff(
        np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])[offsets]
    )


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def balanced_slices(
    sizes: np.ndarray, limit: int, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most `limit`. An oversized row gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def slice_by_bytes(
    texts: pa.Array, limit: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Slice a batch of texts by byte size to bound downstream memory usage."""
    return balanced_slices(pc.binary_length(texts).to_numpy(), limit, max_rows)


def framed_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a newline on both sides and return the concatenated UTF-8 bytes and per-text offsets."""
    newline = pa.scalar("\n", pa.large_string())
    separator = pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(
        newline, texts.cast(pa.large_string()), newline, separator
    )
    offsets = np.frombuffer(padded.buffers()[1], np.int64, len(texts) + 1)
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def pack_bytes_at(data: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    """Read `width` bytes at each position as a little-endian unsigned integer, zero-padding past the end of `data`."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data), f"<u{width}", padded, strides=(1,))[positions]


def letter_byte_mask(data: np.ndarray, digits: bool = False) -> np.ndarray:
    """Return a mask of the bytes in lowercased UTF-8 that encode letters of any script and, optionally, digits."""
    mask = data - np.uint8(ord("a")) < 26
    if digits:
        mask |= data - np.uint8(ord("0")) < 10
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    chars = np.frombuffer(
        data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<U1"
    )
    char_mask = np.char.isalnum(chars) if digits else np.char.isalpha(chars)
    mask[non_ascii_idx] = char_mask[np.cumsum(data[non_ascii_idx] >= 0xC0) - 1]
    return mask


def sequence_hashes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each group of 64-bit values."""
    _, positions = expand_group_indices(np.diff(offsets))
    return group_sums(
        mix64(values + (positions + 1).view(np.uint64) * GOLDEN_RATIO_64), offsets
    )


class Tokens(NamedTuple):
    """Token spans. Token i is `data[starts[i]:ends[i]]`, and text t contains tokens `offsets[t]:offsets[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return the tokens as an Arrow binary array."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).take(
            np.arange(0, len(bounds) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Hash the full contents of each token in 8-byte blocks."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self._eight_bytes(self.starts, lengths)
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_idx = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_idx] - 1) // 8
        token_idx, block_idx = expand_group_indices(block_counts)
        offsets = 8 * (block_idx + 1)
        blocks = self._eight_bytes(
            self.starts[long_idx][token_idx] + offsets,
            lengths[long_idx][token_idx] - offsets,
        )
        hashes[long_idx] += sequence_hashes(blocks, counts_to_offsets(block_counts))
        return hashes

    def _eight_bytes(self, positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return pack_bytes_at(self.data, positions, 8) << (
            8 * np.maximum(8 - remaining, 0)
        ).view(np.uint64)


def _tokens_from_mask(
    data: np.ndarray, text_offsets: np.ndarray, token_mask: np.ndarray
) -> Tokens:
    bounds = np.flatnonzero(token_mask[1:] != token_mask[:-1]) + 1
    return Tokens(
        data, bounds[::2], bounds[1::2], np.searchsorted(bounds, text_offsets) // 2
    )


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def spaced_words(texts: pa.Array, fold_ascii_case: bool = False) -> Tokens:
    """Tokenise texts on ASCII whitespace."""
    data, text_offsets = framed_bytes(
        pc.ascii_lower(texts) if fold_ascii_case else texts
    )
    return _tokens_from_mask(data, text_offsets, ~_is_space(data))


def plain_words(texts: pa.Array) -> Tokens:
    """Tokenise texts into lowercase alphanumeric words."""
    data, text_offsets = framed_bytes(pc.utf8_lower(texts))
    return _tokens_from_mask(data, text_offsets, letter_byte_mask(data, digits=True))


def characters(texts: pa.Array) -> Tokens:
    """Tokenise texts into code points, skipping ASCII whitespace."""
    data, text_offsets = framed_bytes(texts)
    starts = np.flatnonzero(data & 0xC0 != 0x80)
    non_space = np.flatnonzero(~_is_space(data[starts]))
    return Tokens(
        data,
        starts[non_space],
        starts[non_space + 1],
        np.searchsorted(starts[non_space], text_offsets),
    )
