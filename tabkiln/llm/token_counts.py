"""Compute exact token counts with a pretrained tokenizer. Tasks return only counts, never token ids."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabkiln.llm.arrays import balanced_slices, group_sums, counts_to_offsets
from tabkiln.llm.frames import map_texts

Encoder = Callable[[list[str]], list[int]]

CHUNK_CHARACTERS = 4096
BATCH_BYTES = 2**16

# Candidate chunk boundaries, most frequent first. The last pattern consumes the space it matches,
# for tokenizers that add a prefix space to every input.
BOUNDARY_PATTERNS = (
    r"(?<=\p{L})(?=[ \t\r\n.,;。，、])",
    r"(?<=\p{L})(?= \p{L})",
    r"(?<=\p{L}) (?=\p{L})",
)
BOUNDARY_TEST_TEXT = "It's a trial, isn't it.\nTwo  spaces\tand a tab;\r\nend\r\n\n naïve e.g. x... 12 ab\n\n漢字。かな、字，z "


def count_tokens(
    documents: DataFrame,
    vocabulary_path: str | os.PathLike,
    text_col: str = "text",
    piece_characters: int = CHUNK_CHARACTERS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add an `n_tokens` column with each text's token count, without special tokens, truncation or padding.

    `vocabulary_path` is a `tokenizers` .json file or a SentencePiece .model file and only needs to exist on the driver.
    Texts longer than `piece_characters` are split at boundaries that no token can span, and the chunks are encoded in
    batches of about `batch_bytes`. Both settings limit memory use without affecting the counts. A span with no safe
    boundary is encoded as one chunk. Null and empty texts have 0 tokens. Rows, including duplicates, are counted
    independently and without a shuffle. Other columns pass through, and empty input yields an empty result.
    """
    path = Path(vocabulary_path)
    suffix, content = path.suffix, path.read_bytes()
    boundary = find_safe_boundary(load_encoder(suffix, content))
    vocabulary_broadcast = documents.sparkSession.sparkContext.broadcast(content)

    def build_token_counter() -> Callable[[pa.Array], pa.Array]:
        return partial(
            _count,
            load_encoder(suffix, vocabulary_broadcast.value),
            boundary,
            piece_characters,
            batch_bytes,
        )

    return documents.withColumn(
        "n_tokens", map_texts(text_col, build_token_counter, "bigint")
    )


def load_encoder(suffix: str, content: bytes) -> Encoder:
    """Return a function that maps texts to token counts. It is single-threaded because a Spark task gets one core."""
    if suffix == ".model":
        processor = SentencePieceProcessor(model_proto=content)
        return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))
    if suffix != ".json":
        raise ValueError(
            f"A vocabulary must be a .json or a .model file, not {suffix!r}"
        )
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: list(
        map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    )


def find_safe_boundary(encode: Encoder) -> regex.Pattern | None:
    """Return the first boundary pattern whose splits all preserve the token count of `BOUNDARY_TEST_TEXT`, or None."""
    [expected_count] = encode([BOUNDARY_TEST_TEXT])
    for boundary in map(regex.compile, BOUNDARY_PATTERNS):
        spans = [match.span() for match in boundary.finditer(BOUNDARY_TEST_TEXT)]
        if all(
            sum(encode([BOUNDARY_TEST_TEXT[:end], BOUNDARY_TEST_TEXT[start:]]))
            == expected_count
            for end, start in spans
        ):
            return boundary
    return None


def split_safely(
    text: str, boundary: regex.Pattern | None, length: int
) -> Iterator[str]:
    """Split `text` into chunks, ending each at the first boundary after `length` characters."""
    start = 0
    while boundary and (match := boundary.search(text, start + length)):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


def _count(
    encode: Encoder,
    boundary: regex.Pattern | None,
    length: int,
    batch_bytes: int,
    texts: pa.Array,
) -> pa.Array:
    chunks_per_text = [
        list(split_safely(text, boundary, max(length, 1))) for text in texts.to_pylist()
    ]
    all_chunks = [chunk for chunks in chunks_per_text for chunk in chunks]
    counts = np.zeros(len(all_chunks), np.int64)
    for batch in balanced_slices(
        np.array([len(chunk.encode()) for chunk in all_chunks]), batch_bytes
    ):
        counts[batch] = encode(all_chunks[batch])
    return pa.array(
        group_sums(
            counts,
            counts_to_offsets(np.array([len(chunks) for chunks in chunks_per_text])),
        )
    )
