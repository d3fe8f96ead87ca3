"""Benchmark decontamination: detect exact and approximate matches of benchmark items in a corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array, struct

from tabkiln.llm.arrays import plain_words
from tabkiln.llm.edits import closest_passage
from tabkiln.llm.frames import (
    id_expr,
    limit_batch_bytes,
    text_chunks,
    text_expr,
    unused_column_name,
    join_results,
)
from tabkiln.llm.random_walks import Sequences, WalkTable
from tabkiln.runtime import DEFAULT_SEED, materialize

RECALL_TRIALS = 2000
TRIAL_CONTEXT_WORDS = 4
MAX_REPETITIONS = 1000

MATCH_FIELDS = ("item_id", "edits", "start_word", "end_word")


@dataclass(frozen=True)
class Decontaminator:
    """Flag or remove documents that contain a benchmark item with at most `max_edit_share` of its words edited.

    Words are lowercased alphanumeric runs, and an edit is a word insertion, deletion or substitution. Sliding windows
    over the corpus are hashed with random walks, and each collision is verified by exact edit distance, so there are no
    false positives and verbatim copies are always found. Hash tables are added until the target `recall` is reached on
    a trial set of items with the maximum allowed number of random edits.

    Items that are null or shorter than `min_words` words are ignored to avoid chance matches. Null or empty documents
    are never flagged, long documents are not truncated, and duplicate rows get the same result. Other columns are
    preserved, and empty input produces empty output. Items are broadcast in blocks of about `block_bytes`, and each
    block requires one scan of the corpus.
    """

    benchmark: DataFrame
    max_edit_share: float = 0.1
    recall: float = 0.99
    min_words: int = 8
    block_bytes: int = 2**22
    seed: int = DEFAULT_SEED
    text_col: str = "text"
    item_id_col: str = "item_id"
    item_text_col: str = "text"

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_share < 0.5
            and 0 < self.recall < 1
            and self.min_words >= 3
        ):
            raise ValueError(
                "max_edit_share must be under 0.5, recall between 0 and 1, and min_words at least 3"
            )

    def mark(self, documents: DataFrame) -> DataFrame:
        """Add `contaminated` and `matches` (item id, edit distance and word span of each item's closest match)."""
        result_exprs = {
            "contaminated": "matches IS NOT NULL",
            "matches": "coalesce(matches, array())",
        }
        return join_results(
            documents, self._key, self._matches(documents), result_exprs, sparse=True
        )

    def remove(self, documents: DataFrame) -> DataFrame:
        """Filter out contaminated documents."""
        is_clean_col = unused_column_name(documents)
        matches_df = self._matches(documents).selectExpr("key", "TRUE AS found")
        flagged_df = join_results(
            documents,
            self._key,
            matches_df,
            {is_clean_col: "found IS NULL"},
            sparse=True,
        )
        return flagged_df.filter(is_clean_col).drop(is_clean_col)

    @property
    def _key(self) -> str:
        return f"xxhash64({text_expr(self.text_col)})"

    def _matches(self, documents: DataFrame) -> DataFrame:
        limit_batch_bytes(documents.sparkSession)
        texts_df = documents.selectExpr(
            f"{self._key} AS key", f"{text_expr(self.text_col)} AS text"
        )
        items_df = self.benchmark.selectExpr(
            f"{id_expr(self.item_id_col)} AS id",
            f"{text_expr(self.item_text_col)} AS text",
        )
        items_df = materialize(items_df.distinct())
        num_blocks = math.ceil(
            (items_df.selectExpr("sum(16 + octet_length(text))").first()[0] or 1)
            / self.block_bytes
        )
        blocks = (
            items_df.filter(f"pmod(xxhash64(id, text), {num_blocks}) = {i}").toArrow()
            for i in range(num_blocks)
        )
        matches_df = reduce(
            DataFrame.union, (self._search(texts_df, block) for block in blocks)
        )
        return matches_df.groupBy("key").agg(
            sort_array(collect_set(struct(*MATCH_FIELDS))).alias("matches")
        )

    def _search(self, texts_df: DataFrame, block: pa.Table) -> DataFrame:
        block = block.sort_by([("text", "ascending"), ("id", "ascending")])
        block = block.filter(
            plain_words(block["text"].combine_chunks()).counts >= self.min_words
        )
        items = _to_word_sequences(block["text"].combine_chunks())
        max_edits = np.floor(self.max_edit_share * items.lengths + 1e-9).astype(
            np.int64
        )
        tables = build_tables_for_recall(
            items, max_edits, self.recall, np.random.default_rng(self.seed)
        )
        # Use plain tuples so that executors can deserialize the index without this package installed.
        index = (
            block["id"].combine_chunks(),
            tuple(items),
            max_edits,
            list(map(tuple, tables)),
        )
        broadcast_index = texts_df.sparkSession.sparkContext.broadcast(index)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_ids, items, max_edits, tables = broadcast_index.value
            items, tables = Sequences(*items), [WalkTable(*table) for table in tables]
            for batch in text_chunks(batches):
                if matches := list(
                    _find_verified_matches(
                        _to_word_sequences(batch["text"]), items, max_edits, tables
                    )
                ):
                    row_idx, item_idx, *passages = np.array(matches).T
                    columns = [
                        batch["key"].take(row_idx),
                        item_ids.take(item_idx),
                        *passages,
                    ]
                    yield pa.record_batch(columns, ["key", *MATCH_FIELDS])

        return texts_df.mapInArrow(
            search_partition,
            ", ".join(f"{name} bigint" for name in ("key", *MATCH_FIELDS)),
        )


def _to_word_sequences(texts: pa.Array) -> Sequences:
    words = plain_words(texts)
    return Sequences.of(words.hashes(), words.counts)


def build_tables_for_recall(
    items: Sequences, max_edits: np.ndarray, recall: float, rng: np.random.Generator
) -> list[WalkTable]:
    """Add random hash tables until recall on randomly edited items meets the target plus two standard errors."""
    tables = [WalkTable.draw(items, rng)]
    if not len(items.starts):
        return tables
    source_idx = rng.integers(len(items.starts), size=RECALL_TRIALS)
    edited_items = [
        _simulate_contamination(items.at(i).tolist(), max_edits[i], rng)
        for i in source_idx
    ]
    trials = Sequences.of(
        np.concatenate(edited_items), np.array(list(map(len, edited_items)))
    )
    required_recall = min(
        recall + 2 * math.sqrt(recall * (1 - recall) / RECALL_TRIALS), 1
    )
    detected = np.zeros(RECALL_TRIALS, bool)
    while len(tables) <= MAX_REPETITIONS:
        trial_idx, item_idx, _ = tables[-1].collisions(trials)
        detected[trial_idx[item_idx == source_idx[trial_idx]]] = True
        if detected.mean() >= required_recall:
            return tables
        tables.append(WalkTable.draw(items, rng))
    raise ValueError(
        f"{MAX_REPETITIONS} repetitions only reach a recall of {detected.mean():.3f}; allow fewer edits"
    )


def _simulate_contamination(
    words: list[int], num_edits: int, rng: np.random.Generator
) -> list[int]:
    def sample_tokens(count: int) -> list[int]:
        return rng.integers(2**32, size=count).tolist()

    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = (
            rng.integers(len(words)),
            ((0, 1), (1, 0), (1, 1))[rng.integers(3)],
        )
        words[position : position + num_deleted] = sample_tokens(num_inserted)
    return (
        sample_tokens(TRIAL_CONTEXT_WORDS) + words + sample_tokens(TRIAL_CONTEXT_WORDS)
    )


def _find_verified_matches(
    texts: Sequences, items: Sequences, max_edits: np.ndarray, tables: list[WalkTable]
) -> Iterator[tuple[int, ...]]:
    """Return (text index, item index, edits, start, end) for the best verified match of each text-item pair.

    Overlapping candidate windows are merged and verified once.
    """
    text_idx, item_idx, starts = map(
        np.concatenate, zip(*(table.collisions(texts) for table in tables))
    )
    order = np.lexsort((starts, item_idx, text_idx))
    text_idx = text_idx[order]
    item_idx = item_idx[order]
    starts = starts[order]
    low = np.maximum(starts - max_edits[item_idx], 0)
    high = starts + items.lengths[item_idx] + max_edits[item_idx]
    is_boundary = (
        (np.diff(text_idx) != 0) | (np.diff(item_idx) != 0) | (low[1:] > high[:-1])
    )
    boundaries = np.flatnonzero(
        np.concatenate([[len(text_idx) > 0], is_boundary, [True]])
    ).tolist()

    best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
    for first, stop in zip(boundaries, boundaries[1:]):
        pair, offset, limit = (
            (text_idx[first], item_idx[first]),
            low[first],
            max_edits[item_idx[first]],
        )
        pattern = items.at(item_idx[first]).tolist()
        window = texts.at(text_idx[first])[offset : high[stop - 1]].tolist()
        if len(set(pattern).difference(window)) <= limit and (
            passage := closest_passage(pattern, window, limit)
        ):
            match = passage[0], offset + passage[1], offset + passage[2]
            best_matches[pair] = min(match, best_matches.get(pair, match))
    return (pair + passage for pair, passage in best_matches.items())
