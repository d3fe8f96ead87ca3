"""Corpus-wide removal of lines that are exact or near duplicates of an earlier line.

1. Deduplicate identical lines, keeping the first occurrence.
2. Prune lines that share no segment with another line, since they cannot be near duplicates.
3. Hash every variant of each remaining candidate with up to `max_edits` tokens deleted, and join on those hashes.
4. Pair each line with only the earliest match per variant, and verify the edit distance.

This keeps the number of comparisons linear rather than quadratic, even when many lines come from one template.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, struct, xxhash64

from tabkiln.functions import sql
from tabkiln.llm.arrays import (
    Tokens,
    slice_by_bytes,
    characters,
    expand_group_indices,
    counts_to_offsets,
    sequence_hashes,
    spaced_words,
)
from tabkiln.llm.deletions import RollingHashes
from tabkiln.llm.edits import edit_distance
from tabkiln.llm.frames import (
    attach,
    id_expr,
    limit_batch_bytes,
    text_chunks,
    text_expr,
    unused_column_name,
    join_results,
)
from tabkiln.operators.base import validate_choice
from tabkiln.primitives.batches import to_list_array
from tabkiln.runtime import materialize

UNITS: dict[str, Callable[[pa.Array], Tokens]] = {
    "word": spaced_words,
    "character": characters,
}
MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class LineDeduplicator:
    """Removes lines that are identical to, or within `max_edits` edits of, any earlier line (even a removed one).

    Texts are split on line feeds. Lines are ordered by document id (nulls last), then by position; a hash breaks ties
    between different texts with the same id. Lines are tokenized into words or characters according to `unit`, ignoring
    ASCII whitespace. Near duplicates must both have at least `min_tokens` tokens, since unrelated short lines can be a
    single edit apart. Exact matching uses 64-bit hashes. A line of n tokens has about n^max_edits deletion variants.

    Blank lines and null texts are preserved, and texts and lines are never truncated. Rows with the same id and text
    are treated as one document and get the same result. Other columns pass through; empty input gives empty output.
    """

    max_edits: int = 1
    unit: str = "word"
    min_tokens: int = 6
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        validate_choice("unit", self.unit, tuple(UNITS))
        if not 0 <= self.max_edits < self.min_tokens:
            raise ValueError("max_edits must be at least 0 and less than min_tokens")

    def clean(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate lines and list their 0-based positions in `exact_lines` and `near_lines`. Keep all rows."""
        position_cols = {
            name: f"coalesce({name}, array())" for name in ("exact_lines", "near_lines")
        }
        return self._rewritten(documents, position_cols)

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate lines without adding columns, and drop documents that lose all their non-blank lines."""
        unchanged_col = unused_column_name(documents)
        cleaned = self._rewritten(documents, {unchanged_col: "exact_lines IS NULL"})
        return cleaned.filter(
            col(unchanged_col) | sql.col(self.text_col).rlike(r"[^\x20\x09-\x0D]")
        ).drop(unchanged_col)

    @property
    def _key(self) -> str:
        return f"xxhash64({id_expr(self.id_col)}, {text_expr(self.text_col)})"

    def _rewritten(
        self, documents: DataFrame, extra_cols: Mapping[str, str]
    ) -> DataFrame:
        text = f"CAST(document.{sql.ident(self.text_col)} AS STRING)"
        retained_indices = "array_except(sequence(0, size(lines) - 1), concat(exact_lines, near_lines))"
        cleaned_text = _bind_lines_expr(
            text, f"array_join(transform({retained_indices}, i -> lines[i]), chr(10))"
        )
        output_cols = {
            self.text_col: f"IF(exact_lines IS NULL, {text}, {cleaned_text})",
            **extra_cols,
        }
        return join_results(
            documents, self._key, self._removals(documents), output_cols, sparse=True
        )

    def _removals(self, documents: DataFrame) -> DataFrame:
        """Return the `key`, `exact_lines` and `near_lines` of each document that has lines to remove."""
        limit_batch_bytes(documents.sparkSession)
        sort_id_expr = f"coalesce({id_expr(self.id_col)}, {MAX_ID}L) AS id"
        keyed_docs = documents.selectExpr(
            sort_id_expr, f"{self._key} AS key", f"{text_expr(self.text_col)} AS text"
        )
        schema = "place struct<id: bigint, key: bigint, line: int>, content bigint, segments array<bigint>"
        lines = materialize(keyed_docs.mapInArrow(self._describe_lines, schema))
        by_content = lines.groupBy(col("content").alias("key"))
        duplicate_groups = by_content.agg(
            F.min("place").alias("first"), count("*").alias("count")
        ).filter("count > 1")
        duplicates = attach(
            lines, duplicate_groups.drop("count"), "content", "inner", sparse=True
        ).filter("first < place")
        exact_matches = duplicates.selectExpr("place", "TRUE AS is_exact")
        candidates = self._suspects(keyed_docs, lines, duplicates)
        near_matches = self._near_earlier(candidates).selectExpr(
            "place", "FALSE AS is_exact"
        )
        by_document = exact_matches.union(near_matches).groupBy("place.key")
        return by_document.agg(
            expr(
                "sort_array(collect_set(IF(is_exact, place.line, NULL))) AS exact_lines"
            ),
            expr(
                "sort_array(collect_set(IF(is_exact, NULL, place.line))) AS near_lines"
            ),
        )

    def _describe_lines(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            lines = pc.split_pattern(batch["text"], "\n")
            row_indices, line_indices = expand_group_indices(
                lines.value_lengths().to_numpy()
            )
            tokens = UNITS[self.unit](lines.flatten())
            hashes = tokens.hashes()
            has_min_tokens = tokens.counts >= self.min_tokens
            segment_hashes = RollingHashes(
                hashes, tokens.offsets, self.max_edits
            ).segments(has_min_tokens)
            position_fields = [
                batch["id"].take(row_indices),
                batch["key"].take(row_indices),
                line_indices.astype(np.int32),
            ]
            offsets = counts_to_offsets(
                has_min_tokens * segment_hashes.shape[1]
            ).astype(np.int32)
            columns = {
                "place": pa.StructArray.from_arrays(
                    position_fields, ["id", "key", "line"]
                ),
                "content": sequence_hashes(hashes, tokens.offsets).view(np.int64),
                "segments": pa.ListArray.from_arrays(offsets, segment_hashes.ravel()),
            }
            yield pa.record_batch(columns).filter(tokens.counts > 0)

    def _suspects(
        self, keyed_docs: DataFrame, lines: DataFrame, duplicates: DataFrame
    ) -> DataFrame:
        """Materialize the `place`, `content` and `text` of distinct lines that share a segment with another line.

        Exact `duplicates` are subtracted from the segment counts. Texts are split within their partitions, so only
        individual lines are shuffled.
        """
        segments = lines.selectExpr("place", "content", "explode(segments) AS segment")
        duplicate_segments = duplicates.selectExpr("explode(segments)", "-1")
        by_segment = (
            segments.selectExpr("segment AS key", "1 AS holds")
            .union(duplicate_segments)
            .groupBy("key")
        )
        shared_segments = (
            by_segment.agg(F.sum("holds").alias("holders"))
            .filter("holders > 1")
            .select("key")
        )
        matches = attach(segments, shared_segments, "segment", "inner", sparse=True)
        first_occurrences = matches.groupBy("content").agg(
            F.min("place").alias("place")
        )
        candidate_keys = first_occurrences.selectExpr(
            "xxhash64(place.key, place.line) AS key", "content"
        )
        exploded_lines = keyed_docs.selectExpr(
            "id", "key", "posexplode(split(text, chr(10))) AS (line, text)"
        )
        candidates = attach(
            exploded_lines, candidate_keys, "xxhash64(key, line)", "inner", sparse=True
        )
        return materialize(
            candidates.selectExpr(
                "struct(id, key, line) AS place", "content", "text"
            ).distinct()
        )

    def _variants(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            tokens = UNITS[self.unit](batch["text"])
            for line_indices, variants, gaps in RollingHashes(
                tokens.hashes(), tokens.offsets, self.max_edits
            ).variants():
                content_hashes = batch["content"].take(line_indices)
                yield pa.record_batch(
                    {
                        "content": content_hashes,
                        "variant": variants,
                        "gaps": to_list_array(gaps),
                    }
                )

    def _near_earlier(self, candidates: DataFrame) -> DataFrame:
        """Return the `place` of each candidate line that is within `max_edits` edits of an earlier one."""
        variants = candidates.select("content", "text").mapInArrow(
            self._variants, "content bigint, variant bigint, gaps array<int>"
        )
        variant_stats = variants.groupBy(col("variant").alias("key")).agg(
            expr("min(content) < max(content) AS several")
        )
        shared_variants = attach(
            variants,
            variant_stats.filter("several").select("key"),
            "variant",
            "inner",
            sparse=True,
        )
        join_keys = shared_variants.selectExpr(
            "content", "gaps", f"inline({self._meetings()})"
        ).filter("own = size(gaps)")
        join_keys = materialize(
            join_keys.drop("gaps").join(
                candidates.select("content", "place"), "content"
            )
        )

        earliest = join_keys.groupBy(xxhash64("meeting", "own", "other").alias("key"))
        earliest = earliest.agg(F.min(struct("place", "content")).alias("earliest"))
        pairs = attach(
            join_keys, earliest, "xxhash64(meeting, other, own)", "inner"
        ).filter("earliest.place < place")
        pairs = materialize(
            pairs.selectExpr("content", "earliest.content AS earlier").distinct()
        )
        earlier_lines = candidates.join(
            pairs.selectExpr("earlier AS content").distinct(), "content"
        )
        earlier_texts = earlier_lines.selectExpr("content AS key", "text AS other")
        text_pairs = attach(pairs.join(candidates, "content"), earlier_texts, "earlier")
        return text_pairs.filter(self._edits_between("text", "other") <= self.max_edits)

    def _meetings(self) -> str:
        """Build SQL for the join keys that match a variant with `own` deletions to an equal one with `other` deletions.

        Enough deletion positions (`gaps`) must match to stay within `max_edits`, so they are included in the key. All
        lines with the same key are then equally valid matches, and only the earliest needs to be compared.
        """
        key_structs = [
            f"struct({own_gaps} AS own, {other_gaps} AS other, xxhash64({', '.join(['variant', *shared_gaps])}) AS meeting)"
            for own_gaps, other_gaps in product(range(self.max_edits + 1), repeat=2)
            for shared_gaps in combinations(
                [f"get(gaps, {i})" for i in range(own_gaps)],
                max(own_gaps + other_gaps - self.max_edits, 0),
            )
        ]
        return f"array({', '.join(key_structs)})"

    def _edits_between(self, left_col: str, right_col: str) -> Column:
        def iter_token_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
            for rows in slice_by_bytes(texts):
                tokens = UNITS[self.unit](texts[rows])
                yield from np.split(tokens.hashes(), tokens.offsets[1:-1])

        @arrow_udf("bigint")
        def edit_distance_udf(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                map(edit_distance, iter_token_hashes(left), iter_token_hashes(right)),
                pa.int64(),
            )

        return edit_distance_udf.asNondeterministic()(left_col, right_col)


def _bind_lines_expr(text_sql: str, body_sql: str) -> str:
    """Build SQL that binds `lines` in `body_sql`. Using a lambda splits the text once instead of at every reference."""
    return f"transform(array(split({text_sql}, chr(10))), lines -> {body_sql})[0]"
