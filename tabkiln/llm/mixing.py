"""Mix data sources to target weights using systematic sampling (Madow, 1949)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tabkiln.functions import sql
from tabkiln.llm.frames import attach, text_expr, join_results
from tabkiln.primitives.batches import local_table
from tabkiln.primitives.running import running_totals
from tabkiln.runtime import DEFAULT_SEED, materialize

WORD = r"[^\x20\x09-\x0D]+"

# Expected copy counts are fixed-point integers, so their prefix sums are exact regardless of partitioning.
PARTS_PER_COPY = 2**24


@dataclass(frozen=True)
class SourceMixer:
    """Samples `share` times the corpus word count, allocated across sources according to `weights`.

    `weights` is a mapping or, for many sources, a DataFrame of (source, weight). Null is a valid source, and sources
    without a positive weight are excluded. Oversampling is capped at `max_repeats` per source, and any shortfall is
    redistributed to the other sources by weight.

    Each source's documents are sorted by size, with ties broken by a seeded hash. Their expected copy counts are
    accumulated from a random offset, and a document is sampled once for each integer that its interval crosses. Each
    copy count is therefore the expected count rounded down or up, and a source deviates from its target by less than
    the size of its largest document.

    Null and empty texts have size 0, and sources with no words are not sampled. Rows with the same id, source and text
    are sampled together, and a null id is treated as a regular value. Texts are never truncated. Other columns pass
    through; empty input gives empty output. Results are deterministic regardless of partitioning.
    """

    weights: Mapping[str | None, float] | DataFrame
    share: float = 1.0
    max_repeats: float = 3.0
    seed: int = DEFAULT_SEED
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_repeats <= 0:
            raise ValueError(
                "share must not be negative, and max_repeats must be positive"
            )

    def mix(self, documents: DataFrame) -> DataFrame:
        """Return one row per sampled copy of each document, numbered from 1 in the `copy` column."""
        sampled = self._with(documents, {"copy": "copies"}).filter("copy > 0")
        return sampled.withColumn("copy", expr("explode(sequence(1L, copy))"))

    def allocate(self, documents: DataFrame) -> DataFrame:
        """Add each document's `n_words` and `copies`, and its source's `source_words` and `target_words`."""
        output_cols = {
            "n_words": "size",
            "copies": "copies",
            "source_words": "source_size",
            "target_words": "target",
        }
        return self._with(documents, output_cols)

    def _with(self, documents: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        seed = sql.literal(self.seed)
        text = text_expr(self.text_col)
        source = _source_key(self.source_col)
        key = f"xxhash64({seed}, {sql.ident(self.id_col)}, {source}, {text})"
        word_counts = documents.selectExpr(
            f"{key} AS key",
            f"{source} AS source",
            f"CAST(regexp_count({text}, {sql.literal(WORD)}) AS BIGINT) AS size",
        )
        sampling_units = materialize(
            word_counts.groupBy("key", "source", "size").agg(
                F.sum("size").alias("words")
            )
        )

        targets = self._targets(
            sampling_units.groupBy("source").agg(F.sum("words").alias("source_size"))
        )
        expected_copies = f"CAST(round({PARTS_PER_COPY} * coalesce(try_divide(target, source_size), 0D)) AS BIGINT)"
        with_targets = attach(
            sampling_units,
            targets.withColumn("expected", expr(expected_copies)),
            "source",
        )
        cumulative = running_totals(
            with_targets, ["source"], [col("words"), col("key")], ["expected"]
        )

        interval_end = (
            f"(expected_running + pmod(xxhash64({seed}, source), {PARTS_PER_COPY}))"
        )
        copies = f"{interval_end} DIV {PARTS_PER_COPY} - ({interval_end} - expected) DIV {PARTS_PER_COPY}"
        allocations = cumulative.selectExpr(
            "key", "size", "source_size", "target", f"{copies} AS copies"
        )
        return join_results(
            documents,
            key,
            allocations.select("key", *output_cols.values()),
            output_cols,
        )

    def _targets(self, source_sizes: DataFrame) -> DataFrame:
        """Compute each source's target word count by water-filling: its weight times a common scale, up to its cap.

        Each source gives a candidate scale, solved by assuming that all sources that saturate before it are at their
        caps. Every candidate is a lower bound and one is exact, so the true scale is their maximum.
        """
        sources = source_sizes.join(
            self._weights(source_sizes), "source", "left"
        ).selectExpr(
            "source AS key",
            "source_size",
            "coalesce(weight, 0D) AS weight",
            f"source_size * {sql.literal(float(self.max_repeats))} AS room",
        )
        saturation_order = [
            expr("try_divide(room, weight)").asc_nulls_last(),
            col("key"),
        ]
        cumulative = materialize(
            running_totals(
                sources, [], saturation_order, ["source_size", "weight", "room"]
            )
        )
        remaining_words = f"source_size_total * {sql.literal(float(self.share))} - (room_running - room)"
        candidate_scale = f"({remaining_words}) / (greatest(weight_total - weight_running, 0D) + weight)"
        scale = (
            cumulative.filter("weight > 0")
            .selectExpr(f"max({candidate_scale})")
            .first()[0]
            or 0.0
        )
        return cumulative.selectExpr(
            "key",
            "source_size",
            f"least(room, weight * {sql.literal(scale)}) AS target",
        )

    def _weights(self, df: DataFrame) -> DataFrame:
        weights = self.weights
        if not isinstance(weights, DataFrame):
            weights = local_table(
                df.sparkSession, weights.items(), "source string, weight double"
            )
        keyed_weights = weights.selectExpr(
            f"{_source_key('source')} AS source", f"{sql.number('weight')} AS weight"
        )
        return (
            keyed_weights.filter("weight > 0")
            .groupBy("source")
            .agg(F.sum("weight").alias("weight"))
        )


def _source_key(col_name: str) -> str:
    return f"xxhash64({sql.ident(col_name)} IS NULL, CAST({sql.ident(col_name)} AS STRING))"
