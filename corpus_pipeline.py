"""Five-stage pipeline that turns raw documents into a training mix, persisting each stage's output as Parquet.

Each stage takes the Spark session, the input documents and the directory containing the other tables. All stages
process the full text, preserve extra columns and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tabkiln.llm.decontamination import Decontaminator
from tabkiln.llm.jaccard_join import JaccardJoin
from tabkiln.llm.language import LanguageIdentifier
from tabkiln.llm.line_dedup import LineDeduplicator
from tabkiln.llm.mixing import SourceMixer
from tabkiln.llm.queries import cyclic_source_weights
from tabkiln.queries.tables import load
from tabkiln.runtime import new_checkpoint_path
from tabkiln.sources.files import store_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on `lang` and keep documents that score at least 0.65 for a known language.

    Null texts and texts without letters are dropped. Rows with a null `lang` are only excluded from training, but if
    all labels are null, the result is empty. Duplicate rows are either all kept or all dropped.
    """
    return LanguageIdentifier().fit(docs).keep(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word, and drop documents that become blank.

    Recomputes `n_chars`. Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return (
        LineDeduplicator()
        .deduplicate(docs)
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts without words are always kept."""
    return JaccardJoin().deduplicate(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing an exact or near match of a `benchmark` table item. Null and empty texts are kept."""
    return Decontaminator(load(spark, sf_dir, "benchmark")).remove(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with source weights 1, 2, 3, 1, ... (null counts as a source). `copy` indexes the repeats."""
    return SourceMixer(cyclic_source_weights(docs)).mix(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the training mix, preserving extra columns.

    Each stage writes to `<output_dir>/<stage name>`. The default is a new directory under `spark.checkpoint.dir`.
    """
    base_dir = output_dir or new_checkpoint_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
