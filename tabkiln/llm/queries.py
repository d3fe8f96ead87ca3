"""Predefined corpus queries over the `documents`, `labels`, `benchmark` and `embeddings` tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32, expr, lit, size

from tabkiln.llm.decontamination import Decontaminator
from tabkiln.llm.jaccard_join import JaccardJoin
from tabkiln.llm.language import LanguageIdentifier
from tabkiln.llm.line_dedup import LineDeduplicator
from tabkiln.llm.mixing import SourceMixer
from tabkiln.llm.pivot_search import PivotTable
from tabkiln.llm.quality import QualityClassifier
from tabkiln.llm.token_counts import count_tokens
from tabkiln.llm.toxicity import ToxicityClassifier
from tabkiln.primitives.running import running_totals
from tabkiln.queries.tables import load
from tabkiln.runtime import ensure_parallelism

VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(load(spark, data_dir, "documents"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for documents in the given fold. Folds are assigned by the CRC32 of `doc_id`."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    documents = _load_documents(spark, data_dir)
    is_held_out = in_fold(2, 4)
    predictions = (
        LanguageIdentifier().fit(documents.filter(~is_held_out)).transform(documents)
    )
    prediction_cols = col("language").alias("lang_pred"), col("language_score").alias(
        "score"
    )
    return predictions.select("doc_id", is_held_out.alias("held_out"), *prediction_cols)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    return _score_documents(
        spark, data_dir, QualityClassifier(), "quality_score", QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    return _score_documents(
        spark, data_dir, ToxicityClassifier(), "toxicity_score", TOXICITY_THRESHOLD
    )


def _score_documents(
    spark: SparkSession,
    data_dir: str,
    classifier: QualityClassifier | ToxicityClassifier,
    score_col: str,
    threshold: float,
) -> DataFrame:
    documents = _load_documents(spark, data_dir)
    is_held_out = in_fold(0, 5)
    scored = classifier.fit(
        documents, load(spark, data_dir, "labels").filter(~is_held_out)
    ).transform(documents)
    predicted = (col(score_col) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col(score_col).alias("score"),
        predicted,
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and locate the matches, allowing one edit per ten words."""
    flagged = Decontaminator(load(spark, data_dir, "benchmark")).mark(
        _load_documents(spark, data_dir)
    )
    return flagged.select(
        "doc_id", "contaminated", size("matches").alias("n_items"), "matches"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that differ from an earlier line by at most one word."""
    cleaned = LineDeduplicator().clean(
        _load_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed", size("exact_lines") + size("near_lines"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    components = JaccardJoin().link(
        _load_documents(spark, data_dir).select("doc_id", "text")
    )
    return components.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w FROM documents
), placed AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words
), shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY i <= greatest(n - 4, 1)
), sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def cyclic_source_weights(documents: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = documents.select("source").distinct().withColumn("count", lit(1))
    ranked = running_totals(sources, [], [asc_nulls_last("source")], ["count"])
    return ranked.selectExpr("source", "(count_running - 1) % 3 + 1 AS weight")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the sources at the current corpus size and report how many words each document contributes."""
    documents = _load_documents(spark, data_dir).select("doc_id", "text", "source")
    allocated = SourceMixer(cyclic_source_weights(documents)).allocate(documents)
    return allocated.selectExpr(
        "doc_id",
        "n_words AS size",
        "source_words AS source_size",
        "target_words AS target",
        "copies * n_words AS taken",
        "copies",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the 512-token context window."""
    vocabulary_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(_load_documents(spark, data_dir), vocabulary_path).selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS BIGINT) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the top five other vectors by inner product after quantising to steps of 1/256."""
    # Skip floor for very large components: they are already integers, and it would make NaN and infinities finite.
    quantised = expr(
        "transform(embedding, x -> IF(abs(x) < 1e15D, floor(256D * x), 256D * x))"
    )
    vectors = load(spark, data_dir, "embeddings").withColumn("embedding", quantised)
    neighbours = PivotTable.build(vectors).search(
        vectors.filter("vec_id % 50 = 0"), k=5
    )
    return neighbours.withColumn("score", col("score").try_cast("bigint"))


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
