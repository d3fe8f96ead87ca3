"""Tests for the built-in corpus jobs and the pipeline, using the sample tables and synthetic data."""

import re
import zlib
from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from tabkiln.llm import queries
from tabkiln.primitives.batches import local_table
from tabkiln.queries.tables import load
from tests import brute_force
from tests.llm.corpus import TextGenerator, documents, collect_checked_rows, words_of
from tests.support import Tables, assert_close, assert_same_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def checksums(ids):
    return pd.Series([zlib.crc32(str(doc_id).encode()) for doc_id in ids], ids)


def test_near_duplicates_match_reference_sql(small):
    assert_same_rows(
        small.run(queries.near_duplicate_components),
        small.sql(queries.NEAR_DUPLICATE_COMPONENTS_SQL),
    )


def test_nearest_embeddings_match_reference_sql(small):
    assert_same_rows(
        small.run(queries.nearest_embeddings), small.sql(queries.NEAREST_EMBEDDINGS_SQL)
    )


def test_quantisation_rounds_down_and_excludes_invalid_vectors(spark, tmp_path):
    vectors = [
        (0, [0.5, -0.001]),
        (1, [-0.5, 0.999]),
        (2, [float("inf"), 1.0]),
        (50, [None, 1.0]),
        (100, None),
    ]
    embeddings_df = local_table(spark, vectors, "vec_id bigint, embedding array<float>")
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert Tables(spark, tmp_path).run(queries.nearest_embeddings).values.tolist() == [
        [0, 1, 1, -128 * 128 - 255]
    ]


def test_language_detection_accuracy_on_holdout_set(large):
    result = large.run(queries.languages, "doc_id")
    expected = large.read("documents", "doc_id").lang
    assert (
        result.held_out.equals(checksums(expected.index) % 4 == 2)
        and result.score.between(0, 1).all()
    )
    assert (result.lang_pred == expected)[result.held_out].mean() > 0.98


@pytest.mark.parametrize(
    ("query", "label", "cut"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_classifier_accuracy_on_holdout_set(large, query, label, cut):
    result = large.run(query, "doc_id")
    assert result.held_out.equals(
        checksums(large.read("documents", "doc_id").index) % 5 == 0
    )
    assert_close(result.predicted, result.score >= cut)
    holdout = (
        result[result.held_out].join(large.read("labels", "doc_id")[label]).dropna()
    )
    assert (
        brute_force.auc(holdout[label], holdout.score) > 0.95
        and (holdout.predicted == holdout[label]).mean() > 0.93
    )


def test_every_verbatim_benchmark_item_is_reported(large):
    def normalise(text):
        return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))

    items = list(map(normalise, large.read("benchmark").text))
    expected = (
        large.read("documents", "doc_id")
        .text.map(normalise)
        .map(lambda text: sum(item in text for item in items))
    )
    assert (
        expected.any()
        and large.run(queries.benchmark_leaks, "doc_id").n_items.tolist()
        == expected.tolist()
    )


def test_line_deduplication_leaves_unique_lines_and_counts_removals(small):
    result = small.run(queries.deduplicated_lines, "doc_id").dropna()
    texts = small.read("documents", "doc_id").text
    output_lines = [
        tuple(words_of(line))
        for text in result.text
        for line in text.split("\n")
        if words_of(line)
    ]
    n_input_lines = sum(
        bool(words_of(line)) for text in texts.dropna() for line in text.split("\n")
    )
    assert (
        len(set(output_lines))
        == len(output_lines)
        == n_input_lines - result.n_removed.sum()
        < n_input_lines
    )


def test_source_mix_preserves_corpus_size(large):
    docs = large.read("documents", "doc_id")
    result = large.run(queries.source_mix, "doc_id")
    assert result["size"].tolist() == [len(words_of(text)) for text in docs.text]
    per_source = result.groupby(docs.source, dropna=False).agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert_close(per_source.target.sum(), result["size"].sum(), 1e-6)
    assert ((per_source.taken - per_source.target).abs() < per_source["size"]).all()


def test_token_counts_include_byte_counts_and_over_limit_flag(small):
    result = small.run(queries.token_counts, "doc_id")
    texts = small.read("documents", "doc_id").text.fillna("")
    assert result.n_bytes.tolist() == [len(text.encode()) for text in texts]
    assert (
        result.over_limit.equals(result.n_tokens > 512)
        and (result.n_tokens <= result.n_bytes).all()
    )


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path):
    generator = TextGenerator(7, vocabulary=500)
    base_words = generator.words(300)
    item = generator.text(30)
    texts = {
        doc_id: f"{generator.text(40)}\nall rights reserved" for doc_id in range(30)
    }
    texts |= {
        30: " ".join(base_words),
        31: generator.text(50_000),
        40: None,
        41: "",
        42: "1 2 3",
        43: texts[3],
    }
    texts |= {
        44: " ".join(generator.edited(base_words, 3)),
        45: f"{generator.text(50)} {item}",
    }
    rows = [
        (i, text, None if i == 5 else "xx", [None, "a", "b"][i % 3], None)
        for i, text in texts.items()
    ]
    docs = documents(spark, [*rows, rows[7]], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    local_table(spark, [(1, item)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    mix = collect_checked_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    )

    remaining_ids = sorted([*texts, 7])
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [[40, 41, 42], [43], [44, 7], [45]]
    ):
        stage_df = spark.read.parquet(str(tmp_path / "stages" / name))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert (
            stage_df.dtypes == docs.dtypes
            and [row.doc_id for row in collect_checked_rows(stage_df)] == remaining_ids
        )
    assert {row.doc_id for row in mix} <= set(remaining_ids) and max(
        row["copy"] for row in mix
    ) == 3
    assert all(
        row.n_chars == len(row.text) and ("rights" in row.text) == (row.doc_id == 0)
        for row in mix
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    local_table(spark, [], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_known_languages, [3, 3, 4, 5, None]),
        (corpus_pipeline.remove_repeated_lines, [1, 2, 3, 3, 5, None]),
        (corpus_pipeline.remove_near_duplicates, [1, 2, 3, 5, None]),
        (corpus_pipeline.remove_benchmark_leaks, [1, 2, 3, 3, 4, 5, None]),
        (corpus_pipeline.mix_sources, [1, 2, 3, 3, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, small, stage, kept):
    texts = [
        (1, None),
        (2, ""),
        (3, "tied"),
        (3, "tied"),
        (4, "tied"),
        (5, TextGenerator(9).text(300_000)),
        (None, "no id"),
    ]
    docs = documents(
        spark,
        [(*row, None if row[0] == 4 else "xx", None, None) for row in texts],
        SCHEMA,
    )
    assert [
        row.doc_id
        for row in collect_checked_rows(stage(spark, docs, str(small.folder)))
    ] == kept


def test_readme_example_runs(spark, small):
    example = re.search(
        r"```python\n(.*?)```",
        Path(queries.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )[1]
    namespace = {
        name: load(spark, str(small.folder), name)
        for name in ("documents", "labels", "benchmark")
    }
    exec(example, namespace)
    assert {row.source for row in namespace["mix"].collect()} == {"src0", "src1"}
