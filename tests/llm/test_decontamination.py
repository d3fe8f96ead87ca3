"""Tests for benchmark decontamination. All benchmark items and documents are synthetic."""

import numpy as np

from tabkiln.llm.decontamination import Decontaminator, build_tables_for_recall
from tabkiln.llm.random_walks import Sequences, WalkTable
from tabkiln.primitives.batches import local_table
from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    documents,
    edit_distance,
    collect_checked_rows,
)

QUESTION = "Which of these four rivers is the longest, and where does it end?"


def benchmark(spark, rows):
    return local_table(spark, rows, "item_id bigint, text string")


def test_detects_edited_items_at_target_recall_without_false_positives(spark):
    generator = TextGenerator(3)
    items = [generator.words(generator.rng.randint(10, 70)) for _ in range(60)]
    injected_items = [(i % 60, items[i % 60]) for i in range(900)]
    texts = [
        generator.words(generator.rng.randint(0, 20))
        + generator.edited(item, len(item) // 10 + (i >= 700))
        + generator.words(5)
        for i, (_, item) in enumerate(injected_items)
    ]
    decontaminator = Decontaminator(
        benchmark(spark, enumerate(map(" ".join, items))), block_bytes=10_000
    )
    rows = collect_checked_rows(
        decontaminator.mark(documents(spark, enumerate(map(" ".join, texts))))
    )

    detected = []
    for row, text, (item_id, item) in zip(rows, texts, injected_items):
        distance = edit_distance(item, text, anywhere=True)
        for match in row.matches:
            assert (
                match.item_id == item_id and match.edits == distance <= len(item) // 10
            )
            assert (
                edit_distance(item, text[match.start_word : match.end_word]) == distance
            )
        if distance <= len(item) // 10:
            detected.append(row.contaminated)
    assert 700 <= len(detected) < 800 and np.mean(detected) >= 0.985


def test_handles_edge_case_documents_and_items(spark, no_broadcast):
    filler = TextGenerator(4).text(100_000)
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, QUESTION.upper()),
        (None, "la " * 12),
        (3, None),
        (4, "Yes, it is."),
    ]
    texts = [
        *BLANK_TEXTS,
        "Yes, it is.",
        QUESTION[:40],
        QUESTION[40:],
        f"{filler} “{QUESTION}”",
        "la " * 5000,
    ]
    docs = documents(spark, [*enumerate(texts), (None, QUESTION), (None, QUESTION)])
    decontaminator = Decontaminator(benchmark(spark, items))
    full_matches, offset_matches = (
        [(item_id, 0, start, start + 13) for item_id in (1, 2)]
        for start in (0, 100_000)
    )
    expected = [[]] * 6 + [
        offset_matches,
        [(None, 0, 0, 12)],
        full_matches,
        full_matches,
    ]
    assert [
        row.matches for row in collect_checked_rows(decontaminator.mark(docs))
    ] == expected
    clean_df = decontaminator.remove(docs)
    assert clean_df.columns == docs.columns and [
        row.doc_id for row in collect_checked_rows(clean_df)
    ] == list(range(6))


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        Decontaminator(benchmark(spark, [(1, QUESTION)]))
        .mark(documents(spark, []))
        .count()
        == 0
    )
    assert (
        Decontaminator(benchmark(spark, []))
        .remove(documents(spark, [(1, QUESTION)]))
        .count()
        == 1
    )


def test_collisions_match_brute_force_comparison_of_sampled_embeddings():
    rng = np.random.default_rng(0)
    words = rng.integers(2**32, size=3)
    items = Sequences.of(rng.choice(words, 45), np.array([6, 14, 25]))
    texts = Sequences.of(rng.choice(words, 300), np.array([200, 0, 100]))
    table = WalkTable.draw(items, rng)

    def sample_embedding(sequence, pos):
        """Yield (word, position) at each sampled coordinate until the walk reaches the end of the sequence."""
        for multipliers in table.legs:
            for multiplier in multipliers.tolist():
                pos += (
                    pos < len(sequence)
                    and int(sequence[pos]) * multiplier % 2**32 >= 2**31
                )
            if pos < len(sequence):
                yield sequence[pos], pos

    expected = []
    for item_idx, text_idx in np.ndindex(3, 3):
        item_embedding = list(sample_embedding(items.at(item_idx), 0))
        for start in range(texts.lengths[text_idx]):
            window_embedding = list(sample_embedding(texts.at(text_idx), start))[
                : len(item_embedding)
            ]
            if [word for word, _ in window_embedding] == [
                word for word, _ in item_embedding
            ]:
                expected.append(
                    (
                        text_idx,
                        item_idx,
                        window_embedding[-1][1] - item_embedding[-1][1],
                    )
                )
    assert expected and sorted(zip(*table.collisions(texts))) == sorted(expected)


def test_higher_recall_requires_more_hash_tables():
    items = Sequences.of(
        np.random.default_rng(0).integers(2**32, size=3000), np.full(100, 30)
    )
    tables = [
        build_tables_for_recall(
            items, np.full(100, 3), recall, np.random.default_rng(0)
        )
        for recall in (0.5, 0.99)
    ]
    assert 1 < len(tables[0]) < len(tables[1])
