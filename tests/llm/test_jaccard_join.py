import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from tabkiln.llm import jaccard_join
from tabkiln.llm.components import connected_components
from tabkiln.llm.jaccard_join import JaccardJoin
from tabkiln.primitives.batches import local_table
from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    components,
    documents,
    collect_checked_rows,
    words_of,
)


def shingles(text, width):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_join(texts, threshold, width):
    sets = [shingles(text, width) for text in texts]
    min_similarity = Fraction(str(threshold))
    pairs = combinations(range(len(sets)), 2)
    links = [
        (i, j)
        for i, j in pairs
        if sets[i] and len(sets[i] & sets[j]) >= min_similarity * len(sets[i] | sets[j])
    ]
    groups = components(range(len(sets)), links)
    return [
        (len(shingle_set), min(groups[i]), sum(i in link for link in links))
        for i, shingle_set in enumerate(sets)
    ]


def make_edge_case_texts():
    """Generate near-threshold clusters, a transitive chain, a template, boilerplate, duplicates and very long texts."""
    generator = TextGenerator(1)
    texts = [
        *BLANK_TEXTS,
        *BLANK_TEXTS,
        "One",
        "one ",
        "one two",
        "ONE\ntwo",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
    ]
    for length in (8, 20, 60, 200):
        base_words = generator.words(length)
        texts += [
            " ".join(
                generator.edited(base_words, generator.rng.randint(0, 1 + length // 25))
            )
            for _ in range(40)
        ]
    chain = generator.words(160)
    footer = generator.text(50)
    long_doc = generator.words(40_000)
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 100, 5)]
    texts += [
        f"{generator.text(generator.rng.randint(1, 25))} {footer}" for _ in range(60)
    ]
    texts += [footer] * 70 + [
        " ".join(long_doc),
        " ".join(long_doc[:30_500]),
        " ".join(long_doc[12_000:]),
    ]
    generator.rng.shuffle(texts)
    return texts


def collect_link_results(join, docs):
    return [
        (row.n_shingles, row.component_id, row.n_links)
        for row in collect_checked_rows(join.link(docs, count_links=True))
    ]


def test_links_match_brute_force_join(spark):
    texts = make_edge_case_texts()
    assert collect_link_results(
        JaccardJoin(), documents(spark, enumerate(texts))
    ) == brute_force_join(texts, 0.75, 5)


def test_split_groups_common_shingles_and_salted_joins_preserve_all_links(
    spark, no_broadcast
):
    texts = [text for text in make_edge_case_texts() if len(text or "") < 5000]
    join = JaccardJoin(0.6, 3, group_profiles=4, bucket_shingles=100)
    assert collect_link_results(
        join, documents(spark, enumerate(texts))
    ) == brute_force_join(texts, 0.6, 3)


def test_skipping_comparisons_within_clusters_preserves_components(spark):
    texts = [text for text in make_edge_case_texts() if len(text or "") < 5000]
    rows = collect_checked_rows(
        JaccardJoin(group_profiles=2).link(documents(spark, enumerate(texts)))
    )
    assert [row.component_id for row in rows] == [
        component for _, component, _ in brute_force_join(texts, 0.75, 5)
    ]


def test_large_near_duplicate_cluster_needs_few_comparisons_per_group(
    spark, monkeypatch
):
    generator = TextGenerator(8)
    counts = []
    original_hold = jaccard_join._hold
    base_words = generator.words(300)
    docs = documents(
        spark,
        [(doc_id, " ".join(generator.edited(base_words, 3))) for doc_id in range(3200)],
    )
    monkeypatch.setattr(
        jaccard_join,
        "_hold",
        lambda df, *args: counts.append(df.count()) or original_hold(df, *args),
    )
    assert [
        row.doc_id for row in JaccardJoin(group_profiles=16).deduplicate(docs).collect()
    ] == [0]
    assert 150 < sum(counts) < 800


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "z z"),
        (3, "z z"),
        (None, "Z z"),
        (4, "a b c d e f"),
    ]
    docs = documents(spark, rows).selectExpr("*", "'stale' AS n_links")
    assert collect_link_results(JaccardJoin(), docs) == [
        (3, 1, 1),
        (4, 1, 1),
        (1, 3, 2),
        (1, 3, 2),
        (2, 4, 0),
        (1, 3, 2),
    ]


def test_deduplicate_keeps_one_row_per_component(spark):
    docs = documents(
        spark,
        [
            (1, "x y"),
            (1, "x y"),
            (2, "X Y"),
            (3, "other"),
            (4, None),
            (5, None),
            (None, "x y"),
        ],
    )
    deduped_df = JaccardJoin().deduplicate(docs)
    assert deduped_df.columns == docs.columns and [
        row.doc_id for row in collect_checked_rows(deduped_df)
    ] == [1, 3, 4, 5]


def test_handles_empty_corpus(spark):
    assert collect_link_results(JaccardJoin(), documents(spark, [])) == []


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0)


def test_connected_components_of_paths_stars_and_random_edges(spark):
    rng = random.Random(0)
    path = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(170)]
    groups = components({node for edge in edges for node in edge}, edges)
    roots = connected_components(
        local_table(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(roots) == sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )
