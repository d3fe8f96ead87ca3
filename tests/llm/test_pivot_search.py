import math

import numpy as np

from tabkiln.llm.pivot_search import Pivots, PivotTable, Shard
from tests.llm.corpus import documents

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = (
            (-sum(a * b for a, b in zip(query, vector)), candidate_id)
            for candidate_id, vector in candidates
        )
        top_k = sorted(pair for pair in scored if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(top_k, 1)
        )


def test_search_matches_brute_force_with_ties_and_unequal_lengths(spark):
    rng = np.random.default_rng(0)
    vectors = (
        (rng.integers(-3, 4, (500, 4)) * rng.choice([1, 1, 5], (500, 1)))
        .astype(float)
        .tolist()
    )
    valid_rows = [
        *enumerate([*vectors, *[[9.0, 9.0, 9.0, 9.0]] * 250, [0.0] * 4, [40.0], []]),
        (7, vectors[7]),
    ]
    invalid_rows = [
        (None, [99.0] * 4),
        (900, None),
        (901, [1.0, None]),
        (902, [math.nan] * 4),
        (903, [-math.inf] * 4),
    ]
    vectors_df = documents(spark, valid_rows + invalid_rows, SCHEMA)
    neighbors_df = PivotTable.build(vectors_df, pivots=8, task_values=1000).search(
        vectors_df, k=5
    )
    assert sorted(neighbors_df.collect()) == sorted(
        brute_force_top_k(valid_rows[:-1], valid_rows, 5)
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = documents(spark, [(1, [1.0, 2.0]), (2, [-3.0, 1.0])], SCHEMA)
    empty_df = documents(spark, [], SCHEMA)
    index = PivotTable.build(vectors_df)
    with_self_match_df = index.search(
        vectors_df.filter("vec_id = 1"), 5, exclude_own_id=False
    )
    assert sorted(with_self_match_df.collect()) == [(1, 1, 1, 5), (1, 2, 2, -1)]
    assert (
        index.search(empty_df, 5).collect()
        == PivotTable.build(empty_df).search(vectors_df, 5).collect()
        == []
    )


def test_pivot_bounds_prune_most_candidates_at_low_intrinsic_dimension():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 4)) @ rng.normal(size=(4, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    pivots = Pivots.far_apart(vectors[:500], 1.0, 32)
    shard = Shard(np.arange(4000), vectors, pivots.from_candidates(vectors).T, 1.0)
    for query, pivot_distances in zip(vectors[:50], pivots.from_queries(vectors[:50])):
        ids, _, n_scored = shard.best(query, pivot_distances, 5, None)
        assert (
            ids.tolist() == np.argsort(-vectors @ query)[:5].tolist() and n_scored < 200
        )
