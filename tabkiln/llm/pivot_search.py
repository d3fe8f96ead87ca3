"""Exact top-k maximum inner product search, pruning candidates with precomputed distances to pivots.

An extra coordinate maps every candidate onto a sphere, where maximizing inner product is equivalent to minimizing
distance (Bachrach et al., 2014). For any pivot p, |d(q, p) - d(x, p)| <= d(q, x), so the largest such difference is a
lower bound on a candidate's distance (Mico, Oncina and Vidal, 1994). Candidates are scored in order of that bound until
it exceeds the k-th best distance. Pruning is most effective on vectors with low intrinsic dimensionality.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from tabkiln.functions import sql
from tabkiln.llm.frames import id_expr
from tabkiln.primitives.batches import map_vectors, to_matrix
from tabkiln.primitives.sampling import sample_rows
from tabkiln.runtime import DEFAULT_SEED, materialize

PIVOTS = 32
PIVOT_SAMPLE = 2048
TASK_VALUES = 2**22
MIN_SHARD_SIZE = 1024
INITIAL_STEP_SIZE = 64

# Tolerance for float32 rounding error in the lower bounds, as a fraction of the maximum possible distance.
ROUNDING_TOLERANCE = 1e-5

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Pivots:
    """Pivot points on a sphere whose `radius` is the maximum candidate norm."""

    points: np.ndarray
    radius: float

    @classmethod
    def far_apart(cls, sample: np.ndarray, radius: float, num_pivots: int) -> Pivots:
        """Select pivots from `sample` by farthest-first traversal."""
        points = _lift_to_sphere(
            sample if len(sample) else np.zeros((1, sample.shape[1])), radius
        )
        selected = []
        min_distances = np.full(len(points), np.inf)
        for _ in range(min(num_pivots, len(points))):
            selected.append(points[min_distances.argmax()])
            min_distances = np.minimum(
                min_distances, np.linalg.norm(points - selected[-1], axis=1)
            )
        return cls(np.array(selected), radius)

    def from_candidates(self, vectors: np.ndarray) -> np.ndarray:
        return self._distances(_lift_to_sphere(vectors, self.radius))

    def from_queries(self, vectors: np.ndarray) -> np.ndarray:
        return self._distances(np.column_stack([vectors, np.zeros(len(vectors))]))

    def _distances(self, points: np.ndarray) -> np.ndarray:
        squared_distances = (
            (points**2).sum(axis=1)[:, None]
            + (self.points**2).sum(axis=1)
            - 2 * points @ self.points.T
        )
        return np.sqrt(np.maximum(squared_distances, 0)).astype(np.float32)


def _lift_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(radius**2 - (vectors**2).sum(axis=1), 0))]
    )


@dataclass(frozen=True)
class Shard:
    """Candidate vectors searched by a single task. `distances` has one row per pivot and one column per candidate."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray
    radius: float

    def best(
        self,
        query: np.ndarray,
        pivot_distances: np.ndarray,
        k: int,
        excluded_id: int | None,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top `k` candidates, and the number of candidates scored."""
        lower_bounds = np.abs(self.distances - pivot_distances[:, None]).max(axis=0)
        order = np.argsort(lower_bounds)
        order = order if excluded_id is None else order[self.ids[order] != excluded_id]
        lower_bounds = lower_bounds[order]
        query_norm = math.sqrt(query @ query)

        ids, scores = np.empty(0, np.int64), np.empty(0)
        num_scored = 0
        scan_limit = len(order)
        kth_score = -math.inf
        while num_scored < scan_limit:
            batch = order[
                num_scored : min(3 * num_scored + INITIAL_STEP_SIZE, scan_limit)
            ]
            num_scored += len(batch)
            batch_scores = self.vectors.take(batch, axis=0) @ query
            mask = batch_scores >= kth_score
            ids = np.concatenate([ids, self.ids[batch[mask]]])
            scores = np.concatenate([scores, batch_scores[mask]])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == k:
                kth_score = scores[-1]
                search_radius = math.sqrt(
                    max(query_norm**2 + self.radius**2 - 2 * kth_score, 0)
                )
                search_radius += ROUNDING_TOLERANCE * (query_norm + self.radius)
                scan_limit = np.searchsorted(
                    lower_bounds, np.float32(search_radius), "right"
                )
        return ids, scores, num_scored


@dataclass(frozen=True)
class PivotTable:
    """Materialized index of vectors and their pivot distances, reusable across searches.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter vectors are zero-padded.
    Scores are doubles, so they are exact up to 2^53 for integer-valued vectors. Other columns are ignored, and the
    result is empty if there are no queries or no candidates.
    """

    rows: DataFrame
    pivots: Pivots
    shards: int
    width: int
    task_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        pivots: int = PIVOTS,
        pivot_sample: int = PIVOT_SAMPLE,
        task_values: int = TASK_VALUES,
        seed: int = DEFAULT_SEED,
    ) -> PivotTable:
        """Build the index, selecting pivots from `pivot_sample` rows. Pivot choice affects performance, not results.

        Each search task holds about `task_values` candidate vector components and as many query vector components.
        """
        valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
        squared_norm = "aggregate(vector, 0D, (total, x) -> total + x * x)"
        count, width, max_squared_norm = valid_vectors.selectExpr(
            "count(*)", "max(size(vector))", f"max({squared_norm})"
        ).first()
        width = width or 1
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        task_rows = math.ceil(task_values / width)
        num_shards = max(
            math.ceil(count / task_rows),
            min(2 * parallelism, count // MIN_SHARD_SIZE),
            1,
        )
        padded = _pad_vectors(valid_vectors, width)
        sample = to_matrix(
            sample_rows(padded, pivot_sample, ["id"], seed).toArrow()["vector"], width
        )
        selected_pivots = Pivots.far_apart(
            sample, math.sqrt(max_squared_norm or 0), pivots
        )
        distances = map_vectors(
            col("vector"), width, selected_pivots.from_candidates, "array<float>"
        )
        # Shard by row position so duplicate rows do not cause skew. Materializing keeps the assignment stable.
        shard = expr(f"pmod(xxhash64(monotonically_increasing_id()), {num_shards}L)")
        rows = materialize(padded.withColumns({"distances": distances, "shard": shard}))
        return cls(rows, selected_pivots, num_shards, width, task_rows)

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        exclude_own_id: bool = True,
    ) -> DataFrame:
        """Return up to `k` matches per query by descending inner product, as (query_id, rank, vec_id, score).

        Ties go to the smaller id. Duplicate candidates are ranked separately, duplicate queries are deduplicated, and
        different queries with the same id share one ranking. Each task searches one shard for one block of queries
        and emits up to `k` rows per query.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        query_rows = materialize(
            _pad_vectors(
                _filter_valid_vectors(queries, id_col, vector_col), self.width
            ).distinct()
        )
        num_blocks = max(math.ceil(query_rows.count() / self.task_rows), 1)
        query_rows = query_rows.selectExpr(
            "*",
            f"pmod(xxhash64(id, vector), {num_blocks}L) AS block",
            f"{_explode_range(self.shards)} AS shard",
        )
        candidate_rows = self.rows.selectExpr(
            "*", f"{_explode_range(num_blocks)} AS block"
        )
        pivots, width = self.pivots, self.width

        def search_shard(query_block: pa.Table, candidates: pa.Table) -> pa.Table:
            if not query_block.num_rows or not candidates.num_rows:
                return MATCH_SCHEMA.empty_table()
            distances = np.ascontiguousarray(
                to_matrix(candidates["distances"], len(pivots.points)).T
            )
            shard = Shard(
                candidates["id"].to_numpy(),
                to_matrix(candidates["vector"], width),
                distances,
                pivots.radius,
            )
            query_ids = query_block["id"].to_numpy()
            vectors = to_matrix(query_block["vector"], width)
            query_inputs = zip(query_ids, vectors, pivots.from_queries(vectors))
            ids, scores, _ = zip(
                *(
                    shard.best(v, d, k, qid if exclude_own_id else None)
                    for qid, v, d in query_inputs
                )
            )
            match_query_ids = np.repeat(query_ids, list(map(len, ids)))
            return pa.table(
                [match_query_ids, np.concatenate(ids), np.concatenate(scores)],
                schema=MATCH_SCHEMA,
            )

        cogrouped = query_rows.groupBy("shard", "block").cogroup(
            candidate_rows.groupBy("shard", "block")
        )
        matches = cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.selectExpr(
        f"{id_expr(id_col)} AS id",
        f"CAST({sql.ident(vector_col)} AS ARRAY<DOUBLE>) AS vector",
    )
    return df.filter(
        f"id IS NOT NULL AND forall(vector, x -> abs(x) < {sql.literal(math.inf)})"
    )


def _pad_vectors(df: DataFrame, width: int) -> DataFrame:
    return df.selectExpr(
        "id", f"slice(concat(vector, array_repeat(0D, {width})), 1, {width}) AS vector"
    )


def _explode_range(count: int) -> str:
    return f"explode(sequence(0L, {count - 1}L))"
