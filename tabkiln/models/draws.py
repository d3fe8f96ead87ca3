"""Row and feature sampling for random forests, matching MLlib's samples for the same seed."""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabkiln.primitives.batches import chunk_slices, to_matrix
from tabkiln.runtime import map_concurrently

# Every node has its own seed, and `rand` only accepts literal seeds.
SEEDS_PER_QUERY = 2**11
MAX_CONCURRENT_QUERIES = 4


def bootstrap(row_numbers_df: DataFrame, trees: int, seed: int) -> DataFrame:
    """Draw a bootstrap sample per tree, emitting `number * trees + tree` each time a tree samples row `number`.

    Uses the JVM's `sampleByKey`, because `DataFrame.sample` and Python's `RDD.sampleByKey` would pick different rows.
    """
    spark = row_numbers_df.sparkSession
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    java_api = spark._jvm.org.apache.spark.api.java
    candidates_df = row_numbers_df.selectExpr(
        "true", f"explode(sequence(number * {trees}, (number + 1) * {trees} - 1))"
    )
    keyed_rdd = getattr(candidates_df._jdf, "as")(
        encoders.tuple(encoders.BOOLEAN(), encoders.LONG())
    ).javaRDD()
    sampled_rdd = (
        java_api.JavaPairRDD.fromJavaRDD(keyed_rdd)
        .sampleByKey(True, {True: 1.0}, seed + 1)
        .values()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(sampled_rdd.rdd(), encoders.LONG()).toDF(),
        spark,
    )


class FeatureSubsetSampler:
    """Samples `size` of the `width` features as split candidates for each node of a forest."""

    def __init__(
        self, spark: SparkSession, trees: int, width: int, size: int, seed: int
    ):
        self.spark = spark
        self.width = width
        self.size = size
        self.random = spark._jvm.java.util.Random(seed)
        self.turns = list(range(trees))

    def next_level(self, node_counts: dict[int, int]) -> dict[int, np.ndarray]:
        """Given a node count per tree, return each tree's feature subsets, one row per node in creation order."""
        trees, self.turns = [
            tree for tree in self.turns if tree in node_counts
        ], self._next_turns(node_counts)
        end_offsets = np.cumsum([node_counts[tree] for tree in trees]).tolist()
        seeds = json.loads(
            self.spark._jvm.java.util.Arrays.toString(
                self.random.longs(end_offsets[-1]).toArray()
            )
        )
        seed_batches = [
            seeds[chunk] for chunk in chunk_slices(len(seeds), SEEDS_PER_QUERY)
        ]
        subsets = np.vstack(
            map_concurrently(self._subsets, seed_batches, MAX_CONCURRENT_QUERIES)
        )
        # Reverse the subsets because the last node gets the first seed.
        return dict(zip(trees, np.split(subsets[::-1], end_offsets)))

    def _next_turns(self, trees: Iterable[int]) -> list[int]:
        """Return the order of these trees for the next level, which follows a Scala map's key iteration order."""
        collections = self.spark._jvm.scala.collection
        scala_map = collections.mutable.HashMap()
        for tree in trees:
            scala_map.update(tree, None)
        return json.loads(
            getattr(collections.immutable.Map, "from")(scala_map)
            .keysIterator()
            .mkString("[", ",", "]")
        )

    def _subsets(self, seeds: list[int]) -> np.ndarray:
        """Return a reservoir sample of the features for each seed."""
        subsets = np.tile(np.arange(self.size), (len(seeds), 1))
        if remaining_features := range(self.size, self.width):
            rand_sql = ", ".join(f"rand({seed}L)" for seed in seeds)
            values_sql = ", ".join(map(str, remaining_features))
            uniforms = self.spark.sql(
                f"SELECT array({rand_sql}) AS draws FROM VALUES {values_sql}"
            ).toArrow()["draws"]
            for feature, uniform in zip(
                remaining_features, to_matrix(uniforms, len(seeds))
            ):
                subsets[
                    np.floor(uniform * (feature + 1))[:, None] == np.arange(self.size)
                ] = feature
        return subsets
