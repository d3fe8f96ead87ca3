"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

1. A shingle matrix reduces each text to the weighted columns it shares with other texts. Texts with the same size and
   columns are equally similar to every other text, so any number of them collapse into one *profile*.
2. Similar profiles are partitioned into groups of bounded size, and each group stores the union of its columns.
3. Prefix filtering generates candidate group pairs: two profiles can only link if they share one of their rarest
   columns.
4. For each candidate pair, every profile in one group is queried against the other group's union. That overlap is an
   upper bound on its overlap with any member, so only queries whose bound meets the threshold are verified.

Each comparison emits link counts and a spanning forest rather than all matching pairs. A large bucket of near
duplicates spans many groups. One of these is first compared with all its candidate groups, and the profiles it connects
form a cluster (the `family` column) whose groups need not be compared with each other. Grouping affects performance
only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tabkiln.functions import sql
from tabkiln.llm.arrays import counts_to_offsets
from tabkiln.llm.components import connected_components
from tabkiln.llm.frames import (
    attach,
    id_expr,
    text_expr,
    hash_to_unit_interval,
    unused_column_name,
    join_results,
)
from tabkiln.llm.shingles import BUCKET_SHINGLES, ShingleMatrix
from tabkiln.runtime import materialize

GROUP_PROFILES = 256
GROUP_CELLS = 2**16
PRODUCT_COLUMNS = 4096

# For buckets with up to this many groups, comparing all pairs is cheaper than building a cluster first.
FEW_PARTS = 10
QUERIES_PER_REPLICA = 32


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Texts are tokenized on ASCII whitespace, and only A to Z are lowercased. A text shorter than `shingle_words` forms a
    single shingle. Null or blank texts have no shingles and no links. Long texts are not truncated. Duplicate rows
    count as copies of each other, and null ids are ignored when choosing a component id. Texts and shingles are
    compared by 64-bit hashes. Other columns are preserved, and empty input produces empty output. `group_profiles` and
    `bucket_shingles` control task size and do not affect the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    id_col: str = "doc_id"
    text_col: str = "text"
    group_profiles: int = GROUP_PROFILES
    bucket_shingles: int = BUCKET_SHINGLES

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words at least 1"
            )

    def link(self, documents: DataFrame, count_links: bool = False) -> DataFrame:
        """Add `n_shingles` and `component_id`, the smallest id in the document's connected component.

        `count_links` also adds `n_links`, the number of links to other rows. This requires comparing all groups within
        a cluster, so the cost is quadratic in the number of distinct profiles in the largest bucket.
        """
        result_exprs = {
            "n_shingles": "size",
            "component_id": f"IF(size = 0, {self._own_id}, component)",
        }
        count_exprs = {"n_links": "links"} if count_links else {}
        return join_results(
            documents,
            self._key,
            self._per_text(documents, count_links),
            result_exprs | count_exprs,
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep a single copy of the document with the smallest id in each connected component."""
        role_col = unused_column_name(documents)
        result_exprs = {
            role_col: f"CASE WHEN links IS NULL THEN 'alone' WHEN {self._own_id} <=> component THEN 'first' END"
        }
        linked_df = (
            self._per_text(documents, count_links=False)
            .filter("links > 0")
            .drop("size")
        )
        flagged_df = join_results(
            documents, self._key, linked_df, result_exprs, sparse=True
        )
        canonical_df = flagged_df.filter(col(role_col) == "first").dropDuplicates(
            [self.id_col, self.text_col]
        )
        return (
            flagged_df.filter(col(role_col) == "alone")
            .union(canonical_df)
            .drop(role_col)
        )

    @property
    def _key(self) -> str:
        return f"xxhash64({text_expr(self.text_col)})"

    @property
    def _own_id(self) -> str:
        return f"CAST(document.{sql.ident(self.id_col)} AS BIGINT)"

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _per_text(self, documents: DataFrame, count_links: bool) -> DataFrame:
        """Return (key, size, component, links) for each distinct text.

        Without `count_links`, `links` only distinguishes zero from nonzero.
        """
        ratio = self._ratio
        text_sql = text_expr(self.text_col)
        texts_df = documents.selectExpr(
            f"{id_expr(self.id_col)} AS id",
            f"{self._key} AS key",
            f"{text_sql} AS text",
        )
        matrix = ShingleMatrix.take(texts_df, self.shingle_words, self.bucket_shingles)
        cells_by_freq = sort_array(
            collect_list(struct("holders", "column", "weight")), asc=False
        )
        shared_df = matrix.cells.groupBy("key").agg(
            cells_by_freq.alias("cells"), F.sum("weight").alias("shared")
        )
        candidates_df = shared_df.join(matrix.texts, "key").filter(
            _meets_min_overlap("shared", ratio)
        )
        candidates_df = materialize(
            candidates_df.withColumn("profile", xxhash64("size", "cells.column"))
        )

        profile_aggs = (first(name).alias(name) for name in ("size", "shared", "cells"))
        document_aggs = F.sum("copies").alias("copies"), F.min("first").alias("first")
        profiles_df = materialize(
            candidates_df.groupBy("profile").agg(*profile_aggs, *document_aggs)
        )
        links_df = materialize(
            self._links(_with_minhash_and_prefixes(profiles_df, ratio), count_links)
        )

        linked_df = attach(
            candidates_df.select("key", "profile"),
            _linked_profiles(profiles_df, links_df, ratio),
            "profile",
            "inner",
        )
        return matrix.texts.join(linked_df, "key", "left").selectExpr(
            "key",
            "size",
            "coalesce(component, first) AS component",
            "IF(size = 0, 0, coalesce(links, copies - 1)) AS links",
        )

    def _links(self, profiles_df: DataFrame, count_links: bool) -> DataFrame:
        """Return the linked row count (`links`) and a reachable `peer` per matching profile and group comparison."""
        groups_df = _group(
            profiles_df.withColumn("family", lit(None).cast("bigint")),
            self.group_profiles,
        )
        if count_links or not groups_df.filter(f"parts > {FEW_PARTS}").count():
            return _hold(_meetings(groups_df), _links, self._ratio)
        links_by_profile = _hold(
            _initial_candidate_pairs(groups_df), _link_to_largest_component, self._ratio
        ).groupBy("profile")
        seed_links_df = materialize(
            links_by_profile.agg(
                F.min("peer").alias("peer"), F.sum("links").alias("links")
            )
        )
        clustered_df = profiles_df.join(
            seed_links_df.selectExpr("profile", "peer AS family"), "profile", "left"
        )
        return _hold(
            _meetings(_group(clustered_df, self.group_profiles)), _links, self._ratio
        ).union(seed_links_df)


def _meets_min_overlap(overlap_expr: str, min_fraction: Fraction) -> str:
    return f"{min_fraction.denominator} * ({overlap_expr}) >= {min_fraction.numerator} * size"


def _min_overlap_ratio(ratio: Fraction) -> Fraction:
    """Return the minimum overlap of two linked sets, as a fraction of the smaller set."""
    return 2 * ratio / (1 + ratio)


def _suffix_length_expr(min_fraction: Fraction) -> str:
    """Return SQL counting a profile's most frequent cells with cumulative weight below `min_fraction` of its size."""
    cum_weight = "sofar.weight + cell.weight"
    merge_expr = f"named_struct('weight', {cum_weight}, 'count', sofar.count + IF({_meets_min_overlap(cum_weight, min_fraction)}, 0, 1))"
    return f"aggregate(cells, named_struct('weight', 0L, 'count', 0), (sofar, cell) -> {merge_expr}).count"


def _with_minhash_and_prefixes(profiles_df: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each profile as a `member` struct, with a weighted `min_hash` of its frequent cells and its two prefixes.

    The rarest column shared by two linked profiles must be in the larger one's `rare` prefix and the smaller one's
    `rarest` prefix, because the more frequent columns alone cannot reach the required overlap.
    """
    frequent_cells = f"slice(cells, 1, {_suffix_length_expr(ratio)} + 1)"
    weighted_hashes = f"transform({frequent_cells}, cell -> struct(-ln({hash_to_unit_interval('cell.column')}) / cell.weight, cell.column AS column))"
    return profiles_df.selectExpr(
        "profile",
        "struct(profile, size, copies, cells.column AS columns, cells.weight AS weights) AS member",
        f"array_min({weighted_hashes}).column AS min_hash",
        f"slice(cells.column, {_suffix_length_expr(ratio)} + 1, size(cells)) AS rare",
        f"slice(cells.column, {_suffix_length_expr(_min_overlap_ratio(ratio))} + 1, size(cells)) AS rarest",
    )


def _group(profiles_df: DataFrame, group_profiles: int) -> DataFrame:
    """Materialize the token-group matrix: each group's `members` and the unions of their columns and prefixes.

    Profiles are bucketed by cluster, falling back to MinHash. Each bucket (`crowd`) is split into `parts` by size.
    """
    bucketed_df = profiles_df.withColumn("crowd", coalesce("family", "min_hash"))
    parts_expr = f"ceil(greatest(count(*) / {group_profiles}, sum(size(member.columns)) / {GROUP_CELLS})) AS parts"
    large_buckets_df = (
        bucketed_df.groupBy(col("crowd").alias("key"))
        .agg(expr(parts_expr))
        .filter("parts > 1")
    )
    salted_df = attach(bucketed_df, large_buckets_df, "crowd").withColumn(
        "part", expr("pmod(profile, coalesce(parts, 1))")
    )
    source_cols = {"union": "member.columns", "rare": "rare", "rarest": "rarest"}
    union_exprs = (
        f"sort_array(array_distinct(flatten(collect_list({source})))) AS {name}"
        for name, source in source_cols.items()
    )
    group_keys = ["crowd", "family", "parts", "part"]
    groups_df = salted_df.groupBy(group_keys).agg(
        collect_list("member").alias("members"), *map(expr, union_exprs)
    )
    keyed_df = groups_df.withColumn("group", xxhash64(*group_keys))
    return materialize(keyed_df.withColumn("family", coalesce("family", "group")))


def _initial_candidate_pairs(groups_df: DataFrame) -> DataFrame:
    """Pair the first (seed) group of each large bucket with every group that passes the prefix filter.

    Seed groups are replicated in proportion to bucket size to reduce skew.
    """
    seeds_df = groups_df.filter(f"parts > {FEW_PARTS} AND part = 0")
    seeds_df = seeds_df.withColumn("places", ceil(col("parts") / QUERIES_PER_REPLICA))
    probe_df = groups_df.selectExpr("group AS asking", "explode(rare) AS column")
    candidates_df = probe_df.join(
        seeds_df.selectExpr("group", "places", "explode(rarest) AS column"), "column"
    )
    salted_pairs_df = candidates_df.selectExpr(
        "asking", "group", "pmod(asking, places) AS place"
    ).distinct()
    replicas_df = seeds_df.selectExpr(
        "group", "explode(sequence(0L, places - 1)) AS place", "members", "union"
    )
    return _with_queries(salted_pairs_df, groups_df).join(
        replicas_df, ["group", "place"]
    )


def _with_queries(pairs_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    return pairs_df.join(
        groups_df.selectExpr("group AS asking", "members AS queries"), "asking"
    )


def _meetings(groups_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of groups whose prefixes share a column, excluding pairs within a cluster.

    Clusters are paired before their groups, so intra-cluster pairs are never generated. An unclustered group is treated
    as its own cluster and is also paired with itself.
    """
    probe_df = groups_df.selectExpr(
        "family AS asking_family", "group AS asking", "explode(rare) AS column"
    )
    index_df = groups_df.selectExpr("family", "group", "explode(rarest) AS column")
    cluster_pairs_df = (
        probe_df.drop("asking")
        .distinct()
        .join(index_df.drop("group").distinct(), "column")
    )
    cross_cluster_df = cluster_pairs_df.filter("asking_family != family").join(
        probe_df, ["asking_family", "column"]
    )
    pairs_df = cross_cluster_df.join(index_df, ["family", "column"]).selectExpr(
        "least(asking, group)", "greatest(asking, group)"
    )
    self_pairs_df = groups_df.filter("family = group AND size(members) > 1").selectExpr(
        "group AS asking", "group"
    )
    targets_df = groups_df.select("group", "members", "union")
    return _with_queries(self_pairs_df.union(pairs_df.distinct()), groups_df).join(
        targets_df, "group"
    )


def _hold(
    meetings: DataFrame, compare: Callable[..., np.ndarray], ratio: Fraction
) -> DataFrame:
    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                _Profiles.each_in(batch["queries"]),
                _Profiles.each_in(batch["members"]),
                batch["union"],
            )
            results = [
                compare(queries, members, union.values.to_numpy(), ratio)
                for queries, members, union in pairs
            ]
            yield pa.record_batch(
                list(np.concatenate(results, axis=1)),
                names=["profile", "peer", "links"],
            )

    schema = "profile bigint, peer bigint, links bigint"
    return meetings.select("queries", "members", "union").mapInArrow(
        compare_pairs, schema
    )


def _linked_profiles(
    profiles_df: DataFrame, links_df: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return (key, component, links) for profiles whose rows link to each other or to rows of another profile."""
    external_links_df = links_df.groupBy("profile").agg(F.sum("links").alias("outward"))
    roots_df = connected_components(
        links_df.selectExpr("profile AS a", "peer AS b")
    ).withColumnRenamed("node", "profile")
    internal_links_expr = (
        f"IF({_meets_min_overlap('shared', _min_overlap_ratio(ratio))}, copies - 1, 0)"
    )
    joined_df = profiles_df.join(external_links_df, "profile", "left").join(
        roots_df, "profile", "left"
    )
    link_counts_df = joined_df.selectExpr(
        "profile",
        "first",
        "coalesce(root, profile) AS root",
        f"{internal_links_expr} + coalesce(outward, 0) AS links",
    )
    linked_df = materialize(link_counts_df.filter("links > 0"))
    component_ids_df = linked_df.groupBy(col("root").alias("key")).agg(
        F.min("first").alias("component")
    )
    return attach(linked_df, component_ids_df, "root").selectExpr(
        "profile AS key", "component", "links"
    )


class _Profiles(NamedTuple):
    """The profiles of one group as a sparse COO matrix. Cell i is in row `owners[i]` and column `columns[i]`."""

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    owners: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def each_in(cls, groups: pa.ListArray) -> Iterator[_Profiles]:
        members = groups.flatten()
        ids, sizes, copies = (
            members.field(name).to_numpy() for name in ("profile", "size", "copies")
        )
        columns, weights = (
            members.field(name).flatten().to_numpy() for name in ("columns", "weights")
        )
        cell_counts = members.field("columns").value_lengths().to_numpy()
        member_offsets = counts_to_offsets(groups.value_lengths().to_numpy())
        cell_offsets = counts_to_offsets(cell_counts)
        for start, stop in zip(member_offsets, member_offsets[1:]):
            rows = slice(start, stop)
            cells = slice(cell_offsets[start], cell_offsets[stop])
            row_idx = np.repeat(np.arange(stop - start), cell_counts[rows])
            yield cls(
                ids[rows],
                sizes[rows],
                copies[rows],
                row_idx,
                columns[cells],
                weights[cells],
            )

    def matrix(self, columns: np.ndarray) -> np.ndarray:
        """Return a dense member-by-column weight matrix. `columns` must be sorted."""
        col_idx = np.searchsorted(columns, self.columns)
        present = columns.take(col_idx, mode="clip") == self.columns
        matrix = np.zeros((len(self.ids), len(columns)))
        matrix[self.owners[present], col_idx[present]] = self.weights[present]
        return matrix


def _find_links(
    queries: _Profiles, members: _Profiles, union: np.ndarray, ratio: Fraction
) -> np.ndarray:
    """Return the query-by-member adjacency matrix, excluding self-links.

    Queries are pruned first, using their overlap with the group's union as an upper bound.
    """
    in_union = (
        union.take(np.searchsorted(union, queries.columns), mode="clip")
        == queries.columns
    )
    max_overlaps = np.bincount(
        queries.owners, queries.weights * in_union, len(queries.ids)
    )
    is_candidate = _meets_jaccard_threshold(
        max_overlaps,
        queries.sizes,
        np.maximum(max_overlaps, members.sizes.min()),
        ratio,
    )
    adjacency = np.zeros((len(queries.ids), len(members.ids)), bool)
    if is_candidate.any():
        shared_cols = np.unique(
            queries.columns[in_union & is_candidate[queries.owners]]
        )
        chunks = (
            shared_cols[start : start + PRODUCT_COLUMNS]
            for start in range(0, len(shared_cols), PRODUCT_COLUMNS)
        )
        overlaps = sum(
            queries.matrix(chunk)[is_candidate] @ np.sign(members.matrix(chunk)).T
            for chunk in chunks
        )
        adjacency[is_candidate] = _meets_jaccard_threshold(
            overlaps, queries.sizes[is_candidate, None], members.sizes, ratio
        )
    return adjacency & (queries.ids[:, None] != members.ids)


def _links(
    queries: _Profiles, members: _Profiles, union: np.ndarray, ratio: Fraction
) -> np.ndarray:
    """Compare two groups and return three rows: linked profile ids, their smallest reachable ids, and link counts."""
    adjacency = _find_links(queries, members, union, ratio)
    is_self = queries.ids[:, None] == members.ids
    query_peers, member_peers = _bipartite_component_labels(
        adjacency | is_self, queries.ids, members.ids
    )
    result = np.stack([queries.ids, query_peers, adjacency @ members.copies])
    if not is_self.any():
        result = np.hstack(
            [result, np.stack([members.ids, member_peers, queries.copies @ adjacency])]
        )
    return result[:, result[2] > 0]


def _link_to_largest_component(
    queries: _Profiles, members: _Profiles, union: np.ndarray, ratio: Fraction
) -> np.ndarray:
    """Return queries linked to the group's largest component in the `_links` format, with its label as their peer."""
    member_adjacency = _find_links(members, members, union, ratio) | np.eye(
        len(members.ids), dtype=bool
    )
    labels, _ = _bipartite_component_labels(member_adjacency, members.ids, members.ids)
    unique_labels, sizes = np.unique(labels, return_counts=True)
    link_counts = _find_links(queries, members, union, ratio) @ (
        members.copies * (labels == unique_labels[sizes.argmax()])
    )
    return np.stack(
        [
            queries.ids,
            np.full(len(link_counts), unique_labels[sizes.argmax()]),
            link_counts,
        ]
    )[:, link_counts > 0]


def _meets_jaccard_threshold(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, ratio: Fraction
) -> np.ndarray:
    return ratio.denominator * overlap >= ratio.numerator * (
        size + other_size - overlap
    )


def _bipartite_component_labels(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum label in each connected component to the nodes on both sides of a bipartite graph."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        next_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if np.array_equal(next_left, left):
            return left, right
        left = next_left
