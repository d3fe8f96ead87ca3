"""Comparison of original and engineered feature sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabkiln.functions import sql
from tabkiln.operators.cluster import Clusterer
from tabkiln.operators.profile import (
    describe_numeric_columns,
    preview,
    summarise_column_types,
)
from tabkiln.operators.tables import attach_columns
from tabkiln.sources import filesystem
from tabkiln.sources.files import build_and_store, store_tables


def store_and_compare_feature_sets(
    original_df: DataFrame,
    engineered_df: DataFrame,
    id_col: str,
    scatter_cols: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Write both tables to `output_dir` and return a summary of their column types, excluding the id column.

    Also writes `previews` and `statistics` for each table, and a `scatter` table that joins the original
    `scatter_cols` to the cluster label.
    """
    filesystem.require_empty_folder(original_df.sparkSession, output_dir)
    stored_dfs = store_tables(
        {"original": original_df, "engineered": engineered_df}, output_dir
    )
    feature_dfs = {origin: df.drop(id_col) for origin, df in stored_dfs.items()}
    axes_df, clusters_df = map(
        sql.select,
        stored_dfs.values(),
        ([id_col, *scatter_cols], [id_col, Clusterer.label_col]),
    )
    builders = {
        "census": lambda: summarise_column_types(feature_dfs),
        "scatter": lambda: attach_columns(axes_df, clusters_df, [id_col]),
    }
    for origin in stored_dfs:
        builders[f"previews/{origin}"] = lambda origin=origin: preview(
            stored_dfs[origin], [id_col]
        )
        builders[f"statistics/{origin}"] = (
            lambda origin=origin: describe_numeric_columns(feature_dfs[origin])
        )
    return build_and_store(builders, output_dir)["census"]
