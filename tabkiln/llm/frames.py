"""Shared DataFrame helpers for corpus operators: batched text processing, stratified sampling and result joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    count,
    row_number,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tabkiln.functions import sql
from tabkiln.llm.arrays import CHUNK_BYTES, slice_by_bytes
from tabkiln.llm.sieve import BloomFilter
from tabkiln.primitives.lookups import Lookup
from tabkiln.runtime import materialize

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22


def text_expr(col_name: str) -> str:
    """Return SQL that casts a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return f"make_valid_utf8(coalesce(CAST({sql.ident(col_name)} AS STRING), ''))"


def id_expr(col_name: str) -> str:
    return f"CAST({sql.ident(col_name)} AS BIGINT)"


def hash_to_unit_interval(*exprs: str) -> str:
    """Return SQL that deterministically hashes the expressions to a number in the open interval (0, 1)."""
    return f"((shiftrightunsigned(xxhash64({', '.join(exprs)}), 12) + 0.5D) / {2**52}D)"


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `chunk_bytes` bytes in the `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], chunk_bytes)
    )


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already configures it.

    Each batch is copied several times in both the JVM and Python, and idle workers retain the memory allocated for
    their largest batch.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_texts(
    text_col: str,
    make_batch_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Apply an Arrow UDF to a text column. `make_batch_fn` runs once per task and returns the per-batch function."""
    limit_batch_bytes(SparkSession.active())

    @arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for texts in batches:
            yield pa.concat_arrays(
                [batch_fn(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
            )

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
    return map_batches.asNondeterministic()(F.expr(text_expr(text_col)))


def unused_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns), default=0))


def with_fields(df: DataFrame, struct: Column, within: str | None = None) -> DataFrame:
    """Add the fields of `struct` as columns, replacing existing columns of the same name.

    If `within` is set, start from the fields of that struct column instead of the columns of `df`.
    """
    tmp_col = unused_column_name(df.select("*", f"{within}.*") if within else df)
    staged_df = df.withColumn(tmp_col, struct)
    if within:
        # Expand in a separate projection so that these fields cannot shadow columns referenced by `struct`.
        staged_df = staged_df.select(f"{within}.*", tmp_col)
    return staged_df.withColumns(
        {name: col(tmp_col)[name] for name in staged_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def build_sized_lookup(lookup_df: DataFrame) -> Lookup:
    """Build a lookup with an estimated byte size from a materialized DataFrame with one row per `key`.

    Columns may include strings and numeric arrays.
    """
    size_exprs = [
        _byte_size_expr(sql.ident(field.name), field.dataType)
        for field in lookup_df.schema
    ]
    return Lookup(
        lookup_df, lookup_df.selectExpr(f"sum({sql.total(size_exprs)})").first()[0] or 0
    )


def _byte_size_expr(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return sql.total(
            [
                _byte_size_expr(f"{expr}.{sql.ident(field.name)}", field.dataType)
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"(32L + 8L * coalesce(array_size({expr}), 0))"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"(24L + coalesce(octet_length({expr}), 0))"
    return "16L"


def attach(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "left",
    sparse: bool = False,
) -> DataFrame:
    """Join a lookup table with one row per `key` to `df` on the SQL expression `join_key`, which may be skewed.

    The table is materialized to estimate its size. Small tables are broadcast; otherwise hot keys are salted.
    Set `sparse` when many rows have no match. A Bloom filter then keeps those rows out of the shuffle without
    affecting the result.
    """
    lookup = build_sized_lookup(materialize(lookup_df))
    bloom_filter = (
        BloomFilter.of(lookup.table)
        if sparse and not lookup.fits_in_broadcast
        else None
    )
    if bloom_filter is None:
        return lookup.expecting(df, join_key).attach(df, join_key, how)
    candidates_df, unmatched_df = bloom_filter.split(df, join_key)
    joined_df = lookup.expecting(candidates_df, join_key).attach(
        candidates_df, join_key, how
    )
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def join_results(
    documents: DataFrame,
    join_key: str,
    lookup_df: DataFrame,
    result_exprs: Mapping[str, str],
    sparse: bool = False,
) -> DataFrame:
    """Add a column for each SQL expression in `result_exprs`, evaluated over `document` and its `lookup_df` row.

    Document columns are packed into the `document` struct during the join to avoid name collisions.
    """
    keyed_df = documents.selectExpr(
        "struct(*) AS document", f"{join_key} AS document_key"
    )
    joined_df = attach(keyed_df, lookup_df, "document_key", sparse=sparse)
    return with_fields(
        joined_df,
        F.struct(*(F.expr(expr).alias(name) for name, expr in result_exprs.items())),
        "document",
    )


def sample_per_label(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return a deterministic uniform sample of up to `sample_size` distinct (label, item) rows per non-null label.

    Each row includes its 1-based `rank` within the label's sample and the label's total row count as `population`.
    """
    df = df.filter("label IS NOT NULL").withColumn(
        "draw", F.expr(hash_to_unit_interval(sql.literal(seed), "item"))
    )
    label_counts_df = df.groupBy(col("label").alias("key")).agg(
        count("*").alias("population"), approx_count_distinct("draw").alias("items")
    )
    # Prefilter with a loose threshold so that the window ranks at most a few times `sample_size` rows per label.
    candidates_df = (
        attach(df, label_counts_df, "label")
        .filter(f"draw * items < {2 * sample_size + 100}")
        .distinct()
    )
    ranked_df = candidates_df.withColumn(
        "rank", row_number().over(Window.partitionBy("label").orderBy("draw"))
    )
    return ranked_df.filter(f"rank <= {sample_size}").select(
        "label", "item", "rank", "population"
    )
