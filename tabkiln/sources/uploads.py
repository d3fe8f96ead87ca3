"""Ingest a directory of mixed-format, possibly malformed files into a single typed table."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from csv import Error as CsvError
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    from_json,
    json_array_length,
    lit,
    make_valid_utf8,
    posexplode_outer,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tabkiln.functions import fields
from tabkiln.runtime import materialize
from tabkiln.sources import csv, ranges
from tabkiln.sources.csv import RAW_RECORD_COL
from tabkiln.sources.files import FORMATS, get_extension, store_tables
from tabkiln.sources.records import json_records, parquet_records

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": RAW_RECORD_COL,
}
WRONG_TYPE_REASON = "value of the wrong type"

FILE_NAME_EXPR = "substring_index(path, '/', -1) AS file_name"
FILE_EXTENSION_EXPR = "lower(regexp_extract(path, '[.]([^./]*)$'))"


@dataclass
class Uploads:
    """Ingestion result: valid `rows`, `rejected` records with their rejection reason, and `unsupported` files."""

    rows: DataFrame
    rejected: DataFrame
    unsupported: DataFrame

    def stored_in(self, output_dir: str) -> Uploads:
        """Write each of the three tables to `{output_dir}/{name}` and return an `Uploads` that reads them back."""
        return Uploads(**store_tables(vars(self), output_dir))


def load_folder(spark: SparkSession, input_dir: str, schema: StructType) -> Uploads:
    """Read every file under `input_dir`, choosing the reader by the file's last extension.

    CSV headers must match the schema's column names. JSON files contain one object per line or one array of objects.
    JSON and Parquet fields are matched by name. Every output row includes its source `file_name`. Files that are
    empty, unreadable or have a mismatched header are rejected without affecting the others.
    """
    files_df = ranges.list_all_files(spark, input_dir)
    is_supported = expr(FILE_EXTENSION_EXPR).isin(*FORMATS)
    is_csv = expr(FILE_EXTENSION_EXPR) == "csv"
    num_tasks, any_split = ranges.plan_tasks(files_df.filter(is_supported))
    non_csv_splits_df = csv.splits_with_quote_state(
        files_df.filter(is_supported & ~is_csv), num_tasks, any_split=False
    )
    splits_df = (
        csv.splits_with_quote_state(files_df.filter(is_csv), num_tasks, any_split)
        .union(non_csv_splits_df)
        .repartition(num_tasks)
    )
    records_df = materialize(
        _validate_records(
            ranges.flat_map(
                splits_df, partial(_read_range, schema.names), csv.RAW_RECORD_SCHEMA
            ),
            schema,
        )
    )
    empty_files_df = (
        files_df.filter(is_supported)
        .filter("size = 0")
        .selectExpr(FILE_NAME_EXPR, "'empty file'", "''")
    )
    return Uploads(
        rows=records_df.filter("reason IS NULL").select("file_name", "row.*"),
        rejected=records_df.filter("reason IS NOT NULL")
        .select("file_name", "reason", "record")
        .union(empty_files_df),
        unsupported=files_df.filter(~is_supported)
        .selectExpr(FILE_NAME_EXPR)
        .distinct(),
    )


def _read_range(
    names: Sequence[str], path: str, start: int, end: int, quoted: bool
) -> Iterator[tuple]:
    """Yield a split's raw records, reporting corrupt content and permission errors as error rows.

    Other storage errors, identified by having an errno, are re-raised so that Spark retries the task.
    """
    try:
        if get_extension(path) == "csv":
            yield from csv.iter_data_records(names, path, start, end, quoted)
        else:
            read_records = (
                json_records if get_extension(path) == "json" else parquet_records
            )
            yield from ((path, None, text) for text in read_records(path, start, end))
    except (pa.ArrowException, CsvError, OSError) as error:
        if getattr(error, "errno", None) and not isinstance(error, PermissionError):
            raise
        yield path, "unreadable file", str(error).encode()


def _validate_records(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Return each record's `file_name` and typed `row`, plus the rejection `reason` and raw `record` if invalid."""
    text = col("text")
    is_csv = expr(FILE_EXTENSION_EXPR) == "csv"
    json_schema = StructType(
        [*schema.fields, StructField(RAW_RECORD_COL, StringType())]
    )
    parsed_df = raw_df.withColumns(
        {"text": make_valid_utf8(text.cast("string")), "is_csv": is_csv}
    ).withColumns(
        {
            "csv": csv.parse_string_fields(when(col("is_csv"), text), schema.names),
            "json": from_json(
                when(~col("is_csv"), text), json_schema, STRICT_JSON_OPTIONS
            ),
        }
    )
    raw_cols = [fields.null_if_missing(col("csv")[name]) for name in schema.names]
    typed_cols = [
        _strict_cast(value, field.dataType).alias(field.name)
        for value, field in zip(raw_cols, schema)
    ]
    typed_df = parsed_df.withColumn(
        "row",
        when(col("is_csv"), struct(*typed_cols)).otherwise(
            col("json").dropFields(RAW_RECORD_COL)
        ),
    )

    has_extra_fields = csv.has_too_many_fields(col("csv"), len(schema))
    cast_failed = _any_cast_failed(
        raw_cols, [col("row")[name] for name in schema.names]
    )
    is_object = text.rlike(r"\A\s*\{") & json_array_length(
        concat(lit("["), text, lit("]"))
    ).eqNullSafe(1)
    rejection_reason = (
        when(
            col("is_csv"),
            when(has_extra_fields, csv.TOO_MANY_FIELDS).when(
                cast_failed, WRONG_TYPE_REASON
            ),
        )
        .when(~is_object, "not a complete object")
        .when(col("json")[RAW_RECORD_COL].isNotNull(), WRONG_TYPE_REASON)
    )
    validated_df = typed_df.withColumn("reason", coalesce("reason", rejection_reason))
    return validated_df.selectExpr(
        FILE_NAME_EXPR, "row", "reason", "IF(reason IS NULL, NULL, text) AS record"
    )


def _any_cast_failed(raw_cols: list[Column], typed_cols: list[Column]) -> Column:
    return reduce(
        operator.or_,
        (raw.isNotNull() & typed.isNull() for raw, typed in zip(raw_cols, typed_cols)),
    )


def _strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string, or return null. Unlike a plain cast, numeric types reject padding, 'Infinity' and e.g. '1d'."""
    if isinstance(data_type, NumericType):
        text = when(
            text.rlike(
                fields.INTEGER
                if isinstance(data_type, IntegralType)
                else fields.DECIMAL
            ),
            text,
        )
    return text.try_cast(data_type)


def infer_csv_columns(records_df: DataFrame) -> DataFrame:
    """Infer the schemas of CSV files given as rows of `file_name`, `record_no` and `raw_text`.

    Record 0 of each file is its header. Returns one row per file and header column with its inferred type,
    `n_values` and `n_missing`. Records with more fields than the header are ignored.

    Records are pre-aggregated by file, field count and field position before being joined to their header, so a
    very large file does not skew the join.
    """
    fields_df = records_df.select(
        "file_name", "record_no", fields.split_record(col("raw_text")).alias("fields")
    )
    cells_df = fields_df.select(
        "file_name",
        "record_no",
        size("fields").alias("width"),
        posexplode_outer("fields").alias("field_no", "raw"),
    ).withColumn("text", fields.unquote(col("raw")))
    header_df = cells_df.filter("record_no = 0").selectExpr(
        "file_name",
        "text AS column_name",
        "field_no AS column_no",
        "width AS header_width",
    )
    value = fields.null_if_missing(col("text"))
    field_stats_df = (
        cells_df.filter("record_no != 0")
        .groupBy(col("file_name").alias("body_file"), "width", "field_no")
        .agg(
            count("*").alias("n_records"),
            count(value).alias("n_values"),
            F.max(fields.looseness(value)).alias("looseness"),
        )
    )
    # Every record has a field 0, so those groups also provide the file's record count.
    join_condition = (
        "file_name = body_file AND width <= header_width AND field_no IN (0, column_no)"
    )
    column_stats_df = (
        header_df.distinct()
        .join(field_stats_df, expr(join_condition), "left")
        .groupBy("file_name", "column_name", "column_no")
        .agg(
            expr("max(IF(field_no = column_no, looseness, NULL)) AS looseness"),
            expr("sum(IF(field_no = column_no, n_values, 0)) AS n_values"),
            expr("sum(IF(field_no = 0, n_records, 0)) AS n_records"),
        )
    )
    return column_stats_df.select(
        "file_name",
        "column_name",
        "column_no",
        fields.infer_type_name(col("looseness")).alias("inferred_type"),
        "n_values",
        expr("n_records - n_values AS n_missing"),
    )
