"""Restore pages that a crawler did not store again because the server returned 304 Not Modified."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    lower,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
)

from tabkiln.llm.frames import attach, build_sized_lookup, with_fields
from tabkiln.llm.urls import canonical_url
from tabkiln.primitives.lookups import find_hot_keys, salted_join
from tabkiln.runtime import materialize

# Headers that a 304 must not update, because they describe the stored payload or are hop-by-hop (RFC 9111, 3.2).
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

IS_FULL_RESPONSE = "record_type = 'response' AND status = 200 AND truncated IS NULL AND payload IS NOT NULL"
IS_NOT_MODIFIED = (
    "record_type = 'revisit' AND endswith(profile, '/server-not-modified') "
    "OR record_type IN ('revisit', 'response') AND status = 304"
)
RECORD_KEY = "xxhash64(record_id, record_type, url, date, refers_to, headers, payload)"


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the not-modified records in `parse_warc` output, each filled in from its original response.

    The original is the latest strictly earlier full response with the same canonical URL, with ties broken by the
    highest record id. The `resolution` column reports the outcome:

    - 'resolved': the validators match. The row takes the original's `status`, `payload` and `headers`, with the header
      updates that a 304 is allowed to make.
    - 'validator_mismatch': the validators differ, so the server validated a version other than the stored one.
    - 'no_validator': the revisit and the original have no validator in common.
    - 'no_earlier_response': no original exists, or the revisit lacks a valid URL or date.

    `original_id` and `original_date` identify the candidate response. Unresolved rows keep their own content.
    Duplicate revisits are preserved, while responses are deduplicated. Payloads of any size, including empty ones, and
    extra columns pass through unchanged. Empty input yields an empty result. The matching step does not shuffle
    payloads, and arbitrary URL skew is supported.
    """
    is_response = expr(IS_FULL_RESPONSE)
    is_revisit = expr(IS_NOT_MODIFIED)
    validators = (
        _get_header("etag").alias("etag"),
        _get_header("last-modified").alias("modified"),
        "refers_to",
    )
    visit = struct(
        "date", "record_id", expr(RECORD_KEY).alias("key"), *validators
    ).alias("visit")
    visit_cols = (
        canonical_url(col("url")).alias("url"),
        is_response.eqNullSafe(True).alias("is_response"),
        visit,
    )
    visits = materialize(records.filter(is_response | is_revisit).select(*visit_cols))
    matched = _as_of_join_originals(
        visits.filter("url IS NOT NULL AND visit.date IS NOT NULL").distinct()
    )
    resolutions = materialize(
        matched.select(
            "visit.key",
            _verdict(col("visit"), col("original")).alias("resolution"),
            *(
                col("original")[field].alias(f"original_{field}")
                for field in ("key", "record_id", "date")
            ),
        )
    )

    join_key = "IF(resolution = 'resolved', original_key, own_key)"
    original_keys = resolutions.filter("resolution = 'resolved'").selectExpr(
        "original_key AS key"
    )
    responses = records.filter(is_response).selectExpr(
        f"{RECORD_KEY} AS key", "status", "headers", "payload"
    )
    revisits = records.filter(is_revisit).selectExpr(
        "struct(*) AS revisit", f"{RECORD_KEY} AS own_key"
    )
    annotated_revisits = (
        build_sized_lookup(resolutions)
        .expecting(visits, "visit.key")
        .attach(revisits, "own_key")
    )
    originals = attach(
        responses, original_keys.distinct(), "key", "inner"
    ).dropDuplicates(["key"])
    joined = salted_join(
        annotated_revisits, originals, join_key, find_hot_keys(original_keys, "key")
    )

    is_resolved = col("resolution") == "resolved"
    revisit = col("revisit")
    output_fields = struct(
        coalesce("resolution", lit("no_earlier_response")).alias("resolution"),
        col("original_record_id").alias("original_id"),
        "original_date",
        when(is_resolved, _merge_headers(col("headers"), revisit["headers"]))
        .otherwise(revisit["headers"])
        .alias("headers"),
        *(
            when(is_resolved, col(name)).otherwise(revisit[name]).alias(name)
            for name in ("status", "payload")
        ),
    )
    return with_fields(joined, output_fields, within="revisit")


def _as_of_join_originals(visits: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier response, `original`, without requiring a URL to fit in one task.

    Visits are range-partitioned by URL and time. Each revisit takes the latest preceding response in its partition,
    falling back to the URL's latest response in earlier partitions, which needs only one row per URL and partition.
    """
    sort_cols = ["visit.date", "is_response", "visit.key"]
    partitioned = materialize(
        visits.repartitionByRange("url", *sort_cols).withColumn(
            "range", spark_partition_id()
        )
    )
    response = expr("IF(is_response, visit, NULL)")
    preceding_ranges = (
        Window.partitionBy("url")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_per_range = partitioned.groupBy("url", "range").agg(
        F.max(response).alias("latest")
    )
    fallbacks = latest_per_range.select(
        "url", "range", F.max("latest").over(preceding_ranges).alias("inherited")
    )

    preceding_rows = (
        Window.partitionBy("url", "range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    original = coalesce(F.max(response).over(preceding_rows), "inherited")
    joined = partitioned.join(fallbacks.dropna(), ["url", "range"], "left").withColumn(
        "original", original
    )
    return joined.filter("NOT is_response AND original IS NOT NULL")


def _get_header(name: str) -> Column:
    return get(F.filter("headers", lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def _verdict(revisit: Column, original: Column) -> Column:
    """Return the resolution based on the first validator both records have: referenced record id, ETag, Last-Modified.

    A strong ETag only validates the same strong ETag, while a weak one validates either kind (RFC 9111, 4.3.4).
    """
    same_etag = (revisit["etag"] == original["etag"]) | (
        revisit["etag"] == concat(lit("W/"), original["etag"])
    )
    same_record = revisit["refers_to"] == original["record_id"]
    is_match = coalesce(
        same_record, same_etag, revisit["modified"] == original["modified"]
    )
    return (
        when(is_match, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("no_validator")
    )


def _merge_headers(stored: Column, incoming: Column) -> Column:
    """Upsert the allowed incoming headers into the stored headers, replacing all entries with the same name."""

    def get_names(headers: Column) -> Column:
        return transform(headers, lambda header: lower(header["name"]))

    def drop_headers(headers: Column, excluded_names: Column) -> Column:
        """Drop headers by name. Binding `excluded_names` through `transform` evaluates it once, not per header."""

        def exclude(names: Column) -> Column:
            return F.filter(
                coalesce(headers, array()),
                lambda h: ~array_contains(names, lower(h["name"])),
            )

        return transform(array(excluded_names), exclude)[0]

    connection_values = F.filter(
        incoming, lambda header: lower(header["name"]) == "connection"
    )["value"]
    hop_by_hop = split(lower(array_join(connection_values, ",")), r"\s*,\s*")
    updates = drop_headers(incoming, concat(lit(list(PROTECTED_HEADERS)), hop_by_hop))
    return transform(
        array(updates),
        lambda allowed: concat(drop_headers(stored, get_names(allowed)), allowed),
    )[0]
