"""Test WARC parsing and revisit resolution. All records are synthetic, and some are deliberately malformed."""

import gzip
import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col, lit

from tabkiln.llm.revisits import resolve_revisits
from tabkiln.llm.urls import canonical_url
from tabkiln.llm.warc import parse_warc, read_warc
from tabkiln.primitives.batches import local_table
from tests.llm.corpus import CONFLICTING_COLUMNS, collect_checked_rows

PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def record(warc_type, name, url, hour, block, *more):
    date = (
        hour
        if isinstance(hour, str)
        else f"{datetime(2024, 3, 9) + timedelta(hours=hour):%Y-%m-%dT%H:%M:%SZ}"
    )
    fields = [
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {name}",
        f"WARC-Date: {date}",
        *more,
    ]
    fields += [f"WARC-Target-URI: {url}"] if url else []
    return (
        "\r\n".join(
            ["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def response(name, url, hour, headers, body=b"body", *more, status=200):
    return record(
        "response",
        name,
        url,
        hour,
        f"HTTP/1.1 {status} X\r\n{headers}\r\n\r\n".encode() + body,
        *more,
    )


def revisit(name, url, hour, headers, *more):
    block = f"HTTP/1.1 304 Not Modified\r\n{headers}\r\n\r\n".encode()
    return record("revisit", name, url, hour, block, PROFILE, *more)


def resolved(spark, records):
    parsed_df = parse_warc(
        local_table(spark, zip(records), "content binary").repartition(3)
    )
    return collect_checked_rows(
        resolve_revisits(
            parsed_df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})
        )
    )


def test_read_warc_preserves_payload_bytes_and_flags_truncation(spark, tmp_path):
    body = bytes(range(256)) * 20_000 + b"\r\n\r\nWARC/1.1\r\n"
    records = [
        record("warcinfo", "a", None, 0, b"note"),
        response("b", "http://x/", 1, "A: 1\r\n  more\r\na:2", body),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records) + records[1][:300])
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records)) + b"\x1f\x8b\x08"
    )
    (tmp_path / "notes.txt").write_bytes(b"ignored")
    rows = read_warc(spark, str(tmp_path)).orderBy("record_id").collect()
    assert [bool(row.error) for row in rows] == [True] * 2 + [False] * 4
    expected = [(None, None, b"note")] * 2 + [
        (200, [("A", "1 more"), ("a", "2")], body)
    ] * 2
    assert [(row.status, row.headers, row.payload) for row in rows[2:]] == expected


def test_canonical_urls(spark):
    cases = {
        " <HTTP://User@Example.COM:80> ": "http://example.com/",
        "https://example.com:443/a/./b/../C/?z=1&utm_source=x&&a=2#top": "https://example.com/a/C/?a=2&z=1",
        "https://example.com:80/%7e%2f%41%zz/..a/b/..?gclid=1": "https://example.com:80/~%2FA%zz/..a/",
        "http://[::1]:8080//a/../../../b#?x": "http://[::1]:8080/b",
        "http:///nowhere": None,
        "": None,
        None: None,
    }
    urls_df = local_table(spark, zip(cases), "url string")
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == cases


def test_resolution_checks_cache_validators_and_merges_only_allowed_headers(spark):
    url = "http://site/"
    original_headers = 'ETag: "1"\r\nLast-Modified: May\r\nContent-Length: 4\r\nVary: a\r\nVary: b\r\nX: old'
    revisit_headers = 'etag: "1"\r\nContent-Length: 0\r\nVARY: c\r\nConnection: close , X\r\nX: hop\r\nAge: 5'
    records = [
        *(None, b"", b"rubbish"),
        *[response("full", url, 1, original_headers)] * 2,
        response("cut short", url, 2, 'ETag: "2"', b"bo", "WARC-Truncated: length"),
        response("error", url, 2, 'ETag: "2"', status=500),
        response("weak", "http://weak/", 1, 'ETag: W/"1"', b""),
        *[revisit("merged", "HTTP://SITE:80#x", 3, revisit_headers)] * 2,
        revisit("weak tag", url, 3, 'ETag: W/"1"'),
        revisit("empty body", "http://weak/", 3, 'ETag: W/"1"'),
        revisit("time only", url, 3, "Last-Modified: May"),
        record("revisit", "by reference", url, 3, b"", PROFILE, "WARC-Refers-To: full"),
        response("stored 304", url, 3, 'ETag: "1"', b"", status=304),
        revisit("other tag", url, 3, 'ETag: "2"\r\nLast-Modified: May'),
        revisit("strong against weak", "http://weak/", 3, 'ETag: "1"'),
        revisit("bare", url, 3, "Age: 1"),
        revisit("same moment", url, 1, 'ETag: "1"'),
        revisit("no url", None, 3, 'ETag: "1"'),
        revisit("no date", url, "yesterday", 'ETag: "1"'),
    ]
    rows = resolved(spark, records)
    outcomes = {
        "resolved": [
            "by reference",
            "empty body",
            "merged",
            "merged",
            "stored 304",
            "time only",
            "weak tag",
        ],
        "validator_mismatch": ["other tag", "strong against weak"],
        "no_validator": ["bare"],
        "no_earlier_response": ["no date", "no url", "same moment"],
    }
    assert {
        outcome: [row.record_id for row in rows if row.resolution == outcome]
        for outcome in outcomes
    } == outcomes
    rows_by_id = {row.record_id: row for row in rows}
    unchanged_headers = [
        ("Last-Modified", "May"),
        ("Content-Length", "4"),
        ("X", "old"),
    ]
    assert rows_by_id["merged"].headers == [
        *unchanged_headers,
        ("etag", '"1"'),
        ("VARY", "c"),
        ("Age", "5"),
    ]
    assert len(rows_by_id["by reference"].headers) == 6
    responses = [
        (rows_by_id[name].status, rows_by_id[name].payload)
        for name in ("merged", "empty body", "other tag")
    ]
    assert (
        responses == [(200, b"body"), (200, b""), (304, b"")]
        and rows_by_id["other tag"].original_id == "full"
    )


def test_skewed_url_is_matched_across_range_partitions(spark, uncoalesced):
    rng = random.Random(0)
    urls = [f"http://{host}/" for host in rng.choices("aaaaaabcd", k=900)]
    visits = [
        (f"{n:04}", url, rng.randrange(200), rng.random() < 0.02)
        for n, url in enumerate(urls)
    ]
    visits += [("tie 1", "http://a/", 100, True), ("tie 2", "http://a/", 100, True)]
    records = [
        (response if is_full else revisit)(name, url, hour, "ETag: 1")
        for name, url, hour, is_full in visits
    ]

    def get_latest_response_id(url, before):
        candidates = [
            (hour, name)
            for name, visit_url, hour, is_full in visits
            if is_full and visit_url == url and hour < before
        ]
        return max(candidates, default=(0, None))[1]

    expected = [
        (name, get_latest_response_id(url, hour))
        for name, url, hour, is_full in visits
        if not is_full
    ]
    assert [
        (row.record_id, row.original_id) for row in resolved(spark, records)
    ] == expected


def test_empty_input(spark):
    assert resolved(spark, []) == []
