"""Tests for resolving not-modified WARC revisits. All sites and records, even malformed ones, are synthetic."""

from collections import Counter
from datetime import UTC, datetime
from random import Random

from pyspark.sql import functions as F

from flightmart.llm.warc import canonical_url, parse_records, resolve_revisits
from flightmart.sources.literals import create_literal_df
from tests.builders import get_physical_plan, settings
from tests.comparison import assert_rows
from tests.llm.samples import with_conflicting_columns
from tests.test_scale import LARGE_SCALE_SETTINGS

URL = "http://example.com/page"


def record(kind, status, name, timestamp, *headers, url=URL, payload=b"", extra=()):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Status", *headers, "", ""]).encode() + payload
    )
    fields = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{name}>",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        fields.append(f"WARC-Target-URI: {url}")
    if timestamp is not None:
        fields.append(
            f"WARC-Date: {datetime.fromtimestamp(timestamp, UTC):%Y-%m-%dT%H:%M:%S.%fZ}"
        )
    return (
        "\r\n".join(["WARC/1.1", *fields, *extra, "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def response(name, timestamp, *headers, **options):
    return record(
        "response",
        200,
        name,
        timestamp,
        *headers,
        **{"payload": name.encode(), **options},
    )


def revisit(name, timestamp, *headers, **options):
    return record("revisit", 304, name, timestamp, *headers, **options)


def resolved(spark, records, **options):
    raw_df = with_conflicting_columns(
        create_literal_df(spark, zip(records), "record binary")
    )
    return resolve_revisits(with_conflicting_columns(parse_records(raw_df)), **options)


def test_canonical_url_normalises_url_variants(spark):
    expected_by_url = {
        " HTTPS://user@WWW.Example.com.:443/A/?b=2&utm_source=x&a=1#top ": "example.com/A?a=1&b=2",
        "http://example.com:80/?": "example.com",
        "example.com:8080/a?utm_medium": "example.com:8080/a",
        "ftp://example.com/a@b": "ftp://example.com/a@b",
        "/no/host": None,
        "": None,
        None: None,
    }
    urls_df = create_literal_df(spark, zip(expected_by_url), "url string")
    assert_rows(
        urls_df.select("url", canonical_url(F.col("url"))), expected_by_url.items()
    )


def test_revisit_resolves_to_latest_strictly_earlier_full_response(spark):
    records = [
        response("old", 10),
        response("tie-a", 20),
        *[response("tie-b", 20, url="https://www.example.com/page/#top")] * 2,
        response("cut", 21, extra=["WARC-Truncated: length"]),
        record("response", 404, "missing", 22),
        response("elsewhere", 23, url=f"{URL}?id=2"),
        response("undated", None),
        response("same-instant", 30),
        *[revisit("repeated", 30)] * 2,
        revisit("just-after", 30.001),
        revisit("too-early", 10),
        revisit("no-date", None),
        revisit("no-url", 40, url=None),
        record("revisit", 200, "same-digest", 40),
        None,
        b"",
        b"\xff\xfe not a record",
    ]
    unresolved = [
        (n, "no_earlier_response", None) for n in ("too-early", "no-date", "no-url")
    ]
    assert_rows(
        resolved(spark, records).select("record_id", "outcome", "payload"),
        [("repeated", "resolved", b"tie-b")] * 2
        + [("just-after", "resolved", b"same-instant"), *unresolved],
    )


def test_resolution_checks_etag_and_last_modified_validators(spark):
    cases = [
        (['ETag: "a"'], ['etag: "a"'], True),
        (['ETag: "a"'], ['ETag: W/"a"'], True),
        (['ETag: W/"a"'], ['ETag: "a"'], False),
        (
            ['ETag: "a"', "Last-Modified: Monday"],
            ['ETag: "b"', "Last-Modified: Monday"],
            False,
        ),
        (['ETag: "a"', "Last-Modified: Monday"], ["Last-Modified: Monday"], True),
        (["Last-Modified: Monday"], ["Last-Modified: Friday"], False),
        ([], ['ETag: "a"'], False),
        (['ETag: "a"'], [], True),
    ]
    records, expected = [], []
    for i, (stored_headers, revisit_headers, should_match) in enumerate(cases):
        url = f"{URL}/{i}"
        records += [
            response("page", 1, *stored_headers, url=url),
            revisit(url, 2, *revisit_headers, url=url),
        ]
        expected.append(
            (url, "resolved", b"page")
            if should_match
            else (url, "validator_mismatch", None)
        )
    assert_rows(
        resolved(spark, records).select("record_id", "outcome", "payload"), expected
    )


def test_merges_allowed_headers_and_preserves_binary_payload(spark):
    payload = bytes(range(256)) * 4000 + b"\r\n\r\nWARC/1.1\r\n"
    stored_headers = [
        "Content-Length: 5",
        "Vary: a",
        "Vary: b",
        "X-Hop: old",
        "X-Long: one",
        "\ttwo",
    ]
    revisit_headers = [
        "content-length: 0",
        "VARY: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age:",
    ]
    records = [
        response("full", 1, *stored_headers, payload=payload),
        revisit("again", 2, *revisit_headers),
    ]
    (row,) = resolved(spark, records).collect()
    assert row.payload == payload
    assert [": ".join(header) for header in row.headers] == [
        "Content-Length: 5",
        "X-Hop: old",
        "X-Long: one two",
        "VARY: c",
        "Age: ",
    ]


def test_time_bucketing_does_not_change_as_of_join_result(spark):
    rng = Random(0)
    fetches = [
        (rng.randrange(500), f"{n:03}", f"{URL}/{n % 7 // 5}") for n in range(300)
    ]
    responses, revisits = fetches[:30], fetches[30:]
    records = [response(name, timestamp, url=url) for timestamp, name, url in responses]
    records += [revisit(name, timestamp, url=url) for timestamp, name, url in revisits]
    expected = [
        (
            name,
            max(
                (f for f in responses if f[2] == url and f[0] < timestamp),
                default=(0, None),
            )[1],
        )
        for timestamp, name, url in revisits
    ]
    result_df = resolved(spark, records, slice_seconds=9)
    assert_rows(result_df.select("record_id", "response_id"), expected)


def test_skewed_url_is_distributed_across_partitions_without_python_udfs(spark):
    records_df = spark.range(30_000, numPartitions=16).selectExpr(
        "md5(string(id)) AS record_id",
        "if(id = 0, 'response', 'revisit') AS warc_type",
        f"'{URL}' AS target_uri",
        "timestamp_seconds(id) AS warc_date",
        "string(NULL) AS profile",
        "false AS is_partial",
        "if(id = 0, 200, 304) AS status",
        "CAST(NULL AS array<struct<name string, value string>>) AS headers",
        "binary('page') AS payload",
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        result_df = resolve_revisits(records_df).select(
            "record_id", "payload", F.spark_partition_id()
        )
        rows = result_df.collect()
    assert Counter(row.payload for row in rows) == {b"page": 29_999}
    assert max(Counter(row[2] for row in rows).values()) < 10_000
    assert "Python" not in get_physical_plan(result_df)


def test_empty_archive_returns_no_rows(spark):
    assert resolved(spark, []).isEmpty()
