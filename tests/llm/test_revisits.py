"""Tests for resolving WARC not-modified revisits. All records and URLs, including malformed ones, are synthetic."""

import gzip
import re

from pyspark.sql.functions import col

from keepstep.llm.revisits import resolve_revisits
from keepstep.llm.warc import canonical_url, read_records
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, create_df, get_query_plan

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/server-not-modified"
)
BINARY_PAYLOAD = b"\xff\x00\r\n\r\n\xc3" * 200_000


def record(
    record_type: str,
    record_id: str,
    url: str,
    day: int,
    block: bytes,
    *extra_headers: str,
) -> bytes:
    headers = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        *extra_headers,
    ]
    headers += [
        f"WARC-Date: 2024-01-{day:02d}T00:00:00Z",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def message(status: int, *headers: str) -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode()


def response(
    record_id: str, url: str, day: int, payload: bytes, *headers: str, status: int = 200
) -> bytes:
    return record("response", record_id, url, day, message(status, *headers) + payload)


def revisit(record_id: str, url: str, day: int, *headers: str) -> bytes:
    return record(
        "revisit",
        record_id,
        url,
        day,
        message(304, *headers) if headers else b"",
        NOT_MODIFIED,
    )


def resolved(spark, *records: bytes | None):
    return resolve_revisits(
        with_conflicting_columns(create_df(spark, "record binary", *zip(records)))
    )


def test_revisit_resolves_to_latest_prior_full_response_when_validators_match(
    spark, no_broadcasts
):
    page_url = "http://a.example/p?x=1&y=2"
    other_url = "http://b.example/"
    resolved_df = resolved(
        spark,
        *[response("old", page_url, 2, b"", 'ETag: "1"', "Last-Modified: then")] * 2,
        response("new a", page_url, 5, b"lost the tie", 'ETag: W/"2"'),
        response("new b", page_url, 5, BINARY_PAYLOAD, 'ETag: W/"2"'),
        response("error", page_url, 6, b"gone", status=500),
        response("cut short", page_url, 6, b"0123456789")[:-9],
        record(
            "response",
            "hashed",
            other_url,
            1,
            message(200) + b"b",
            "WARC-Payload-Digest: sha1:B",
        ),
        record(
            "revisit",
            "same digest",
            other_url,
            2,
            b"",
            NOT_MODIFIED,
            "WARC-Payload-Digest: SHA1:b",
        ),
        record(
            "revisit",
            "other digest",
            other_url,
            2,
            b"",
            NOT_MODIFIED,
            "WARC-Payload-Digest: sha1:C",
        ),
        record(
            "revisit",
            "other profile",
            other_url,
            2,
            b"",
            "WARC-Profile: identical-payload-digest",
        ),
        revisit("as early", page_url, 2, 'ETag: "1"'),
        *[
            revisit(
                "weak",
                "<HTTPS://www.A.example:443/p/?y=2&utm_source=z&x=1#top>",
                3,
                'etag: W/"1"',
            )
        ]
        * 2,
        revisit("dated", page_url, 5, "Last-Modified: then"),
        revisit("tag decides", page_url, 4, 'ETag: "9"', "Last-Modified: then"),
        revisit("strong", page_url, 7, 'ETag: "2"'),
        revisit("bare", page_url, 7),
        revisit("no address", "", 7),
        revisit("no time", page_url, 99),
        *[None, b"", b"\xff not a record\r\n\r\n"],
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(resolved_df))
    assert_rows_equal(
        resolved_df.select("record_id", "outcome", "response_id", "payload"),
        [
            ("same digest", "resolved", "hashed", b"b"),
            ("other digest", "mismatch", "hashed", None),
            ("as early", "no_response", None, None),
            *[("weak", "resolved", "old", b"")] * 2,
            ("dated", "resolved", "old", b""),
            ("tag decides", "mismatch", "old", None),
            ("strong", "mismatch", "new b", None),
            ("bare", "unverified", "new b", BINARY_PAYLOAD),
            ("no address", "no_response", None, None),
            ("no time", "no_response", None, None),
        ],
    )


def test_reads_gzipped_warc_and_merges_only_allowed_headers(spark, tmp_path):
    response_headers = [
        "Content-Length: 3",
        "Link: a",
        "Link: b",
        "Server: old",
        "X-Hop: kept",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "LINK: c,\r\n  d",
        "Link: e",
        "Age: 1",
        "Connection: close, X-Hop",
        "X-Hop: new",
    ]
    records = [
        response("r", "a.example", 1, b"\xff\r\n", *response_headers),
        revisit("v", "a.example", 2, *revisit_headers),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    [actual] = resolve_revisits(read_records(spark, str(tmp_path))).collect()
    expected_headers = [
        "content-length: 3",
        "server: old",
        "x-hop: kept",
        "link: c, d",
        "link: e",
        "age: 1",
    ]
    assert (list(map(": ".join, actual.headers)), actual.payload) == (
        expected_headers,
        b"\xff\r\n",
    )


def test_shuffles_payloads_once_with_many_unmatched_revisits(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    records = [revisit(f"v{n}", f"a.example/{n}", 2) for n in range(200)] + [
        response("r", "a.example/0", 1, b"x")
    ]
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", get_query_plan(resolved(spark, *records))
    )
    assert (
        sum(
            "response#" in columns or "first#" in columns for columns in exchange_inputs
        )
        == 1
    ), exchange_inputs


def test_canonical_url_preserves_significant_differences(spark):
    expected_by_url = {
        "http://user@A.example:80": "a.example",
        "http://a.example:443/P/?b=&a=1&fbclid=x": "a.example:443/P?a=1&b=",
        "ftp://a.example/p#f?x": "ftp://a.example/p",
        "/no/host": None,
        None: None,
    }
    assert_rows_equal(
        create_df(spark, "url string", *zip(expected_by_url)).select(
            "url", canonical_url(col("url"))
        ),
        expected_by_url.items(),
    )


def test_resolve_revisits_handles_empty_input(spark):
    assert resolved(spark).collect() == []
