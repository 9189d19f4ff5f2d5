"""Tests for WARC parsing and revisit resolution. All archives, valid or corrupt, are synthetic."""

import gzip
import random
from hashlib import sha256

import pyarrow as pa

from samplekit.llm.revisits import resolve_revisits, with_payloads
from samplekit.llm.urls import canonical_url
from samplekit.llm.warc import parse_warc, read_warc
from tests.support import frame, records, settings, collect_sorted_tuples

DATE = "Last-Modified: Mon, 01 Dec 2025 00:00:00 GMT"


def record(kind, name, url, seconds, block, extra=""):
    date = (
        "unknown"
        if seconds is None
        else f"2026-01-01T00:{seconds // 60:02}:{seconds % 60:02}Z"
    )
    header = (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\nWARC-Target-URI: {url}\r\n"
        f"WARC-Date: {date}\r\n{extra}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def make_http_response(status, headers, body=b""):
    return "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + body


def response(name, url, seconds, *headers, body=b"body", status=200, extra=""):
    return record(
        "response", name, url, seconds, make_http_response(status, headers, body), extra
    )


def revisit(name, url, seconds, *headers):
    return record("revisit", name, url, seconds, make_http_response(304, headers))


def run_parse_warc(spark, contents):
    files_df = spark.createDataFrame(
        pa.table({"content": pa.array(contents, pa.binary())})
    )
    clashing_columns = (
        f"'extra' AS {name}"
        for name in ("part", "original", "canonical_url", "outcome")
    )
    return parse_warc(files_df.repartition(3)).selectExpr("*", *clashing_columns)


def test_canonicalises_urls(spark):
    cases = {
        "HTTP://user@WWW.Example.org.:80/A?b=2&utm_source=x&a=1#top": "example.org/A?a=1&b=2",
        "https://example.org:443": "example.org/",
        "http://example.org:8080/?": "example.org:8080/",
        "http://[::1]:443/x": "[::1]:443/x",
        "dns:example.org": None,
        None: None,
    }
    urls_df = frame(spark, "url string", [(url,) for url in cases])
    assert (
        dict(
            collect_sorted_tuples(
                urls_df.selectExpr("url", f"{canonical_url('url')} AS canonical")
            )
        )
        == cases
    )


def test_reads_plain_gzipped_and_corrupt_files(spark, tmp_path):
    body = b"\xff\r\n\r\nWARC/1.1\r\n" * 600_000
    response_record = response(
        "a", "http://x.test/", 1, "X-Long: one", "\ttwo", body=body
    )
    metadata_record = record("metadata", "b", "http://x.test/", None, b"note")
    (tmp_path / "plain.warc").write_bytes(response_record + metadata_record[:-9])
    (tmp_path / "zipped.warc.gz").write_bytes(
        gzip.compress(metadata_record) * 2 + b"junk"
    )
    actual = records(read_warc(spark, str(tmp_path)).orderBy("record_type"))
    record_types = [row["record_type"] for row in actual]
    assert record_types == ["malformed"] * 2 + ["metadata"] * 2 + ["response"]
    assert (actual[2]["payload"], actual[2]["captured_at"]) == (b"note", None)
    assert actual[4]["headers"] == [{"name": "x-long", "value": "one two"}]
    assert actual[4]["payload"] == body


def test_cache_validators_determine_outcome(spark):
    cases = [
        (['ETag: "1"'], ['etag: "1"'], "resolved"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (['ETag: "1"', DATE], ['ETag: "2"', DATE], "validator_mismatch"),
        (['ETag: "1"', DATE], [DATE], "resolved"),
        ([DATE], [DATE.replace("01 Dec", "08 Dec")], "validator_mismatch"),
        (['ETag: "1"'], [], "unverified"),
    ]
    contents = [
        response("old", f"http://x.test/{n}", 1, *original_headers)
        + revisit(n, f"https://X.test/{n}#a", 2, *revisit_headers)
        for n, (original_headers, revisit_headers, _) in enumerate(cases)
    ]
    result_df = resolve_revisits(run_parse_warc(spark, contents))
    assert collect_sorted_tuples(
        result_df.select("record_id", "outcome", "payload_bytes")
    ) == [
        (str(n), outcome, None if outcome == "validator_mismatch" else 4)
        for n, (_, _, outcome) in enumerate(cases)
    ]


def test_only_permitted_headers_are_merged(spark):
    original_headers = ["Content-Length: 4", "Vary: a", "Vary: b", "Server: old", DATE]
    revisit_headers = [
        "Content-Length: 0",
        "vary: c",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 5",
        DATE,
    ]
    url = "http://x.test/"
    archive_df = run_parse_warc(
        spark,
        [response("a", url, 1, *original_headers)] * 2
        + [revisit("b", url, 2, *revisit_headers)],
    )
    (actual,) = records(with_payloads(resolve_revisits(archive_df), archive_df))
    assert [tuple(header.values()) for header in actual["headers"]] == [
        ("content-length", "4"),
        ("server", "old"),
        ("vary", "c"),
        ("age", "5"),
        ("last-modified", DATE.partition(" ")[2]),
    ]
    assert (actual["payload"], actual["payload_sha256"]) == (
        b"body",
        sha256(b"body").hexdigest(),
    )


def test_revisits_resolve_only_to_prior_complete_responses(spark):
    url = "http://x.test/"
    contents = [
        response("tie-1", url, 5),
        response("tie-2", url, 5, body=b""),
        response("failed", url, 6, status=500),
        response("cut", url, 7, extra="WARC-Truncated: length\r\n"),
        response("later", url, 9),
        response("undated", url, None),
        response("homeless", "", 1),
        revisit("a", url, 4),
        revisit("b", url, 5),
        *[revisit("c", url, 8)] * 2,
        revisit("d", url, None),
        revisit("e", "", 2),
        None,
        b"",
    ]
    result_df = resolve_revisits(run_parse_warc(spark, contents)).select(
        "record_id", "original_id", "outcome"
    )
    assert collect_sorted_tuples(result_df) == [
        ("a", None, "no_original"),
        ("b", "tie-2", "unverified"),
        *[("c", "tie-2", "unverified")] * 2,
        ("d", None, "no_original"),
        ("e", None, "no_original"),
    ]


def test_resolves_skewed_url_across_partitions(spark):
    rng = random.Random(2)
    contents = []
    latest_by_url = {}
    expected = {}
    for seconds in range(3000):
        record_id = str(seconds)
        url = f"http://x.test/{max(rng.randint(-20, 5), 0)}"
        if rng.random() < 0.004:
            contents.append(response(record_id, url, seconds))
            latest_by_url[url] = record_id
        else:
            contents.append(revisit(record_id, url, seconds))
            expected[record_id] = latest_by_url.get(url)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        result_df = resolve_revisits(run_parse_warc(spark, contents)).select(
            "record_id", "original_id"
        )
        assert collect_sorted_tuples(result_df) == sorted(expected.items())


def test_empty_input(spark):
    assert collect_sorted_tuples(resolve_revisits(run_parse_warc(spark, []))) == []


def test_restores_heavily_duplicated_payload_without_broadcast(spark, as_if_large):
    bodies = {n: b"shared" if n % 2 else b"page %d" % n for n in range(120)}
    contents = [
        response(f"r{n}", f"http://x.test/{n}", 1, DATE, body=bodies[n]) for n in bodies
    ]
    contents += [revisit(n, f"http://x.test/{n}", 2, DATE) for n in range(160)]
    archive_df = run_parse_warc(spark, contents)
    result_df = with_payloads(resolve_revisits(archive_df), archive_df).select(
        "record_id", "payload"
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (str(n), bodies.get(n)) for n in range(160)
    )
