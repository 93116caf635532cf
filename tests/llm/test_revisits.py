"""The archives here, damaged ones included, are made up for the tests."""

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PythonException

from faremart.llm.queries import archive_revisits
from faremart.llm.revisits import resolve_revisits
from faremart.llm.warc import canonical_url, parse_records, read_records

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit"


def record(record_type, record_id, url, minute, block, *fields):
    timestamp = (
        "never"
        if minute is None
        else f"{(datetime(2025, 3, 9) + timedelta(minutes=minute)).isoformat()}Z"
    )
    headers = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"warc-target-uri:{url}",
        f"WARC-Date: {timestamp}",
        *fields,
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def http(status, headers):
    return "\r\n".join([f"HTTP/1.1 {status} Whatever", *headers, "", ""]).encode()


def response(record_id, url, minute, *headers, status=200, body=None, fields=()):
    return record(
        "response",
        record_id,
        url,
        minute,
        http(status, headers) + (body or record_id.encode()),
        *fields,
    )


def revisit(record_id, url, minute, *headers, profile="server-not-modified"):
    return record(
        "revisit",
        record_id,
        url,
        minute,
        http(304, headers),
        f"WARC-Profile: {REVISIT_PROFILE_PREFIX}/{profile}",
    )


@pytest.fixture
def resolve(spark):
    def resolve_records(records):
        captures_df = parse_records(
            spark.createDataFrame(
                [(raw_record, 1) for raw_record in records], "record binary, head int"
            )
        )
        return resolve_revisits(
            captures_df.selectExpr("*", "0 AS row", "0 AS page", "0 AS outcome")
        ).collect()

    return resolve_records


def test_cache_validators_determine_outcome(resolve):
    etag = 'ETag: "a"'
    old_modified = "Last-Modified: Mon"
    new_modified = "Last-Modified: Tue"
    cases = [
        ([etag, old_modified], [etag, new_modified], "resolved"),
        ([etag], ['ETag: W/"a"'], "resolved"),
        (['ETag: W/"a"'], [etag], "validator_mismatch"),
        ([etag, old_modified], ['ETag: "b"', old_modified], "validator_mismatch"),
        ([etag, old_modified], [old_modified], "resolved"),
        ([old_modified], [new_modified], "validator_mismatch"),
        ([etag], [old_modified], "unvalidated"),
        ([], [], "resolved"),
    ]
    records = [
        None,
        b"",
        b"junk\xff",
        revisit("digest", "http://h/0", 5, profile="identical-payload-digest"),
    ]
    records += [
        revisit("timeless", "http://h/0", None),
        revisit("homeless", "", 5),
        revisit("first", "http://h/0", 0),
    ]
    for i, (original_headers, revisit_headers, _) in enumerate(cases):
        records += [
            response("r", f"http://h/{i}", 0, *original_headers),
            revisit(i, f"http://h/{i}", 1, *revisit_headers),
        ]
    expected = {str(i): outcome for i, (*_, outcome) in enumerate(cases)}
    expected |= {
        "timeless": "unplaced",
        "homeless": "unplaced",
        "first": "no_earlier_response",
    }
    rows = resolve(records)
    assert {row.record_id: row.outcome for row in rows} == expected
    assert all((row.payload is not None) == (row.outcome == "resolved") for row in rows)


def test_merges_only_allowed_headers_and_preserves_payload(resolve):
    body = bytes(range(256)) * 4000 + b"\r\n\r\nend"
    original_headers = [
        "Content-Length: 9",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Note: é\r\n  folded",
        "X-Hop: old",
    ]
    revisit_headers = [
        "content-length: 0",
        "SET-COOKIE: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 1:2",
    ]
    original_record, revisit_record = response(
        "r", "http://h", 0, *original_headers, body=body
    ), revisit("v", "HTTPS://www.H:443/#top", 1, *revisit_headers)
    first, second = resolve(
        [original_record, original_record, revisit_record, revisit_record]
    )
    assert first == second and first.payload == body
    retained_headers = [
        ("content-length", "9"),
        ("x-note", "é folded"),
        ("x-hop", "old"),
    ]
    assert first.headers == [*retained_headers, ("set-cookie", "c"), ("age", "1:2")]


def test_latest_prior_complete_response_matches_brute_force(resolve):
    rng = random.Random(1)
    events = [
        (f"http://h/{rng.choice('aaab')}", rng.randrange(0, 900, 10), f"n{n:03}")
        for n in range(300)
    ]
    complete_responses = events[:40]
    revisits = events[80:]
    records = [
        response(record_id, url, minute)
        for url, minute, record_id in complete_responses
    ]
    records += [
        response(record_id, url, minute, status=404)
        for url, minute, record_id in events[40:60]
    ]
    records += [
        response(record_id, url, minute, fields=["WARC-Truncated: time"])
        for url, minute, record_id in events[60:80]
    ]
    records += [revisit(record_id, url, minute) for url, minute, record_id in revisits]
    expected = {
        record_id: max(
            (
                event
                for event in complete_responses
                if event[0] == url and event[1] < minute
            ),
            default=[None],
        )[-1]
        for url, minute, record_id in revisits
    }
    assert {row.record_id: row.original_id for row in resolve(records)} == expected
    assert resolve([]) == []


def test_canonicalizes_urls(spark):
    expected = {
        "https://u:p@WWW.Host.example.:443?b=2&utm_source=x&a=1#top": "host.example/?a=1&b=2",
        "http://host.example:8080/Path/?": "host.example:8080/Path/",
        "http://h/%7euser/%41%2fb%c3%a9?%62=%3d&a=%2D ": "h/~user/A%2Fb%C3%A9?a=-&b=%3D",
        "http://h/100%/%zz%4": "h/100%/%zz%4",
        "http://h/two words?q=a b": "h/two%20words?q=a%20b",
        "http://h/a/./b/../../../c//d/%2e%2E/.e/..f": "h/c//.e/..f",
        "http://h/a/b/..": "h/a/",
        "dns:host.example": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == expected


def test_splits_files_into_records_and_raises_on_truncated_file(spark, tmp_path):
    records = [
        response("r", "http://h", 0, body=b"\r\n\r\nWARC/1.1\r\n"),
        revisit("v", "http://h", 1),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    actual = [bytes(row.record) for row in read_records(spark, str(tmp_path)).collect()]
    assert sorted(actual) == sorted(raw_record[:-4] for raw_record in records * 2)
    (tmp_path / "cut.warc").write_bytes(records[0][:-10])
    with pytest.raises(PythonException, match="cut.warc"):
        read_records(spark, str(tmp_path)).collect()


def test_logs_corrupt_files_and_resolves_intact_records(spark, tmp_path, caplog):
    original_record = response("r", "http://h", 0, body=b"x" * 5_000_000)
    revisit_record = revisit("v", "http://h", 1)
    corrupt_files = {
        "cut.warc.gz": gzip.compress(original_record)
        + gzip.compress(revisit_record)[:-30],
        "endless.warc": b"WARC/1.1\r\nContent-Length: 999999999999999\r\n\r\n",
        "junk.warc": b"junk",
    }
    for name, content in {
        **corrupt_files,
        "empty.warc": b"",
        "sound.warc": revisit_record,
    }.items():
        (tmp_path / name).write_bytes(content)
    [row] = archive_revisits(spark, str(tmp_path)).collect()
    assert (row.outcome, len(row.payload)) == ("resolved", 5_000_000)
    assert [
        message.split()[0].rpartition("/")[2] for message in caplog.messages
    ] == list(corrupt_files)


def test_directory_without_archives_returns_no_revisits(spark, tmp_path):
    assert archive_revisits(spark, str(tmp_path)).collect() == []
