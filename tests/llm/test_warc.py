"""All pages, URLs and crawl records in these tests are synthetic."""

import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import create_dataframe, write_table
from tillbook.llm import warc_files
from tillbook.llm.queries import archive_pages
from tillbook.llm.warc_captures import assemble_captures, page_records, resolve_revisits
from tillbook.llm.warc_files import MAGIC, parse_record, read_archives, write_archives

PAGES_SCHEMA = "page_id long, url string, html string, digest string"
LINKED_RECORDS_SCHEMA = "record_id string, record_type string, concurrent_to array<string>, capture_id string"


def parse_archive(content: bytes) -> list[dict]:
    return [
        parse_record(*parts)
        for parts in warc_files.split_records("file", content.split(MAGIC))
    ]


@settings(deadline=None, max_examples=50)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [MAGIC, b"\r\n", b"\r\n\r\n", b"\0\xff", b"Content-Length: 1"]
            ),
            max_size=6,
        )
    )
)
def test_arbitrary_payloads_round_trip(fragments):
    payloads = [b"".join(parts) for parts in fragments]
    template = b"WARC/1.1\r\nWARC-Target-URI: http://a.example/WARC/1.0\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    content = b"".join(template % (len(payload), payload) for payload in payloads)
    assert [record["payload"] for record in parse_archive(content)] == payloads


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"WARC/1.0\r\nContent-Length: 50\r\n\r\nshort", "ends within"),
        (b"WARC/1.0\r\nContent-Length: 1\r\n\r\nlong\r\n\r\n", "longer than"),
        (b"WARC/1.0\r\nWARC-Type: response\r\n\r\n", "without a Content-Length"),
    ],
)
def test_malformed_archive_raises(content, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_archive(content)


def test_reads_archives_from_other_crawlers(spark, tmp_path):
    content = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <a>\r\nWARC-Concurrent-To: <b>\r\n"
        b"WARC-Concurrent-To: <c>\r\nNote: folded\r\n\tline\r\nNote: again\r\ncontent-type: application/http\r\n"
        b"Content-Length: 21\r\n\r\nHTTP/1.0 200 OK\n\nbody\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(content)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(content * 2))
    headers = [("Note", "folded line, again"), ("content-type", "application/http")]
    expected = (
        "<a>",
        "response",
        None,
        None,
        None,
        ["<b>", "<c>"],
        headers,
        b"HTTP/1.0 200 OK\n\n",
        b"body",
    )
    assert collect_rows(read_archives(spark, str(tmp_path))) == [expected] * 3


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    sizes = [0, 10, 2**24 + 5]
    pages_df = create_dataframe(
        spark, enumerate(sizes), "page_id long, n int"
    ).selectExpr("*", "'u' url", "repeat('x', n) html")
    write_archives(
        page_records(pages_df, datetime(2024, 5, 6, tzinfo=UTC)).coalesce(1),
        str(tmp_path / "out"),
    )
    [archive] = (tmp_path / "out").glob("*.warc.gz")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    records = [
        record for member in members if member for record in parse_archive(member)
    ]
    assert (
        sorted(len(record["payload"]) for record in records) == sizes
        and len(members) == 4
    )
    assert {record["date"] for record in records} == {"2024-05-06T00:00:00Z"}
    assert_same_rows(
        collect_rows(read_archives(spark, str(archive)).select(F.length("payload"))),
        [*zip(sizes)],
    )


def test_pages_round_trip_with_revisits_resolved(spark, tmp_path):
    html_at_threshold = "é" * 50
    html_below_threshold = "x" * 99
    cases = [
        (7, "http://a.example/\r\nWARC-Type: forged", html_at_threshold, "revisit", 3),
        (3, None, html_at_threshold, "response", None),
        (None, "http://b.example/", html_at_threshold, "revisit", 3),
        (4, "u", html_below_threshold, "response", None),
        (5, "u", html_below_threshold, "response", None),
        (6, "u", None, "response", None),
        (8, "u", "", "response", None),
        *[(9, "u", "WARC/1.1\r\n\r\n\0" * 20, "response", None)] * 2,
    ]
    source = write_table(
        spark, tmp_path, "pages", [(*case[:3], "clash") for case in cases], PAGES_SCHEMA
    )
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_page_id,
        )
        for page_id, _, html, record_type, original_page_id in cases
        for payload in [(html or "").encode()]
    ]
    assert_same_rows(
        [
            row[:5]
            for row in collect_rows(archive_pages(spark, source, str(tmp_path / "out")))
        ],
        expected,
    )


def test_empty_pages_table_returns_no_captures(spark, tmp_path):
    assert archive_pages(
        spark,
        write_table(spark, tmp_path, "pages", [], PAGES_SCHEMA),
        str(tmp_path / "out"),
    ).isEmpty()


def test_assembles_captures_regardless_of_reference_direction(spark, many_partitions):
    records = [
        ("info", "warcinfo", []),
        *[
            ("r1", "response", None),
            ("q1", "request", ["r1"]),
            ("m2", "metadata", ["r1"]),
            ("m1", "metadata", ["r1"]),
        ],
        *[
            ("q2", "request", []),
            ("r2", "revisit", ["q2"]),
            ("m3", "metadata", ["q2"]),
            ("q2", "request", []),
        ],
        *[
            ("r3", "resource", ["q3"]),
            ("q3", "request", ["r3", None]),
            ("m4", "metadata", ["r4", "r3"]),
        ],
        *[("r4", "response", ["gone"])] * 2,
        *[
            ("q5", "request", ["lost"]),
            ("m5", "metadata", ["lost"]),
            ("q6", "request", []),
            ("odd", None, ["r1"]),
        ],
        (None, "metadata", ["r4"]),
    ]
    captures_df = assemble_captures(
        create_dataframe(
            spark, [(*row, "clash") for row in records], LINKED_RECORDS_SCHEMA
        )
    )
    ids_df = captures_df.select(
        "capture_id", "response.capture_id", "requests.record_id", "metadata.record_id"
    )
    assert sorted(map(tuple, ids_df.collect())) == [
        ("lost", None, ["q5"], ["m5"]),
        ("q6", None, ["q6"], []),
        ("r1", "clash", ["q1"], ["m1", "m2"]),
        ("r2", "clash", ["q2"], ["m3"]),
        ("r3", "clash", ["q3"], ["m4"]),
        *[("r4", "clash", [], [None])] * 2,
    ]


def test_revisit_with_missing_original_has_null_payload(spark):
    rows = [
        ("a", "response", None, "body"),
        ("b", "revisit", "a", ""),
        ("c", "revisit", "gone", ""),
    ]
    records_df = create_dataframe(
        spark,
        rows,
        "record_id string, record_type string, refers_to string, payload string",
    )
    resolved_df = resolve_revisits(records_df.withColumn("headers", F.col("record_id")))
    actual = collect_rows(
        resolved_df.select("record_id", "payload", "original_headers")
    )
    assert sorted(actual) == [
        ("a", "body", None),
        ("b", "body", "a"),
        ("c", None, None),
    ]
