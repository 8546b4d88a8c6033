"""Tests for WARC archives and their capture index. The pages and URLs are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import re
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from crystalyard.llm import capture_index, queries, warc
from tests.compare import sort_rows, rows
from tests.llm.corpora import (
    generate_text,
    read_shared_rows,
    table,
    with_conflicting_columns,
)
from tests.tables import get_scale_dir

FIXED_TIMESTAMP = datetime(2025, 3, 1, 12, tzinfo=UTC)


def make_pages_df(spark, pages):
    return with_conflicting_columns(
        table(
            spark, pages, page_id=pa.int64(), url=pa.string(), html=pa.string()
        ).repartition(3)
    )


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "https://www.Example.com/A/b?y=2&x=1#top": "com,example)/A/b?x=1&y=2",
        "http://user:word@blog.example.org:80": "org,example,blog)/",
        "http://example.org.:8080?q=a b": "org,example:8080)/?q=a%20b",
        "example.net/ü\r\n": "net,example)/ü",
        "": ")/",
        None: ")/",
    }
    urls_df = table(spark, zip(expected_keys), url=pa.string())
    assert (
        dict(rows(urls_df.select("url", capture_index.url_key(col("url")))))
        == expected_keys
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "1m"])
def test_edge_case_pages_round_trip_with_full_payloads(
    spark, workspace, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    long_html = generate_text(1, 200_000)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00😀"
    duplicate_html = "c" * 150
    expected = [
        (1, "http://a.example/", "é" * 50, "response", None),
        (2, "http://a.example/", "é" * 50, "revisit", 1),
        (None, "http://b.example/", "é" * 50, "revisit", 1),
        (3, "http://c.example/", "s" * 99, "response", None),
        (4, "http://c.example/", "s" * 99, "response", None),
        (5, None, None, "response", None),
        (6, "urn:other:%20", "", "response", None),
        (7, None, long_html, "response", None),
        (8, "http://d.example/é#top", long_html, "revisit", 7),
        *[(9, "http://e.example/", warc_like_html * 9, "response", None)] * 2,
        (100, "http://hot.example/", duplicate_html, "response", None),
        *(
            (page_id, "http://hot.example/", duplicate_html, "revisit", 100)
            for page_id in range(101, 1000)
        ),
    ]
    pages_df = make_pages_df(
        spark,
        [
            (page_id, url and url.replace("%20", " "), html)
            for page_id, url, html, _, _ in expected
        ],
    )
    warc.write_archive(pages_df, workspace, FIXED_TIMESTAMP)
    captures_df = warc.read_captures(
        capture_index.lookup_urls(pages_df, workspace), workspace
    )
    assert rows(captures_df) == sort_rows(
        (page_id, url, *record_fields, (html or "").encode())
        for page_id, url, html, *record_fields in expected
    )

    # The files must also parse as well-formed WARC records when read sequentially.
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(workspace).glob("*.warc.gz")
    )
    assert content.count(duplicate_html.encode()) == 1
    headers, offset = [], 0
    while offset < len(content):
        header = content[offset : content.index(b"\r\n\r\n", offset)]
        headers.append(dict(re.findall("\r\n([A-Za-z-]+): ([^\r]*)", header.decode())))
        offset += len(header) + 4 + int(headers[-1]["Content-Length"]) + 4
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and content[offset - 4 : offset] == b"\r\n\r\n"
        )
    responses = {
        header["WARC-Record-ID"]: header
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert len(headers) == len(expected) and {
        header["WARC-Date"] for header in headers
    } == {"2025-03-01T12:00:00Z"}
    for revisit in (header for header in headers if header["WARC-Type"] == "revisit"):
        assert (
            responses[revisit["WARC-Refers-To"]]["WARC-Payload-Digest"]
            == revisit["WARC-Payload-Digest"]
        )


def test_lookups_return_only_matching_captures_and_skip_other_blocks(spark, workspace):
    hosts = [
        "example.com",
        "m.example.com",
        "example.com:81",
        "example-shop.com",
        "examples.com",
        "zzz.zz",
    ]
    urls = [f"http://{host}/{i % 12}" for host in hosts for i in range(40)]
    capture_index.write_index(
        table(spark, enumerate(urls), page_id=pa.int64(), url=pa.string()),
        workspace,
        FIXED_TIMESTAMP,
        4,
    )
    # Deliberately corrupt the last block, which none of the lookups should read.
    last_index_file = max(Path(workspace, "index").glob("*.cdxj.gz"))
    last_index_file.write_bytes(last_index_file.read_bytes()[:-30] + bytes(30))

    query_urls = [
        "https://www.example.com/1",
        "http://example.com/1#again",
        "http://examples.com/11",
        "http://absent.org/",
    ]
    captures_df = capture_index.lookup_urls(
        table(spark, zip(query_urls), url=pa.string()), workspace
    )
    assert rows(captures_df.select("page_id", "url")) == [
        pair
        for pair in enumerate(urls)
        if pair[1] in ("http://example.com/1", "http://examples.com/11")
    ]
    domains_df = table(spark, zip(["example.com", "m.example.com"]), domain=pa.string())
    assert rows(
        capture_index.lookup_domains(domains_df, workspace).select("page_id")
    ) == list(zip(range(120)))


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, workspace):
    warc.write_archive(make_pages_df(spark, []), workspace)
    urls_df = table(spark, [("http://example.com/",)], url=pa.string())
    assert (
        rows(
            warc.read_captures(capture_index.lookup_urls(urls_df, workspace), workspace)
        )
        == []
    )
    with pytest.raises(FileExistsError):
        warc.write_archive(make_pages_df(spark, []), workspace)


def test_archived_pages_matches_python_reference_on_shared_pages(spark):
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(read_shared_rows("pages", "page_id", "html")):
        payload = (html or "").encode()
        source_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if source_id == page_id else ("revisit", source_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    assert rows(queries.archived_pages(spark, get_scale_dir("sf0.01"))) == expected
