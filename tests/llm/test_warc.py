"""Derived WARC records: links to the source, digests, and text. The pages are made up."""

from __future__ import annotations

import gzip
import time
import zlib

import pytest

from sendwatch.llm import warc

PAGE = (
    "<html><head><title>A &amp; B</title><style>p {}</style><script>if (a<b) {}</script></head>"
    "<body><!-- no --><h1>Head</h1><p>One <b>two</b>&nbsp;three<br>four</p><a href='/x'>link</a> 3 < 4</body></html>"
)


def parse(record: bytes) -> tuple[dict, bytes]:
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    assert version == "WARC/1.1" and rest[length:] == b"\r\n\r\n"
    return fields, rest[:length]


@pytest.fixture(scope="module")
def responses(spark):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: b: c\r\n\r\n" + (PAGE + "\xe9").encode("latin-1")
    rows = [
        ("<urn:a>", "http://a.example/", "2024-01-01T00:00:00Z", block, "x"),
        ("<urn:a>", "http://a.example/", "2024-01-01T00:00:00Z", block, "x"),
        ("<urn:b>", None, None, None, "x"),
        ("<urn:c>", "http://c.example/\r\nX: y", "", b"<p>no head", None),
        (None, "http://d.example/", "", b"", None),
    ]
    return spark.createDataFrame(rows, "record_id STRING, target_uri STRING, date STRING, block BINARY, text STRING")


def test_records(responses):
    rows = warc.build_derivatives(responses).collect()
    assert len(rows) == 8
    for row in rows:
        fields, block = parse(bytes(row.record))
        assert fields["WARC-Refers-To"] == row.refers_to == row.source_id
        assert fields["WARC-Record-ID"] == row.record_id and fields["WARC-Type"] == row.type
        assert fields["WARC-Block-Digest"] == warc.digest(block) == row.block_digest
        assert block.decode() == row.text
        assert ("WARC-Target-URI" in fields) == (row.target_uri is not None)
    assert len({r.record_id for r in rows}) == 6
    texts = {(r.source_id, r.type): r.text for r in rows}
    assert texts["<urn:a>", "conversion"] == "A & B\nHead\nOne two three\nfour\nlink 3 < 4é"
    metadata = texts["<urn:a>", "metadata"]
    source = bytes(responses.first().block)
    for line in ("http-status: HTTP/1.1 200 OK", "http-header-x-a: b: c", f"source-block-digest: {warc.digest(source)}", "title: A & B", "links: 1"):
        assert line in metadata.split("\r\n")
    assert texts["<urn:b>", "conversion"] == ""
    assert texts["<urn:c>", "conversion"] == "no head"


def test_no_responses(responses):
    assert warc.build_derivatives(responses.where("false")).count() == 0


def chunked(data: bytes) -> bytes:
    parts = [data[i : i + 7] for i in range(0, len(data), 7)]
    return b"".join(b"%x;x=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\nTrailer: 1\r\n\r\n"


@pytest.mark.parametrize(
    ("headers", "encode"),
    [
        ("Transfer-Encoding: chunked", chunked),
        ("Content-Encoding: gzip", gzip.compress),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", lambda b: chunked(gzip.compress(b))),
        ("Content-Encoding: deflate", zlib.compress),
        ("Content-Encoding: deflate", lambda b: zlib.compress(b)[2:-4]),
        ("Content-Encoding: gzip", lambda b: b),
        ("Transfer-Encoding: chunked", lambda b: b),
    ],
)
def test_encoded_bodies_are_decoded(headers, encode):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + encode(PAGE.encode())
    metadata, conversion = warc.derivatives("<urn:a>", None, None, block)
    assert conversion[8] == "A & B\nHead\nOne two three\nfour\nlink 3 < 4"
    assert "title: A & B\r\nlinks: 1\r\n" in metadata[8]


@pytest.mark.parametrize("part", ["<a ", "<title>", "<title", "<p", "<a href=x", "<!--", "<script>", "</title "])
@pytest.mark.parametrize("end", ["", ">"])
def test_very_long_pages_take_one_pass(part, end):
    started = time.process_time()
    list(warc.derivatives("<urn:a>", None, None, (part * 500_000 + end).encode()))
    assert time.process_time() - started < 10
