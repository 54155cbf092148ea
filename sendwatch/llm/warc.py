"""WARC derivatives: a metadata and a plain-text conversion record for every response record.

Both refer to their response by its record id and carry its target URI and date. The metadata record
keeps the response's HTTP headers and digests, and the title and number of links of the page; the
conversion record holds the text. Record ids are made from the source's id, so repeating a lost task
gives the same records.

Each response is converted where it lies, without a shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNSEEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)")
BREAKS = re.compile(r"(?i)</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|main|title|blockquote|pre|hr)\b[^>]*>")
TAGS = re.compile(r"</?[a-zA-Z!?][^>]*>")
TITLE_START = re.compile(r"(?i)<title\b[^>]*>")
TITLE_END = re.compile(r"(?i)</title\s*>")
ANCHORS = re.compile(r"(?i)<a\b[^>]*>")
HREF = re.compile(r"(?i)\bhref\s*=")
CHARSET = re.compile(r"(?i)charset\s*=\s*[\"']?([\w.:-]+)")
DERIVED = (
    "source_id STRING, type STRING, record_id STRING, refers_to STRING, target_uri STRING, date STRING, "
    "content_type STRING, block_digest STRING, text STRING, record BINARY"
)


def digest(data: bytes) -> str:
    """A WARC digest: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def closed_part(page: str) -> int:
    """Where the last tag can end. Tags are searched only up to there, so every ``<`` finds its ``>``
    and a search takes one pass, however many tags a page leaves open."""
    return page.rfind(">") + 1


def plain_text(page: str) -> str:
    """The text a reader of the page sees, one line per block element, without empty lines."""
    text = UNSEEN.sub(" ", page)
    end = closed_part(text)
    text = TAGS.sub("", BREAKS.sub("\n", text[:end])) + text[end:]
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def page_title(page: str) -> str:
    """The text of the first title; empty if there is none or it has no end."""
    start = TITLE_START.search(page, 0, closed_part(page))
    end = TITLE_END.search(page, start.end()) if start else None
    return plain_text(page[start.end() : end.start()]) if end else ""


def count_links(page: str) -> int:
    return sum(HREF.search(anchor[0]) is not None for anchor in ANCHORS.finditer(page, 0, closed_part(page)))


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response; a block without a head is all body."""
    if not block.startswith(b"HTTP/"):
        return "", [], block
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = (line.partition(":") for line in lines if ":" in line)
    return status, [(name.strip(), value.strip()) for name, _, value in headers], body


def joined_chunks(body: bytes) -> bytes:
    """The content of a chunked body; what follows a damaged chunk size is left out."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            break
        if size <= 0:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(parts)


def inflated(body: bytes, window: int) -> bytes:
    """The content of a compressed body, as far as it is intact; the body itself if nothing is."""
    inflate = zlib.decompressobj(window)
    parts = []
    try:
        for at in range(0, len(body), 1 << 16):
            parts.append(inflate.decompress(body[at : at + (1 << 16)]))
    except zlib.error:
        pass
    return b"".join(parts) or body


def content_of(body: bytes, headers: list[tuple[str, str]]) -> bytes:
    """The body without its transfer and content encodings. Encodings other than chunked, gzip and
    deflate are left as they are, and so are bodies that were stored decoded under their old headers."""
    named = {name.lower(): value.lower() for name, value in headers}
    if "chunked" in named.get("transfer-encoding", ""):
        body = joined_chunks(body) or body
    for encoding in reversed(named.get("content-encoding", "").split(",")):
        if encoding.strip() in ("gzip", "x-gzip") and body[:2] == b"\x1f\x8b":
            body = inflated(body, 16 + zlib.MAX_WBITS)
        elif encoding.strip() == "deflate":
            wrapped = len(body) > 1 and body[0] & 15 == 8 and int.from_bytes(body[:2], "big") % 31 == 0
            body = inflated(body, zlib.MAX_WBITS if wrapped else -zlib.MAX_WBITS)
    return body


def decoded(body: bytes, headers: list[tuple[str, str]]) -> str:
    """The body as text, in the charset that the headers name, else UTF-8."""
    named = next((m[1] for name, value in headers if name.lower() == "content-type" and (m := CHARSET.search(value))), "utf-8")
    try:
        return body.decode(named, "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def record(fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    """A WARC record; fields without a value are left out, and line breaks in values become spaces."""
    lines = [f"{name}: {' '.join(value.splitlines())}\r\n" for name, value in fields if value is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + f"Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def derivatives(source_id: str, uri: str | None, date: str | None, block: bytes) -> Iterator[tuple]:
    """The metadata and the conversion record of one response, as rows of ``DERIVED``."""
    status, headers, body = split_response(block)
    page = decoded(content_of(body, headers), headers)
    text = plain_text(page)
    facts = [
        ("http-status", status),
        *((f"http-header-{name.lower()}", value) for name, value in headers),
        ("source-block-digest", digest(block)),
        ("source-payload-digest", digest(body)),
        ("title", page_title(page)),
        ("links", str(count_links(page))),
    ]
    metadata = "".join(f"{name}: {' '.join(value.splitlines())}\r\n" for name, value in facts)
    for kind, content_type, content in (("metadata", "application/warc-fields", metadata), ("conversion", "text/plain; charset=utf-8", text)):
        data = content.encode()
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {source_id}')}>"
        fields = [
            ("WARC-Type", kind),
            ("WARC-Record-ID", record_id),
            ("WARC-Refers-To", source_id),
            ("WARC-Target-URI", uri),
            ("WARC-Date", date),
            ("WARC-Block-Digest", digest(data)),
            ("Content-Type", content_type),
        ]
        yield source_id, kind, record_id, source_id, uri, date, content_type, digest(data), content, record(fields, data)


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two rows for every response: its ``metadata`` and its ``conversion`` record.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (text) and ``block`` (the HTTP response
    as bytes); other columns are ignored. A null block counts as empty, null URIs and dates are left
    out of the records, and rows without a record id have nothing to refer to and are skipped.
    Repeated rows give repeated records. ``record`` is the whole WARC record, ready to be written
    one after the other.
    """
    names = [field.split()[0] for field in DERIVED.split(", ")]
    kinds = [pa.binary() if name == "record" else pa.string() for name in names]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = zip(*(c.to_pylist() for c in batch.slice(at, 500).columns))
                derived = list(zip(*(d for i, uri, date, block in rows for d in derivatives(i, uri, date, block or b""))))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(derived, kinds)], names)

    wanted = responses.where(F.col("record_id").isNotNull())
    return wanted.select("record_id", "target_uri", "date", F.col("block").cast("binary")).mapInArrow(run, DERIVED)
