"""Derived WARC records: plain text and metadata of archived web responses.

Every response yields a ``metadata`` record with its HTTP status, headers and digests and, when
it holds text, a ``conversion`` record with its plain text.  Both name the response they refer
to.  Identifiers derive from the response's and its content, so a task that runs again writes the same records.

Transfer and content encodings are undone before the text is read; digests are those of the stored
bytes.  A payload that doesn't have the encoding its headers name was stored decoded and is read as
it is.  One in an encoding that can't be undone here, such as ``br``, yields no ``conversion`` record.

A response without a block has an empty one.  HTML that is broken is read as browsers do, as far
as the standard parser goes.  Exact copies of a response are one, and responses that share an identifier
but differ yield records of their own, so no two records have the same identifier.  Columns other than
those named play no part; an empty table gives an empty one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.session import staged

HIDDEN = {"script", "style", "noscript", "template", "head"}
BREAKS = {"address", "article", "blockquote", "br", "dd", "div", "dt", "footer", "h1", "h2", "h3", "h4", "h5", "h6"} | {
    "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "td", "th", "tr", "ul"
}
CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.IGNORECASE)
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
NEW_LINE = "\r\n"
RECORD_SCHEMA = (
    "source_id string, record_id string, type string, target_uri string, refers_to string, block_digest string, record binary"
)


class _Text(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.hidden: list[str] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "body":
            self.hidden.clear()  # a head that was never closed
        elif tag in BREAKS:
            self.parts.append("\n")

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            del self.hidden[self.hidden.index(tag) :]
        elif tag in BREAKS:
            self.parts.append("\n")

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)


def plain_text(html: str) -> str:
    """The visible text, one line per block, with runs of blanks as one."""
    parser = _Text()
    parser.feed(html)
    parser.close()
    lines = (" ".join(line.split()) for line in "".join(parser.parts).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and payload of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split(NEW_LINE)
    headers = [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines)]
    return status, headers, payload


def unchunked(data: bytes) -> bytes:
    """The content of a chunked body, as far as its chunks go."""
    parts, place = [], 0
    while size := CHUNK_SIZE.match(data, place):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(data[size.end() : size.end() + length])
        place = size.end() + length + 2
    return b"".join(parts) if parts else data


def inflated(data: bytes, bits: int) -> bytes:
    """The content of compressed ``data``, as far as it can be read; nothing if it isn't compressed."""
    parts = []
    try:
        while data:
            stream = zlib.decompressobj(bits)
            for start in range(0, len(data), 65_536):
                parts.append(stream.decompress(data[start : start + 65_536]))
                if stream.eof:
                    break
            data = stream.unused_data + data[start + 65_536 :]
    except zlib.error:
        pass
    return b"".join(parts)


def decoded(headers: list[tuple[str, str]], payload: bytes) -> bytes | None:
    """``payload`` without the encodings that the headers name, the last applied undone first; None for unknown ones."""
    for header in ("transfer-encoding", "content-encoding"):
        codings = ",".join(value for name, value in headers if name.lower() == header).lower().split(",")
        for coding in (c.strip() for c in reversed(codings)):
            if coding == "chunked":
                payload = unchunked(payload)
            elif coding in ("gzip", "x-gzip"):
                payload = inflated(payload, 31) if payload.startswith(b"\x1f\x8b") else payload
            elif coding == "deflate":  # with its header or, from some servers, without
                payload = inflated(payload, 15) or inflated(payload, -15) or payload
            elif coding == "zstd":
                if payload.startswith(zstandard.FRAME_HEADER):
                    try:
                        payload = zstandard.ZstdDecompressor().stream_reader(payload, read_across_frames=True).read()
                    except zstandard.ZstdError:
                        return None
            elif coding not in ("", "identity"):
                return None
    return payload


def serialise(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """A WARC 1.1 record without the two empty lines that end it."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers if value), f"Content-Length: {len(block)}"]
    return (NEW_LINE.join(lines) + NEW_LINE * 2).encode() + block


def derived(source_id: str, target_uri: str, date: str, block: bytes) -> Iterator[tuple]:
    """The rows of ``RECORD_SCHEMA`` that one response yields."""
    status, http_headers, payload = split_response(block)
    kind = next((value for name, value in http_headers if name.lower() == "content-type"), "")
    fields = [("http-status", status), *((f"http-header-{name.lower()}", value) for name, value in http_headers)]
    fields += [("source-block-digest", digest(block)), ("source-payload-digest", digest(payload))]
    metadata = "".join(f"{name}: {value}{NEW_LINE}" for name, value in fields).encode()
    blocks = [("metadata", "application/warc-fields", metadata)]
    if re.match(r"text/|application/xhtml", kind, re.IGNORECASE) and (content := decoded(http_headers, payload)) is not None:
        charset = (CHARSET.search(kind) or CHARSET.search("charset=utf-8"))[1]
        try:
            body = content.decode(charset, errors="replace")
        except LookupError:  # a charset nobody knows
            body = content.decode("utf-8", errors="replace")
        text = plain_text(body) if "html" in kind.lower() else body
        blocks.append(("conversion", "text/plain; charset=utf-8", text.encode()))
    source = " ".join([source_id, target_uri, date, digest(block)])
    for record_type, content_type, data in blocks:
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {record_type}')}>"
        headers = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", date),
            ("WARC-Target-URI", target_uri),
            ("WARC-Refers-To", source_id),
            ("WARC-Block-Digest", digest(data)),
            ("Content-Type", content_type),
        ]
        yield source_id, record_id, record_type, target_uri, source_id, digest(data), serialise(headers, data)


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of ``responses``.

    These have ``record_id``, ``target_uri``, ``date`` (strings) and ``block`` (the HTTP response).
    """

    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.iloc[start : start + 500].itertuples(index=False, name=None)
                yield pd.DataFrame([record for row in rows for record in derived(*row)], columns=names)

    empty = F.lit("")
    rows = responses.select(
        *[F.coalesce(c, empty).alias(c) for c in ("record_id", "target_uri", "date")],
        F.coalesce("block", empty.cast("binary")).alias("block"),
    )
    return without_copies(rows).mapInPandas(derive, RECORD_SCHEMA)


def without_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with one of each; only those that share their identifier are shuffled."""
    counts = rows.groupBy("record_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = staged(counts.where("n > 1").select("record_id"), "archive_records")
    if repeated.isEmpty():
        return rows
    return rows.join(repeated, "record_id", "left_anti").unionByName(rows.join(repeated, "record_id", "left_semi").distinct())


def write_records(records: DataFrame, folder: str) -> None:
    """WARC files in ``folder``, one per partition, each record closed by two empty lines."""
    records.select(F.col("record").cast("string")).write.option("lineSep", NEW_LINE * 2).text(folder)
