"""Metadata and plain-text records derived from archived web responses.

Each WARC response record yields a ``metadata`` record with the page's title,
language, character set and outgoing links, and a ``conversion`` record with the
page's text.  Both refer to the response by its record id, target URI and date,
repeat its payload digest, and carry digests of their own blocks.  Record ids
are derived from the source's id, so a repeated run builds equal records.

Both also carry the response's other headers: WARC headers under their own names,
or as ``WARC-Source-...`` where the derived record has its own value, the HTTP
status line as ``HTTP-Status-Line`` and each HTTP header as ``HTTP-...``, a
repeated one with a number.  Transfer and content encodings are undone before
the page is read.

Defined cases: a response without a record id, block or HTTP head yields its
records all the same, with the missing headers left out and an empty text;
header names are compared without regard to case; repeated responses yield
repeated records.  A payload that is not in the encoding its headers name is read
as it stands, and of one that breaks off all that can be decoded.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAKS = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|section|article|header|footer|nav|title|blockquote|pre|hr)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
_LINK = re.compile(r"""<(a|img)\b[^>]*?\s(href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_LANGUAGE = re.compile(r"""<html\b[^>]*?\slang\s*=\s*["']?([\w-]+)""", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
_META_CHARSET = re.compile(rb"<meta\b[^<>]*?charset\s*=\s*[\"']?([\w-]+)", re.I)
_CHUNK = re.compile(rb"[ \t]*([0-9a-fA-F]+)[^\n]*\n")
_REFERRED = {"warc-record-id", "warc-date", "warc-target-uri", "warc-warcinfo-id"}
SCHEMA = T.StructType([T.StructField(n, t) for n, t in (
    ("source_id", T.StringType()), ("record_id", T.StringType()), ("record_type", T.StringType()),
    ("headers", T.MapType(T.StringType(), T.StringType())), ("block", T.BinaryType()))])


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, bytes]:
    """The HTTP head and the payload; a block without a head is all payload."""
    if not block.startswith(b"HTTP/"):
        return "", block
    head, _, payload = block.partition(b"\r\n\r\n")
    return head.decode("latin-1"), payload


def http_headers(head: str) -> list[tuple[str, str]]:
    """Names and values in order; a continued line belongs to the value before it."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head).splitlines()[1:]
    return [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]


def _unchunk(data: bytes) -> bytes:
    at, parts = 0, []
    while found := _CHUNK.match(data, at):
        size = int(found[1], 16)
        if not size:
            return b"".join(parts)
        parts.append(data[found.end():found.end() + size])
        at = found.end() + size
        at += 2 if data[at:at + 2] == b"\r\n" else data[at:at + 1] == b"\n"
    return b"".join(parts) if parts else data


def _inflate(data: bytes, window: int) -> bytes:
    parts, rest = [], data
    while rest:
        member = zlib.decompressobj(window)
        try:
            for at in range(0, len(rest), 1 << 16):
                parts.append(member.decompress(rest[at:at + (1 << 16)]))
                if member.eof:
                    break
        except zlib.error:
            break
        if not member.eof:
            break
        rest = member.unused_data + rest[at + (1 << 16):]
    return b"".join(parts)


def _unpack(data: bytes, codec: str) -> bytes:
    parts = []
    try:
        with pa.CompressedInputStream(pa.BufferReader(data), codec) as stream:
            while part := stream.read(1 << 16):
                parts.append(part)
    except OSError:
        pass
    return b"".join(parts)


def decoded_payload(payload: bytes, headers: list[tuple[str, str]]) -> bytes:
    """The payload without the transfer and content encodings that the HTTP headers name."""
    for header in ("transfer-encoding", "content-encoding"):
        codings = [c.strip().lower() for name, value in headers if name.lower() == header for c in value.split(",")]
        for coding in reversed(codings):
            if coding == "chunked":
                payload = _unchunk(payload)
            elif coding in ("gzip", "x-gzip"):
                payload = _inflate(payload, 31) or payload
            elif coding == "deflate":
                payload = _inflate(payload, 15) or _inflate(payload, -15) or payload
            elif coding in ("br", "zstd"):
                payload = _unpack(payload, {"br": "brotli"}.get(coding, coding)) or payload
    return payload


def source_headers(headers: dict[str, str], head: str, own: dict[str, str]) -> dict[str, str]:
    """What a derived record with the headers ``own`` repeats of its source's WARC and HTTP headers."""
    taken, found = {k.lower() for k in own}, {}
    for name, value in headers.items():
        if value is None or name.lower() in _REFERRED:
            continue
        clash = name.lower() in taken or name.lower().startswith("warc-segment")
        found["WARC-Source-" + re.sub("^warc-", "", name, flags=re.I) if clash else name] = value
    if head:
        found["HTTP-Status-Line"] = head.splitlines()[0]
    times: dict[str, int] = {}
    for name, value in http_headers(head):
        times[name.lower()] = n = times.get(name.lower(), 0) + 1
        found[f"HTTP-{name}" + (f"-{n}" if n > 1 else "")] = value
    return found


def page_text(page: str) -> str:
    """Visible text, one line per block element, without empty lines."""
    text = html.unescape(_TAG.sub("", _BREAKS.sub("\n", _HIDDEN.sub(" ", page))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def _join(base: str, link: str) -> str:
    try:
        return urljoin(base, link)
    except ValueError:
        return link


def page_facts(page: str, uri: str) -> list[tuple[str, str]]:
    """Title, language and outgoing links with the kind of element that holds them."""
    seen = _HIDDEN.sub(" ", page)
    facts = [(name, " ".join(html.unescape(found[1]).split())) for name, found in
             (("title", _TITLE.search(seen)), ("language", _LANGUAGE.search(seen))) if found]
    links = dict.fromkeys((_join(uri, html.unescape((a or b or c).strip())), tag.lower(), at.lower()) for tag, at, a, b, c in _LINK.findall(seen))
    return facts + [("outlink", f"{re.sub(r'\s', '%20', link)} {'L' if tag == 'a' else 'E'} {tag}/@{at}") for link, tag, at in links]


def derive(headers: dict[str, str], block: bytes) -> Iterator[tuple[str, str, dict[str, str], bytes]]:
    """Record id, type, headers and block of both derived records."""
    source = {k.lower(): v for k, v in headers.items() if v is not None}
    head, payload = split_response(block)
    content = decoded_payload(payload, http_headers(head))
    declared = _CHARSET.search(head) or _META_CHARSET.search(content) or _CHARSET.search(content[:2048].decode("latin-1"))
    charset = declared and (declared[1] if isinstance(declared[1], str) else declared[1].decode("latin-1"))
    try:
        page = content.decode(charset or "utf-8", "replace")
    except LookupError:
        page = content.decode("utf-8", "replace")
    uri, payload_digest = source.get("warc-target-uri", ""), source.get("warc-payload-digest") or digest(payload)
    facts = [("charset", charset.lower())] if charset else []
    fields = "".join(f"{k}: {v}\r\n" for k, v in [*facts, *page_facts(page, uri), ("source-payload-digest", payload_digest)])
    for kind, media, body in (("metadata", "application/warc-fields", fields.encode()),
                              ("conversion", "text/plain; charset=utf-8", page_text(page).encode("utf-8", "replace"))):
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source.get('warc-record-id', payload_digest) + kind)}>"
        own = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Date": source.get("warc-date"), "WARC-Target-URI": uri or None,
               "WARC-Refers-To": source.get("warc-record-id"), "WARC-Refers-To-Target-URI": uri or None,
               "WARC-Refers-To-Date": source.get("warc-date"), "WARC-Warcinfo-ID": source.get("warc-warcinfo-id"),
               "WARC-Payload-Digest": payload_digest, "WARC-Block-Digest": digest(body), "Content-Type": media, "Content-Length": str(len(body))}
        others = {k: v for k, v in headers.items() if k.lower() != "warc-payload-digest"}
        yield name, kind, {k: v for k, v in own.items() if v is not None} | source_headers(others, head, own), body


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two rows per response: source_id, record_id, record_type, headers and block.

    Needs ``headers`` (map of WARC header names to values) and ``block``
    (binary: HTTP head and payload, as archived).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for headers, block in zip(part.column("headers").to_pylist(), part.column("block").to_pylist(), strict=True):
                    named = dict(headers or [])
                    source = next((v for k, v in named.items() if k.lower() == "warc-record-id"), None)
                    rows += [(source, name, kind, list(own.items()), body) for name, kind, own, body in derive(named, block or b"")]
                kinds = (pa.string(), pa.string(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], SCHEMA.names)

    return responses.select("headers", "block").mapInArrow(run, SCHEMA)


def record_bytes(records: DataFrame) -> DataFrame:
    """Adds ``record``, the record as it stands in a WARC file."""
    head = F.array_join(F.transform(F.map_entries("headers"), lambda e: F.concat(e["key"], F.lit(": "), e["value"])), "\r\n")
    return records.withColumn("record", F.concat(F.encode(F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n\r\n")), "UTF-8"),
                                                 F.col("block"), F.encode(F.lit("\r\n\r\n"), "UTF-8")))
