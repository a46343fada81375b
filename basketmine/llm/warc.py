"""Derived WARC records: metadata and plain text of archived web responses.

Each response record gives two records that refer to it: a ``metadata`` record with the
fields of the HTTP response, the title and all other WARC fields of the source, digests
included, and a ``conversion`` record with the page's visible text. Their ids are derived from
the source's id, so a task that runs again writes the same records, and the metadata names its
conversion record.

Chunked, gzip and deflate bodies are decoded first. Images and other content that is no text,
and bodies in other encodings, get a metadata record alone. Records of other types give
nothing. A response with null content gives an empty text and no HTTP fields; one without a
blank line after its HTTP header is read as header alone; without a content type it is HTML.
Repeated records give repeated results; other columns are not read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmine.llm.html import text_blocks

_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
# WARC header fields of a source that its derived records keep as they are.
KEPT_FIELDS = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Warcinfo-ID")
# Fields that describe the source record itself; they are not carried over.
OWN_FIELDS = frozenset(("WARC-Type", "WARC-Record-ID", "Content-Type", "Content-Length"))
_MARKUP = re.compile(r"text/html|application/xhtml\+xml|$", re.I)
_TEXT = re.compile(r"text/|application/(?:[\w.-]+\+)?(?:json|xml)\b", re.I)
_CHUNK = re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n")


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _joined_chunks(body: bytes) -> bytes:
    """The content of a chunked body. Some archives store it joined already; then it stays."""
    at, chunks = 0, []
    while size := _CHUNK.match(body, at):
        end = size.end() + int(size[1], 16)
        chunks.append(body[size.end():end])
        if end == size.end() or end >= len(body):
            return b"".join(chunks)
        at = end + 2
    return body


def _inflated(body: bytes) -> bytes:
    """The content of a gzip or deflate body, as far as it goes. One that is stored
    decompressed already stays."""
    for bits in (47, -15):
        parts, rest = [], body
        try:
            while rest:
                stream = zlib.decompressobj(bits)
                parts.append(stream.decompress(rest))
                rest = stream.unused_data
        except zlib.error:
            if not parts:
                continue
        return b"".join(parts)
    return body


def _response(content: bytes) -> tuple[list[tuple[str, str]], str | None]:
    """HTTP status and header fields, and the visible text's source, null if there is none."""
    head, _, body = content.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    fields = [("http-status", " ".join(status.split()[1:2]))] if status else []
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            fields.append((f"http-{name.strip().lower()}", value.strip()))
    known = dict(fields)
    kind = known.get("http-content-type", "")
    if "chunked" in known.get("http-transfer-encoding", "").lower():
        body = _joined_chunks(body)
    for encoding in reversed(known.get("http-content-encoding", "").lower().split(",")):
        if encoding.strip() in ("gzip", "x-gzip", "deflate"):
            body = _inflated(body)
        elif encoding.strip() not in ("", "identity"):
            return fields, None
    if not (_MARKUP.match(kind) or _TEXT.match(kind)):
        return fields, None
    charset = _CHARSET.search(kind)
    try:
        return fields, body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return fields, body.decode("utf-8", "replace")


def _derive(source: dict[str, str], content: bytes | None) -> Iterator[tuple[dict, str]]:
    fields, page = _response(content or b"")
    title, text = "", page
    if page is not None and _MARKUP.match(dict(fields).get("http-content-type", "")):
        blocks = [(place.split("/"), text) for place, text, _ in text_blocks(page, inline_chrome=False)]
        title = next((text for place, text in blocks if "title" in place), "")
        text = "\n".join(text for place, text in blocks
                         if "!head" not in place and "title" not in place)
    origin = source.get("WARC-Record-ID", "")
    name = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin}#{kind}')}>"
            for kind in ("metadata", "conversion")}
    described = [*fields, ("title", title),
                 *([] if text is None else [("conversion-record", name["conversion"])]),
                 *((f"source-{field.lower()}", value) for field, value in source.items()
                   if value is not None and field not in OWN_FIELDS and field not in KEPT_FIELDS)]
    notes = "".join(f"{key}: {value}\r\n" for key, value in described)
    for kind, mime, body in (("metadata", "application/warc-fields", notes),
                             ("conversion", "text/plain; charset=utf-8", text)):
        if body is None:
            continue
        block = body.encode("utf-8", "replace")
        yield {"WARC-Type": kind, "WARC-Record-ID": name[kind], "WARC-Refers-To": origin,
               **{k: source[k] for k in KEPT_FIELDS if source.get(k) is not None},
               "Content-Type": mime, "WARC-Block-Digest": _digest(block),
               "Content-Length": str(len(block))}, block.decode()


def derive_records(records: DataFrame, headers_col: str = "headers",
                   content_col: str = "content") -> DataFrame:
    """Metadata and conversion records of all responses, as ``headers`` (a map) and
    ``content``. The input has a map of WARC fields and the record's binary block."""
    responses = records.where(F.lower(F.col(headers_col)["WARC-Type"]) == "response").select(
        F.col(headers_col), F.col(content_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.map_(pa.string(), pa.string())
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                made = [r for source, content in zip(part.column(0).to_pylist(),
                                                     part.column(1).to_pylist())
                        for r in _derive(dict(source), content)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([list(h.items()) for h, _ in made], kind),
                     pa.array([c for _, c in made], pa.string())], ["headers", "content"])

    return responses.mapInArrow(run, "headers map<string,string>, content string")


def warc_text(headers: Column, content: Column) -> Column:
    """A record as it stands in a WARC file, without the two line ends that close it."""
    lines = F.transform(F.map_entries(headers), lambda e: F.concat(e["key"], F.lit(": "), e["value"]))
    return F.concat(F.lit("WARC/1.1\r\n"), F.array_join(lines, "\r\n"), F.lit("\r\n\r\n"), content)


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files, one for each task."""
    (records.select(warc_text(F.col("headers"), F.col("content")))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))
