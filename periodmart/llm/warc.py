"""Derive metadata and plain-text records from the responses of a web crawl.

Each response gives a ``metadata`` record, with its HTTP headers and facts
about the page, and a ``conversion`` record with the page's text.  Both refer
to the response and to each other.
"""

from __future__ import annotations

import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content a reader doesn't see.
HIDDEN = ("script", "style", "noscript", "template", "svg", "head")
#: Elements that stand on lines of their own.
BLOCKS = {
    "p", "div", "li", "ul", "ol", "tr", "table", "h1", "h2", "h3", "h4", "h5", "h6", "section", "article",
    "nav", "header", "footer", "blockquote", "pre", "br",
}
TAG = re.compile(r"<(?:(!--)|(/?)([a-zA-Z][a-zA-Z0-9]*)|[/!?])")
CLOSING = {name: re.compile(rf"</{name}(?![\w-])", re.I) for name in (*HIDDEN, "title")}
TITLE = re.compile(r"<title(?![\w-])", re.I)
#: Numeric character references too long to name a character.
ENDLESS = re.compile(r"&#[0-9]{20,};?")
CHUNK = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
LENGTH = re.compile("[0-9]{1,18}")
STEP = 1 << 16
CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)

RECORD = (
    "struct<warc_type: string, record_id: string, refers_to: string, target_uri: string, date: string,"
    " source_digest: string, source_headers: string, block_digest: string, content: string, record: string>"
)


def headers(block: bytes) -> dict[str, str]:
    """Header fields by lower-case name; a repeated one keeps all its values."""
    fields: dict[str, str] = {}
    for line in re.sub(rb"\r?\n[ \t]+", b" ", block).splitlines()[1:]:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            key, value = name.strip().lower(), value.strip()
            fields[key] = f"{fields[key]}, {value}" if key in fields else value
    return fields


def visible(page: str) -> Iterator[str]:
    """The parts of a page outside its tags, comments and hidden elements, with
    a line break for each tag of a block.

    One pass, whatever the page holds: an open comment hides the rest, a tag
    without an end is text, and so is what follows a hidden element that is
    never closed.
    """
    at, unclosed = 0, set()
    while tag := TAG.search(page, at):
        yield page[at : tag.start()]
        comment, closing, name = tag.groups()
        at = page.find("-->" if comment else ">", tag.end())
        if at < 0:
            if not comment:
                yield page[tag.start() :]
            return
        at += 3 if comment else 1
        name = (name or "").lower()
        if name in BLOCKS:
            yield "\n"
        elif name in HIDDEN and not closing and name not in unclosed:
            if end := CLOSING[name].search(page, at):
                yield " "
                at = end.start()
            else:
                unclosed.add(name)
    yield page[at:]


def unescaped(text: str) -> str:
    return html.unescape(ENDLESS.sub("\ufffd", text))


def plain_text(page: str) -> str:
    """Visible text of a page, a line for each block."""
    text = unescaped("".join(visible(page)))
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n"))))


def page_title(page: str) -> str | None:
    """Content of the first title element; None without a whole one."""
    opening = TITLE.search(page)
    start = page.find(">", opening.end()) + 1 if opening else 0
    closing = CLOSING["title"].search(page, start) if start else None
    return " ".join(unescaped(page[start : closing.start()]).split()) if closing else None


def joined_chunks(body: bytes) -> bytes:
    """A body without the size lines of chunked transfer; as it is if it has
    none.  Of a body that breaks off, what is there."""
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            break
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) if parts or CHUNK.match(body) else body


def inflated(body: bytes) -> bytes:
    """A gzip or deflate body unpacked, up to where it is damaged; as it is if
    it isn't packed."""
    for form in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        parts, at, unpack = [], 0, zlib.decompressobj(form)
        # In steps, so that damage costs only what follows it.
        while at < len(body):
            step = body[at : at + STEP]
            try:
                parts.append(unpack.decompress(step))
            except zlib.error:
                break
            at += len(step) - len(unpack.unused_data)
            if unpack.eof:
                unpack = zlib.decompressobj(form)
        if any(parts):
            return b"".join(parts)
    return body


def content_of(payload: bytes, fields: dict[str, str]) -> bytes:
    """The page's bytes without the codings that the HTTP headers name.  A body
    in another coding than gzip and deflate is empty, unless it is text."""
    if "chunked" in fields.get("transfer-encoding", "").lower():
        payload = joined_chunks(payload)
    for coding in reversed(fields.get("content-encoding", "").lower().split(",")):
        if coding.strip() in ("gzip", "x-gzip", "deflate"):
            payload = inflated(payload)
        elif coding.strip() not in ("", "identity") and b"\0" in payload:
            payload = b""
    return payload


def _record(kind: str, own_id: str, other_id: str, source: dict[str, str], http: str, content: str) -> dict:
    body = content.encode()
    digest = "sha256:" + hashlib.sha256(body).hexdigest()
    types = {"metadata": "application/warc-fields", "conversion": "text/plain"}
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": own_id,
        "WARC-Refers-To": source.get("warc-record-id"),
        "WARC-Concurrent-To": other_id,
        "WARC-Target-URI": source.get("warc-target-uri"),
        "WARC-Date": source.get("warc-date"),
        "WARC-Block-Digest": digest,
        "Content-Type": types[kind],
        "Content-Length": str(len(body)),
    }
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    return {
        "warc_type": kind, "record_id": own_id, "refers_to": source.get("warc-record-id"),
        "target_uri": source.get("warc-target-uri"), "date": source.get("warc-date"),
        "source_digest": source.get("warc-payload-digest"), "source_headers": http, "block_digest": digest,
        "content": content, "record": "\r\n".join(["WARC/1.1", *lines, "", content, ""]),
    }


def derivatives(response: bytes | None) -> list[dict]:
    """The two records of one response record; none for null or other types."""
    if response is None:
        return []
    head, _, block = response.partition(b"\r\n\r\n")
    source = headers(head)
    if source.get("warc-type") != "response":
        return []
    if LENGTH.fullmatch(source.get("content-length", "")):
        block = block[: int(source["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    fields = headers(http)
    body = content_of(payload, fields)
    named = CHARSET.search(fields.get("content-type", "")) or CHARSET.search(body[:2048].decode("latin-1"))
    try:
        page = body.decode(named[1] if named else "utf-8", "replace")
    except (LookupError, ValueError):
        page = body.decode("utf-8", "replace")
    text = plain_text(page)
    whole = hashlib.sha256(response).hexdigest()
    first, second = (f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{whole} {kind}')}>" for kind in ("metadata", "conversion"))
    said = source.get("warc-payload-digest")
    facts = {
        "http-status": " ".join(http.split(b"\r\n")[0].decode("utf-8", "replace").split()[1:2]),
        **{f"http-{k}": v for k, v in fields.items()},
        "payload-digest": said,
        "payload-digest-holds": said and said.startswith("sha256:") and str(said[7:] == hashlib.sha256(payload).hexdigest()).lower(),
        "title": page_title(page),
        "text-length": str(len(text)),
    }
    content = "".join(f"{k}: {v}\r\n" for k, v in facts.items() if v)
    http_text = http.decode("utf-8", "replace")
    return [_record("metadata", first, second, source, http_text, content), _record("conversion", second, first, source, http_text, text)]


def derive(responses: DataFrame, name: str = "record") -> DataFrame:
    """Metadata and conversion records of a table of WARC response records.

    The column ``name`` holds each record's bytes; others are ignored.  Null
    and other records give none, an empty page gives an empty text, and
    repeated responses give repeated records.  The time a page takes grows with
    its length only, however broken its tags are.  ``record`` is the whole new
    record without its last line break.
    """

    def convert(records: pa.Array) -> pa.Array:
        return pa.array([derivatives(r) for r in records.to_pylist()], convert_type)

    text = pa.string()
    names = [x.split(":")[0].strip() for x in RECORD[len("struct<") : -1].split(",")]
    convert_type = pa.list_(pa.struct([(n, text) for n in names]))
    column = F.arrow_udf(convert, f"array<{RECORD}>").asNondeterministic()
    return responses.select(F.explode(column(F.col(name))).alias("r")).select("r.*")


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as gzip-compressed WARC files, one per task."""
    records.select("record").write.text(path, compression="gzip", lineSep="\r\n")
