"""Derivatives of web archives: metadata and plain-text conversion records for archived responses.

Each response gives a ``metadata`` record (HTTP status and headers, title and links, as JSON) and, if
it holds text, a ``conversion`` record with that text. Headers are a JSON list with an object for each
one, so repeated headers and their order are kept. Both refer to the response by its record id and
carry its target, date and digests, so they can be kept in files of their own.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.html_text import blocks

SCHEMA = "warc_type string, record_id string, refers_to string, target_uri string, fields map<string,string>, block string"
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


Fields = list[tuple[str, str]]


def read_fields(head: bytes) -> tuple[str, Fields]:
    """First line and named fields of a record or HTTP head, in order; continued lines are joined."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines()
    pairs = (line.partition(":") for line in lines[1:] if ":" in line)
    return (lines[0] if lines else ""), [(name.strip(), value.strip()) for name, _, value in pairs]


def _value(fields: Fields, name: str) -> str | None:
    """The last value of a field, whatever the case of its name."""
    return next((v for n, v in reversed(fields) if n.lower() == name.lower()), None)


def _split(data: bytes) -> tuple[bytes, bytes]:
    """What comes before and after the first empty line."""
    m = re.search(rb"\r?\n\r?\n", data)
    return (data[: m.start()], data[m.end() :]) if m else (data, b"")


def _inflated(body: bytes, wbits: int = 47) -> bytes | None:
    """All compressed members of a body, None if it has none. What follows them and isn't compressed is padding."""
    members = []
    while body:
        inflate = zlib.decompressobj(wbits=wbits)
        try:
            members.append(inflate.decompress(body))
        except zlib.error:
            break
        body = inflate.unused_data
    return b"".join(members) if members else None


def _is_text(body: bytes) -> bool:
    """Whether a body can be read as it stands, as archives store it that keep the header of a decoded one."""
    try:
        return not re.search(r"[\x00-\x08\x0e-\x1f]", body.decode())
    except UnicodeDecodeError:
        return False


def _payload(headers: Fields, body: bytes) -> bytes | None:
    """The body without transfer and content encoding, None if it can't be decoded."""
    if (_value(headers, "transfer-encoding") or "").lower() == "chunked":
        joined, at = [], 0
        while m := re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n").match(body, at):
            at = m.end() + int(m[1], 16)
            joined.append(body[m.end() : at])
        body = b"".join(joined) or body
    codings = re.findall(r"[^\s,]+", (_value(headers, "content-encoding") or "").lower())
    for coding in reversed(codings):
        if coding == "identity" or not body:
            continue
        found = None
        if coding in ("gzip", "x-gzip", "deflate"):
            found = _inflated(body)
            if found is None and coding == "deflate":
                found = _inflated(body, -15)  # without the header that the standard asks for
        if found is None:
            return body if _is_text(body) else None
        body = found
    return body


def _decoded(data: bytes, content_type: str) -> str:
    """Text in the charset of the header, else of the markup, else UTF-8."""
    named = re.search(r"charset\s*=\s*[\"']?([\w.:-]+)", content_type, re.I)
    declared = re.search(rb"<(?:meta\b[^>]*?\bcharset|\?xml\b[^>]*?\bencoding)\s*=\s*[\"']?\s*([\w.:-]+)", data, re.I)
    for charset in (named and named[1], declared and declared[1].decode("ascii", "replace")):
        if charset:
            try:
                return data.decode(charset, "replace")
            except (LookupError, ValueError):
                continue
    return data.decode("utf-8", "replace")


def _derived(kind: str, source: Fields, content_type: str, block: str) -> dict[str, object]:
    data, refers_to = block.encode(), _value(source, "WARC-Record-ID") or ""
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to}')}>"
    kept = {
        "WARC-Target-URI": _value(source, "WARC-Target-URI"),
        "WARC-Date": _value(source, "WARC-Date"),
        "WARC-Refers-To": refers_to,
        "WARC-Refers-To-Block-Digest": _value(source, "WARC-Block-Digest"),
        "WARC-Refers-To-Payload-Digest": _value(source, "WARC-Payload-Digest"),
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode(),
        "Content-Type": content_type,
        "Content-Length": str(len(data)),
    }
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_id} | {k: v for k, v in kept.items() if v is not None}
    return {
        "warc_type": kind,
        "record_id": record_id,
        "refers_to": refers_to,
        "target_uri": _value(source, "WARC-Target-URI"),
        "fields": fields,
        "block": block,
    }


def derivatives(record: bytes | None) -> list[dict[str, object]]:
    """Records derived from one archived record; none unless it is a response."""
    head, rest = _split(record or b"")
    version, source = read_fields(head)
    if not version.startswith("WARC/") or (_value(source, "WARC-Type") or "").lower() != "response":
        return []
    size = _value(source, "Content-Length") or ""
    http, body = _split(rest[: int(size)] if size.isdigit() else rest)
    status, headers = read_fields(http)
    content_type = _value(headers, "content-type")
    content_type = "text/html" if content_type is None else content_type
    text = None
    if content_type.lower().startswith(("text/", "application/xhtml")):
        data = _payload(headers, body)
        text = None if data is None else _decoded(data, content_type)
    is_page = text is not None and "html" in content_type.lower()
    title = TITLE.search(text) if is_page else None
    links = [html.unescape("".join(m)) for m in LINK.findall(text)] if is_page else []
    about = {
        "status": status,
        "headers": [{name: value} for name, value in headers],
        "source": [{name: value} for name, value in source],
        "title": " ".join(html.unescape(title[1]).split()) if title else None,
        "links": links,
    }
    found = [_derived("metadata", source, "application/json", json.dumps(about, ensure_ascii=False))]
    if text is not None:
        plain = "\n".join(b.text for b in blocks(text)) if is_page else text
        found.append(_derived("conversion", source, "text/plain; charset=utf-8", plain))
    return found


def derive(responses: DataFrame, key: str, record: str = "record") -> DataFrame:
    """Derived records of every archived record in the binary column ``record``, with its ``key``.

    Each row is one whole record: header, empty line, block. Nulls, records of another type and data
    that isn't a record give no rows; an empty body gives an empty conversion, and one that can't be decoded none. Repeated rows give
    repeated records with equal ids. ``key`` is a long column.
    """

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["key", *(c.split()[0] for c in SCHEMA.split(", "))]
        for batch in batches:
            rows = [{"key": k} | r for k, data in zip(batch["key"], batch["record"]) for r in derivatives(data)]
            yield pd.DataFrame(rows, columns=columns)

    return (
        responses.select(F.col(key).cast("long").alias("key"), F.col(record).alias("record"))
        .mapInPandas(convert, f"key long, {SCHEMA}")
        .withColumnRenamed("key", key)
    )


def record_text() -> Column:
    """A derived record as it stands in a file, but for its last line end."""
    lines = F.transform(F.map_entries("fields"), lambda f: F.concat(f.key, F.lit(": "), f.value))
    return F.concat(F.lit("WARC/1.1\r\n"), F.array_join(lines, "\r\n"), F.lit("\r\n\r\n"), F.col("block"), F.lit("\r\n"))


def write_records(records: DataFrame, path: str) -> None:
    """Write derived records as compressed WARC files below ``path``."""
    records.select(record_text()).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)
