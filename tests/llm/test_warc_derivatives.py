"""Archived responses with repeated headers and compressed bodies. All records are made up."""

from __future__ import annotations

import gzip
import json
import zlib

from sensorframe.llm import warc_derivatives


def test_repeated_headers_and_all_compressed_members_are_kept():
    body = b"".join(gzip.compress(part) for part in (b"<p>first", b" second", b" third</p>")) + b"\0\0"
    http = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nContent-Encoding: gzip\r\nSet-Cookie: b=2\r\n\r\n" + body
    head = (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Concurrent-To: <urn:uuid:2>\r\n"
        f"WARC-Concurrent-To: <urn:uuid:3>\r\nContent-Length: {len(http)}\r\n\r\n"
    )
    metadata, conversion = warc_derivatives.derivatives(head.encode() + http + b"\r\n\r\n")
    about = json.loads(metadata["block"])
    assert about["headers"] == [{"Set-Cookie": "a=1"}, {"Content-Encoding": "gzip"}, {"Set-Cookie": "b=2"}]
    assert [f["WARC-Concurrent-To"] for f in about["source"] if "WARC-Concurrent-To" in f] == ["<urn:uuid:2>", "<urn:uuid:3>"]
    assert conversion["block"] == "first second third"


def _conversion(headers, body):
    http = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: {len(http)}\r\n\r\n"
    found = {r["warc_type"]: r["block"] for r in warc_derivatives.derivatives(head.encode() + http + b"\r\n\r\n")}
    assert "metadata" in found
    return found.get("conversion")


def test_charset_of_header_then_markup_then_utf8():
    page = '<meta http-equiv="Content-Type" content="text/html; charset={}"><p>café crème'
    assert _conversion("Content-Type: text/html", page.format("iso-8859-1").encode("latin-1")) == "café crème"
    assert _conversion("Content-Type: text/html", b"<meta charset='latin-1'><p>caf\xe9") == "café"
    assert _conversion('Content-Type: text/html; Charset="UTF-8"', page.format("latin-1").encode()) == "café crème"
    assert _conversion("Content-Type: text/html; charset=none", page.format("nothing").encode()) == "café crème"


def test_compressed_bodies_and_those_that_cannot_be_decoded():
    text = b"<p>" + b"some words " * 50
    plain = ("some words " * 50).strip()
    raw = zlib.compressobj(wbits=-15)
    for coding, body in (
        ("deflate", raw.compress(text) + raw.flush()), ("deflate", zlib.compress(text)), ("x-gzip", gzip.compress(text)),
        ("gzip, deflate", zlib.compress(gzip.compress(text))), ("gzip", text), ("identity", text),
    ):
        assert _conversion(f"Content-Type: text/html\r\nContent-Encoding: {coding}", body) == plain, coding
    for coding, body in (("br", b"\x1b\x03\x00\xf8\xff"), ("gzip", b"\x1f\x8b broken \x00\xff")):
        assert _conversion(f"Content-Type: text/html\r\nContent-Encoding: {coding}", body) is None
    assert _conversion("Content-Type: text/html\r\nContent-Encoding: gzip", b"") == ""
