"""Decode archived HTTP response bodies and extract the title, links and visible text from HTML pages.

Each regex either stops at the next ``<`` or scans to the end only once, so malformed markup is parsed in linear time.
"""

from __future__ import annotations

import codecs
import html
import re
import zlib
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa

from platewatch.llm.arrays import SLICE_BYTES
from platewatch.llm.warc_records import Message

# Guards against decompression bombs: a body that decompresses to more than this is reported as undecodable.
MAX_UNPACKED_BYTES = 256 << 20

_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
# Browsers decode ASCII and ISO-8859-1 as Windows-1252. The others are Python-specific codecs, not charsets.
_CHARSET_OVERRIDES = {"ascii": "cp1252", "iso8859-1": "cp1252"} | dict.fromkeys(
    ("punycode", "unicode-escape", "raw-unicode-escape"), "utf-8"
)

_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_STARTS_AS_HTML = re.compile(rb"\s*+<(?:!doctype html|html|head|body)\b", re.I)
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile("&#0*([0-9]{8})[0-9]*")
_INSIDE_TAG = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))", re.I | re.S
)
_TITLE = re.compile(rf"<title\b{_INSIDE_TAG}>([^<]*)", re.I)
_ANCHOR = re.compile(rf"<a\b({_INSIDE_TAG})>([^<]*)", re.I)
_HREF = re.compile(r""" href ?= ?(?:"([^"]*)|'([^']*)|(\S*))""", re.I)
# Elements that start a new line in the extracted text.
_BLOCK_TAG_NAMES = (
    "p|li|br|div|h[1-6]|tr|td|th|title|ul|ol|dd|dt|hr|pre|nav|main|aside|article|section|header|footer|table|form|"
    "blockquote|figcaption|address|option"
)
_BLOCK_TAG = re.compile(rf"</?(?:{_BLOCK_TAG_NAMES})\b{_INSIDE_TAG}>", re.I)
_OTHER_TAG = re.compile(rf"<[/!?]?[A-Za-z]{_INSIDE_TAG}(?:>|\Z)")


@dataclass(frozen=True)
class Page:
    title: str | None
    links: list[dict[str, str]]
    text: str


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def parse_html_page(markup: str) -> Page:
    """Extract the title, links and visible text of an HTML page, with one line of text per block element."""
    markup = " ".join(_HIDDEN.sub("", markup).split())
    title = _TITLE.search(markup)
    links = [
        {
            "url": _unescape_html(href[href.lastindex]),
            "text": _unescape_html(anchor_text).strip(),
        }
        for attributes, anchor_text in _ANCHOR.findall(markup)
        if (href := _HREF.search(attributes))
    ]
    lines = _unescape_html(_OTHER_TAG.sub("", _BLOCK_TAG.sub("\n", markup))).split("\n")
    return Page(
        title and _unescape_html(title[1]).strip(),
        links,
        "\n".join(filter(None, map(str.strip, lines))),
    )


def entity_body(response: Message) -> bytes:
    """Return the body with chunked transfer encoding removed. Some crawlers store it dechunked but keep the header."""
    if "chunked" not in response.by_name.get("transfer-encoding", "").lower():
        return response.body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(response.body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(response.body[size_match.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else response.body


def media_type(response: Message, entity: bytes) -> str:
    """Return the declared media type in lowercase, or sniff the body for HTML if none is declared."""
    declared = (
        response.by_name.get("content-type", "").partition(";")[0].strip().lower()
    )
    return declared or ("text/html" if _STARTS_AS_HTML.match(entity) else "")


def decode_body(response: Message, entity: bytes) -> str | None:
    """Decompress and decode the entity body, returning None if decompression fails.

    Charset precedence is the byte order mark, the Content-Type header, the in-page declaration, then UTF-8.
    """
    content = _decompress(entity, response.by_name.get("content-encoding", "").lower())
    if content is None:
        return None
    for bom, encoding in _BYTE_ORDER_MARKS.items():
        if content.startswith(bom):
            return content[len(bom) :].decode(encoding, "replace")
    # HTML must declare its charset within the first 1024 bytes.
    if declared := _CHARSET.search(
        f"{response.by_name.get('content-type', '')};{content[:1024].decode('latin-1')}"
    ):
        with suppress(LookupError, ValueError):
            encoding = codecs.lookup(declared[1]).name
            return content.decode(_CHARSET_OVERRIDES.get(encoding, encoding), "replace")
    return content.decode(errors="replace")


def _decompress(entity: bytes, encoding: str) -> bytes | None:
    if encoding in ("", "identity"):
        return entity
    try:
        if encoding in _ARROW_CODECS:
            stream, content = (
                pa.CompressedInputStream(
                    pa.BufferReader(entity), _ARROW_CODECS[encoding]
                ),
                bytearray(),
            )
            while len(content) <= MAX_UNPACKED_BYTES and (
                chunk := stream.read(SLICE_BYTES)
            ):
                content += chunk
        elif encoding in ("gzip", "x-gzip", "deflate"):
            # Some servers send raw deflate without the two-byte zlib header, which is always a multiple of 31.
            is_raw_deflate = encoding == "deflate" and int.from_bytes(entity[:2]) % 31
            decompressor = zlib.decompressobj(
                -zlib.MAX_WBITS if is_raw_deflate else 32 + zlib.MAX_WBITS
            )
            content = decompressor.decompress(entity, MAX_UNPACKED_BYTES + 1)
        else:
            return None
    except (OSError, zlib.error):
        return None
    return bytes(content) if len(content) <= MAX_UNPACKED_BYTES else None
