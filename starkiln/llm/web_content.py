"""Extract the text, title and links of a page from an archived HTTP response."""

import codecs
import html
import io
import re
import zlib
from collections.abc import Callable
from contextlib import suppress
from functools import partial
from typing import NamedTuple, Self

import pyarrow as pa

from starkiln.errors import BadDataError
from starkiln.llm.warc import Headers, headers_to_dict, read_headers

# Guard against decompression bombs: a few compressed kilobytes can exhaust a worker's memory.
MAX_INFLATED_BYTES = 128 << 20

# HTML elements whose content is excluded from the page text, and those that start a new line.
_HIDDEN_ELEMENTS = "script|style|title|noscript|template|svg"
_BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|"
    "option|p|pre|section|table|td|th|tr|ul"
)

# Unclosed tags, quotes and comments match to the end of the page, so no pattern scans the same text twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
_AFTER_NAME = rf"(?![^\s/>]){_ATTRIBUTES}"
_HIDDEN = re.compile(
    rf"(?is)<(?:!--.*?(?:-->|\Z)|({_HIDDEN_ELEMENTS}){_AFTER_NAME}(?<!/)>?(.*?)(?:</\1\s*>|\Z))"
)
_BLOCK_TAG = re.compile(rf"</?(?:{_BLOCK_ELEMENTS}){_AFTER_NAME}>?", re.I)
_ANY_TAG = re.compile(rf"<[/!?a-zA-Z]{_ATTRIBUTES}>?")
_ANCHOR = re.compile(rf"<[aA](\s{_ATTRIBUTES})")
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)|'([^']*)|(\S+))""", re.I)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.I)
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML requires the charset declaration to appear within this many leading bytes.
_CHARSET_BYTES = 1024
# As in browsers, a byte order mark overrides any declared charset, and some encodings map to their supersets.
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gbk",
    "shift_jis": "cp932",
}

# Maps HTTP Content-Encoding values to Arrow codec names.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_GZIP_OR_ZLIB_WBITS = 47
_RAW_DEFLATE_WBITS = -15
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;.*)?\r?\n")


class Page(NamedTuple):
    text: str
    title: str | None
    links: list[str]


class Response(NamedTuple):
    """An HTTP response with its raw ``body``. A non-HTTP block is treated entirely as the body."""

    status_line: str
    headers: Headers
    body: bytes

    @classmethod
    def parse(cls, block: bytes) -> Self:
        if not block.startswith(b"HTTP/"):
            return cls("", [], block)
        stream = io.BytesIO(block)
        return cls(
            stream.readline().decode(errors="replace").strip(),
            read_headers(stream),
            stream.read(),
        )

    def page(self, max_inflated_bytes: int = MAX_INFLATED_BYTES) -> Page | None:
        """Parse the body as a page, or return ``None`` unless it is HTML or plain text in a supported encoding.

        Undecodable bytes become U+FFFD. A body that decompresses to more than ``max_inflated_bytes`` raises
        ``BadDataError`` instead of being truncated.
        """
        headers = headers_to_dict(self.headers)
        content_type = headers.get("content-type", "").lower()
        codings = headers.get("content-encoding", "").lower()
        is_html = "html" in content_type or (
            not content_type and self.body.lstrip().startswith(b"<")
        )
        if (
            not (is_html or content_type.startswith("text/plain"))
            or "compress" in codings
        ):
            return None
        # Crawlers often store a decoded body with its original headers, so use the body as is if decoding fails.
        body = self.body
        if "chunked" in headers.get("transfer-encoding", "").lower():
            body = _decode_chunked(body)
        for coding in reversed(codings.replace(",", " ").split()):
            with suppress(zlib.error, OSError):
                body = _decompress(body, coding, max_inflated_bytes)
        content = _decode_body(body, content_type)
        return _parse_html(content) if is_html else Page(content, None, [])


def _parse_html(markup: str) -> Page:
    parts = _HIDDEN.split(markup)
    visible = "".join(parts[::3])
    hidden = zip(parts[1::3], parts[2::3], strict=True)
    title = next(
        (
            content
            for element, content in hidden
            if element and element.lower() == "title"
        ),
        None,
    )
    href_matches = filter(None, map(_HREF.search, _ANCHOR.findall(visible)))
    lines = _ANY_TAG.sub("", _BLOCK_TAG.sub("\n", visible.replace("\n", " "))).split(
        "\n"
    )
    return Page(
        "\n".join(filter(None, map(_clean_line, filter(None, lines)))),
        title and _clean_line(title),
        [_unescape(match[match.lastindex]) for match in href_matches],
    )


def _clean_line(line: str) -> str:
    return " ".join(_unescape(line).split())


def _unescape(text: str) -> str:
    return html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _decompress(body: bytes, coding: str, max_bytes: int) -> bytes:
    """Decompress one Content-Encoding layer. A truncated gzip or zlib body returns its partial content."""

    def read_with_limit(read: Callable[[int], bytes]) -> bytes:
        if len(content := read(max_bytes + 1)) > max_bytes:
            raise BadDataError(
                f"its body inflates to more than max_inflated_bytes = {max_bytes}"
            )
        return content

    if coding in _ARROW_CODECS:
        return read_with_limit(
            pa.CompressedInputStream(pa.BufferReader(body), _ARROW_CODECS[coding]).read
        )
    try:
        return read_with_limit(
            partial(zlib.decompressobj(_GZIP_OR_ZLIB_WBITS).decompress, body)
        )
    except zlib.error:
        # Many servers send raw deflate with no header. Accept it only if the stream ends exactly where the body does.
        decompressor = zlib.decompressobj(_RAW_DEFLATE_WBITS)
        content = read_with_limit(partial(decompressor.decompress, body))
        return content if decompressor.eof and not decompressor.unused_data else body


def _decode_body(body: bytes, content_type: str) -> str:
    for bom, encoding in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return body.decode(encoding, "replace")
    if charset_match := _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body[:_CHARSET_BYTES]
    ):
        with suppress(LookupError, UnicodeError):
            encoding = codecs.lookup(charset_match[1].decode()).name
            return body.decode(_ENCODING_SUPERSETS.get(encoding, encoding), "replace")
    return body.decode(errors="replace")


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, even if the body is truncated. Return a non-chunked body unchanged."""
    stream, chunks = io.BytesIO(body), []
    while size_match := _CHUNK_SIZE.fullmatch(line := stream.readline()):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(stream.read(size))
        if stream.readline().strip():
            return body
    return b"".join(chunks) if chunks and not line.endswith(b"\n") else body
