"""Tests for parsing realistic HTTP responses. All bodies are synthetic, including the malformed ones."""

import gzip
import zlib

import pyarrow as pa
import pytest

from starkiln.errors import BadDataError
from starkiln.llm.web_content import Response
from tests.llm.corpus import generate_text

TEXT = generate_text("page", 5000)
MARKUP = f"<p>{TEXT}</p>".encode()


def extract_response_text(
    body: bytes, content_type: str = "text/html", coding: str = ""
) -> str:
    return (
        Response(
            "", [("Content-Type", content_type), ("Content-Encoding", coding)], body
        )
        .page()
        .text
    )


ENCODED_BODIES = {
    "gzip": gzip.compress(MARKUP),
    "deflate": zlib.compress(MARKUP, wbits=-15),
    "DEFLATE": zlib.compress(MARKUP),
    "br": pa.compress(MARKUP, "brotli", asbytes=True),
    "zstd": pa.compress(MARKUP, "zstd", asbytes=True),
    "gzip, br": pa.compress(gzip.compress(MARKUP), "brotli", asbytes=True),
    "identity": MARKUP,
}


@pytest.mark.parametrize("coding", ENCODED_BODIES)
def test_reads_compressed_and_already_decompressed_bodies(coding):
    assert extract_response_text(ENCODED_BODIES[coding], coding=coding) == TEXT
    assert extract_response_text(MARKUP, coding=coding) == TEXT


def test_truncated_gzip_body_returns_partial_text():
    text = extract_response_text(ENCODED_BODIES["gzip"][:5000], coding="gzip")
    assert len(text) > 5000 and TEXT.startswith(text)


def test_preserves_text_in_custom_elements():
    assert (
        extract_response_text(
            b"<svg-icon>a</svg-icon><p-tag>b</p-tag><title-bar>c</title-bar><svg>d</svg><p>e"
        )
        == "abc\ne"
    )


def test_decodes_character_references_of_any_length():
    assert (
        extract_response_text(
            b"&#" + b"0" * 5000 + b"65; &#" + b"9" * 5000 + b"; &#66;"
        )
        == "A � B"
    )


def test_charset_detection_matches_browsers():
    assert (
        extract_response_text("“5 €”".encode("cp1252"), "text/html; charset=ISO-8859-1")
        == "“5 €”"
    )
    assert (
        extract_response_text("<p>año".encode("utf-16"), "text/html; charset=utf-8")
        == "año"
    )
    assert (
        extract_response_text("<p>año".encode("utf-8-sig"), "text/html; charset=latin1")
        == "año"
    )


@pytest.mark.parametrize(
    "coding", [coding for coding in ENCODED_BODIES if coding != "identity"]
)
def test_enforces_decompressed_size_limit(coding):
    headers = [("Content-Type", "text/html"), ("Content-Encoding", coding)]
    assert Response("", headers, ENCODED_BODIES[coding]).page(len(MARKUP)).text == TEXT
    assert Response("", headers, MARKUP).page(len(MARKUP) - 1).text == TEXT
    with pytest.raises(BadDataError, match="inflates"):
        Response("", headers, ENCODED_BODIES[coding]).page(len(MARKUP) - 1)


@pytest.mark.parametrize(
    ("body", "text"),
    [
        (b"4\r\none \r\n3\r\ntwo\r\n0\r\nExpires: 0\r\n\r\n", "one two"),
        (b"4\r\none \r\n3\r\ntwo\r\n", "one two"),
        (b"4\r\none \r\n1f\r\ntw", "one tw"),
        (b"4\r\none \r\n1", "one "),
        (b"1\nfirst line\n2\nsecond line\n", "1\nfirst line\n2\nsecond line\n"),
        (b"face", "face"),
    ],
)
def test_decodes_chunked_body_even_when_truncated(body, text):
    assert (
        Response(
            "", [("Content-Type", "text/plain"), ("Transfer-Encoding", "chunked")], body
        )
        .page()
        .text
        == text
    )
