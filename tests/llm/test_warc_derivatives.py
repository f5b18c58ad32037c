"""Tests for WARC derivatives. All archives are synthetic, and some are deliberately corrupted."""

import gzip
import json
import time

import pytest
from pyspark.errors import PythonException

from starkiln.errors import BadDataError, JobError, MissingInputError
from starkiln.llm.warc import (
    Record,
    digest,
    read_archives,
    read_records,
    write_archives,
)
from starkiln.llm.warc_derivatives import (
    build_derivatives,
    derive_records,
    read_derivatives,
)
from starkiln.llm.web_content import Page, Response
from starkiln.sources.scratch import create_small_df

HTML = "Content-Type: text/html"
PAGE = b"""<!DOCTYPE html><html><head><TITLE>Fish &amp;  chips</TITLE><script>var end = "</p>";</script></head>
<body><!-- <p>hidden</p> --><h1 title="a > b">Menu</h1><svg/><p>Cod &lt;fresh&gt;,
  <b>fried</b>. 1 < 2<br><a class=x href='/more?a=1&amp;b=2'>More</a> <a name=top>up</a></body></html>"""
RECORDS_SCHEMA = (
    "headers array<struct<name: string, value: string>>, block binary, path string"
)


def http(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def make_warc_record(
    warc_type: str, record_id: int, block: bytes, *headers: str
) -> bytes:
    header_lines = [
        "WARC/1.0",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: <urn:test:{record_id}>",
        *headers,
    ]
    return (
        "\r\n".join([*header_lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def test_extracts_page_text_title_and_links():
    expected = Page(
        "Menu\nCod <fresh>, fried. 1 < 2\nMore up", "Fish & chips", ["/more?a=1&b=2"]
    )
    assert Response.parse(http(PAGE, HTML)).page() == expected


@pytest.mark.parametrize(
    ("block", "text"),
    [
        (http(b"<p>caf\xe9", f"{HTML}; charset=ISO-8859-1"), "café"),
        (http(b'<meta charset="cp1252"><p>caf\xe9', HTML), "café"),
        (http(b"<p>caf\xe9", f"{HTML}; charset=unheard-of"), "caf�"),
        (
            http(
                b"2\r\n<p\r\n3;x\r\n>hi\r\n0\r\n\r\n",
                HTML,
                "Transfer-Encoding: chunked",
            ),
            "hi",
        ),
        (http(gzip.compress(b"<p>hi"), HTML, "Content-Encoding: gzip"), "hi"),
        (
            http(
                b"<p>hi", HTML, "Content-Encoding: gzip", "Transfer-Encoding: chunked"
            ),
            "hi",
        ),
        (http(b"as  <it> is", "Content-Type: text/plain"), "as  <it> is"),
        (http(b"shown<script>never closed", HTML), "shown"),
        (http(b"", HTML), ""),
        (b"<p>no status line", "no status line"),
        (http(b"\x89PNG", "Content-Type: image/png"), None),
        (b"", None),
    ],
)
def test_decodes_response_bodies(block, text):
    conversion = derive_records(Record([], block))[1]
    assert (conversion and conversion.block.decode()) == text


@pytest.mark.parametrize(
    "piece",
    [b"<a ", b"<!--", b"<script ", b"<p x='", b"<svg/>", b"<div>word ", b"<style>"],
)
def test_parses_long_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    Response.parse(http(piece * 200_000, HTML)).page()
    assert time.process_time() - start_time < 5


def test_derived_records_preserve_references_headers_and_digests(spark, tmp_path):
    headers = [
        "WARC-Target-URI: http://example.org/é",
        "WARC-Date: 2020-02-02T00:00:00Z",
        "X-Note: two",
        "\tlines",
    ]
    block = http(PAGE, HTML, "Vary: a", "Vary: b")
    page_archive = make_warc_record("warcinfo", 0, b"") + make_warc_record(
        "response", 1, block, *headers, "WARC-Payload-Digest: md5:given"
    )
    image_record = gzip.compress(
        make_warc_record(
            "response", 2, http(b"WARC/1.0\r\n\r\n", "Content-Type: image/png")
        )
    )
    source_dir = tmp_path / "a crawl"
    source_dir.mkdir()
    for name, content in {
        "a.warc": page_archive,
        "a.warc.gz": image_record + image_record,
        "empty.warc": b"",
        "notes.txt": b"?",
    }.items():
        (source_dir / name).write_bytes(content)

    report_df = build_derivatives(spark, str(source_dir), str(tmp_path / "derived"))
    assert report_df.groupBy().sum().first() == (4, 3, 1)
    derived_df = read_derivatives(spark, str(tmp_path / "derived"))
    text_row, metadata_row, *image_rows = derived_df.orderBy(
        "refers_to", "warc_type"
    ).collect()
    assert (text_row.concurrent_to, metadata_row.concurrent_to) == (
        metadata_row.record_id,
        text_row.record_id,
    )
    for row in (text_row, metadata_row):
        assert (row.refers_to, row.target_uri) == (
            "<urn:test:1>",
            "http://example.org/é",
        )
        assert row.date == "2020-02-02T00:00:00Z"
        assert (row.source_payload_digest, row.block_digest) == (
            "md5:given",
            digest(row.content.encode()),
        )
    assert text_row.content.startswith("Menu\n")
    assert ["X-Note", "two lines"] in json.loads(metadata_row.content)["warc_headers"]
    assert json.loads(metadata_row.content)["http_headers"][1:] == [
        ["Vary", "a"],
        ["Vary", "b"],
    ]
    assert image_rows[0] == image_rows[1]
    assert (image_rows[0].concurrent_to, image_rows[0].source_payload_digest) == (
        None,
        digest(b"WARC/1.0\r\n\r\n"),
    )


def test_edge_case_records_round_trip(spark, tmp_path):
    large_block = bytes(range(256)) * 20_000
    rows = [
        ([("WARC-Target-URI", "a\r\nb"), ("Absent", None)], large_block, "extra"),
        (None, None, None),
        (None, None, None),
    ]
    write_archives(create_small_df(spark, rows, RECORDS_SCHEMA), str(tmp_path))
    *empty_rows, large_row = (
        read_archives(spark, str(tmp_path)).orderBy("block").collect()
    )
    assert [row.block for row in (*empty_rows, large_row)] == [b"", b"", large_block]
    assert [header.value for header in large_row.headers] == [
        "a%0D%0Ab",
        digest(large_block),
        str(len(large_block)),
    ]
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    with pytest.raises(JobError, match="not empty"):
        write_archives(create_small_df(spark, rows, RECORDS_SCHEMA), str(tmp_path))


def test_empty_input_produces_no_derivatives(spark, tmp_path):
    with pytest.raises(MissingInputError):
        build_derivatives(spark, str(tmp_path / "crawl"), str(tmp_path / "derived"))
    write_archives(create_small_df(spark, [], RECORDS_SCHEMA), str(tmp_path / "crawl"))
    build_derivatives(spark, str(tmp_path / "crawl"), str(tmp_path / "derived"))
    assert read_derivatives(spark, str(tmp_path / "derived")).count() == 0


@pytest.mark.parametrize(
    "damage",
    [lambda raw: raw[:-20], lambda raw: gzip.compress(raw)[:-20], lambda raw: raw[3:]],
)
def test_corrupt_archive_error_includes_file_name(tmp_path, damage):
    (tmp_path / "bad.warc").write_bytes(damage(make_warc_record("response", 1, PAGE)))
    with pytest.raises(BadDataError, match="bad.warc"):
        list(read_records(str(tmp_path / "bad.warc")))


def test_decompression_bomb_error_identifies_archive_and_record(spark, tmp_path):
    bomb = http(gzip.compress(bytes(1 << 22)), HTML, "Content-Encoding: gzip")
    (tmp_path / "bomb.warc").write_bytes(
        make_warc_record("warcinfo", 0, b"") + make_warc_record("response", 1, bomb)
    )
    with pytest.raises(PythonException, match="Record 2 of .*bomb.warc"):
        build_derivatives(
            spark, str(tmp_path), str(tmp_path / "derived"), max_inflated_bytes=1 << 20
        )
