"""Derive response metadata (WAT) and plain text (WET) files from a web crawl.

Each archive produces one WAT and one WET file named after it, so there is no shuffle and a retried task rewrites only
its own files. A derived record references its response in ``WARC-Refers-To`` and its sibling in ``WARC-Concurrent-To``.
"""

import json
import posixpath
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.errors import BadDataError
from starkiln.functions.columns import named
from starkiln.llm.binary_files import prepare_output_dir, create_file
from starkiln.llm.tasks import Batches, Columns, map_batches
from starkiln.llm.warc import (
    Record,
    headers_to_dict,
    digest,
    header,
    list_archives,
    mark_complete,
    read_archives,
    record_id,
    read_records,
)
from starkiln.llm.web_content import MAX_INFLATED_BYTES, Response
from starkiln.sources.scratch import materialize

_COLUMN_FIELDS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "concurrent_to": "WARC-Concurrent-To",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "block_digest": "WARC-Block-Digest",
    "source_payload_digest": "WARC-Refers-To-Payload-Digest",
}


def build_derivatives(
    spark: SparkSession,
    source_folder: str,
    target_folder: str,
    max_inflated_bytes: int = MAX_INFLATED_BYTES,
) -> DataFrame:
    """Write each archive's WAT and WET files to a new directory, and return record counts per ``source``.

    Every response produces a metadata record. HTML and plain text responses of any length, even empty, also produce a
    conversion record. Other record types are skipped. Missing headers are omitted, except the payload digest, which is
    computed. Duplicate responses produce duplicate records, and a source with no archives produces no data files.
    A body that decompresses beyond ``max_inflated_bytes`` fails the job with an error naming the archive and record.
    """
    target_folder = prepare_output_dir(spark, target_folder)

    def convert_partition(batches: Batches) -> Iterator[Columns]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            yield [
                [value]
                for value in (
                    path,
                    *_convert_file(path, target_folder, max_inflated_bytes),
                )
            ]

    schema = "source string, records bigint, responses bigint, conversions bigint"
    record_counts = materialize(
        map_batches(list_archives(spark, source_folder), convert_partition, schema)
    )
    mark_complete(spark, target_folder)
    return record_counts


def _convert_file(
    path: str, target_folder: str, max_inflated_bytes: int
) -> tuple[int, int, int]:
    output_prefix = f"{target_folder}/{posixpath.basename(path)}"
    n_records = n_responses = n_conversions = 0
    with create_file(f"{output_prefix}.wat.gz") as metadata_file, create_file(
        f"{output_prefix}.wet.gz"
    ) as text_file:
        for record in read_records(path):
            n_records += 1
            if headers_to_dict(record.headers).get("warc-type") != "response":
                continue
            try:
                metadata, conversion = derive_records(record, max_inflated_bytes)
            except BadDataError as error:
                raise BadDataError(
                    f"Record {n_records} of {path} cannot be converted: {error}"
                ) from error
            metadata_file.write(metadata.compressed())
            n_responses += 1
            if conversion:
                text_file.write(conversion.compressed())
                n_conversions += 1
    return n_records, n_responses, n_conversions


def derive_records(
    source: Record, max_inflated_bytes: int = MAX_INFLATED_BYTES
) -> tuple[Record, Record | None]:
    """Build a response's metadata record, with all WARC and HTTP headers in order, and its conversion record if any."""
    fields = headers_to_dict(source.headers)
    response = Response.parse(source.block)
    page = response.page(max_inflated_bytes)
    source_id, uri, date = (
        fields.get(name) for name in ("warc-record-id", "warc-target-uri", "warc-date")
    )
    payload_digest = fields.get("warc-payload-digest") or digest(response.body)
    metadata_id, text_id = (
        record_id(warc_type, source_id, uri, payload_digest)
        for warc_type in ("metadata", "conversion")
    )

    def build_record(
        warc_type: str,
        derived_id: str,
        sibling_id: str | None,
        content_type: str,
        content: str,
    ) -> Record:
        headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", derived_id),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
            ("WARC-Refers-To", source_id),
            ("WARC-Refers-To-Block-Digest", fields.get("warc-block-digest")),
            ("WARC-Refers-To-Payload-Digest", payload_digest),
            ("WARC-Concurrent-To", sibling_id),
            ("Content-Type", content_type),
        ]
        return Record(headers, content.encode(errors="replace"))

    metadata = {
        "warc_headers": source.headers,
        "http_status": response.status_line,
        "http_headers": response.headers,
        "payload_bytes": len(response.body),
        "payload_digest": payload_digest,
        "title": page and page.title,
        "links": page.links if page else [],
    }
    return (
        build_record(
            "metadata",
            metadata_id,
            page and text_id,
            "application/json",
            json.dumps(metadata),
        ),
        page
        and build_record(
            "conversion", text_id, metadata_id, "text/plain; charset=utf-8", page.text
        ),
    )


def read_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per derived record, with its references, digests and ``content`` (JSON or plain text)."""
    columns = named({column: header(field) for column, field in _COLUMN_FIELDS.items()})
    return read_archives(spark, folder).select(
        *columns, F.col("block").cast("string").alias("content")
    )
