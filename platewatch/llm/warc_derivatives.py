"""Derive WAT-style metadata records and WET-style plain-text records from WARC responses."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm.arrays import iter_text_batches
from platewatch.llm.warc_records import (
    Message,
    is_digest_mismatch,
    digest,
    format_record,
)
from platewatch.llm.web_pages import (
    decode_body,
    entity_body,
    media_type,
    parse_html_page,
)

# Headers also exposed as columns, so derived records can be filtered and joined without parsing them.
_HEADER_COLUMNS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "concurrent_to": "WARC-Concurrent-To",
    "target_uri": "WARC-Target-URI",
    "warc_date": "WARC-Date",
    "source_block_digest": "WARC-Source-Block-Digest",
    "source_payload_digest": "WARC-Source-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
}
_DERIVED_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in (*_HEADER_COLUMNS, "problem")),
        ("record", pa.binary()),
    ]
)
_HTML_TYPES = ("text/html", "application/xhtml+xml")


def derive_records(records: DataFrame) -> DataFrame:
    """Convert each response ``record`` to a ``metadata`` record and, for HTML or text, a ``conversion`` record.

    The metadata is JSON with the source's WARC and HTTP headers, its digests, and the page title and links. The
    conversion holds the visible text. Both reference the source id, link to each other via ``WARC-Concurrent-To``, and
    inherit the source URI, date and digests. Their ids are deterministic, so a retried task writes identical bytes.

    Corrupt responses are converted on a best-effort basis, with the error in ``problem``. A value that is not a WARC
    record, including null or empty, yields one row with only ``problem`` set. Other record types are skipped,
    duplicates are preserved, and other columns are ignored. No shuffle is required.
    """

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_batches(batch["record"]):
                yield pa.RecordBatch.from_pylist(
                    [row for raw in chunk.to_pylist() for row in _derive_rows(raw)],
                    _DERIVED_SCHEMA,
                )

    schema = ", ".join(f"{field.name} {field.type}" for field in _DERIVED_SCHEMA)
    return records.select(F.col("record").cast("binary")).mapInArrow(
        derive_partition, schema
    )


def _derive_rows(raw: bytes) -> list[dict]:
    source = Message.parse(raw)
    headers = source.by_name
    length = source.declared_length()
    if not source.first_line.startswith("WARC/") or length is None:
        return [{"problem": "not a record"}]
    if headers.get("warc-type", "").lower() != "response":
        return []

    block = source.body[:length]
    # For non-HTTP responses, such as DNS, the entire block is the payload.
    response = (
        Message.parse(block)
        if block.startswith(b"HTTP/")
        else Message("", [], block, {})
    )
    entity = entity_body(response)
    metadata, text, is_decodable = _extract_metadata_and_text(response, entity)
    # Crawlers disagree on whether the payload digest includes the chunked transfer framing, so accept either.
    bodies = entity, response.body
    checks = {
        "truncated": len(block) < length or "warc-truncated" in headers,
        "block digest differs": is_digest_mismatch(
            headers.get("warc-block-digest"), block
        ),
        "payload digest differs": all(
            is_digest_mismatch(headers.get("warc-payload-digest"), body)
            for body in bodies
        ),
        "undecodable body": not is_decodable,
    }
    problem = next((name for name, failed in checks.items() if failed), None)
    inherited_headers = {
        "WARC-Refers-To": headers.get("warc-record-id"),
        "WARC-Target-URI": headers.get("warc-target-uri"),
        "WARC-Date": headers.get("warc-date"),
        "WARC-Source-Block-Digest": headers.get("warc-block-digest") or digest(block),
        "WARC-Source-Payload-Digest": headers.get("warc-payload-digest")
        or digest(entity),
    }
    envelope = {
        "Format": source.first_line,
        "WARC-Headers": source.headers,
        "Payload": metadata,
        "Problem": problem,
    }
    contents = {"metadata": ("application/json", json.dumps({"Envelope": envelope}))}
    if text is not None:
        contents["conversion"] = ("text/plain; charset=utf-8", text)
    return _build_linked_rows(contents, inherited_headers, problem)


def _extract_metadata_and_text(
    response: Message, entity: bytes
) -> tuple[dict, str | None, bool]:
    """Return the response metadata, its plain text if any, and a flag that is False if decoding failed."""
    metadata = {
        "Status-Line": response.first_line,
        "HTTP-Headers": response.headers,
        "Entity-Length": len(entity),
    }
    mime_type = media_type(response, entity)
    if mime_type not in (*_HTML_TYPES, "text/plain"):
        return metadata, None, True
    text = decode_body(response, entity)
    if text is None or mime_type not in _HTML_TYPES:
        return metadata, text, text is not None
    page = parse_html_page(text)
    return metadata | {"Title": page.title, "Links": page.links}, page.text, True


def _build_linked_rows(
    contents: dict[str, tuple[str, str]], inherited_headers: dict, problem: str | None
) -> list[dict]:
    source_key = " ".join(value or "" for value in inherited_headers.values())
    ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {source_key}').urn}>"
        for warc_type in contents
    }
    rows = []
    for warc_type, (content_type, content) in contents.items():
        block = content.encode(errors="replace")
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": ids[warc_type],
            "WARC-Concurrent-To": next(
                (ids[other_type] for other_type in ids if other_type != warc_type), None
            ),
            **inherited_headers,
            "WARC-Block-Digest": digest(block),
            "Content-Type": content_type,
        }
        columns = {column: headers[name] for column, name in _HEADER_COLUMNS.items()}
        rows.append(
            columns | {"problem": problem, "record": format_record(headers, block)}
        )
    return rows
