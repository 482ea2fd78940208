"""Read and write WARC files (ISO 28500) as DataFrames with one binary ``record`` per row."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from platewatch.llm.arrays import SLICE_BYTES
from platewatch.sources.binary_files import (
    list_files,
    new_folder,
    open_file,
    partition_file_name,
    task_file,
)
from platewatch.sources.workspace import materialize

_HEADER_END = re.compile(rb"\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_DIGEST_METHODS = ("sha1", "sha256", "sha512", "md5")


@dataclass(frozen=True)
class Message:
    """A WARC or HTTP message: a start line, headers in their original order and case, and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes
    by_name: dict[str, str]

    @classmethod
    def parse(cls, raw: bytes) -> Message:
        """Parse a raw message. ``by_name`` maps each lowercase header name to its first value."""
        head, *body = _HEADER_END.split(raw, 1)
        first_line, *lines = _HEADER_FOLD.sub(" ", head.decode(errors="replace")).split(
            "\n"
        )
        fields = (line.partition(":") for line in lines)
        headers = [
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        ]
        return cls(
            first_line.strip(),
            headers,
            b"".join(body),
            {name.lower(): value for name, value in headers[::-1]},
        )

    def declared_length(self) -> int | None:
        length = self.by_name.get("content-length", "")
        return int(length) if length.isdecimal() and len(length) < 19 else None


def digest(content: bytes) -> str:
    """Return the digest in the conventional WARC format, base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def is_digest_mismatch(expected: str | None, content: bytes) -> bool:
    """Return True if the expected base32 or hex digest uses a supported algorithm and does not match the content."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in _DIGEST_METHODS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") not in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to None and adding ``Content-Length``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        lines.encode(),
        len(block),
        block,
    )


def _split_records(stream: io.BufferedIOBase) -> Iterator[bytes]:
    """Yield each record. Malformed lines (up to the next blank line) and truncated records pass through unchanged."""
    for line in stream:
        header_lines = [line]
        while header_lines[-1].strip():
            header_lines.append(stream.readline())
        if len(header_lines) > 1:
            # A corrupt record can declare any length, so read in chunks instead of allocating it up front.
            remaining = Message.parse(b"".join(header_lines)).declared_length() or 0
            chunks = []
            while remaining and (chunk := stream.read(min(remaining, SLICE_BYTES))):
                chunks.append(chunk)
                remaining -= len(chunk)
            yield b"".join([*header_lines, *chunks, b"" if remaining else b"\r\n\r\n"])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``record`` from the plain or gzipped WARC files in a folder or glob. One task streams each file.

    A corrupt gzip stream fails the job instead of silently dropping the remaining records.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            with open_file(uri) as file:
                stream = io.BufferedReader(file, SLICE_BYTES)
                is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
                for record in _split_records(
                    gzip.GzipFile(fileobj=stream) if is_gzip else stream
                ):
                    records.append(record)
                    if (buffered_bytes := buffered_bytes + len(record)) > SLICE_BYTES:
                        yield pa.record_batch({"record": records})
                        records, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(records, pa.binary())})

    return (
        list_files(spark, path)
        .select("path")
        .mapInArrow(read_partition, "record binary")
    )


def write_warc(records: DataFrame, folder: str) -> DataFrame:
    """Write each non-null ``record`` to a new folder, with one file per partition and one gzip member per record.

    Returns one row per ``file`` with its ``records`` count.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = partition_file_name(".warc.gz")
        record_count = 0
        with task_file(output_dir, file_name) as stream:
            for batch in batches:
                stream.write(
                    b"".join(
                        gzip.compress(record.as_py(), 6, mtime=0)
                        for record in batch["record"]
                    )
                )
                record_count += len(batch)
        yield pa.record_batch({"file": [file_name], "records": [record_count]})

    with new_folder(records.sparkSession, folder) as output_dir:
        return materialize(
            records.select("record")
            .dropna()
            .mapInArrow(write_partition, "file string, records bigint")
        )
