"""Tests that derived WARC records link to their source response. All archives, including corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import json
import time
import zlib

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import Row, SparkSession

from platewatch.llm import web_pages
from platewatch.llm.warc_derivatives import derive_records
from platewatch.llm.warc_records import (
    Message,
    digest,
    format_record,
    read_warc,
    write_warc,
)
from platewatch.llm.web_pages import decode_body, parse_html_page
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import make_df, get_physical_plan, collect_sorted_tuples

HTML_PAGE = """<!DOCTYPE html><html><head><title>Caf&eacute; menu</title><script>var p = "</p>";</script></head>
<body><!-- <a href="/hidden"> --><h1>Soup <b>of the
 day</b></h1><p title="a > b">1 < 2 &amp; crème<br>See <A class=x HREF='/more?a=1&amp;b=2'>more</A></body>"""
EXPECTED_TEXT = "Café menu\nSoup of the day\n1 < 2 & crème\nSee more"
HTML_CONTENT_TYPE = "Content-Type: text/html"


def response(body: bytes, *http_headers: str, **overrides: str | None) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    default_headers = {
        "Type": "response",
        "Record_ID": "<urn:test:1>",
        "Date": "2024-05-06T07:08:09Z",
        "Target_URI": "https://café.test/",
        "Block_Digest": digest(block),
        "Payload_Digest": digest(body),
    }
    warc_headers = {
        f"WARC-{name.replace('_', '-')}": value
        for name, value in (default_headers | overrides).items()
    }
    return format_record(warc_headers, block)


def collect_derived_records(spark: SparkSession, *records: bytes | None) -> list[Row]:
    return derive_records(
        make_df(spark, "record binary", [(record,) for record in records])
    ).collect()


def get_content_block(row: Row) -> bytes:
    record = Message.parse(row.record)
    assert record.body[record.declared_length() :] == b"\r\n\r\n"
    return record.body[:-4]


def test_digest_is_base32_sha1():
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_response_produces_linked_metadata_and_conversion_records(spark):
    source = response(
        HTML_PAGE.encode(),
        HTML_CONTENT_TYPE,
        "Set-Cookie: a=1",
        "set-cookie: b=2;\r\n  path=/",
    )
    metadata, conversion, *duplicates = collect_derived_records(spark, source, source)
    assert duplicates == [metadata, conversion]
    assert (metadata.concurrent_to, conversion.concurrent_to) == (
        conversion.record_id,
        metadata.record_id,
    )
    for row, warc_type in [(metadata, "metadata"), (conversion, "conversion")]:
        headers = dict(Message.parse(row.record).headers)
        assert (
            (row.warc_type, row.problem)
            == (headers["WARC-Type"], None)
            == (warc_type, None)
        )
        assert row.refers_to == headers["WARC-Refers-To"] == "<urn:test:1>"
        assert (headers["WARC-Target-URI"], headers["WARC-Date"]) == (
            "https://café.test/",
            "2024-05-06T07:08:09Z",
        )
        assert (row.block_digest, row.source_payload_digest) == (
            digest(get_content_block(row)),
            digest(HTML_PAGE.encode()),
        )
    assert get_content_block(conversion).decode() == EXPECTED_TEXT
    envelope = json.loads(get_content_block(metadata))["Envelope"]
    assert envelope["WARC-Headers"] == list(map(list, Message.parse(source).headers))
    assert envelope["Payload"] == {
        "Status-Line": "HTTP/1.1 200 OK",
        "HTTP-Headers": [
            ["Content-Type", "text/html"],
            ["Set-Cookie", "a=1"],
            ["set-cookie", "b=2; path=/"],
        ],
        "Entity-Length": len(HTML_PAGE.encode()),
        "Title": "Café menu",
        "Links": [{"url": "/more?a=1&b=2", "text": "more"}],
    }


def test_decodes_chunked_encoding_compression_and_charsets(spark):
    compressed = gzip.compress(HTML_PAGE.encode())
    hex_digest = f"md5:{hashlib.md5(EXPECTED_TEXT.encode()).hexdigest()}"
    chunked = b"a;note\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:10],
        len(compressed) - 10,
        compressed[10:],
    )
    rows = collect_derived_records(
        spark,
        response(
            chunked,
            HTML_CONTENT_TYPE,
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
            Payload_Digest=digest(compressed),
        ),
        response(
            HTML_PAGE.encode(),
            HTML_CONTENT_TYPE,
            "Transfer-Encoding: chunked",
            Payload_Digest=None,
            Record_ID=None,
        ),
        response(HTML_PAGE.encode("utf-16"), f"{HTML_CONTENT_TYPE}; charset=UTF-16"),
        response(
            b'<meta charset="latin-1">' + HTML_PAGE.encode("latin-1"), HTML_CONTENT_TYPE
        ),
        response(
            HTML_PAGE.encode("utf-8-sig"), f"{HTML_CONTENT_TYPE}; charset=nonsense"
        ),
        response(
            EXPECTED_TEXT.encode(),
            "Content-Type: text/plain",
            Payload_Digest=hex_digest,
        ),
        response(HTML_PAGE.encode("utf-16"), f"{HTML_CONTENT_TYPE}; charset=latin-1"),
        response(HTML_PAGE.encode(), f"{HTML_CONTENT_TYPE}; charset=unicode_escape"),
        response(HTML_PAGE.encode()),
    )
    assert [(get_content_block(row).decode(), row.problem) for row in rows[1::2]] == [
        (EXPECTED_TEXT, None)
    ] * 9


@pytest.mark.parametrize(
    ("coding", "pack"),
    [
        ("gzip", gzip.compress),
        ("deflate", zlib.compress),
        ("deflate", lambda content: zlib.compress(content, wbits=-zlib.MAX_WBITS)),
        ("br", lambda content: pa.compress(content, "brotli", asbytes=True)),
        ("zstd", lambda content: pa.compress(content, "zstd", asbytes=True)),
    ],
)
def test_decompresses_each_content_encoding_within_size_limit(
    monkeypatch, coding, pack
):
    headers = Message.parse(f"HTTP/1.1 200 OK\r\nContent-Encoding: {coding}".encode())
    assert decode_body(headers, pack(HTML_PAGE.encode())) == HTML_PAGE
    assert decode_body(headers, b"\xff" * 40) is None
    monkeypatch.setattr(web_pages, "MAX_UNPACKED_BYTES", 100)
    assert decode_body(headers, pack(HTML_PAGE.encode())) is None


def test_decodes_latin_1_as_cp1252_like_browsers():
    headers = Message.parse(
        f"HTTP/1.1 200 OK\r\n{HTML_CONTENT_TYPE}; charset=ISO-8859-1".encode()
    )
    assert decode_body(headers, "“5 €”".encode("cp1252")) == "“5 €”"


def test_parses_numeric_character_references_of_any_length():
    out_of_range, zero_padded = f"&#{'9' * 5000};", f"&#{'0' * 5000}65;"
    page = parse_html_page(
        f"<title>{out_of_range}</title><a href='{zero_padded}'>{out_of_range}</a>{zero_padded}"
    )
    assert (page.title, page.links, page.text) == (
        "\ufffd",
        [{"url": "A", "text": "\ufffd"}],
        "\ufffd\n\ufffdA",
    )


def test_handles_corrupt_and_unsupported_records(spark):
    both_types = ("metadata", "conversion")
    cases = [
        (None, [None], "not a record"),
        (b"", [None], "not a record"),
        (b"\xff\xfe junk", [None], "not a record"),
        (response(b"", Type="request"), [], None),
        (response(b"", HTML_CONTENT_TYPE), both_types, None),
        (response(b"\x89PNG", "Content-Type: image/png"), ["metadata"], None),
        (
            response(HTML_PAGE.encode(), HTML_CONTENT_TYPE)[:-40],
            both_types,
            "truncated",
        ),
        (
            response(b"text", HTML_CONTENT_TYPE, Block_Digest=digest(b"other")),
            both_types,
            "block digest differs",
        ),
        (
            response(b"text", HTML_CONTENT_TYPE, Payload_Digest=digest(b"other")),
            both_types,
            "payload digest differs",
        ),
        (
            response(b"text", HTML_CONTENT_TYPE, "Content-Encoding: gzip"),
            ["metadata"],
            "undecodable body",
        ),
    ]
    rows = collect_derived_records(spark, *(record for record, _, _ in cases))
    assert [(row.warc_type, row.problem) for row in rows] == [
        (warc_type, problem)
        for _, warc_types, problem in cases
        for warc_type in warc_types
    ]


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", '<a "', "<!--", "<script ", "<title", "&", "<p a='b' ", " href="],
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    parse_html_page("<a " + piece * 100_000)
    assert time.process_time() - start_time < 3


def test_retried_task_writes_each_record_exactly_once(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("crash made up for the test")

    records_df = make_df(
        spark, "record binary", [(response(b"%d" % i),) for i in range(4)]
    ).coalesce(2)
    write_warc(
        records_df.mapInArrow(fail_first_attempt, "record binary"), str(tmp_path)
    )
    assert collect_sorted_tuples(
        read_warc(spark, str(tmp_path))
    ) == collect_sorted_tuples(records_df)


def test_files_round_trip(spark, tmp_path):
    text = generate_text(300_000, seed=1)
    sources = [
        response(f"<p>{text}".encode(), HTML_CONTENT_TYPE),
        response(b"\r\n\r\nWARC/1.1\r\n\r\n", Record_ID="<urn:test:2>"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain one.warc").write_bytes(
        b"".join(sources) + sources[1][:-9]
    )
    (tmp_path / "in" / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, sources))
    )
    records_df = read_warc(spark, str(tmp_path / "in"))
    assert sorted(row.record for row in records_df.collect()) == sorted(
        [*sources, *sources, sources[1][:-9]]
    )

    derived_df = derive_records(
        with_conflicting_columns(records_df, "warc_type", "problem")
    )
    assert "Exchange" not in get_physical_plan(derived_df)
    assert {
        get_content_block(row).decode()
        for row in derived_df.where("warc_type = 'conversion'").collect()
    } == {text}
    assert (
        sum(
            row.records
            for row in write_warc(derived_df, str(tmp_path / "out")).collect()
        )
        == 7
    )
    assert collect_sorted_tuples(
        read_warc(spark, str(tmp_path / "out"))
    ) == collect_sorted_tuples(derived_df, "record")
    with pytest.raises(FileExistsError):
        write_warc(derived_df, str(tmp_path / "out"))
    assert collect_derived_records(spark) == []
