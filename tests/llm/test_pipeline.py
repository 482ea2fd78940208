"""End-to-end tests that the packed tokens reflect every pipeline stage. All PII is synthetic."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from platewatch.llm.corpus import DOCUMENTS
from platewatch.llm.steps import materialize_step
from tests.llm.support import (
    documents,
    encode_with_reference_tokenizer,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples


def test_stages_filter_deduplicate_redact_and_pack(spark):
    clean_docs = {doc_id: generate_text(150, doc_id) for doc_id in range(60)} | {
        60: generate_text(20_000, 60)
    }
    pii_docs = {
        70: f"{generate_text(50, 70)} jo.doe@example.org {generate_text(50, 71)}"
    }
    duplicates = [
        (0, clean_docs[0]),
        (80, clean_docs[1]),
        (81, clean_docs[2].upper() + " the end"),
    ]
    unknown_lang_rows = [(90, None), (91, ""), (92, "12 34"), (93, "日本語のテキスト")]
    rows = [
        (*row, "aa") for row in [*clean_docs.items(), *pii_docs.items(), *duplicates]
    ] + unknown_lang_rows
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS, rows), "score", "rejected", "key", "spans", "length"
    )
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize_step(
                stage(spark, stage_dfs[-1] if stage_dfs else docs_df, "unused")
            )
        )

    *filtered_dfs, packed_df = stage_dfs
    redacted_docs = clean_docs | {
        70: pii_docs[70].replace("jo.doe@example.org", "[EMAIL]")
    }
    expected = [
        [*clean_docs.items(), *pii_docs.items(), *duplicates],
        (clean_docs | pii_docs).items(),
        redacted_docs.items(),
    ]
    assert [collect_sorted_tuples(df, "doc_id", "text") for df in filtered_dfs] == list(
        map(sorted, expected)
    )
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    tokens_by_doc = {doc_id: [] for doc_id in redacted_docs}
    for piece in packed_df.orderBy("start").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_bytes, "<u2").tolist()
    assert tokens_by_doc == {
        doc_id: [*encode_with_reference_tokenizer(text), 2]
        for doc_id, text in redacted_docs.items()
    }


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_replaces_invalid_utf8_bytes(spark, tmp_path):
    # The first document deliberately contains invalid UTF-8.
    rows = [
        (doc_id, generate_text(150, doc_id).encode() + b" \xff" * (doc_id == 0))
        for doc_id in range(20)
    ]
    docs_df = make_df(spark, "doc_id bigint, raw binary", rows).selectExpr(
        "doc_id", "string(raw) AS text", "'aa' AS lang"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    piece = corpus_pipeline.run(spark, str(tmp_path)).where("doc_id = 0").first()
    assert np.frombuffer(piece.token_bytes, "<u2").tolist() == [
        *encode_with_reference_tokenizer(f"{generate_text(150, 0)} \ufffd"),
        2,
    ]
