"""Tests for PII tagger training, exact decoding and redaction, including false positives. All PII is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from platewatch.llm.corpus import read_documents
from platewatch.llm.pii import (
    SPANS_TYPE,
    find_personal_data,
    label_by_patterns,
    redact_personal_data,
    train_tagger,
)
from platewatch.llm.pii_forms import KINDS, generate_synthetic_item, pattern_spans
from platewatch.llm.spans import build_span_report
from platewatch.llm.tagger import SYMBOLS, Tagger, viterbi_decode
from platewatch.llm.tagger_training import (
    compute_loss_and_gradients,
    init_tagger,
    get_weights,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple]:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])
            luhn_digits = "".join(
                str(int(digit) * (1 + i % 2))
                for i, digit in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 14 <= len(digits) <= 19
                    and sum(map(int, luhn_digits)) % 10 == 0
                )
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, sample_dir) -> Tagger:
    return train_tagger(
        label_by_patterns(read_documents(spark, sample_dir).where("doc_id < 500"))
    )


def test_pattern_spans_match_reference_implementation():
    rng = random.Random(0)
    fragments = [
        *"a_@@..  -+()é٣01",
        "256",
        "0007",
        "1.2",
        "b.org",
        "4111 1111",
        "11111111",
        "+49",
        "555",
        "x@y.z",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(20_000)
    ]
    actual = list(map(pattern_spans, texts))
    assert actual == list(map(plain_spans, texts))
    assert {span.kind for spans in actual for span in spans} == set(KINDS)
    assert pattern_spans("a" * 300_000 + " @ +" + "1" * 300_000 + ".2.3.4") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = init_tagger(["a", "b"], 3, rng)
    model = Tagger(
        model.kinds, *(weights.astype(float) for weights in get_weights(model))
    )
    symbols = rng.integers(SYMBOLS, size=(9, 4))
    tags = rng.integers(5, size=(9, 4))
    loss, gradients = compute_loss_and_gradients(model, symbols, tags)
    for name, gradient in zip(
        ("embeddings", "gates", "emissions", "transitions"), gradients
    ):
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed_loss, _ = compute_loss_and_gradients(
            replace(model, **{name: getattr(model, name) + delta}), symbols, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(15, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = np.array([0, 1, 7, 10, 15])

    def find_best_path(segment: np.ndarray) -> tuple:
        def score_path(path: tuple) -> float:
            return (
                segment[range(len(path)), path].sum()
                + transitions[(0, *path), (*path, 0)].sum()
            )

        return max(product(range(3), repeat=len(segment)), key=score_path)

    expected = [
        tag
        for segment in np.split(scores, offsets[1:-1])
        for tag in find_best_path(segment)
    ]
    assert viterbi_decode(scores, offsets, transitions).tolist() == expected


def test_pruning_does_not_change_best_path(tagger, monkeypatch):
    rng = random.Random(1)
    texts = [
        " ".join(
            f"{generate_text(n % 9, n)} {generate_synthetic_item(rng, [])[0]}"
            for _ in range(12)
        )
        for n in range(40)
    ]
    spans_with_pruning = tagger.tag(texts)
    monkeypatch.setattr(
        Tagger, "_may_be_inside", lambda _, gains: np.ones(gains.shape, bool)
    )
    assert tagger.tag(texts) == spans_with_pruning


def test_detects_full_span_across_window_boundary(tagger):
    texts = [
        f"{generate_text(90, 1)[:offset]} jo.doe@mail.example.org {generate_text(30, 2)}"
        for offset in range(285, 325)
    ]
    actual = [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(texts, tagger.tag(texts))
    ]
    assert actual == [[("email", "jo.doe@mail.example.org")]] * len(texts)


def test_tagger_alone_detects_held_out_pii_without_flagging_clean_documents(
    spark, sample_dir, tagger
):
    texts = [
        row.text
        for row in read_documents(spark, sample_dir).where("doc_id >= 500").collect()
    ]

    def get_char_positions(doc_spans: list[list]) -> set[tuple[int, int]]:
        return {
            (row, pos)
            for row, spans in enumerate(doc_spans)
            for _, start, end in spans
            for pos in range(start, end)
        }

    predicted = get_char_positions(tagger.tag(texts))
    expected = get_char_positions([pattern_spans(text, False) for text in texts])
    assert len(predicted & expected) > 0.97 * len(predicted | expected) > 0
    assert {row for row, _ in predicted} == {row for row, _ in expected}


def test_redacts_standard_and_obfuscated_formats(spark, tagger):
    cases = {
        "é😀 write to jo@example.org or 192.0.2.1 today": "é😀 write to [EMAIL] or [IP] today",
        "4111111111111111@example.org": "[EMAIL]",
        "write to jo.doe [at] example [dot] org and wait": "write to [EMAIL] and wait",
        "then call (212) 555-0142 at noon": "then call [PHONE] at noon",
        "on 2024-05-06 at 10:30, version 1.2.3 cost $1,200.50": "on 2024-05-06 at 10:30, version 1.2.3 cost $1,200.50",
    }
    texts = [*cases, *EDGE_CASE_TEXTS]
    redacted_df = redact_personal_data(
        with_conflicting_columns(documents(spark, texts, [None] * len(texts)), "spans"),
        tagger,
    )
    assert [(row.text, row.spans) for row in redacted_df.collect()] == [
        (cases.get(text, text), "clash") for text in texts
    ]
    assert "Exchange" not in get_physical_plan(redacted_df)
    assert [row.spans for row in find_personal_data(redacted_df, tagger).collect()] == [
        []
    ] * len(texts)
    assert find_personal_data(documents(spark, []), tagger).collect() == []


def test_report_includes_every_standard_span(spark, sample_dir, tagger):
    docs_df = read_documents(spark, sample_dir)
    report = {
        row.doc_id: row
        for row in build_span_report(
            find_personal_data(docs_df, tagger), KINDS
        ).collect()
    }
    for doc in docs_df.collect():
        spans, row = plain_spans(doc.text), report[doc.doc_id]
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("likely_")
            )
            == serialized_spans
        )
    assert any("likely_" in row.spans for row in report.values())


def test_training_ignores_invalid_labels(spark):
    invalid_spans = [
        None,
        {"kind": "name", "start": 0, "end": 2},
        {"kind": "ip", "start": 2, "end": 99},
        {"kind": "ip"},
    ]
    labelled_df = make_df(
        spark,
        f"doc_id bigint, text string, spans {SPANS_TYPE}",
        [(1, None, None), (None, "some text", invalid_spans)],
    )
    assert [
        span.kind for span in train_tagger(labelled_df).tag(["and 198.51.100.7 and"])[0]
    ] == ["ip"]
