"""Detect and redact personal data (PII) with a trained character-level tagger.

The tagger scans every character of every text. Regex matches of the standard formats are treated as certain and always
reported unchanged; the tagger adds what the patterns miss, such as obfuscated addresses, national phone numbers and
card numbers with an invalid checksum. Detection requires no shuffle.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.llm.arrays import map_texts
from platewatch.llm.corpus import bounded_sample, read_documents
from platewatch.llm.pii_forms import (
    KINDS,
    sort_spans,
    is_plausible,
    generate_synthetic_item,
    pattern_spans,
)
from platewatch.llm.spans import build_span_report
from platewatch.llm.tagger import PADDING, Span, Tagger, text_to_symbols, spans_to_tags
from platewatch.llm.tagger_training import fit_tagger
from platewatch.sources.workspace import materialize

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
EXCERPT_LENGTH, SPANS_PER_DOCUMENT = 72, 4


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Add training ``spans`` to an unlabelled corpus by matching the standard formats, without checksum validation."""

    def label_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [pattern_spans(text, check_sums=False) for text in texts.to_pylist()],
            _SPANS_ARROW_TYPE,
        )

    return docs.withColumn("spans", map_texts("text", label_batch, SPANS_TYPE))


def train_tagger(
    labelled_docs: DataFrame,
    kinds: Sequence[str] = KINDS,
    sample_size: int = 3000,
    num_synthetic: int = 16_000,
) -> Tagger:
    """Train a tagger on the ``text`` and ``spans`` of at most ``sample_size`` documents.

    Each sampled document contributes one random excerpt and one around each of up to four spans. Spans with other
    kinds, null fields or out-of-range offsets are ignored. Synthetic examples insert generated PII and hard negatives
    into the sampled text; if the input is empty, the tagger is trained on synthetic examples only.
    """

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["text"], batch["spans"])
            excerpts = [
                excerpt.tobytes()
                for text, spans in rows
                for excerpt in _sample_excerpts(text.as_py(), spans.as_py(), kinds)
            ]
            yield pa.record_batch({"excerpt": pa.array(excerpts, pa.binary())})

    sample = materialize(
        bounded_sample(labelled_docs.select("doc_id", "text", "spans"), sample_size)
    )
    collected = sorted(
        row.excerpt
        for row in sample.mapInArrow(extract_excerpts, "excerpt binary").collect()
    )
    real_excerpts = [
        np.frombuffer(excerpt, np.uint8).reshape(2, -1) for excerpt in collected
    ]
    examples = np.array(
        [
            *real_excerpts,
            *_generate_synthetic_excerpts(real_excerpts, kinds, num_synthetic),
        ]
    )
    return fit_tagger(examples[:, 0], examples[:, 1], kinds)


def _sample_excerpts(
    text: str | None, labels: list[dict] | None, kinds: Sequence[str]
) -> Iterator[np.ndarray]:
    if not text:
        return
    raw_spans = (
        Span(label["kind"], label["start"], label["end"])
        for label in labels or []
        if label
    )
    candidates = (span for span in raw_spans if None not in span and span.kind in kinds)
    spans = [span for span in candidates if 0 <= span.start < span.end <= len(text)]
    rng = random.Random(text)
    tagged = _encode_tagged_text(text, spans, kinds)
    random_offset = rng.randrange(len(text))
    yield _excerpt_around_span(tagged, random_offset, random_offset + 1, rng)
    for span in rng.sample(spans, min(len(spans), SPANS_PER_DOCUMENT)):
        yield _excerpt_around_span(tagged, span.start, span.end, rng)


def _encode_tagged_text(
    text: str, spans: list[Span], kinds: Sequence[str]
) -> np.ndarray:
    """Encode a text as two rows, symbols then tags, padded by ``EXCERPT_LENGTH`` on both sides."""
    tagged = np.zeros((2, len(text) + 2 * EXCERPT_LENGTH), np.uint8)
    tagged[0] = PADDING
    tagged[:, EXCERPT_LENGTH:-EXCERPT_LENGTH] = text_to_symbols(text), spans_to_tags(
        spans, len(text), kinds
    )
    return tagged


def _excerpt_around_span(
    tagged: np.ndarray, start: int, end: int, rng: random.Random
) -> np.ndarray:
    excerpt_start = (
        EXCERPT_LENGTH + start - rng.randint(0, max(EXCERPT_LENGTH - (end - start), 0))
    )
    return tagged[:, excerpt_start : excerpt_start + EXCERPT_LENGTH]


def _generate_synthetic_excerpts(
    real_excerpts: list[np.ndarray], kinds: Sequence[str], count: int
) -> Iterator[np.ndarray]:
    rng = random.Random(0)
    pii_free = (
        symbols[symbols != PADDING] for symbols, tags in real_excerpts if not tags.any()
    )
    contexts = [symbols.tobytes().decode("latin-1").split(" ") for symbols in pii_free]
    vocabulary = [
        word
        for words in contexts
        for word in words
        if word.isascii() and word.isalpha() and len(word) <= 10
    ]
    for _ in range(count):
        (item, kind), words = generate_synthetic_item(rng, vocabulary), rng.choice(
            contexts or [[]]
        )
        if not words or rng.random() < 0.2:
            words = [
                filler
                for filler, filler_kind in (
                    generate_synthetic_item(rng, vocabulary) for _ in range(4)
                )
                if not filler_kind
            ]
            words = " and ".join(["", *words, ""]).split()
        insert_at = rng.randint(0, len(words))
        prefix = " ".join(words[:insert_at]) + rng.choice(
            (" ", " ", " ", "\n", ": ", " <", ". ")
        ) * bool(insert_at)
        suffix = rng.choice((" ", " ", " ", "\n", ", ", "> ", ". ", "!! ")) * (
            insert_at < len(words)
        ) + " ".join(words[insert_at:])
        start, end = len(prefix), len(prefix) + len(item)
        spans = [Span(kind, start, end)] if kind in kinds else []
        yield _excerpt_around_span(
            _encode_tagged_text(prefix + item + suffix, spans, kinds), start, end, rng
        )


def _detect_spans(texts: list[str], tagger: Tagger) -> Iterator[list[Span]]:
    """Yield each text's regex matches, plus plausible tagger spans that do not overlap them as ``likely_`` kinds."""
    for text, predicted_spans in zip(texts, tagger.tag(texts)):
        regex_spans, is_covered = pattern_spans(text), np.zeros(len(text), bool)
        for _, start, end in regex_spans:
            is_covered[start:end] = True
        candidates = (span for span in predicted_spans if is_plausible(span, text))
        likely_spans = [
            Span(f"likely_{kind}", start, end)
            for kind, start, end in candidates
            if not is_covered[start:end].any()
        ]
        yield sort_spans(regex_spans + likely_spans)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add the PII ``spans`` found in the full ``text``, ordered by start and then kind, with offsets in code points.

    Null and empty texts have no spans. Other columns and duplicate rows pass through; existing ``spans`` are replaced.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(_detect_spans(texts.to_pylist(), tagger)), _SPANS_ARROW_TYPE
        )

    return docs.withColumn("spans", map_texts("text", detect_batch, SPANS_TYPE))


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``; overlapping spans share the first placeholder.

    Null texts, texts without PII and all other columns are left unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        originals = texts.to_pylist()
        detections = zip(originals, _detect_spans(originals, tagger))
        return pa.array(
            [
                _redact_spans(text, spans) if spans else None
                for text, spans in detections
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", F.coalesce(map_texts("text", redact_batch, "string"), "text")
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.removeprefix('likely_').upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's standard-format PII counts by kind and all its spans, including tagger predictions."""
    docs = read_documents(spark, data_dir)
    return build_span_report(
        find_personal_data(docs, train_tagger(label_by_patterns(docs))), KINDS
    )
