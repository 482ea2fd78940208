"""Synthetic documents and helpers for testing the corpus operators."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache

import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.llm.bpe import DEFAULT_VOCABULARY
from platewatch.llm.corpus import DOCUMENTS
from tests.support import make_df

SYLLABLES = ("the", "an", "ing", "er", "st", "on", "ly", "wh", "ed", "ble", "re", "ou")


def generate_words(
    count: int, seed: int, syllables: Iterable[str] = SYLLABLES
) -> list[str]:
    rng, syllables = random.Random(seed), list(syllables)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(
    num_words: int, seed: int, syllables: Iterable[str] = SYLLABLES
) -> str:
    return " ".join(generate_words(num_words, seed, syllables))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "same text twice",
    "same text twice",
    "Ünḯcode ΟΔΟΣ İstanbul 日本語　😀 no break \x00 it's 12.5%",
    "x" * 60_000,
    generate_text(40_000, seed=99),
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame, numbered from 0 unless ``ids`` is given. All other columns are null."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return make_df(
        spark, DOCUMENTS, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.withColumns({name: F.lit("clash") for name in names})


def word_shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_tokenizer(
    name: str = DEFAULT_VOCABULARY, special_tokens: bool = True
) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = not special_tokens
    return tokenizer


def encode_with_reference_tokenizer(
    text: str | None, name: str = DEFAULT_VOCABULARY, special_tokens: bool = True
) -> list[int]:
    return (
        library_tokenizer(name, special_tokens)
        .encode(text or "", add_special_tokens=False)
        .ids
    )
