"""Test that byte-pair encoding produces the same token ids and decoded text as the tokenizers library."""

from __future__ import annotations

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from platewatch.llm import bpe
from platewatch.llm.arrays import RaggedArray
from platewatch.llm.bpe import (
    BytePairCodec,
    bpe_round_trip,
    decode_documents,
    encode_documents,
    load_codec,
)
from platewatch.llm.corpus import read_documents
from platewatch.llm.merges import MergeRules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference_tokenizer,
    library_tokenizer,
    vocabulary_path,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"aab  \n\t'stdÉéàß×÷İΣς́ \u0085 　\x1c\x00\x7f日😀1２²!.,<|>ªµÿ",
    *("<|endoftext|>", "<|startoftext|>", "'re", "'LL", "the", "aaaa"),
]


def encode_texts(codec: BytePairCodec, texts: list[str | None]) -> list[list[int]]:
    return [
        ids
        for batch in codec.encode(pa.array(texts, pa.string()))
        for ids in batch.to_lists().to_pylist()
    ]


@pytest.mark.parametrize("special_tokens", [True, False])
@pytest.mark.parametrize("name", VOCABULARIES)
def test_random_and_edge_case_texts_match_reference_tokenizer(name, special_tokens):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    codec = load_codec(vocabulary_path(name), special_tokens)
    expected = [
        encode_with_reference_tokenizer(text, name, special_tokens) for text in texts
    ]
    assert encode_texts(codec, texts) == expected
    decoded = pa.concat_arrays(
        list(codec.decode(pa.array(expected, pa.list_(pa.int32()))))
    )
    assert decoded.to_pylist() == library_tokenizer(name).decode_batch(
        expected, skip_special_tokens=False
    )


def test_encoding_is_independent_of_pair_index_size(monkeypatch):
    expected = encode_texts(load_codec(), EDGE_CASE_TEXTS)
    monkeypatch.setattr(bpe, "_INDEX_BYTES", 10)
    assert encode_texts(load_codec(), EDGE_CASE_TEXTS) == expected


def test_merges_apply_in_rank_order_and_left_to_right():
    rules = MergeRules(
        np.array([(1, 2, 3), (0, 0, 4), (0, 1, 5), (4, 4, 6)]), symbols=7
    )
    words = RaggedArray.from_lists(
        pa.array([[0, 1, 2], [0] * 7, [0], [1], [], [0, 0, 1]], pa.list_(pa.int32()))
    )
    assert rules.apply(words).to_lists().to_pylist() == [
        [0, 3],
        [6, 4, 0],
        [0],
        [1],
        [],
        [4, 1],
    ]


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="later merge"):
        MergeRules(np.array([(0, 2, 3), (0, 1, 2)]), symbols=4)
    spec = json.loads(Path(vocabulary_path()).read_text("utf-8"))
    with pytest.raises(ValueError, match="splitting"):
        BytePairCodec(json.dumps(spec | {"normalizer": None}))


def test_byte_level_vocabulary_round_trips_without_shuffle(spark):
    codec = load_codec(vocabulary_path("byte_bpe_50k.json"))
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS)),
        "token_ids",
        "decoded_text",
    )
    decoded = decode_documents(encode_documents(docs, codec), codec)
    assert [row.decoded_text for row in decoded.collect()] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert decoded.columns == docs.columns
    assert "Exchange" not in get_physical_plan(decoded)
    assert encode_documents(documents(spark, []), codec).collect() == []


def test_decoding_skips_null_and_unknown_ids(spark):
    encoded = make_df(
        spark,
        "token_ids array<int>",
        [(None,), ([],), ([320, None, -1, 10**6, 49407],)],
    )
    decoded = decode_documents(encoded, load_codec()).collect()
    assert [row.decoded_text for row in decoded] == ["", "", "a</w> <|endoftext|>"]


def test_sample_corpus_digests_match_reference_tokenizer(spark, sample_dir):
    def compute_expected(text: str) -> tuple:
        ids = encode_with_reference_tokenizer(text)
        decoded = library_tokenizer().decode(ids, skip_special_tokens=False)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), decoded)
        )

    docs = read_documents(spark, sample_dir).collect()
    assert sorted(map(tuple, bpe_round_trip(spark, sample_dir).collect())) == sorted(
        (doc.doc_id, *compute_expected(doc.text)) for doc in docs
    )
