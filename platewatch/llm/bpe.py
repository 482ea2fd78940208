"""Byte-pair encoding (BPE) and decoding of whole texts, using the token IDs from a ``tokenizers`` JSON file.

No shuffle is needed. Each task deduplicates the words in its texts and applies merges through a shared pair
occurrence index (see ``merges``), so the cost of merging a word does not depend on its frequency.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.llm.arrays import (
    SLICE_BYTES,
    RaggedArray,
    to_list_array,
    sizes_to_offsets,
    iter_batch_slices,
    iter_text_batches,
)
from platewatch.llm.corpus import read_documents
from platewatch.llm.merges import MergeRules

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Maximum bytes of text per pair index. Bounds task memory and does not affect the token IDs.
_INDEX_BYTES = 12 << 20
_LATIN_WORD = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
# This byte never occurs in UTF-8, so a word that starts with it can only be a special token.
_SPECIAL_TOKEN_MARKER = b"\xff"


def _byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries, returning the chunks and each text's offset into the chunk array.

    Splits fall before whitespace that follows non-whitespace, and before a digit or symbol that follows a Latin letter.
    """
    text_bytes = RaggedArray.from_bytes(texts)
    positions = np.flatnonzero(text_bytes.values[2:] < ord("A"))
    lead = text_bytes.values[positions]
    prev = text_bytes.values[1:][positions]
    byte = text_bytes.values[2:][positions]
    is_space = (byte == ord(" ")) | (byte - ord("\t") < 5)
    # In UTF-8, the last byte of any non-ASCII whitespace character follows one of these four bytes.
    follows_visible = np.where(
        prev < 0x80, prev > ord(" "), ~np.isin(lead, (0x80, 0x81, 0x9A, 0xC2))
    )
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    follows_letter = ((prev | 0x20) - ord("a") < 26) | (
        (lead == 0xC3) & ((prev | 0x20) != 0xB7)
    )
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    is_boundary[2:][positions[follows_letter | (is_space & follows_visible)]] = True
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(text_bytes.values, boundaries).to_bytes().view(
        pa.string()
    ), np.searchsorted(boundaries, text_bytes.offsets)


class BytePairCodec:
    """Byte-level BPE codec for vocabularies that either preserve case and spaces, or lowercase and mark word endings.

    If ``special_tokens`` is false, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, special_tokens: bool = True):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("Only plain BPE vocabularies are supported")
        self.special_ids: dict[str, int] = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        vocab = model["vocab"] | self.special_ids
        self.size = max(vocab.values()) + 1

        alphabet = _byte_alphabet()
        suffix = model["end_of_word_suffix"] or ""
        self._to_latin1 = {ord(char): byte for byte, char in enumerate(alphabet)}
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._rules = MergeRules(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]), self.size
        )

        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(spec | empty_model))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._specials = (
            sorted(self.special_ids, key=len, reverse=True) if special_tokens else []
        )
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, self._specials)) or '(?!)'})"
        )
        self._folds_words = bool(suffix)
        self._check_chunking()

        self._decodes_bytes = spec["decoder"] is not None
        if self._decodes_bytes and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"The decoder {spec['decoder']['type']} is not supported")
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        as_bytes = self._raw_bytes if self._decodes_bytes else str.encode
        self._tokens = pa.array(
            [as_bytes(id_to_token.get(token_id, "")) for token_id in range(self.size)],
            pa.binary(),
        )

    def _check_chunking(self) -> None:
        expected = (
            ["ab", ",", "éc", "7"] if self._folds_words else ["Ab", ",", " Éc", "7"]
        )
        splits_as_expected = self._split("Ab, Éc7") == [
            word.encode() for word in expected
        ]
        if not splits_as_expected or len(
            _split_into_chunks(pa.array(self._specials, pa.string()))[0]
        ) > len(self._specials):
            raise ValueError(
                "The vocabulary's way of splitting text into words is not supported"
            )

    def _raw_bytes(self, token: str) -> bytes:
        return token.translate(self._to_latin1).encode("latin-1")

    def _split(self, chunk: str) -> list[bytes]:
        """Split a chunk into words using the vocabulary's normalizer and pre-tokenizer."""
        words = []
        for index, part in enumerate(self._special_pattern.split(chunk)):
            if index % 2:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += (
                    self._raw_bytes(word)
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                )
        return words

    def _words(self, chunks: pa.Array) -> pa.Array:
        """Return the words in each chunk. Most chunks are a single Latin word and take a vectorized fast path."""
        space_pattern = r"[ \t\r\n]*" if self._folds_words else " ?"
        is_word = pc.match_substring_regex(
            chunks, f"^{space_pattern}{_LATIN_WORD}$"
        ).to_numpy(zero_copy_only=False)
        single_words = chunks.filter(is_word)
        single_words = (
            pc.utf8_lower(pc.ascii_ltrim_whitespace(single_words))
            if self._folds_words
            else single_words
        )
        split_words = pa.array(
            map(self._split, chunks.filter(~is_word).to_pylist()), pa.list_(pa.binary())
        )
        combined = pa.concat_arrays(
            [
                to_list_array(
                    single_words.view(pa.binary()), np.arange(len(single_words) + 1)
                ),
                split_words,
            ]
        )
        return combined.take(
            np.where(
                is_word, np.cumsum(is_word), len(single_words) + np.cumsum(~is_word)
            )
            - 1
        )

    def _encode_chunks(self, chunks: pa.Array) -> RaggedArray:
        words = self._words(chunks)
        specials = pa.array(
            [_SPECIAL_TOKEN_MARKER + token.encode() for token in self._specials],
            pa.binary(),
        )
        dict_encoded = pa.concat_arrays([specials, words.flatten()]).dictionary_encode()
        word_bytes = RaggedArray.from_bytes(dict_encoded.dictionary[len(specials) :])
        symbols = self._byte_ids[word_bytes.values]
        ends = word_bytes.offsets[1:] - 1
        symbols[ends] = self._last_byte_ids[word_bytes.values[ends]]
        merged = self._rules.apply(RaggedArray(symbols, word_bytes.offsets))
        ids_by_word = RaggedArray(
            np.insert(
                merged.values, 0, [self.special_ids[token] for token in self._specials]
            ),
            np.append(np.arange(len(specials)), merged.offsets + len(specials)),
        )
        return ids_by_word.take(
            dict_encoded.indices.to_numpy()[len(specials) :]
        ).joined(words.offsets.to_numpy())

    def encode(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Encode texts to token IDs, yielding batches in input order."""
        for block in iter_text_batches(texts, _INDEX_BYTES):
            chunks, text_offsets = zip(
                *map(_split_into_chunks, iter_text_batches(block))
            )
            dict_encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
            del chunks
            ids_by_chunk = self._encode_chunks(dict_encoded.dictionary)
            chunk_indices = RaggedArray(
                dict_encoded.indices.to_numpy(),
                sizes_to_offsets([offsets[-1] for offsets in text_offsets]),
            )
            for batch_index, offsets in enumerate(text_offsets):
                yield ids_by_chunk.take(chunk_indices[batch_index]).joined(offsets)

    def decode(self, id_lists: pa.Array) -> Iterator[pa.Array]:
        """Decode lists of token IDs to text, yielding batches in input order."""
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        for rows in iter_batch_slices(sizes, SLICE_BYTES):
            ids = RaggedArray(
                id_lists[rows].flatten().fill_null(-1).to_numpy(),
                sizes_to_offsets(sizes[rows]),
            )
            ids = ids.where((ids.values >= 0) & (ids.values < self.size))
            tokens = to_list_array(self._tokens.take(ids.values), ids.offsets)
            if self._decodes_bytes:
                yield pa.array(
                    [
                        raw.decode(errors="replace")
                        for raw in pc.binary_join(tokens, b"").to_pylist()
                    ]
                )
            else:
                yield pc.binary_join(tokens, b" ").view(pa.string())


@lru_cache(maxsize=4)
def _read_codec(path: str, special_tokens: bool) -> BytePairCodec:
    return BytePairCodec(Path(path).read_text("utf-8"), special_tokens)


def load_codec(path: str | None = None, special_tokens: bool = True) -> BytePairCodec:
    """Load a vocabulary file, by default from ``TOKENIZER_DIR``. Tasks receive the codec and do not need the file."""
    return _read_codec(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
        special_tokens,
    )


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a ``token_ids`` column that encodes the full ``text``. Null or empty text yields an empty array.

    Other columns and duplicate rows are preserved. An existing ``token_ids`` column is replaced.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(RaggedArray.to_lists, codec.encode(texts))

    return docs.withColumn("token_ids", encode("text"))


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace ``decoded_text`` by decoding ``token_ids``, including special tokens.

    Null and unknown IDs are skipped, and a null array yields an empty string. If the vocabulary has no decoder, its
    raw token strings are joined with spaces.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from codec.decode(id_lists)

    return encoded.withColumn("decoded_text", decode("token_ids"))


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Fuse ``encode_documents`` and ``decode_documents`` so that each task uses one Python worker instead of two."""

    @F.arrow_udf("token_ids array<int>, decoded_text string")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for ids in map(RaggedArray.to_lists, codec.encode(texts)):
                decoded = pa.concat_arrays(list(codec.decode(ids)))
                yield pa.StructArray.from_arrays(
                    [ids, decoded], ["token_ids", "decoded_text"]
                )

    with_struct = docs.withColumn("token_ids", round_trip("text"))
    return with_struct.withColumns(
        {name: F.col("token_ids")[name] for name in ("token_ids", "decoded_text")}
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the IDs and decoded text."""
    return encode_and_decode(
        read_documents(spark, data_dir), load_codec(vocabulary)
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
