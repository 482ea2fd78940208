"""Hashed word shingles of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from platewatch.llm.arrays import RaggedArray, mix64, sizes_to_offsets, concat_ranges

SHINGLE_WORDS = 5
# Makes the shingle hash sensitive to word order; any large odd number works.
_HASH_MULTIPLIER = np.uint64(0x2545F4914F6CDD1B)


def shingle_hashes(texts: pa.Array, width: int) -> RaggedArray:
    """Return a 64-bit hash of every ``width`` consecutive words of each text, in order and including duplicates.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words yields one
    shingle, and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary())
    codes = encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.uint64
    )
    words = RaggedArray(hashes[codes], tokens.offsets.to_numpy()).where(
        (RaggedArray.from_bytes(vocabulary).sizes > 0)[codes]
    )

    # Pad each text with zeros so a short text's only shingle does not include words from the next text.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    rolling_hashes = padded
    for shift in range(1, width):
        rolling_hashes = rolling_hashes[:-1] * _HASH_MULTIPLIER + padded[shift:]
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    starts = words.offsets[:-1] + np.arange(len(words)) * (width - 1)
    return RaggedArray(
        mix64(rolling_hashes[concat_ranges(starts, counts)]), sizes_to_offsets(counts)
    )


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text in ascending order."""
    shingles = shingle_hashes(texts, width)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets] = True
    return shingles.where(is_first_occurrence[:-1])
