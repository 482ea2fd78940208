"""MinHash signatures of shingle sets, and the match threshold for near-duplicate candidates."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh3_128_digest

from platewatch.llm.arrays import RaggedArray, map_texts, matrix_to_ragged, mix64
from platewatch.llm.shingles import SHINGLE_WORDS, shingle_sets

_SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, signature array<bigint>, residues binary"
)
_PRODUCTS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class SimilarityConfig:
    """Defines near duplicates as texts with at least ``percent`` Jaccard similarity on shingles of length ``words``.

    ``miss_rate`` bounds the false negative rate at that threshold. More similar pairs are missed far less often.
    """

    words: int = SHINGLE_WORDS
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100 or self.matches < 1:
            raise ValueError(
                f"Signatures of this length cannot find such pairs reliably: {self}"
            )

    @property
    def matches(self) -> int:
        """The minimum number of matching signature coordinates for a candidate pair."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the shingle set's size (``n_shingles``), ``digest``, ``signature`` and ``residues``.

        Each signature value is a 64-bit hash of the coordinate and its minimum shingle, so unrelated texts do not
        collide regardless of corpus size. The ``residues`` hold one byte per coordinate, an eighth of the signature's
        size, and match wherever the signature values do.
        """
        return map_texts(text, self._sketches, _SKETCH_SCHEMA)

    def residue_matrix(self, residues: pa.Array) -> np.ndarray:
        return RaggedArray.from_bytes(residues).values.reshape(-1, self.coordinates)

    def _sketches(self, texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, self.words)
        seeds = mix64(np.arange(self.coordinates))
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        multipliers = seeds.astype(np.uint32)[:, None] | 1
        min_shingles = np.zeros((len(sets), self.coordinates), np.uint64)
        for row in np.flatnonzero(sets.sizes):
            shingles = sets[row]
            hashes = (shingles >> 32).astype(np.uint32) | 1
            batch_size = _PRODUCTS_PER_BATCH // len(shingles) + 1
            for start in range(0, self.coordinates, batch_size):
                batch_slice = slice(start, start + batch_size)
                min_shingles[row, batch_slice] = shingles[
                    (multipliers[batch_slice] * hashes).argmin(axis=1)
                ]
        signatures = mix64(min_shingles ^ seeds)
        columns = {
            "n_shingles": sets.sizes,
            "digest": [
                xxh3_128_digest(sets[row].tobytes()) for row in range(len(sets))
            ],
            "signature": matrix_to_ragged(signatures.view(np.int64)).to_lists(),
            "residues": matrix_to_ragged(signatures.astype(np.uint8)).to_bytes(),
        }
        return pa.record_batch(columns).to_struct_array()
