"""Compact document fingerprints for estimating the Jaccard similarity of two texts.

Uses one-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava, 2017), truncated to a
few bits per bin (Li and König, 2010). Each shingle is hashed once, and no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.llm.arrays import map_texts, matrix_to_ragged, mix64
from platewatch.llm.shingles import SHINGLE_WORDS, shingle_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Compute fingerprints with ``bins`` values of ``bits`` bits each, over shingles of ``words`` words.

    The default fingerprint takes 128 bytes, and its similarity estimates have a standard error of at most 0.035.
    """

    bins: int = 256
    bits: int = 4
    words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins * self.bits % 64
            or min(self.bins, self.words) < 1
        ):
            raise ValueError(
                f"Bins of 1, 2, 4, 8 or 16 bits must fill whole 64-bit numbers: {self}"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the full text's fingerprint packed into 64-bit integers, or all zeros if the text has no words."""
        return map_texts(text, self._packed, "array<bigint>")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity, from 0 to 1, given two fingerprints. Return null if either is null.

        Corrects for the bias from bins of unrelated texts colliding with probability ``1 / 2 ** bits``.
        """
        low_bit_mask = (
            np.uint64(_EMPTY_BIN // ((1 << self.bits) - 1)).view(np.int64).item()
        )

        def count_differing_bins(a: Column, b: Column) -> Column:
            diff_bits = a.bitwiseXOR(b)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    F.shiftrightunsigned(diff_bits, 1 << step)
                )
            return F.bit_count(diff_bits.bitwiseAND(F.lit(low_bit_mask)))

        mismatch_count = F.aggregate(
            F.zip_with(left, right, count_differing_bins),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        estimate = 1 - mismatch_count / (self.bins * (1 - 0.5**self.bits))
        return (estimate + F.abs(estimate)) / 2

    def _packed(self, texts: pa.Array) -> pa.Array:
        shingles = shingle_hashes(texts, self.words)
        min_hashes = np.full((len(shingles), self.bins), _EMPTY_BIN, np.uint64)
        bins = (((shingles.values >> 32) * np.uint64(self.bins)) >> 32).astype(np.intp)
        np.minimum.at(
            min_hashes.ravel(), shingles.owners() * self.bins + bins, shingles.values
        )
        # Mix in the bin index so that bins densified with the same value have independent chance collisions.
        low_bits = mix64(
            self._densified(min_hashes) ^ mix64(np.arange(self.bins))
        ) & np.uint64((1 << self.bits) - 1)
        low_bits[shingles.sizes == 0] = 0
        shifted = low_bits.reshape(len(min_hashes), -1, 64 // self.bits) << np.arange(
            0, 64, self.bits, dtype=np.uint64
        )
        return matrix_to_ragged(
            np.bitwise_or.reduce(shifted, axis=2).view(np.int64)
        ).to_lists()

    @cached_property
    def _probes(self) -> np.ndarray:
        """Probe sequences, one column per bin. Each is a pseudorandom permutation of all bins, shared by every text."""
        return np.argsort(
            mix64(np.arange(self.bins**2)).reshape(self.bins, self.bins), axis=0
        )

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first originally non-empty bin in its probe sequence."""
        is_empty = min_hashes == _EMPTY_BIN
        dense = min_hashes.copy()
        rows, bins = np.nonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
        for probe_bins in self._probes:
            if not len(rows):
                break
            dense[rows, bins] = fill_values = min_hashes[rows, probe_bins[bins]]
            rows = rows[fill_values == _EMPTY_BIN]
            bins = bins[fill_values == _EMPTY_BIN]
        return dense


def fingerprint_documents(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from ``text``.

    Texts with the same shingles have the same fingerprint, regardless of length. Null, empty and blank texts get an
    all-zero fingerprint. Other columns and duplicate rows are preserved.
    """
    return docs.withColumn("fingerprint", fingerprinter.fingerprint("text"))


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )
