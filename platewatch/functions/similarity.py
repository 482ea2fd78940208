"""Indel similarity for case-folded strings, and filters that prune most candidate pairs with no false negatives.

The score is ``200 * LCS / (length a + length b)``, where LCS is the length of the longest common subsequence.
Unlike Levenshtein similarity, this penalizes a transposition of adjacent characters only once.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.functions.binding import bind
from platewatch.functions.text import as_column

# A titlecase letter, so it cannot occur in lowercased or uppercased text.
_PAD_CHAR = "\u01c5"
_REPEATS = ("once", "twice", "thrice")
# Leaves room for a carry bit in a signed 64-bit integer.
_WORD_BITS = 62


def common_subsequence_length(a: Column | str, b: Column | str) -> Column:
    """Return the LCS length in code points. Inputs may be any length but must be both lowercase or both uppercase."""
    a, b = as_column(a), as_column(b)
    use_bit_parallel = (
        (F.greatest(F.length(a), F.length(b)) > _WORD_BITS) & (a != "") & (b != "")
    )
    return F.when(use_bit_parallel, _lcs_bit_parallel(a, b)).otherwise(
        _lcs_by_edit_distance(a, b)
    )


def _lcs_bit_parallel(a: Column, b: Column) -> Column:
    """Compute the LCS length with the multi-word bit-parallel algorithm (Hyyrö, 2004), one bit per character of ``a``.

    Addition carries from each word into the next. Each word therefore lags the preceding word by one character of
    ``b``, and reads the carry that the previous step left in that word's spare bit.
    """
    word_mask = (1 << _WORD_BITS) - 1

    def build_masks(word_index: Column) -> Column:
        return bind(
            _code_points(
                F.reverse(F.substr(a, word_index * _WORD_BITS + 1, F.lit(_WORD_BITS)))
            ),
            _position_bitmasks,
        )

    def compute_lcs_length(inputs: Column) -> Column:
        def advance(words: Column, step: Column) -> Column:
            def update_word(word: Column, word_index: Column) -> Column:
                unmatched = word.bitwiseAND(word_mask)
                position_mask = inputs["masks"][word_index][
                    F.get(inputs["b"], step - word_index)
                ]
                matches = unmatched.bitwiseAND(F.coalesce(position_mask, F.lit(0)))
                carry = F.shiftright(
                    F.coalesce(F.get(words, word_index - 1), F.lit(0)), _WORD_BITS
                )
                return (unmatched + matches + carry).bitwiseOR(unmatched - matches)

            return F.transform(words, update_word)

        steps = F.sequence(F.lit(0), F.size(inputs["b"]) + F.size(inputs["masks"]) - 2)
        words = F.aggregate(
            steps, F.array_repeat(F.lit(word_mask), F.size(inputs["masks"])), advance
        )
        return F.aggregate(
            words,
            F.lit(0),
            lambda acc, word: acc
            + _WORD_BITS
            - F.bit_count(word.bitwiseAND(word_mask)),
        )

    all_masks = F.transform(
        F.sequence(F.lit(0), ((F.length(a) - 1) / _WORD_BITS).cast("int")), build_masks
    )
    return bind(
        F.struct(all_masks.alias("masks"), _code_points(b).alias("b")),
        compute_lcs_length,
    )


def _position_bitmasks(characters: Column) -> Column:
    """Map each distinct character to a bitmask of its positions, with the last position in the lowest bit."""

    def build_mask(target: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.aggregate(
            characters,
            zero,
            lambda acc, character: 2 * acc + (character == target).cast("int"),
        )

    return F.map_from_arrays(
        F.array_distinct(characters),
        F.transform(F.array_distinct(characters), build_mask),
    )


def _code_points(text: Column) -> Column:
    return F.transform(F.split(text, ""), lambda character: F.ascii(character))


def _lcs_by_edit_distance(a: Column, b: Column) -> Column:
    """Compute the LCS length with Spark's built-in ``levenshtein``. Faster for short strings, but takes cubic time.

    With enough padding around every character of the longer string, each unmatched character of the shorter one can
    replace a pad character that would be deleted anyway. The edit distance then equals the padded length minus the
    number of matches. The unpadded edit distance bounds the unmatched characters, and therefore the padding needed.
    """
    length_diff = F.length(a) - F.length(b)
    longer = F.when(length_diff >= 0, a).otherwise(b)
    shorter = F.when(length_diff >= 0, b).otherwise(a)
    pad_length = F.levenshtein(a, b) - F.abs(length_diff)
    padding = F.repeat(F.lit(_PAD_CHAR), pad_length)
    padded = F.concat(
        padding, F.call_function("array_join", F.split(longer, ""), padding), padding
    )
    return F.length(padded) - F.levenshtein(padded, shorter)


def similarity(a: Column | str, b: Column | str) -> Column:
    """Return the Indel similarity (0 to 100) of two case-folded strings, or 0 if either is empty."""
    return (
        200.0
        * common_subsequence_length(a, b)
        / F.greatest(F.length(a) + F.length(b), F.lit(1))
    )


def _uses_bigrams(threshold: float) -> bool:
    """Return whether the threshold is at least 200/3, which guarantees that matching strings share a bigram."""
    if not 0 < threshold <= 100:
        raise ValueError(
            f"The similarity threshold must be above 0 and at most 100, not {threshold}"
        )
    return 3 * threshold >= 200


def ngram_hashes(text: Column | str, threshold: float) -> Column:
    """Hash the string's character bigrams, including the boundary bigrams, or its unigrams if the threshold is low."""
    characters = F.split(text, "")
    if not _uses_bigrams(threshold):
        return F.transform(characters, lambda character: F.hash(character))
    return F.zip_with(
        F.array_prepend(characters, ""),
        F.array_append(characters, ""),
        lambda first, second: F.hash(first, second),
    )


def probe_length(text: Column | str, threshold: float) -> Column:
    """Return how many of the string's ``ngram_hashes`` to probe to find every match that meets the threshold.

    A match shares at least ``threshold / (200 - threshold)`` of this string's length, and each insertion or deletion
    breaks at most one shared bigram.
    """
    overlap_factor = 3 * threshold - 200 if _uses_bigrams(threshold) else threshold
    return (
        F.length(text)
        + 1
        - F.ceil(F.length(text) * float(overlap_factor) / (200 - threshold))
    ).cast("int")


def length_bucket(length: Column, threshold: float) -> Column:
    """Return a log-scale length bucket. Strings that could meet the threshold are at most one bucket apart."""
    # The margin prevents rounding errors from placing such strings more than one bucket apart.
    return F.floor(
        F.log((200 - threshold) / threshold + 0.01, F.greatest(length, F.lit(1)))
    )


def fingerprint(text: Column | str) -> Column:
    """Return the ``length`` and bitmasks of the 64 character classes seen at least ``once``, ``twice``, ``thrice``."""

    def add_character(acc: Column, character: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.ascii(character) % 64
        )
        return F.struct(
            (acc["length"] + 1).alias("length"),
            acc["once"].bitwiseOR(bit).alias("once"),
            acc["twice"].bitwiseOR(acc["once"].bitwiseAND(bit)).alias("twice"),
            acc["thrice"].bitwiseOR(acc["twice"].bitwiseAND(bit)).alias("thrice"),
        )

    initial = F.struct(
        F.lit(0.0).alias("length"),
        *(F.lit(0).cast("bigint").alias(name) for name in _REPEATS),
    )
    return F.aggregate(F.split(text, ""), initial, add_character)


def _max_edit_distance(total_length: Column, threshold: float) -> Column:
    """Return an upper bound on the Indel distance between two strings that meet the threshold."""
    # The epsilon prevents a rounding error from lowering the bound by a whole edit.
    return total_length * (1 - threshold / 100) + 1e-6


def passes_fingerprint_filter(
    a: Column | str, b: Column | str, threshold: float
) -> Column:
    """Compare two fingerprints, returning false only if their strings are guaranteed to score below the threshold.

    Each insertion or deletion changes the length by one and flips at most one bit.
    """
    a, b = as_column(a), as_column(b)
    max_distance = _max_edit_distance(a["length"] + b["length"], threshold)
    # This runs in the innermost loop of a join, so sum as doubles to avoid overflow checks.
    hamming_distance = reduce(
        add,
        (F.bit_count(a[name].bitwiseXOR(b[name])).cast("double") for name in _REPEATS),
    )
    return (hamming_distance <= max_distance) & (
        F.abs(a["length"] - b["length"]) <= max_distance
    )


def passes_levenshtein_filter(
    a: Column | str, b: Column | str, threshold: float
) -> Column:
    """Return false only if the strings are guaranteed to score below the threshold.

    Slower than the fingerprint filter, but far more selective. Levenshtein distance also allows substitutions, so it
    is a lower bound on the Indel distance.
    """
    max_distance = _max_edit_distance(F.length(a) + F.length(b), threshold).cast("int")
    return F.call_function("levenshtein", as_column(a), as_column(b), max_distance) >= 0
