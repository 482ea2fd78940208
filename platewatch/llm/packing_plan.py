"""Compute sequence packing patterns and their repeat counts from a histogram of piece lengths (Krell et al., 2021).

Planning cost and plan size depend on the window size, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by ``repeats`` windows, each holding one piece per entry in ``lengths``."""

    lengths: tuple[int, ...]
    repeats: int


def plan_windows(
    histogram: np.ndarray, depth: int = 3, slots: int = 512
) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[length]`` pieces of each length; the last index is the window size.

    A window is divided into at most ``slots`` slots, and a piece's *size* is the number of slots it needs. Least
    squares gives a repeat count for each combination of at most ``depth`` sizes that fills a window. The counts are
    rounded and capped by the available pieces, and the remaining pieces are packed greedily by exact length.
    """
    remaining = histogram.astype(np.int64)
    window = len(histogram) - 1
    capacity = min(slots, window)
    size_by_length = -(-np.arange(window + 1) * capacity // window)
    lengths_by_size = [
        np.flatnonzero(size_by_length == size) for size in range(capacity + 1)
    ]
    size_counts = np.array([remaining[lengths].sum() for lengths in lengths_by_size])
    combinations = enumerate_exact_fits(size_counts > 0, depth)
    # Weight squared residuals by size: short pieces are easy to pack afterwards, long ones are not.
    solution = nonnegative_least_squares(
        combinations, size_counts, weights=np.sqrt(np.linspace(0, 1, capacity + 1))
    )
    patterns = []
    for index in np.argsort(-solution, kind="stable")[: np.count_nonzero(solution)]:
        length_buckets = [
            lengths_by_size[size].tolist() for size in combinations[index] if size
        ]
        patterns += _repeat_combination(
            remaining, length_buckets, round(solution[index])
        )
    return [*patterns, *_pack_greedily(remaining)]


def enumerate_exact_fits(is_present: np.ndarray, depth: int) -> np.ndarray:
    """Return each combination of at most ``depth`` present sizes that fills a window as a descending, zero-padded row."""
    capacity = len(is_present) - 1
    sizes = np.append(0, np.flatnonzero(is_present))
    prefixes = np.empty((1, 0), np.int64)
    for remaining_depth in range(depth, 1, -1):
        gap = capacity - prefixes.sum(axis=1)
        max_size = prefixes.min(axis=1, initial=capacity)
        rows, size_indices = np.nonzero(
            (sizes <= np.minimum(gap, max_size)[:, None])
            & (sizes * remaining_depth >= gap[:, None])
        )
        prefixes = np.column_stack([prefixes[rows], sizes[size_indices]])
    gap = capacity - prefixes.sum(axis=1)
    return np.column_stack([prefixes, gap])[np.isin(gap, sizes)]


def nonnegative_least_squares(
    combinations: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve for the non-negative repeat counts that minimise the weighted squared error against the histogram.

    Uses the Lawson-Hanson active-set method. Columns are built only for the selected combinations,
    and the inverse of their Gram matrix is updated incrementally as each one enters or leaves.
    """
    scale = max(histogram.max(), 1)
    target = weights * histogram / scale
    size_indices = np.ascontiguousarray(combinations.T)
    selected, columns, gram_inv, repeats = (
        np.empty(0, int),
        np.empty((0, len(target))),
        np.empty((0, 0)),
        np.empty(0),
    )
    for _ in range(3 * len(combinations)):
        neg_gradient = (weights * (target - repeats @ columns))[size_indices].sum(
            axis=0
        )
        entering = neg_gradient.argmax()
        column = weights * np.bincount(combinations[entering], minlength=len(target))
        projection_coeffs = gram_inv @ (columns @ column)
        schur_complement = np.square(column - projection_coeffs @ columns).sum()
        if min(neg_gradient[entering], schur_complement) < _TOLERANCE:
            break
        update_vector = np.append(projection_coeffs, -1)
        gram_inv = np.pad(gram_inv, (0, 1))
        gram_inv += np.outer(update_vector / schur_complement, update_vector)
        selected, columns, repeats = (
            np.append(selected, entering),
            np.vstack([columns, column]),
            np.append(repeats, 0),
        )
        while (unconstrained := gram_inv @ (columns @ target)).min(initial=0) < 0:
            # Move towards the unconstrained solution until a repeat count reaches zero, then drop that combination.
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[negative] / (repeats - unconstrained)[negative]
            leaving = negative[step_sizes.argmin()]
            repeats += step_sizes.min() * (unconstrained - repeats)
            gram_inv -= np.outer(
                gram_inv[leaving] / gram_inv[leaving, leaving], gram_inv[leaving]
            )
            gram_inv = np.delete(np.delete(gram_inv, leaving, 0), leaving, 1)
            selected, columns, repeats = (
                np.delete(array, leaving, 0) for array in (selected, columns, repeats)
            )
        repeats = unconstrained
    return np.bincount(selected, repeats * scale, len(combinations))


def _consume_pieces(
    remaining: np.ndarray, lengths: list[int], max_repeats: int
) -> PackingPattern:
    """Repeat ``lengths`` up to ``max_repeats`` times, as ``remaining`` allows, and decrement its counts in place."""
    required = Counter(lengths)
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // copies for length, copies in required.items()),
        )
    )
    for length, copies in required.items():
        remaining[length] -= repeats * copies
    return PackingPattern(tuple(lengths), repeats)


def _repeat_combination(
    remaining: np.ndarray, length_buckets: list[list[int]], max_repeats: int
) -> Iterator[PackingPattern]:
    """Fill at most ``max_repeats`` windows, each with the longest remaining piece from each of ``length_buckets``."""
    while max_repeats:
        lengths = []
        for bucket in length_buckets:
            available = [
                length for length in bucket if remaining[length] > lengths.count(length)
            ]
            if not available:
                return
            lengths.append(max(available))
        pattern = _consume_pieces(remaining, lengths, max_repeats)
        max_repeats -= pattern.repeats
        yield pattern


def _pack_greedily(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Start each window with the longest piece, then add the longest that fits, unless two others fill it exactly."""
    while remaining.any():
        available = remaining.copy()
        gap = len(remaining) - 1
        lengths = []
        while len(candidates := np.flatnonzero(available[: gap + 1] > 0)):
            exact_fits = candidates[
                (candidates == gap)
                | (available[gap - candidates] > (2 * candidates == gap))
            ]
            length = int(
                exact_fits[-1] if lengths and len(exact_fits) else candidates[-1]
            )
            # No pair can fill a gap over twice the longest length, so add copies in bulk until that point.
            copies = int(max(1, min(available[length], gap // length - 2)))
            lengths += [length] * copies
            available[length] -= copies
            gap -= length * copies
        yield _consume_pieces(remaining, lengths, remaining.max())
