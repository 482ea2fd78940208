"""A language classifier: averaged embeddings of hashed subwords with a linear softmax layer (Joulin et al., 2017)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

_BUCKET_BITS = 17
_DIMENSIONS = 16
_LONGEST_SUBWORD = 4
_EPOCHS, _FEWEST_STEPS = 2, 15_000
# Averaging gives each embedding only a fraction of the gradient, so embeddings need a much higher learning rate.
_EMBEDDING_RATE, _SOFTMAX_RATE = 8.0, 0.02
# Number of real examples per scrambled "no language" example.
_SCRAMBLE_EVERY = 10
# Fixed bias on the "no language" logit that a language must overcome. Unseen subwords contribute no evidence.
_NO_LANGUAGE_MARGIN = 2.0
_LETTERS_PER_STEP = 1 << 14


def _letter_code_points(text: str) -> np.ndarray:
    """Return the code points of the lowercased letters, with 0 at each word boundary. Empty if there are no letters."""
    code_points = np.frombuffer(f"{text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    filtered = (code_points * is_letter)[is_letter | np.append(False, is_letter[:-1])]
    return np.append(filtered[-1:], filtered)


def _iter_ngram_buckets(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all character 1- to 4-grams, including word boundaries, one chunk at a time."""
    for start in range(0, len(code_points), _LETTERS_PER_STEP):
        chunk = code_points[start : start + _LETTERS_PER_STEP + _LONGEST_SUBWORD - 1]
        rolling_hash = np.ones(len(chunk) + 1, np.uint32)
        hashes = []
        for offset in range(_LONGEST_SUBWORD):
            rolling_hash = (rolling_hash[:-1] + chunk[offset:]) * np.uint32(0x9E3779B1)
            hashes.append(rolling_hash[:_LETTERS_PER_STEP])
        yield np.concatenate(hashes) >> (32 - _BUCKET_BITS)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier of fixed size (about 8 MB). Its classes are ``languages`` followed by "no language".

    Averaging discards the text length, so calibration scales the logits by ``sharpness`` and by
    ``n / (n + half_evidence)`` for a text of ``n`` letters.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    softmax: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return the class probabilities for each full text, or all zeros for a text with no letters."""
        logits, lengths = self._logits(texts)
        return self._calibrated(logits, lengths) * (lengths > 0)[:, None]

    def _logits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        sums = np.zeros((len(texts), _DIMENSIONS))
        ngram_counts = np.zeros(len(texts))
        lengths = np.zeros(len(texts))
        for row, code_points in enumerate(map(_letter_code_points, texts)):
            lengths[row] = len(code_points)
            for buckets in _iter_ngram_buckets(code_points):
                sums[row] += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                    buckets, axis=0
                )
                ngram_counts[row] += len(buckets)
        return self._classify(sums / np.maximum(ngram_counts, 1)[:, None]), lengths

    def _classify(self, mean_embeddings: np.ndarray) -> np.ndarray:
        logits = mean_embeddings @ self.softmax
        logits[..., -1] += _NO_LANGUAGE_MARGIN
        return logits

    def _calibrated(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * lengths / (lengths + self.half_evidence))[:, None]
        )


def fit_language_model(
    training: Sequence[tuple[str, str]],
    calibration: Sequence[tuple[str, str]],
    seed: int = 0,
) -> LanguageModel:
    """Train on (text, language) pairs with stochastic gradient descent, then calibrate on held-out pairs."""
    rng = np.random.default_rng(seed)
    languages = tuple(sorted({language for _, language in training}))
    softmax_weights = rng.normal(
        0, _DIMENSIONS**-0.5, (_DIMENSIONS, len(languages) + 1)
    ).astype(np.float32)
    model = LanguageModel(
        languages,
        np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32),
        softmax_weights,
    )

    examples = []
    for text, label in _add_scrambled_negatives(training, languages, rng):
        if len(code_points := _letter_code_points(text)):
            buckets, counts = np.unique(
                np.concatenate(list(_iter_ngram_buckets(code_points))),
                return_counts=True,
            )
            examples.append(
                (buckets, (counts / counts.sum()).astype(np.float32), label)
            )
    epochs = max(_EPOCHS, _FEWEST_STEPS // max(len(examples), 1))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, example_idx in enumerate(order):
        buckets, frequencies, label = examples[example_idx]
        embeddings = model.embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ embeddings
        error = _softmax(model._classify(mean_embedding))
        error[label] -= 1
        error *= 1 - step / len(order)
        model.embeddings[buckets] = embeddings - np.outer(
            frequencies, _EMBEDDING_RATE * (softmax_weights @ error)
        )
        softmax_weights -= np.outer(mean_embedding, _SOFTMAX_RATE * error)
    return _calibrate(model, _add_scrambled_negatives(calibration, languages, rng))


def _add_scrambled_negatives(
    pairs: Sequence[tuple[str, str]],
    languages: tuple[str, ...],
    rng: np.random.Generator,
) -> list[tuple[str, int]]:
    """Return (text, class index) pairs for known languages, plus scrambled copies of some labelled "no language"."""
    known = [
        (text, languages.index(language))
        for text, language in pairs
        if language in languages
    ]
    return known + [
        ("".join(rng.permutation(list(text))), len(languages))
        for text, _ in known[::_SCRAMBLE_EVERY]
    ]


def _calibrate(model: LanguageModel, examples: list[tuple[str, int]]) -> LanguageModel:
    """Grid-search for the logit scaling that maximizes held-out likelihood, using Platt-style label smoothing."""
    if not examples:
        return model
    texts, labels = zip(*examples)
    logits, lengths = model._logits(texts)
    targets = np.eye(logits.shape[1])[list(labels)] + 1 / len(examples)
    param_grid = product(np.geomspace(0.25, 32, 29), (1, 3, 10, 30, 100))
    candidates = (
        replace(model, sharpness=sharpness, half_evidence=evidence)
        for sharpness, evidence in param_grid
    )
    return max(
        candidates,
        key=lambda scaled: (
            targets * np.log(scaled._calibrated(logits, lengths) + 1e-300)
        ).sum(),
    )
