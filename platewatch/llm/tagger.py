"""A character-level BiLSTM-CRF span tagger: the LSTM produces emission scores, and the CRF adds transition scores.

Tags follow the BIO scheme: tag 0 is outside any span, and each span kind has a begin tag and an inside tag. Arrays are
time-major with the batch of windows on the last axis, so each time step is one vectorized operation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from platewatch.llm.arrays import sizes_to_offsets, run_offsets

# ASCII characters use their code point as the symbol id. All others share one id, and another pads the ends of a text.
_NON_ASCII, PADDING, SYMBOLS = 128, 129, 130
OUTSIDE = 0
_WINDOWS_PER_BATCH = 512


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def text_to_symbols(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), _NON_ASCII
    ).astype(np.uint8)


def spans_to_tags(
    spans: Sequence[Span], text_length: int, kinds: Sequence[str]
) -> np.ndarray:
    """Return the BIO tag of each character. Where spans overlap, the longer one takes precedence."""
    tags = np.zeros(text_length, np.uint8)
    for kind, start, end in sorted(spans, key=lambda span: span.end - span.start):
        tags[start:end] = 2 * kinds.index(kind) + 2
        tags[start] -= 1
    return tags


@dataclass(frozen=True)
class Tagger:
    """A BiLSTM-CRF model with a few thousand parameters.

    For each direction, ``gates`` projects the previous hidden state, the symbol embedding and a bias term to the input,
    forget and output gates and the candidate cell state. ``emissions`` projects both directions' hidden states and a
    bias term to tag scores.
    """

    kinds: tuple[str, ...]
    embeddings: np.ndarray
    gates: np.ndarray
    emissions: np.ndarray
    transitions: np.ndarray

    @property
    def hidden(self) -> int:
        return self.gates.shape[1] // 4

    def read(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the BiLSTM over windows of symbols and return each step's input, previous hidden state first.

        If ``cache`` is given, each step's gate activations and cell states are appended to it for backpropagation.
        """
        hidden_size, (seq_len, batch_size) = self.hidden, symbols.shape
        inputs = np.empty(
            (seq_len + 1, 2, self.gates.shape[2], batch_size), self.gates.dtype
        )
        inputs[0, :, :hidden_size], inputs[:, :, -1] = 0, 1
        embedded = self.embeddings.take(symbols, axis=1).swapaxes(0, 1)
        inputs[:-1, 0, hidden_size:-1], inputs[:-1, 1, hidden_size:-1] = (
            embedded,
            embedded[::-1],
        )
        cells = np.zeros((2, hidden_size, batch_size), self.gates.dtype)
        for step in range(seq_len):
            activations = (self.gates @ inputs[step]).reshape(
                2, 4, hidden_size, batch_size
            )
            # The sigmoid is a scaled and shifted tanh, so one call covers the three gates and the candidate.
            np.tanh(activations, out=activations)
            activations[:, :3] *= 0.5
            activations[:, :3] += 0.5
            input_gate, forget_gate, output_gate, candidate = activations.swapaxes(0, 1)
            prev_cells = cells
            cells = forget_gate * cells + input_gate * candidate
            np.multiply(
                output_gate, np.tanh(cells), out=inputs[step + 1, :, :hidden_size]
            )
            if cache is not None:
                cache.append((activations, prev_cells, cells))
        return inputs

    def features(self, inputs: np.ndarray) -> np.ndarray:
        """Concatenate the forward and backward hidden states and a bias term for each character."""
        return np.concatenate(
            [
                inputs[1:, 0, : self.hidden],
                inputs[:0:-1, 1, : self.hidden],
                inputs[1:, 0, -1:],
            ],
            1,
        )

    def tag(
        self, texts: Sequence[str], stride: int = 320, margin: int = 32
    ) -> list[list[Span]]:
        """Predict the spans in each text.

        The network runs on sliding windows of ``stride`` characters with ``margin`` characters of overlap on both
        sides, and each character is scored in the window where it has that much context. Viterbi decoding then finds
        one path through the whole text, so a span can cross any number of windows without conflicting predictions.
        """
        window_counts = np.array([-(-len(text) // stride) for text in texts], np.int64)
        text_offsets = sizes_to_offsets(window_counts * stride + margin) + margin
        padded = np.full(text_offsets[-1] + stride + margin, PADDING, np.uint8)
        for text, offset in zip(texts, text_offsets):
            padded[offset : offset + len(text)] = text_to_symbols(text)
        starts = (
            np.arange(window_counts.sum()) * stride
            + np.repeat(np.arange(len(texts)), window_counts) * margin
        )
        windows = sliding_window_view(padded, stride + 2 * margin)

        def score_windows(window_starts: np.ndarray) -> Iterator[np.ndarray]:
            for batch_starts in np.array_split(
                window_starts, len(window_starts) // _WINDOWS_PER_BATCH + 1
            ):
                symbols = np.ascontiguousarray(windows[batch_starts].T)
                yield self.emissions @ self.features(self.read(symbols))[
                    margin : margin + stride
                ]

        # Store only one value per character, then recompute full scores for the few windows that may contain a span.
        gains = np.concatenate(
            [self._most_gained(scores).T for scores in score_windows(starts)]
        )
        is_candidate = self._may_be_inside(gains) & (
            windows[starts, margin : margin + stride] != PADDING
        )
        has_candidate = is_candidate.any(axis=1)
        window_idx, step_idx = np.nonzero(is_candidate[has_candidate])
        scores = np.concatenate(list(score_windows(starts[has_candidate])), axis=2)[
            step_idx, :, window_idx
        ]
        positions = starts[has_candidate][window_idx] + margin + step_idx
        tags = viterbi_decode(
            scores, run_offsets(positions - np.arange(len(positions))), self.transitions
        )
        return self._spans(
            positions[tags != OUTSIDE], tags[tags != OUTSIDE], text_offsets
        )

    def _most_gained(self, scores: np.ndarray) -> np.ndarray:
        """Return a per-character upper bound on the score gained by choosing a span tag over ``OUTSIDE``."""
        max_entry_gain = (
            self.transitions[:, 1:].max(axis=0) - self.transitions[OUTSIDE, OUTSIDE]
        )
        return (scores[:, 1:] + max_entry_gain[:, None]).max(axis=1) - scores[
            :, OUTSIDE
        ]

    def _may_be_inside(self, gains: np.ndarray) -> np.ndarray:
        """Return a pruning mask that is False where every segment covering a character scores below ``OUTSIDE``."""
        max_exit_gain = (
            self.transitions[1:, OUTSIDE].max() - self.transitions[OUTSIDE, OUTSIDE]
        )
        prefix_sums = np.append(0, np.cumsum(gains, dtype=float))
        max_segment_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return (max_segment_gain + max_exit_gain >= 0).reshape(gains.shape)

    def _spans(
        self, positions: np.ndarray, tags: np.ndarray, text_offsets: np.ndarray
    ) -> list[list[Span]]:
        """Merge adjacent tagged characters into spans, choosing each span's kind by majority vote."""
        kinds = (tags - 1) // 2
        spans = [[] for _ in text_offsets[1:]]
        bounds = run_offsets(positions - np.arange(len(positions)))
        for first, size in zip(bounds[:-1], np.diff(bounds).tolist()):
            text_id = np.searchsorted(text_offsets, positions[first], "right") - 1
            start = int(positions[first] - text_offsets[text_id])
            kind = np.bincount(kinds[first : first + size]).argmax()
            spans[text_id].append(Span(self.kinds[kind], start, start + size))
        return spans


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the most likely tags for concatenated segments, assuming each is preceded and followed by ``OUTSIDE``."""
    longest_first = np.argsort(-np.diff(offsets))
    starts = offsets[longest_first]
    sizes = np.diff(offsets)[longest_first]
    active_counts = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
    best_scores = np.full((len(starts), len(transitions)), -np.inf)
    best_scores[:, OUTSIDE] = 0
    backpointers = np.empty(scores.shape, np.uint8)
    for step, count in enumerate(active_counts):
        idx = starts[:count] + step
        path_scores = best_scores[:count, None, :] + transitions.T
        backpointers[idx], best_scores[:count] = (
            path_scores.argmax(axis=2),
            path_scores.max(axis=2) + scores[idx],
        )

    tags = np.empty(len(scores), np.int64)
    current_tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        idx = starts[:count] + step
        tags[idx] = current_tags[:count]
        current_tags[:count] = backpointers[idx, tags[idx]]
    return tags
