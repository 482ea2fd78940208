"""Train the span tagger by maximizing the CRF log-likelihood with backpropagation through time and Adam."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from platewatch.llm.tagger import OUTSIDE, SYMBOLS, Tagger

_EMBEDDING_SIZE = 8
_BATCH, _RATE, _LARGEST_GRADIENT = 48, 0.03, 5.0
# Weight of the auxiliary per-character loss. It makes the network confident on plain prose without relying on
# transition scores, so inference can prune most characters before Viterbi decoding.
_CHARACTER_LOSS_WEIGHT = 0.15


def init_tagger(
    kinds: Sequence[str], hidden_size: int, rng: np.random.Generator
) -> Tagger:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 * shape[-1] ** -0.5, shape).astype(np.float32)

    num_tags = 2 * len(kinds) + 1
    gates = init_weights(2, 4 * hidden_size, hidden_size + _EMBEDDING_SIZE + 1)
    # Initialize the forget gate biases for memory timescales from one character to about fifty.
    gates[:, hidden_size : 2 * hidden_size, -1] = np.linspace(0, 2, hidden_size)
    embeddings = rng.normal(0, 0.3, (_EMBEDDING_SIZE, SYMBOLS)).astype(np.float32)
    return Tagger(
        tuple(kinds),
        embeddings,
        gates,
        init_weights(num_tags, 2 * hidden_size + 1),
        init_weights(num_tags, num_tags),
    )


def get_weights(tagger: Tagger) -> list[np.ndarray]:
    return [tagger.embeddings, tagger.gates, tagger.emissions, tagger.transitions]


def fit_tagger(
    symbols: np.ndarray,
    tags: np.ndarray,
    kinds: Sequence[str],
    hidden_size: int = 8,
    steps: int = 700,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on equal-length sequences, with one row of ``symbols`` and ``tags`` per sequence."""
    rng = np.random.default_rng(seed)
    tagger = init_tagger(kinds, hidden_size, rng)
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights))
        for weights in get_weights(tagger)
    ]
    for step in range(1, steps + 1):
        batch = rng.integers(len(symbols), size=_BATCH)
        _, grads = compute_loss_and_gradients(tagger, symbols[batch].T, tags[batch].T)
        clip_factor = max(
            1.0, sum(np.square(grad).sum() for grad in grads) ** 0.5 / _LARGEST_GRADIENT
        )
        lr = _RATE * min(1.0, 2 * (1 - step / steps))
        for weights, grad, (first_moment, second_moment) in zip(
            get_weights(tagger), grads, moments
        ):
            first_moment += 0.1 * (grad / clip_factor - first_moment)
            second_moment += 0.01 * (np.square(grad / clip_factor) - second_moment)
            weights -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
    return tagger


def compute_loss_and_gradients(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, list[np.ndarray]]:
    """Return the mean loss over the batch and its gradients, in the same order as ``get_weights``."""
    hidden_size, cache = tagger.hidden, []
    inputs = tagger.read(symbols, cache)
    features = tagger.features(inputs)
    scores = tagger.emissions @ features
    loss, d_scores, d_transitions = _crf_loss(scores, tags, tagger.transitions)
    aux_loss, d_scores_aux = _character_loss(scores, tags)
    loss = loss + _CHARACTER_LOSS_WEIGHT * aux_loss
    d_scores = d_scores + _CHARACTER_LOSS_WEIGHT * d_scores_aux
    d_features = tagger.emissions.T @ d_scores
    d_outputs = np.stack(
        [d_features[:, :hidden_size], d_features[::-1, hidden_size:-1]], axis=1
    )

    activations, prev_cells, cells = map(np.array, zip(*cache))
    (input_gate, forget_gate, output_gate, candidate), tanh_cells = np.moveaxis(
        activations, 2, 0
    ), np.tanh(cells)
    # Derivatives of the cell state (the hidden state, for the output gate) with respect to each pre-activation.
    local_grads = np.stack(
        [candidate, prev_cells, tanh_cells, input_gate * (1 - candidate**2)], axis=2
    )
    local_grads[:, :, :3] *= 2 * activations[:, :, :3] * (1 - activations[:, :, :3])
    dh_dc = output_gate * (1 - tanh_cells**2)
    d_gates = local_grads.reshape(len(symbols), 2, 4 * hidden_size, -1)
    d_inputs = np.zeros_like(inputs)
    d_cells = 0
    gates_transposed = tagger.gates.swapaxes(1, 2)
    for step in reversed(range(len(symbols))):
        d_hidden = d_outputs[step] + d_inputs[step + 1, :, :hidden_size]
        d_cells = d_cells + d_hidden * dh_dc[step]
        d_gates[step] *= np.concatenate([d_cells, d_cells, d_hidden, d_cells], axis=1)
        d_inputs[step] = gates_transposed @ d_gates[step]
        d_cells = d_cells * forget_gate[step]

    d_embedded = (
        d_inputs[:-1, 0, hidden_size:-1] + d_inputs[-2::-1, 1, hidden_size:-1]
    ).swapaxes(0, 1)
    return loss, [
        np.array(
            [np.bincount(symbols.ravel(), row.ravel(), SYMBOLS) for row in d_embedded]
        ),
        (d_gates @ inputs[:-1].swapaxes(2, 3)).sum(axis=0),
        (d_scores @ features.swapaxes(1, 2)).sum(axis=0),
        d_transitions,
    ]


def _character_loss(scores: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the per-character softmax cross-entropy loss and its gradient with respect to ``scores``."""
    one_hot = tags[:, None, :] == np.arange(scores.shape[1])[:, None]
    exp_scores = np.exp(scores)
    probs = exp_scores / exp_scores.sum(axis=1, keepdims=True)
    return (
        -np.log(probs[one_hot]).sum() / scores.shape[2],
        (probs - one_hot) / scores.shape[2],
    )


def _crf_loss(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients with the forward-backward algorithm."""
    seq_len, _, batch_size = scores.shape
    one_hot = np.eye(len(transitions))[
        np.pad(tags, ((1, 1), (0, 0)), constant_values=OUTSIDE)
    ].swapaxes(1, 2)
    # Pad both ends of each sequence with a position constrained to OUTSIDE.
    exp_scores = np.concatenate(
        [one_hot[:1], np.exp(scores, dtype=float), one_hot[-1:]]
    )
    exp_trans = np.exp(transitions, dtype=float)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    normalizers = np.ones((seq_len + 2, 1, batch_size))
    for step in range(1, seq_len + 2):
        forward[step] *= exp_trans.T @ forward[step - 1]
        normalizers[step] = forward[step].sum(axis=0)
        forward[step] /= normalizers[step]
    exp_scores /= normalizers
    for step in range(seq_len, -1, -1):
        backward[step] = exp_trans @ (exp_scores[step + 1] * backward[step + 1])

    expected_counts = exp_trans * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    observed_counts = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
    loss = (
        np.log(normalizers).sum()
        - (one_hot[1:-1] * scores).sum()
        - (observed_counts * transitions).sum()
    )
    d_scores = (forward * backward - one_hot)[1:-1] / batch_size
    return (
        loss / batch_size,
        d_scores.astype(scores.dtype),
        (expected_counts - observed_counts) / batch_size,
    )
