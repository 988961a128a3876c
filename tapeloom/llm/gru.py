"""A gated recurrent unit (GRU) language model over a stream of symbols, implemented in NumPy.

See Cho et al., "Learning Phrase Representations" (2014), and for the class-based softmax Mikolov et al.,
"Extensions of Recurrent Neural Network Language Model" (2011): a symbol's probability is factored as
P(class) * P(symbol | class), so the cost per step is about the square root of the vocabulary size.

A stream is a concatenation of whole documents, each terminated by the end symbol, which resets the hidden
state. It is split into a batch of parallel sequences and processed one window of time steps at a time.
Arrays have shape (step, unit, batch).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tapeloom.llm.arrays import lengths_to_offsets, distinct, run_offsets

_MAX_BATCH_SIZE = 384
_MIN_UPDATES = 512
_SCORING_BATCH_SIZE = 8192
_ADAM_BETAS = 0.9, 0.99


class Weights(NamedTuple):
    """Per-layer views into a flat parameter vector. Gate rows are ordered update, reset, candidate."""

    embedding: np.ndarray
    input: np.ndarray
    input_bias: np.ndarray
    recurrent: np.ndarray
    class_output: np.ndarray
    class_bias: np.ndarray
    symbol_output: np.ndarray
    symbol_bias: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations cached by a window's forward pass for use in its backward pass."""

    embedded: np.ndarray
    goes_on: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    after: np.ndarray


class GruNetwork:
    """GRU architecture for a vocabulary with the given unigram probabilities, sorted in descending order."""

    def __init__(self, unigram_probs: np.ndarray, end_symbol: int, n_units: int):
        self.shares = unigram_probs
        self.end_symbol = end_symbol
        self.n_units = n_units
        # Giving each class an equal sum of sqrt(probability) minimizes the expected cost per token.
        sqrt_probs = np.sqrt(unigram_probs)
        self.class_bounds = run_offsets(
            (
                (sqrt_probs.cumsum() - sqrt_probs)
                / sqrt_probs.sum()
                * math.isqrt(len(unigram_probs) // 2)
            )
            // 1
        )
        n_symbols = len(unigram_probs)
        n_classes = len(self.class_bounds) - 1
        self.classes = np.repeat(
            np.arange(n_classes, dtype=np.uint16), np.diff(self.class_bounds)
        )
        self._shapes = Weights(
            embedding=(n_symbols, n_units),
            input=(3 * n_units, n_units),
            input_bias=(3 * n_units, 1),
            recurrent=(3 * n_units, n_units),
            class_output=(n_classes, n_units),
            class_bias=(n_classes, 1),
            symbol_output=(n_symbols, n_units),
            symbol_bias=(n_symbols, 1),
        )

    def views(self, params: np.ndarray) -> Weights:
        """Split a flat parameter or gradient vector into per-layer views."""
        parts = np.split(
            params, np.cumsum([math.prod(shape) for shape in self._shapes])[:-1]
        )
        return Weights(
            *(
                part.reshape(shape)
                for part, shape in zip(parts, self._shapes, strict=True)
            )
        )

    def initial_weights(self, seed: int = 0) -> np.ndarray:
        """Return weights that predict the unigram distribution, with update gate biases spanning a range of timescales."""
        rng = np.random.default_rng(seed)
        params = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        weights = self.views(params)
        for layer in (weights.embedding, weights.input, weights.recurrent):
            layer[:] = rng.normal(0, self.n_units**-0.5, layer.shape)
        weights.input_bias[: self.n_units, 0] = np.linspace(-2, 3, self.n_units)
        class_probs = np.add.reduceat(self.shares, self.class_bounds[:-1])
        weights.class_bias[:, 0] = np.log(class_probs)
        weights.symbol_bias[:, 0] = np.log(self.shares / class_probs[self.classes])
        return params

    def log_probabilities(self, params: np.ndarray, stream: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log-probability, conditioned on all preceding symbols in its document."""
        weights = self.views(params)
        inputs = np.roll(stream, 1)
        doc_starts = np.flatnonzero(inputs == self.end_symbol)
        split_points = np.arange(_MAX_BATCH_SIZE) * len(stream) // _MAX_BATCH_SIZE
        starts = distinct(
            doc_starts[np.searchsorted(doc_starts, split_points, "right") - 1]
        )
        lengths = np.diff(starts, append=len(stream))
        state = np.zeros((self.n_units, len(starts)), params.dtype)
        log_probs = np.empty(len(stream), params.dtype)
        while len(starts):
            steps = np.arange(min(_SCORING_BATCH_SIZE // len(starts), lengths.max()))[
                :, None
            ]
            positions = np.minimum(starts + steps, len(stream) - 1)
            states = self._forward(weights, inputs[positions], state).after
            is_valid = steps < lengths
            log_probs[positions[is_valid]] = self._output(
                weights, states, stream[positions]
            )[0][is_valid]
            active = lengths > len(steps)
            starts = starts[active] + len(steps)
            lengths = lengths[active] - len(steps)
            state = states[-1][:, active]
        return log_probs

    def train(
        self,
        params: np.ndarray,
        stream: np.ndarray,
        bptt_steps: int,
        learning_rate: float,
    ) -> None:
        """Train the weights in place for one epoch, using Adam and truncated backpropagation through time.

        A short stream uses a smaller batch size so that it still gets enough updates, and the learning
        rate is scaled down to match.
        """
        batch_size = min(
            max(len(stream) // (bptt_steps * _MIN_UPDATES), 1), _MAX_BATCH_SIZE
        )
        seq_len = -(-len(stream) // batch_size)
        # The last sequence is padded by wrapping around to the start of the stream.
        inputs, targets = (
            np.resize(s, (batch_size, seq_len)).T.copy()
            for s in (np.roll(stream, 1), stream)
        )
        state = np.zeros((self.n_units, batch_size), params.dtype)
        exp_avg = np.zeros_like(params)
        exp_avg_sq = np.zeros_like(params)
        beta1, beta2 = _ADAM_BETAS
        for iteration, start in enumerate(range(0, seq_len, bptt_steps), 1):
            steps = slice(start, start + bptt_steps)
            _, grads, state = self.gradient(
                params, inputs[steps], targets[steps], state
            )
            exp_avg += (1 - beta1) * (grads - exp_avg)
            exp_avg_sq += (1 - beta2) * (grads * grads - exp_avg_sq)
            step_size = (
                learning_rate
                * (batch_size / _MAX_BATCH_SIZE) ** 0.25
                * (1 - start / seq_len)
            )
            params -= (
                step_size
                * math.sqrt(1 - beta2**iteration)
                / (1 - beta1**iteration)
                * exp_avg
                / np.sqrt(exp_avg_sq + 1e-4)
            )

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the summed loss, its gradient and the final hidden state for one window."""
        flat_grads = np.zeros_like(params)
        weights = self.views(params)
        grads = self.views(flat_grads)
        cache = self._forward(weights, inputs, state)
        log_probs, d_states = self._output(weights, cache.after, targets, grads)
        self._backward(weights, grads, inputs, cache, d_states)
        return -log_probs.sum(), flat_grads, cache.after[-1]

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        n = self.n_units
        embedded = weights.embedding.take(inputs, axis=0)
        gates = weights.input @ embedded.transpose(0, 2, 1)
        gates += weights.input_bias
        carry_mask = (inputs != self.end_symbol).astype(state.dtype)
        prev_states, states = np.empty((2, len(inputs), *state.shape), state.dtype)
        recurrent_projs = np.empty_like(gates)
        for step, gate in enumerate(gates):
            state = np.multiply(state, carry_mask[step], out=prev_states[step])
            recurrent_proj = np.matmul(
                weights.recurrent, state, out=recurrent_projs[step]
            )
            sigmoid_gates = gate[: 2 * n]
            candidate = gate[2 * n :]
            sigmoid_gates += recurrent_proj[: 2 * n]
            _apply_sigmoid(sigmoid_gates)
            candidate += sigmoid_gates[n:] * recurrent_proj[2 * n :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, sigmoid_gates[:n] * (state - candidate), out=states[step]
            )
        return _ForwardCache(
            embedded, carry_mask, prev_states, recurrent_projs, gates, states
        )

    def _output(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the targets' log-probabilities and, if ``grads`` is given, the gradient with respect to ``states``.

        Output layer gradients are written to ``grads`` in place.
        """
        n_steps, batch_size = targets.shape
        classes = self.classes.take(targets.ravel())
        order = np.argsort(classes, kind="stable")
        classes = classes[order]
        symbols = targets.ravel()[order]
        hidden = states.transpose(0, 2, 1).reshape(-1, self.n_units).take(order, axis=0)

        log_probs, d_logits = _softmax(
            weights.class_output, weights.class_bias, hidden, classes, bool(grads)
        )
        if grads:
            grads.class_output[:], grads.class_bias[:, 0] = (
                d_logits @ hidden,
                d_logits.sum(axis=1),
            )
            d_hidden = d_logits.T @ weights.class_output
        row_offsets = lengths_to_offsets(
            np.bincount(classes, minlength=len(self.class_bounds) - 1)
        )
        for class_id in np.flatnonzero(
            (np.diff(row_offsets) > 0) & (np.diff(self.class_bounds) > 1)
        ):
            rows = slice(*row_offsets[class_id : class_id + 2])
            members = slice(*self.class_bounds[class_id : class_id + 2])
            weight = weights.symbol_output[members]
            bias = weights.symbol_bias[members]
            symbol_log_probs, d_logits = _softmax(
                weight, bias, hidden[rows], symbols[rows] - members.start, bool(grads)
            )
            log_probs[rows] += symbol_log_probs
            if grads:
                grads.symbol_output[members] = d_logits @ hidden[rows]
                grads.symbol_bias[members, 0] = d_logits.sum(axis=1)
                d_hidden[rows] += d_logits.T @ weight

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        inverse_order = inverse_order.reshape(n_steps, batch_size)
        return log_probs[inverse_order], (
            d_hidden.take(inverse_order, axis=0).transpose(0, 2, 1) if grads else None
        )

    def _backward(
        self,
        weights: Weights,
        grads: Weights,
        inputs: np.ndarray,
        cache: _ForwardCache,
        d_states: np.ndarray,
    ) -> None:
        n = self.n_units
        d_gates = np.empty_like(cache.gates)
        d_recurrent_projs = np.empty_like(cache.gates)
        d_state = np.zeros_like(cache.after[0])
        for step in reversed(range(len(inputs))):
            update, reset, candidate = cache.gates[step].reshape(3, n, -1)
            d_update, d_reset, d_candidate = d_gates[step].reshape(3, n, -1)
            d_state += d_states[step]
            d_carry = d_state * update
            d_new = d_state - d_carry
            np.multiply(d_new, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_new, cache.after[step] - candidate, out=d_update)
            d_candidate_proj = np.multiply(
                d_candidate, reset, out=d_recurrent_projs[step, 2 * n :]
            )
            np.multiply(
                d_candidate_proj,
                cache.recalled[step, 2 * n :] * (1 - reset),
                out=d_reset,
            )
            d_recurrent_projs[step, : 2 * n] = d_gates[step, : 2 * n]
            d_state = (
                d_carry + weights.recurrent.T @ d_recurrent_projs[step]
            ) * cache.goes_on[step]
        grads.recurrent[:] = (d_recurrent_projs @ cache.before.transpose(0, 2, 1)).sum(
            axis=0
        )
        grads.input[:] = (d_gates @ cache.embedded).sum(axis=0)
        grads.input_bias[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        flat_indices = inputs.astype(np.int64)[:, None, :] * n + np.arange(n)[:, None]
        np.add.at(
            grads.embedding.ravel(),
            flat_indices.ravel(),
            (weights.input.T @ d_gates).ravel(),
        )


def _apply_sigmoid(values: np.ndarray) -> None:
    np.exp(np.minimum(values, 30, out=values), out=values)
    values /= values + 1


def _softmax(
    weight: np.ndarray,
    bias: np.ndarray,
    hidden: np.ndarray,
    targets: np.ndarray,
    return_grad: bool,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each row's target log-probability and, optionally, the logit gradients with shape (label, row)."""
    logits = weight @ hidden.T
    logits += bias
    logits -= logits.max(axis=0)
    flat_indices = targets.astype(np.int64) * len(hidden) + np.arange(len(hidden))
    target_logits = logits.take(flat_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if return_grad:
        logits /= sum_exp
        logits.ravel()[flat_indices] -= 1
    return target_logits - np.log(sum_exp), logits if return_grad else None
