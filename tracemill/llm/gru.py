"""A gated recurrent unit (GRU) language model in NumPy, with a class-factored softmax.

A token's probability is P(class) * P(token | class), so prediction cost scales with the square root of the
vocabulary size. Gates and logits have one column per sequence, so their operations run on contiguous memory.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tracemill.llm.arrays import lengths_to_offsets, concat_ranges, split_at_offsets

# End-of-sequence token. As an input it also resets the hidden state, so sequences are independent.
END = 1

_BACKPROPAGATION_STEPS = 16
_MIN_LANES, _MAX_LANES = 16, 500
_TARGET_UPDATES = 128
_SCORING_WINDOW_TOKENS = 8000
# Hidden states lie in [-1, 1], so this bound on the output weights prevents overflow in the softmax.
_MAX_OUTPUT_WEIGHT_SUM = 60


class NetworkShape(NamedTuple):
    """The hidden size, and the number and size of output classes. Each class covers consecutive token ids."""

    hidden: int = 16
    classes: int = 32
    class_size: int = 32

    @property
    def tokens(self) -> int:
        return self.classes * self.class_size


class _StepCache(NamedTuple):
    """Activations from one forward step, cached for backpropagation."""

    before: np.ndarray
    gates: np.ndarray
    echo: np.ndarray
    proposal: np.ndarray
    after: np.ndarray


class Network:
    """A GRU whose parameters are named views of the flat ``weights`` array. Each output layer's last column is its bias."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray | None = None):
        hidden_size, num_classes, class_size = self.shape = shape
        gate_shape = (3 * hidden_size, hidden_size)
        param_shapes = [
            (shape.tokens, hidden_size),
            gate_shape,
            gate_shape,
            (num_classes, hidden_size + 1),
            (num_classes, class_size, hidden_size + 1),
        ]
        offsets = lengths_to_offsets([math.prod(dims) for dims in param_shapes])
        self.weights = np.zeros(offsets[-1], np.float32) if weights is None else weights
        views = map(np.reshape, split_at_offsets(self.weights, offsets), param_shapes)
        (
            self.embedding,
            self.input,
            self.recurrent,
            self.class_output,
            self.token_output,
        ) = views

    @classmethod
    def from_frequencies(
        cls, shape: NetworkShape, counts: np.ndarray, seed: int = 0
    ) -> "Network":
        """Initialize a network for training so that it predicts the unigram distribution given by ``counts``."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        for weights in (network.embedding, network.input, network.recurrent):
            weights[:] = rng.normal(0, 0.5 / math.sqrt(shape.hidden), weights.shape)
        # The last input acts as an update gate bias, giving the units memory timescales of two to about fifty tokens.
        network.embedding[:, -1] = 1
        network.input[: shape.hidden, -1] = -np.linspace(0, 2, shape.hidden)
        counts = (
            np.pad(counts, (0, shape.tokens - len(counts))).reshape(shape.classes, -1)
            + 1e-9
        )
        network.class_output[:, -1] = np.log(counts.sum(axis=1) / counts.sum())
        network.token_output[:, :, -1] = np.log(
            counts / counts.sum(axis=1, keepdims=True)
        )
        return network

    def log_likelihoods(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each ``END``-terminated sequence concatenated in ``tokens``.

        Sequences run as one batch, sorted by descending length, and leave the batch as they end. Only one
        window of hidden states is held in memory at a time, and its final state is carried into the next.
        """
        order = np.argsort(-lengths, kind="stable")
        sequence_starts = lengths_to_offsets(lengths)[order]
        active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        window_starts = np.flatnonzero(
            np.diff(
                lengths_to_offsets(active_counts)[:-1] // _SCORING_WINDOW_TOKENS,
                prepend=-1,
            )
        )
        state = self.blank_state(len(lengths))
        totals = np.zeros(len(lengths))
        for start, end in pairwise([*window_starts.tolist(), len(active_counts)]):
            batch_sizes = active_counts[start:end]
            sequence_indices = concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
            positions = sequence_starts[sequence_indices] + np.repeat(
                np.arange(start, end), batch_sizes
            )
            states = []
            for embedded in split_at_offsets(
                self.embedding.take(tokens[positions - 1], axis=0),
                lengths_to_offsets(batch_sizes),
            ):
                state = self._step(embedded, state[:, : len(embedded)]).after
                states.append(state)
            log_probs = self._log_probabilities(
                _Predictions(states, tokens[positions], self.shape)
            )
            totals[: batch_sizes[0]] += np.bincount(sequence_indices, log_probs)
        return totals[np.argsort(order)]

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the summed loss over a (steps, batch size) window, and the final hidden state.

        Backpropagation is truncated at the start of the window.
        """
        hidden_size = self.shape.hidden
        grads = Network(self.shape, np.zeros_like(self.weights))
        embedded = self.embedding.take(inputs, axis=0)
        carry_mask = (inputs != END).astype(self.weights.dtype)
        step_caches = []
        for t in range(len(inputs)):
            step_caches.append(self._step(embedded[t], state * carry_mask[t]))
            state = step_caches[-1].after

        predictions = _Predictions(
            [cache.after for cache in step_caches], targets.ravel(), self.shape
        )
        output_grads = self._output_errors(predictions, grads).reshape(
            *inputs.shape, hidden_size
        )
        embedding_grads = np.empty((hidden_size, *inputs.shape), self.weights.dtype)
        state_grad = np.zeros_like(state)
        for t in reversed(range(len(inputs))):
            prev_state, gates, recurrent_proj, candidate, _ = step_caches[t]
            state_grad += output_grads[t].T
            candidate_grad = state_grad * gates[:hidden_size]
            preactivation_grad = candidate_grad * (1 - candidate * candidate)
            gate_grads = np.concatenate(
                [
                    state_grad * (candidate - prev_state),
                    preactivation_grad * recurrent_proj,
                    preactivation_grad,
                ]
            )
            gate_grads[: 2 * hidden_size] *= gates * (2 - 2 * gates)
            grads.input += gate_grads @ embedded[t]
            embedding_grads[:, t] = self.input.T @ gate_grads
            gate_grads[2 * hidden_size :] *= gates[hidden_size:]
            grads.recurrent += gate_grads @ prev_state.T
            state_grad = (
                state_grad - candidate_grad + self.recurrent.T @ gate_grads
            ) * carry_mask[t]
        input_ids = inputs.ravel().astype(np.intp)
        for column, column_grads in zip(grads.embedding.T, embedding_grads):
            column[:] = np.bincount(input_ids, column_grads.ravel(), len(column))
        return grads.weights, state

    def blank_state(self, batch_size: int) -> np.ndarray:
        """Return the all-zero initial hidden state for ``batch_size`` sequences."""
        return np.zeros((self.shape.hidden, batch_size), self.weights.dtype)

    def _step(self, embedded: np.ndarray, state: np.ndarray) -> _StepCache:
        """Run one GRU step. Weights are stacked as update gate, reset gate and candidate state. Gates use sigmoid(2x)."""
        hidden_size = self.shape.hidden
        input_proj = self.input.dot(embedded.T)
        recurrent_proj = self.recurrent.dot(state)
        gates = np.tanh(
            input_proj[: 2 * hidden_size] + recurrent_proj[: 2 * hidden_size]
        )
        gates += 1
        gates *= 0.5
        recurrent_proj = recurrent_proj[2 * hidden_size :]
        candidate = np.tanh(
            input_proj[2 * hidden_size :] + gates[hidden_size:] * recurrent_proj
        )
        return _StepCache(
            state,
            gates,
            recurrent_proj,
            candidate,
            state + gates[:hidden_size] * (candidate - state),
        )

    def _log_probabilities(self, predictions: "_Predictions") -> np.ndarray:
        def compute_target_log_probs(
            weights: np.ndarray, states: np.ndarray, targets: np.ndarray
        ) -> np.ndarray:
            logits = weights @ states.T
            return logits[targets, np.arange(len(targets))] - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )

        log_probs = compute_target_log_probs(
            self.class_output, predictions.states, predictions.classes
        )
        for class_id, rows in predictions.rows_by_class.items():
            log_probs[rows] += compute_target_log_probs(
                self.token_output[class_id],
                predictions.states[rows],
                predictions.members[rows],
            )
        return log_probs[predictions.places]

    def _output_errors(
        self, predictions: "_Predictions", grads: "Network"
    ) -> np.ndarray:
        """Accumulate both softmax layers' gradients into ``grads`` and return the hidden state gradients."""

        def backprop_softmax(
            weights: np.ndarray,
            weight_grads: np.ndarray,
            states: np.ndarray,
            targets: np.ndarray,
        ) -> np.ndarray:
            logit_grads = weights @ states.T
            np.exp(logit_grads, out=logit_grads)
            logit_grads *= 1 / logit_grads.sum(axis=0)
            logit_grads[targets, np.arange(len(targets))] -= 1
            weight_grads += logit_grads @ states
            return logit_grads.T @ weights[:, :-1]

        state_grads = backprop_softmax(
            self.class_output,
            grads.class_output,
            predictions.states,
            predictions.classes,
        )
        for class_id, rows in predictions.rows_by_class.items():
            weights, weight_grads = (
                self.token_output[class_id],
                grads.token_output[class_id],
            )
            state_grads[rows] += backprop_softmax(
                weights,
                weight_grads,
                predictions.states[rows],
                predictions.members[rows],
            )
        return state_grads.take(predictions.places, axis=0)


class _Predictions:
    """A window's targets sorted by class, with their hidden states as rows, each with a trailing 1 for the bias."""

    def __init__(
        self, states: list[np.ndarray], targets: np.ndarray, shape: NetworkShape
    ):
        class_ids = (targets // shape.class_size).astype(np.uint16)
        order = np.argsort(class_ids, kind="stable")
        self.places = np.empty_like(order)
        self.places[order] = np.arange(len(order))
        self.classes = class_ids[order].astype(np.intp)
        self.members = targets[order] - self.classes * shape.class_size
        states_with_bias = np.ones((len(targets), shape.hidden + 1), states[0].dtype)
        np.concatenate([state.T for state in states], out=states_with_bias[:, :-1])
        self.states = states_with_bias.take(order, axis=0)
        bounds = pairwise(lengths_to_offsets(np.bincount(self.classes)).tolist())
        self.rows_by_class = {
            class_id: slice(start, end)
            for class_id, (start, end) in enumerate(bounds)
            if start < end
        }


class Trainer:
    """Trains a network in place using truncated backpropagation through time and Adam."""

    def __init__(self, network: Network, learning_rate: float):
        self.network = network
        self._learning_rate = learning_rate
        self._mean = np.zeros_like(network.weights)
        self._square = np.zeros_like(network.weights)
        self._updates = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Train for one epoch on concatenated sequences, split into parallel streams that carry state across windows."""
        batch_size = int(
            np.clip(
                len(tokens) // (_BACKPROPAGATION_STEPS * _TARGET_UPDATES),
                _MIN_LANES,
                _MAX_LANES,
            )
        )
        num_steps = -(-len(tokens) // batch_size)
        inputs, targets = (
            np.resize(stream, (batch_size, num_steps)).T.copy()
            for stream in (np.roll(tokens, 1), tokens)
        )
        state = self.network.blank_state(batch_size)
        for start in range(0, num_steps, _BACKPROPAGATION_STEPS):
            window = slice(start, start + _BACKPROPAGATION_STEPS)
            grads, state = self.network.gradient(inputs[window], targets[window], state)
            self._update(grads)

    def _update(self, grads: np.ndarray) -> None:
        self._updates += 1
        # The epsilon keeps the moment estimates of unused weights out of the slow subnormal range.
        grads += 1e-12
        self._mean += 0.1 * (grads - self._mean)
        self._square += 0.01 * (grads * grads - self._square)
        step_size = (
            self._learning_rate
            * (1 - 0.99**self._updates) ** 0.5
            / (1 - 0.9**self._updates)
        )
        self.network.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-3)
        max_weight = _MAX_OUTPUT_WEIGHT_SUM / self.network.shape.hidden
        for output_weights in (self.network.class_output, self.network.token_output):
            output_weights[..., :-1] = output_weights[..., :-1].clip(
                -max_weight, max_weight
            )
