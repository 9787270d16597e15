"""A NumPy gated recurrent unit (GRU) network with a class-factored softmax, run within one task.

Each text is a sequence of token ids ending in `EOS_ID`. It starts from a zero hidden state with
`EOS_ID` as the first input. A token's probability is P(class) * P(token | class).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

EOS_ID = 0

# Sequences per batch and tokens per softmax call: large enough to vectorize, small enough for the cache.
_SCORING_BATCH_SIZE = 1024
_SCORING_SYMBOLS = 8192


class Network:
    """A GRU whose parameters are views of the flat `values` vector. Class c starts at id `bounds[c]`.

    `inputs` and `recurrent` hold the reset gate, update gate and candidate weights, in that order.
    """

    def __init__(
        self, bounds: np.ndarray, hidden_size: int, values: np.ndarray | None = None
    ) -> None:
        vocab_size = bounds[-1]
        n_classes = len(bounds) - 1
        shapes = [(3, vocab_size, hidden_size), (3, hidden_size, hidden_size)]
        shapes += [
            (n_classes, hidden_size),
            (n_classes, 1),
            (vocab_size, hidden_size),
            (vocab_size, 1),
        ]
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        self.bounds, self.hidden = bounds, hidden_size
        self.values = np.zeros(ends[-1], np.float32) if values is None else values
        params = map(np.reshape, np.split(self.values, ends[:-1]), shapes)
        self.inputs, self.recurrent, *output_params = params
        self.class_layer = output_params[:2]
        self.symbol_layer = output_params[2:]
        self.class_of = np.repeat(
            np.arange(n_classes, dtype=np.uint16), np.diff(bounds)
        )

    @classmethod
    def untrained(
        cls, counts: np.ndarray, n_classes: int, hidden_size: int, seed: int
    ) -> "Network":
        """Initialize a network to the unigram distribution of `counts`, which must be positive.

        Classes have equal sums of sqrt(count), so frequent tokens fall in small, cheap classes.
        """
        cum_mass = np.cumsum(np.sqrt(counts))
        split_points = (
            np.searchsorted(
                cum_mass, cum_mass[-1] * np.arange(1, n_classes) / n_classes
            )
            + 1
        )
        network = cls(np.unique([0, *split_points, len(counts)]), hidden_size)
        rng = np.random.default_rng(seed)
        network.inputs[:] = rng.normal(0, 0.3, network.inputs.shape)
        # Spread the update gate biases so the units cover short to long timescales.
        network.inputs[1] -= np.linspace(-3, 4, hidden_size)
        network.recurrent[:] = rng.normal(
            0, 0.3 / np.sqrt(hidden_size), network.recurrent.shape
        )
        network.class_layer[1][:, 0] = np.log(
            np.add.reduceat(counts, network.bounds[:-1])
        )
        network.symbol_layer[1][:, 0] = np.log(counts)
        return network

    def log_likelihoods(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each concatenated sequence's natural log probability, carrying its state throughout."""
        starts = np.cumsum(lengths) - lengths
        totals = np.zeros(len(lengths))
        input_ids = np.roll(token_ids, 1)
        length_order = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), _SCORING_BATCH_SIZE):
            batch = length_order[batch_start : batch_start + _SCORING_BATCH_SIZE]
            for states, positions, seq_indices in self._windows(
                input_ids, starts[batch], lengths[batch]
            ):
                log_probs = self._predict(states, token_ids[positions])
                totals[batch] += np.bincount(seq_indices, log_probs, len(batch))
        return totals

    def backpropagate(
        self, input_ids: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's summed loss, truncated at its start, and the final state.

        `input_ids` and `targets` have shape (time steps, batch size).
        """
        gradient = Network(self.bounds, self.hidden)
        activations = []
        states = np.empty((*input_ids.shape, self.hidden), self.values.dtype)
        for step, token_ids in enumerate(input_ids):
            state[token_ids == EOS_ID] = 0
            next_state, *gates = self._step(token_ids, state)
            activations.append((state, *gates))
            states[step] = state = next_state
        flat_states = states.reshape(-1, self.hidden)
        self._predict(flat_states, targets.ravel(), gradient)

        d_inputs = np.empty((3, *states.shape), states.dtype)
        d_state = np.zeros_like(state)
        for step in reversed(range(len(activations))):
            prev_state, reset, update, candidate, hidden_proj = activations[step]
            d_state += states[step]
            d_candidate = d_state * update
            d_gates = d_inputs[:, step]
            np.multiply(d_candidate, 1 - candidate * candidate, out=d_gates[2])
            np.multiply(
                d_candidate * (candidate - prev_state), 1 - update, out=d_gates[1]
            )
            d_hidden_proj = d_gates[2] * reset
            np.multiply(d_hidden_proj * hidden_proj, 1 - reset, out=d_gates[0])
            d_state -= d_candidate
            for gate, d_gate in enumerate((d_gates[0], d_gates[1], d_hidden_proj)):
                gradient.recurrent[gate] += prev_state.T @ d_gate
                d_state += d_gate @ np.ascontiguousarray(self.recurrent[gate].T)
            d_state[input_ids[step] == EOS_ID] = 0

        rows = input_ids.reshape(-1, 1).astype(np.intp)
        flat_indices = (rows * self.hidden + np.arange(self.hidden)).ravel()
        for d_embedding, d_gate in zip(gradient.inputs, d_inputs, strict=True):
            d_embedding.ravel()[:] = np.bincount(
                flat_indices, d_gate.ravel(), d_embedding.size
            )
        return gradient.values, state

    def _step(self, token_ids: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each sequence's next hidden state and the activations needed for backpropagation."""
        input_proj = self.inputs.take(token_ids, axis=1)
        hidden_proj = state @ self.recurrent
        gates = input_proj[:2]
        gates += hidden_proj[:2]
        gates *= 0.5  # Compute the sigmoid via tanh to avoid overflow.
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate = np.tanh(input_proj[2] + gates[0] * hidden_proj[2])
        return state + gates[1] * (candidate - state), *gates, candidate, hidden_proj[2]

    def _windows(
        self, input_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[Iterator[np.ndarray]]:
        """Run a batch sorted longest first, yielding states, positions and sequence indices per window."""
        state = np.zeros((len(starts), self.hidden), self.values.dtype)
        seq_indices = np.arange(len(starts))
        window = []
        n_buffered = 0
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            positions = starts[:n_active] + step
            state = self._step(input_ids[positions], state[:n_active])[0]
            window.append((state, positions, seq_indices[:n_active]))
            n_buffered += n_active
            if n_buffered >= _SCORING_SYMBOLS or step == lengths[0] - 1:
                yield map(np.concatenate, zip(*window, strict=True))
                window, n_buffered = [], 0

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None
    ) -> np.ndarray:
        """Return each target's log probability.

        If `gradient` is given, store the output layers' gradients in it and overwrite `states`
        with the gradient of the loss with respect to them.
        """
        classes = self.class_of[targets]
        order = np.argsort(classes, kind="stable")
        sorted_states = states.take(order, axis=0)
        classes = classes[order]
        targets = targets[order]
        d_layer = gradient and gradient.class_layer
        log_probs, d_sorted_states = _softmax(
            self.class_layer, sorted_states, classes, d_layer
        )
        class_offsets = np.searchsorted(classes, np.arange(len(self.bounds)))
        for (low, high), (start, end) in zip(
            pairwise(self.bounds), pairwise(class_offsets), strict=True
        ):
            if high - low > 1 and start < end:
                layer = [param[low:high] for param in self.symbol_layer]
                d_layer = gradient and [
                    param[low:high] for param in gradient.symbol_layer
                ]
                local_targets = targets[start:end] - low
                local_log_probs, d_local_states = _softmax(
                    layer, sorted_states[start:end], local_targets, d_layer
                )
                log_probs[start:end] += local_log_probs
                if gradient:
                    d_sorted_states[start:end] += d_local_states
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        if gradient:
            states[:] = d_sorted_states.take(inverse_order, axis=0)
        return log_probs[inverse_order]


def _softmax(
    layer: list[np.ndarray],
    states: np.ndarray,
    targets: np.ndarray,
    d_layer: list | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the targets' log probabilities and the states' gradient (None without `d_layer`).

    If `d_layer` is given, the layer's gradient is written to it.
    """
    weights, bias = layer
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    values = weights @ states.T
    values += bias
    values -= values.max(axis=0)
    log_probs = values.take(target_indices)
    sum_exp = np.exp(values, out=values).sum(axis=0)
    log_probs -= np.log(sum_exp)
    if d_layer is None:
        return log_probs, None
    values /= sum_exp
    values.ravel()[target_indices] -= 1
    d_layer[0][:], d_layer[1][:, 0] = values @ states, values.sum(axis=1)
    return log_probs, values.T @ weights


class Trainer:
    """Trains a network in place using truncated backpropagation through time and RMSProp."""

    MAX_LANES = 1024
    MIN_STEPS = 48
    MEMORY = 0.98

    def __init__(self, network: Network, window: int, learning_rate: float) -> None:
        self.network = network
        self.window = window
        self.rate = learning_rate
        self._squares = np.zeros_like(network.values)
        self._steps = 0

    def learn(self, token_ids: np.ndarray) -> None:
        """Train on every token of the concatenated texts, split into a batch of equal-length sequences.

        The last sequence is padded by wrapping around to the start.
        """
        batch_size = min(
            len(token_ids) // (self.window * self.MIN_STEPS) + 1, self.MAX_LANES
        )
        shape = batch_size, -(-len(token_ids) // batch_size)
        input_ids, targets = (
            np.resize(ids, shape).T.copy() for ids in (np.roll(token_ids, 1), token_ids)
        )
        state = np.zeros((batch_size, self.network.hidden), np.float32)
        for start in range(0, len(targets), self.window):
            steps = slice(start, start + self.window)
            gradient, state = self.network.backpropagate(
                input_ids[steps], targets[steps], state
            )
            self._steps += 1
            ema_weight = max(1 - self.MEMORY, 1 / self._steps)
            self._squares += (gradient * gradient - self._squares) * ema_weight
            # An epsilon of 1 damps updates to weights whose gradients come from only a few tokens.
            self.network.values -= self.rate * gradient / (np.sqrt(self._squares) + 1)
