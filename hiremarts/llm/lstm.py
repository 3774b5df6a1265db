"""A NumPy bidirectional LSTM for binary sequence labelling.

Sequences are concatenated into one matrix, delimited by offsets, and processed as a batch without padding.
"""

from collections.abc import Sequence

import numpy as np

from hiremarts.llm.arrays import lengths_to_offsets

Example = tuple[np.ndarray, np.ndarray]

_DIRECTIONS = ("forward", "backward")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _time_step_indices(offsets: np.ndarray, direction: str) -> list[np.ndarray]:
    """Return the row indices for each time step, longest sequence first so active sequences always form a prefix."""
    lengths = np.diff(offsets)
    starts, stride = (
        (offsets[:-1], 1) if direction == "forward" else (offsets[1:] - 1, -1)
    )
    starts = starts[np.argsort(-lengths)]
    batch_sizes = len(lengths) - np.searchsorted(
        np.sort(lengths), np.arange(lengths.max(initial=0)), "right"
    )
    return [
        starts[:batch_size] + stride * step
        for step, batch_size in enumerate(batch_sizes)
    ]


class BidirectionalLstm:
    def __init__(self, input_size: int, hidden_size: int, seed: int = 0):
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape, np.float32) / np.float32(shape[0] ** 0.5)

        self.hidden = hidden_size
        self.weights = {("output", "bias"): np.zeros(1, np.float32)}
        for direction in _DIRECTIONS:
            self.weights[direction, "input"] = init_weights(input_size, 4 * hidden_size)
            self.weights[direction, "state"] = init_weights(
                hidden_size, 4 * hidden_size
            )
            self.weights[direction, "bias"] = np.zeros(4 * hidden_size, np.float32)
            self.weights[direction, "output"] = init_weights(hidden_size)

    def probabilities(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._output(
            {
                direction: self._run(direction, inputs, offsets)
                for direction in _DIRECTIONS
            }
        )

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict:
        """Compute the gradients of the mean cross-entropy loss using backpropagation through time."""
        caches = {direction: [] for direction in _DIRECTIONS}
        states = {
            direction: self._run(direction, inputs, offsets, caches[direction])
            for direction in _DIRECTIONS
        }
        d_logits = (self._output(states) - labels) / len(labels)
        gradients = {("output", "bias"): d_logits.sum(keepdims=True)}
        for direction in _DIRECTIONS:
            d_states = np.outer(d_logits, self.weights[direction, "output"])
            d_gates, prev_states = self._run_back(
                direction, d_states, caches[direction]
            )
            gradients[direction, "input"] = inputs.T @ d_gates
            gradients[direction, "state"] = prev_states.T @ d_gates
            gradients[direction, "bias"] = d_gates.sum(axis=0)
            gradients[direction, "output"] = d_logits @ states[direction]
        return gradients

    def fit(
        self,
        examples: Sequence[Example],
        steps: int,
        batch_size: int = 16,
        lr: float = 0.02,
        seed: int = 0,
    ) -> None:
        """Train with Adam on random mini-batches of (inputs, labels), decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        moment1, moment2 = (
            {name: np.zeros_like(value) for name, value in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            inputs, labels = zip(
                *(
                    examples[index]
                    for index in rng.integers(len(examples), size=batch_size)
                )
            )
            offsets = lengths_to_offsets([len(sequence) for sequence in labels])
            for name, gradient in self.gradients(
                np.vstack(inputs), offsets, np.concatenate(labels)
            ).items():
                moment1[name] += 0.1 * (gradient - moment1[name])
                moment2[name] += 0.01 * (gradient**2 - moment2[name])
                update = (
                    moment1[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(moment2[name] / (1 - 0.99**step)) + 1e-8)
                )
                self.weights[name] -= lr * (1 - (step - 1) / steps) * update

    def _output(self, states: dict[str, np.ndarray]) -> np.ndarray:
        logits = sum(
            states[direction] @ self.weights[direction, "output"]
            for direction in _DIRECTIONS
        )
        return _sigmoid(logits + self.weights["output", "bias"])

    def _run(
        self,
        direction: str,
        inputs: np.ndarray,
        offsets: np.ndarray,
        cache: list | None = None,
    ) -> np.ndarray:
        size = self.hidden
        input_proj = (
            inputs @ self.weights[direction, "input"] + self.weights[direction, "bias"]
        )
        states = np.empty((len(inputs), size), input_proj.dtype)
        state, cell = np.zeros((2, len(offsets) - 1, size), input_proj.dtype)
        for rows in _time_step_indices(offsets, direction):
            prev_state = state[: len(rows)]
            prev_cell = cell[: len(rows)]
            preactivations = (
                input_proj[rows] + prev_state @ self.weights[direction, "state"]
            )
            gates = _sigmoid(preactivations[:, : 3 * size])
            candidate = np.tanh(preactivations[:, 3 * size :])
            input_gate = gates[:, :size]
            forget_gate = gates[:, size : 2 * size]
            output_gate = gates[:, 2 * size :]
            cell = forget_gate * prev_cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            states[rows] = state = output_gate * cell_tanh
            if cache is not None:
                cache.append(
                    (
                        rows,
                        prev_state,
                        prev_cell,
                        input_gate,
                        forget_gate,
                        output_gate,
                        candidate,
                        cell_tanh,
                    )
                )
        return states

    def _run_back(
        self, direction: str, d_states: np.ndarray, cache: list
    ) -> tuple[np.ndarray, np.ndarray]:
        d_gates = np.empty((len(d_states), 4 * self.hidden), d_states.dtype)
        prev_states = np.empty_like(d_states)
        dh_next, dc_next = np.zeros((2, len(cache[0][0]), self.hidden), d_states.dtype)
        for (
            rows,
            prev_state,
            prev_cell,
            input_gate,
            forget_gate,
            output_gate,
            candidate,
            cell_tanh,
        ) in reversed(cache):
            dh = d_states[rows] + dh_next[: len(rows)]
            dc = dh * output_gate * (1 - cell_tanh**2) + dc_next[: len(rows)]
            d_gates[rows] = d_gates_t = np.hstack(
                [
                    dc * candidate * input_gate * (1 - input_gate),
                    dc * prev_cell * forget_gate * (1 - forget_gate),
                    dh * cell_tanh * output_gate * (1 - output_gate),
                    dc * input_gate * (1 - candidate**2),
                ]
            )
            prev_states[rows] = prev_state
            dh_next[: len(rows)], dc_next[: len(rows)] = (
                d_gates_t @ self.weights[direction, "state"].T,
                dc * forget_gate,
            )
        return d_gates, prev_states
