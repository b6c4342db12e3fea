"""A gated recurrent network (GRU) with a class-factored softmax, trained by truncated backpropagation through time.

Symbols are grouped into equal-sized classes, and p(symbol) = p(class) p(symbol | class), so a prediction costs
about twice the square root of the vocabulary size. Documents are concatenated into parallel lanes (the batch
dimension) and processed one window at a time. The hidden state carries over between windows and is reset only at
document boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapreplace

import numpy as np

from siftgate.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions for a vocabulary of `classes * width` symbols."""

    classes: int = 32
    width: int = 32
    hidden: int = 16

    @property
    def symbols(self) -> int:
        return self.classes * self.width

    @property
    def tensors(self) -> list[tuple[int, ...]]:
        gate_size = 3 * self.hidden
        class_shapes = [(self.classes, self.hidden), (self.classes, 1)]
        word_shapes = [
            (self.classes, self.width, self.hidden),
            (self.classes, self.width, 1),
        ]
        return [
            (gate_size, self.symbols),
            (gate_size, self.hidden),
            *class_shapes,
            *word_shapes,
        ]


@dataclass(frozen=True)
class Window:
    """A minibatch of arrays shaped (steps, lanes). `places` holds each target's position, or -1 for padding."""

    inputs: np.ndarray
    targets: np.ndarray
    continues: np.ndarray
    places: np.ndarray


def windows(
    symbols: np.ndarray,
    offsets: np.ndarray,
    lanes: tuple[np.ndarray, np.ndarray],
    num_steps: int,
    min_size: int = 0,
) -> Iterator[Window]:
    """Yield consecutive windows over `lanes`, a tuple of concatenated positions and descending lane lengths.

    Every document ends with the end symbol, so that symbol is also the first input of each document.
    When few lanes remain active, windows span more time steps so that they still hold `min_size` positions.
    """
    inputs = np.roll(symbols, 1)
    continues = np.ones(len(symbols), np.float32)
    continues[offsets[:-1]] = 0
    lane_positions, lengths = lanes
    starts = lengths_to_offsets(lengths)[:-1]
    next_step = 0
    while (is_active := lengths > next_step).any():
        steps = np.arange(
            next_step,
            min(next_step + max(num_steps, min_size // is_active.sum()), lengths[0]),
        )[:, None]
        next_step += len(steps)
        positions = np.where(
            steps < lengths[is_active],
            lane_positions.take(starts[is_active] + steps, mode="clip"),
            -1,
        )
        yield Window(
            inputs[positions].astype(np.intp),
            symbols[positions],
            continues[positions],
            positions,
        )


def split_into_lanes(
    offsets: np.ndarray, num_lanes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the concatenated documents into equal-length lanes for training."""
    return (
        np.arange(offsets[-1]),
        (offsets[-1] + np.arange(num_lanes)[::-1]) // num_lanes,
    )


def pack_documents_into_lanes(
    offsets: np.ndarray, num_lanes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack whole documents into lanes of roughly equal length for scoring."""
    lengths = np.diff(offsets)
    loads = [(0, lane) for lane in range(num_lanes)]
    docs_by_lane = [[] for _ in range(num_lanes)]
    for doc_index in np.argsort(-lengths, kind="stable").tolist():
        load, lane = loads[0]
        docs_by_lane[lane].append(doc_index)
        heapreplace(loads, (load + int(lengths[doc_index]), lane))
    loads.sort(reverse=True)
    order = [doc_index for _, lane in loads for doc_index in docs_by_lane[lane]]
    return concat_ranges(offsets[order], lengths[order]), np.array(
        [load for load, _ in loads]
    )


class Gru:
    """A GRU whose tensors are views into one flat parameter vector."""

    def __init__(self, shape: NetworkShape, parameters: np.ndarray) -> None:
        self.shape, self.parameters = shape, parameters
        chunks = np.split(
            parameters,
            lengths_to_offsets(np.array([np.prod(dims) for dims in shape.tensors]))[
                1:-1
            ],
        )
        tensors = (chunk.reshape(dims) for chunk, dims in zip(chunks, shape.tensors))
        (
            self.embedding,
            self.recurrent,
            self.class_weights,
            self.class_bias,
            self.word_weights,
            self.word_bias,
        ) = tensors

    @staticmethod
    def initial(
        shape: NetworkShape, frequencies: np.ndarray, dtype: type = np.float32
    ) -> "Gru":
        """Initialise a network with small random weights and output biases that match the symbol frequencies."""
        num_parameters = sum(np.prod(dims) for dims in shape.tensors)
        network = Gru(
            shape, np.random.default_rng(0).normal(0, 0.1, num_parameters).astype(dtype)
        )
        frequencies = np.maximum(frequencies / frequencies.sum(), 1e-20).reshape(
            shape.classes, shape.width, 1
        )
        network.class_bias[:] = np.log(frequencies.sum(axis=1))
        network.word_bias[:] = np.log(frequencies) - network.class_bias[:, None]
        # Vary the initial update gate bias so that hidden units retain state over different time scales.
        network.embedding[: shape.hidden] += np.linspace(-0.5, 1.5, shape.hidden)[
            :, None
        ]
        return network

    def log_likelihoods(
        self, window: Window, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window's target positions, their natural log probabilities, and the final hidden state."""
        states, _, _, _ = self._forward(window, state)
        order, _, class_probs, word_probs = self._predict(window, states)
        classes, words = np.divmod(window.targets.ravel()[order], self.shape.width)
        target_indices = np.arange(len(order))
        probs = (
            class_probs[classes, target_indices].astype(np.float64)
            * word_probs[words, target_indices]
        )
        return window.places.ravel()[order], np.log(probs), states[-1]

    def gradient(
        self, window: Window, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the summed loss, truncated at the window's start, and the final hidden state."""
        states, gates, candidates, recurrent_inputs = self._forward(window, state)
        order, hidden, class_grads, word_grads = self._predict(window, states)
        classes, words = np.divmod(window.targets.ravel()[order], self.shape.width)
        class_grads[classes, np.arange(len(order))] -= 1
        word_grads[words, np.arange(len(order))] -= 1

        param_grads = Gru(self.shape, np.zeros_like(self.parameters))
        param_grads.class_weights[:], param_grads.class_bias[:, 0] = (
            class_grads @ hidden,
            class_grads.sum(axis=1),
        )
        hidden_grads = class_grads.T @ self.class_weights
        for class_id, span in _class_runs(classes):
            param_grads.word_weights[class_id] = word_grads[:, span] @ hidden[span]
            param_grads.word_bias[class_id, :, 0] = word_grads[:, span].sum(axis=1)
            hidden_grads[span] += word_grads[:, span].T @ self.word_weights[class_id]

        dim, (num_steps, num_lanes) = self.shape.hidden, window.inputs.shape
        output_grads = np.zeros((num_steps * num_lanes, dim), hidden_grads.dtype)
        output_grads[order] = hidden_grads
        output_grads = output_grads.reshape(num_steps, num_lanes, dim).transpose(
            0, 2, 1
        )
        input_grads = np.empty((num_steps, 3 * dim, num_lanes), hidden_grads.dtype)
        state_grad = np.zeros_like(states[0])
        for step in reversed(range(num_steps)):
            prev_state = states[step] * window.continues[step]
            candidate = candidates[step]
            gate_grads = input_grads[step]
            update = gates[step, :dim]
            reset = gates[step, dim:]
            state_grad += output_grads[step]
            gate_grads[2 * dim :] = (
                state_grad * (1 - update) * (1 - candidate * candidate)
            )
            gate_grads[:dim], gate_grads[dim : 2 * dim] = (
                state_grad * (prev_state - candidate),
                gate_grads[2 * dim :] * recurrent_inputs[step],
            )
            gate_grads[: 2 * dim] *= 2 * gates[step] * (1 - gates[step])
            recurrent_grads = gate_grads.copy()
            recurrent_grads[2 * dim :] *= reset
            param_grads.recurrent += recurrent_grads @ prev_state.T
            state_grad = (
                state_grad * update + self.recurrent.T @ recurrent_grads
            ) * window.continues[step]

        inputs = window.inputs.ravel()
        for gate in range(3 * dim):
            param_grads.embedding[gate] = np.bincount(
                inputs, input_grads[:, gate].ravel(), self.shape.symbols
            )
        return param_grads.parameters, states[-1]

    def _forward(self, window: Window, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the hidden states (initial state first), gates, candidates and the candidates' recurrent inputs."""
        dim, (num_steps, num_lanes) = self.shape.hidden, window.inputs.shape
        states = np.empty((num_steps + 1, dim, num_lanes), state.dtype)
        gates = np.empty((num_steps, 2 * dim, num_lanes), state.dtype)
        candidates = np.empty_like(states[1:])
        recurrent_inputs = np.empty_like(states[1:])
        states[0] = state[:, :num_lanes]
        for step in range(num_steps):
            prev_state = states[step] * window.continues[step]
            input_proj = self.embedding.take(window.inputs[step], axis=1)
            hidden_proj = self.recurrent @ prev_state
            gates[step] = 0.5 + 0.5 * np.tanh(
                input_proj[: 2 * dim] + hidden_proj[: 2 * dim]
            )
            recurrent_inputs[step] = hidden_proj[2 * dim :]
            candidate = np.tanh(
                input_proj[2 * dim :] + gates[step, dim:] * recurrent_inputs[step],
                out=candidates[step],
            )
            np.add(
                candidate,
                gates[step, :dim] * (prev_state - candidate),
                out=states[step + 1],
            )
        return states, gates, candidates, recurrent_inputs

    def _predict(self, window: Window, states: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return non-padding target indices sorted by class, their hidden states, and class and word distributions."""
        valid_indices = np.flatnonzero(window.places.ravel() >= 0)
        classes = (window.targets.ravel()[valid_indices] // self.shape.width).astype(
            np.uint16
        )
        order = np.argsort(classes, kind="stable")
        hidden = (
            states[1:]
            .transpose(0, 2, 1)
            .reshape(-1, self.shape.hidden)
            .take(valid_indices[order], axis=0)
        )
        word_logits = np.empty((self.shape.width, len(valid_indices)), hidden.dtype)
        for class_id, span in _class_runs(classes[order]):
            word_logits[:, span] = (
                self.word_weights[class_id] @ hidden[span].T + self.word_bias[class_id]
            )
        return (
            valid_indices[order],
            hidden,
            _softmax(self.class_weights @ hidden.T + self.class_bias),
            _softmax(word_logits),
        )


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the parameter vector in place."""

    def __init__(self, parameters: np.ndarray, learning_rate: float) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        # Epsilon is large because gradients are summed over tokens: a symbol seen once must not get a large update.
        self._parameters -= step_size * self._mean / (np.sqrt(self._square) + 0.1)


def _class_runs(classes: np.ndarray) -> Iterator[tuple[int, slice]]:
    starts = np.flatnonzero(run_start_mask(classes)).tolist()
    return (
        (int(classes[start]), slice(start, stop))
        for start, stop in zip(starts, [*starts[1:], None])
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place, clipping logits so that no probability underflows to zero."""
    logits -= logits.max(axis=0)
    np.exp(np.maximum(logits, -40, out=logits), out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits
