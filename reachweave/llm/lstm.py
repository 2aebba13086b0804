"""A NumPy bidirectional LSTM for binary sequence labelling."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from reachweave.llm.training import Adam, sigmoid

HIDDEN_SIZE = 32
BATCH_SEQUENCES = 32
LEARNING_RATE = 0.02

# Maximum total time steps in a padded batch, unless a single sequence is longer.
BATCH_STEPS = 8_192


class BiLstm:
    """Bidirectional LSTM. The directions are stacked on a leading axis of size 2 to share one loop over time."""

    def __init__(
        self, inputs: int, hidden: int = HIDDEN_SIZE, dtype: type = np.float32
    ):
        rng = np.random.default_rng(0)
        self.hidden = hidden
        self.from_input = rng.normal(0, 0.2, (2, inputs, 4 * hidden)).astype(dtype)
        self.from_hidden = rng.normal(
            0, 0.5 / hidden**0.5, (2, hidden, 4 * hidden)
        ).astype(dtype)
        self.gate_bias = np.zeros((2, 1, 4 * hidden), dtype)
        self.gate_bias[..., hidden : 2 * hidden] = 1
        self.to_label = rng.normal(0, 0.1, (2, hidden)).astype(dtype)
        self.label_bias = np.zeros(1, dtype)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.from_input,
            self.from_hidden,
            self.gate_bias,
            self.to_label,
            self.label_bias,
        ]

    def predict(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the positive-class probability at each time step. Sequences must be non-empty."""
        probabilities = {}
        for batch in _batch_by_length(sequences, len(sequences)):
            logits, _ = self._forward([sequences[index] for index in batch])
            for column, index in enumerate(batch):
                probabilities[index] = sigmoid(logits[: len(sequences[index]), column])
        return [probabilities[index] for index in range(len(sequences))]

    def fit(
        self, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray], epochs: int
    ) -> BiLstm:
        """Minimise the cross-entropy loss, decaying the learning rate linearly to zero."""
        batches = list(_batch_by_length(sequences, BATCH_SEQUENCES))
        rng = np.random.default_rng(0)
        optimizer = Adam(self.parameters)
        shuffled_batches = [
            batches[index]
            for _ in range(epochs)
            for index in rng.permutation(len(batches))
        ]
        for step, batch in enumerate(shuffled_batches):
            gradients = self.gradients(
                [sequences[index] for index in batch],
                [labels[index] for index in batch],
            )
            optimizer.step(
                gradients, LEARNING_RATE * (1 - step / len(shuffled_batches))
            )
        return self

    def gradients(
        self, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Backpropagate the mean per-step cross-entropy through time and return gradients in `parameters` order."""
        cache: list[tuple[np.ndarray, ...]] = []
        logits, (inputs, hidden_states) = self._forward(sequences, cache)
        residuals = [
            sigmoid(logits[: len(label), column]) - label
            for column, label in enumerate(labels)
        ]
        grad_logits = _pad_bidirectional(residuals, inputs.dtype) / sum(
            map(len, labels)
        )
        grad_gates = np.zeros((*inputs.shape[:3], 4 * self.hidden), inputs.dtype)
        grad_hidden = 0
        grad_cell = 0
        transposed_weights = self.from_hidden.transpose(0, 2, 1).copy()
        for t in reversed(range(len(cache))):
            input_gate, forget_gate, output_gate, candidate, prev_cell, cell_tanh = (
                cache[t]
            )
            grad_hidden = (
                grad_hidden + grad_logits[:, t, :, None] * self.to_label[:, None]
            )
            grad_cell = grad_cell + grad_hidden * output_gate * (
                1 - cell_tanh * cell_tanh
            )
            step_grads = (
                grad_cell * candidate * input_gate * (1 - input_gate),
                grad_cell * prev_cell * forget_gate * (1 - forget_gate),
                grad_hidden * cell_tanh * output_gate * (1 - output_gate),
                grad_cell * input_gate * (1 - candidate * candidate),
            )
            grad_gates[:, t] = np.concatenate(step_grads, axis=-1)
            grad_hidden = grad_gates[:, t] @ transposed_weights
            grad_cell = grad_cell * forget_gate

        def flatten_steps(values: np.ndarray) -> np.ndarray:
            return values.reshape(2, -1, values.shape[-1])

        return [
            flatten_steps(inputs).transpose(0, 2, 1) @ flatten_steps(grad_gates),
            flatten_steps(hidden_states[:, :-1]).transpose(0, 2, 1)
            @ flatten_steps(grad_gates),
            flatten_steps(grad_gates).sum(axis=1, keepdims=True),
            (grad_logits[..., None] * hidden_states[:, 1:]).sum(axis=(1, 2)),
            grad_logits[0].sum(keepdims=True).ravel(),
        ]

    def _forward(
        self, sequences: Sequence[np.ndarray], cache: list | None = None
    ) -> tuple[np.ndarray, tuple]:
        """Return logits of shape (time, batch), along with the padded inputs and hidden states.

        If `cache` is given, append the activations needed for backpropagation to it.
        """
        hidden_size = self.hidden
        inputs = _pad_bidirectional(sequences, self.from_input.dtype)
        hidden_states = np.zeros(
            (2, inputs.shape[1] + 1, len(sequences), hidden_size), inputs.dtype
        )
        cell = hidden_states[:, 0]
        projected_inputs = (
            inputs.reshape(2, -1, inputs.shape[-1]) @ self.from_input
        ).reshape(*inputs.shape[:3], -1)
        for t in range(inputs.shape[1]):
            preactivations = (
                projected_inputs[:, t]
                + hidden_states[:, t] @ self.from_hidden
                + self.gate_bias
            )
            gates = sigmoid(preactivations[..., : 3 * hidden_size])
            candidate = np.tanh(preactivations[..., 3 * hidden_size :])
            input_gate = gates[..., :hidden_size]
            forget_gate = gates[..., hidden_size : 2 * hidden_size]
            output_gate = gates[..., 2 * hidden_size :]
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            hidden_states[:, t + 1] = output_gate * cell_tanh
            if cache is not None:
                cache.append(
                    (
                        input_gate,
                        forget_gate,
                        output_gate,
                        candidate,
                        prev_cell,
                        cell_tanh,
                    )
                )
        forward, backward = np.einsum(
            "dtsh,dh->dts", hidden_states[:, 1:], self.to_label
        )
        for column, sequence in enumerate(sequences):
            forward[: len(sequence), column] += backward[: len(sequence), column][::-1]
        return forward + self.label_bias, (inputs, hidden_states)


def _pad_bidirectional(sequences: Sequence[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Pad to shape (direction, time, batch, ...). Both directions are right-padded, so real steps are unaffected."""
    padded = np.zeros(
        (2, max(map(len, sequences)), len(sequences), *sequences[0].shape[1:]), dtype
    )
    for column, sequence in enumerate(sequences):
        padded[0, : len(sequence), column], padded[1, : len(sequence), column] = (
            sequence,
            sequence[::-1],
        )
    return padded


def _batch_by_length(
    sequences: Sequence[np.ndarray], max_batch_size: int
) -> Iterator[list[int]]:
    """Yield batches of indices, grouping sequences of similar length."""
    batch: list[int] = []
    for index in sorted(range(len(sequences)), key=lambda index: len(sequences[index])):
        if batch and (
            len(batch) == max_batch_size
            or (len(batch) + 1) * len(sequences[index]) > BATCH_STEPS
        ):
            yield batch
            batch = []
        batch.append(index)
    if batch:
        yield batch
