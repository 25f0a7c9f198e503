"""A character-level CNN that scores a value together with its surrounding context.

The layers are a character embedding, a convolution, ReLU, max and mean pooling, and a linear head
that outputs one logit. Long values are split into several windows and scored by the maximum logit.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BEFORE, AFTER = 24, 8

# (left context, value, right context)
Example = tuple[str, str, str]

_VALUE_LENGTH = 48
_WINDOW_LENGTH = BEFORE + _VALUE_LENGTH + AFTER
_ASCII_SIZE = 128
_EMBEDDING, _WIDTH, _FILTERS = 12, 5, 32
_CONV_POSITIONS = _WINDOW_LENGTH - _WIDTH + 1
_BATCH_SIZE = 64
# Set the high bit so that a character gets different embeddings in the value and in the context.
_VALUE_MARKER_TABLE = bytes(byte | _ASCII_SIZE for byte in range(256))


@dataclass(frozen=True)
class CharCnn:
    """The model weights, about 20 kB in total."""

    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "CharCnn":
        """Initialize random weights, with embeddings clustered by character class."""
        characters = [chr(code) for code in range(_ASCII_SIZE)]
        classes = np.array(
            [c.islower() + 2 * c.isupper() + 3 * c.isdigit() for c in characters]
        )
        centroids = rng.normal(0, 0.6, (8, _EMBEDDING))[np.append(classes, classes + 4)]
        weights = [
            centroids + rng.normal(0, 0.3, centroids.shape),
            rng.normal(
                0, (_WIDTH * _EMBEDDING) ** -0.5, (_WIDTH * _EMBEDDING, _FILTERS)
            ),
            np.zeros(_FILTERS),
            rng.normal(0, 0.1, 2 * _FILTERS),
            np.zeros(1),
        ]
        return cls(*[weight.astype(np.float32) for weight in weights])

    def logits(self, examples: Sequence[Example]) -> np.ndarray:
        """Return one logit per example; higher means the positive class is more likely."""
        windows, example_indices = encode(examples)
        max_logits = np.full(len(examples), -np.inf)
        for start in range(0, len(windows), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            np.maximum.at(
                max_logits, example_indices[batch], self._forward(windows[batch])[-1]
            )
        return max_logits

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each weight, in field order."""
        patches, activations, pooled, logits = self._forward(windows)
        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        d_max, d_mean = np.split(np.outer(d_logits, self.head), 2, axis=1)
        d_activations = np.repeat(
            d_mean[:, None] / _VALUE_LENGTH, _CONV_POSITIONS, axis=1
        )
        rows, filters = np.ogrid[: len(windows), :_FILTERS]
        d_activations[rows, activations.argmax(axis=1), filters] += d_max
        d_conv = d_activations * (activations > 0)
        d_patches = (d_conv @ self.kernel.T).reshape(
            -1, _CONV_POSITIONS, _WIDTH, _EMBEDDING
        )
        d_embedded = np.zeros((len(windows), _WINDOW_LENGTH, _EMBEDDING), np.float32)
        for shift in range(_WIDTH):
            d_embedded[:, shift : shift + _CONV_POSITIONS] += d_patches[:, :, shift]
        grads_by_dim = d_embedded.reshape(-1, _EMBEDDING).T
        d_embedding = [
            np.bincount(windows.ravel(), grad, 2 * _ASCII_SIZE) for grad in grads_by_dim
        ]
        return [
            np.transpose(d_embedding),
            (patches.mT @ d_conv).sum(axis=0),
            d_conv.sum(axis=(0, 1)),
            d_logits @ pooled,
            d_logits.sum(keepdims=True),
        ]

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return the patches, activations, pooled features and logits.

        Each per-window matrix product is small enough that BLAS stays single-threaded and does not
        compete with Spark tasks.
        """
        ngrams = np.lib.stride_tricks.sliding_window_view(windows, _WIDTH, axis=1)
        patches = self.embedding.take(ngrams, axis=0).reshape(
            -1, _CONV_POSITIONS, _WIDTH * _EMBEDDING
        )
        activations = np.maximum(patches @ self.kernel + self.kernel_bias, 0)
        pooled = np.hstack(
            [activations.max(axis=1), activations.sum(axis=1) / _VALUE_LENGTH]
        )
        return patches, activations, pooled, pooled @ self.head + self.head_bias


def fit_char_cnn(
    examples: Sequence[Example],
    labels: np.ndarray,
    steps: int = 500,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> CharCnn:
    """Train on random mini-batches with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    model = CharCnn.untrained(rng)
    windows, example_indices = encode(examples)
    weights = list(vars(model).values())
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    for step in range(1, steps + 1):
        batch = rng.integers(len(windows), size=_BATCH_SIZE)
        gradients = model.gradients(windows[batch], labels[example_indices[batch]])
        step_size = (
            learning_rate
            * (1 - step / steps)
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def encode(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return character-code windows covering each value, and the example index of each window."""
    windows, example_indices = bytearray(), []
    for example_index, example in enumerate(examples):
        before, value, after = (part.encode("ascii", "replace") for part in example)
        last_start = max(len(value) - _VALUE_LENGTH, 0)
        for start in (*range(0, last_start, _VALUE_LENGTH), last_start):
            value_chunk = value[start : start + _VALUE_LENGTH].translate(
                _VALUE_MARKER_TABLE
            )
            window = before[-BEFORE:].rjust(BEFORE, b"\0") + value_chunk + after[:AFTER]
            windows += window.ljust(_WINDOW_LENGTH, b"\0")
            example_indices.append(example_index)
    return np.frombuffer(windows, np.uint8).reshape(-1, _WINDOW_LENGTH), np.array(
        example_indices, np.int64
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
