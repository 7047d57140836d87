"""A convolutional classifier over fixed-length windows of UTF-8 bytes.

The network consists of a byte embedding, 1D convolutions with several kernel widths, global max pooling
and a softmax output layer. Narrow kernels are right-padded with zeros to the maximum width, so a single
matrix multiplication applies them all.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from civicsky.llm.words import lengths_to_offsets

# This byte never occurs in UTF-8.
PADDING_BYTE = 0xFF

_BATCH_WINDOWS = 64


@dataclass(frozen=True)
class Architecture:
    """Network hyperparameters. `filters` is the number of filters per kernel width."""

    window_bytes: int = 128
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 16


def split_byte_windows(
    texts: pa.Array, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into one or more windows, padding the last. Return the windows and per-text offsets."""
    encoded = texts.cast(pa.binary()).to_pylist()
    window_counts = [max(-(-len(text) // window_bytes), 1) for text in encoded]
    padded = b"".join(
        text.ljust(count * window_bytes, bytes([PADDING_BYTE]))
        for text, count in zip(encoded, window_counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(
        -1, window_bytes
    ), lengths_to_offsets(window_counts)


class ByteNetwork:
    def __init__(
        self, architecture: Architecture, n_classes: int, rng: np.random.Generator
    ):
        self.architecture = architecture
        fan_in = (
            np.repeat(architecture.widths, architecture.filters)
            * architecture.embedding
        )
        self._in_use = np.arange(fan_in.max())[:, None] < fan_in
        initial_weights = {
            "embeddings": rng.normal(0, 0.5, (256, architecture.embedding)),
            "filters": rng.normal(0, 1, self._in_use.shape)
            * self._in_use
            / np.sqrt(fan_in),
            "filter_biases": np.zeros(len(fan_in)),
            "classes": rng.normal(0, 0.05, (len(fan_in), n_classes)),
            "class_biases": np.zeros(n_classes),
        }
        initial_weights["embeddings"][PADDING_BYTE] = 0
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        batches = np.split(windows, range(_BATCH_WINDOWS, len(windows), _BATCH_WINDOWS))
        pooled = np.concatenate(
            [self._responses(self._patches(batch)).max(axis=0) for batch in batches]
        )
        return self._classify(pooled)[1]

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Minimize cross-entropy with Adam, using class-balanced sampling.

        About half of the windows are randomly truncated so that the model also generalizes to short texts.
        """
        indices_by_label = np.argsort(labels, kind="stable")
        class_counts = np.bincount(labels)
        first_moments, second_moments = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        window_bytes = windows.shape[1]
        for step in range(1, steps + 1):
            batch_labels = rng.integers(len(class_counts), size=_BATCH_WINDOWS)
            batch = windows[
                indices_by_label[
                    lengths_to_offsets(class_counts)[batch_labels]
                    + rng.integers(class_counts[batch_labels])
                ]
            ]
            batch[
                np.arange(window_bytes)
                >= rng.integers(window_bytes // 16, 2 * window_bytes, (len(batch), 1))
            ] = PADDING_BYTE
            learning_rate = (
                0.02
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(batch, batch_labels).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                self.weights[name] -= (
                    learning_rate
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy. Max pooling backpropagates only to each filter's argmax."""
        row_indices = np.arange(len(windows))[:, None]
        patches = self._patches(windows)
        feature_maps = self._responses(patches)
        max_positions = feature_maps.argmax(axis=0)
        features, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[row_indices[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.weights["classes"].T) * (features > 0)

        max_width = max(self.architecture.widths)
        embedding_dim = self.architecture.embedding
        patch_bytes = sliding_window_view(self._padded(windows), max_width, axis=1)[
            row_indices, max_positions
        ]
        flat_indices = patch_bytes[..., None].astype(
            np.int64
        ) * embedding_dim + np.arange(embedding_dim)
        grad_patches = grad_pooled[..., None] * self.weights["filters"].T
        grad_embeddings = np.bincount(
            flat_indices.ravel(), grad_patches.ravel(), 256 * embedding_dim
        ).reshape(256, embedding_dim)
        grad_embeddings[PADDING_BYTE] = 0
        return {
            "embeddings": grad_embeddings,
            "filters": np.einsum(
                "wfi,wf->if", patches[max_positions, row_indices], grad_pooled
            )
            * self._in_use,
            "filter_biases": grad_pooled.sum(axis=0),
            "classes": features.T @ grad_logits,
            "class_biases": grad_logits.sum(axis=0),
        }

    def _padded(self, windows: np.ndarray) -> np.ndarray:
        padding = np.full(
            (len(windows), max(self.architecture.widths) - 1), PADDING_BYTE, np.uint8
        )
        return np.concatenate([windows, padding], axis=1)

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the embedding patches (im2col) for the widest kernel, indexed by position and window."""
        embedded = (
            self.weights["embeddings"]
            .take(self._padded(windows), axis=0)
            .reshape(len(windows), -1)
        )
        patches = sliding_window_view(embedded, len(self._in_use), axis=1)[
            :, :: self.architecture.embedding
        ]
        return np.ascontiguousarray(patches.swapaxes(0, 1))

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        return patches @ self.weights["filters"]

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_biases"], 0)
        logits = features @ self.weights["classes"] + self.weights["class_biases"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
