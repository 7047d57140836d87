"""A log-bilinear model that predicts a token's class from the preceding tokens.

Each context token's embedding is multiplied by a position-specific matrix, and the sum is scored against
the class embeddings. Training uses noise-contrastive estimation (NCE), which needs no normalization;
scoring normalizes exactly, with one matrix product per batch.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

DIMENSIONS = 16
CONTEXT_TOKENS = 3
NOISE_SAMPLES = 32
BATCH_TOKENS = 1024

# Clipping bound that keeps the ratio of any two exponentiated scores within float32 range.
_MAX_SCORE = 60
_WEIGHT_INIT_SCALE = 0.05
# Start Adagrad's accumulators high enough that a few occurrences of a token only slightly change its embedding.
_INITIAL_ACCUMULATOR = 2.0


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model with all learned `weights` in one flat vector, so they can be averaged across tasks.

    `log_priors` are the log relative frequencies of the classes in the corpus. The learned terms only adjust them.
    """

    log_priors: np.ndarray
    n_inputs: int
    weights: np.ndarray

    @classmethod
    def untrained(cls, priors: np.ndarray, n_inputs: int, seed: int) -> Self:
        n_weights = (n_inputs + CONTEXT_TOKENS * DIMENSIONS + len(priors)) * DIMENSIONS
        weights = (
            np.random.default_rng(seed)
            .normal(0, _WEIGHT_INIT_SCALE, n_weights)
            .astype(np.float32)
        )
        model = cls(np.log(priors).astype(np.float32), n_inputs, weights)
        _, projection, _ = model._matrices(weights)
        projection[:] = np.tile(np.eye(DIMENSIONS), (CONTEXT_TOKENS, 1))
        return model

    def log_probabilities(
        self, contexts: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each class given the embedding indices in its row of `contexts`."""
        inputs, projection, outputs = self._matrices(self.weights)
        # Use base 2 because exp2 is the cheapest exponential. The priors weight the terms of the normalizing sum.
        output_weights = np.ascontiguousarray(outputs.T / math.log(2))
        priors = np.exp(self.log_priors)
        result = np.empty(len(classes))
        for start in range(0, len(classes), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            scores = (
                inputs.take(contexts[batch], axis=0).reshape(-1, len(projection))
                @ projection
                @ output_weights
            )
            exp_scores = np.exp2(
                scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores), out=scores
            )
            result[batch] = exp_scores[np.arange(len(exp_scores)), classes[batch]] / (
                exp_scores @ priors
            )
        return np.log(result) + self.log_priors[classes]

    def gradient(
        self, contexts: np.ndarray, classes: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the NCE loss gradient for a batch that shares distinct, uniformly sampled `noise` classes."""
        inputs, projection, outputs = self._matrices(self.weights)
        embeddings = inputs.take(contexts, axis=0).reshape(len(classes), -1)
        hidden = embeddings @ projection
        true_outputs = outputs.take(classes, axis=0)
        noise_outputs = outputs[noise]
        logit_bias = self.log_priors - np.float32(np.log(len(noise) / len(outputs)))
        true_error = (
            _sigmoid(np.einsum("td,td->t", hidden, true_outputs) + logit_bias[classes])[
                :, None
            ]
            - 1
        )
        noise_error = _sigmoid(hidden @ noise_outputs.T + logit_bias[noise])
        grad_hidden = true_error * true_outputs + noise_error @ noise_outputs

        gradient = np.empty_like(self.weights)
        grad_inputs, grad_projection, grad_outputs = self._matrices(gradient)
        grad_inputs[:] = _scatter_add_rows(
            contexts.ravel(), grad_hidden @ projection.T, len(inputs)
        )
        grad_projection[:] = embeddings.T @ grad_hidden
        grad_outputs[:] = _scatter_add_rows(classes, true_error * hidden, len(outputs))
        grad_outputs[noise] += noise_error.T @ hidden
        return gradient

    def _matrices(self, vector: np.ndarray) -> list[np.ndarray]:
        """Split `vector` into views of the input embeddings, stacked position matrices and class embeddings."""
        return np.split(
            vector.reshape(-1, DIMENSIONS),
            [self.n_inputs, self.n_inputs + CONTEXT_TOKENS * DIMENSIONS],
        )


class AdagradTrainer:
    """Trains a copy of a model with Adagrad."""

    def __init__(
        self, model: LogBilinear, learning_rate: float, rng: np.random.Generator
    ):
        self.model = replace(model, weights=model.weights.copy())
        self.n_tokens = 0
        self._rate, self._random = learning_rate, rng
        self._squares = np.full_like(model.weights, _INITIAL_ACCUMULATOR)

    def learn(self, contexts: np.ndarray, classes: np.ndarray) -> None:
        """Run one training pass over the examples in shuffled mini-batches."""
        weights = self.model.weights
        n_classes = len(self.model.log_priors)
        order = self._random.permutation(len(classes))
        for start in range(0, len(order), BATCH_TOKENS):
            batch = order[start : start + BATCH_TOKENS]
            noise = self._random.permutation(n_classes)[:NOISE_SAMPLES]
            gradient = self.model.gradient(
                contexts.take(batch, axis=0), classes[batch], noise
            )
            self._squares += gradient * gradient
            weights -= self._rate * gradient / np.sqrt(self._squares)
        self.n_tokens += len(classes)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(
    row_indices: np.ndarray, vectors: np.ndarray, n_rows: int
) -> np.ndarray:
    """Sum vectors by row index. Viewing them as complex numbers halves the number of scatter-add operations."""
    sums = np.zeros((n_rows, DIMENSIONS // 2), np.complex64)
    flat_indices = row_indices.astype(np.int64)[:, None] * sums.shape[1] + np.arange(
        sums.shape[1]
    )
    np.add.at(sums.ravel(), flat_indices.ravel(), vectors.view(np.complex64).ravel())
    return sums.view(np.float32)
