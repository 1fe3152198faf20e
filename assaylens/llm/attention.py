"""Multiple instance learning classifier with gated attention pooling.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). Bags are
passed as a single instance matrix plus the number of consecutive rows in each bag (at least 1).
"""

from typing import NamedTuple

import numpy as np

from assaylens.llm.arrays import sizes_to_bounds, slice_by_weight, expand_runs
from assaylens.llm.training import optimize_with_adam, sigmoid

_BATCH_SIZE = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


class Activations(NamedTuple):
    """Forward pass outputs. `pooled` and `scores` are per bag; the rest are per instance."""

    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """Weights of the instance encoder, the gated attention layer and the bag classifier."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    importance: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        width: int = 24,
        n_steps: int = 800,
        chunk_size: int = 4096,
    ) -> "GatedAttention":
        """Train on one label per bag. Training is deterministic for a given input.

        Each step accumulates gradients over chunks of whole bags totaling about `chunk_size`
        instances, so `chunk_size` bounds memory usage without affecting the result.
        """
        rng = np.random.default_rng(0)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 * shape[0] ** -0.5, shape).astype(instances.dtype)

        model = cls(
            encoder=init_weights(instances.shape[1], width),
            encoder_bias=np.zeros(width, instances.dtype),
            signal=init_weights(width, width // 2),
            gate=init_weights(width, width // 2),
            importance=init_weights(width // 2),
            output=init_weights(width),
            output_bias=np.zeros(1, instances.dtype),
        )
        bag_starts = sizes_to_bounds(bag_sizes)

        def sum_gradients(bag_ids: np.ndarray) -> list[np.ndarray]:
            bag_indices, offsets = expand_runs(bag_sizes[bag_ids])
            chunk_instances = instances[bag_starts[bag_ids][bag_indices] + offsets]
            return [
                len(bag_ids) * grad
                for grad in model.gradients(
                    chunk_instances, bag_sizes[bag_ids], labels[bag_ids]
                )
            ]

        def compute_batch_gradients() -> list[np.ndarray]:
            bag_ids = rng.integers(len(bag_sizes), size=_BATCH_SIZE)
            chunk_grads = [
                sum_gradients(bag_ids[chunk])
                for chunk in slice_by_weight(bag_sizes[bag_ids], chunk_size)
            ]
            mean_grads = (sum(grads) / len(bag_ids) for grads in zip(*chunk_grads))
            return [
                grad + _WEIGHT_DECAY * weight for grad, weight in zip(mean_grads, model)
            ]

        optimize_with_adam(model, compute_batch_gradients, n_steps, _LEARNING_RATE)
        return model

    def activations(self, instances: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        """Run the forward pass: encode instances, apply softmax attention per bag, and score bags."""
        bag_starts = sizes_to_bounds(bag_sizes)[:-1]
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        signal = np.tanh(encoded @ self.signal)
        gate = sigmoid(encoded @ self.gate)
        logits = (signal * gate) @ self.importance
        exp_logits = np.exp(
            logits - np.maximum.reduceat(logits, bag_starts).repeat(bag_sizes)
        )
        attention = exp_logits / np.add.reduceat(exp_logits, bag_starts).repeat(
            bag_sizes
        )
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        scores = sigmoid(pooled @ self.output + self.output_bias)
        return Activations(encoded, signal, gate, attention, pooled, scores)

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> "GatedAttention":
        """Compute the gradient of the mean log loss over bags with respect to each weight."""
        encoded, signal, gate, attention, pooled, scores = self.activations(
            instances, bag_sizes
        )
        errors = (scores - labels).astype(instances.dtype) / len(bag_sizes)
        weighted_errors = errors.repeat(bag_sizes) * attention
        d_logits = weighted_errors * (
            encoded @ self.output - (pooled @ self.output).repeat(bag_sizes)
        )
        d_gated = np.outer(d_logits, self.importance)
        d_signal = d_gated * gate * (1 - signal**2)
        d_gate = d_gated * signal * gate * (1 - gate)
        d_encoded = (
            np.outer(weighted_errors, self.output)
            + d_signal @ self.signal.T
            + d_gate @ self.gate.T
        )
        d_encoded *= 1 - encoded**2
        return GatedAttention(
            encoder=instances.T @ d_encoded,
            encoder_bias=d_encoded.sum(axis=0),
            signal=encoded.T @ d_signal,
            gate=encoded.T @ d_gate,
            importance=d_logits @ (signal * gate),
            output=errors @ pooled,
            output_bias=errors.sum(keepdims=True),
        )
