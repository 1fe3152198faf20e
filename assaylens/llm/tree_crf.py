"""A tree-structured conditional random field, with exact marginals by sum-product message passing."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from assaylens.llm.arrays import sizes_to_bounds, positions_by_value
from assaylens.llm.training import optimize_with_adam


class Forest(NamedTuple):
    """The feature vector, depth and parent index of each node. A root is its own parent."""

    features: np.ndarray
    depths: np.ndarray
    parents: np.ndarray

    @classmethod
    def joined(cls, trees: Sequence["Forest"]) -> "Forest":
        """Concatenate trees into one forest, so that each level can be processed as one batch."""
        sizes = np.array([len(tree.parents) for tree in trees])
        features, depths, parents = map(np.concatenate, zip(*trees))
        return cls(
            features, depths, parents + sizes_to_bounds(sizes)[:-1].repeat(sizes)
        )


def _softmax_with_logsumexp(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and the log-sum-exp along the last axis."""
    max_logits = logits.max(axis=-1, keepdims=True)
    exp_logits = np.exp(logits - max_logits)
    total = exp_logits.sum(axis=-1, keepdims=True)
    return exp_logits / total, (max_logits + np.log(total))[..., 0]


class TreeCRF(NamedTuple):
    """Log potentials, indexed by (feature, state) for nodes and (parent, child) state for edges."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state probabilities and the expected parent-child state pair counts."""
        (_, roots), *levels = positions_by_value(forest.depths)
        beliefs = forest.features @ self.node_weights
        conditional_probs = {}
        for depth, nodes in reversed(levels):
            conditional_probs[depth], messages = _softmax_with_logsumexp(
                self.edge_weights + beliefs[nodes, None, :]
            )
            np.add.at(beliefs, forest.parents[nodes], messages)

        node_probs = np.zeros_like(beliefs)
        pair_counts = np.zeros_like(self.edge_weights)
        node_probs[roots] = _softmax_with_logsumexp(beliefs[roots])[0]
        for depth, nodes in levels:
            joint_probs = (
                node_probs[forest.parents[nodes], :, None] * conditional_probs[depth]
            )
            node_probs[nodes] = joint_probs.sum(axis=1)
            pair_counts += joint_probs.sum(axis=0)
        return node_probs, pair_counts

    def refined(
        self,
        forest: Forest,
        states: np.ndarray,
        prior_precision: float,
        n_steps: int = 80,
    ) -> "TreeCRF":
        """Return a copy fine-tuned on the true `states` by maximum a posteriori (MAP) estimation.

        The Gaussian prior is centred on the current weights, with precision `prior_precision`.
        Features that never occur keep their weights.
        """
        model = TreeCRF(*(np.array(weights, float) for weights in self))
        one_hot = np.eye(len(self.edge_weights))[states]
        is_child = forest.depths > 0
        observed_pair_counts = one_hot[forest.parents[is_child]].T @ one_hot[is_child]

        def compute_gradients() -> list[np.ndarray]:
            node_probs, pair_counts = model.marginals(forest)
            nll_grads = (
                forest.features.T @ (node_probs - one_hot),
                pair_counts - observed_pair_counts,
            )
            return [
                grad + prior_precision * (current - prior)
                for grad, current, prior in zip(nll_grads, model, self)
            ]

        optimize_with_adam(model, compute_gradients, n_steps, rate=0.1)
        return model
