"""Tree-structured conditional random field with exact sum-product inference and maximum-likelihood training."""

from typing import NamedTuple

import numpy as np


class Forest:
    """A batch of trees with globally indexed nodes and one row of `features` per node. Roots have depth 0."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray, features: np.ndarray):
        self.parents = parents
        self.features = features
        self.roots, *self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )


class TreeModel(NamedTuple):
    """CRF log-potentials: node weights per (feature, state) and edge weights per (parent state, child state)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def infer(
        self, forest: Forest, state_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node marginals and the expected edge count for each pair of states.

        Runs an upward and a downward pass, level by level. `state_mask` marks the allowed states of each node.
        """
        edge_potentials = np.exp(self.edge_weights)
        log_beliefs = forest.features @ self.node_weights
        if state_mask is not None:
            log_beliefs = np.where(state_mask, log_beliefs, -np.inf)

        upward_pass = []
        for nodes in reversed(forest.levels):
            subtree_beliefs = _softmax(log_beliefs[nodes])
            messages = subtree_beliefs @ edge_potentials.T
            for state, log_messages in enumerate(np.log(messages).T):
                np.add.at(log_beliefs[:, state], forest.parents[nodes], log_messages)
            upward_pass.append((nodes, subtree_beliefs, messages))

        marginals = np.empty_like(log_beliefs)
        edge_counts = np.zeros_like(edge_potentials)
        marginals[forest.roots] = _softmax(log_beliefs[forest.roots])
        for nodes, subtree_beliefs, messages in reversed(upward_pass):
            parent_beliefs = marginals[forest.parents[nodes]] / messages
            marginals[nodes] = subtree_beliefs * (parent_beliefs @ edge_potentials)
            edge_counts += edge_potentials * (parent_beliefs.T @ subtree_beliefs)
        return marginals, edge_counts

    def fitted(
        self,
        forest: Forest,
        state_mask: np.ndarray,
        steadiness: float,
        num_steps: int = 30,
    ) -> "TreeModel":
        """Return a model fitted to the states in `state_mask`, with a Gaussian prior centred on the current weights.

        `steadiness` is the prior's precision. The likelihood gradient is the label-clamped expectation minus the
        unclamped one. Updates use Rprop: each weight follows its gradient's sign, with steps that grow until it flips.
        """
        prior_mean = np.concatenate(self)
        weights = prior_mean.copy()
        step_sizes = np.full(prior_mean.shape, 0.1)
        prev_sign = np.zeros(prior_mean.shape)
        for _ in range(num_steps):
            model = TreeModel(*np.split(weights, [len(self.node_weights)]))
            (clamped, clamped_edges), (unclamped, unclamped_edges) = model.infer(
                forest, state_mask
            ), model.infer(forest)
            gradient = np.concatenate(
                (
                    forest.features.T @ (clamped - unclamped),
                    clamped_edges - unclamped_edges,
                )
            )
            grad_sign = np.sign(
                (gradient - steadiness * (weights - prior_mean)).round(6)
            )
            step_sizes *= np.where(grad_sign * prev_sign < 0, 0.5, 1.2)
            weights = weights + grad_sign * step_sizes
            prev_sign = grad_sign
        return TreeModel(*np.split(weights, [len(self.node_weights)]))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
