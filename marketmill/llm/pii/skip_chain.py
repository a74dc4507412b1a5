"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Edges connect both adjacent and distant tokens, so the graph has cycles and marginals are estimated
by loopy sum-product belief propagation. All documents in a batch form one graph. Arrays are indexed
by label along their first axis.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Fixed so that a document's labels do not depend on the rest of its batch.
MESSAGE_PASSING_ITERATIONS = 8

_DAMPING = 0.25
_EPOCHS = 100
_LEARNING_RATE = 0.5
_WEIGHT_PENALTY = 0.1


@dataclass(frozen=True)
class TokenGraph:
    """`features[f, n]` is feature f of node n. `edges[k]` holds the endpoints of type k edges."""

    features: np.ndarray
    edges: list[np.ndarray]


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF log potentials: unary per label and feature, pairwise per edge type and label pair."""

    feature_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls, graph: TokenGraph, labels: np.ndarray, n_labels: int, n_features: int
    ) -> SkipChainCrf:
        """Maximise the L2-regularised log-likelihood of the node `labels` using AdaGrad."""
        weights = (
            np.zeros((n_labels, n_features), np.float32),
            np.zeros((len(graph.edges), n_labels, n_labels), np.float32),
        )
        model = cls(*weights)
        grad_sq_sums = [np.ones_like(param) for param in weights]
        targets = np.eye(n_labels, dtype=np.float32)[:, labels]
        for _ in range(_EPOCHS):
            for param, grad, sq_sum in zip(
                weights, model._slopes(graph, targets), grad_sq_sums
            ):
                grad -= _WEIGHT_PENALTY * param
                sq_sum += grad**2
                param += _LEARNING_RATE * grad / np.sqrt(sq_sum)
        return model

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        return _softmax(self._propagate(graph)[0])

    def _propagate(self, graph: TokenGraph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return log beliefs and, per edge type, the incoming log messages at both endpoints."""
        unary = sum(self.feature_weights.take(row, axis=1) for row in graph.features)
        messages = [
            np.zeros((len(unary), *edges.shape), np.float32) for edges in graph.edges
        ]
        beliefs = unary
        for _ in range(MESSAGE_PASSING_ITERATIONS):
            new_beliefs = unary.copy()
            for edges, pairwise, incoming in zip(
                graph.edges, np.exp(self.edge_weights), messages
            ):
                left, right = _compute_cavity_beliefs(beliefs, edges, incoming)
                new_messages = np.log(
                    np.stack([pairwise @ right, pairwise.T @ left], axis=1)
                )
                incoming += (1 - _DAMPING) * (new_messages - new_messages[0] - incoming)
                for label_beliefs, label_messages in zip(new_beliefs, incoming):
                    np.add.at(label_beliefs, edges.ravel(), label_messages.ravel())
            beliefs = new_beliefs
        return beliefs, messages

    def _slopes(
        self, graph: TokenGraph, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients: observed minus expected counts for each weight."""
        beliefs, messages = self._propagate(graph)
        features = graph.features.ravel()
        n_features = self.feature_weights.shape[1]
        errors = np.tile(targets - _softmax(beliefs), len(graph.features))
        edge_grads = []
        for edges, pairwise, incoming in zip(
            graph.edges, np.exp(self.edge_weights), messages
        ):
            left, right = _compute_cavity_beliefs(beliefs, edges, incoming)
            expected = pairwise * (
                (left / (left * (pairwise @ right)).sum(axis=0)) @ right.T
            )
            edge_grads.append(targets[:, edges[0]] @ targets[:, edges[1]].T - expected)
        return np.stack(
            [np.bincount(features, row, n_features) for row in errors]
        ), np.stack(edge_grads)


def _compute_cavity_beliefs(
    beliefs: np.ndarray, edges: np.ndarray, incoming: np.ndarray
) -> np.ndarray:
    """Return the beliefs at both endpoints of each edge, excluding that edge's own messages."""
    return _softmax(beliefs.take(edges, axis=1) - incoming).swapaxes(0, 1)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
