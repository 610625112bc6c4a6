"""A skip-chain conditional random field (Sutton and McCallum, 2004) with loopy belief propagation.

Arrays have one row per label and one column per token or edge, so many documents can be batched into one graph.
"""

from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 17
MAX_SWEEPS = 12

_DAMPING = 0.9
_CONVERGENCE_TOLERANCE = 0.05
_CERTAINTY_SCORE = 50.0

# Initial weight favouring the same label for tokens connected by a skip edge.
_SKIP_PRIOR = 2.0


@dataclass(frozen=True)
class TokenGraph:
    """Tokens with hashed ``features``, one row per template, and two sets of ``edges``: chain and skip.

    Each edge set is a pair of index arrays: the earlier tokens and the later ones. Neither contains duplicates.
    """

    features: np.ndarray
    edges: tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class SkipChainCRF:
    """A CRF with per-label feature weights and pairwise weights for chain and skip edges. Label 0 is "no entity"."""

    def __init__(self, n_labels: int):
        self.weights = np.zeros((n_labels, 1 << FEATURE_BITS), np.float32)
        self.pair_weights = np.stack(
            [np.zeros((n_labels, n_labels)), _SKIP_PRIOR * np.eye(n_labels)],
            dtype=np.float32,
        )

    def marginals(
        self, graph: TokenGraph, evidence: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each token's label probabilities. Tokens with a nonzero ``evidence`` label are clamped to it."""
        scores = self._scores(graph)
        if evidence is not None:
            observed = np.flatnonzero(evidence)
            scores[evidence[observed], observed] += _CERTAINTY_SCORE
        self._propagate(graph, scores)
        return _softmax(scores)

    def fit(
        self,
        graph: TokenGraph,
        labels: np.ndarray,
        steps: int = 60,
        lr: float = 0.7,
        decay: float = 0.5,
    ) -> None:
        """Maximise the labels' conditional likelihood with AdaGrad, using expectations from belief propagation."""
        one_hot = np.eye(len(self.weights), dtype=np.float32)[:, labels]
        params = (self.weights, self.pair_weights)
        priors = [param.copy() for param in params]
        accumulators = [np.ones_like(param) for param in params]
        features = graph.features.ravel()
        for _ in range(steps):
            beliefs = self._scores(graph)
            messages = self._propagate(graph, beliefs)
            errors = np.tile(one_hot - _softmax(beliefs), len(graph.features))
            feature_grads = [
                np.bincount(features, label_errors, self.weights.shape[1])
                for label_errors in errors
            ]
            pair_grads = []
            for (earlier, later), potential, (forward, backward) in zip(
                graph.edges, self._potentials(), messages
            ):
                left = _softmax(beliefs[:, earlier] - backward)
                right = _softmax(beliefs[:, later] - forward)
                expected = potential * (
                    left / (left * (potential @ right)).sum(axis=0) @ right.T
                )
                pair_grads.append(one_hot[:, earlier] @ one_hot[:, later].T - expected)
            for param, prior, accumulator, data_grad in zip(
                params, priors, accumulators, (feature_grads, pair_grads)
            ):
                grad = np.array(data_grad, np.float32) - decay * (param - prior)
                accumulator += grad**2
                param += lr * grad / np.sqrt(accumulator)

    def _scores(self, graph: TokenGraph) -> np.ndarray:
        return sum(self.weights.take(template, axis=1) for template in graph.features)

    def _potentials(self) -> np.ndarray:
        return np.exp(self.pair_weights)

    def _propagate(self, graph: TokenGraph, beliefs: np.ndarray) -> list[np.ndarray]:
        """Pass sum-product messages until convergence or ``MAX_SWEEPS``, updating the log ``beliefs`` in place."""
        messages = [
            np.zeros((2, len(beliefs), len(earlier)), np.float32)
            for earlier, _ in graph.edges
        ]
        for _ in range(MAX_SWEEPS):
            max_delta = 0.0
            for (earlier, later), potential, (forward, backward) in zip(
                graph.edges, self._potentials(), messages
            ):
                for senders, receivers, matrix, outgoing, incoming in (
                    (earlier, later, potential.T, forward, backward),
                    (later, earlier, potential, backward, forward),
                ):
                    message = np.log(
                        matrix @ _softmax(beliefs.take(senders, axis=1) - incoming)
                    )
                    delta = _DAMPING * (message - message[0] - outgoing)
                    outgoing += delta
                    beliefs[:, receivers] += delta
                    max_delta = max(max_delta, np.abs(delta).max(initial=0))
            if max_delta < _CONVERGENCE_TOLERANCE:
                break
        return messages


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
