"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from ticketloom.llm.arrays import group_indices, concat_ranges
from ticketloom.llm.optimize import minimize

Features = Sequence[str]


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF with feature weights for the ``True`` label and a 2x2 matrix of transition scores."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        chains: Sequence[tuple[Sequence[Features], Sequence[bool]]],
        penalty: float = 1.0,
    ) -> "ChainCrf":
        """Maximize the likelihood of the labels with L2 regularization (a zero-mean Gaussian prior)."""
        items = [features for chain, _ in chains for features in chain]
        feature_names = sorted({name for features in items for name in features})
        name_to_id = {name: i for i, name in enumerate(feature_names)}
        feature_ids = np.array(
            [name_to_id[name] for features in items for name in features], int
        )
        item_ids = np.repeat(
            np.arange(len(items)), np.array(list(map(len, items)), int)
        )
        labels = np.array(
            [label for _, chain_labels in chains for label in chain_labels], int
        )
        positions = concat_ranges(0, np.array([len(chain) for chain, _ in chains], int))
        non_initial = np.flatnonzero(positions)
        observed_transitions = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            scores = np.bincount(item_ids, params[4:][feature_ids], len(items))
            log_z, marginals, expected_transitions = forward_backward(
                scores, params[:4].reshape(2, 2), positions
            )
            loss = (
                log_z
                - scores @ labels
                - params[:4] @ observed_transitions
                + penalty * params @ params / 2
            )
            weight_grad = np.bincount(
                feature_ids, (marginals - labels)[item_ids], len(feature_names)
            )
            return (
                loss,
                np.concatenate(
                    [expected_transitions.ravel() - observed_transitions, weight_grad]
                )
                + penalty * params,
            )

        fitted = minimize(objective, np.zeros(4 + len(feature_names)))
        return cls(
            dict(zip(feature_names, fitted[4:].tolist())),
            fitted[:4].reshape(2, 2).tolist(),
        )

    def decode(self, chain: Sequence[Features]) -> list[bool]:
        """Return the most likely label sequence using the Viterbi algorithm. Ties resolve to ``False``."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions
        )
        scores = [
            sum(self.weights.get(name, 0.0) for name in features) for features in chain
        ]
        if not scores:
            return []
        best_false = 0.0
        best_true = scores[0]
        backpointers = []
        for score in scores[1:]:
            to_false = (best_false + false_to_false, best_true + true_to_false)
            to_true = (best_false + false_to_true, best_true + true_to_true)
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            best_false = max(to_false)
            best_true = max(to_true) + score
        labels = [best_true > best_false]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm over concatenated chains, given each item's position in its chain.

    Returns the summed log partition functions, each item's marginal probability of ``True``, and the expected
    transition counts.
    """
    emissions = np.stack([np.zeros(len(scores)), scores], axis=1)
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    items_by_position = [
        items for position, items in group_indices(positions) if position
    ]
    for items in items_by_position:
        forward[items] += np.logaddexp(
            *(forward[items - 1, label, None] + transitions[label] for label in (0, 1))
        )
    for items in reversed(items_by_position):
        next_scores = emissions[items] + backward[items]
        backward[items - 1] = np.logaddexp(
            *(next_scores[:, label, None] + transitions[:, label] for label in (0, 1))
        )
    log_z = np.logaddexp(*(forward + backward).T)
    non_initial = np.flatnonzero(positions)
    log_xi = (
        forward[non_initial - 1, :, None]
        + transitions
        + (emissions + backward - log_z[:, None])[non_initial, None, :]
    )
    return (
        log_z[positions == 0].sum(),
        np.exp(forward[:, 1] + backward[:, 1] - log_z),
        np.exp(log_xi).sum(axis=0),
    )
