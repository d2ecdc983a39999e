"""Gradient-boosted oblivious trees, fitted on a small sample and evaluated by Spark as one SQL expression.

An oblivious tree uses the same split at every node of a level, so the split results form the bits of the leaf index.
"""

from typing import NamedTuple

import numpy as np

_L2_PENALTY = 1.0


class ObliviousTree(NamedTuple):
    """A tree's ``features[index] > threshold`` splits and leaf values. The first split sets the lowest index bit."""

    questions: tuple[tuple[int, int], ...]
    leaves: tuple[float, ...]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of ``features``."""
        leaf_ids = sum(
            (features[:, index] > threshold) << bit
            for bit, (index, threshold) in enumerate(self.questions)
        )
        return np.array(self.leaves)[leaf_ids]

    def sql(self, features_col: str) -> str:
        """Return a SQL expression that evaluates the tree on an array column."""
        bits = (
            f"IF({features_col}[{index}] > {threshold}, {1 << bit}, 0)"
            for bit, (index, threshold) in enumerate(self.questions)
        )
        return f"CAST(split('{','.join(map(repr, self.leaves))}', ',') AS ARRAY<DOUBLE>)[{' + '.join(bits)}]"


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    depth: int,
    learning_rate: float = 0.5,
) -> list[ObliviousTree]:
    """Fit trees by Newton boosting on the logistic loss. Their outputs sum to the predicted log-odds."""
    unique_rows, weights = np.unique(
        np.column_stack([features, labels]), axis=0, return_counts=True
    )
    features, labels = unique_rows[:, :-1], unique_rows[:, -1]
    splits = [
        (index, int(threshold))
        for index, column in enumerate(features.T)
        for threshold in np.unique(column)
    ]
    split_masks = np.array(
        [features[:, index] > threshold for index, threshold in splits], np.int64
    )
    margins, trees = np.zeros(len(labels)), []
    for _ in range(num_trees):
        probs = logistic(margins)
        neg_gradients, hessians = weights * (labels - probs), weights * probs * (
            1 - probs
        )

        def sum_by_leaf(leaf_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return (
                np.bincount(leaf_ids, neg_gradients, 1 << depth),
                np.bincount(leaf_ids, hessians, 1 << depth) + _L2_PENALTY,
            )

        leaf_ids, selected_splits = np.zeros(len(labels), np.int64), []
        for bit in range(depth):
            candidate_leaf_ids = leaf_ids + (split_masks << bit)
            best_index = np.argmax(
                [
                    (grad**2 / hess).sum()
                    for grad, hess in map(sum_by_leaf, candidate_leaf_ids)
                ]
            )
            leaf_ids = candidate_leaf_ids[best_index]
            selected_splits.append(splits[best_index])
        leaf_values = np.round(learning_rate * np.divide(*sum_by_leaf(leaf_ids)), 4)
        trees.append(ObliviousTree(tuple(selected_splits), tuple(leaf_values.tolist())))
        margins += leaf_values[leaf_ids]
    return trees


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the scale and shift that map held-out margins to calibrated log-odds (Platt scaling with smoothed labels)."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = logistic(inputs @ coefficients)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])
