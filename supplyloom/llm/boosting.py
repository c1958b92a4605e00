"""Gradient-boosted trees for a yes-or-no label, small enough to travel with a task."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32
LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order: node ``n`` has the children ``2n`` and ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        rate: float = 0.3,
        rows_per_tree: int = 20_000,
    ) -> "BoostedTrees":
        """Minimise log loss by Newton steps, each tree on a random part of the rows."""
        cuts = np.quantile(
            rows, np.arange(NUM_BINS - 1) / (NUM_BINS - 1), axis=0, method="lower"
        ).T
        bins = np.column_stack([np.searchsorted(*pair) for pair in zip(cuts, rows.T)])
        cells = (bins + NUM_BINS * np.arange(rows.shape[1])).astype(np.int16)
        random = np.random.default_rng(0)
        margins = np.zeros(len(rows))
        grown = []
        for _ in range(trees):
            chosen = random.permutation(len(rows))[:rows_per_tree]
            chance = 1 / (1 + np.exp(-margins[chosen]))
            slopes = labels[chosen] - chance
            curvatures = chance * (1 - chance)
            feature, last_left_bin, steps = _grow_tree(
                cells[chosen], slopes, curvatures, depth
            )
            tree = feature, cuts[feature, last_left_bin], rate * steps
            margins += _predict_tree(rows, *tree)
            grown.append(tree)
        return cls(*map(np.array, zip(*grown)))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of the label for every row."""
        return sum(
            _predict_tree(rows, *tree)
            for tree in zip(self.features, self.thresholds, self.leaves)
        )


def _grow_tree(
    cells: np.ndarray, slopes: np.ndarray, curvatures: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Choose a level's splits at once, from histograms per node, feature and bin."""
    count, width = cells.shape
    feature, split = np.zeros((2, 1 << depth), np.int64)
    node = np.zeros(count, np.int64)
    weights = [np.repeat(values, width) for values in (slopes, curvatures)]
    for level in range(depth):
        nodes = 1 << level
        places = (cells + (node * width * NUM_BINS)[:, None]).ravel()
        sums = (
            np.bincount(places, values, nodes * width * NUM_BINS) for values in weights
        )
        slope, curvature = (
            total.reshape(nodes, width, NUM_BINS).cumsum(axis=2) for total in sums
        )
        left = slope**2 / (curvature + LEAF_PENALTY)
        right = (slope[..., -1:] - slope) ** 2 / (
            curvature[..., -1:] - curvature + LEAF_PENALTY
        )
        best = (left + right)[..., :-1].reshape(nodes, -1).argmax(axis=1)
        column, last_left = np.divmod(best, NUM_BINS - 1)
        feature[nodes : 2 * nodes], split[nodes : 2 * nodes] = column, last_left
        node = 2 * node + (
            cells[np.arange(count), column[node]] % NUM_BINS > last_left[node]
        )
    slope, curvature = (
        np.bincount(node, values, 1 << depth) for values in (slopes, curvatures)
    )
    return feature, split, slope / (curvature + LEAF_PENALTY)


def _predict_tree(
    rows: np.ndarray, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    flat = rows.ravel()
    starts = np.arange(len(rows)) * rows.shape[1]
    node = np.ones(len(rows), np.int64)
    for _ in range(len(leaves).bit_length() - 1):
        node = 2 * node + (flat[starts + features[node]] > thresholds[node])
    return leaves[node - len(leaves)]
