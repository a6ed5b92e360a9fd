"""Squared-loss regression trees and histogram-based split finding.

For squared loss, the row count and residual sum are sufficient statistics. Spark can therefore aggregate any
number of rows into histograms, from which the functions here choose the splits.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

# Gains within this relative tolerance of the best are tied. Ties go to the earlier feature, then the lower threshold.
GAIN_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. The defaults match the production forecast."""

    n_trees: int = 100
    rate: float = 0.1
    depth: int = 3


@dataclass(frozen=True)
class Splits:
    """The chosen split of each node on one level, with the mean residuals of all children from left to right."""

    feature: np.ndarray
    threshold: np.ndarray
    child_means: np.ndarray


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in level order. Values <= threshold go left; an infinite threshold means no split."""

    feature: Sequence[int] = ()
    threshold: Sequence[float] = ()
    value: Sequence[float] = (0.0,)

    def deepened(self, splits: Splits, learning_rate: float) -> "Tree":
        """Return the tree with its leaves split. New leaves predict ``learning_rate`` times their mean residual."""
        return Tree(
            [*self.feature, *splits.feature.tolist()],
            [*self.threshold, *splits.threshold.tolist()],
            (learning_rate * splits.child_means).tolist(),
        )

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's leaf index, given one array per feature."""
        return np.broadcast_to(self._leaves_below(0, columns), columns.shape[1]).astype(
            np.intp
        )

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's leaf value."""
        return np.take(self.value, self.leaves(columns))

    def _leaves_below(self, node: int, columns: np.ndarray) -> np.ndarray:
        if node >= len(self.feature):
            return np.int16(node - len(self.feature))
        left = self._leaves_below(2 * node + 1, columns)
        right = self._leaves_below(2 * node + 2, columns)
        return left + (columns[self.feature[node]] > self.threshold[node]) * (
            right - left
        )


@dataclass(frozen=True)
class Forest:
    """An additive ensemble of a base prediction and trees whose leaf values include the learning rate."""

    base: float
    trees: tuple[Tree, ...] = ()

    def stages(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the staged predictions after 0, 1, 2, ... trees."""
        y_pred = np.full(columns.shape[1], self.base)
        yield y_pred
        for tree in self.trees:
            y_pred = y_pred + tree.predict(columns)
            yield y_pred

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return the predictions of the full ensemble."""
        return sum(
            (tree.predict(columns) for tree in self.trees),
            np.full(columns.shape[1], self.base),
        )

    def predict_few(self, columns: np.ndarray) -> np.ndarray:
        """Like ``predict``, but vectorised across trees of equal depth. Faster for up to a few thousand rows."""
        if not self.trees:
            return self.predict(columns)
        feature, threshold, value = (
            np.array(field)
            for field in zip(*(vars(tree).values() for tree in self.trees))
        )
        goes_right = columns[feature] > threshold[:, :, None]
        leaves = np.arange(value.shape[1], dtype=np.int16)[None, :, None]
        while n_nodes := leaves.shape[1] // 2:
            left, right = leaves[:, ::2], leaves[:, 1::2]
            leaves = left + goes_right[:, n_nodes - 1 : 2 * n_nodes - 1] * (
                right - left
            )
        return sum(
            np.take_along_axis(value, leaves[:, 0], axis=1),
            np.full(columns.shape[1], self.base),
        )

    def first(self, n_trees: int) -> "Forest":
        """Return the model truncated to its first ``n_trees`` trees."""
        return Forest(self.base, self.trees[:n_trees])

    def to_json(self) -> str:
        """Serialise the forest to JSON without loss of precision."""
        return json.dumps(
            {"base": self.base, "trees": [vars(tree) for tree in self.trees]}
        )

    @classmethod
    def from_json(cls, text: str) -> "Forest":
        """Deserialise a forest from the output of ``to_json``."""
        fields = json.loads(text)
        return cls(fields["base"], tuple(Tree(**tree) for tree in fields["trees"]))


def encode(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign a histogram slot to each distinct value of each feature, sorted by feature and value.

    Return each slot's feature, each slot's value, and the slot index of every row for each feature.
    """
    codes, values = zip(*(pd.factorize(column, sort=True) for column in columns))
    widths = np.array([len(distinct) for distinct in values])
    offsets = np.cumsum(widths) - widths
    return (
        np.repeat(np.arange(len(widths)), widths),
        np.concatenate(values),
        np.array(codes) + offsets[:, None],
    )


def histograms(
    codes: np.ndarray,
    node: np.ndarray,
    shape: tuple[int, int],
    sums: np.ndarray,
    counts: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate row counts and residual sums by node and slot."""
    size = shape[0] * shape[1]
    node_offset = node * shape[1]
    count_hist = np.zeros(size)
    sum_hist = np.zeros(size)
    for slots in codes:
        flat_index = node_offset + slots
        count_hist += np.bincount(flat_index, counts, size)
        sum_hist += np.bincount(flat_index, sums, size)
    return count_hist.reshape(shape), sum_hist.reshape(shape)


def find_best_splits(
    feature: np.ndarray, value: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> Splits:
    """Find the split that most reduces squared error for each node, using midpoints between its values as thresholds.

    ``value`` has either one row shared by all nodes or one row per node.
    """
    value = np.broadcast_to(value, counts.shape)
    n = counts[:, feature == 0].sum(axis=1, keepdims=True)
    mean = sums[:, feature == 0].sum(axis=1, keepdims=True) / np.maximum(n, 1)
    # Each feature's slots cover all n rows and their centred sums total zero, so one cumsum works for all features.
    n_left = counts.cumsum(axis=1) - feature * n
    left_sum = (sums - counts * mean).cumsum(axis=1)
    gain = (
        left_sum**2
        * n
        / np.maximum(n_left * (n - n_left), 1)
        * ((counts > 0) & (n_left < n))
    )

    best_gain = gain.max(axis=1, keepdims=True)
    slot = (gain >= best_gain * (1 - GAIN_TOLERANCE)).argmax(axis=1)
    next_slot = ((counts > 0) & (np.arange(len(feature)) > slot[:, None])).argmax(
        axis=1
    )
    nodes = np.arange(len(slot))
    n = n[:, 0]
    mean = mean[:, 0]
    # A gain within floating-point error means the node's residuals are all equal, so don't split it.
    should_split = best_gain[:, 0] > 1e-24 * n * mean**2
    left_sum = left_sum[nodes, slot] * should_split
    n_left = n_left[nodes, slot]
    child_means = np.column_stack(
        [
            mean + left_sum / np.maximum(n_left, 1),
            mean - left_sum / np.maximum(n - n_left, 1),
        ]
    )
    threshold = np.where(
        should_split, (value[nodes, slot] + value[nodes, next_slot]) / 2, np.inf
    )
    return Splits(
        np.where(should_split, feature[slot], 0), threshold, child_means.ravel()
    )


def fit_boosted_trees(
    columns: np.ndarray,
    counts: np.ndarray,
    sums: np.ndarray,
    sizes: np.ndarray,
    settings: BoostingSettings,
) -> list[list[Tree]]:
    """Fit one model per contiguous group of ``sizes`` cells, given each cell's row ``counts`` and residual ``sums``.

    The models are trained as a batch because NumPy call overhead would dominate on one level of a single small model.
    """
    feature, value, codes = _encode_batch(
        np.split(columns, np.cumsum(sizes)[:-1], axis=1)
    )
    n_models, n_cells = len(sizes), len(counts)
    root = np.repeat(np.arange(n_models), sizes)
    cell = np.arange(n_cells)
    flat_columns = columns.ravel()
    # Pack residual sums (real) and counts (imaginary) into complex numbers to accumulate both in one pass.
    cell_stats = sums + 1j * counts
    trees_by_round = []
    for _ in range(settings.n_trees):
        node, levels = root, []
        for depth in range(settings.depth):
            totals = np.zeros((n_models << depth, len(feature)), complex)
            node_offset = node * len(feature)
            for slots in codes:
                np.add.at(totals.ravel(), node_offset + slots, cell_stats)
            splits = find_best_splits(
                feature,
                value.repeat(2**depth, axis=0),
                totals.imag.copy(),
                totals.real.copy(),
            )
            node = 2 * node + (
                flat_columns[(splits.feature * n_cells)[node] + cell]
                > splits.threshold[node]
            )
            levels.append(splits)
        leaf_values = settings.rate * levels[-1].child_means
        cell_stats.real -= counts * leaf_values[node]
        features = np.hstack(
            [level.feature.reshape(n_models, -1) for level in levels]
        ).tolist()
        thresholds = np.hstack(
            [level.threshold.reshape(n_models, -1) for level in levels]
        ).tolist()
        trees_by_round.append(
            list(
                map(
                    Tree,
                    features,
                    thresholds,
                    leaf_values.reshape(n_models, -1).tolist(),
                )
            )
        )
    return [[trees[model] for trees in trees_by_round] for model in range(n_models)]


def _encode_batch(
    groups: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply ``encode`` to each group, giving one row of slot values per group, padded to equal length."""
    encoded = [encode(group) for group in groups]
    widths = np.array([np.bincount(feature) for feature, _, _ in encoded])
    padding = widths.max(axis=0) - widths
    values = np.zeros((len(groups), widths.max(axis=0).sum()))
    codes = []
    for row, offsets, (feature, value, slots) in zip(
        values, padding.cumsum(axis=1) - padding, encoded
    ):
        row[np.arange(len(value)) + offsets[feature]] = value
        codes.append(slots + offsets[:, None])
    return (
        np.repeat(np.arange(widths.shape[1]), widths.max(axis=0)),
        values,
        np.hstack(codes),
    )
