"""Level-wise growth of boosted trees from histograms, each of which costs a pass over the training data.

The root rarely needs its own pass. Its split is chosen speculatively from the previous tree's histograms. A pass
that assumes this split yields both the second level and the exact root histogram, which confirms or rejects it.

Splits are chosen where the histograms are aggregated, so a pass only has to return a few small trees.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from kilocast.models.trees import BoostingSettings, Tree, find_best_splits


class SplitDecision(NamedTuple):
    """Result of a split search: the best ``root``, the tree one level ``deeper``, and the speculative next root."""

    root: Tree
    deeper: Tree
    next_root: Tree


class Level(NamedTuple):
    """Row counts and residual sums by node and slot, with each slot's feature and value."""

    feature: np.ndarray
    value: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    def as_root(self, learning_rate: float) -> Tree:
        """Return the best single-split tree for the pooled histograms of all nodes."""
        pooled = self.counts.sum(axis=0, keepdims=True), self.sums.sum(
            axis=0, keepdims=True
        )
        return Tree().deepened(
            find_best_splits(self.feature, self.value, *pooled), learning_rate
        )

    def after(self, tree: Tree, learning_rate: float) -> "Level":
        """Estimate these last-level histograms of ``tree`` after subtracting its predictions from the residuals."""
        n_nodes = len(self.counts)
        feature, threshold = (
            np.array(column[-n_nodes:])[:, None]
            for column in (tree.feature, tree.threshold)
        )
        left, right = np.hsplit(np.reshape(tree.value, (n_nodes, 2)), 2)
        mean_step = (
            learning_rate
            * self.sums.sum(axis=1, keepdims=True)
            / np.maximum(self.counts.sum(axis=1, keepdims=True), 1)
        )
        step = np.where(
            self.feature == feature,
            np.where(self.value > threshold, right, left),
            mean_step,
        )
        return self._replace(sums=self.sums - self.counts * step)

    def choose(self, tree: Tree, settings: BoostingSettings) -> SplitDecision:
        """Choose splits from these histograms, which must belong to the leaves of ``tree``."""
        deeper = tree.deepened(find_best_splits(*self), settings.rate)
        is_last_level = settings.depth > 1 and len(deeper.value) == 2**settings.depth
        next_root = (
            self.after(deeper, settings.rate).as_root(settings.rate)
            if is_last_level
            else Tree()
        )
        return SplitDecision(self.as_root(settings.rate), deeper, next_root)


def grow_trees(
    choose_splits: Callable[[Sequence[Tree], Tree], SplitDecision],
    settings: BoostingSettings,
    speculate: bool = True,
) -> list[Tree]:
    """Grow trees level by level.

    ``choose_splits(fitted, tree)`` chooses from the leaf histograms of ``tree``, using the residuals left by the
    ``fitted`` trees.
    """
    trees, speculative_root = [], Tree()
    for _ in range(settings.n_trees):
        decision = choose_splits(trees, speculative_root)
        tree = decision.root
        for _ in range(1, settings.depth):
            if not has_same_splits(tree, speculative_root):
                decision = choose_splits(trees, tree)
            tree = decision.deeper
        trees.append(tree)
        if speculate:
            speculative_root = decision.next_root
    return trees


def has_same_splits(tree: Tree, other: Tree) -> bool:
    """Return whether two trees have the same split features and thresholds, ignoring leaf values."""
    return (tree.feature, tree.threshold) == (other.feature, other.threshold)
