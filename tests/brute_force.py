"""Naive single-node reference implementations of logic that SQL can't express. They share no code with the library."""

import csv
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd


def r2(y_true, y_pred) -> float:
    return 1 - np.mean((np.asarray(y_true) - np.asarray(y_pred)) ** 2) / np.var(
        np.asarray(y_true)
    )


def boosted_stages(
    x, y, queries, n_trees: int = 100, depth: int = 3, learning_rate: float = 0.1
) -> np.ndarray:
    """Return predictions for ``queries`` after 0 to ``n_trees`` boosted trees with exact splits, one row per stage."""
    x, y, queries = (np.asarray(values, float) for values in (x, y, queries))
    residuals = y - y.mean()
    stages = [np.full(len(queries), y.mean())]

    def grow_tree(
        train_idx: np.ndarray, query_idx: np.ndarray, remaining_depth: int
    ) -> None:
        split = (
            _best_split(x[train_idx], residuals[train_idx]) if remaining_depth else None
        )
        if split is None:
            leaf_value = learning_rate * residuals[train_idx].mean()
            residuals[train_idx] -= leaf_value
            stages[-1][query_idx] += leaf_value
            return
        feature, threshold = split
        train_left = x[train_idx, feature] <= threshold
        query_left = queries[query_idx, feature] <= threshold
        grow_tree(train_idx[train_left], query_idx[query_left], remaining_depth - 1)
        grow_tree(train_idx[~train_left], query_idx[~query_left], remaining_depth - 1)

    for _ in range(n_trees):
        stages.append(stages[-1].copy())
        grow_tree(np.arange(len(y)), np.arange(len(queries)), depth)
    return np.array(stages)


def _best_split(x: np.ndarray, residuals: np.ndarray) -> tuple[int, float] | None:
    candidates = []
    for feature, column in enumerate(x.T):
        order = np.argsort(column)
        values = column[order]
        prefix_sums = np.cumsum(residuals[order])
        last_left = np.flatnonzero(np.diff(values))
        n_left = last_left + 1
        n_right = len(values) - last_left - 1
        mean_diff = (
            prefix_sums[last_left] / n_left
            - (prefix_sums[-1] - prefix_sums[last_left]) / n_right
        )
        gains = mean_diff**2 * n_left * n_right / len(values)
        candidates += zip(
            gains,
            [feature] * len(gains),
            (values[last_left] + values[last_left + 1]) / 2,
        )
    best_gain = max((gain for gain, _, _ in candidates), default=0)
    return (
        min(split[1:] for split in candidates if split[0] >= best_gain * (1 - 1e-9))
        if best_gain > 0
        else None
    )


def nearest_neighbours(
    train: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the k nearest rows, breaking ties by lowest row index."""
    squared_distances = ((train - query) ** 2).sum(axis=1)
    indices = np.argsort(np.floor(squared_distances * 1e9 + 0.5), kind="stable")[:k]
    return indices, np.sqrt(squared_distances[indices])


def iterated_fences(values: pd.Series) -> tuple[int, int, int, float, float]:
    inliers, n_trims = values, 0
    while True:
        q1, q3 = inliers.quantile([0.25, 0.75])
        low = q1 - 1.5 * (q3 - q1)
        high = q3 + 1.5 * (q3 - q1)
        if inliers.between(low, high).all():
            return len(values), n_trims, len(inliers), low, high
        inliers = inliers[inliers.between(low, high)]
        n_trims = n_trims + 1


def blend_steps(
    load: pd.Series, temps: pd.DataFrame
) -> Iterator[tuple[int, int, int, float]]:
    """Yield (step, station, hours, r) for one zone. ``temps`` has one column per station and the index of ``load``."""
    selected, best_abs_r = [], -1.0
    while True:
        candidates = []
        for station in temps.columns.difference(selected):
            mean_temp = temps[[*selected, station]].mean(axis=1, skipna=False).dropna()
            if mean_temp.nunique() > 1 and load[mean_temp.index].nunique() > 1:
                r = load[mean_temp.index].corr(mean_temp)
                candidates.append((-round(abs(r), 10), station, len(mean_temp), r))
        if not candidates or abs(min(candidates)[3]) - best_abs_r < 0.001:
            return
        _, station, n_hours, r = min(candidates)
        selected = [*selected, station]
        best_abs_r = abs(r)
        yield len(selected), station, n_hours, r


def parse_upload_rows(content: str | None, column_names: list[str]) -> Iterator[tuple]:
    lines = list(
        csv.reader(
            (content or "")
            .removeprefix("\N{BYTE ORDER MARK}")
            .replace("\r\n", "\n")
            .split("\n")
        )
    )
    if any(lines[0].count(name) != 1 for name in column_names):
        return
    for line in lines[1:]:
        if len(line) != len(lines[0]):
            continue
        fields = [line[lines[0].index(name)].strip(" ") for name in column_names]
        limits = (2**63, 2**31, 2**31, 2**31)
        if all(
            text.isascii() and text.isdigit() and int(text) < limit
            for text, limit in zip(fields, limits)
        ):
            yield *map(int, fields[:4]), *map(_parse_reading, fields[4:])


def _parse_reading(text: str) -> float | None:
    try:
        return (
            float(text)
            if re.fullmatch("[-+.eE0-9]+", text) and math.isfinite(float(text))
            else None
        )
    except ValueError:
        return None
