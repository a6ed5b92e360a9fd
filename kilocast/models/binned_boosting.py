"""Histogram-based gradient boosting that uses the same algorithm at every data size.

Each feature is binned independently. Spark then aggregates the rows into cells: one count and label sum per observed
combination of bins, which are sufficient statistics for squared loss. The rows are therefore scanned only twice, and
the boosting passes run over cells, whose number is bounded as the data grows. Cells and histograms stay on the
executors; each pass collects only the chosen splits. Job overhead far exceeds the aggregation cost, so a pass also
builds a joint histogram for every feature pair, from which the next level is derived without another pass.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    posexplode,
    when,
)

from kilocast.models.arrays import iter_chunks, matrix
from kilocast.models.levels import SplitDecision, Level, grow_trees, has_same_splits
from kilocast.models.trees import BoostingSettings, Forest, Tree, histograms
from kilocast.operators.ranking import with_running_totals
from kilocast.runtime import materialize

MAX_BINS = 256

# Size partitions to amortize task startup, and use more tasks than cores only when the maximum requires it.
MIN_TASK_CELLS = 150_000
MAX_TASK_CELLS = 4_000_000

# Cached residuals are refreshed after this many trees; in between, tasks apply the pending trees on the fly.
TREES_PER_UPDATE = 5
HISTOGRAMS_PER_MERGE = 64

# Feature-pair histograms are used only if they take at most 8 MB per task; otherwise each level needs its own pass.
MAX_PAIR_SLOTS = 500_000

Pairs = Sequence[tuple[int, int]]


@dataclass(frozen=True)
class BinnedRows:
    """Training data as materialized ``cells`` (bin indices, count ``n``, label sum ``s``) and per-feature ``edges``."""

    cells: DataFrame
    edges: list[np.ndarray]
    n_cells: int
    mean: float

    @classmethod
    def of(
        cls, df: DataFrame, max_bins: Sequence[int] = (MAX_BINS,)
    ) -> "BinnedRows | None":
        """Bin ``df``, whose columns are the features followed by the label. Return None if it is empty."""
        if not (edges := compute_bin_edges(df, max_bins)):
            return None
        bin_cols = [f"bin_{feature}" for feature in range(len(edges))]

        def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for *features, label in iter_chunks(batches):
                bins = [
                    np.searchsorted(cuts, values).astype(np.int16)
                    for cuts, values in zip(edges, features)
                ]
                yield pa.record_batch([*bins, label], [*bin_cols, "label"])

        binned_df = df.mapInArrow(
            to_bins, "".join(f"{name} short, " for name in bin_cols) + "label double"
        )
        cells_df = materialize(
            binned_df.groupBy(*bin_cols).agg(
                count("*").alias("n"), F.sum("label").alias("s")
            )
        )
        return cls(
            cells_df, edges, *cells_df.agg(count("*"), F.sum("s") / F.sum("n")).first()
        )


def compute_bin_edges(
    df: DataFrame, max_bins: Sequence[int] = (MAX_BINS,)
) -> list[np.ndarray]:
    """Return each feature's candidate thresholds: the midpoints between adjacent bins.

    ``max_bins`` has a single entry or one per feature. Each distinct value gets its own bin if the limit allows.
    Otherwise bins are weighted quantiles, weighted half by row count and half by squared labels, so a value with
    unusually large labels, such as a high-load zone, keeps its own bin.
    """
    *features, label = df.columns
    if len(max_bins) not in (1, len(features)) or not all(
        2 <= limit < 2**15 for limit in max_bins
    ):
        raise ValueError(
            "Give one number of bins, or one for each feature, from 2 to 32,767."
        )
    limit = lit(np.resize(max_bins, len(features)).tolist())[col("feature")]
    exploded = posexplode(
        array(*[col(name).cast("double") for name in features])
    ).alias("feature", "value")
    value_stats_df = (
        df.select(exploded, col(label).alias("label"))
        .groupBy("feature", "value")
        .agg(
            lit(1).alias("one"),
            count("*").alias("n"),
            (F.sum("label") * avg("label")).alias("mass"),
        )
    )
    ranked_df = with_running_totals(
        value_stats_df, ["feature"], "value", ["one", "n", "mass"]
    )
    row_cdf, mass_cdf = (
        expr(f"try_divide({name}_so_far - {name} / 2, {name}_total)")
        for name in ("n", "mass")
    )
    quantile_bin = floor(limit * (row_cdf + coalesce(mass_cdf, row_cdf)) / 2)
    bin_index = when(col("one_total") <= limit, col("one_so_far")).otherwise(
        quantile_bin
    )
    bins_df = ranked_df.groupBy("feature", bin_index).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    feature, _, low, high = matrix(bins_df.toArrow().sort_by("low").columns)
    return [
        (high[feature == f][:-1] + low[feature == f][1:]) / 2
        for f in np.unique(feature)
    ]


def fit_binned(binned: BinnedRows | None, settings: BoostingSettings) -> Forest | None:
    """Fit a forest to binned rows, or return None if there are none. Partitioning does not affect the trees."""
    if binned is None:
        return None
    widths = [len(cuts) + 1 for cuts in binned.edges]
    base = binned.mean
    n_cores = binned.cells.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(n_cores, math.ceil(binned.n_cells / MIN_TASK_CELLS)),
        math.ceil(binned.n_cells / MAX_TASK_CELLS),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"block": [chunk.tobytes()]})
            for chunk in iter_chunks(batches)
        )

    def unpack(row: Row) -> _Cells:
        *bins, counts, sums = np.frombuffer(row.block).reshape(len(widths) + 2, -1)
        return _Cells(np.array(bins, np.int16), counts, sums - counts * base)

    # A cached RDD of arrays avoids query planning and row decoding, which would cost more than the aggregation itself.
    blocks = (
        binned.cells.repartition(n_tasks)
        .mapInArrow(pack, "block binary")
        .rdd.map(unpack)
    )
    trees = (
        _grow_distributed(blocks, widths, settings)
        if n_tasks > 1
        else _grow_in_one_task(blocks, widths, settings)
    )
    return Forest(
        base, tuple(_decode_bin_thresholds(tree, binned.edges) for tree in trees)
    )


class _Cells(NamedTuple):
    bins: np.ndarray
    counts: np.ndarray
    residuals: np.ndarray

    def after(self, trees: Sequence[Tree]) -> "_Cells":
        return self._replace(
            residuals=self.residuals
            - self.counts * Forest(0.0, tuple(trees)).predict(self.bins)
        )

    def histograms(
        self, tree: Tree, widths: Sequence[int], pairs: Pairs = ()
    ) -> np.ndarray:
        """Return counts and residual sums by leaf of ``tree`` and bin, concatenating the features, then ``pairs``."""
        leaves = tree.leaves(self.bins)
        n_leaves = len(tree.value)
        crosses = [
            (
                self.bins[f].astype(np.int32) * widths[g] + self.bins[g],
                widths[f] * widths[g],
            )
            for f, g in pairs
        ]
        return np.concatenate(
            [
                histograms(
                    [bins], leaves, (n_leaves, width), self.residuals, self.counts
                )
                for bins, width in [*zip(self.bins, widths), *crosses]
            ],
            axis=2,
        )


class _HistogramPass(NamedTuple):
    """Histogram ``totals`` for the leaves of ``tree``, aggregated in one pass."""

    tree: Tree
    pairs: Pairs
    totals: np.ndarray

    def choices(
        self, widths: Sequence[int], settings: BoostingSettings
    ) -> list[SplitDecision]:
        """Choose splits for the tree's leaves, and for their children if pair histograms are available."""
        decision = _build_level(widths, self.totals[:, :, : sum(widths)]).choose(
            self.tree, settings
        )
        if not self.pairs:
            return [decision]
        return [
            decision,
            _build_level(widths, self.children(decision.deeper, widths)).choose(
                decision.deeper, settings
            ),
        ]

    def children(self, deeper: Tree, widths: Sequence[int]) -> np.ndarray:
        """Derive the leaf histograms of ``deeper`` by summing each parent's pair histograms per side of its split."""
        ends = np.cumsum([*widths, *(widths[f] * widths[g] for f, g in self.pairs)])
        hists = np.split(self.totals, ends[:-1], axis=2)
        pair_hists = {}
        for (f, g), hist in zip(self.pairs, hists[len(widths) :]):
            pair_hists[f, g] = hist.reshape(2, -1, widths[f], widths[g])
            pair_hists[g, f] = pair_hists[f, g].swapaxes(2, 3)

        child_hists, offset = [], len(self.tree.feature)
        for parent, (f, threshold) in enumerate(
            zip(deeper.feature[offset:], deeper.threshold[offset:])
        ):
            right_mask = np.arange(widths[f]) > threshold
            for mask in (~right_mask, right_mask):
                marginals = [
                    pair_hists[f, g][:, parent, mask].sum(axis=1)
                    for g in range(len(widths))
                    if g != f
                ]
                child_hists.append(
                    np.hstack(
                        [*marginals[:f], hists[f][:, parent] * mask, *marginals[f:]]
                    )
                )
        return np.stack(child_hists, axis=1)


def _build_level(widths: Sequence[int], totals: np.ndarray) -> Level:
    return Level(
        np.repeat(np.arange(len(widths)), widths),
        np.concatenate([np.arange(n) for n in widths]),
        *totals,
    )


def _pairs_worth_counting(
    tree: Tree, widths: Sequence[int], settings: BoostingSettings
) -> Pairs:
    """Return all feature pairs, or none on a tree's last level or if their histograms would be too large."""
    pairs = list(combinations(range(len(widths)), 2))
    n_leaves = len(tree.value)
    n_slots = n_leaves * sum(widths[f] * widths[g] for f, g in pairs)
    return (
        pairs
        if n_leaves < 2 ** (settings.depth - 1) and n_slots <= MAX_PAIR_SLOTS
        else []
    )


def _sum_partials(partials: RDD) -> RDD:
    """Sum the arrays into a single-element RDD. The summation order is fixed so that results are reproducible."""

    def sum_in_order(indexed: Iterable[tuple[int, np.ndarray]]) -> list[np.ndarray]:
        return [sum(part for _, part in sorted(indexed))]

    partials = partials.mapPartitions(lambda parts: [sum(parts)])
    while (n_partitions := partials.getNumPartitions()) > 1:
        indexed = partials.mapPartitionsWithIndex(
            lambda index, parts: ((index, part) for part in parts)
        )
        partials = indexed.partitionBy(
            math.ceil(n_partitions / HISTOGRAMS_PER_MERGE), int
        ).mapPartitions(sum_in_order)
    return partials


def _grow_distributed(
    blocks: RDD, widths: Sequence[int], settings: BoostingSettings
) -> list[Tree]:
    """Grow trees across tasks. Lost blocks are recomputed from the materialized cells and the trees fitted so far."""
    cached, n_applied, decisions, n_fitted = (
        [blocks.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)],
        0,
        [],
        0,
    )

    def choose_splits(fitted: Sequence[Tree], tree: Tree) -> SplitDecision:
        nonlocal n_applied, decisions, n_fitted
        if (
            len(decisions) > 1
            and n_fitted == len(fitted)
            and has_same_splits(decisions[0].deeper, tree)
        ):
            return decisions[1]
        if len(to_apply := fitted[n_applied:]) == TREES_PER_UPDATE:
            cached.append(
                cached[-1].map(lambda block: tuple(_Cells(*block).after(to_apply)))
            )
            cached[-1].persist(StorageLevel.MEMORY_AND_DISK)
            n_applied = len(fitted)
        pending, pairs = fitted[n_applied:], _pairs_worth_counting(
            tree, widths, settings
        )
        partials = cached[-1].map(
            lambda block: _Cells(*block).after(pending).histograms(tree, widths, pairs)
        )
        decisions_rdd = _sum_partials(partials).flatMap(
            lambda totals: _HistogramPass(tree, pairs, totals).choices(widths, settings)
        )
        decisions, n_fitted = decisions_rdd.collect(), len(fitted)
        decisions_rdd.cleanShuffleDependencies()
        while len(cached) > 1:
            cached.pop(0).unpersist()
        return decisions[0]

    try:
        return grow_trees(choose_splits, settings)
    finally:
        for rdd in cached:
            rdd.unpersist()


def _grow_in_one_task(
    blocks: RDD, widths: Sequence[int], settings: BoostingSettings
) -> list[Tree]:
    """Grow trees in a single task when the cells fit in one partition, which avoids shuffling histograms."""

    def fit_partition(local_blocks: list[_Cells]) -> str:
        n_applied = 0

        def choose_splits(fitted: Sequence[Tree], tree: Tree) -> SplitDecision:
            nonlocal local_blocks, n_applied
            local_blocks, n_applied = [
                block.after(fitted[n_applied:]) for block in local_blocks
            ], len(fitted)
            return _build_level(
                widths, sum(block.histograms(tree, widths) for block in local_blocks)
            ).choose(tree, settings)

        return Forest(0.0, tuple(grow_trees(choose_splits, settings))).to_json()

    (forest_json,) = blocks.mapPartitions(
        lambda partition: [fit_partition(list(partition))]
    ).collect()
    return list(Forest.from_json(forest_json).trees)


def _decode_bin_thresholds(tree: Tree, edges: Sequence[np.ndarray]) -> Tree:
    """Convert thresholds between bin indices to the feature values that separate those bins."""
    splits = zip(tree.feature, tree.threshold)
    return replace(
        tree,
        threshold=[
            cut if math.isinf(cut) else float(edges[f][int(cut)]) for f, cut in splits
        ],
    )
