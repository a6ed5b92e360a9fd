"""Approximate maximum inner product search over balanced posting lists (Chen et al., 2021).

Centroids are fitted on a bounded sample. Each vector is assigned to the list of its nearest centroid, and boundary
vectors are replicated to several. A query finds centroids through an in-memory graph and probes the lists within a
ratio of the nearest one's distance. That ratio is calibrated against brute force, so it adapts to the data's clustering.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    ceil,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    hypot,
    lit,
    pmod,
    posexplode,
    sequence,
    transform,
    xxhash64,
)

from kilocast.llm.arrays import build_list_array
from kilocast.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    assign_posting_lists,
    cosines_to_distances,
    row_blocks,
    l2_normalize,
)
from kilocast.llm.frames import add_computed_columns
from kilocast.runtime import repartition_for_fan_out, materialize_columnar

# Consecutive lists form a page, so rows are shuffled per page rather than per list. To avoid skew from large or
# heavily probed lists, a page's vectors are salted into shards and its queries into shares; each group has one of each.
LISTS_PER_PAGE = 32
VECTORS_PER_SHARD = 8192
QUERIES_PER_SHARE = 8192

MIN_SAMPLE_PER_LIST = 8
VALUES_PER_SLICE = 1 << 19
MATCHES_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"


@dataclass(frozen=True)
class IndexSettings:
    """Index options. ``sample_rows`` caps the centroid sample, and ``calibration_queries`` the pruning ratio sample."""

    list_size: int = 48
    max_copies: int = 4
    copy_ratio: float = 1.2
    sample_rows: int = 65_536
    calibration_queries: int = 256
    target_recall: float = 0.96


@dataclass(frozen=True)
class SphereProjection:
    """Maps vectors to a unit sphere with an extra dimension, where the nearest one has the largest inner product."""

    dimensions: int
    longest: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the unprojected vectors as a double-precision matrix, zero-padding short ones."""
        vectors = (
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        matrix = np.zeros((len(vectors), self.dimensions))
        matrix[
            np.arange(self.dimensions) < vectors.value_lengths().to_numpy()[:, None]
        ] = vectors.flatten().to_numpy()
        return matrix

    def of_vectors(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Divide vectors by the maximum norm and append a coordinate that brings each to unit length."""
        scaled = self.matrix(vectors) / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
        ).astype(np.float32)

    def of_queries(self, queries: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """L2-normalize queries, since only their direction matters, and append a zero coordinate."""
        return np.column_stack(
            [l2_normalize(self.matrix(queries)), np.zeros(len(queries))]
        ).astype(np.float32)


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index. ``postings`` has ``id``, ``vector`` and ``lists``; ``recall`` was measured at ``ratio``."""

    postings: DataFrame
    sphere: SphereProjection
    graph: CentroidGraph
    k: int
    ratio: float
    recall: float

    def search(self, queries: DataFrame) -> DataFrame:
        """Return top-``k`` ``query_id``, ``rank``, ``vec_id`` and ``score`` for queries from ``filter_valid_vectors``."""
        sphere = self.sphere
        graph = self.graph
        k = self.k
        ratio = self.ratio

        def select_lists(batches: Iterator[pa.Array]) -> Iterator[tuple]:
            for vectors in batches:
                yield (
                    [
                        graph.select(point, ratio, k + 1)
                        for point in sphere.of_queries(vectors)
                    ],
                )

        def scan_group(page_vectors: pa.Table, page_queries: pa.Table) -> pa.Table:
            return pa.table(_scan_page(sphere, page_vectors, page_queries, k).packed())

        queries = materialize_columnar(
            queries.withColumn("vector", F.slice("vector", 1, sphere.dimensions))
        )
        queries = repartition_for_fan_out(queries, len(graph.centroids))
        probes = add_computed_columns(
            queries, col("vector"), select_lists, "lists array<int>", VALUES_PER_SLICE
        )
        page_vectors = _explode_by_page(self.postings)
        page_queries = _explode_by_page(materialize_columnar(probes))
        shard_counts = page_vectors.groupBy("page").agg(
            ceil(count("*") / VECTORS_PER_SHARD).alias("shard")
        )
        share_counts = page_queries.groupBy("page").agg(
            ceil(count("*") / QUERIES_PER_SHARE).alias("share")
        )
        # Safe to broadcast: there is one row per page, and the bounded sample caps the number of pages.
        salt_counts = broadcast(
            materialize_columnar(shard_counts.join(share_counts, "page"))
        )

        def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
            replica_ids = explode(sequence(lit(0), col(replica_col) - 1))
            salts = {
                salt_col: pmod(xxhash64("id"), col(salt_col)),
                replica_col: replica_ids,
            }
            return df.join(salt_counts, "page").withColumns(salts)

        keys = ("page", "shard", "share")
        cogrouped = (
            add_salt(page_vectors, "shard", "share")
            .groupBy(*keys)
            .cogroup(add_salt(page_queries, "share", "shard").groupBy(*keys))
        )
        return _merge_top_k(cogrouped.applyInArrow(scan_group, MATCHES_SCHEMA), k)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the ``k`` largest inner products found per query.

    Every row is indexed, and a query never matches the row with its own id. With ``k`` or fewer candidates, all are
    returned. Scores are exact, in double precision, and ties go to the smaller id. Both inputs first pass through
    ``filter_valid_vectors``; if no vectors remain, the result is empty.
    """
    index = build_index(filter_valid_vectors(vectors, id_col, vector_col), k, settings)
    if index is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    return index.search(filter_valid_vectors(queries, id_col, vector_col))


def filter_valid_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``id`` and ``vector``, dropping null ids and vectors that are null, zero or have null or non-finite values.

    Duplicate ids resolve to the vector that sorts first. Missing trailing components are treated as 0.
    """
    df = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def build_index(
    vectors: DataFrame, k: int = 20, settings: IndexSettings = IndexSettings()
) -> VectorIndex | None:
    """Index the output of ``filter_valid_vectors`` for top-``k`` search. Return None if there are no vectors."""
    vectors = materialize_columnar(vectors)
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    n_vectors, dimensions, max_norm = vectors.agg(
        count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    if not n_vectors:
        return None
    sphere = SphereProjection(dimensions, max_norm)

    sample = _sample_vectors(vectors, n_vectors, settings.sample_rows, "centroids")
    n_lists = min(
        math.ceil(n_vectors / settings.list_size),
        math.ceil(len(sample) / MIN_SAMPLE_PER_LIST),
    )
    centroids = fit_balanced_centroids(sphere.of_vectors(sample["vector"]), n_lists)

    def assign_lists(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for batch in batches:
            yield (
                assign_posting_lists(
                    sphere.of_vectors(batch),
                    centroids,
                    settings.max_copies,
                    settings.copy_ratio,
                ),
            )

    postings = materialize_columnar(
        add_computed_columns(
            vectors, col("vector"), assign_lists, "lists array<int>", VALUES_PER_SLICE
        )
    )
    list_sizes = dict(postings.groupBy(col("lists")[0]).count().collect())
    graph = CentroidGraph.of(
        centroids, np.array([list_sizes.get(n, 0) for n in range(len(centroids))])
    )

    query_sample = _sample_vectors(
        vectors, n_vectors, settings.calibration_queries, "calibration"
    )
    ratio, recall = _calibrate_pruning_ratio(
        postings, sphere, graph, query_sample, k, settings.target_recall
    )
    return VectorIndex(postings, sphere, graph, k, ratio, recall)


def _sample_vectors(
    vectors: DataFrame, n_vectors: int, size: int, seed: str
) -> pa.Table:
    """Collect the ``size`` rows with the lowest hashes, prefiltering so that tasks don't each send that many."""
    sample_key = pmod(xxhash64(lit(seed), "id"), lit(1 << 53)) / (1 << 53)
    return (
        vectors.filter(sample_key < (1.1 * size + 100) / n_vectors)
        .orderBy(sample_key, "id")
        .limit(size)
        .toArrow()
    )


def _calibrate_pruning_ratio(
    postings: DataFrame,
    sphere: SphereProjection,
    graph: CentroidGraph,
    query_sample: pa.Table,
    k: int,
    target: float,
) -> tuple[float, float]:
    """Return a pruning ratio at which ``query_sample`` reaches the ``target`` recall, and the recall achieved."""
    query_ids = query_sample["id"].to_numpy()
    queries = sphere.matrix(query_sample["vector"])

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = Matches.best([], k)
        for batch in batches:
            ids = batch["id"].to_numpy()
            vectors = sphere.matrix(batch["vector"])
            top_k = Matches.best(
                [
                    top_k,
                    _rescore_top_k(
                        query_ids, queries, ids, vectors, queries @ vectors.T, k
                    ),
                ],
                k,
            )
        yield top_k.packed()

    ground_truth = _merge_top_k(
        postings.select("id", "vector").mapInArrow(search_brute_force, MATCHES_SCHEMA),
        k,
    )
    ground_truth = (
        postings.join(broadcast(ground_truth), col("id") == col("vec_id"))
        .select("query_id", "lists")
        .collect()
    )
    if not ground_truth:
        return 1.0, 1.0

    points = dict(zip(query_ids.tolist(), sphere.of_queries(query_sample["vector"])))
    distances = {
        query: cosines_to_distances(graph.centroids @ point)
        for query, point in points.items()
    }
    required_ratios = [
        distances[query][lists].min() / distances[query].min()
        for query, lists in ground_truth
    ]
    for ratio in np.quantile(required_ratios, np.linspace(target, 1, 9)).tolist():
        probed = {
            query: set(graph.select(point, ratio, k + 1).tolist())
            for query, point in points.items()
        }
        recall = sum(
            not probed[query].isdisjoint(lists) for query, lists in ground_truth
        ) / len(ground_truth)
        if recall >= target:
            return ratio, recall
    return math.inf, 1.0


class Matches(NamedTuple):
    """Scored query-vector pairs."""

    query_ids: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def best(cls, parts: list["Matches"], k: int) -> "Matches":
        """Return each query's top ``k`` distinct vectors, in rank order."""
        empty = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        combined = cls(*map(np.concatenate, zip(empty, *parts)))
        ordered = combined.take(
            np.lexsort([combined.vec_ids, -combined.scores, combined.query_ids])
        )
        is_first = np.ones(len(ordered.scores), bool)
        is_first[1:] = (np.diff(ordered.query_ids) != 0) | (
            np.diff(ordered.vec_ids) != 0
        )
        distinct = ordered.take(is_first)
        return distinct.take(
            np.arange(is_first.sum())
            - np.searchsorted(distinct.query_ids, distinct.query_ids)
            < k
        )

    @classmethod
    def unpacked(cls, batch: pa.RecordBatch) -> "Matches":
        """Flatten a batch with one row per query into matches; the inverse of ``packed``."""
        query_ids = np.repeat(
            batch["query_id"].to_numpy(), batch["scores"].value_lengths().to_numpy()
        )
        return cls(
            query_ids,
            batch["vec_ids"].flatten().to_numpy(),
            batch["scores"].flatten().to_numpy(),
        )

    def packed(self) -> pa.RecordBatch:
        """Pack matches that are sorted by query into a batch with one row per query."""
        query_ids, starts = np.unique(self.query_ids, return_index=True)
        offsets = np.r_[starts, len(self.scores)]
        lists = {
            "vec_ids": build_list_array(self.vec_ids, offsets),
            "scores": build_list_array(self.scores, offsets),
        }
        return pa.record_batch({"query_id": query_ids, **lists})

    def take(self, indexer: np.ndarray) -> "Matches":
        """Select pairs by position or boolean mask."""
        return Matches(*(column[indexer] for column in self))


def _explode_by_page(df: DataFrame) -> DataFrame:
    """Explode each row into one row per page of its ``lists``, keeping only that page's lists."""
    pages = array_distinct(
        transform("lists", lambda list_id: floor(list_id / LISTS_PER_PAGE))
    )
    page_lists = F.filter(
        "lists", lambda list_id: floor(list_id / LISTS_PER_PAGE) == col("page")
    )
    return df.withColumn("page", explode(pages)).withColumn("lists", page_lists)


def _scan_page(
    sphere: SphereProjection, postings: pa.Table, probes: pa.Table, k: int
) -> Matches:
    """Score each posting list in a page against the queries that probe it, and return the top ``k`` per query."""

    def build_list_masks(table: pa.Table) -> np.ndarray:
        lists = table["lists"].combine_chunks()
        masks = np.zeros((LISTS_PER_PAGE, len(table)), bool)
        masks[
            lists.flatten().to_numpy() % LISTS_PER_PAGE,
            lists.value_parent_indices().to_numpy(),
        ] = True
        return masks

    ids = postings["id"].to_numpy()
    vectors = sphere.matrix(postings["vector"])
    vector_masks = build_list_masks(postings)
    matches = []
    for block in row_blocks(len(probes), len(postings)) if len(postings) else ():
        batch = probes[block]
        queries = sphere.matrix(batch["vector"])
        scores = np.full((len(batch), len(postings)), -np.inf)
        for query_mask, vector_mask in zip(build_list_masks(batch), vector_masks):
            scores[np.ix_(query_mask, vector_mask)] = (
                queries[query_mask] @ vectors[vector_mask].T
            )
        matches.append(
            _rescore_top_k(batch["id"].to_numpy(), queries, ids, vectors, scores, k)
        )
    return Matches.best(matches, k)


def _rescore_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> Matches:
    """Return the top ``k`` per query, rescored in a fixed summation order so that equal vectors tie in every task."""
    scores[query_ids[:, None] == ids] = -np.inf
    kth = max(0, len(ids) - k)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    cutoff = np.maximum(
        np.partition(scores, kth, axis=1)[:, kth] - tolerance, np.finfo(float).min
    )
    rows, columns = np.nonzero(scores >= cutoff[:, None])
    exact_scores = np.zeros(len(rows))
    for query_component, vector_component in zip(queries.T, vectors.T):
        exact_scores += query_component[rows] * vector_component[columns]
    return Matches.best([Matches(query_ids[rows], ids[columns], exact_scores)], k)


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge the packed matches of all tasks. Only one query's top ``k`` is buffered between batches."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = Matches.best([], k)
        for batch in batches:
            top_k = Matches.best([pending, Matches.unpacked(batch)], k)
            is_last_query = top_k.query_ids == top_k.query_ids[-1]
            pending = top_k.take(is_last_query)
            yield top_k.take(~is_last_query).packed()
        yield pending.packed()

    merged = (
        matches.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_partition, MATCHES_SCHEMA)
    )
    ranked = merged.select(
        "query_id", "scores", posexplode("vec_ids").alias("place", "vec_id")
    )
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "vec_id", "scores[place] AS score"
    )
