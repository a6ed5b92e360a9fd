"""Tests for inner-product search against a brute-force reference."""

import math

import numpy as np
import pytest

from kilocast.llm import centroids, vector_search
from kilocast.llm.vector_search import find_nearest_neighbours
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(rng: np.random.Generator, n_vectors: int) -> np.ndarray:
    return rng.normal(size=(30, 16))[
        rng.integers(30, size=n_vectors)
    ] + 0.2 * rng.normal(size=(n_vectors, 16))


def test_posting_list_balance_boundary_replication_and_graph_search():
    rng = np.random.default_rng(0)
    points = centroids.l2_normalize(
        np.vstack([rng.normal(size=(4000, 8)), 1 + 0.05 * rng.normal(size=(2000, 8))])
    )
    centers = centroids.fit_balanced_centroids(points, 120)
    assignments = centroids.assign_posting_lists(
        points, centers, max_copies=3, ratio=1.2
    )
    sizes = np.bincount(
        [list_ids[0] for list_ids in assignments], minlength=len(centers)
    )
    assert sizes.max() <= 2.5 * sizes.mean()
    assert {len(list_ids) for list_ids in assignments} == {1, 2, 3}

    graph = centroids.CentroidGraph.of(centers, sizes)
    hits = []
    for point in points[::30]:
        distances = centroids.cosines_to_distances(centers @ point)
        hits.append(
            set(graph.select(point, 1.3, 1).tolist())
            == set(np.flatnonzero(distances <= 1.3 * distances.min()).tolist())
        )
    assert np.mean(hits) >= 0.95
    assert len(graph.select(points[0], 1.0, len(points))) == np.count_nonzero(sizes)


@pytest.mark.parametrize("shape", ["uneven_lengths", "a_third_are_copies"])
def test_search_reaches_90_percent_recall_and_ranks_by_exact_score(
    spark, monkeypatch, shape
):
    rng = np.random.default_rng(1)
    session = spark.newSession()
    if shape == "uneven_lengths":
        vectors = rng.normal(size=(3000, 16)) * rng.lognormal(0, 0.5, (3000, 1))
    else:
        vectors = make_clustered_vectors(rng, 3000)
        vectors[::3] = vectors[0]
        monkeypatch.setattr(vector_search, "VECTORS_PER_SHARD", 300)
        monkeypatch.setattr(vector_search, "QUERIES_PER_SHARE", 40)
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    vectors_df = make_df(session, enumerate(vectors.tolist()), SCHEMA)
    neighbours = (
        find_nearest_neighbours(vectors_df, vectors_df.where("vec_id % 20 = 0"))
        .toPandas()
        .sort_values("rank")
    )

    recalls = []
    for query_id, matches in neighbours.groupby("query_id"):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        expected_ids = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ]
        actual_ids = matches["vec_id"].tolist()
        assert matches["rank"].tolist() == list(range(1, 21))
        assert matches["score"].tolist() == scores[actual_ids].tolist()
        assert actual_ids == sorted(actual_ids, key=expected_ids.index)
        recalls.append(len(set(actual_ids) & set(expected_ids[:20])) / 20)
    assert len(recalls) == 150 and np.mean(recalls) >= 0.9


def test_returns_all_candidates_when_fewer_than_k_and_skips_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 5.0]),
        (2, [2.0]),
        (2, [2.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [0.0, -0.0]),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, [*valid_rows, *invalid_rows, (None, [9.0, 9.0])], SCHEMA),
        "id",
        "vector",
        "lists",
    )
    queries_df = vectors_df.where("vec_id = 0 OR vec_id > 3")
    assert collect_sorted_tuples(find_nearest_neighbours(vectors_df, queries_df)) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]
    assert find_nearest_neighbours(queries_df, queries_df).collect() == []
