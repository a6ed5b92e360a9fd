"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each round merges every node into its lowest-hash neighbour, which shrinks any graph by a constant factor. Rounds
repeat until the remaining graph fits in one task, and the labels are then propagated back to the original nodes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from kilocast.llm.frames import join_lookup
from kilocast.runtime import materialize_columnar, materialize_result, cached_row_count

MAX_LINKS_IN_A_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (``key``) of the edges ``(a, b)`` to a representative node of its component (``component``).

    Nodes are numbers or digests. Edges may be duplicated or reversed; self-loops and edges with a null endpoint are
    ignored.
    """
    return materialize_result(edges.sparkSession, lambda: _label_by_contraction(edges))


def component_minimum(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Map each node (``key``) of ``edges`` to its component's minimum ``value``, omitting components with no value."""
    components = connected_components(edges)
    members = join_lookup(values.select("key", "value"), col("key"), components).filter(
        col("component").isNotNull()
    )
    minima = materialize_columnar(
        members.groupBy(col("component").alias("key")).agg(
            F.min("value").alias("value")
        )
    )
    return (
        join_lookup(components, col("component"), minima)
        .filter(col("value").isNotNull())
        .select("key", "value")
    )


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each pair in place. ``roots`` maps each element to its set's smallest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _label_by_contraction(edges: DataFrame) -> DataFrame:
    edges = materialize_columnar(edges.select("a", "b").filter(col("a") != col("b")))
    levels = []
    while cached_row_count(edges) > (MAX_LINKS_IN_A_TASK if levels else 0):
        leaders = materialize_columnar(_select_leaders(edges, seed=len(levels)))
        levels.append(leaders)
        for endpoint in ("a", "b"):
            edges = (
                join_lookup(edges, col(endpoint), leaders)
                .withColumn(endpoint, col("leader"))
                .drop("leader")
            )
        edges = edges.filter(col("a") != col("b"))
        edges = materialize_columnar(
            edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    node_type = edges.schema["a"].dataType.simpleString()
    labels = edges.coalesce(1).mapInArrow(
        _label_remaining_components, f"key {node_type}, component {node_type}"
    )
    for leaders in reversed(levels):
        labelled = join_lookup(leaders, col("leader"), materialize_columnar(labels))
        labels = labelled.select(
            "key", coalesce("component", "leader").alias("component")
        )
    return labels


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the lowest-hash node among itself and its neighbours.

    Partial aggregation before the shuffle keeps high-degree nodes from becoming hot keys.
    """
    leader = when(
        xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b"), col("a")
    ).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("key"), leader.alias("leader")
    )
    return candidates.groupBy("key").agg(
        min_by("leader", xxhash64(lit(seed), "leader")).alias("leader")
    )


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := list(batches):
        nodes = pa.concat_arrays(
            [batch[endpoint] for endpoint in ("a", "b") for batch in edges]
        ).dictionary_encode()
        roots = np.arange(len(nodes.dictionary))
        union_pairs(roots, *nodes.indices.to_numpy().reshape(2, -1))
        yield pa.record_batch(
            [nodes.dictionary, nodes.dictionary.take(roots)], ["key", "component"]
        )
