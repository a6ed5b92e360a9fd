"""Tests for deterministic shuffling and the train/validation/test split."""

import hashlib

import pytest

from kilocast.operators import splitting
from tests.helpers import collect_sorted_tuples


@pytest.mark.parametrize(
    ("n", "sizes"),
    [
        (0, (0, 0, 0)),
        (1, (0, 0, 1)),
        (2, (1, 0, 1)),
        (10, (7, 1, 2)),
        (101, (70, 15, 16)),
        (3000, (2100, 450, 450)),
    ],
)
def test_splits_follow_hash_order_with_exact_sizes(spark, n, sizes):
    ordered_ids = sorted(
        range(n), key=lambda key: hashlib.md5(f"42|{key}".encode()).hexdigest()
    )
    labels = [
        split for split, size in zip(splitting.SPLITS, sizes) for _ in range(size)
    ]
    df = spark.range(n).repartition(3)
    assert collect_sorted_tuples(
        splitting.split_train_val_test(df, ["id"]), "id", "split"
    ) == sorted(zip(ordered_ids, labels))
    assert collect_sorted_tuples(
        splitting.seeded_shuffle(df, ["id"]), "position", "id"
    ) == list(enumerate(ordered_ids))


def test_split_sizes_are_exact_beyond_float_precision():
    assert splitting.split_sizes(10**18 + 1) == (
        7 * 10**17,
        15 * 10**16,
        15 * 10**16 + 1,
    )


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    baseline_order = collect_sorted_tuples(
        splitting.seeded_shuffle(spark.range(200), ["id"])
    )
    assert baseline_order != collect_sorted_tuples(
        splitting.seeded_shuffle(spark.range(200), ["id"], seed=1)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "300")
    assert baseline_order == collect_sorted_tuples(
        splitting.seeded_shuffle(session.range(200, numPartitions=2), ["id"])
    )


def test_split_rejects_non_unique_keys(spark, monkeypatch):
    monkeypatch.setattr(splitting, "MAX_BOUNDARY_ROWS", 5)
    with pytest.raises(ValueError, match="must identify a row"):
        splitting.split_train_val_test(
            spark.range(20, numPartitions=1).selectExpr("1 AS id"), ["id"]
        )
