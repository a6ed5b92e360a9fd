"""Deterministic pseudo-random row ordering, and the train / validation / test split based on it.

Rows are ordered by an MD5 digest of the seed and the row's key, so the order is the same on any cluster and for
any input partitioning. Digests are uniformly distributed for any keys, so their prefixes give balanced buckets.
"""

import itertools
import math
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    md5,
    row_number,
    struct,
    substring,
    try_divide,
    unhex,
    when,
)

from kilocast.columns import KEY_COLUMNS, LABEL
from kilocast.runtime import materialize, materialize_columnar

SEED = 42
SPLITS = ("train", "val", "test")

DIGEST_BYTES = 16
# Once a split boundary's bucket has at most this many rows, its keys are collected to the driver to find the boundary.
MAX_BOUNDARY_ROWS = 10_000


def row_key(keys: Sequence[str] = KEY_COLUMNS, seed: int = SEED) -> Column:
    """Return the MD5 digest of ``seed|key|key|...`` as 16 bytes, which sort in the same order as the hex string."""
    return unhex(md5(concat_ws("|", lit(seed), *keys)))


def in_hash_sample(
    fraction: float, keys: Sequence[str] = KEY_COLUMNS, seed: int = SEED
) -> Column:
    """Flag about ``fraction`` of all keys, consistently across tables. ``fraction`` must be below 1."""
    return row_key(keys, seed) < lit(int(fraction * 2**32).to_bytes(4))


def seeded_shuffle(
    df: DataFrame, keys: Sequence[str] = KEY_COLUMNS, seed: int = SEED
) -> DataFrame:
    """Add a contiguous, zero-based ``position``, ordered by ``row_key`` and then by the keys.

    Rows are numbered within 256 or 65,536 hash buckets and offset by the sizes of the preceding buckets. This takes
    one shuffle and avoids a single-partition sort.
    """
    n_bytes = (
        1 if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) <= 256 else 2
    )
    keyed = df.withColumn("row_key", row_key(keys, seed)).withColumn(
        "_bucket", _digest_prefix(n_bytes)
    )
    sizes = _bucket_sizes(keyed)
    starts = list(itertools.accumulate(sizes.values(), initial=0))[:-1]
    offsets = pa.table(
        {
            "_bucket": pa.array(list(sizes), pa.binary()),
            "_offset": pa.array(starts, pa.int64()),
        }
    )
    numbered = keyed.withColumn(
        "_place",
        row_number().over(Window.partitionBy("_bucket").orderBy("row_key", *keys)),
    )
    numbered = numbered.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_bucket"
    )
    return numbered.select(
        *df.columns, (col("_offset") + col("_place") - 1).alias("position")
    )


def split_sizes(
    n: int, holdout: float = 0.3, test_share: float = 0.5
) -> tuple[int, int, int]:
    """Return the train, validation and test row counts. The holdout size and its test portion are rounded up."""
    if not (0 <= holdout <= 1 and 0 <= test_share <= 1):
        raise ValueError("holdout and test_share must lie from 0 to 1.")
    n_holdout = math.ceil(n * Fraction(str(holdout)))
    n_test = math.ceil(n_holdout * Fraction(str(test_share)))
    return n - n_holdout, n_holdout - n_test, n_test


def split_train_val_test(
    df: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    holdout: float = 0.3,
    test_share: float = 0.5,
    seed: int = SEED,
) -> DataFrame:
    """Add ``row_key`` and ``split``, with exactly the sizes of ``split_sizes``. ``keys`` must identify a row.

    The rows are materialized with the first byte of their digest, but never sorted or shuffled. Only the two rows at
    which validation and test begin are looked for. That byte then places nearly every row before or after them, and
    the whole digest is computed again just for the rest, or if ``row_key`` is read.
    """
    bucketed = materialize_columnar(
        df.withColumn("_bucket", _digest_prefix(1, row_key(keys, seed)))
    )
    keyed = bucketed.withColumn("row_key", row_key(keys, seed))
    sizes = _bucket_sizes(keyed)
    n = sum(sizes.values())
    n_train, n_val, _ = split_sizes(n, holdout, test_share)
    boundary_ranks = {rank for rank in (n_train, n_train + n_val) if rank < n}
    sort_cols = ["_bucket", "row_key", *keys]
    boundary_rows = _find_rows_at_ranks(keyed.select(*sort_cols), sizes, boundary_ranks)

    def is_before_rank(rank: int) -> Column:
        if rank == n:
            return lit(True)
        boundary = {
            name: lit(boundary_rows[rank][name]).alias(name) for name in sort_cols[1:]
        }
        bucket = _digest_prefix(1, boundary["row_key"])
        key_is_before = struct(*boundary) < struct(*boundary.values())
        return when(col("_bucket") == bucket, key_is_before).otherwise(
            col("_bucket") < bucket
        )

    split = (
        when(is_before_rank(n_train), "train")
        .when(is_before_rank(n_train + n_val), "val")
        .otherwise("test")
    )
    return keyed.withColumn("split", split).drop("_bucket")


def _digest_prefix(n_bytes: int, digest: Column | str = "row_key") -> Column:
    return substring(digest, 1, n_bytes)


def _bucket_sizes(df: DataFrame) -> dict[bytes, int]:
    return {
        bytes(prefix): size
        for prefix, size in sorted(df.groupBy("_bucket").count().collect())
    }


def _find_rows_at_ranks(
    df: DataFrame, sizes: dict[bytes, int], ranks: set[int]
) -> dict[int, dict]:
    """Return the rows at the given zero-based ranks. Each pass narrows the search by one more byte of the digest."""
    locations = {rank: (b"", rank) for rank in ranks}
    for n_bytes in range(1, DIGEST_BYTES + 1):
        locations = {
            rank: _locate_bucket(sizes, *location)
            for rank, location in locations.items()
        }
        prefixes = sorted({prefix for prefix, _ in locations.values()})
        df = df.filter(col("_bucket").isin(prefixes))
        if all(sizes[prefix] <= MAX_BOUNDARY_ROWS for prefix in prefixes):
            break
        df = materialize(df.withColumn("_bucket", _digest_prefix(n_bytes + 1)))
        sizes = _bucket_sizes(df)
    else:
        raise ValueError(
            "Many rows share one key; the keys of a split must identify a row."
        )

    rows = df.toArrow().sort_by([(name, "ascending") for name in df.columns])
    starts = dict(
        zip(
            prefixes,
            itertools.accumulate((sizes[prefix] for prefix in prefixes), initial=0),
        )
    )
    return {
        rank: rows.slice(starts[prefix] + offset, 1).to_pylist()[0]
        for rank, (prefix, offset) in locations.items()
    }


def _locate_bucket(
    sizes: dict[bytes, int], prefix: bytes, offset: int
) -> tuple[bytes, int]:
    """Map an offset among the rows with ``prefix`` to its bucket and the offset within that bucket."""
    for bucket, size in sizes.items():
        if bucket.startswith(prefix):
            if offset < size:
                return bucket, offset
            offset -= size
    raise IndexError("The place lies beyond the last row.")


def split_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Compute ``n_rows``, ``n_zones`` and ``mean_load`` per split, including empty splits, plus a ``total`` row."""
    per_zone = df.groupBy("split", "zone_id").agg(
        count("*").alias("_rows"), F.sum(label).alias("_sum")
    )
    with_total = per_zone.withColumn("split", explode(array("split", lit("total"))))
    all_splits = (
        df.sparkSession.tvf.explode(lit([*SPLITS, "total"]))
        .toDF("split")
        .withColumn("_rows", lit(0))
    )
    return (
        with_total.unionByName(all_splits, allowMissingColumns=True)
        .groupBy("split")
        .agg(
            F.sum("_rows").alias("n_rows"),
            count_distinct("zone_id").alias("n_zones"),
            try_divide(F.sum("_sum"), F.sum("_rows")).alias("mean_load"),
        )
    )


def only(df: DataFrame, *splits: str) -> DataFrame:
    """Filter to the rows in the given splits."""
    return df.filter(col("split").isin(*splits))
