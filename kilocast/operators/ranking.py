"""Ranking and running totals within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from kilocast.operators.joins import broadcast_if_small
from kilocast.runtime import materialize


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. With partial aggregation, each task shuffles one row per key."""
    value_cols = [name for name in df.columns if name not in keys]
    max_rows = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    )
    return max_rows.select(*keys, "_winner.*")


def top_n_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, or overall if ``keys`` is empty, ranked from 1.

    Spark applies the limit in every task before the shuffle, so a hot key costs no more than any other.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def is_best_trial(*order_by: Column | str) -> Column:
    """Flag the top-ranked row. The window is unpartitioned, so use this only on small tables of tuning trials."""
    return row_number().over(Window.orderBy(*order_by)) == 1


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``<col>_so_far`` (inclusive running sum by ``order_by``) and ``<col>_total`` within each key.

    ``order_by`` must be unique within a key. Rows are range-partitioned evenly. Each partition is summed
    independently and offset by the totals of the preceding partitions, so no task has to process a whole key.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_sums = partitioned.groupBy(*keys, "_range").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )

    # Wrapping the key columns in a struct makes the join null-safe.
    join_key = struct(*keys, "_range").alias("_piece")
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partition_sums.select(
        join_key,
        *[
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"{name}_so_far")
            for name in sum_cols
        ],
        *[F.sum(name).over(key_window).alias(f"{name}_total") for name in sum_cols],
    )

    range_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(range_window)
        for name in sum_cols
    }
    with_offsets = partitioned.select("*", join_key).join(
        broadcast_if_small(materialize(offsets)), "_piece"
    )
    return with_offsets.withColumns(running_totals).drop("_piece", "_range")
