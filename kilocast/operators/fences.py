"""IQR outlier detection (Tukey's fences). Inliers lie between ``q1 - k * iqr`` and ``q3 + k * iqr``, inclusive."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    max_by,
    percentile_approx,
    transform,
    when,
)

from kilocast.functions.numeric import finite
from kilocast.operators.joins import broadcast_if_small, skew_aware_lookup_join
from kilocast.operators.quantiles import (
    exact_quantiles,
    quantiles_from_cumulative_counts,
    cumulative_value_counts,
    collect_sorted_values,
    split_by_group_size,
)
from kilocast.runtime import materialize, materialize_columnar, cached_row_count

IQR_MULTIPLIER = 1.5
QUARTILES = {"q1": 0.25, "q3": 0.75}
FENCE_COLUMNS = ("low_fence", "high_fence")


def add_fences(quartiles: DataFrame, k: float = IQR_MULTIPLIER) -> DataFrame:
    """Add ``iqr``, ``low_fence`` and ``high_fence`` to rows that have ``q1`` and ``q3``."""
    iqr = col("q3") - col("q1")
    return quartiles.withColumns(
        {
            "iqr": iqr,
            "low_fence": col("q1") - k * iqr,
            "high_fence": col("q3") + k * iqr,
        }
    )


def is_within_fences(value: Column) -> Column:
    """Return whether a value lies within its row's fences, or null if the value or the fences are null."""
    return value.between(col("low_fence"), col("high_fence"))


def compute_exact_fences(
    df: DataFrame,
    group_col: str,
    value_col: str = "readings",
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return a materialized table of each group's ``n_values``, exact quartiles and fences."""
    return materialize(
        add_fences(exact_quantiles(df, [group_col], value_col, QUARTILES), k)
    )


def compute_approx_fences(
    df: DataFrame,
    group_col: str,
    value_col: str,
    rank_error: float = 0.001,
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Approximate the fences in one pass with a mergeable sketch. Quartile rank error is at most ``rank_error * n``."""
    quartiles = percentile_approx(
        value_col, list(QUARTILES.values()), round(1 / rank_error)
    )
    grouped = df.filter(finite(value_col).isNotNull()).groupBy(group_col)
    return add_fences(
        grouped.agg(
            count("*").alias("n_values"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
        ),
        k,
    )


def add_group_quartiles(
    df: DataFrame, group_col: str, value_col: str, k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add the group's ``q1``, ``q3`` and ``iqr`` and the inlier flag ``inside``. Rows with a null group are dropped."""
    cleaned_df = df.filter(col(group_col).isNotNull()).withColumn(
        value_col, finite(value_col)
    )
    with_fences = skew_aware_lookup_join(
        cleaned_df,
        compute_exact_fences(cleaned_df, group_col, value_col, k),
        [group_col],
        [*QUARTILES, "iqr", *FENCE_COLUMNS],
    )
    return with_fences.withColumn(
        "inside", coalesce(is_within_fences(col(value_col)), lit(False))
    ).drop(*FENCE_COLUMNS)


def iqr_filter(
    df: DataFrame, group_col: str, value_col: str, k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Keep the rows whose value is finite and inside their group's fences."""
    return (
        add_group_quartiles(df, group_col, value_col, k)
        .filter("inside")
        .select(*df.columns)
    )


def nullify_outliers(days: DataFrame, fences: DataFrame, id_col: str) -> DataFrame:
    """Set outlier readings to null in deduplicated daily rows. Series without fences are dropped."""
    with_fences = days.join(broadcast_if_small(fences, id_col, *FENCE_COLUMNS), id_col)
    cleaned_readings = transform(
        "readings", lambda value: when(is_within_fences(value), value)
    )
    return with_fences.withColumn("readings", cleaned_readings).drop(*FENCE_COLUMNS)


def count_outliers(days: DataFrame, fences: DataFrame, id_col: str) -> DataFrame:
    """Add ``n_readings``, ``n_low``, ``n_high`` and ``max_excess`` (largest distance beyond a fence) to daily rows."""
    low = col("low_fence")
    high = col("high_fence")
    metrics = {
        "n_readings": array_size(array_compact("readings")),
        "n_low": array_size(F.filter("readings", lambda value: value < low)),
        "n_high": array_size(F.filter("readings", lambda value: value > high)),
        "max_excess": greatest(
            low - array_min("readings"), array_max("readings") - high
        ),
    }
    return (
        skew_aware_lookup_join(days, fences, [id_col], FENCE_COLUMNS)
        .withColumns(metrics)
        .drop(*FENCE_COLUMNS)
    )


def compute_iterative_fences(
    days: DataFrame, id_col: str, k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Iteratively remove outliers and recompute each series' fences until convergence.

    Returns the initial ``n_readings``, ``n_rounds`` (iterations that removed values), ``n_kept`` and the final fences.
    A series that fits in memory is sorted once and trimmed in a single task; larger ones use repeated Spark jobs.
    """
    small_groups, large_groups = split_by_group_size(
        days.select(id_col, "readings"), [id_col], "readings"
    )
    id_type = days.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_readings long, n_rounds int, n_kept long, low_fence double, high_fence double"
    series = collect_sorted_values(small_groups, [id_col], "readings")
    fences = series.mapInArrow(partial(_trim_outliers_in_batches, k=k), schema)
    return (
        fences
        if large_groups is None
        else fences.unionByName(_trim_outliers_distributed(large_groups, id_col, k))
    )


def _trim_outliers_in_batches(
    batches: Iterator[pa.RecordBatch], k: float
) -> Iterator[pa.RecordBatch]:
    names = ("n_readings", "n_rounds", "n_kept", *FENCE_COLUMNS)
    types = (pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64())
    for batch in batches:
        batch = batch.filter(batch["values"].value_lengths().to_numpy() > 0)
        results = [
            _trim_outliers(series.values.to_numpy(), k) for series in batch["values"]
        ]
        columns = pa.array(results, pa.struct(zip(names, types))).flatten()
        yield pa.record_batch([batch[0], *columns], [batch.schema.names[0], *names])


def _trim_outliers(
    sorted_values: np.ndarray, k: float
) -> tuple[int, int, int, float, float]:
    remaining, n_rounds = sorted_values, 0
    while True:
        positions = (len(remaining) - 1) * np.array(list(QUARTILES.values()))
        floor_values = remaining[np.floor(positions).astype(int)]
        ceil_values = remaining[np.ceil(positions).astype(int)]
        q1, q3 = floor_values + (ceil_values - floor_values) * (positions % 1)
        low, high = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        inliers = remaining[
            np.searchsorted(remaining, low, "left") : np.searchsorted(
                remaining, high, "right"
            )
        ]
        if len(inliers) == len(remaining):
            return len(sorted_values), n_rounds, len(remaining), low, high
        remaining, n_rounds = inliers, n_rounds + 1


def _trim_outliers_distributed(days: DataFrame, id_col: str, k: float) -> DataFrame:
    """Rank the values once, then trim each series by narrowing a range of ``n_values`` ranks after ``n_skipped``."""
    cumulative_counts = materialize_columnar(
        cumulative_value_counts(days, [id_col], "readings")
    )
    active_series = materialize(
        cumulative_counts.groupBy(id_col).agg(
            lit(0).alias("n_skipped"), F.max("n_total").alias("n_values")
        )
    )
    round_results = []
    while cached_row_count(active_series):
        remaining = skew_aware_lookup_join(
            cumulative_counts, active_series, [id_col], ["n_skipped", "n_values"]
        )
        remaining = remaining.withColumns(
            {"n_so_far": col("n_so_far") - col("n_skipped"), "n_total": col("n_values")}
        )
        remaining = remaining.filter(col("n_so_far").between(1, col("n_total")))
        fences = materialize(
            add_fences(
                quantiles_from_cumulative_counts(remaining, [id_col], QUARTILES), k
            )
        )
        round_df = skew_aware_lookup_join(
            remaining, fences, [id_col], FENCE_COLUMNS
        ).filter(is_within_fences(col("value")))
        round_df = round_df.groupBy(id_col, "n_values", *FENCE_COLUMNS).agg(
            lit(len(round_results)).alias("n_rounds"),
            F.sum("n").alias("n_kept"),
            expr("min(n_skipped + n_so_far - n) AS n_skipped"),
        )
        round_results.append(materialize_columnar(round_df))
        active_series = (
            round_results[-1]
            .filter("n_kept < n_values")
            .withColumn("n_values", col("n_kept"))
        )
    final_round_aggs = [
        max_by(name, "n_rounds").alias(name)
        for name in ("n_rounds", "n_kept", *FENCE_COLUMNS)
    ]
    return (
        reduce(DataFrame.unionByName, round_results)
        .groupBy(id_col)
        .agg(F.max("n_values").alias("n_readings"), *final_round_aggs)
    )
