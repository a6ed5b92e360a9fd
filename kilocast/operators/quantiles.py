"""Exact quantiles for groups of any size.

A quantile ``p`` of ``n`` values is interpolated linearly at the sorted position ``(n - 1) * p``. Groups within
the size limit are sorted in memory; larger ones are ranked across the cluster.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from kilocast.operators.joins import skew_aware_lookup_join
from kilocast.operators.ranking import with_running_totals
from kilocast.runtime import materialize

# About 23 years of one hourly series, or 1.6 MB.
MAX_VALUES_IN_MEMORY = 200_000


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, probs: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with its keys, ``n_values`` and a quantile column for each entry of ``probs``.

    ``value_col`` holds numbers or numeric arrays. Nulls are ignored, and a group without values has null quantiles.
    """
    small_groups, large_groups = split_by_group_size(df, keys, value_col)
    quantiles = _quantiles_by_sorting(small_groups, keys, value_col, probs)
    if large_groups is None:
        return quantiles
    return quantiles.unionByName(
        quantiles_from_cumulative_counts(
            cumulative_value_counts(large_groups, keys, value_col), keys, probs
        )
    )


def global_quantiles(
    df: DataFrame, value_col: str, probs: Sequence[float]
) -> list[float | None]:
    """Return the quantiles of an entire column as a list of floats. Each is None if the column has no values."""
    named_probs = {f"_p{index}": prob for index, prob in enumerate(probs)}
    single_group_df = df.select(lit(0).alias("_all"), value_col)
    rows = (
        exact_quantiles(single_group_df, ["_all"], value_col, named_probs)
        .select(*named_probs)
        .collect()
    )
    return list(rows[0]) if rows else [None] * len(probs)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows of groups that fit in memory and rows of oversized groups (None if there are none)."""
    values_per_row = (
        array_size(value_col) if _is_array_column(df, value_col) else lit(1)
    )
    keyed_df = df.withColumn("_group", struct(*keys))
    oversized = (
        df.groupBy(*keys)
        .agg(F.sum(values_per_row).alias("_slots"))
        .filter(col("_slots") > MAX_VALUES_IN_MEMORY)
    )
    if oversized.isEmpty():
        return df, None
    oversized = materialize(oversized.withColumn("_group", struct(*keys)))
    flagged_df = skew_aware_lookup_join(
        keyed_df, oversized, ["_group"], ["_slots"], "left"
    )
    fits_in_memory = col("_slots").isNull()
    return flagged_df.filter(fits_in_memory).select(*df.columns), flagged_df.filter(
        ~fits_in_memory
    ).select(*df.columns)


def collect_sorted_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Collect each group's non-null values into a sorted ``values`` array. Use only for groups known to be small."""
    if _is_array_column(df, value_col):
        values = flatten(collect_list(array_compact(value_col)))
    else:
        values = collect_list(value_col)
    return df.groupBy(*keys).agg(sort_array(values).alias("values"))


def quantile_of_sorted(array_col: str, prob: float) -> Column:
    """Return a quantile of a sorted array, or null if the array is empty."""
    position = (array_size(array_col) - 1) * prob
    return _interpolate(
        lambda rank: get(array_col, rank.cast("int")), position, position % 1
    )


def cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each distinct ``value`` per group with its count ``n``, cumulative count ``n_so_far`` and ``n_total``."""
    value = explode(value_col) if _is_array_column(df, value_col) else col(value_col)
    # Keep null with a count of zero so that a group without values still has a row.
    value_counts = (
        df.select(*keys, value.alias("value"))
        .groupBy(*keys, "value")
        .agg(count("value").alias("n"))
    )
    return with_running_totals(value_counts, keys, "value", ["n"])


def quantiles_from_cumulative_counts(
    cumulative_counts: DataFrame, keys: Sequence[str], probs: Mapping[str, float]
) -> DataFrame:
    """Like ``exact_quantiles``, but computed from the output of ``cumulative_value_counts``."""
    n = F.max("n_total")

    def value_at(rank: Column) -> Column:
        return F.min(when(col("n_so_far") > rank, col("value")))

    columns = [
        _interpolate(value_at, (col("n_total") - 1) * prob, ((n - 1) * prob) % 1).alias(
            name
        )
        for name, prob in probs.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(n.alias("n_values"), *columns)


def _is_array_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, ArrayType)


def _interpolate(
    value_at: Callable[[Column], Column], position: Column, fraction: Column
) -> Column:
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * fraction


def _quantiles_by_sorting(
    df: DataFrame, keys: Sequence[str], value_col: str, probs: Mapping[str, float]
) -> DataFrame:
    n_values = array_size("values").cast("long").alias("n_values")
    columns = [
        quantile_of_sorted("values", prob).alias(name) for name, prob in probs.items()
    ]
    return collect_sorted_values(df, keys, value_col).select(*keys, n_values, *columns)
