"""Time alignment and pivoting of hourly series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    least,
    lit,
    raise_error,
    sort_array,
    struct,
    transform,
    when,
)

from kilocast.columns import TIME_COLUMNS
from kilocast.functions.numeric import null_array
from kilocast.operators.joins import broadcast_if_small, skew_aware_lookup_join
from kilocast.operators.ranking import with_running_totals
from kilocast.runtime import materialize, cached_row_count

# Number of series per slice when assembling a matrix row.
SLICE_WIDTH = 4_096


def common_timestamps(
    left: DataFrame, right: DataFrame, on: Sequence[str] = TIME_COLUMNS
) -> DataFrame:
    """Return the distinct timestamps present in both DataFrames. Each side is deduplicated before the join."""
    return left.select(*on).distinct().join(right.select(*on).distinct(), list(on))


def align_series(
    left: DataFrame, right: DataFrame, on: Sequence[str] = TIME_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Filter both DataFrames to their common timestamps without duplicating rows."""
    timestamps = broadcast_if_small(materialize(common_timestamps(left, right, on)))
    return left.join(timestamps, list(on), "left_semi"), right.join(
        timestamps, list(on), "left_semi"
    )


def join_series(
    load: DataFrame, temp: DataFrame, on: Sequence[str] = TIME_COLUMNS
) -> DataFrame:
    """Join each hourly load to every ``temp`` row for that hour, for plotting or ad hoc analysis.

    Loads fan out by station, so pass only a few stations per hour. Computing correlations doesn't require this join.
    """
    return skew_aware_lookup_join(load, temp, on, ["station_id", "temp"])


def build_series_index(df: DataFrame, id_col: str) -> DataFrame:
    """Return a materialized table of the distinct ids and their zero-based ``position`` in ascending order."""
    ids = df.select(id_col).distinct().withColumns({"_all": lit(0), "_one": lit(1)})
    numbered = with_running_totals(ids, ["_all"], id_col, ["_one"])
    return materialize(
        numbered.select(id_col, (col("_one_so_far") - 1).alias("position"))
    )


def pivot_slices(
    df: DataFrame, id_col: str, value_col: str, series_index: DataFrame, width: int
) -> DataFrame:
    """Pivot to an hour-by-series matrix in slices of ``width`` series: time, start ``position`` and ``values``.

    ``series_index`` maps each series to its position (see ``build_series_index``). A slice has a row for each hour in
    which at least one of its series has a value. Duplicate values for a cell fail the job.
    """
    cells = skew_aware_lookup_join(df, series_index, [id_col], ["position"])
    start = (col("position") - col("position") % width).alias("_start")
    cell = struct("position", array(value_col).alias("values"))
    slices = cells.groupBy(*TIME_COLUMNS, start).agg(
        sort_array(collect_list(cell)).alias("_pieces")
    )
    values = _assemble_slices(
        col("_pieces"), col("_start"), f"A {id_col} has two values for one hour"
    )
    slices = slices.select(
        *TIME_COLUMNS, col("_start").alias("position"), values.alias("values")
    )
    return _pad_with_nulls(
        slices, least(lit(width), cached_row_count(series_index) - col("position"))
    )


def pivot_series(
    df: DataFrame, id_col: str, value_col: str, series_index: DataFrame | None = None
) -> DataFrame:
    """Pivot to one row per hour, with a ``values`` array holding a reading or null per series in ``series_index``.

    A row takes 8 bytes per series. For millions of series, prefer ``pivot_slices``.
    """
    series_index = (
        build_series_index(df, id_col) if series_index is None else series_index
    )
    slices = sort_array(collect_list(struct("position", "values"))).alias("_pieces")
    hourly_df = (
        pivot_slices(df, id_col, value_col, series_index, SLICE_WIDTH)
        .groupBy(*TIME_COLUMNS)
        .agg(slices)
    )
    hourly_df = hourly_df.select(
        *TIME_COLUMNS,
        _assemble_slices(col("_pieces"), lit(0), "Slices overlap").alias("values"),
    )
    return _pad_with_nulls(hourly_df, lit(cached_row_count(series_index)))


def _pad_with_nulls(df: DataFrame, width: Column) -> DataFrame:
    return df.withColumn(
        "values", concat("values", null_array(width - array_size("values")))
    )


def _assemble_slices(slices: Column, start: Column, overlap_message: str) -> Column:
    """Concatenate sorted (position, values) slices into one array beginning at ``start``, filling gaps with nulls."""

    def pad_slice(current: Column, index: Column) -> Column:
        previous = get(slices, index - 1)
        gap = current["position"] - coalesce(
            previous["position"] + array_size(previous["values"]), start
        )
        return (
            when(gap == 0, current["values"])
            .when(gap > 0, concat(null_array(gap), current["values"]))
            .otherwise(raise_error(overlap_message))
        )

    return flatten(transform(slices, pad_slice))
