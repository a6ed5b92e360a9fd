"""Pearson correlation of every zone with every station, computed as a blocked matrix product.

Joining loads with temperatures by hour would produce zones x stations x hours rows. Instead, the daily rows are
partitioned into tiles (a bucket of zones over a period of days), and each tile is cogrouped once with that period's
temperatures. A task reduces its tile to a few moments per pair, and Spark merges the moments across periods. Nothing
is broadcast, and tile size is independent of the number of zones and the length of their history.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)

from kilocast.columns import HOURS_PER_DAY
from kilocast.functions.numeric import drop_missing
from kilocast.operators.joins import broadcast_if_small
from kilocast.runtime import repartition_for_fan_out, materialize, cached_row_count

# Maximum daily rows per tile, at about 200 bytes each.
MAX_STATION_DAYS = 20_000
MAX_ZONE_DAYS = 200_000

# Sampling interval in hours (must divide a day evenly) and the minimum sample size for a valid estimate.
HOUR_STEP = 4
MIN_SAMPLED_HOURS = 500

# Count, means and centred sums of squares and products of load (x) and temperature (y) over their common hours.
MOMENTS = ("n", "mean_x", "mean_y", "sxx", "syy", "sxy")


@dataclass(frozen=True)
class Tiling:
    """Parameters for partitioning zones and days into tiles."""

    n_buckets: int
    period_days: int

    @classmethod
    def for_counts(cls, n_zones: int, n_stations: int, parallelism: int) -> "Tiling":
        """Choose a tiling within the size limits, adding buckets to use the available parallelism."""
        n_stations = max(n_stations, 1)
        period_days = max(1, min(MAX_STATION_DAYS // n_stations, 1_500))
        min_buckets = math.ceil(n_zones * period_days / MAX_ZONE_DAYS)
        return cls(
            max(1, min_buckets, min(parallelism, n_zones // n_stations)), period_days
        )

    @classmethod
    def measure(cls, load_days: DataFrame, temp_days: DataFrame) -> "Tiling":
        """Choose a tiling by counting the zones and stations. Use ``for_counts`` when the counts are known."""
        n_zones = load_days.select("zone_id").distinct().count()
        n_stations = temp_days.select("station_id").distinct().count()
        return cls.for_counts(
            n_zones, n_stations, load_days.sparkSession.sparkContext.defaultParallelism
        )


def pair_correlation(
    load_days: DataFrame,
    temp_days: DataFrame,
    by: Sequence[str] = (),
    tiling: Tiling | None = None,
    blend_col: str | None = None,
) -> DataFrame:
    """Compute ``n_hours``, ``corr`` and ``abs_corr`` per zone, ``by`` columns and station over their common hours.

    Pairs with fewer than two common hours or a constant series are omitted because their correlation is undefined.
    See ``pair_moments`` for the arguments.
    """
    return correlations_from_moments(
        pair_moments(load_days, temp_days, by, tiling, blend_col), by
    )


def estimate_correlation(
    load_days: DataFrame, temp_days: DataFrame, tiling: Tiling
) -> DataFrame:
    """Approximate ``pair_correlation`` by sampling a few hours of each day before any shuffle.

    The sampling offset advances by one hour each day, so the sample covers all days and all times of day. Undersampled
    pairs fall back to the exact computation, so both functions return the same set of pairs. The fallback applies to
    sparse stations (on the few dates they cover) and to zones missing an estimate for any of the other stations.
    """
    sample_exprs = [
        f"readings[pmod(unix_date(date), {HOUR_STEP}) + {hour}]"
        for hour in range(0, HOURS_PER_DAY, HOUR_STEP)
    ]
    sampled_dfs = [
        days.withColumn("readings", array(*map(expr, sample_exprs)))
        for days in (load_days, temp_days)
    ]
    estimates = materialize(
        pair_correlation(*sampled_dfs, tiling=tiling).filter(
            col("n_hours") >= MIN_SAMPLED_HOURS
        )
    )
    covered_stations = materialize(estimates.select("station_id").distinct())
    station_counts = estimates.groupBy("zone_id").count()
    covered_zones = broadcast_if_small(
        materialize(
            station_counts.filter(col("count") == cached_row_count(covered_stations))
        ),
        "zone_id",
    )

    undersampled_load_days = materialize(
        load_days.join(covered_zones, "zone_id", "left_anti")
    )
    pairs = estimates.join(covered_zones, "zone_id", "left_semi").unionByName(
        pair_correlation(undersampled_load_days, temp_days)
    )

    has_variance = expr("min(array_min(readings)) < max(array_max(readings)) AS varies")
    sparse_stations = (
        temp_days.groupBy("station_id")
        .agg(has_variance)
        .filter("varies")
        .join(covered_stations, "station_id", "left_anti")
    )
    sparse_temp_days = materialize(
        temp_days.join(
            broadcast_if_small(materialize(sparse_stations)), "station_id", "left_semi"
        )
    )
    if not cached_row_count(sparse_temp_days):
        return pairs
    sparse_dates = broadcast_if_small(sparse_temp_days, "date")
    matching_load_days = load_days.join(covered_zones, "zone_id", "left_semi").join(
        sparse_dates, "date", "left_semi"
    )
    return pairs.unionByName(
        pair_correlation(matching_load_days, sparse_temp_days, tiling=tiling)
    )


def pair_moments(
    load_days: DataFrame,
    temp_days: DataFrame,
    by: Sequence[str] = (),
    tiling: Tiling | None = None,
    blend_col: str | None = None,
) -> DataFrame:
    """Compute mergeable ``MOMENTS`` per zone, ``by`` columns, station and period.

    Args:
        load_days: daily load rows, at most one per zone and date.
        temp_days: daily temperature rows, at most one per station and date.
        by: additional non-null grouping columns of ``load_days``, such as year and month.
        tiling: derived from the inputs if not given.
        blend_col: an array column of station ids, constant within a zone. If set, every other station is averaged
            with these stations over the hours common to all of them.
    """
    tiling = tiling or Tiling.measure(load_days, temp_days)
    group_cols = ["zone_id", *by]
    period = floor(unix_date("date") / tiling.period_days).alias("_period")
    zone_bucket = (
        pmod(xxhash64("zone_id"), lit(tiling.n_buckets)).cast("int").alias("_bucket")
    )
    all_buckets = explode(sequence(lit(0), lit(tiling.n_buckets - 1))).alias("_bucket")
    loads = load_days.select(
        period,
        zone_bucket,
        *group_cols,
        "date",
        "readings",
        *([blend_col] if blend_col else []),
    )
    temps = repartition_for_fan_out(temp_days, tiling.n_buckets).select(
        period, all_buckets, "station_id", "date", "readings"
    )

    def reduce_tile(load_tile: pa.Table, temp_tile: pa.Table) -> pa.Table:
        return _compute_tile_moments(load_tile, temp_tile, group_cols, blend_col)

    key_dtypes = [
        *load_days.select(*group_cols).dtypes,
        *temp_days.select("station_id").dtypes,
    ]
    schema = ", ".join(
        [f"`{name}` {dtype}" for name, dtype in key_dtypes]
        + [f"{name} double" for name in MOMENTS]
    )
    tiles = loads.groupBy("_period", "_bucket").cogroup(
        temps.groupBy("_period", "_bucket")
    )
    return tiles.applyInArrow(reduce_tile, schema)


def correlations_from_moments(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute correlations by merging each pair's moments around the pooled means. Drop pairs with a constant series."""
    pair_cols = ["zone_id", *by, "station_id"]
    pair_window = Window.partitionBy(*pair_cols)

    def subtract_pooled_mean(mean_col: str) -> Column:
        return col(mean_col) - F.sum(col("n") * col(mean_col)).over(
            pair_window
        ) / F.sum("n").over(pair_window)

    offsets = {
        "dx": subtract_pooled_mean("mean_x"),
        "dy": subtract_pooled_mean("mean_y"),
    }
    # Repartition by zone so that this merge and the station selection that usually follows share one shuffle.
    merged = (
        moments.repartition("zone_id", *by)
        .withColumns(offsets)
        .groupBy(*pair_cols)
        .agg(
            expr("cast(round(sum(n)) AS long) AS n_hours"),
            expr("sum(sxy + n * dx * dy) AS sxy"),
            expr(
                "sqrt(sum(sxx + n * dx * dx)) * sqrt(sum(syy + n * dy * dy)) AS scale"
            ),
            expr(
                "(max(sxx) > 0 OR min(mean_x) < max(mean_x)) AND (max(syy) > 0 OR min(mean_y) < max(mean_y)) AS varies"
            ),
        )
    )
    corr = expr("if(varies AND scale > 0, greatest(-1d, least(1d, sxy / scale)), null)")
    return drop_missing(
        merged.select(
            *pair_cols, "n_hours", corr.alias("corr"), F.abs(corr).alias("abs_corr")
        ),
        ["corr"],
    )


def _compute_tile_moments(
    loads: pa.Table, temps: pa.Table, group_cols: Sequence[str], blend_col: str | None
) -> pa.Table:
    if not (loads.num_rows and temps.num_rows):
        return pa.table({})
    readings_per_day = len(temps["readings"][0])
    stations, temp_station_idx = np.unique(
        temps["station_id"].to_numpy(), return_inverse=True
    )
    dates, temp_date_idx = np.unique(temps["date"].to_numpy(), return_inverse=True)
    temp_matrix = np.full((len(stations), len(dates), readings_per_day), np.nan)
    temp_matrix[temp_station_idx, temp_date_idx] = _readings(temps)
    temp_matrix = temp_matrix.reshape(len(stations), len(dates) * readings_per_day)

    loads = loads.filter(np.isin(loads["date"].to_numpy(), dates))
    loads = loads.sort_by([(name, "ascending") for name in (*group_cols, "date")])
    readings = _readings(loads)
    hour_idx = np.searchsorted(dates, loads["date"].to_numpy())[
        :, None
    ] * readings_per_day + np.arange(readings_per_day)
    starts = _group_starts(loads, group_cols)

    moments = np.zeros((len(starts), len(stations), len(MOMENTS)))
    for group_idx, (start, end) in enumerate(zip(starts, [*starts[1:], len(loads)])):
        valid_mask = ~np.isnan(readings[start:end])
        x = readings[start:end][valid_mask]
        hours = hour_idx[start:end][valid_mask]
        if len(x) == 0:
            continue
        candidates = temp_matrix
        if blend_col:
            blend_mask = np.isin(stations, loads[blend_col][start].as_py())
            if blend_mask.sum() < len(loads[blend_col][start]):
                continue
            candidates = (temp_matrix + temp_matrix[blend_mask].sum(axis=0)) / (
                blend_mask.sum() + 1
            )
            candidates[blend_mask] = np.nan
        moments[group_idx] = _compute_moments(x, candidates.take(hours, axis=1))

    group_idx, station_idx = np.nonzero(moments[:, :, 0])
    group_keys = loads.select(group_cols).take(starts[group_idx])
    columns = [
        *group_keys.columns,
        pa.array(stations[station_idx], temps["station_id"].type),
        *moments[group_idx, station_idx].T,
    ]
    return pa.table(columns, [*group_cols, "station_id", *MOMENTS])


def _readings(days: pa.Table) -> np.ndarray:
    return (
        days["readings"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(days), -1)
    )


def _group_starts(sorted_table: pa.Table, group_cols: Sequence[str]) -> np.ndarray:
    is_start = np.arange(len(sorted_table)) == 0
    for name in group_cols:
        values = sorted_table[name].to_numpy()
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def _compute_moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute the ``MOMENTS`` of ``x`` with each row of ``y``. NaN in ``y`` marks a missing hour.

    Subtracting the value at the first common hour keeps the sums small, and exactly zero for a constant series.
    """
    valid_mask = ~np.isnan(y)
    first_valid_idx = valid_mask.argmax(axis=1)
    x0 = x[first_valid_idx]
    y0 = y[np.arange(len(y)), first_valid_idx]
    dx = np.where(valid_mask, x - x0[:, None], 0)
    dy = np.where(valid_mask, y - y0[:, None], 0)
    n = valid_mask.sum(axis=1)
    sx = dx.sum(axis=1)
    sy = dy.sum(axis=1)
    mx = sx / np.maximum(n, 1)
    my = sy / np.maximum(n, 1)
    sums = [
        np.vecdot(dx, dx) - sx * mx,
        np.vecdot(dy, dy) - sy * my,
        np.vecdot(dx, dy) - sx * my,
    ]
    return np.column_stack([n, x0 + mx, y0 + my, *sums])
