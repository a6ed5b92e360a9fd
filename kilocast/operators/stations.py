"""Weather station selection for each zone, based on load-temperature correlation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bitwise_not,
    col,
    lit,
    row_number,
    struct,
)

from kilocast.operators.correlation import Tiling, pair_correlation
from kilocast.operators.joins import broadcast_if_small
from kilocast.operators.quantiles import global_quantiles
from kilocast.operators.ranking import max_row_per_key
from kilocast.runtime import materialize_columnar, cached_row_count

# Correlations are compared at this many decimals, so that floating-point summation order can't decide a tie.
CORRELATION_DECIMALS = 10

# The quantiles of absolute correlation to report, and the one used as the threshold for a strong correlation.
REPORTED_QUANTILES = (0.25, 0.5, 0.75, 0.9)
STRONG_QUANTILE = 0.5


def _station_sort_order() -> list[Column]:
    """Return sort keys that put a zone's best station last: largest absolute r, with ties going to the lowest id."""
    return [F.round("abs_corr", CORRELATION_DECIMALS), bitwise_not("station_id")]


def select_best_station(correlations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the station with the largest absolute r per zone and ``by`` columns. Its r may be negative."""
    return max_row_per_key(correlations, ["zone_id", *by], _station_sort_order())


def rank_stations(correlations: DataFrame) -> DataFrame:
    """Add ``station_rank``, where 1 is the zone's best station. Each zone has at most one row per station."""
    window = Window.partitionBy("zone_id").orderBy(
        *[column.desc() for column in _station_sort_order()]
    )
    return correlations.withColumn("station_rank", row_number().over(window))


def corr_quantiles(
    mapping: DataFrame, probs: Sequence[float] = REPORTED_QUANTILES
) -> DataFrame:
    """Compute exact quantiles of the zones' best ``abs_corr``, as ``prob`` and ``value`` columns."""
    values = global_quantiles(mapping, "abs_corr", probs)
    rows = [
        struct(lit(p).alias("prob"), lit(v).cast("double").alias("value"))
        for p, v in zip(probs, values)
    ]
    return mapping.sparkSession.tvf.inline(array(*rows))


def flag_strong(mapping: DataFrame, prob: float = STRONG_QUANTILE) -> DataFrame:
    """Add ``strong``: whether the zone's ``abs_corr`` is at or above the given quantile across all zones."""
    (threshold,) = global_quantiles(mapping, "abs_corr", [prob])
    return mapping.withColumn("strong", col("abs_corr") >= lit(threshold))


def filter_weak_zones(mapping: DataFrame) -> DataFrame:
    """Return the zones that ``flag_strong`` marked as not strong."""
    return mapping.filter(~col("strong")).select(
        "zone_id", "station_id", "corr", "abs_corr"
    )


def blend_stations(
    load_days: DataFrame,
    temp_days: DataFrame,
    mapping: DataFrame,
    min_gain: float = 0.001,
    tiling: Tiling | None = None,
) -> DataFrame:
    """Run greedy forward selection of stations per zone, scored by correlation with their mean temperature.

    Step 1 is the mapped station. Each later step adds the station that gives the largest absolute r, if the gain is
    at least ``min_gain``. Each iteration processes all active zones together; converged zones aren't shuffled again.
    """
    tiling = tiling or Tiling.measure(load_days, temp_days)
    columns = ["zone_id", "step", "station_id", "n_hours", "corr"]
    active_zones = mapping.withColumns({"step": lit(1), "members": array("station_id")})
    steps = active_zones.select(*columns)
    while cached_row_count(active_zones):
        days = load_days.join(
            broadcast_if_small(active_zones, "zone_id", "members"), "zone_id"
        )
        best = select_best_station(
            pair_correlation(days, temp_days, tiling=tiling, blend_col="members")
        )
        previous = active_zones.select(
            "zone_id", "step", "members", col("abs_corr").alias("_before")
        )
        improved = best.join(previous, "zone_id").filter(
            col("abs_corr") - col("_before") >= min_gain
        )
        updates = {
            "step": col("step") + 1,
            "members": array_append("members", col("station_id")),
        }
        active_zones = materialize_columnar(
            improved.withColumns(updates).drop("_before")
        )
        steps = steps.unionByName(active_zones.select(*columns))
    return steps
