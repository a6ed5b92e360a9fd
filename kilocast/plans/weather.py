"""Analyses of the relationship between zone loads and station temperatures."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
)

from kilocast.columns import KEY_COLUMNS, LOAD, MONTH_COLUMNS, TEMP, TIME_COLUMNS
from kilocast.functions.calendar import date_parts
from kilocast.functions.numeric import null_array
from kilocast.operators import alignment, correlation, deliveries, features, stations
from kilocast.operators.joins import broadcast_if_small
from kilocast.operators.reshape import with_source_columns
from kilocast.preparation import FORECAST_START, History, Preparation
from kilocast.runtime import (
    run_concurrently,
    materialize,
    cached_row_count,
    new_scratch_path,
)
from kilocast.sources.store import write_table
from kilocast.sources.tables import read_table

BLOCK_WIDTH = 64


def station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each zone to its most correlated station and flag the correlations in the stronger half."""
    return Preparation.read(spark, data_dir).station_map


def history_station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station map from days before the forecast week, so that week's placeholder loads cannot bias it."""
    return Preparation.read(spark, data_dir, FORECAST_START, FORECAST_START).station_map


def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every zone-station pair over their common clean hours."""
    return Preparation.read(spark, data_dir).correlations


def best_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's best station with its hour count, to help identify selections based on small samples."""
    return Preparation.read(spark, data_dir).best_stations


def corr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the absolute best-station correlations. The median separates strong and weak zones."""
    return stations.corr_quantiles(Preparation.read(spark, data_dir).best_stations)


def weak_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones whose absolute best-station correlation is below the median."""
    return stations.filter_weak_zones(station_map(spark, data_dir))


def monthly_station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each zone's best station per month, to reveal offsetting seasonal effects or an unstable overall choice."""
    prepared = Preparation.read(spark, data_dir)
    load, temp = prepared.histories
    days = load.clean.withColumns(date_parts())
    # The monthly moments also merge into the overall moments, so the readings are correlated only once.
    moments = materialize(
        correlation.pair_moments(days, temp.clean, MONTH_COLUMNS, prepared.tiling)
    )
    monthly = stations.select_best_station(
        correlation.correlations_from_moments(moments, MONTH_COLUMNS), MONTH_COLUMNS
    )
    overall = stations.select_best_station(
        correlation.correlations_from_moments(moments)
    )
    joined = monthly.join(
        overall.select("zone_id", col("station_id").alias("_overall")),
        "zone_id",
        "left",
    )
    same_as_overall = (
        col("station_id").eqNullSafe(col("_overall")).alias("same_as_overall")
    )
    return joined.select(
        "zone_id", *MONTH_COLUMNS, "station_id", "n_hours", "corr", same_as_overall
    )


def approx_station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's best station from an evenly spaced sample of its hours."""
    prepared = Preparation.read(spark, data_dir)
    load, temp = prepared.histories
    estimates = correlation.estimate_correlation(
        load.clean, temp.clean, prepared.tiling
    )
    return stations.select_best_station(estimates).select(
        "zone_id", "station_id", "corr"
    )


def blend_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the stations that improve each zone's correlation when averaged in, adding one station per step."""
    prepared = Preparation.read(spark, data_dir)
    load, temp = prepared.histories
    return stations.blend_stations(
        load.clean, temp.clean, prepared.best_stations, tiling=prepared.tiling
    )


def fallback_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean loads excluded from modelling by a missing temperature, with the next-best station's reading."""
    prepared = Preparation.read(spark, data_dir)
    ranks = materialize(
        stations.rank_stations(prepared.correlations).select(
            "zone_id", "station_id", "station_rank"
        )
    )
    return features.find_fallback_temperatures(
        prepared.load.clean, ranks, prepared.temp.clean
    )


def common_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours that have at least one clean load and one clean temperature."""
    load, temp = Preparation.read(spark, data_dir).histories
    return alignment.common_timestamps(load.hours, temp.hours)


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the clean loads and temperatures, restricted to the hours present in both."""
    aligned = alignment.align_series(
        *[history.hours for history in Preparation.read(spark, data_dir).histories]
    )
    load, temp = (
        with_source_columns(
            hours.select(
                series.id_col, *TIME_COLUMNS, col(series.value_col).alias("reading")
            ),
            series,
        )
        for hours, series in zip(aligned, (LOAD, TEMP))
    )
    return load.unionByName(temp)


def feed_weather_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest feed readings to each hour's coldest and warmest stations, for scatter plots."""
    readings = deliveries.get_latest_readings(read_table(spark, data_dir, "load_feed"))
    station_temp = struct("temp", "station_id")
    min_max = array_distinct(array(F.min(station_temp), F.max(station_temp))).alias(
        "ends"
    )
    extremes = (
        History.read(spark, data_dir, TEMP)
        .hours.groupBy(*TIME_COLUMNS)
        .agg(min_max)
        .select(*TIME_COLUMNS, inline("ends"))
    )
    pairs = alignment.join_series(readings, materialize(extremes))
    return pairs.select(*KEY_COLUMNS, "station_id", "load", "temp")


def pivot_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the clean series into two hour-by-series matrices and write the series index to ``series_order``."""
    output_dir = output_dir or new_scratch_path(spark, "matrices")
    prepared = Preparation.read(spark, data_dir)

    def build_matrix(history: History, output_col: str) -> tuple[DataFrame, int]:
        series = history.series
        series_index = _write_series_order(history, output_dir)
        pivoted = alignment.pivot_series(
            history.hours, series.id_col, series.value_col, series_index
        )
        return pivoted.withColumnRenamed("values", output_col), cached_row_count(
            series_index
        )

    calls = [
        partial(build_matrix, prepared.load, "loads"),
        partial(build_matrix, prepared.temp, "temps"),
    ]
    (loads, n_zones), (temps, n_stations) = run_concurrently(spark, calls)
    widths = {"loads": n_zones, "temps": n_stations}
    filled_cols = {
        name: coalesce(name, null_array(lit(width))) for name, width in widths.items()
    }
    return loads.join(temps, list(TIME_COLUMNS), "full").withColumns(filled_cols)


def pivot_slices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Pivot the clean series into hour-by-series slices of at most ``width`` entries, to scale to any number of zones.

    The series at ``position`` p of the stored ``series_order`` is entry ``p % width`` of slice ``p // width``.
    """
    output_dir = output_dir or new_scratch_path(spark, "matrices")
    prepared = Preparation.read(spark, data_dir)

    def build_slices(history: History) -> DataFrame:
        series = history.series
        series_index = _write_series_order(history, output_dir)
        pivoted = alignment.pivot_slices(
            history.hours, series.id_col, series.value_col, series_index, width
        )
        slice_starts = broadcast_if_small(
            series_index.filter(col("position") % width == 0)
        )
        return pivoted.join(slice_starts, "position").select(
            lit(series.source).alias("source"),
            expr(f"position div {width}").alias("slice"),
            *TIME_COLUMNS,
            col(series.id_col).alias("first_id"),
            col("values").alias("readings"),
        )

    loads, temps = run_concurrently(
        spark,
        [partial(build_slices, prepared.load), partial(build_slices, prepared.temp)],
    )
    return loads.unionByName(temps)


def _write_series_order(history: History, output_dir: str) -> DataFrame:
    series_index = alignment.build_series_index(
        history.fences.filter("n_values > 0"), history.series.id_col
    )
    write_table(series_index, f"{output_dir}/series_order/{history.series.source}")
    return series_index
