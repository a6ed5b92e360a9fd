"""Outlier removal, and reports on the data dropped during cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from kilocast.columns import HOURS_PER_DAY, KEY_COLUMNS, LOAD, TEMP, TIME_COLUMNS
from kilocast.operators import deliveries, features, fences, quality, reshape
from kilocast.operators.joins import skew_aware_lookup_join
from kilocast.plans.ingestion import quarantine_history
from kilocast.preparation import FORECAST_DAYS, FORECAST_START, History, Preparation
from kilocast.runtime import materialize, new_scratch_path
from kilocast.sources.store import write_table
from kilocast.sources.tables import read_table


def clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly loads from the latest deliveries that are within their zone's IQR fences, with date and weekday."""
    return History.read(spark, data_dir, LOAD).hours.select(
        *KEY_COLUMNS, "load", "date", "dayofweek"
    )


def clean_temperature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hourly temperatures within their station's IQR fences, and quarantine invalid deliveries."""
    output_dir = output_dir or new_scratch_path(spark, "temperature")
    temp = History.read(spark, data_dir, TEMP)
    quarantine_history(temp.raw, TEMP, output_dir)
    hours = temp.hours.select("station_id", *TIME_COLUMNS, "temp", "date", "dayofweek")
    return write_table(hours, f"{output_dir}/clean_temperature")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five cleaned load rows, ordered by zone and time."""
    return quality.preview(clean_load(spark, data_dir), KEY_COLUMNS)


def feed_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row that has a zone, with the zone's exact quartiles and whether it is within the IQR fences."""
    feed = read_table(spark, data_dir, "load_feed").select(
        "reading_id", "zone_id", "load"
    )
    return fences.add_group_quartiles(feed, "zone_id", "load").select(
        *feed.columns, "q1", "q3", "iqr", "inside"
    )


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the latest feed readings by IQR fences computed from the feed, so zones without history are covered."""
    readings = materialize(
        deliveries.get_latest_readings(read_table(spark, data_dir, "load_feed")).select(
            *KEY_COLUMNS, "load"
        )
    )
    return fences.iqr_filter(readings, "zone_id", "load")


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's and station's IQR fences, with counts of missing, too low, too high and retained hours."""
    load, temp = Preparation.read(spark, data_dir).histories
    return _outlier_counts(load).unionByName(_outlier_counts(temp))


def _outlier_counts(history: History) -> DataFrame:
    id_col = history.series.id_col
    counts = (
        fences.count_outliers(history.days, history.fences, id_col)
        .groupBy(id_col)
        .agg(
            (count("*") * HOURS_PER_DAY).alias("n_hours"),
            F.sum(HOURS_PER_DAY - col("n_readings")).alias("n_missing"),
            F.sum("n_low").alias("n_low"),
            F.sum("n_high").alias("n_high"),
            expr("sum(n_readings - n_low - n_high) AS n_kept"),
        )
    )
    columns = [
        id_col,
        "n_hours",
        "n_missing",
        "q1",
        "q3",
        *fences.FENCE_COLUMNS,
        "n_low",
        "n_high",
        "n_kept",
    ]
    return reshape.with_source_columns(
        counts.join(history.fences, id_col).select(*columns), history.series
    )


def outlier_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries with outliers relative to all of their zone's deliveries, to trace faulty senders."""
    history = read_table(spark, data_dir, "load_history").filter(
        col("zone_id").isNotNull()
    )
    deduplicated = history.dropDuplicates(["delivery_id"])
    readings = materialize(
        deduplicated.select(
            "delivery_id", "zone_id", reshape.finite_readings().alias("readings")
        )
    )
    counts = fences.count_outliers(
        readings, fences.compute_exact_fences(readings, "zone_id"), "zone_id"
    )
    columns = ["delivery_id", "zone_id", "n_readings", "n_low", "n_high", "max_excess"]
    return counts.filter(col("max_excess") > 0).select(*columns)


def iterated_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each zone's IQR fences until no more readings are removed, exposing outliers masked by larger ones."""
    days = deliveries.get_latest_days(
        read_table(spark, data_dir, "load_history"), "zone_id"
    )
    return fences.compute_iterative_fences(
        materialize(days.select("zone_id", "readings")), "zone_id"
    )


def approx_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's IQR fences in a single pass over all raw deliveries."""
    history = read_table(spark, data_dir, "load_history").filter(
        col("zone_id").isNotNull()
    )
    estimates = fences.compute_approx_fences(
        reshape.unpivot_hours(history, ["zone_id"], "load"), "zone_id", "load"
    )
    return estimates.select(
        "zone_id",
        col("n_values").alias("n_readings"),
        "q1",
        "q3",
        *fences.FENCE_COLUMNS,
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows after each preparation stage, to show where data is lost."""
    return Preparation.read(spark, data_dir).stage_counts().select("stage", "n_rows")


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each zone's cleaned hourly loads, caused by absent deliveries, missing values or outliers."""
    return quality.find_reading_gaps(
        History.read(spark, data_dir, LOAD).clean, "zone_id"
    )


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each zone's hours in the forecast week by outcome: forecast, or the first reason for exclusion."""
    prepared = Preparation.read(spark, data_dir)
    load, temp = prepared.histories
    week = load.days.filter(features.in_period(FORECAST_START, FORECAST_DAYS))
    week = skew_aware_lookup_join(week, load.fences, ["zone_id"], fences.FENCE_COLUMNS)
    week = skew_aware_lookup_join(
        week, prepared.best_stations, ["zone_id"], ["station_id"], "left"
    )
    hours = features.extract_hourly_temperature(
        reshape.to_hours(features.attach_weather(week, temp.clean, "left"), "load")
    )

    within_fences = fences.is_within_fences(col("load"))
    has_station = col("station_id").isNotNull()
    outcomes = {
        "n_fenced": ~within_fences,
        "n_no_station": within_fences & ~has_station,
        "n_no_temperature": within_fences & has_station & col("temperature").isNull(),
        "n_forecast": within_fences & col("temperature").isNotNull(),
    }
    with_all_zones = hours.unionByName(
        load.fences.select("zone_id"), allowMissingColumns=True
    )
    return with_all_zones.groupBy("zone_id").agg(
        (FORECAST_DAYS * HOURS_PER_DAY - count("load")).cast("int").alias("n_no_load"),
        *[
            count_if(condition).cast("int").alias(name)
            for name, condition in outcomes.items()
        ],
    )
