"""Ingestion of deliveries: validation, reshaping and storage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count,
    count_if,
    datediff,
    lit,
)

from kilocast.columns import (
    DAY_COLUMNS,
    HOUR_COLUMNS,
    KEY_COLUMNS,
    LOAD,
    MONTH_COLUMNS,
    TEMP,
    SeriesSpec,
)
from kilocast.functions import calendar
from kilocast.operators import deliveries, reshape
from kilocast.runtime import run_concurrently, materialize, new_scratch_path
from kilocast.sources import csv_files, uploads
from kilocast.sources.store import DatePartitionedTable, write_table
from kilocast.sources.tables import ZONE_HOUR_COLUMNS, to_ddl, read_table

MERGED_LOAD_COLUMNS = {
    **ZONE_HOUR_COLUMNS,
    "load": "double",
    "received_at": "timestamp_ntz",
    "action": "string",
}


def quarantine_history(
    history: DataFrame, series: SeriesSpec, output_dir: str
) -> DataFrame:
    """Quarantine deliveries with a missing key or invalid date, keeping all columns and the rejection reason."""
    rejected = deliveries.rejected(
        history, deliveries.day_rejection_reason(series.id_col)
    )
    return write_table(rejected, f"{output_dir}/quarantine/{series.table}")


def validate_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid deliveries, and list each once with its number of lost readings."""
    output_dir = output_dir or new_scratch_path(spark, "validation")

    def validate_series(series: SeriesSpec) -> DataFrame:
        rejected = quarantine_history(
            read_table(spark, data_dir, series.table), series, output_dir
        )
        n_readings = array_size(array_compact(reshape.finite_readings())).alias(
            "n_readings"
        )
        return reshape.with_source_columns(rejected, series).select(
            "source", "delivery_id", "series_id", "reason", n_readings
        )

    load, temp = run_concurrently(
        spark, [partial(validate_series, LOAD), partial(validate_series, TEMP)]
    )
    return load.unionByName(temp).distinct()


def duplicate_series_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series-days delivered more than once. Duplicates without conflicting hours are harmless."""
    return deliveries.find_duplicate_days(
        {series: read_table(spark, data_dir, series.table) for series in (LOAD, TEMP)}
    )


def delivered_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every raw load row, valid or not, into 24 hourly rows as a complete record of what was delivered."""
    return reshape.unpivot_hours(
        read_table(spark, data_dir, "load_history"),
        ["delivery_id", "zone_id", *DAY_COLUMNS],
        "load",
    )


def missing_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each hour column, to detect exports with truncated days."""
    by_hour = delivered_hours(spark, data_dir).groupBy("hour_label")
    counts = by_hour.agg(
        count("*").alias("n_rows"), count_if(col("load").isNull()).alias("n_missing")
    )
    return counts.select(
        "hour_label",
        calendar.parse_hour("hour_label").alias("hour"),
        "n_rows",
        "n_missing",
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid load delivery with its measurement date and delay in days. Placeholders arrive early."""
    history = read_table(spark, data_dir, "load_history").filter(
        deliveries.day_rejection_reason("zone_id").isNull()
    )
    dated = history.select(
        "delivery_id", "zone_id", calendar.build_date().alias("date"), "received_at"
    ).distinct()
    return dated.select(
        "delivery_id",
        "zone_id",
        "date",
        datediff("received_at", "date").alias("delay_days"),
    )


def hourly_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the load history as one row per zone-hour, partitioned by month. Gaps are null and outliers are kept."""
    output_dir = output_dir or new_scratch_path(spark, "hourly-load")
    history = read_table(spark, data_dir, "load_history")
    hours = _current_hours_by_month(history).select(*KEY_COLUMNS, "load", "delivery_id")
    write_hours = partial(
        write_table, hours, f"{output_dir}/hourly_load", MONTH_COLUMNS
    )
    return run_concurrently(
        spark, [write_hours, partial(quarantine_history, history, LOAD, output_dir)]
    )[0]


def dated_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return distinct feed readings with date and weekday. Readings with an invalid date or hour are quarantined."""
    output_dir = output_dir or new_scratch_path(spark, "dated-readings")
    feed = read_table(spark, data_dir, "load_feed")
    rejection_reason = deliveries.hour_rejection_reason()
    write_table(
        deliveries.rejected(feed, rejection_reason),
        f"{output_dir}/quarantine/load_feed",
    )
    readings = (
        deliveries.filter_valid_rows(feed, rejection_reason)
        .select("reading_id", *KEY_COLUMNS, "date")
        .distinct()
    )
    return calendar.add_calendar_features(readings)


def feed_to_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the latest feed readings into wide rows and write them as a CSV history that the jobs can read."""
    path = f"{output_dir or new_scratch_path(spark, 'wide-feed')}/wide_load"
    readings = deliveries.get_latest_readings(read_table(spark, data_dir, "load_feed"))
    wide = reshape.to_wide(reshape.to_days(readings, "zone_id", "load")).select(
        "zone_id", *DAY_COLUMNS, *HOUR_COLUMNS
    )
    csv_files.write_wide_csv(wide, path)
    return csv_files.scan_wide_csv(spark, path, "zone_id").select(*wide.columns)


def upsert_hourly_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the hourly table, which is initialized from the history on the first run.

    Only the month partitions present in the feed are rewritten. Reruns are idempotent, even after an interruption.
    """
    path = f"{output_dir or new_scratch_path(spark, 'merged-load')}/merged_load"
    table = DatePartitionedTable(
        spark, path, to_ddl(MERGED_LOAD_COLUMNS), MONTH_COLUMNS
    )
    initial_rows = _current_hours_by_month(
        read_table(spark, data_dir, "load_history")
    ).withColumn("action", lit("kept"))
    readings = deliveries.get_latest_readings(read_table(spark, data_dir, "load_feed"))
    _, readings = run_concurrently(
        spark, [partial(table.fill_once, initial_rows), partial(materialize, readings)]
    )
    table.merge(readings, deliveries.apply_readings)
    return table.read().drop("received_at")


def publish_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest external prediction for each zone-hour, across all forecasters, as the forecast CSV."""
    latest = deliveries.get_latest_predictions(
        read_table(spark, data_dir, "outside_forecasts")
    )
    return csv_files.write_predictions_csv(
        latest, f"{output_dir or new_scratch_path(spark, 'predictions')}/forecast"
    )


def uploaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone-days successfully parsed from the CSV files stored in ``load_uploads``."""
    return uploads.readable_rows(_parsed_uploads(spark, data_dir)).withColumnRenamed(
        "file", "file_id"
    )


def upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unparseable lines per upload and rejection reason, so that senders know what to fix."""
    rejected = uploads.rejected_lines(_parsed_uploads(spark, data_dir))
    return rejected.groupBy(col("file").alias("file_id"), "reason").agg(
        count("line").alias("n_lines")
    )


def _parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.parse_lines(
        uploads.lines_of_contents(read_table(spark, data_dir, "load_uploads"))
    )


def _current_hours_by_month(history: DataFrame) -> DataFrame:
    """Return the latest hourly rows, rebalanced by month to avoid every task writing a file to every partition."""
    days = deliveries.get_latest_days(history, "zone_id").withColumns(
        calendar.date_parts()
    )
    return reshape.to_hours(
        days.hint("rebalance", *MONTH_COLUMNS), "load", keep_missing=True
    )
