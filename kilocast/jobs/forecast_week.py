"""Forecast the coming week for every mapped zone, from past loads and that week's temperatures."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kilocast.columns import KEY_COLUMNS
from kilocast.jobs.common import run_parts, take_in, write_reports
from kilocast.models.boosting import BoostedTrees
from kilocast.models.pipeline import forecast
from kilocast.operators.features import build_forecast_grid
from kilocast.preparation import FORECAST_DAYS, FORECAST_START
from kilocast.runtime import materialize, new_scratch_path, temporary_tables
from kilocast.sources.csv_files import write_predictions_csv
from kilocast.sources.tables import table_path


@temporary_tables()
def run(
    spark: SparkSession,
    load_path: str,
    temp_path: str,
    output_dir: str,
    start: dt.date = FORECAST_START,
    n_days: int = FORECAST_DAYS,
) -> dict[str, DataFrame]:
    """Write ``forecast`` as CSV, ``forecast_details`` with stations and temperatures, and reports on coverage gaps.

    Loads on or after ``start`` are placeholders and are dropped before any fitting.
    """
    prepared, ingest_reports = take_in(spark, load_path, temp_path, loads_before=start)
    grid = build_forecast_grid(
        prepared.best_stations, prepared.temp.clean, start, n_days
    )
    forecast_df = materialize(
        forecast(
            prepared.fit(BoostedTrees()),
            grid,
            [*KEY_COLUMNS, "station_id", "temperature"],
        )
    )

    has_prediction = col("predicted_load").isNotNull()
    reason = (
        when(col("temperature").isNull(), "no_temperature")
        .otherwise("no_training_rows")
        .alias("reason")
    )
    zones = prepared.load.raw.select("zone_id").dropna().distinct()
    reports = {
        **ingest_reports,
        "forecast_details": lambda: forecast_df.filter(has_prediction),
        "reports/hours_without_forecast": lambda: forecast_df.filter(
            ~has_prediction
        ).select(*KEY_COLUMNS, "station_id", reason),
        "reports/zones_without_station": lambda: zones.join(
            prepared.best_stations, "zone_id", "left_anti"
        ),
    }
    return run_parts(
        spark,
        partial(write_reports, spark, reports, output_dir),
        lambda: {
            "forecast": write_predictions_csv(
                forecast_df.filter(has_prediction), f"{output_dir}/forecast"
            )
        },
    )


def forecast_all_zones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the job on the history tables in ``data_dir`` and return the forecast with stations and temperatures."""
    paths = [table_path(data_dir, name) for name in ("load_history", "temp_history")]
    return run(spark, *paths, output_dir or new_scratch_path(spark, "week-forecast"))[
        "forecast_details"
    ]
