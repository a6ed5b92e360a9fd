"""Forecast a week with both models, and evaluate them per zone against the actual loads from the feed."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr

from kilocast.columns import FEATURES, KEY_COLUMNS
from kilocast.functions.calendar import is_before
from kilocast.functions.errors import mean_absolute_error, add_error_columns
from kilocast.jobs.common import preparation_reports, run_parts, take_in, write_reports
from kilocast.models.boosting import BoostedTrees
from kilocast.models.neighbours import NearestNeighbours
from kilocast.models.pipeline import forecast
from kilocast.operators import accuracy
from kilocast.operators.deliveries import get_latest_readings
from kilocast.operators.features import build_forecast_grid
from kilocast.preparation import FORECAST_DAYS, FORECAST_START, Preparation
from kilocast.runtime import run_concurrently, new_scratch_path, temporary_tables
from kilocast.sources.store import write_table
from kilocast.sources.tables import FEED_COLUMNS, enforce_schema, table_path

MODELS = {"knn": NearestNeighbours, "gbt": BoostedTrees}


@temporary_tables()
def run(
    spark: SparkSession,
    load_path: str,
    temp_path: str,
    feed_path: str,
    output_dir: str,
    start: dt.date = FORECAST_START,
    n_days: int = FORECAST_DAYS,
) -> dict[str, DataFrame]:
    """Write ``hourly`` (both forecasts and the actuals), ``zones`` (per-zone model errors) and summary reports.

    Actuals are the latest feed reading for each hour, including outliers. To avoid data leakage, forecasts use
    neither the feed nor historical loads on or after ``start``.
    """
    prepared, ingest_reports = take_in(spark, load_path, temp_path, loads_before=start)
    feed = enforce_schema(spark.read.parquet(feed_path), FEED_COLUMNS, feed_path)
    week_feed = feed.filter(
        ~is_before(start) & is_before(start + dt.timedelta(days=n_days))
    )
    actuals = get_latest_readings(week_feed).select(
        *KEY_COLUMNS, col("load").alias("y_true")
    )

    def evaluate_models() -> dict[str, DataFrame]:
        forecasts = _forecast_with_both_models(prepared, start, n_days)
        hourly = write_table(
            forecasts.join(actuals, list(KEY_COLUMNS), "left"), f"{output_dir}/hourly"
        )
        errors = add_error_columns(
            hourly.dropna(subset="y_true").unpivot(
                [*KEY_COLUMNS, "y_true"], list(MODELS), "model", "y_pred"
            )
        )
        reports = {
            "zones": partial(compare_by_zone, hourly),
            "reports/r2": partial(accuracy.r2_score, errors, by=["model"]),
            "reports/worst_absolute_errors": partial(
                accuracy.top_abs_errors, errors, by=["model"]
            ),
            "reports/worst_percentage_errors": partial(
                accuracy.top_pct_errors, errors, by=["model"]
            ),
        }
        return {"hourly": hourly, **write_reports(spark, reports, output_dir)}

    write_input_reports = partial(
        write_reports,
        spark,
        {**ingest_reports, **preparation_reports(prepared)},
        output_dir,
    )
    return run_parts(spark, write_input_reports, evaluate_models)


def compare_by_zone(hourly: DataFrame) -> DataFrame:
    """Compute each model's bias and MAE per zone. ``better`` is the model with the lower MAE, or ``knn`` on a tie."""
    metrics = {
        "bias": lambda model: avg(col("y_true") - col(model)),
        "mae": lambda model: mean_absolute_error("y_true", model),
    }
    zone_metrics = hourly.groupBy("zone_id").agg(
        count("*").cast("int").alias("n_forecast"),
        count("y_true").cast("int").alias("n_scored"),
        *[
            metric(model).alias(f"{model}_{name}")
            for model in MODELS
            for name, metric in metrics.items()
        ],
    )
    return zone_metrics.withColumn(
        "better",
        expr("CASE WHEN gbt_mae < knn_mae THEN 'gbt' WHEN n_scored > 0 THEN 'knn' END"),
    )


def compare_forecasts_by_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the job on the history and feed tables in ``data_dir`` and return the per-zone comparison."""
    paths = [
        table_path(data_dir, name)
        for name in ("load_history", "temp_history", "load_feed")
    ]
    return run(spark, *paths, output_dir or new_scratch_path(spark, "week-review"))[
        "zones"
    ]


def _forecast_with_both_models(
    prepared: Preparation, start: dt.date, n_days: int
) -> DataFrame:
    """Return one prediction column per model. The second model scores the first one's output to avoid a join."""
    grid = build_forecast_grid(
        prepared.best_stations, prepared.temp.clean, start, n_days
    ).dropna(subset="temperature")
    hourly = prepared.if_trained(grid).select(*dict.fromkeys([*KEY_COLUMNS, *FEATURES]))
    models = run_concurrently(
        prepared.spark,
        [partial(prepared.fit, regressor()) for regressor in MODELS.values()],
    )
    for name, model in zip(MODELS, models):
        hourly = forecast(model, hourly, hourly.columns).withColumnRenamed(
            "predicted_load", name
        )
    return hourly.select(*KEY_COLUMNS, *MODELS)
