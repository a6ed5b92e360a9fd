"""Entry points that run the streaming jobs until all available input in a data directory is processed.

When rerun with the same ``output_dir``, each job resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from kilocast.columns import LOAD
from kilocast.plans.boosting import save_boosted_model
from kilocast.preparation import History, Preparation
from kilocast.runtime import new_scratch_path
from kilocast.sources.files import run_once
from kilocast.sources.tables import stream_table
from kilocast.streaming.accuracy import ForecastAccuracy, union_loads_and_predictions
from kilocast.streaming.feed import DailyLoad, FenceAlerts, ModellingRows, StationDrift
from kilocast.streaming.history import HistoryIngest
from kilocast.streaming.scoring import RequestScoring

# Approximate input bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 << 20


def ingest_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest delivery for each zone-day, handling arbitrarily late and out-of-order deliveries."""
    job = HistoryIngest(spark, output_dir or new_scratch_path(spark, "history-ingest"))
    return job.catch_up(_read_stream(spark, data_dir, "load_history"))


def fence_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each live reading outside its zone's historical IQR fences."""
    fences = History.read(spark, data_dir, LOAD).fences
    job = FenceAlerts(
        spark, output_dir or new_scratch_path(spark, "fence-alerts"), fences
    )
    return job.catch_up(_read_stream(spark, data_dir, "load_feed"))


def daily_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the feed into daily energy and peak load per zone, including corrections and late readings."""
    job = DailyLoad(spark, output_dir or new_scratch_path(spark, "daily-load"))
    return job.catch_up(_read_stream(spark, data_dir, "load_feed"))


def modelling_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build modelling rows from the feed, using the histories to remove outliers and join temperatures."""
    job = ModellingRows(
        spark,
        output_dir or new_scratch_path(spark, "live-rows"),
        Preparation.read(spark, data_dir),
    )
    return job.catch_up(_read_stream(spark, data_dir, "load_feed"))


def station_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the station most correlated with each zone's live load, and flag whether it differs from the station map."""
    job = StationDrift(
        spark,
        output_dir or new_scratch_path(spark, "station-drift"),
        Preparation.read(spark, data_dir),
    )
    return job.catch_up(_read_stream(spark, data_dir, "load_feed"))


def forecast_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each external forecaster's daily errors against the feed."""
    streams = [
        _read_stream(spark, data_dir, name)
        for name in ("load_feed", "outside_forecasts")
    ]
    job = ForecastAccuracy(
        spark, output_dir or new_scratch_path(spark, "forecast-accuracy")
    )
    return job.catch_up(union_loads_and_predictions(*streams))


def score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each valid what-if request with a boosted model that is trained and saved on the first run."""
    output_dir = output_dir or new_scratch_path(spark, "request-scoring")
    run_once(
        spark,
        f"{output_dir}/model/_SAVED",
        lambda: save_boosted_model(spark, data_dir, output_dir),
    )
    job = RequestScoring.with_saved_model(spark, output_dir, f"{output_dir}/model")
    return job.catch_up(_read_stream(spark, data_dir, "forecast_requests"))


def _read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return stream_table(spark, data_dir, table_name, maxBytesPerTrigger=batch_bytes)
