"""Train boosted trees, report their accuracy, and write their predictions for one month."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kilocast.jobs.common import (
    accuracy_reports,
    preparation_reports,
    run_parts,
    take_in,
    write_reports,
)
from kilocast.models.boosting import BoostedTrees
from kilocast.operators.features import filter_period
from kilocast.operators.splitting import SPLITS
from kilocast.preparation import FORECAST_START
from kilocast.runtime import materialize_columnar, temporary_tables
from kilocast.sources.csv_files import write_predictions_csv


@temporary_tables()
def run(
    spark: SparkSession,
    load_path: str,
    temp_path: str,
    output_dir: str,
    year: int = FORECAST_START.year,
    month: int = FORECAST_START.month,
    method: str = "binned",
) -> dict[str, DataFrame]:
    """Write ``forecast`` as CSV, along with data preparation and model accuracy reports.

    The forecast only covers the month's rows in the modelling dataset. Hours whose placeholder load was removed
    during cleaning are excluded, so many zones may be missing. Use ``forecast_week`` to cover all zones.
    """
    prepared, ingest_reports = take_in(spark, load_path, temp_path)

    def train_and_forecast() -> dict[str, DataFrame]:
        predictions = materialize_columnar(
            prepared.predictions(prepared.fit(BoostedTrees(method=method)), *SPLITS)
        )
        forecast = filter_period(predictions, year, month).withColumnRenamed(
            "y_pred", "predicted_load"
        )
        return run_parts(
            spark,
            partial(write_reports, spark, accuracy_reports(predictions), output_dir),
            lambda: {
                "forecast": write_predictions_csv(forecast, f"{output_dir}/forecast")
            },
        )

    reports = {
        **preparation_reports(prepared),
        "reports/stage_counts": partial(prepared.stage_counts, year, month),
    }
    return run_parts(
        spark,
        partial(write_reports, spark, {**ingest_reports, **reports}, output_dir),
        train_and_forecast,
    )
