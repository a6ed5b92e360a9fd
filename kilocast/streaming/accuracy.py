"""Streaming job that measures forecast accuracy by joining predictions to actual loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, make_date, sqrt

from kilocast.columns import DAY_COLUMNS, KEY_COLUMNS
from kilocast.operators.accuracy import attach_actuals
from kilocast.operators.deliveries import (
    FORECAST_ORDER,
    filter_valid_predictions,
    filter_valid_readings,
)
from kilocast.runtime import run_concurrently
from kilocast.sources.deltas import Touched
from kilocast.sources.tables import TABLE_SCHEMAS
from kilocast.streaming.base import StreamingJob


def union_loads_and_predictions(feed: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union the two streams so they share one checkpoint. Each row has a load or a prediction, never both."""
    return feed.unionByName(forecasts, allowMissingColumns=True)


class ForecastAccuracy(StreamingJob):
    """Maintains daily error metrics per forecaster in ``daily_accuracy``, from ``union_loads_and_predictions``.

    Loads and predictions may arrive in either order, and either may be corrected later. The affected zone-days are
    then rescored, and their daily metrics are reaggregated from the stored error sums of all zones.
    """

    COLUMNS = {
        "forecaster": "string",
        "date": "date",
        "n_rows": "bigint",
        **dict.fromkeys(("bias", "mae", "rmse"), "double"),
        **dict.fromkeys(DAY_COLUMNS, "int"),
    }
    SUM_COLUMNS = {
        "forecaster": "string",
        "zone_id": "bigint",
        **dict.fromkeys(DAY_COLUMNS, "int"),
        "n_rows": "bigint",
        **dict.fromkeys(("signed", "absolute", "squared"), "double"),
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._readings = self._readings_table()
        forecast_schema = TABLE_SCHEMAS["outside_forecasts"]
        self._predictions = self._table(
            "predictions", forecast_schema, ["forecaster", *KEY_COLUMNS], FORECAST_ORDER
        )
        self._sums = self._table(
            "error_sums", self.SUM_COLUMNS, ["forecaster", "zone_id", *DAY_COLUMNS]
        )
        self._daily = self._table(
            "daily_accuracy", self.COLUMNS, ["forecaster", *DAY_COLUMNS]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        readings = filter_valid_readings(batch)
        predictions = filter_valid_predictions(batch)
        calls = [
            partial(
                Touched.by, readings.unionByName(predictions), ["zone_id", *DAY_COLUMNS]
            ),
            partial(self._readings.append, readings, batch_id),
            partial(self._predictions.append, predictions, batch_id),
        ]
        affected_zone_days = run_concurrently(self.spark, calls)[0]

        error = col("y_true") - col("predicted_load")
        matched = attach_actuals(
            self._predictions.read(affected_zone_days),
            self._readings.read(affected_zone_days),
        )
        error_sums = matched.groupBy("forecaster", "zone_id", *DAY_COLUMNS).agg(
            count("*").alias("n_rows"),
            F.sum(error).alias("signed"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error * error).alias("squared"),
        )
        self._sums.append(error_sums, batch_id)

        n_rows = F.sum("n_rows")
        daily_metrics = (
            self._sums.read(Touched.by(affected_zone_days.keys, DAY_COLUMNS))
            .groupBy("forecaster", *DAY_COLUMNS)
            .agg(
                make_date(*DAY_COLUMNS).alias("date"),
                n_rows.alias("n_rows"),
                (F.sum("signed") / n_rows).alias("bias"),
                (F.sum("absolute") / n_rows).alias("mae"),
                sqrt(F.sum("squared") / n_rows).alias("rmse"),
            )
        )
        self._daily.append(daily_metrics, batch_id)

    def read(self) -> DataFrame:
        return self._daily.read().drop(*DAY_COLUMNS)
