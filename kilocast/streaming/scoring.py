"""Streaming job that scores what-if forecast requests."""

from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from kilocast.models.pipeline import forecast
from kilocast.operators.deliveries import rejected
from kilocast.operators.features import build_request_features
from kilocast.runtime import run_concurrently, materialize
from kilocast.sources.store import read_parquet_or_empty
from kilocast.sources.tables import ZONE_HOUR_COLUMNS, to_ddl
from kilocast.streaming.base import StreamingJob


class RequestScoring(StreamingJob):
    """Appends predictions to ``answers`` and routes requests that cannot be scored to ``quarantine``.

    ``current_model`` is called for each micro-batch. Pass ``Retraining.current_model`` to use its latest release.
    """

    COLUMNS = {
        "request_id": "bigint",
        **ZONE_HOUR_COLUMNS,
        "temperature": "double",
        "predicted_load": "double",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        current_model: Callable[[], PipelineModel],
    ):
        super().__init__(spark, folder)
        self._current_model = current_model

    @classmethod
    def with_saved_model(
        cls, spark: SparkSession, folder: str, model_path: str
    ) -> "RequestScoring":
        """Load a saved model once and create a job that scores all requests with it."""
        model = PipelineModel.load(model_path)
        return cls(spark, folder, lambda: model)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        requests = build_request_features(batch)
        scored = materialize(
            forecast(self._current_model(), requests, [*batch.columns, "reason"])
        )
        rejection_reason = coalesce(
            "reason", when(col("predicted_load").isNull(), "untrained_model")
        )
        outputs = {
            "answers": scored.filter(rejection_reason.isNull()).select(*self.COLUMNS),
            "quarantine": rejected(scored, rejection_reason).drop("predicted_load"),
        }
        run_concurrently(
            self.spark,
            [partial(self._append, name, df, batch_id) for name, df in outputs.items()],
        )

    def read(self) -> DataFrame:
        return read_parquet_or_empty(
            self.spark, f"{self.folder}/answers", to_ddl(self.COLUMNS)
        )
