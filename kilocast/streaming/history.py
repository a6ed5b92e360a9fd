"""Streaming job that maintains the latest version of each zone-day as deliveries and restatements arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kilocast.columns import DAY_COLUMNS
from kilocast.operators.deliveries import (
    DELIVERY_ORDER,
    filter_valid_rows,
    day_rejection_reason,
    rejected,
)
from kilocast.operators.reshape import finite_readings, to_wide
from kilocast.runtime import run_concurrently
from kilocast.sources.tables import TABLE_SCHEMAS
from kilocast.streaming.base import StreamingJob


class HistoryIngest(StreamingJob):
    """Upserts a stream of wide-format load deliveries into ``zone_days`` and routes invalid rows to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._zone_days = self._table(
            "zone_days",
            TABLE_SCHEMAS["load_history"],
            ["zone_id", *DAY_COLUMNS],
            DELIVERY_ORDER,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rejection_reason = day_rejection_reason("zone_id")
        valid_days = filter_valid_rows(batch, rejection_reason).select(
            "zone_id", "date", finite_readings().alias("readings"), *DELIVERY_ORDER
        )
        upsert = partial(self._zone_days.append, to_wide(valid_days), batch_id)
        run_concurrently(
            self.spark,
            [
                upsert,
                partial(
                    self._append,
                    "quarantine",
                    rejected(batch, rejection_reason),
                    batch_id,
                ),
            ],
        )

    def read(self) -> DataFrame:
        return self._zone_days.read().drop("received_at")
