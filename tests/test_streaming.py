"""Tests that streaming output matches batch output regardless of input order, batching, failures and restarts."""

import datetime as dt
import re
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml import PipelineModel

from kilocast.models.pipeline import forecast
from kilocast.plans import live
from kilocast.streaming.scoring import RequestScoring
from tests import odd_tables
from tests.helpers import assert_same_rows, sql, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("shared_preparation")


class StreamingInputDir:
    """Input directory of edge-case tables, where streaming tables start empty and receive one file at a time."""

    def __init__(self, folder: Path, *streaming_tables: str):
        self.path = odd_tables.write(
            {
                n: table
                for n, table in odd_tables.build().items()
                if n not in streaming_tables
            },
            folder,
        )
        self._folders = {name: folder / f"{name}.parquet" for name in streaming_tables}
        for table_dir in self._folders.values():
            table_dir.mkdir()

    def deliver(self, name: str, rows: pa.Table) -> None:
        pq.write_table(
            rows,
            self._folders[name] / f"{len(list(self._folders[name].iterdir()))}.parquet",
        )

    def deliver_half(self, parity: int) -> None:
        for name in self._folders:
            table = odd_tables.build()[name]
            self.deliver(name, table.filter(np.arange(table.num_rows) % 2 == parity))


def fail_before_commit(monkeypatch, job_class, run_stream) -> None:
    """Run a stream and fail its micro-batch after all writes but before the commit, forcing a replay on restart."""
    original_process = job_class.process

    def process_and_fail(job, batch_df, batch_id):
        original_process(job, batch_df, batch_id)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(job_class, "process", process_and_fail)
        run_stream()


def row_counts_by_file(folder: Path) -> dict[Path, int]:
    return {file: pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")}


def make_feed_table(rows: list[dict], first_id: int) -> pa.Table:
    received_at = dt.datetime(2008, 6, 9)
    readings = [
        {**row, "reading_id": reading_id, "received_at": received_at}
        for reading_id, row in enumerate(rows, first_id)
    ]
    return pa.Table.from_pylist(readings, odd_tables.schema("load_feed"))


def test_reading_is_late_strictly_after_72_hours(spark, tmp_path):
    input_dir = StreamingInputDir(tmp_path / "in", "load_feed")
    deadline = dt.datetime(2008, 6, 5)
    readings = [
        (1, 10.0, deadline),
        (2, 30.0, deadline),
        (2, 99.0, deadline + dt.timedelta(microseconds=1)),
    ]
    rows = [
        dict(
            zone_id=1,
            year=2008,
            month=6,
            day=1,
            hour=hour,
            load=load,
            reading_id=reading_id,
            received_at=received_at,
        )
        for reading_id, (hour, load, received_at) in enumerate(readings)
    ]
    input_dir.deliver(
        "load_feed", pa.Table.from_pylist(rows, odd_tables.schema("load_feed"))
    )
    assert collect_sorted_tuples(live.daily_load(spark, input_dir.path)) == [
        (1, dt.date(2008, 6, 1), 2, 40, 30, 2, 1)
    ]


def test_requests_are_scored_exactly_once_with_saved_model(
    spark, odd_dir, tmp_path, monkeypatch
):
    input_dir = StreamingInputDir(tmp_path / "in", "forecast_requests")
    output_dir = str(tmp_path / "out")
    input_dir.deliver_half(0)
    live.score_requests(spark, input_dir.path, output_dir)
    input_dir.deliver_half(1)
    fail_before_commit(
        monkeypatch,
        RequestScoring,
        lambda: live.score_requests(spark, input_dir.path, output_dir),
    )
    predictions_df = live.score_requests(spark, input_dir.path, output_dir)

    valid_requests_df = spark.createDataFrame(sql(odd_dir, "request_queries"))
    assert_same_rows(
        predictions_df,
        forecast(
            PipelineModel.load(f"{output_dir}/model"),
            valid_requests_df,
            predictions_df.columns[:-1],
        ),
    )
    n_quarantined = spark.read.parquet(f"{output_dir}/quarantine").count()
    assert (
        predictions_df.count() + n_quarantined
        == odd_tables.build()["forecast_requests"].num_rows
    )


def scaled_may_loads(odd_dir: str, first_day: int, factor: float) -> list[dict]:
    hourly_rows = [
        row
        for row in sql(odd_dir, "feature_table").to_pylist()
        if row["month"] == 5 and row["day"] >= first_day
    ]
    return [
        {**row, "load": row["load"] * factor}
        for row in sorted(hourly_rows, key=itemgetter("day", "hour", "zone_id"))
    ]
