"""Tests for query plan and runtime properties that matter on a cluster."""

import os
import threading
import time
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from kilocast import runtime
from kilocast.functions.calendar import is_before
from kilocast.operators import deliveries, joins
from kilocast.plans import forecasters, ingestion, weather
from kilocast.preparation import FORECAST_START
from kilocast.sources.tables import read_table
from tests.helpers import physical_plan, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("shared_preparation")


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    plan = physical_plan(
        deliveries.get_latest_days(
            read_table(spark, sample_dir, "load_history"), "zone_id"
        )
    )
    assert plan.count("Exchange") == 1 and "partial_max_by" in plan


def test_date_filter_is_pushed_down_to_scan(spark, sample_dir):
    history_df = (
        read_table(spark, sample_dir, "load_history")
        .filter(is_before(FORECAST_START))
        .select("h1")
    )
    assert "PushedFilters: [Or(LessThan(year,2008)" in physical_plan(history_df)
    assert "ReadSchema: struct<year:int,month:int,day:int,h1:double>" in physical_plan(
        history_df
    )


def test_top_errors_are_limited_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in physical_plan(
        forecasters.top_abs_errors(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "analysis", [ingestion.delivered_hours, ingestion.uploaded_days]
)
def test_hourly_rows_are_built_in_jvm_without_shuffle(spark, sample_dir, analysis):
    plan = physical_plan(analysis(spark, sample_dir))
    assert not any(
        keyword in plan
        for keyword in ("partitioning", "Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_correlation_uses_cogroup_without_exploding_hours(spark, sample_dir):
    plan = physical_plan(weather.pair_correlation(spark, sample_dir))
    assert "FlatMapCoGroupsInArrow" in plan and "posexplode" not in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_spreads_hot_key_across_partitions(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 900 END AS k"
    skewed_df = session.range(9000, numPartitions=8).selectExpr("id", skewed_key_expr)
    lookup_df = session.range(800).selectExpr("id AS k", "-id AS v")

    joined_df = joins.skew_aware_lookup_join(skewed_df, lookup_df, ["k"], ["v"], how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "k", how)
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1500
    )


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
    assert runtime.new_scratch_path(session, "anything").startswith(
        "hdfs:///scratch/anything-"
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert os.path.isdir(runtime.get_checkpoint_dir(make_stub_session("local[2]", {})))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(make_stub_session("yarn", {}))


def test_small_table_is_repartitioned_only_for_large_fan_out(spark):
    df = spark.range(100, numPartitions=1)
    assert runtime.repartition_for_fan_out(df, 10) is df
    assert (
        runtime.repartition_for_fan_out(df, 10**6).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_step_is_computed_once_under_concurrent_access(spark):
    class SlowPipeline:
        @runtime.step
        def worker(self) -> int:
            time.sleep(0.2)
            return threading.get_ident()

    pipeline = SlowPipeline()
    assert len(set(runtime.run_concurrently(spark, [lambda: pipeline.worker] * 4))) == 1
