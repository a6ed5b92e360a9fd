"""Tests for gradient-boosted trees against a recursive reference implementation."""

import datetime as dt
import pickle
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.ml import PipelineModel

from kilocast.columns import FEATURES
from kilocast.jobs.forecast_week import forecast_all_zones
from kilocast.models import binned_boosting, per_zone
from kilocast.models.boosting import BoostedTrees
from kilocast.models.pipeline import gbt_regress
from kilocast.models.trees import BoostingSettings, Forest
from kilocast.preparation import Preparation
from tests import brute_force
from tests.brute_force import r2
from tests.helpers import (
    to_sorted_pandas,
    make_df,
    physical_plan,
    sql,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("shared_preparation")

FEATURE_COLUMNS = list(FEATURES)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@cache
def splits(data_dir: str, name: str = "random_split") -> dict[str, pd.DataFrame]:
    return {
        split: pdf.reset_index(drop=True)
        for split, pdf in to_sorted_pandas(sql(data_dir, name)).groupby("split")
    }


def exhaustive_predictions(
    train_pdf: pd.DataFrame, test_pdf: pd.DataFrame, **settings
) -> np.ndarray:
    return brute_force.boosted_stages(
        train_pdf[FEATURE_COLUMNS],
        train_pdf["load"],
        test_pdf[FEATURE_COLUMNS],
        **settings,
    )


def assert_near_exhaustive(
    predicted: pd.Series, train_pdf: pd.DataFrame, test_pdf: pd.DataFrame
) -> None:
    assert (
        np.sqrt(
            np.mean((predicted - exhaustive_predictions(train_pdf, test_pdf)[-1]) ** 2)
        )
        <= 0.2 * train_pdf["load"].std()
    )


def make_random_dataset(spark, n_rows: int):
    rng = np.random.default_rng(5)
    x = np.column_stack(
        [rng.integers(0, 9, n_rows), rng.normal(size=n_rows), np.full(n_rows, 3.0)]
    )
    y = (
        10 * (x[:, 0] % 3)
        + 20 * np.sin(2 * x[:, 1]) * (x[:, 0] > 3)
        + rng.normal(size=n_rows)
    )
    return (
        x,
        y,
        make_df(
            spark,
            zip(range(n_rows), *x.T, y),
            "id int, a double, b double, c double, load double",
        ),
    )


@pytest.mark.parametrize("method", ["exhaustive", "binned"])
def test_single_stump_boosts_from_label_mean(spark, method):
    df = make_df(spark, [(0, 0), (1, 10), (2, 40)], "x double, load double")
    predictions_df = gbt_regress(df, df, ["x"], n_trees=1, depth=1, method=method)
    assert [
        value for (value,) in collect_sorted_tuples(predictions_df, "y_pred")
    ] == pytest.approx([15.5, 15.5, 19])


def test_splits_break_ties_by_feature_order_and_use_midpoint_thresholds(spark):
    train_df = make_df(
        spark, [(0, 0, 0), (10, 10, 20)], "a double, b double, load double"
    )
    model = BoostedTrees(
        inputCols=["a", "b"], maxIter=1, stepSize=1.0, method="exhaustive"
    ).fit(train_df)
    test_df = make_df(spark, [(5, 10), (5.1, 0), (None, 0)], "a double, b double")
    assert collect_sorted_tuples(model.transform(test_df), "a", "y_pred") == [
        (None, None),
        (5, 0),
        (5.1, 20),
    ]


@pytest.mark.parametrize(
    ("method", "max_bins"),
    [("binned", [256]), ("binned", [9, 50, 2]), ("mllib", [256])],
)
def test_approximate_methods_reach_reference_r2_within_tolerance(
    spark, method, max_bins
):
    x, y, df = make_random_dataset(spark, 2000)
    regressor = BoostedTrees(
        inputCols=["a", "b", "c"], maxIter=20, method=method, maxBins=max_bins
    )
    predictions_df = (
        regressor.fit(df.where("id < 1500"))
        .transform(df.where("id >= 1500"))
        .select("id", "y_pred")
    )
    expected = brute_force.boosted_stages(x[:1500], y[:1500], x[1500:], 20)[-1]
    assert (
        r2(y[1500:], to_sorted_pandas(predictions_df, ["id"])["y_pred"])
        >= r2(y[1500:], expected) - 0.02
    )


def test_high_zone_cardinality_preserves_other_bin_edges_and_isolates_high_load_zone(
    spark,
):
    def get_bin_edges(n_zones: int) -> list[list[float]]:
        features = [
            f"id % {n_zones} AS zone_id",
            "id % 101 AS temperature",
            "id % 24 + 1 AS hour",
        ]
        df = spark.range(250_000).selectExpr(
            *features, "if(zone_id = 7, 1e4, 1) AS load"
        )
        return [edges.tolist() for edges in binned_boosting.compute_bin_edges(df)]

    few_zone_edges = get_bin_edges(20)
    many_zone_edges = get_bin_edges(120_000)
    assert (
        few_zone_edges[1:]
        == many_zone_edges[1:]
        == [np.arange(0.5, 100).tolist(), np.arange(1.5, 24).tolist()]
    )
    assert (
        len(few_zone_edges[0]) == 19
        and len(many_zone_edges[0]) < binned_boosting.MAX_BINS
        and {6.5, 7.5} <= set(many_zone_edges[0])
    )


def test_binned_fit_is_independent_of_partitioning(spark, monkeypatch):
    x, _, df = make_random_dataset(spark, 2000)
    binned = binned_boosting.BinnedRows.of(df.drop("id"))
    single_task_model = binned_boosting.fit_binned(binned, BoostingSettings(12))
    monkeypatch.setattr(binned_boosting, "MAX_TASK_CELLS", 500)
    distributed_model = binned_boosting.fit_binned(binned, BoostingSettings(12))
    assert distributed_model.predict(x.T) == pytest.approx(
        single_task_model.predict(x.T), rel=1e-9
    )


@pytest.mark.parametrize("depth", [3, 5])
def test_pair_histograms_reduce_passes_without_changing_trees(
    spark, monkeypatch, depth
):
    columns = [
        "id % 37 AS a",
        "id % 11 AS b",
        "id % 3 AS c",
        "1 AS d",
        "sin(id % 37) * (id % 11) + id % 3 AS label",
    ]
    binned = binned_boosting.BinnedRows.of(spark.range(1_000).selectExpr(*columns))
    expected = binned_boosting.fit_binned(binned, BoostingSettings(4, depth=depth))

    calls = []
    original_select_pairs = binned_boosting._pairs_worth_counting
    monkeypatch.setattr(
        binned_boosting,
        "_pairs_worth_counting",
        lambda *args: calls.append(args) or original_select_pairs(*args),
    )
    monkeypatch.setattr(binned_boosting, "MAX_TASK_CELLS", 500)

    def fit_and_count_passes(max_slots: int) -> int:
        monkeypatch.setattr(binned_boosting, "MAX_PAIR_SLOTS", max_slots)
        calls.clear()
        actual = binned_boosting.fit_binned(binned, BoostingSettings(4, depth=depth))
        for actual_tree, expected_tree in zip(
            actual.trees, expected.trees, strict=True
        ):
            assert (actual_tree.feature, actual_tree.threshold) == (
                expected_tree.feature,
                expected_tree.threshold,
            )
            assert actual_tree.value == pytest.approx(expected_tree.value)
        return len(calls)

    assert fit_and_count_passes(100_000) <= 0.7 * fit_and_count_passes(0)


def test_rejects_invalid_hyperparameters(spark):
    df = make_df(spark, [(0, 0)], "x double, load double")
    for settings in ({"method": "magic"}, {"maxDepth": 0}, {"maxIter": -1}):
        with pytest.raises(ValueError):
            BoostedTrees(inputCols=["x"], **settings).fit(df)


def test_save_and_load_preserves_predictions(spark, odd_dir, tmp_path):
    prepared = Preparation.read(spark, odd_dir)
    model = prepared.fit(BoostedTrees())
    model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert collect_sorted_tuples(
        prepared.predictions(loaded_model, "test")
    ) == collect_sorted_tuples(prepared.predictions(model, "test"))


def test_zone_without_training_rows_has_null_prediction(spark):
    df = make_df(
        spark,
        [(1, 2008, 0, 5), (2, 2008, 0, 9)],
        "zone_id long, year int, x double, load double",
    )
    predictions_df = per_zone.predict_per_zone(
        per_zone.fit_zone_models(df.where("zone_id = 1"), ["x"]), df, ["x"]
    )
    assert collect_sorted_tuples(predictions_df, "zone_id", "n_train", "y_pred") == [
        (1, 1, 5),
        (2, 0, None),
    ]


def test_binned_fit_collects_splits_instead_of_histograms(spark, monkeypatch):
    columns = ["id % 101 AS a", "id % 103 AS b", "sin(id % 101) * (id % 103) AS label"]
    binned = binned_boosting.BinnedRows.of(spark.range(10_000).selectExpr(*columns))
    expected = binned_boosting.fit_binned(binned, BoostingSettings(2))
    results, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: results.append(original_collect(rdd)) or results[-1]
    )
    monkeypatch.setattr(binned_boosting, "MAX_TASK_CELLS", 2_000)
    monkeypatch.setattr(binned_boosting, "HISTOGRAMS_PER_MERGE", 3)
    actual = binned_boosting.fit_binned(binned, BoostingSettings(2))
    assert max(len(pickle.dumps(result)) for result in results) < 2_000
    for actual_tree, expected_tree in zip(actual.trees, expected.trees, strict=True):
        assert (actual_tree.feature, actual_tree.threshold) == (
            expected_tree.feature,
            expected_tree.threshold,
        )
        assert actual_tree.value == pytest.approx(expected_tree.value)


def test_per_zone_fit_shuffles_once_and_trains_independent_models(spark):
    session = spark.newSession()
    rng = np.random.default_rng(6)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    samples_by_zone = {
        zone: rng.normal(size=(rng.integers(1, 120), 3)).round(rng.integers(3))
        for zone in [None, *range(40)]
    }
    rows = [
        (zone, *row)
        for zone, samples in samples_by_zone.items()
        for row in samples.tolist()
    ]
    train_df = make_df(session, rows, "zone_id long, a double, b double, load double")
    models_df = per_zone.fit_zone_models(
        train_df, ["a", "b"], settings=BoostingSettings(5)
    )
    assert physical_plan(models_df).count("Exchange") == 1
    model_rows = models_df.collect()
    assert len(model_rows) == len(samples_by_zone)
    for zone, n_train, forest_json in model_rows:
        x = samples_by_zone[zone][:, :2]
        y = samples_by_zone[zone][:, 2]
        assert n_train == len(y)
        assert Forest.from_json(forest_json).predict(x.T) == pytest.approx(
            brute_force.boosted_stages(x, y, x, 5)[-1]
        )
