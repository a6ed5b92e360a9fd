"""Tests for feature scaling and k-nearest-neighbour regression."""

import numpy as np
import pytest
from kilocast.models.pipeline import knn_regress
from kilocast.models.scaling import standard_scale
from tests.helpers import make_df, sql, collect_sorted_tuples

POINTS_SCHEMA = "row_key int, a double, b double, c double, load double"


def make_points_df(spark, coordinates):
    return make_df(
        spark,
        [(index, *row, index) for index, row in enumerate(coordinates.tolist())],
        POINTS_SCHEMA,
    )


def test_standard_scale_uses_population_stddev_and_only_centers_constant_columns(spark):
    train_df = make_df(spark, [(0, 0.1), (1, 0.1), (2, 0.1)], "a int, b double")
    scaled_df = standard_scale(
        train_df, make_df(spark, [(0, 0.1), (2, 2.1)], "a int, b double"), ["a", "b"]
    )
    assert collect_sorted_tuples(scaled_df, "z_a", "z_b") == [
        pytest.approx((-1.224745, 0)),
        pytest.approx((1.224745, 2)),
    ]


def test_knn_regress_averages_up_to_five_neighbours(spark):
    points_df = make_df(
        spark, [(x, x, 10 * x) for x in range(6)], "row_key int, x double, load double"
    )
    assert collect_sorted_tuples(
        knn_regress(points_df, points_df.filter("x = 0"), ["x"]), "y_pred"
    ) == [(20,)]
    assert collect_sorted_tuples(
        knn_regress(points_df.filter("x > 3"), points_df.filter("x = 0"), ["x"]),
        "y_pred",
    ) == [(45,)]
    assert collect_sorted_tuples(
        knn_regress(points_df.limit(0), points_df.filter("x = 0"), ["x"]), "y_pred"
    ) == [(None,)]
