"""Tests for load-temperature correlation and weather station selection."""

import numpy as np
import pytest

from kilocast.operators import stations
from kilocast.operators.correlation import Tiling, pair_correlation
from tests.helpers import make_day_rows, make_df, sql, collect_sorted_tuples


def test_best_station_uses_absolute_correlation_and_breaks_ties_by_lowest_id(spark):
    loads_df = make_day_rows(spark, "zone_id", {1: [1, 2, 3], 2: [4, 4, 4]})
    temps_df = make_day_rows(
        spark,
        "station_id",
        {9: [3, 2, 1], 8: [30, 20, 10], 2: [1, 3, 2], 3: [5, 5, 5], 4: [7]},
    )
    pairs_df = pair_correlation(loads_df, temps_df)
    expected = [(1, 2, 3, 0.5), (1, 8, 3, -1), (1, 9, 3, -1)]
    assert collect_sorted_tuples(
        pairs_df, "zone_id", "station_id", "n_hours", "corr"
    ) == [pytest.approx(row) for row in expected]
    assert collect_sorted_tuples(
        stations.select_best_station(pairs_df), "zone_id", "station_id"
    ) == [(1, 8)]


@pytest.mark.parametrize("tiling", [Tiling(1, 1000), Tiling(3, 1)])
def test_correlation_is_accurate_for_any_tiling(spark, tiling):
    rng = np.random.default_rng(1)
    temp = rng.normal(60, 10, 240)
    large_offset_load = 1e9 + temp / 100 + rng.normal(0, 0.1, 240)
    daily_constant_load = np.repeat(rng.normal(size=10), 24)
    loads_by_zone = {1: large_offset_load, 2: daily_constant_load, 3: np.full(240, 0.1)}
    loads_df = make_day_rows(spark, "zone_id", loads_by_zone)
    temps_df = make_day_rows(spark, "station_id", {1: temp})
    pairs_df = pair_correlation(loads_df, temps_df, tiling=tiling)
    expected = [(zone, np.corrcoef(loads_by_zone[zone], temp)[0, 1]) for zone in (1, 2)]
    assert collect_sorted_tuples(pairs_df, "zone_id", "corr") == [
        pytest.approx(row, abs=1e-7) for row in expected
    ]


def test_correlation_omits_pairs_with_zero_variance_in_overlapping_hours(spark):
    loads_df = make_day_rows(spark, "zone_id", {1: [9.7, 0.3, 0.3, 0.3]})
    assert pair_correlation(
        loads_df, make_day_rows(spark, "station_id", {1: [None, 1, 2, 3]})
    ).isEmpty()


def test_zone_with_median_correlation_is_flagged_strong(spark):
    rows = [
        (zone, 1, -abs_corr, abs_corr) for zone, abs_corr in enumerate([0.1, 0.2, 0.3])
    ]
    mapping_df = stations.flag_strong(
        make_df(
            spark, rows, "zone_id long, station_id long, corr double, abs_corr double"
        )
    )
    assert collect_sorted_tuples(mapping_df, "zone_id", "strong") == [
        (0, False),
        (1, True),
        (2, True),
    ]
    assert collect_sorted_tuples(stations.filter_weak_zones(mapping_df)) == [
        (0, 1, -0.1, 0.1)
    ]
