"""Tests for reshaping, quantiles, IQR outlier fences and data quality checks."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from kilocast.columns import HOUR_COLUMNS
from kilocast.operators import alignment, fences, quality, quantiles, reshape
from kilocast.plans import cleaning
from tests import brute_force
from tests.helpers import make_day_rows, make_df, sql, collect_sorted_tuples

HOURLY_LOAD_SCHEMA = "zone_id long, year int, month int, day int, hour int, load double"


def make_groups_df(spark, groups):
    return make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "g int, x double",
    )


def test_unpivot_keeps_missing_hours(spark):
    schema = ", ".join(["id int", *(f"{column} double" for column in HOUR_COLUMNS)])
    wide_df = make_df(spark, [(5, 1, None, math.nan, *range(4, 25))], schema)
    rows = collect_sorted_tuples(
        reshape.unpivot_hours(wide_df, ["id"], "load"), "hour", "hour_label", "load"
    )
    assert rows == [
        (1, "h1", 1),
        (2, "h2", None),
        (3, "h3", None),
        *[(h, f"h{h}", h) for h in range(4, 25)],
    ]


def test_daily_to_hourly_round_trip(spark):
    daily_df = make_day_rows(
        spark, "zone_id", {1: [1.5, None, *range(60)], 2: [None] * 23 + [-1]}
    )
    assert collect_sorted_tuples(
        reshape.to_days(reshape.to_hours(daily_df, "load"), "zone_id", "load")
    ) == collect_sorted_tuples(daily_df)


def test_pivot_fills_gaps_with_null_and_rejects_duplicate_hours(spark):
    rows = [(30, 2008, 1, 1, 1, 3), (10, 2008, 1, 1, 1, 1), (20, 2008, 1, 1, 2, 2)]
    pivoted_df = alignment.pivot_series(
        make_df(spark, rows, HOURLY_LOAD_SCHEMA), "zone_id", "load"
    )
    assert collect_sorted_tuples(pivoted_df, "hour", "values") == [
        (1, [1, None, 3]),
        (2, [None, 2, None]),
    ]
    with pytest.raises(SparkRuntimeException, match="two values for one hour"):
        alignment.pivot_series(
            make_df(spark, rows + rows[:1], HOURLY_LOAD_SCHEMA), "zone_id", "load"
        ).collect()


def test_fences_are_interpolated_and_inclusive(spark):
    groups = {
        1: [1, 2, 3, 10, None, math.nan],
        2: [1, 2, 3, 4, 7],
        3: [5, 5, 5, 5, 9],
        4: [None],
        None: [1],
    }
    df = make_groups_df(spark, groups)
    expected = [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 2),
        (2, 3),
        (2, 4),
        (2, 7),
        *[(3, 5)] * 4,
    ]
    assert collect_sorted_tuples(fences.iqr_filter(df, "g", "x")) == expected
    quartiles_df = (
        fences.add_group_quartiles(df, "g", "x").select("g", "q1", "q3").distinct()
    )
    assert collect_sorted_tuples(quartiles_df) == [
        (1, 1.75, 4.75),
        (2, 2, 4),
        (3, 5, 5),
        (4, None, None),
    ]


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
)
@example(groups={None: [1.0, 2.0, 2.0, 9.0], 0: [None] * 4, 1: [None]})
@given(
    groups=st.dictionaries(
        st.none() | st.integers(0, 5),
        st.lists(
            st.none() | st.just(0.0) | st.floats(-1e6, 1e6), min_size=1, max_size=40
        ),
        min_size=3,
    )
)
def test_exact_quantiles_match_numpy_for_small_and_oversized_groups(spark, groups):
    probs = {"least": 0, "lower": 0.25, "upper": 0.9, "most": 1}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quantiles, "MAX_VALUES_IN_MEMORY", 3)
        rows = quantiles.exact_quantiles(
            make_groups_df(spark, groups), ["g"], "x", probs
        ).collect()
    assert len(rows) == len(groups)
    for group, n_values, *actual in rows:
        values = [value for value in groups[group] if value is not None]
        assert n_values == len(values)
        assert actual == (
            pytest.approx(np.quantile(values, list(probs.values())), abs=1e-8)
            if values
            else [None] * 4
        )


def test_iterative_fences_trim_both_tails_of_oversized_series(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_VALUES_IN_MEMORY", 50)
    series = {
        1: [(-1.06) ** power for power in range(260)],
        2: [1.06**power for power in range(130)],
    }
    expected = [
        (zone, *brute_force.iterated_fences(pd.Series(values)))
        for zone, values in series.items()
    ]
    assert max(row[2] for row in expected) >= 12
    actual_df = fences.compute_iterative_fences(
        make_day_rows(spark, "zone_id", {**series, 3: [None] * 100}), "zone_id"
    )
    assert collect_sorted_tuples(actual_df) == [pytest.approx(row) for row in expected]


def assert_rank_within(values, estimate, prob, relative_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (prob + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (prob - relative_error) * len(values) - 1


@pytest.mark.parametrize("folder", ["larger_dir", "odd_dir"])
def test_approx_fences_stay_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    loads_by_zone = (
        sql(data_dir, "delivered_hours")
        .select(["zone_id", "load"])
        .to_pandas()
        .dropna()
        .groupby("zone_id")["load"]
    )
    rows = cleaning.approx_fences(spark, data_dir).collect()
    assert {
        row.zone_id: row.n_readings for row in rows
    } == loads_by_zone.size().to_dict()
    for row in rows:
        assert_rank_within(loads_by_zone.get_group(row.zone_id), row.q1, 0.25, 0.005)
        assert_rank_within(loads_by_zone.get_group(row.zone_id), row.q3, 0.75, 0.005)
        assert (row.low_fence, row.high_fence) == (
            row.q1 - 1.5 * (row.q3 - row.q1),
            row.q3 + 1.5 * (row.q3 - row.q1),
        )


def test_gaps_span_days_and_years_but_exclude_leading_and_trailing_nulls(spark):
    daily_df = make_day_rows(
        spark, "zone_id", {1: [None, 1, None, 1, *[None] * 50, 1, None], 2: [1] * 60}
    )
    dec_30 = dt.date(2007, 12, 30)
    jan_1 = dt.date(2008, 1, 1)
    expected = [(1, dec_30, 3, dec_30, 3, 1), (1, dec_30, 5, jan_1, 6, 50)]
    assert (
        collect_sorted_tuples(quality.find_reading_gaps(daily_df, "zone_id"))
        == expected
    )


def test_uniqueness_check_rejects_duplicate_hours(spark):
    hourly_df = reshape.to_hours(
        make_day_rows(spark, "zone_id", {1: range(48), 2: range(48)}), "load"
    )
    quality.require_unique_hours(hourly_df, "zone_id")
    with pytest.raises(
        ValueError, match="zone_id 2 has two rows for one hour of 2007-12-31"
    ):
        quality.require_unique_hours(
            hourly_df.union(hourly_df.where("zone_id = 2 AND load = 47")), "zone_id"
        )
