"""Tests for column expressions, using hand-computed examples."""

import datetime as dt
import itertools
import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from kilocast.functions import calendar, errors
from kilocast.functions.numeric import finite
from tests.helpers import make_df, collect_sorted_tuples

DATE_PARTS_SCHEMA = "year int, month int, day int"


def test_non_finite_values_become_null(spark):
    df = make_df(
        spark,
        [(v,) for v in (1.5, -2.0, 0.0, None, math.nan, math.inf, -math.inf)],
        "x double",
    )
    assert collect_sorted_tuples(df.select(finite("x"))) == [(None,)] * 4 + [
        (-2.0,),
        (0.0,),
        (1.5,),
    ]


def test_parses_hour_labels(spark):
    labels_df = make_df(spark, [("h1",), ("h24",), ("total",), (None,)], "label string")
    assert collect_sorted_tuples(labels_df.select(calendar.parse_hour("label"))) == [
        (None,),
        (None,),
        (1,),
        (24,),
    ]


def test_try_build_date_accepts_only_valid_gregorian_dates(spark):
    date_parts = itertools.product(
        (None, 0, 1, 1900, 2000, 2007, 9999, 10_000), (0, 2, 4, 12, 13), (0, 29, 31)
    )
    for year, month, day, date in (
        make_df(spark, date_parts, DATE_PARTS_SCHEMA)
        .withColumn("date", calendar.try_build_date())
        .collect()
    ):
        try:
            assert date == dt.date(year, month, day)
        except (TypeError, ValueError):
            assert date is None


def test_build_date_raises_on_invalid_date(spark):
    assert collect_sorted_tuples(
        make_df(spark, [(2008, 2, 29), (None, 1, 1)], DATE_PARTS_SCHEMA).select(
            calendar.build_date()
        )
    ) == [
        (None,),
        (dt.date(2008, 2, 29),),
    ]
    with pytest.raises(SparkRuntimeException, match="2008-2-30"):
        make_df(spark, [(2008, 2, 30)], DATE_PARTS_SCHEMA).select(
            calendar.build_date()
        ).collect()


def test_week_starts_on_monday(spark):
    dates_df = make_df(
        spark, [(dt.date(2008, 6, 1),), (dt.date(2008, 6, 2),)], "date date"
    )
    assert collect_sorted_tuples(
        calendar.add_calendar_features(dates_df), "day", "month", "dayofweek"
    ) == [(1, 6, 6), (2, 6, 0)]


def test_epoch_hours_round_trip_across_midnight_and_before_1970(spark):
    hours = [(dt.date(1969, 12, 31), 24), (dt.date(1970, 1, 1), 1)]
    epoch_hours_df = make_df(spark, hours, "date date, hour int").select(
        calendar.to_epoch_hour("date", "hour").alias("n")
    )
    assert collect_sorted_tuples(epoch_hours_df) == [(-1,), (0,)]
    assert (
        collect_sorted_tuples(
            epoch_hours_df.select(*calendar.from_epoch_hour(col("n")))
        )
        == hours
    )


def test_errors_are_actual_minus_predicted(spark):
    errors_df = errors.add_error_columns(
        make_df(spark, [(200, 250), (0, 5)], "y_true double, y_pred double")
    )
    assert collect_sorted_tuples(
        errors_df, "error", "abs_error", "pct_error", "abs_pct_err"
    ) == [(-50, 50, -25, 25), (-5, 5, None, None)]


@pytest.mark.parametrize(
    ("actual", "predicted", "expected"),
    [
        ([1, 2, 3], [1, 2, 4], 0.5),
        ([1, 2, 3], [3, 2, 1], -3),
        ([7], [7], None),
        ([0.1] * 40, [0.1] * 40, 1),
        ([0.1] * 40, [0.1] * 39 + [0.2], 0),
    ],
)
def test_r_squared(spark, actual, predicted, expected):
    df = make_df(spark, zip(actual, predicted), "y_true double, y_pred double")
    assert df.agg(errors.r_squared()).first()[0] == pytest.approx(expected)
