"""Tests for tie-breaking and output shapes, using small hand-computed examples."""

from kilocast.functions.errors import add_error_columns
from kilocast.operators import accuracy, alignment
from kilocast.operators.deliveries import apply_readings
from tests.helpers import make_df, collect_sorted_tuples

ZONE_HOUR_SCHEMA = "zone_id long, year int, month int, day int, hour int"


def test_error_ranking_breaks_ties_by_zone_then_time(spark):
    cases = [
        (2, 1, 1, 100, 90),
        (1, 2, 1, 50, 60),
        (1, 1, 24, 0, 10),
        (3, 1, 1, 200, 220),
        (0, 1, 1, 10, 10),
    ]
    rows = [(zone, 2008, 6, day, hour, *loads) for zone, day, hour, *loads in cases]
    errors_df = add_error_columns(
        make_df(spark, rows, f"{ZONE_HOUR_SCHEMA}, y_true double, y_pred double")
    )
    columns = ("error_rank", "zone_id", "day")
    assert collect_sorted_tuples(accuracy.top_abs_errors(errors_df, 3), *columns) == [
        (1, 3, 1),
        (2, 1, 1),
        (3, 1, 2),
    ]
    pct_errors = collect_sorted_tuples(
        accuracy.top_pct_errors(errors_df, 3), *columns, "pct_error"
    )
    assert pct_errors == [(1, 1, 2, -20), (2, 2, 1, 10), (3, 3, 1, -10)]


def test_upsert_fills_nulls_inserts_new_hours_and_overwrites_only_older_values(spark):
    def make_readings_df(*readings: tuple):
        rows = [(1, 2008, 6, 1, *reading, "kept") for reading in readings]
        return make_df(
            spark,
            rows,
            f"{ZONE_HOUR_SCHEMA}, load double, received_at int, action string",
        )

    existing_df = make_readings_df(
        (1, 10, 5), (2, 20, 5), (3, None, 5), (4, 40, 5), (6, 60, 5)
    )
    merged_df = apply_readings(
        existing_df,
        make_readings_df((1, 11, 6), (2, 21, 5), (3, 31, 1), (5, 51, 1), (6, 61, 4)),
    )
    assert collect_sorted_tuples(merged_df, "load", "action") == [
        (11, "updated"),
        (20, "kept"),
        (31, "updated"),
        (40, "kept"),
        (51, "inserted"),
        (60, "kept"),
    ]


def test_pivot_slices_shortens_only_last_slice_and_omits_empty_hours(spark):
    rows = [(10, 2008, 6, 1, 1, 1), (20, 2008, 6, 1, 2, 2), (30, 2008, 6, 1, 2, 3)]
    df = make_df(spark, rows, f"{ZONE_HOUR_SCHEMA}, load double")
    slices_df = alignment.pivot_slices(
        df, "zone_id", "load", alignment.build_series_index(df, "zone_id"), width=2
    )
    assert collect_sorted_tuples(slices_df, "position", "hour", "values") == [
        (0, 1, [1, None]),
        (0, 2, [None, 2]),
        (2, 2, [3]),
    ]
