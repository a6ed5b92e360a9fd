"""Validation and deduplication of delivered rows, keeping the latest valid version of each record."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from kilocast.columns import (
    DAY_COLUMNS,
    HOUR_COLUMNS,
    HOURS_PER_DAY,
    KEY_COLUMNS,
    SeriesSpec,
)
from kilocast.functions.calendar import try_build_date
from kilocast.functions.numeric import finite
from kilocast.operators.joins import skew_aware_lookup_join
from kilocast.operators.ranking import max_row_per_key
from kilocast.operators.reshape import (
    with_source_columns,
    finite_readings,
    raw_readings_array,
)
from kilocast.runtime import materialize

# Sort keys for deduplication: the version of a row that sorts last is the latest.
DELIVERY_ORDER = ("received_at", "delivery_id")
READING_ORDER = ("received_at", "reading_id")
FORECAST_ORDER = ("issued_at", "forecast_id")


def day_rejection_reason(*id_cols: str) -> Column:
    """Return the rejection reason for a row with a missing key or invalid date, or null if the row is valid."""
    has_null_key = F.expr(
        " OR ".join(f"`{name}` IS NULL" for name in (*id_cols, *DAY_COLUMNS))
    )
    return when(has_null_key, "missing_key").when(
        try_build_date().isNull(), "impossible_date"
    )


def hour_rejection_reason(*id_cols: str) -> Column:
    """Like ``day_rejection_reason``, but also validate the ``hour`` column."""
    return day_rejection_reason(*id_cols, "hour").when(
        ~col("hour").between(1, HOURS_PER_DAY), "impossible_hour"
    )


def message_rejection_reason(value_col: str) -> Column:
    """Return the rejection reason for a zone-hour reading, prediction or request, or null if it is valid."""
    return hour_rejection_reason("zone_id").when(
        finite(value_col).isNull(), "missing_value"
    )


def rejected(df: DataFrame, rejection_reason: Column) -> DataFrame:
    """Return the invalid rows with all their columns and the rejection ``reason``."""
    return df.withColumn("reason", rejection_reason).filter(col("reason").isNotNull())


def filter_valid_rows(df: DataFrame, rejection_reason: Column) -> DataFrame:
    """Keep the rows with no rejection reason and add their ``date``."""
    return df.filter(rejection_reason.isNull()).withColumn("date", try_build_date())


def get_latest_days(history: DataFrame, id_col: str) -> DataFrame:
    """Return the latest delivery of each series-day. It fully replaces earlier ones, even where it has gaps."""
    valid_df = filter_valid_rows(history, day_rejection_reason(id_col))
    days = valid_df.select(
        id_col, "date", raw_readings_array().alias("readings"), *DELIVERY_ORDER
    )
    return max_row_per_key(days, [id_col, "date"], DELIVERY_ORDER).withColumn(
        "readings", finite_readings("readings")
    )


def filter_valid_readings(feed: DataFrame) -> DataFrame:
    """Keep feed rows with a zone, a valid date and hour, and a finite load."""
    return filter_valid_rows(feed, message_rejection_reason("load"))


def get_latest_readings(feed: DataFrame) -> DataFrame:
    """Return the latest valid feed row for each zone-hour. A later invalid row never overwrites a valid one."""
    return max_row_per_key(filter_valid_readings(feed), KEY_COLUMNS, READING_ORDER)


def filter_valid_predictions(forecasts: DataFrame) -> DataFrame:
    """Keep predictions with a zone, a valid date and hour, and a finite value."""
    return filter_valid_rows(forecasts, message_rejection_reason("predicted_load"))


def get_latest_predictions(forecasts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid prediction for each zone-hour within each ``by`` group."""
    return max_row_per_key(
        filter_valid_predictions(forecasts), [*by, *KEY_COLUMNS], FORECAST_ORDER
    )


def count_conflicting_hours() -> Column:
    """Return an aggregate over wide rows that counts the hours with conflicting finite values."""
    finite_exprs = [
        f"if(abs({hour_col}) < double('inf'), {hour_col}, null)"
        for hour_col in HOUR_COLUMNS
    ]
    return F.expr(
        " + ".join(f"if(min({expr}) < max({expr}), 1, 0)" for expr in finite_exprs)
    )


def find_duplicate_days(histories: Mapping[SeriesSpec, DataFrame]) -> DataFrame:
    """Find series-days with multiple rows and count their hours with conflicting finite values.

    Duplicates are detected from the key columns alone, so readings are compared only for the few duplicate rows.
    """
    combined_df = reduce(
        DataFrame.unionByName,
        [with_source_columns(history, series) for series, history in histories.items()],
    )
    key_cols = ["source", "series_id", *DAY_COLUMNS]
    valid_df = filter_valid_rows(combined_df, day_rejection_reason("series_id"))
    counts = valid_df.groupBy(*key_cols).agg(
        count("*").alias("n_rows"),
        count_distinct("delivery_id").alias("n_deliveries"),
        F.max("received_at").alias("_latest"),
    )
    duplicate_keys = materialize(counts.filter(col("n_rows") > 1))
    duplicate_rows = skew_aware_lookup_join(
        valid_df, duplicate_keys, key_cols, ["n_rows", "n_deliveries", "_latest"]
    )
    return duplicate_rows.groupBy(*key_cols, "n_rows", "n_deliveries").agg(
        count_conflicting_hours().alias("n_conflict_hours"),
        F.max(when(col("received_at") == col("_latest"), col("delivery_id"))).alias(
            "latest_delivery_id"
        ),
    )


def apply_readings(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Upsert the latest readings into the stored hourly loads. ``action`` records how each row last changed.

    A reading is applied if its key is new, the stored load is null, or it has a later ``received_at``.
    """
    updates = readings.select(
        *KEY_COLUMNS,
        col("load").alias("_load"),
        col("received_at").alias("_received_at"),
    )
    should_apply = col("_load").isNotNull() & (
        col("load").isNull() | (col("_received_at") > col("received_at"))
    )
    return stored.join(updates, list(KEY_COLUMNS), "full").select(
        *KEY_COLUMNS,
        *[
            when(should_apply, col(f"_{name}")).otherwise(col(name)).alias(name)
            for name in ("load", "received_at")
        ],
        when(col("action").isNull(), "inserted")
        .when(should_apply, "updated")
        .otherwise(col("action"))
        .alias("action"),
    )
