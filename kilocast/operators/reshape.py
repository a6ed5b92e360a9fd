"""Conversions between the wide, day-row and hourly layouts described in ``kilocast.columns``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, posexplode, transform

from kilocast.columns import HOUR_COLUMNS, HOURS_PER_DAY, SeriesSpec
from kilocast.functions.calendar import add_calendar_features, date_parts
from kilocast.functions.numeric import finite


def raw_readings_array() -> Column:
    """Combine the ``h1..h24`` columns of a wide row into one array."""
    return expr(f"array({', '.join(HOUR_COLUMNS)})")


def finite_readings(array_col: str | None = None) -> Column:
    """Replace non-finite values with null in an array of readings, which defaults to ``h1..h24``."""
    return transform(array_col or raw_readings_array(), finite)


def unpivot_hours(df: DataFrame, id_cols: Sequence[str], value_col: str) -> DataFrame:
    """Unpivot each wide row into 24 rows of ``hour_label``, ``hour`` and value. Missing values are kept as null."""
    exploded = df.select(
        *id_cols, posexplode(raw_readings_array()).alias("_slot", value_col)
    )
    label = get(lit(list(HOUR_COLUMNS)), col("_slot")).alias("hour_label")
    return exploded.select(
        *id_cols,
        label,
        (col("_slot") + 1).alias("hour"),
        finite(value_col).alias(value_col),
    )


def to_hours(days: DataFrame, value_col: str, keep_missing: bool = False) -> DataFrame:
    """Explode day rows into hourly rows with calendar features. The other columns are repeated."""
    hours = (
        add_calendar_features(days)
        .select("*", posexplode("readings").alias("hour", value_col))
        .drop("readings")
    )
    hours = hours.withColumn("hour", col("hour") + 1)
    return hours if keep_missing else hours.filter(col(value_col).isNotNull())


def to_days(hours: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Aggregate hourly rows into day rows. Requires a ``date`` column and at most one row per series-hour."""
    hour_exprs = ", ".join(
        f"max(if(hour = {hour}, `{value_col}`, null))"
        for hour in range(1, HOURS_PER_DAY + 1)
    )
    return hours.groupBy(id_col, "date").agg(
        expr(f"array({hour_exprs})").alias("readings")
    )


def to_wide(days: DataFrame) -> DataFrame:
    """Convert day rows to wide rows. The other columns are kept."""
    hour_exprs = [
        f"readings[{index}] AS {label}" for index, label in enumerate(HOUR_COLUMNS)
    ]
    return (
        days.withColumns(date_parts())
        .selectExpr("*", *hour_exprs)
        .drop("date", "readings")
    )


def with_source_columns(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Replace the id column with ``source`` and ``series_id``, so that loads and temperatures share a schema."""
    return df.withColumnRenamed(series.id_col, "series_id").select(
        lit(series.source).alias("source"), "*"
    )
