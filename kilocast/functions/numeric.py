"""Nullable numeric helpers. NaN and infinity become null at ingestion, so downstream steps only handle nulls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    col,
    lit,
    try_divide,
    when,
)

INFINITY = float("inf")


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Replace NaN and infinity with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < INFINITY, as_column(value))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null or NaN."""
    return df.dropna(subset=list(cols))


def null_array(length: Column) -> Column:
    """Return an array of ``length`` nulls."""
    return array_repeat(lit(None).cast("double"), length.cast("int"))


def array_mean(values: Column) -> Column:
    """Return the mean of a numeric array, or null if it is empty."""
    return try_divide(
        aggregate(values, lit(0.0), lambda acc, x: acc + x), array_size(values)
    )
