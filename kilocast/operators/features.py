"""Feature engineering: join loads, stations and temperatures into rows for training and inference."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lit,
    sequence,
    struct,
    weekday,
    when,
)

from kilocast.columns import FEATURES, HOURS_PER_DAY, KEY_COLUMNS, LABEL
from kilocast.functions.calendar import try_build_date
from kilocast.functions.numeric import null_array
from kilocast.operators.deliveries import message_rejection_reason
from kilocast.operators.joins import broadcast_if_small, skew_aware_lookup_join
from kilocast.operators.reshape import to_hours
from kilocast.runtime import repartition_for_fan_out

MODELLING_COLUMNS = (
    *KEY_COLUMNS,
    "date",
    "dayofweek",
    "station_id",
    "temperature",
    LABEL,
)


def attach_station(load: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add each zone's ``station_id`` to deduplicated daily or hourly rows. Rows of unmapped zones are dropped."""
    return load.join(broadcast_if_small(mapping, "zone_id", "station_id"), "zone_id")


def attach_weather(
    df: DataFrame, temp_days: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``temperatures``, the 24 readings for the row's station and date."""
    weather = broadcast_if_small(temp_days, "station_id", "date", "readings")
    return df.join(
        weather.withColumnRenamed("readings", "temperatures"),
        ["station_id", "date"],
        how,
    )


def extract_hourly_temperature(hourly_df: DataFrame) -> DataFrame:
    """Replace the ``temperatures`` array with the ``temperature`` for the row's hour, which may be null."""
    return hourly_df.withColumn(
        "temperature", get("temperatures", col("hour") - 1)
    ).drop("temperatures")


def attach_temperature(hourly_df: DataFrame, temp_days: DataFrame) -> DataFrame:
    """Add the station's ``temperature`` to each hourly row. Rows without a temperature are dropped."""
    return extract_hourly_temperature(attach_weather(hourly_df, temp_days)).filter(
        col("temperature").isNotNull()
    )


def build_modelling_rows(
    load_days: DataFrame, mapping: DataFrame, temp_days: DataFrame
) -> DataFrame:
    """Return each load reading whose zone's station has a temperature for that hour. Both joins run on daily rows."""
    hourly_df = extract_hourly_temperature(
        to_hours(attach_weather(attach_station(load_days, mapping), temp_days), LABEL)
    )
    return hourly_df.filter(col("temperature").isNotNull()).select(*MODELLING_COLUMNS)


def find_fallback_temperatures(
    load_days: DataFrame, station_ranks: DataFrame, temp_days: DataFrame
) -> DataFrame:
    """Find the best-ranked fallback station for each load reading whose top-ranked station has no temperature.

    ``station_id``, ``station_rank`` and ``temperature`` are null if no ranked station has a temperature for that hour.
    """
    with_primary_station = attach_station(
        load_days, station_ranks.filter(col("station_rank") == 1)
    )
    hourly_df = extract_hourly_temperature(
        to_hours(attach_weather(with_primary_station, temp_days, "left"), LABEL)
    )
    missing_temp_df = hourly_df.filter(col("temperature").isNull()).select(
        *KEY_COLUMNS, "date", LABEL
    )
    candidates = skew_aware_lookup_join(
        missing_temp_df, station_ranks, ["zone_id"], ["station_id", "station_rank"]
    )
    candidates = extract_hourly_temperature(
        attach_weather(candidates, temp_days, "left")
    )
    candidate = when(
        col("temperature").isNotNull(),
        struct("station_rank", "station_id", "temperature"),
    )
    best_candidates = candidates.groupBy(*KEY_COLUMNS, LABEL).agg(
        F.min(candidate).alias("_best")
    )
    return best_candidates.select(
        *KEY_COLUMNS,
        LABEL,
        "_best.station_id",
        "_best.station_rank",
        "_best.temperature"
    )


def build_forecast_grid(
    mapping: DataFrame, temp_days: DataFrame, start: dt.date, n_days: int
) -> DataFrame:
    """Build the features for every mapped zone and every hour of a period. Missing temperatures are null."""
    if n_days < 1:
        raise ValueError("A forecast period has at least one day.")
    dates = explode(
        sequence(lit(start), lit(start + dt.timedelta(days=n_days - 1)))
    ).alias("date")
    zones = repartition_for_fan_out(mapping, n_days * HOURS_PER_DAY)
    days = attach_weather(
        zones.select("zone_id", "station_id", dates), temp_days, "left"
    )
    null_temperatures = null_array(lit(HOURS_PER_DAY))
    days = days.withColumn(
        "readings", coalesce("temperatures", null_temperatures)
    ).drop("temperatures")
    return to_hours(days, "temperature", keep_missing=True)


def build_request_features(requests: DataFrame) -> DataFrame:
    """Add ``dayofweek`` and a rejection ``reason`` (null if valid) to what-if requests."""
    return requests.withColumns(
        {
            "dayofweek": weekday(try_build_date()),
            "reason": message_rejection_reason("temperature"),
        }
    )


def select_features(
    df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> DataFrame:
    """Select the key, feature and label columns, falling back to ``temp`` if there is no ``temperature`` column."""
    renamed_df = (
        df
        if "temperature" in df.columns
        else df.withColumnRenamed("temp", "temperature")
    )
    return renamed_df.select(*dict.fromkeys([*KEY_COLUMNS, *features, label]))


def filter_period(df: DataFrame, year: int, month: int) -> DataFrame:
    """Filter to one calendar month. Apply after cleaning, since filtering first would change the outlier fences."""
    return df.filter((col("year") == year) & (col("month") == month))


def in_period(start: dt.date, n_days: int) -> Column:
    """Return whether ``date`` falls within the ``n_days`` days beginning at ``start``."""
    return col("date").between(start, start + dt.timedelta(days=n_days - 1))
