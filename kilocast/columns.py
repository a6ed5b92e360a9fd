"""Column names shared across the library.

Hourly series use three layouts:

* wide: one row per series-day with ``year, month, day, h1..h24``, as in the source data;
* day rows: one row per series-day with ``date`` and ``readings``, an array of 24 nullable values;
* hourly rows: one row per series-hour with ``year, month, day, hour``.

Shuffles and joins use day rows where possible, which reduces the row count by a factor of 24.
"""

from dataclasses import dataclass

HOURS_PER_DAY = 24
HOUR_COLUMNS = tuple(f"h{hour}" for hour in range(1, HOURS_PER_DAY + 1))

MONTH_COLUMNS = ("year", "month")
DAY_COLUMNS = (*MONTH_COLUMNS, "day")
TIME_COLUMNS = (*DAY_COLUMNS, "hour")
KEY_COLUMNS = ("zone_id", *TIME_COLUMNS)

# Model features (in order, all treated as numeric) and the label column.
FEATURES = ("zone_id", "temperature", "hour", "dayofweek", "month")
LABEL = "load"


@dataclass(frozen=True)
class SeriesSpec:
    """Metadata for a type of hourly series: source name in reports, history table, and id and value columns."""

    source: str
    table: str
    id_col: str
    value_col: str


LOAD = SeriesSpec("load", "load_history", "zone_id", "load")
TEMP = SeriesSpec("temp", "temp_history", "station_id", "temp")
