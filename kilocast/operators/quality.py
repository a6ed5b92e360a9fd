"""Data quality checks: row counts, previews, duplicate keys and gaps."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lag, lit, posexplode, year

from kilocast.functions.calendar import from_epoch_hour, to_epoch_hour
from kilocast.operators.ranking import top_n_rows


def stage_counts(named_frames: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``stage``, ``n_rows`` and ``n_cols`` for each DataFrame, counted in a single job."""
    counts = [
        df.agg(
            lit(name).alias("stage"),
            count("*").alias("n_rows"),
            lit(len(df.columns)).alias("n_cols"),
        )
        for name, df in named_frames.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a one-based ``position``."""
    return top_n_rows(df, [], order_by, n, "position").select("position", *df.columns)


def require_unique_hours(hourly_df: DataFrame, id_col: str) -> None:
    """Raise ``ValueError`` with an example if any series has duplicate rows for an hour.

    Each day's hours are aggregated into a bitmask before the shuffle. Fewer set bits than rows indicates a duplicate.
    """
    days = hourly_df.groupBy(id_col, "date").agg(
        expr("count(*) > bit_count(bit_or(shiftleft(1, hour))) AS repeats")
    )
    if duplicate := days.filter("repeats").first():
        raise ValueError(
            f"{id_col} {duplicate[id_col]} has two rows for one hour of {duplicate.date}."
        )


def find_reading_gaps(days: DataFrame, id_col: str) -> DataFrame:
    """Return each maximal run of missing hours between two readings of a series.

    Only the first and last hour of each run of readings within a day are shuffled. Each is compared with the previous
    boundary in its series-year partition. Gaps across years are found from each year's first and last reading.
    """
    exploded_df = days.select(
        id_col, "date", "readings", posexplode("readings").alias("_slot", "_value")
    )
    hour_idx = col("_slot")
    boundaries = (
        exploded_df.filter(col("_value").isNotNull())
        .select(
            id_col,
            year("date").alias("_year"),
            to_epoch_hour("date", hour_idx + 1).alias("_at"),
            get("readings", hour_idx - 1).isNull().alias("_opens"),
            get("readings", hour_idx + 1).isNull().alias("_closes"),
        )
        .filter("_opens OR _closes")
    )

    series_year_window = Window.partitionBy(id_col, "_year").orderBy("_at")
    within_year_gaps = (
        boundaries.withColumn("_before", lag("_at").over(series_year_window))
        .filter("_opens")
        .select(id_col, "_before", "_at")
    )
    year_bounds = boundaries.groupBy(id_col, "_year").agg(
        F.min("_at").alias("_at"), F.max("_at").alias("_last")
    )
    series_window = Window.partitionBy(id_col).orderBy("_year")
    cross_year_gaps = year_bounds.select(
        id_col, lag("_last").over(series_window).alias("_before"), "_at"
    )

    gap_start = col("_before") + 1
    gap_end = col("_at") - 1
    output_cols = (
        id_col,
        "start_date",
        "start_hour",
        "end_date",
        "end_hour",
        "n_hours",
    )
    gaps = within_year_gaps.unionByName(cross_year_gaps).filter(gap_start <= gap_end)
    return gaps.select(
        id_col,
        *from_epoch_hour(gap_start),
        *from_epoch_hour(gap_end),
        gap_end - gap_start + 1,
    ).toDF(*output_cols)
