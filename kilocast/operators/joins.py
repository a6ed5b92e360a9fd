"""Lookup joins that choose a join strategy based on the lookup table's actual row count."""

from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, struct

from kilocast.runtime import materialize, cached_row_count

# The widest lookup rows are daily rows of about 250 bytes, so this caps a broadcast at roughly 100 MB.
MAX_BROADCAST_ROWS = 400_000

# A key is hot if it has more rows than one task should process and is among the MAX_HOT_KEYS most frequent.
# Any key outside that limit accounts for less than 0.1% of all rows.
HOT_KEY_ROWS = 500_000
MAX_HOT_KEYS = 1_000


def broadcast_if_small(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (all by default) and add a broadcast hint if ``df`` is within ``MAX_BROADCAST_ROWS``.

    The size check counts the rows, so pass a DataFrame that is materialized or cheap to compute.
    """
    selected_df = df.select(*columns) if columns else df
    return (
        broadcast(selected_df)
        if cached_row_count(df) <= MAX_BROADCAST_ROWS
        else selected_df
    )


def realias_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` with new expression IDs. ``cogroup`` rejects a column both sides inherit from one source."""
    return df.select(*[col(name).alias(name) for name in columns])


def skew_aware_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    columns: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join ``columns`` of ``lookup_df`` onto ``df``, handling skewed join keys.

    A small lookup table is broadcast. For a large one, only the hot keys' entries are broadcast, so their rows avoid
    a shuffle, and the evenly distributed remainder uses a shuffle join. Detecting hot keys costs an extra pass. Data
    that is already unique per series and time can use a plain join instead, as the date range bounds rows per series.
    """
    join_keys = list(join_keys)
    lookup_entries = lookup_df.select(*join_keys, *columns)
    if cached_row_count(lookup_df) <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_entries), join_keys, how)

    key_counts = df.groupBy(*join_keys).count().filter(col("count") > HOT_KEY_ROWS)
    hot_keys = materialize(
        key_counts.orderBy(desc("count"), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(struct(*join_keys).alias("_hot_key"))
    )
    if hot_keys.isEmpty():
        return df.join(lookup_entries, join_keys, how)

    def filter_by_hot_keys(input_df: DataFrame, keep_hot: bool) -> DataFrame:
        return input_df.join(
            broadcast(hot_keys),
            struct(*join_keys) == col("_hot_key"),
            "left_semi" if keep_hot else "left_anti",
        )

    hot_rows = filter_by_hot_keys(df, True).join(
        broadcast_if_small(materialize(filter_by_hot_keys(lookup_entries, True))),
        join_keys,
        how,
    )
    return hot_rows.unionByName(
        filter_by_hot_keys(df, False).join(lookup_entries, join_keys, how)
    )
