"""Baseline predictions and feature importance for evaluating a fitted model."""

import math
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    inline,
    lead,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from kilocast.columns import FEATURES, KEY_COLUMNS, LABEL
from kilocast.functions.errors import r_squared
from kilocast.operators.joins import skew_aware_lookup_join
from kilocast.operators.splitting import SEED
from kilocast.runtime import materialize

# Feature values are permuted within random buckets of about this many rows.
PERMUTATION_BUCKET_ROWS = 10_000


def predict_group_mean_baseline(
    train_df: DataFrame,
    df: DataFrame,
    by: Sequence[str] = ("zone_id", "hour"),
    label: str = LABEL,
) -> DataFrame:
    """Add ``y_pred``: the mean training label of the row's group, falling back to the global training mean."""
    stats_df = materialize(
        train_df.groupBy(*by).agg(F.sum(label).alias("_sum"), count(label).alias("_n"))
    )
    (global_mean,) = stats_df.agg(try_divide(F.sum("_sum"), F.sum("_n"))).first()
    y_pred = coalesce(try_divide("_sum", "_n"), lit(global_mean).cast("double"))
    return skew_aware_lookup_join(df, stats_df, by, ["_sum", "_n"], "left").select(
        *df.columns, y_pred.alias("y_pred")
    )


def permutation_importance(
    model: Transformer,
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Return, per ``feature``, the model's ``r2`` on ``df`` and the ``r2_drop`` when that feature is permuted.

    Rows are bucketed and ordered by a seeded hash, and each takes the next row's value, wrapping around within its
    bucket. This permutes all rows with a single shuffle. The result is empty if there are fewer than two rows.
    """
    n_buckets = max(1, math.ceil(df.count() / PERMUTATION_BUCKET_ROWS))
    row_hash = xxhash64(lit(seed), *KEY_COLUMNS)
    original = struct(*features)
    bucketed_df = df.select(
        label,
        original.alias("_own"),
        row_hash.alias("_seat"),
        pmod(row_hash, lit(n_buckets)).alias("_bucket"),
    )
    window = Window.partitionBy("_bucket").orderBy("_seat")
    permuted_df = bucketed_df.withColumn(
        "_other", coalesce(lead("_own").over(window), first("_own").over(window))
    )

    def build_variant(permuted_feature: str | None) -> Column:
        values = [
            col("_other" if name == permuted_feature else "_own")[name].alias(name)
            for name in features
        ]
        return struct(lit(permuted_feature).cast("string").alias("feature"), *values)

    variants_df = permuted_df.select(
        label, inline(array(*[build_variant(name) for name in (None, *features)]))
    )
    scores_df = (
        model.transform(variants_df)
        .groupBy("feature")
        .agg(r_squared(label).alias("_score"))
    )
    # An unpartitioned window is safe here: there is only one score per feature, plus the unpermuted baseline.
    baseline_r2 = F.max(when(col("feature").isNull(), col("_score"))).over(
        Window.partitionBy()
    )
    return scores_df.select(
        "feature",
        baseline_r2.alias("r2"),
        (baseline_r2 - col("_score")).alias("r2_drop"),
    ).dropna()
