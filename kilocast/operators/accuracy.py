"""Model evaluation: metrics, largest errors and model comparison. Inputs have ``y_true`` and ``y_pred``."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit, try_divide, when

from kilocast.columns import KEY_COLUMNS, LABEL
from kilocast.functions.errors import r_squared, add_residual_errors
from kilocast.functions.numeric import drop_missing
from kilocast.operators.ranking import top_n_rows
from kilocast.operators.splitting import SPLITS, only
from kilocast.runtime import materialize

N_WORST_ERRORS = 10
PERCENT_DECIMALS = 6


def attach_actuals(
    predictions: DataFrame,
    actuals: DataFrame,
    on: Sequence[str] = KEY_COLUMNS,
    label: str = LABEL,
) -> DataFrame:
    """Join the actual values onto the predictions as ``y_true``. Unmatched predictions are dropped."""
    return predictions.join(actuals.select(*on, col(label).alias("y_true")), list(on))


def r2_score(
    df: DataFrame,
    y_true: str = "y_true",
    y_pred: str = "y_pred",
    by: Sequence[str] = ("split",),
) -> DataFrame:
    """Compute ``n_rows`` and ``r2`` for each group."""
    return df.groupBy(*by).agg(
        count("*").alias("n_rows"), r_squared(y_true, y_pred).alias("r2")
    )


def top_abs_errors(
    errors: DataFrame, n: int = N_WORST_ERRORS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``n`` largest absolute errors (kW) per group, breaking ties by ascending key."""
    top_errors = top_n_rows(
        errors, by, [desc("abs_error"), *KEY_COLUMNS], n, "error_rank"
    )
    return top_errors.select(
        *by, "error_rank", *KEY_COLUMNS, "y_true", "y_pred", "abs_error", "abs_pct_err"
    )


def top_pct_errors(
    errors: DataFrame, n: int = N_WORST_ERRORS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` signed percentage errors per group, ranked by magnitude.

    Rows with an actual of zero are excluded because their percentage error is undefined.
    """
    order_by = [F.round("abs_pct_err", PERCENT_DECIMALS).desc(), *KEY_COLUMNS]
    top_errors = top_n_rows(
        drop_missing(errors, ["abs_pct_err"]), by, order_by, n, "error_rank"
    )
    return top_errors.select(
        *by, "error_rank", *KEY_COLUMNS, "y_true", "y_pred", "abs_error", "pct_error"
    )


def worst_error_reduction(errors: DataFrame, by: str, baseline: str) -> DataFrame:
    """Compute each group's ``worst10_mean`` and its ``reduction_pct`` relative to the ``baseline`` group."""
    top_errors = top_n_rows(
        errors.select(by, "abs_error"),
        [by],
        [desc("abs_error")],
        N_WORST_ERRORS,
        "_rank",
    )
    means = materialize(
        top_errors.groupBy(by).agg(avg("abs_error").alias("worst10_mean"))
    )
    baseline_rows = means.filter(col(by) == baseline).collect()
    baseline_mean = lit(baseline_rows[0].worst10_mean if baseline_rows else None).cast(
        "double"
    )
    return means.withColumn(
        "reduction_pct", 100 * (1 - try_divide(col("worst10_mean"), baseline_mean))
    )


def compare_models(
    named_predictions: Mapping[str, DataFrame], baseline: str
) -> DataFrame:
    """Return one row per model: row count and R-squared per split, and worst test error reduction vs. ``baseline``."""
    model_dfs = [
        df.select(lit(name).alias("model"), "split", "y_true", "y_pred")
        for name, df in named_predictions.items()
    ]
    predictions = materialize(reduce(DataFrame.unionByName, model_dfs))

    def get_split_metric(metric: str, split: str) -> Column:
        return F.max(when(col("split") == split, col(metric)))

    scores = (
        r2_score(predictions, by=["model", "split"])
        .groupBy("model")
        .agg(
            *[
                coalesce(get_split_metric("n_rows", split), lit(0)).alias(f"n_{split}")
                for split in SPLITS
            ],
            *[get_split_metric("r2", split).alias(f"r2_{split}") for split in SPLITS],
        )
    )
    error_reduction = worst_error_reduction(
        add_residual_errors(only(predictions, "test")), "model", baseline
    )
    return scores.join(error_reduction, "model", "left")
