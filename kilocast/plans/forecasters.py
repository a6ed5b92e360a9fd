"""Evaluation of predictions purchased from external forecasters. Forecaster names are matched exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    percentile_approx,
    when,
)

from kilocast.columns import KEY_COLUMNS, LOAD
from kilocast.functions.errors import (
    add_percentage_errors,
    r_squared,
    add_residual_errors,
    add_error_columns,
)
from kilocast.functions.numeric import drop_missing
from kilocast.operators import accuracy, deliveries
from kilocast.operators.joins import broadcast_if_small, skew_aware_lookup_join
from kilocast.operators.reshape import to_hours
from kilocast.preparation import History, Preparation
from kilocast.runtime import materialize
from kilocast.sources.tables import read_table

GROUP_KEYS = ("forecaster",)
BASELINE_FORECASTER = "persistence"

ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def errors_against_history(forecasts: DataFrame, load: History) -> DataFrame:
    """Join each forecaster's latest valid predictions to the cleaned loads by zone-hour, and add all error columns."""
    latest = deliveries.get_latest_predictions(forecasts, GROUP_KEYS)
    predictions = materialize(
        latest.select(
            *GROUP_KEYS, *KEY_COLUMNS, "date", col("predicted_load").alias("y_pred")
        )
    )
    # Filter the history to the predicted dates first, so that only those days are exploded and shuffled.
    dates = broadcast_if_small(materialize(predictions.select("date").distinct()))
    actuals = to_hours(load.clean.join(dates, "date", "left_semi"), "load")
    return add_error_columns(
        accuracy.attach_actuals(predictions, actuals).select(
            *GROUP_KEYS, *KEY_COLUMNS, "y_true", "y_pred"
        )
    )


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signed, absolute and percentage errors for each external prediction that has a cleaned actual load."""
    return errors_against_history(
        read_table(spark, data_dir, "outside_forecasts"),
        History.read(spark, data_dir, LOAD),
    )


def top_abs_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecaster's ten largest absolute errors in kW."""
    return accuracy.top_abs_errors(forecast_errors(spark, data_dir), by=GROUP_KEYS)


def top_pct_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecaster's ten largest errors relative to the actual load."""
    return accuracy.top_pct_errors(forecast_errors(spark, data_dir), by=GROUP_KEYS)


def zone_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared per forecaster and zone."""
    return accuracy.r2_score(
        forecast_errors(spark, data_dir), by=[*GROUP_KEYS, "zone_id"]
    )


def compare_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's overall accuracy and its worst-error reduction against the persistence baseline."""
    errors = materialize(
        forecast_errors(spark, data_dir).select(
            *GROUP_KEYS, "y_true", "y_pred", "abs_error"
        )
    )
    scores = errors.groupBy(*GROUP_KEYS).agg(
        count("*").alias("n_rows"),
        r_squared().alias("r2"),
        avg("abs_error").alias("mae"),
    )
    return scores.join(
        accuracy.worst_error_reduction(errors, "forecaster", BASELINE_FORECASTER),
        "forecaster",
    )


def errors_by_load_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each forecaster's errors by load band (zero, low, middle, high), based on per-zone quartiles."""
    load = History.read(spark, data_dir, LOAD)
    errors = errors_against_history(
        read_table(spark, data_dir, "outside_forecasts"), load
    )
    actual = col("y_true")
    band = (
        when(actual == 0, "zero")
        .when(actual < col("q1"), "low")
        .when(actual > col("q3"), "high")
    )
    banded = skew_aware_lookup_join(
        errors, load.fences, ["zone_id"], ["q1", "q3"]
    ).withColumn("band", band.otherwise("middle"))
    return banded.groupBy(*GROUP_KEYS, "band").agg(
        count("*").alias("n_rows"),
        avg("error").alias("bias"),
        avg("abs_error").alias("mae"),
        avg("abs_pct_err").alias("mape"),
    )


def accuracy_by_link_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each forecaster's errors by the zone's load-temperature correlation: strong, weak or unmapped."""
    prepared = Preparation.read(spark, data_dir)
    errors = errors_against_history(
        read_table(spark, data_dir, "outside_forecasts"), prepared.load
    )
    strength = (
        when(col("strong"), "strong")
        .when(~col("strong"), "weak")
        .otherwise("unmapped")
        .alias("link")
    )
    return (
        skew_aware_lookup_join(
            errors, prepared.station_map, ["zone_id"], ["strong"], "left"
        )
        .groupBy(*GROUP_KEYS, strength)
        .agg(
            count_distinct("zone_id").alias("n_zones"),
            count("*").alias("n_rows"),
            avg("abs_error").alias("mae"),
            avg("abs_pct_err").alias("mape"),
        )
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail absolute errors per forecaster and hour of day, using mergeable quantile sketches."""
    sketch = percentile_approx(
        "abs_error", list(ERROR_QUANTILES.values()), SKETCH_ACCURACY
    )
    estimates = [
        sketch[index].alias(name) for index, name in enumerate(ERROR_QUANTILES)
    ]
    return (
        forecast_errors(spark, data_dir)
        .groupBy(*GROUP_KEYS, "hour")
        .agg(count("*").alias("n_rows"), *estimates)
    )


def live_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join external predictions to the feed, which has actual loads even where the history has only placeholders."""
    predictions = deliveries.get_latest_predictions(
        read_table(spark, data_dir, "outside_forecasts"), GROUP_KEYS
    )
    readings = deliveries.get_latest_readings(read_table(spark, data_dir, "load_feed"))
    matched = accuracy.attach_actuals(predictions, readings)
    return matched.select(
        *GROUP_KEYS, *KEY_COLUMNS, "y_true", col("predicted_load").alias("y_pred")
    )


def live_residual_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residuals in kW of external predictions against the feed."""
    return add_residual_errors(live_actuals(spark, data_dir))


def live_percentage_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage errors of external predictions against the feed; null where the load is zero."""
    return add_percentage_errors(live_actuals(spark, data_dir))


def live_zone_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAPE against the feed per forecaster and zone, excluding hours with an undefined percentage error."""
    valid_errors = drop_missing(
        live_percentage_errors(spark, data_dir), ["abs_pct_err"]
    )
    return valid_errors.groupBy(*GROUP_KEYS, "zone_id").agg(
        count("*").alias("n_rows"), avg("abs_pct_err").alias("mape")
    )
