"""Row-level prediction errors and aggregate error metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

from kilocast.functions.numeric import as_column


def add_residual_errors(
    df: DataFrame, y_true: str = "y_true", y_pred: str = "y_pred"
) -> DataFrame:
    """Add ``error`` (actual minus predicted, so over-prediction is negative) and ``abs_error``."""
    error = col(y_true) - col(y_pred)
    return df.withColumns({"error": error, "abs_error": F.abs(error)})


def add_percentage_errors(
    df: DataFrame, y_true: str = "y_true", y_pred: str = "y_pred"
) -> DataFrame:
    """Add the signed ``pct_error`` and its absolute value ``abs_pct_err``. Both are null where the actual is zero."""
    pct_error = try_divide(100 * (col(y_true) - col(y_pred)), col(y_true))
    return df.withColumns({"pct_error": pct_error, "abs_pct_err": F.abs(pct_error)})


def add_error_columns(
    df: DataFrame, y_true: str = "y_true", y_pred: str = "y_pred"
) -> DataFrame:
    """Add all four error columns."""
    return add_percentage_errors(
        add_residual_errors(df, y_true, y_pred), y_true, y_pred
    )


def r_squared(
    y_true: Column | str = "y_true", y_pred: Column | str = "y_pred"
) -> Column:
    """Return an aggregate expression for the coefficient of determination (R²), relative to the group mean.

    The result is null for fewer than two rows. Constant actuals score 1 if all predictions are exact, otherwise 0.
    They are detected by comparing min and max, because merging partial variances can leave a small positive
    rounding error.
    """
    error = as_column(y_true) - as_column(y_pred)
    return (
        when(count(error) < 2, None)
        .when(F.min(y_true) == F.max(y_true), (F.max(F.abs(error)) == 0).cast("double"))
        .otherwise(1 - try_divide(avg(error * error), var_pop(y_true)))
    )


def mean_absolute_error(
    y_true: Column | str = "y_true", y_pred: Column | str = "y_pred"
) -> Column:
    """Return an aggregate expression for the mean absolute error (MAE)."""
    return avg(F.abs(as_column(y_true) - as_column(y_pred)))


def root_mean_square_error(
    y_true: Column | str = "y_true", y_pred: Column | str = "y_pred"
) -> Column:
    """Return an aggregate expression for the root mean squared error (RMSE)."""
    error = as_column(y_true) - as_column(y_pred)
    return sqrt(avg(error * error))
