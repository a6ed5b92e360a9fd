"""ML pipelines that combine a scaler and a regressor, so a model can be fitted once and score any DataFrame."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.sql import DataFrame

from kilocast.columns import FEATURES, KEY_COLUMNS, LABEL
from kilocast.models.boosting import BoostedTrees
from kilocast.models.neighbours import NEIGHBOURS, NearestNeighbours
from kilocast.models.scaling import PopulationScaler, scaled_column_names
from kilocast.models.trees import BoostingSettings
from kilocast.operators.features import filter_period
from kilocast.operators.splitting import SEED


def build_model_pipeline(
    regressor: Estimator, features: Sequence[str] = FEATURES
) -> Pipeline:
    """Build a pipeline that standardises ``features`` and passes them to ``regressor``."""
    regressor_stage = regressor.copy(
        {regressor.inputCols: scaled_column_names(features)}
    )
    return Pipeline(
        stages=[PopulationScaler(inputCols=list(features)), regressor_stage]
    )


def gbt_regress(
    train_df: DataFrame,
    query_df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    n_trees: int = BoostingSettings.n_trees,
    learning_rate: float = BoostingSettings.rate,
    depth: int = BoostingSettings.depth,
    seed: int = SEED,
    method: str = "binned",
) -> DataFrame:
    """Fit boosted trees on ``train_df`` and add ``y_pred`` to ``query_df``. See ``BoostedTrees`` for the methods."""
    regressor = BoostedTrees(
        labelCol=label,
        maxIter=n_trees,
        stepSize=learning_rate,
        maxDepth=depth,
        seed=seed,
        method=method,
    )
    return (
        build_model_pipeline(regressor, features)
        .fit(train_df)
        .transform(query_df)
        .select(*query_df.columns, "y_pred")
    )


def knn_regress(
    train_df: DataFrame,
    query_df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    k: int = NEIGHBOURS,
    tie_col: str = "row_key",
) -> DataFrame:
    """Add ``y_pred`` to ``query_df``: the mean label of the ``k`` nearest training rows by standardised features."""
    regressor = NearestNeighbours(labelCol=label, k=k, tieCol=tie_col)
    return (
        build_model_pipeline(regressor, features)
        .fit(train_df)
        .transform(query_df)
        .select(*query_df.columns, "y_pred")
    )


def forecast(
    model: Transformer, df: DataFrame, keep_cols: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Score ``df`` and return ``keep_cols`` with ``predicted_load``, which is neither rounded nor clipped."""
    return (
        model.transform(df)
        .select(*keep_cols, "y_pred")
        .withColumnRenamed("y_pred", "predicted_load")
    )


def forecast_period(
    model: Transformer,
    df: DataFrame,
    year: int,
    month: int,
    grid_df: DataFrame | None = None,
) -> DataFrame:
    """Forecast the load for one month.

    By default, score the month's modelling rows in ``df``, which include only hours whose load passed cleaning. Given
    a ``grid_df`` from ``build_forecast_grid``, score every grid hour in the month that has a temperature instead.
    """
    input_df = df if grid_df is None else grid_df.dropna(subset="temperature")
    return forecast(model, filter_period(input_df, year, month))
