"""Feature standardisation using the population standard deviation. MLlib's scaler uses the sample one."""

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kilocast.columns import FEATURES


def scaled_column_names(features: Sequence[str] = FEATURES) -> list[str]:
    """Return the scaler's output column names for ``features``."""
    return [f"z_{name}" for name in features]


class PopulationScaler(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Computes each feature's mean and population standard deviation in one pass. Constants are only centred."""

    @keyword_only
    def __init__(self, **params):
        super().__init__()
        self._setDefault(inputCols=list(FEATURES))
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        features = self.getInputCols()
        # Detect constant features by min == max: merging partial variances can give a tiny positive value.
        stat_exprs = [
            f"if(min(`{name}`) < max(`{name}`), array(avg(`{name}`), stddev_pop(`{name}`)),"
            f" array(coalesce(double(min(`{name}`)), 0d), 1d))"
            for name in features
        ]
        means, stddevs = zip(*dataset.selectExpr(*stat_exprs).first())
        return PopulationScalerModel(
            inputCols=features, means=means, deviations=stddevs
        )


class PopulationScalerModel(
    Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds a standardised ``z_<feature>`` column for each feature using native column expressions."""

    means = Param(
        Params._dummy(),
        "means",
        "what is subtracted from each feature",
        TypeConverters.toListFloat,
    )
    deviations = Param(
        Params._dummy(),
        "deviations",
        "what each feature is divided by",
        TypeConverters.toListFloat,
    )

    @keyword_only
    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self.getInputCols()
        statistics = zip(
            features, self.getOrDefault(self.means), self.getOrDefault(self.deviations)
        )
        scaled_cols = [(col(name) - mean) / stddev for name, mean, stddev in statistics]
        return dataset.withColumns(
            dict(zip(scaled_column_names(features), scaled_cols))
        )


def standard_scale(
    train_df: DataFrame, df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Standardise the features of ``df`` using statistics from ``train_df`` only."""
    return PopulationScaler(inputCols=list(features)).fit(train_df).transform(df)
