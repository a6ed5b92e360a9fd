"""Gradient-boosted regression trees as a pipeline stage."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasSeed,
    HasStepSize,
)
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit

from kilocast.columns import FEATURES, LABEL
from kilocast.models.arrays import iter_chunks, matrix
from kilocast.models.binned_boosting import MAX_BINS, BinnedRows, fit_binned
from kilocast.models.exhaustive_boosting import fit_exhaustive
from kilocast.models.trees import BoostingSettings, Forest
from kilocast.operators.splitting import SEED
from kilocast.runtime import get_checkpoint_dir, temporary_tables

METHODS = ("binned", "exhaustive", "mllib")
MAX_DEPTH = 10


class BoostedTrees(
    Estimator,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasMaxIter,
    HasStepSize,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Squared-loss boosting with ``maxIter`` trees of ``maxDepth``, learning rate ``stepSize`` and no subsampling.

    ``method`` determines the candidate thresholds, and therefore the training cost:

    * ``binned``: the edges between at most ``maxBins`` bins per feature. Two passes aggregate the rows into cells,
      and a tree of depth 3 takes about two passes over the cells.
    * ``exhaustive``: every threshold; about two passes over the rows per tree of depth 3.
    * ``mllib``: Spark's ``GBTRegressor`` with 256 quantile bins; one pass per tree level. Only this uses ``seed``.

    Features and label must be finite.
    """

    maxDepth = Param(
        Params._dummy(), "maxDepth", "levels of splits in a tree", TypeConverters.toInt
    )
    maxBins = Param(
        Params._dummy(),
        "maxBins",
        "bins of every feature, or of each in turn",
        TypeConverters.toListInt,
    )
    method = Param(
        Params._dummy(),
        "method",
        "binned, exhaustive or mllib",
        TypeConverters.toString,
    )

    @keyword_only
    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            inputCols=list(FEATURES),
            labelCol=LABEL,
            predictionCol="y_pred",
            method="binned",
            seed=SEED,
        )
        self._setDefault(
            maxIter=BoostingSettings.n_trees,
            stepSize=BoostingSettings.rate,
            maxDepth=BoostingSettings.depth,
            maxBins=[MAX_BINS],
        )
        self._set(**params)

    @temporary_tables()
    def _fit(self, dataset: DataFrame) -> Model:
        settings = BoostingSettings(
            self.getMaxIter(), self.getStepSize(), self.getOrDefault(self.maxDepth)
        )
        if settings.n_trees < 0 or not 1 <= settings.depth <= MAX_DEPTH:
            raise ValueError(
                f"maxIter must not be negative, and maxDepth must lie from 1 to {MAX_DEPTH}."
            )
        method = self.getOrDefault(self.method)
        if method == "mllib":
            return self._fit_mllib(dataset, settings)
        if method not in METHODS:
            raise ValueError(f"Unknown boosting method: {method}")
        train_df = dataset.select(*self.getInputCols(), self.getLabelCol())
        if method == "binned":
            forest = fit_binned(
                BinnedRows.of(train_df, self.getOrDefault(self.maxBins)), settings
            )
        else:
            forest = fit_exhaustive(train_df, settings)
        return BoostedTreesModel(
            inputCols=self.getInputCols(),
            predictionCol=self.getPredictionCol(),
            forestJson=forest.to_json() if forest else "",
        )

    def _fit_mllib(self, dataset: DataFrame, settings: BoostingSettings) -> Model:
        get_checkpoint_dir(dataset.sparkSession)
        assembler = VectorAssembler(
            inputCols=self.getInputCols(), outputCol="feature_vector"
        )
        # MLlib's squared-loss gradient is twice the residual, so halve the step size to get the same learning rate.
        regressor = GBTRegressor(
            featuresCol="feature_vector",
            labelCol=self.getLabelCol(),
            predictionCol=self.getPredictionCol(),
            maxIter=settings.n_trees,
            stepSize=settings.rate / 2,
            maxDepth=settings.depth,
            maxBins=256,
            seed=self.getSeed(),
        )
        return Pipeline(stages=[assembler, regressor]).fit(dataset)


class BoostedTreesModel(
    Model, HasInputCols, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Model fitted by ``BoostedTrees``. Predicts null if the training set was empty."""

    forestJson = Param(
        Params._dummy(),
        "forestJson",
        "the starting value and the trees",
        TypeConverters.toString,
    )

    @keyword_only
    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def getForest(self) -> Forest | None:
        """Return the fitted forest, or None if the training set was empty."""
        forest_json = self.getOrDefault(self.forestJson)
        return Forest.from_json(forest_json) if forest_json else None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getPredictionCol(),
            forest_prediction(self.getForest(), self.getInputCols()),
        )


def forest_prediction(
    forest: Forest | None, features: Sequence[Column | str]
) -> Column:
    """Return the forest's prediction column, computed by an Arrow UDF. It is null where a feature is missing."""
    if forest is None:
        return lit(None).cast("double")

    @arrow_udf("double")
    def predict(*arrays: pa.Array) -> pa.Array:
        columns = matrix(arrays)
        return pa.array(forest.predict(columns), mask=np.isnan(columns).any(axis=0))

    return predict(*features)


def staged_squared_errors(
    forest: Forest | None, df: DataFrame, features: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute ``mse`` at each boosting stage ``n_trees``, starting from 0, in a single pass over ``df``."""

    def compute_partial_sse(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches) if forest else ():
            sse = [
                np.square(chunk[-1] - y_pred).sum()
                for y_pred in forest.stages(chunk[:-1])
            ]
            stages = np.arange(len(sse), dtype=np.int32)
            yield pa.record_batch(
                {"n_trees": stages, "n": np.full(len(sse), chunk.shape[1]), "sse": sse}
            )

    partials_df = df.select(*features, label).mapInArrow(
        compute_partial_sse, "n_trees int, n long, sse double"
    )
    return partials_df.groupBy("n_trees").agg((F.sum("sse") / F.sum("n")).alias("mse"))
