"""Data preparation pipeline shared by all jobs and analyses, from the two raw histories to split modelling rows.

    raw deliveries -> latest days -> outlier fences -> clean days -> station map -> modelling rows -> split

Steps are computed on first access, and any step that is read more than once is materialized once.

By default, the outlier fences and station map are fitted on all days and the split ignores time, so data leakage
makes test scores optimistic. ``Preparation.as_of`` provides the same steps without look-ahead bias.
"""

import datetime as dt
from functools import partial

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kilocast.columns import KEY_COLUMNS, LABEL, LOAD, TEMP, SeriesSpec
from kilocast.functions.calendar import is_before
from kilocast.models.pipeline import build_model_pipeline
from kilocast.operators.correlation import Tiling, pair_correlation
from kilocast.operators.deliveries import get_latest_days
from kilocast.operators.features import (
    filter_period,
    build_modelling_rows,
    select_features,
)
from kilocast.operators.fences import nullify_outliers, compute_exact_fences
from kilocast.operators.quality import stage_counts
from kilocast.operators.reshape import to_hours
from kilocast.operators.splitting import only, split_train_val_test
from kilocast.operators.stations import select_best_station, corr_quantiles, flag_strong
from kilocast.runtime import (
    run_concurrently,
    materialize,
    cached_row_count,
    repartition_across_cores,
    step,
)
from kilocast.sources.tables import read_table

# Default forecast week, used unless the caller specifies another.
FORECAST_START = dt.date(2008, 6, 1)
FORECAST_DAYS = 7


class History:
    """Load or temperature history at each stage of cleaning.

    Args:
        raw: unprocessed deliveries in wide format.
        before: if given, deliveries for this date or later are ignored.
    """

    def __init__(
        self, series: SeriesSpec, raw: DataFrame, before: dt.date | None = None
    ):
        self.series = series
        self.raw = raw
        self.before = before

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        series: SeriesSpec,
        before: dt.date | None = None,
    ) -> "History":
        """Read ``load_history`` or ``temp_history`` from ``data_dir``."""
        return cls(series, read_table(spark, data_dir, series.table), before)

    @step
    def days(self) -> DataFrame:
        """Daily rows, deduplicated to the latest delivery per series and date."""
        deliveries = (
            self.raw if self.before is None else self.raw.filter(is_before(self.before))
        )
        return materialize(
            get_latest_days(deliveries, self.series.id_col).select(
                self.series.id_col, "date", "readings"
            )
        )

    @step
    def learned_days(self) -> DataFrame:
        """Daily rows used to fit outlier fences and select stations."""
        return self.days

    @step
    def fences(self) -> DataFrame:
        """Quartiles and outlier fences, one row per series."""
        return compute_exact_fences(self.learned_days, self.series.id_col)

    def fenced(self, days: DataFrame) -> DataFrame:
        """Replace readings in ``days`` that fall outside this history's outlier fences with null."""
        return nullify_outliers(days, self.fences, self.series.id_col)

    @step
    def clean(self) -> DataFrame:
        """``days`` with outliers set to null."""
        return self.fenced(self.days)

    @step
    def hours(self) -> DataFrame:
        """The clean readings as hourly rows with calendar features."""
        return to_hours(self.clean, self.series.value_col)


class HistoryAsOf(History):
    """View of another history that exposes all its days but fits only on those before ``origin``."""

    def __init__(self, full_history: History, origin: dt.date):
        super().__init__(full_history.series, full_history.raw, full_history.before)
        self.whole, self.origin = full_history, origin

    @step
    def days(self) -> DataFrame:
        return self.whole.days

    @step
    def learned_days(self) -> DataFrame:
        return self.days.filter(col("date") < self.origin)


class Preparation:
    """Load and temperature histories and the datasets derived from them."""

    def __init__(self, load: History, temp: History):
        self.load = load
        self.temp = temp
        self.spark = load.raw.sparkSession

    @classmethod
    def of(
        cls, load: DataFrame, temp: DataFrame, loads_before: dt.date | None = None
    ) -> "Preparation":
        """Create an instance from raw load and temperature DataFrames."""
        return cls(History(LOAD, load, loads_before), History(TEMP, temp))

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        loads_before: dt.date | None = None,
        temps_before: dt.date | None = None,
    ) -> "Preparation":
        """Read the load and temperature histories from ``data_dir``."""
        read_history = partial(History.read, spark, data_dir)
        return cls(
            *run_concurrently(
                spark,
                [
                    partial(read_history, LOAD, loads_before),
                    partial(read_history, TEMP, temps_before),
                ],
            )
        )

    def as_of(self, origin: dt.date) -> "Preparation":
        """Return a view of the same days, with outlier fences and station map fitted only on data before ``origin``."""
        return Preparation(
            HistoryAsOf(self.load, origin), HistoryAsOf(self.temp, origin)
        )

    @step
    def histories(self) -> tuple[History, History]:
        """The load and temperature histories, cleaned concurrently."""
        run_concurrently(
            self.spark,
            [lambda: self.load.clean, lambda: cached_row_count(self.temp.clean)],
        )
        return self.load, self.temp

    @step
    def tiling(self) -> Tiling:
        """The tiling used to partition the correlation computation."""
        n_zones, n_stations = (
            cached_row_count(history.fences) for history in self.histories
        )
        return Tiling.for_counts(
            n_zones, n_stations, self.spark.sparkContext.defaultParallelism
        )

    @step
    def correlations(self) -> DataFrame:
        """All zone-station pairs with a defined correlation."""
        load, temp = self.histories
        return pair_correlation(
            load.fenced(load.learned_days), temp.clean, tiling=self.tiling
        )

    @step
    def best_stations(self) -> DataFrame:
        """The most strongly correlated station for each zone."""
        return materialize(select_best_station(self.correlations))

    @step
    def link_quantiles(self) -> DataFrame:
        """Quantiles of ``abs_corr`` across ``best_stations``."""
        return corr_quantiles(self.best_stations)

    @step
    def station_map(self) -> DataFrame:
        """Zone-to-station mapping with columns ``zone_id``, ``station_id``, ``corr``, ``abs_corr`` and ``strong``."""
        return flag_strong(self.best_stations).drop("n_hours")

    @step
    def modelling(self) -> DataFrame:
        """Clean zone-hours joined to their station's temperature. Weakly correlated zones get no special handling."""
        load, temp = self.histories
        return build_modelling_rows(
            load.fenced(repartition_across_cores(load.days)),
            self.best_stations,
            temp.clean,
        )

    @step
    def split(self) -> DataFrame:
        """Key, features and label of the modelling rows, with ``row_key`` and ``split``."""
        return split_train_val_test(select_features(self.modelling))

    @step
    def train(self) -> DataFrame:
        """The training rows."""
        return only(self.split, "train")

    @step
    def can_train(self) -> bool:
        """Whether there are training rows."""
        return not self.train.isEmpty()

    def if_trained(self, df: DataFrame) -> DataFrame:
        """Return ``df``, or an empty DataFrame with the same schema if there are no training rows."""
        return df if self.can_train else df.limit(0)

    def fit(self, regressor: Estimator) -> PipelineModel:
        """Fit the scaler and regressor pipeline on the training rows."""
        return build_model_pipeline(regressor).fit(self.train)

    def predictions(self, model: Transformer, *splits: str) -> DataFrame:
        """Score the given splits and return the key columns, ``split``, ``y_true`` and ``y_pred``."""
        scored = model.transform(
            self.if_trained(only(self.split, *splits)).drop("row_key")
        )
        return scored.select(
            *KEY_COLUMNS, "split", col(LABEL).alias("y_true"), "y_pred"
        )

    def stage_counts(
        self, year: int = FORECAST_START.year, month: int = FORECAST_START.month
    ) -> DataFrame:
        """Count the rows at each pipeline stage, from the raw input to the forecast month."""
        stages = {}
        for history in self.histories:
            source = history.series.source
            value_col = history.series.value_col
            stages[f"raw_{source}"] = history.raw
            stages[f"long_{source}"] = to_hours(
                history.days, value_col, keep_missing=True
            )
            stages[f"clean_{source}"] = history.hours
        stages["modelling"] = self.modelling
        stages["forecast"] = filter_period(self.modelling, year, month)
        return stage_counts(stages)
