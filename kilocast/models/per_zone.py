"""Per-zone boosted models. Models are stored as DataFrame rows, so they scale to any number of zones."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from kilocast.columns import FEATURES, LABEL
from kilocast.models.arrays import matrix
from kilocast.models.trees import BoostingSettings, Forest, fit_boosted_trees
from kilocast.operators.joins import realias_columns

ZONE_FEATURES = tuple(name for name in FEATURES if name != "zone_id")

# Zones are fitted in batches, capped at this many zones or at roughly the number of cells that fit in the CPU cache.
MAX_ZONES_PER_BATCH = 32
MAX_CELLS_PER_BATCH = 32_000
PREDICTIONS_PER_BATCH = 256


def fit_zone_models(
    train_df: DataFrame,
    features: Sequence[str] = ZONE_FEATURES,
    label: str = LABEL,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit one model per zone by exhaustive split search. Return ``zone_id``, ``n_train`` and ``forest`` (JSON).

    Spark first aggregates each zone to one count and sum per distinct feature vector. Task input is therefore bounded
    by the 2,016 combinations of hour, weekday and month times the distinct temperatures, not by the zone's row count.
    """
    partitioned_df = _repartition_per_core(
        train_df.select(*dict.fromkeys(["zone_id", *features, label]))
    )
    cells_df = partitioned_df.groupBy("zone_id", *features).agg(
        count("*").alias("n"), F.sum(label).alias("s")
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for zones in _batch_zones(_rebatch_by_zone(batches)):
            sizes = np.array([zone.num_rows for zone in zones])
            cells, starts = pa.concat_tables(zones), np.cumsum(sizes) - sizes
            columns = matrix(cells.select(features).columns)
            order = np.lexsort([*columns[::-1], np.repeat(starts, sizes)])
            counts, sums = matrix([cells["n"], cells["s"]]).take(order, axis=1)
            n_train, totals = (
                np.array([part.sum() for part in np.split(x, starts[1:])])
                for x in (counts, sums)
            )
            zone_means = totals / n_train
            residuals = sums - counts * np.repeat(zone_means, sizes)
            zone_trees = fit_boosted_trees(
                columns.take(order, axis=1), counts, residuals, sizes, settings
            )
            forests = [
                Forest(base, tuple(trees)).to_json()
                for base, trees in zip(zone_means.tolist(), zone_trees)
            ]
            zone_ids = cells["zone_id"].take(starts).combine_chunks()
            yield pa.record_batch(
                {
                    "zone_id": zone_ids,
                    "n_train": n_train.astype(np.int64),
                    "forest": forests,
                }
            )

    schema = (
        StructType([train_df.schema["zone_id"]])
        .add("n_train", "long")
        .add("forest", "string")
    )
    return cells_df.sortWithinPartitions("zone_id").mapInArrow(fit_partition, schema)


def predict_per_zone(
    models_df: DataFrame, df: DataFrame, features: Sequence[str] = ZONE_FEATURES
) -> DataFrame:
    """Add ``n_train`` and ``y_pred`` from each row's zone model, or 0 and null if the zone has no model.

    Each model is sent once per zone and year instead of being joined onto every row.
    """
    group_keys = ["zone_id", "year"]
    group_models_df = realias_columns(
        models_df.join(df.select(*group_keys).distinct(), "zone_id"),
        [*group_keys, "n_train", "forest"],
    )

    def predict(rows: pa.Table, model: pa.Table) -> pa.Table:
        n_train = 0
        y_pred = pa.nulls(rows.num_rows, pa.float64())
        if model.num_rows:
            n_train = model["n_train"][0].as_py()
            forest = Forest.from_json(model["forest"][0].as_py())
            columns = matrix(rows.select(features).columns)
            chunks = np.array_split(
                columns, rows.num_rows // PREDICTIONS_PER_BATCH + 1, axis=1
            )
            y_pred = np.concatenate([forest.predict_few(chunk) for chunk in chunks])
        return rows.append_column(
            "n_train", [np.full(rows.num_rows, n_train)]
        ).append_column("y_pred", [y_pred])

    schema = StructType(list(df.schema)).add("n_train", "long").add("y_pred", "double")
    return (
        df.groupBy(*group_keys)
        .cogroup(group_models_df.groupBy(*group_keys))
        .applyInArrow(predict, schema)
    )


def _repartition_per_core(df: DataFrame) -> DataFrame:
    """Repartition by zone with an explicit count. Fitting is CPU-bound, so AQE should not coalesce by data size."""
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(n_partitions, "zone_id")


def _rebatch_by_zone(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup record batches into one table per zone. The input must be sorted by zone."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = pc.run_end_encode(batch["zone_id"]).run_ends.to_pylist()
            yield from (batch[start:end] for start, end in pairwise([0, *ends]))

    return (
        pa.Table.from_batches(group)
        for _, group in groupby(
            iter_slices(), lambda batch: batch["zone_id"][0].as_py()
        )
    )


def _batch_zones(zones: Iterable[pa.Table]) -> Iterator[list[pa.Table]]:
    batch = []
    for zone in zones:
        batch.append(zone)
        if (
            len(batch) == MAX_ZONES_PER_BATCH
            or sum(map(len, batch)) >= MAX_CELLS_PER_BATCH
        ):
            yield batch
            batch = []
    if batch:
        yield batch
