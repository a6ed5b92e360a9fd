"""Mix sources to target weights by capped water-filling, using only DataFrame functions.

Text is never shuffled: the plan has one row per source, from which each document's number of copies is derived.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    try_subtract,
    when,
    xxhash64,
)

from kilocast.llm.frames import join_lookup, digest, temp_column_name
from kilocast.runtime import materialize, materialize_columnar

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sizes are summed over sampling hash ranges of about this many documents, so only one range per source needs sorting.
DOCUMENTS_PER_RANGE = 256
MAX_RANGE_BITS = 16

# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
ROW_NUMBER_BITS = 33

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    max_epochs: int = 3,
    budget: float = 1.0,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    ``budget`` times the total word count is allocated to sources by ``weights``: either a mapping by name, defaulting
    to 0, or a sequence cycled over the sources in code point order, nulls last. Targets are capped at ``max_epochs``
    times the source size. The excess is redistributed by weight until no source exceeds its cap or all are capped.

    Every document gets one copy per full epoch of its source. For the fractional epoch, documents get an extra copy in
    seeded order until the source is within half a document of its target. The result is deterministic across clusters.
    Null text has size 0, null counts as a separate source, and rows with the same id and text are sampled together.
    """
    word_count = coalesce(
        regexp_count(col(text_col).cast("string"), lit(WORD_PATTERN)), lit(0)
    ).cast("long")
    sampling_hash = xxhash64(lit(seed), id_col, text_col)
    source = col(source_col).cast("string")
    doc_sizes = materialize_columnar(
        docs.select(
            source.alias("source"),
            sampling_hash.alias("draw"),
            word_count.alias("size"),
        )
    )

    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_documents")
    )
    sources = materialize_columnar(_add_source_weights(sources, weights))
    target = _water_filling_target(sources, max_epochs, budget)
    full_epochs = coalesce(floor(try_divide(target, col("source_size"))), lit(0))
    quotas = sources.select(
        digest(col("source")).alias("key"),
        "source_size",
        "n_documents",
        target.alias("target"),
        full_epochs.alias("epochs"),
    )

    plan_col = temp_column_name(docs, "plan")
    plans = quotas.join(_compute_sampling_cutoffs(doc_sizes, quotas), "key", "left")
    plans = plans.select(
        "key", struct("source_size", "target", "epochs", "last_draw").alias(plan_col)
    )
    extra_copy = coalesce(sampling_hash <= col(plan_col).last_draw, lit(False)).cast(
        "int"
    )
    output_columns = {
        "size": word_count,
        "source_size": col(plan_col).source_size,
        "target": col(plan_col).target,
        "copies": (col(plan_col).epochs + extra_copy).cast("int"),
    }
    return (
        join_lookup(docs, digest(source), materialize_columnar(plans))
        .withColumns(output_columns)
        .drop(plan_col)
    )


def explode_epochs(planned_docs: DataFrame) -> DataFrame:
    """Build the mix by repeating each row from ``plan_mix`` ``copies`` times, adding a zero-based ``epoch`` column."""
    return planned_docs.filter(col("copies") > 0).withColumn(
        "epoch", explode(sequence(lit(0), col("copies") - 1))
    )


def _add_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or not all(0 <= weight < math.inf for weight in values):
        raise ValueError(
            "Give at least one weight, and none that is negative or infinite."
        )
    if is_mapping:
        weight_map = map_from_arrays(
            array(*[digest(lit(name).cast("string")) for name in weights]), lit(values)
        )
        return sources.withColumn(
            "weight",
            coalesce(try_element_at(weight_map, digest(col("source"))), lit(0.0)),
        )

    # Sources can have high cardinality (e.g. websites), so rank them across sorted partitions rather than in one task.
    sorted_sources = sources.orderBy(asc_nulls_last("source"))
    sorted_sources = materialize(
        sorted_sources.withColumn("row", monotonically_increasing_id())
    )
    partition_id = shiftright("row", ROW_NUMBER_BITS).cast("int")
    partition_counts = dict(sorted_sources.groupBy(partition_id).count().collect())
    partition_offsets = [
        0,
        *accumulate(
            partition_counts.get(i, 0) for i in range(max(partition_counts, default=0))
        ),
    ]
    rank = lit(partition_offsets)[partition_id] + col("row") % (1 << ROW_NUMBER_BITS)
    return sorted_sources.withColumn(
        "weight", lit(values)[(rank % len(values)).cast("int")]
    ).drop("row")


def _water_filling_target(sources: DataFrame, max_epochs: int, budget: float) -> Column:
    """Compute source targets by raising the words per unit of weight until uncapped sources absorb the remaining budget."""
    cap = (col("source_size") * max_epochs).cast("double")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return least(weight * level, cap)
        level = next_level


def _compute_sampling_cutoffs(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the highest sampling hash in the fractional epoch for each source ``key``, using a two-level running sum."""
    rows = join_lookup(
        doc_sizes.withColumn("key", digest(col("source"))), col("key"), quotas
    )
    required_bits = ceil(log2(col("n_documents") / DOCUMENTS_PER_RANGE))
    range_bits = least(greatest(required_bits, lit(1)), lit(MAX_RANGE_BITS))
    rows = rows.select(
        "key",
        "draw",
        "size",
        call_function("shiftright", col("draw"), (64 - range_bits).cast("int")).alias(
            "range"
        ),
        (col("target") - col("epochs") * col("source_size")).alias("wanted"),
    ).filter(col("wanted") > 0)

    def compute_remaining_quota(df: DataFrame, order_col: str) -> DataFrame:
        totals = df.groupBy("key", "wanted", order_col).agg(F.sum("size").alias("size"))
        preceding_size = F.sum("size").over(
            Window.partitionBy("key").orderBy(order_col)
        ) - col("size")
        return totals.withColumn("wanted", col("wanted") - preceding_size)

    ranges = compute_remaining_quota(rows, "range").filter(
        (col("wanted") > 0) & (col("wanted") <= col("size"))
    )
    cutoff_ranges = materialize_columnar(
        ranges.select("key", "wanted", col("range").alias("last_range"))
    )
    rows = join_lookup(rows.drop("wanted"), col("key"), cutoff_ranges).filter(
        col("range") == col("last_range")
    )
    max_sampled_hash = F.max(when(col("wanted") >= col("size") / 2, col("draw")))
    cutoff = coalesce(max_sampled_hash, try_subtract(F.min("draw"), lit(1)))
    return (
        compute_remaining_quota(rows, "draw")
        .groupBy("key")
        .agg(cutoff.alias("last_draw"))
    )
