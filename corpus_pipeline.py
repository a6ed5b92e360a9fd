"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the previous stage's output. All stages except the last preserve the input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from kilocast.llm.bpe import encode_and_decode
from kilocast.llm.frames import sanitize_text
from kilocast.llm.line_dedup import dedup_lines
from kilocast.llm.mixing import plan_mix, explode_epochs
from kilocast.llm.queries import (
    MAX_DIFFERING_BITS,
    MAX_EPOCHS,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    read,
)
from kilocast.llm.simhash import drop_near_duplicates
from kilocast.llm.toxicity import fit_from_flags
from kilocast.runtime import materialize_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier chain trained on ``labels`` in ``sf_dir``. Empty documents are kept."""
    chain = fit_from_flags(docs, read(spark, sf_dir, "labels"))
    return (
        chain.score(_select_inputs_with_row(docs, "text"))
        .filter(~col("rejected"))
        .select("row.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier ones, keeping every document and updating ``n_chars`` where it changed."""
    deduped = dedup_lines(_select_inputs_with_row(docs, "doc_id", "text"))
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return deduped.select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_bits=MAX_DIFFERING_BITS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting each between 0 and ``MAX_EPOCHS`` times."""
    mix_plan = plan_mix(
        _select_inputs_with_row(docs, "doc_id", "text", "source"),
        SOURCE_WEIGHTS,
        MAX_EPOCHS,
    )
    return explode_epochs(mix_plan).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids`` and ``n_tokens``, and flag whether the encoding round-trips (``lossless``)."""
    return (
        encode_and_decode(docs)
        .withColumn("lossless", col("decoded") == sanitize_text("text"))
        .drop("text", "decoded")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing intermediates as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _select_inputs_with_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs and nest all columns in a ``row`` struct to avoid collisions with its outputs."""
    return docs.select(*input_cols, struct("*").alias("row"))
