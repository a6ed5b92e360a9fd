"""Helpers for adding columns to document DataFrames with arbitrary schemas."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from kilocast.llm.arrays import balanced_ranges
from kilocast.operators.joins import skew_aware_lookup_join

# A task's working memory is a multiple of its input size, so text is processed in slices of this size.
SLICE_BYTES = 6 << 20

# Spark keeps several off-heap copies of each Arrow batch, and by default lets a batch of text grow to 64 MB.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Maximum number of 64-bit words in the bitmap used by ``prefilter_by_bitmap``.
BITMAP_WORDS = 1 << 20

SliceFunction = Callable[[Iterator[pa.Array]], Iterator[Sequence]]


def sanitize_text(text_col: str) -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build the key that identifies and orders a document: its ID (nulls last), then a hash of its text."""
    return struct(
        col(id_col).isNull().alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text_hash"),
    )


def digest(value: Column) -> Column:
    """Hash a string to 16 bytes, so that lookup tables have a known width. Null maps to empty bytes."""
    return coalesce(substring(unhex(sha2(value, 256)), 1, 16), lit(b""))


def temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def join_lookup(df: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Left join the materialized ``lookup`` table, matching ``key`` to its ``key`` column. Unmatched rows get nulls."""
    key_col = temp_column_name(df, "key")
    match_col = temp_column_name(df, "found")
    value_cols = [name for name in lookup.columns if name != "key"]
    entries = lookup.select(
        col("key").alias(key_col), struct(*value_cols).alias(match_col)
    )
    joined = skew_aware_lookup_join(
        df.withColumn(key_col, key), entries, [key_col], [match_col], "left"
    )
    return joined.withColumns({name: col(match_col)[name] for name in value_cols}).drop(
        key_col, match_col
    )


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter a join input to the rows whose ``key`` is in ``keys_df``.

    The filter is a bitmap of bounded size, so false positives are possible.
    """
    word = pmod(xxhash64(key), lit(BITMAP_WORDS))
    bit = call_function(
        "shiftleft",
        lit(1).cast("long"),
        shiftrightunsigned(xxhash64(key), 58).cast("int"),
    )
    word_col = temp_column_name(df, "word")
    bits_col = temp_column_name(df, "bits")
    bitmap = keys_df.groupBy(word.alias(word_col)).agg(bit_or(bit).alias(bits_col))
    return df.join(
        broadcast(bitmap),
        (word == col(word_col)) & (bit.bitwiseAND(col(bits_col)) != 0),
        "left_semi",
    )


def add_computed_columns(
    df: DataFrame,
    source: Column,
    compute: SliceFunction,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema`` by applying ``compute`` to slices of ``source``, which must not contain nulls.

    Only ``source`` is serialized to Python, and there is no shuffle. Sets ``ARROW_BATCH_BYTES_CONF`` on the session
    if it is unset.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    def iter_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = (
                pc.list_value_length(batch)
                if pa.types.is_list(batch.type)
                else pc.binary_length(batch)
            )
            for start, end in balanced_ranges(sizes.to_numpy(), slice_bytes):
                yield batch[start:end]

    @arrow_udf(result_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(iter_slices(batches)):
            arrays = [
                (
                    values.cast(field.type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, field.type)
                )
                for values, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)
        pa.default_memory_pool().release_unused()

    result_col = temp_column_name(df, "result")
    unpacked = {name: col(result_col)[name] for name in result_schema.names}
    return (
        df.withColumn(result_col, compute_columns(source))
        .withColumns(unpacked)
        .drop(result_col)
    )
