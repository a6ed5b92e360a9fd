"""Compute 64-bit SimHash fingerprints and compare those that match on selected bits, without materializing pairs.

Rows with equal masked fingerprints share a bucket. An oversized bucket is split into slices, and each pair of slices
is compared in its own tile, so no task holds more than two slices of a bucket and every pair is still covered.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from kilocast.llm.arrays import (
    balanced_ranges,
    lengths_to_offsets,
    warm_up_allocator,
    concat_ranges,
)
from kilocast.llm.frames import join_lookup
from kilocast.runtime import materialize_columnar

FINGERPRINT_BITS = 64
MAX_PAIRS_PER_BATCH = 1 << 17

# Rows with many candidates are compared in blocks of this shape, which fit in the CPU cache.
BLOCK_ROWS, BLOCK_COLUMNS = 64, 512

# Approximate number of rows sampled per slice to estimate bucket sizes. The estimates only affect partitioning.
SAMPLES_PER_SLICE = 32

# The lowest two bits of a tile ID encode whether a row is compared with its own slice or the tile's other slice.
ALONE, LEFT, RIGHT = 0, 1, 2


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each consecutive group of ``counts`` hashes, as signed integers."""
    # Each addition counts eight bit positions in one-byte lanes, so a run is limited to 255 hashes.
    n_runs = counts // 255 + 1
    run_starts = np.repeat(
        lengths_to_offsets(counts)[:-1], n_runs
    ) + 255 * concat_ranges(np.zeros_like(n_runs), n_runs)
    padded = np.append(hashes, np.uint64(0))
    lanes = np.stack(
        [
            np.add.reduceat((padded >> shift) & 0x0101010101010101, run_starts)
            for shift in range(8)
        ],
        1,
    )
    lanes[np.diff(np.r_[run_starts, len(hashes)]) == 0] = 0
    run_votes = (
        lanes.view(np.uint8)
        .reshape(-1, 8, 8)
        .transpose(0, 2, 1)
        .reshape(-1, FINGERPRINT_BITS)
    )
    votes = np.add.reduceat(run_votes, lengths_to_offsets(n_runs)[:-1], dtype=np.int32)
    return (
        np.packbits(votes > counts[:, None] // 2, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def segment_masks(n_segments: int) -> list[int]:
    """Return bitmasks that split a fingerprint into contiguous segments of nearly equal width."""
    bounds = [FINGERPRINT_BITS * n // n_segments for n in range(n_segments + 1)]
    return [(1 << end) - (1 << start) for start, end in pairwise(bounds)]


class TileBatch:
    """A batch of complete tiles within a task."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        self.fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
        self.mask_numbers = rows["mask_no"].to_numpy()

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row indices of candidate pairs and the XOR of their fingerprints, in batches of bounded size."""
        tile = self.rows["tile"].to_numpy()
        side, indices = tile & 3, np.arange(len(tile))
        starts = np.where(
            side == ALONE, indices + 1, np.searchsorted(tile, tile, side="right")
        )
        n_candidates = (
            np.searchsorted(tile, tile + (side == LEFT), side="right") - starts
        )
        for start, end in balanced_ranges(n_candidates, MAX_PAIRS_PER_BATCH):
            left = np.repeat(indices[start:end], n_candidates[start:end])
            right = concat_ranges(starts[start:end], n_candidates[start:end])
            yield left, right, self.fingerprints[left] ^ self.fingerprints[right]


def iter_pair_indices(starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays that broadcast to a superset of the pairs with ``starts[right] <= left < right``."""
    indices = np.arange(len(starts))
    is_dense = indices - starts >= BLOCK_ROWS
    n_sparse = (indices - starts) * ~is_dense
    for start, end in balanced_ranges(n_sparse, BLOCK_ROWS * BLOCK_COLUMNS):
        yield concat_ranges(starts[start:end], n_sparse[start:end]), np.repeat(
            indices[start:end], n_sparse[start:end]
        )
    for start in np.unique(indices[is_dense] // BLOCK_ROWS) * BLOCK_ROWS:
        right = start + np.flatnonzero(is_dense[start : start + BLOCK_ROWS])
        for column in range(starts[right].min(), right[-1], BLOCK_COLUMNS):
            yield indices[None, column : min(column + BLOCK_COLUMNS, right[-1])], right[
                :, None
            ]


def explode_masks(df: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Replicate each row once per mask, adding the mask's index as ``mask_no``."""
    return df.withColumn("mask_no", explode(lit(list(range(len(masks))))))


def compare_in_tiles(
    df: DataFrame,
    masks: Sequence[int],
    compare: Callable[[TileBatch], pa.RecordBatch],
    schema: str,
    slice_rows: int,
) -> DataFrame:
    """Partition rows of ``fingerprint`` and ``mask_no`` into tiles and apply ``compare`` to each batch of tiles.

    ``df`` is read twice and shuffled once.
    """
    mask = array(
        *[lit(np.uint64(mask).astype(np.int64).item()).cast("long") for mask in masks]
    )[col("mask_no")]
    df = df.withColumn(
        "bucket", xxhash64("mask_no", col("fingerprint").bitwiseAND(mask))
    )

    step = max(1, slice_rows // SAMPLES_PER_SLICE)
    sampled = df.filter(pmod(xxhash64(lit("sample"), "fingerprint"), lit(step)) == 0)
    n_slices = ceil(count("*") * step / slice_rows).alias("n_slices")
    bucket_sizes = sampled.groupBy(col("bucket").alias("key")).agg(n_slices)
    tiled = assign_tiles(
        df,
        materialize_columnar(bucket_sizes.filter(col("n_slices") > 1)),
        "fingerprint",
    )
    tiled = tiled.select("tile", col("mask_no").cast("short"), "fingerprint")
    return map_tiles(tiled, lambda rows: compare(TileBatch(rows)), schema)


def assign_tiles(df: DataFrame, oversized_buckets: DataFrame, id_col: str) -> DataFrame:
    """Replicate each row once per ``tile`` it belongs to.

    ``oversized_buckets`` maps each ``bucket`` that needs splitting (``key``) to its ``n_slices``.
    """
    df = join_lookup(df, col("bucket"), oversized_buckets)
    df = df.withColumn("other", explode_outer(sequence(lit(0), col("n_slices") - 1)))
    own_slice = pmod(xxhash64(id_col), col("n_slices"))
    return df.withColumn("tile", _tile_id(col("bucket"), own_slice, col("other"))).drop(
        "other", "n_slices"
    )


def map_tiles(
    tiled: DataFrame,
    compare: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
    n_partitions: int | None = None,
    min_bytes: int = 0,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles, with the rows sorted by ``tile``.

    Each task buffers ``min_bytes`` of rows per call. If ``n_partitions`` is omitted, Spark picks the partition count.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        warm_up_allocator()
        yield from map(compare, _rebatch_by_tile(batches, min_bytes))
        pa.default_memory_pool().release_unused()

    partition_key = shiftright("tile", 2)
    partitioned = (
        tiled.repartition(n_partitions, partition_key)
        if n_partitions
        else tiled.repartition(partition_key)
    )
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        process_partition, schema
    )


def _tile_id(bucket: Column, own_slice: Column, other_slice: Column) -> Column:
    """Compute a tile ID. Hash collisions only add comparisons. Both slices are null unless the bucket is oversized."""
    side = (
        when(own_slice < other_slice, LEFT)
        .when(own_slice > other_slice, RIGHT)
        .otherwise(ALONE)
    )
    return (
        shiftleft(
            xxhash64(
                bucket, least(own_slice, other_slice), greatest(own_slice, other_slice)
            ),
            2,
        )
        + side
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], min_bytes: int = 0
) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile is split across batches."""
    buffered, n_bytes = [], 0
    for batch in batches:
        tile_keys = batch["tile"].to_numpy() >> 2
        n_bytes = n_bytes + batch.nbytes
        last_tile_start = (
            int(np.searchsorted(tile_keys, tile_keys[-1]))
            if n_bytes >= min_bytes
            else 0
        )
        if last_tile_start:
            yield pa.Table.from_batches(
                [*buffered, batch[:last_tile_start]]
            ).combine_chunks()
            buffered, n_bytes = [], 0
        buffered.append(batch[last_tile_start:])
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()
