"""Near-duplicate detection using SimHash with pigeonring filtering (Qin and Xiao, 2018).

Fingerprints are split into ``max_bits + 1`` segments arranged in a ring. If two fingerprints are within Hamming
distance ``max_bits``, there is a start segment from which every chain of consecutive segments stays within its
proportional threshold: distance 0 for the first segment, 1 for the first two, 2 for the first three, and so on. The
shuffle key enforces the thresholds for the leading segments, longer chains prune candidate pairs within each task, and
only the remaining pairs get a full Hamming distance check. Larger inputs use more key segments to keep buckets small.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from kilocast.llm.components import component_minimum, union_pairs
from kilocast.llm.fingerprints import (
    FINGERPRINT_BITS,
    TileBatch,
    compare_in_tiles,
    majority_bits,
    segment_masks,
    explode_masks,
)
from kilocast.llm.frames import (
    add_computed_columns,
    join_lookup,
    document_key,
    sanitize_text,
    temp_column_name,
)
from kilocast.runtime import materialize_columnar, materialize_result, cached_row_count

SHINGLE_SEED = 42
SLICE_ROWS = 2048

# Candidate shuffle key lengths in segments, and the cost of shuffling one row, measured in comparisons.
KEY_SEGMENT_COUNTS = range(2, 6)
COMPARISONS_PER_ROW = 64


def add_fingerprints(
    docs: DataFrame, text_col: str = "text", shingle_words: int = 4
) -> DataFrame:
    """Add a SimHash ``fingerprint`` (signed long): the bitwise majority of the XXH64 hashes of a text's word shingles.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts. A text shorter
    than ``shingle_words`` is treated as one shingle. Null texts and texts with no words get fingerprint 0.
    """

    def hash_shingles(text: bytes) -> np.ndarray:
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        return np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
            np.uint64,
        )

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in batches:
            text_hashes = [
                hash_shingles(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
            yield (
                majority_bits(
                    np.concatenate(text_hashes),
                    np.array([len(hashes) for hashes in text_hashes]),
                ),
            )

    return add_computed_columns(
        docs, sanitize_text(text_col), compute_fingerprints, "fingerprint long"
    )


def chain_masks(max_bits: int, key_segments: int) -> list[tuple[int, int]]:
    """Return ``(start segment, mask)`` pairs for bucketing fingerprints.

    Two fingerprints with a viable chain match under at least one mask for its start segment. The chain's first
    ``key_segments`` segments differ in at most ``key_segments - 1`` bits, so at most that many half-segments differ.
    Each mask excludes one combination of half-segments allowed by the distance thresholds.
    """
    n_segments = max_bits + 1
    halves = segment_masks(2 * (max_bits + 1))
    key_length = min(key_segments, n_segments)
    exclusions = [
        excluded
        for excluded in combinations(range(2 * key_length), key_length - 1)
        if all(half // 2 > i for i, half in enumerate(excluded))
    ]
    return [
        (
            start,
            sum(
                halves[(2 * start + half) % len(halves)]
                for half in range(2 * key_length)
                if half not in excluded
            ),
        )
        for start in range(n_segments)
        for excluded in exclusions
    ]


def choose_key_segments(n_fingerprints: int, max_bits: int) -> int:
    """Return the key length with the lowest expected cost. Longer keys mean more masks but fewer false positives."""

    def estimate_cost(key_segments: int) -> float:
        masks = chain_masks(max_bits, key_segments)
        return sum(
            COMPARISONS_PER_ROW + n_fingerprints / 2 ** (mask.bit_count() + 1)
            for _, mask in masks
        )

    return min(KEY_SEGMENT_COUNTS, key=estimate_cost)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_bits: int = 4, key_segments: int | None = None
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct ``fingerprint`` values into near-duplicate groups.

    Tasks emit spanning forests, which give the same connected components as all pairs within ``max_bits``.
    ``key_segments`` only affects performance: with ``max_bits=4``, 2 segments assign each fingerprint to 10 buckets
    (keys of about 19 bits), 3 to 25 buckets (25 bits), and 4 to 70 buckets (32 bits). By default, the fingerprints are
    counted and ``choose_key_segments`` selects the value.
    """
    if not 0 <= max_bits < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"max_bits must lie between 0 and {FINGERPRINT_BITS // 2 - 1}."
        )
    key_segments = key_segments or choose_key_segments(
        cached_row_count(fingerprints), max_bits
    )
    starts, masks = zip(*chain_masks(max_bits, key_segments))
    n_segments = max_bits + 1
    ring = segment_masks(n_segments) * 2
    chains = {
        length: np.array(
            [sum(ring[start : start + length]) for start in starts], np.uint64
        )
        for length in range(2, n_segments)
    }

    def build_spanning_forest(tiles: TileBatch) -> pa.RecordBatch:
        roots = np.arange(len(tiles.fingerprints))
        for left, right, diff_bits in tiles.pairs():
            for length, chain in chains.items():
                chain_distance = np.bitwise_count(
                    diff_bits & chain[tiles.mask_numbers[left]]
                )
                is_viable = chain_distance <= length * max_bits // n_segments
                left = left[is_viable]
                right = right[is_viable]
                diff_bits = diff_bits[is_viable]
            is_match = np.bitwise_count(diff_bits) <= max_bits
            union_pairs(roots, left[is_match], right[is_match])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        signed_fingerprints = tiles.fingerprints.view(np.int64)
        return pa.record_batch(
            {
                "a": signed_fingerprints[non_roots],
                "b": signed_fingerprints[roots[non_roots]],
            }
        )

    bucket_rows = explode_masks(fingerprints.select("fingerprint"), masks)
    return compare_in_tiles(
        bucket_rows, masks, build_spanning_forest, "a long, b long", SLICE_ROWS
    ).distinct()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    key_segments: int | None = None,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are near-duplicates if their fingerprints differ in at most ``max_bits`` bits. Null texts and texts with
    no words are duplicates of each other. Duplicate input rows are preserved, and null ids sort last.
    """
    rows = _add_group_representative(
        docs, id_col, text_col, shingle_words, max_bits, key_segments
    )
    return rows.select(
        col("document.id").alias(id_col),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    key_segments: int | None = None,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``near_duplicate_groups``, breaking ties by hash."""
    keep_col = temp_column_name(docs, "stays")
    key = document_key(id_col, text_col)

    def find_duplicate_keys() -> DataFrame:
        rows = _add_group_representative(
            docs, id_col, text_col, shingle_words, max_bits, key_segments
        )
        is_representative = bool_or(col("document") == col("first")).alias(keep_col)
        by_document = rows.filter("grouped").groupBy(col("document").alias("key"))
        key_counts = by_document.agg(is_representative, count("*").alias("n_rows"))
        return key_counts.filter(~col(keep_col) | (col("n_rows") > 1)).drop("n_rows")

    duplicate_keys = materialize_result(docs.sparkSession, find_duplicate_keys)
    flagged = join_lookup(docs, key, duplicate_keys)
    unique_rows = flagged.filter(col(keep_col).isNull()).drop(keep_col)
    if duplicate_keys.filter(col(keep_col)).isEmpty():
        return unique_rows
    tied_rows = (
        flagged.filter(col(keep_col))
        .drop(keep_col)
        .select(key.alias("key"), struct("*").alias("row"))
    )
    deduplicated = tied_rows.groupBy("key").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _add_group_representative(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    max_bits: int,
    key_segments: int | None,
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint``, ``grouped`` flag and group representative (``first``)."""
    texts = docs.select(
        document_key(id_col, text_col).alias("document"), col(text_col).alias("text")
    )
    df = materialize_columnar(
        add_fingerprints(texts, "text", shingle_words).drop("text")
    )
    lookup = materialize_result(
        docs.sparkSession,
        lambda: _representatives_by_fingerprint(df, max_bits, key_segments),
    )
    joined = join_lookup(df, col("fingerprint"), lookup)
    return joined.withColumns(
        {"grouped": col("first").isNotNull(), "first": coalesce("first", "document")}
    )


def _representatives_by_fingerprint(
    df: DataFrame, max_bits: int, key_segments: int | None
) -> DataFrame:
    """Map each fingerprint with exact or near duplicates to its group's representative document.

    Fingerprints are deduplicated before the search, so any number of exact duplicates becomes a single node.
    """
    by_fingerprint = df.groupBy(col("fingerprint").alias("key"))
    nodes = materialize_columnar(
        by_fingerprint.agg(F.min("document").alias("value"), count("*").alias("n_rows"))
    )

    edges = find_near_duplicate_edges(
        nodes.select(col("key").alias("fingerprint")), max_bits, key_segments
    )
    candidates = component_minimum(edges, nodes).union(
        nodes.filter(col("n_rows") > 1).select("key", "value")
    )
    return candidates.groupBy("key").agg(F.min("value").alias("first"))
