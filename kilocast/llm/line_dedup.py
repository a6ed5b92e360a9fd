"""Exact and fuzzy line-level deduplication across a corpus.

Normalised lines are shuffled as digests and sketches. Exact duplicates are detected by digest, and near duplicates are
blocked on shared anchors. Text is fetched for edit distance verification only for lines in a candidate pair.
"""

import contextlib
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    length,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest, xxh64_intdigest

from kilocast.llm.arrays import (
    balanced_ranges,
    build_binary_array,
    build_list_array,
    flatten_strings,
    lengths_to_offsets,
    warm_up_allocator,
    concat_ranges,
)
from kilocast.llm.components import component_minimum, union_pairs
from kilocast.llm.edit_distance import batch_within_edit_distance
from kilocast.llm.fingerprints import (
    MAX_PAIRS_PER_BATCH,
    assign_tiles,
    iter_pair_indices,
    map_tiles,
)
from kilocast.llm.frames import (
    add_computed_columns,
    join_lookup,
    document_key,
    prefilter_by_bitmap,
    sanitize_text,
    temp_column_name,
)
from kilocast.llm.line_sketches import (
    HASH_BITS,
    MAX_LINES,
    SIGNATURE_BYTES,
    CircularLineBuffer,
    compute_anchors,
    count_matching_minhashes,
    edit_distance_lower_bound,
    minhash_signatures,
    char_count_bitmaps,
)
from kilocast.runtime import materialize_columnar, materialize_result, cached_row_count

# A task holds two slices at a time. A long line counts as one row for every ``CHARS_PER_ROW`` characters.
SLICE_ROWS = 1 << 18
SLICE_ROWS_WITH_TEXT = 2048
CHARS_PER_ROW = 4096
SAMPLES_PER_SLICE = 256
SKETCHES_PER_BATCH = 50_000
SKETCH_BYTES = 1 << 20
CHARS_PER_BATCH = 1 << 19

# Edit distance checks are vectorised, so a task batches small tiles until they reach this size.
VERIFY_BATCH_BYTES = 8 << 20

# Each task caches line digests to avoid sketching a line twice. The cache is cleared when it exceeds this size.
LINE_CACHE_SIZE = 100_000

# Anchors are shuffled in several passes, which bounds disk usage without changing the result.
LINES_WORTH_A_PASS = 200_000
MAX_PASSES = 5
MIN_LINES_PER_TASK = 200_000

# Text is also shuffled in passes. Each moves this multiple of the candidate lines' total size, or more if that is small.
COPIES_PER_PASS = 2
BYTES_WORTH_A_PASS = 512 << 20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A broadcast line reference takes at most about 100 bytes, including its share of the document key.
MAX_BROADCAST_LINES = 1_000_000

_ASCII_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord("0" if chr(b).isdigit() else " ")
    for b in range(256)
)

# One record per line and anchor. ``meeting`` is the anchor key: the anchor hash with its scale index in the high bits.
_MEMBER_DTYPE = np.dtype(
    [
        ("meeting", "<i8"),
        ("key", "<i8"),
        ("length", "<i4"),
        ("signature", "<u8", SIGNATURE_BYTES // 8),
    ]
)

# Every pass reads the sketches of the whole corpus, so they are stored in blocks of many lines. A block contains
# headers (``heads``: one member record without an anchor per line and scale) and a ``sample`` of the anchor keys. Its
# anchors, with their header index in the high bits, are sharded across these fields so a pass reads only its own shards.
_ANCHOR_COLUMNS = [f"anchors_{shard_idx}" for shard_idx in range(MAX_PASSES)]

# A candidate line's sketches are packed into one binary value, which Spark shuffles far faster than nested lists. Each
# row holds 64-bit integers: the line length, a signature, and ``n_anchors`` anchor keys of that scale, padded with -1.
_LENGTH = 0
_SIGNATURE = slice(1, 1 + SIGNATURE_BYTES // 8)
_MEETINGS = slice(1 + SIGNATURE_BYTES // 8, None)

PairFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


class WindowScale(NamedTuple):
    """Window widths for pairs whose longer line has at least ``min_chars`` characters.

    The first scale doesn't use ``signature_width``, as its signatures count single characters.
    """

    min_chars: int
    anchor_width: int
    signature_width: int


@dataclass(frozen=True)
class LineMatchSettings:
    """Similarity threshold and candidate generation settings for matching normalised lines.

    Two lines are duplicates if their edit similarity, 1 - distance / longer length, is at least ``min_similarity``.
    On the first of the ``scales`` every window is an anchor. This finds all duplicates, because editing a fifth of a
    line leaves some five-character window intact. On the other scales a line has ``n_anchors`` anchors, and candidate
    pairs must share an anchor and ``min_equal_minima`` MinHash values. This can miss a duplicate whose edits affect most
    windows. The defaults suit a similarity of 0.8 or more; below that, use narrower windows and a lower ``min_equal_minima``.
    """

    min_similarity: float = 0.8
    n_anchors: int = 16
    min_equal_minima: int = 20
    scales: tuple[WindowScale, ...] = (
        WindowScale(0, 5, 3),
        WindowScale(32, 7, 4),
        WindowScale(64, 10, 4),
        WindowScale(160, 12, 5),
        WindowScale(800, 14, 7),
    )

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for each pair, given the length of its longer line."""
        return np.round((1 - self.min_similarity) * lengths, 9).astype(np.int64)

    def scale_numbers(self, lengths: np.ndarray) -> np.ndarray:
        """Return the scale index for each pair, given the length of its longer line."""
        return np.searchsorted(
            [scale.min_chars for scale in self.scales[1:]], lengths, side="right"
        )

    def by_scale(self, lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (scale index, line indices) batches, covering each line's own scale and those of any longer duplicates."""
        min_scales = self.scale_numbers(lengths)
        max_scales = self.scale_numbers((lengths + 1) / self.min_similarity)
        for scale_idx in range(len(self.scales)):
            line_indices = np.flatnonzero(
                (min_scales <= scale_idx) & (scale_idx <= max_scales)
            )
            for start, end in balanced_ranges(
                lengths[line_indices] + 1, CHARS_PER_BATCH
            ):
                yield scale_idx, line_indices[start:end]

    def signatures_and_anchors(
        self, lines: Sequence[str], scale_idx: int
    ) -> tuple[np.ndarray, pa.Array]:
        """Compute signatures and anchors on one scale. The first uses character counts, which give no false negatives."""
        scale = self.scales[scale_idx]
        line_buffer = CircularLineBuffer(
            lines, max(scale.anchor_width, scale.signature_width)
        )
        signatures = (
            minhash_signatures(line_buffer, scale.signature_width)
            if scale_idx
            else char_count_bitmaps(lines)
        )
        return signatures, compute_anchors(
            line_buffer, scale.anchor_width, self.n_anchors if scale_idx else None
        )

    def sketches(
        self, lines: Sequence[str], scale_idx: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sketch rows for one scale and the line index of each row."""
        (signatures, anchors), n = (
            self.signatures_and_anchors(lines, scale_idx),
            self.n_anchors,
        )
        counts = np.diff(anchors.offsets.to_numpy())
        n_rows = (counts + n - 1) // n
        line_indices = np.repeat(np.arange(len(lines)), n_rows)
        anchor_keys = np.full(n_rows.sum() * n, -1)
        anchor_keys[concat_ranges(lengths_to_offsets(n_rows)[:-1] * n, counts)] = (
            anchors.values.to_numpy() | scale_idx << HASH_BITS
        )
        headers = np.column_stack(
            [[len(line) for line in lines], signatures.view(np.int64)]
        )
        return (
            np.hstack([headers[line_indices], anchor_keys.reshape(-1, n)]),
            line_indices,
        )

    def unpacked(self, sketches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack binary sketches into rows and the line index of each row."""
        (data, offsets), width = (
            flatten_strings(sketches),
            _MEETINGS.start + self.n_anchors,
        )
        return data.view("<i8").reshape(-1, width), np.repeat(
            np.arange(len(sketches)), np.diff(offsets) // (8 * width)
        )

    def candidates(
        self,
        groups: np.ndarray,
        scales: np.ndarray,
        lengths: np.ndarray,
        signatures: np.ndarray,
        pair_filter: PairFilter,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs that pass ``pair_filter``. Lines must be sorted by group ID, then length.

        A pair that shares anchors on two scales is only considered on the scale of its longer line.
        """
        max_edits, indices, signatures = (
            self.budgets(lengths),
            np.arange(len(lengths)),
            signatures.T.copy(),
        )
        sort_keys = groups << 32 | lengths
        min_left = np.searchsorted(sort_keys, sort_keys - max_edits)
        on_own_scale = self.scale_numbers(lengths) == scales
        signature_checks = [
            (
                scales == 0,
                lambda left, right: edit_distance_lower_bound(signatures, left, right)
                <= max_edits[right],
            ),
            (
                scales > 0,
                lambda left, right: count_matching_minhashes(signatures, left, right)
                >= self.min_equal_minima,
            ),
        ]
        buffered_pairs, n_buffered = [], 0
        for scale_mask, check in signature_checks:
            for left, right in iter_pair_indices(
                np.where(scale_mask & on_own_scale, min_left, indices)
            ):
                if (is_candidate := check(left, right)).any():
                    is_candidate &= pair_filter(left, right)
                    coords = np.unravel_index(
                        np.flatnonzero(is_candidate), is_candidate.shape
                    )
                    left, right = left.ravel()[coords[-1]], right.ravel()[coords[0]]
                    in_range = (min_left[right] <= left) & (left < right)
                    buffered_pairs.append((left[in_range], right[in_range]))
                    n_buffered += np.count_nonzero(in_range) + 1
                if n_buffered >= MAX_PAIRS_PER_BATCH:
                    yield tuple(map(np.concatenate, zip(*buffered_pairs)))
                    buffered_pairs, n_buffered = [], 0
        if buffered_pairs:
            yield tuple(map(np.concatenate, zip(*buffered_pairs)))


def dedup_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    match: LineMatchSettings = LineMatchSettings(),
) -> DataFrame:
    """Keep one occurrence per connected component of duplicate lines, and add ``n_lines`` and ``n_removed``.

    Lines are split on ``\\n`` and compared in lower case, without punctuation and with all digits replaced by 0. The
    first occurrence in the document with the smallest id is kept unchanged; null ids sort last. Lines without letters
    are always kept. Every row is returned: text with all its lines removed becomes empty, and null text stays null,
    with zero lines. Rows with the same id and text are treated as one document and get the same result.
    """
    texts = docs.select(
        document_key(id_col, text_col).alias("document"),
        sanitize_text(text_col).alias("text"),
    )
    duplicates = materialize_result(
        docs.sparkSession, lambda: _find_duplicate_lines(texts, match)
    )
    key_col, removed_col, lines_col = (
        temp_column_name(docs, name) for name in ("document", "gone", "parts")
    )
    removals = _collect_line_numbers(duplicates).toDF(key_col, removed_col)
    removals = (
        broadcast(removals)
        if cached_row_count(duplicates) <= MAX_BROADCAST_LINES
        else removals
    )
    joined = docs.withColumn(key_col, document_key(id_col, text_col)).join(
        removals, key_col, "left"
    )
    joined = joined.withColumn(lines_col, split(col(text_col).cast("string"), "\n"))
    n_lines = array_size(lines_col)
    retained_lines = transform(
        array_except(sequence(lit(0), n_lines - 1), col(removed_col)),
        lambda i: col(lines_col)[i],
    )
    output_columns = {
        text_col: when(col(removed_col).isNull(), col(text_col)).otherwise(
            array_join(retained_lines, "\n")
        ),
        "n_lines": coalesce(n_lines, lit(0)).cast("long"),
        "n_removed": coalesce(array_size(removed_col), lit(0)).cast("long"),
    }
    return joined.withColumns(output_columns).drop(key_col, removed_col, lines_col)


def sketch_lines(
    texts: DataFrame, match: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Return ``document``, ``line_no`` and the digest ``key`` for each line of ``text`` that contains a letter.

    Some rows also hold a block of ``sketches`` for many lines. Every distinct line is in at least one block.
    """
    step = _sampling_interval()
    lines_per_block = MAX_LINES // len(match.scales)

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        warm_up_allocator()
        seen = set()
        for batch in batches:
            lines = pc.split_pattern(batch, "\n")
            normalised_lines = (
                normalised(lines.flatten())
                .cast(pa.large_binary())
                .to_numpy(False)
                .tolist()
            )
            keys, new_indices = [
                xxh3_128_digest(line) if line.strip(b"0 ") else None
                for line in normalised_lines
            ], []
            for i, key in enumerate(keys):
                if key and key not in seen:
                    seen.add(key)
                    new_indices.append(i)
            if len(seen) > LINE_CACHE_SIZE:
                seen.clear()
            chunks = [
                new_indices[start : start + lines_per_block]
                for start in range(0, max(1, len(new_indices)), lines_per_block)
            ]
            blocks = [
                _build_sketch_block(
                    [normalised_lines[i].decode() for i in chunk],
                    [keys[i] for i in chunk],
                    match,
                    step,
                )
                for chunk in chunks
            ]
            has_block = np.zeros(len(keys), bool)
            has_block[new_indices[::lines_per_block]] = True
            sketches = pa.concat_arrays(blocks).take(
                pa.array(np.cumsum(has_block) - 1, mask=~has_block)
            )
            line_structs = pa.StructArray.from_arrays(
                [pa.array(keys, pa.binary()), sketches], ["key", "sketches"]
            )
            yield (
                pa.ListArray.from_arrays(
                    lengths_to_offsets(lines.value_lengths().to_numpy()), line_structs
                ),
            )

    block_fields = ", ".join(
        [
            "heads: binary",
            "sample: array<long>",
            *(f"{name}: binary" for name in _ANCHOR_COLUMNS),
        ]
    )
    schema = f"lines array<struct<key: binary, sketches: struct<{block_fields}>>>"
    sketched = add_computed_columns(
        texts, col("text"), sketch_batches, schema, SKETCH_BYTES
    )
    lines = sketched.select(
        "document", posexplode_outer("lines").alias("line_no", "line")
    )
    return lines.select("document", "line_no", "line.*").filter(col("key").isNotNull())


def normalised(lines: pa.Array) -> pa.Array:
    """Normalise each line to lower-case words separated by single spaces, with every digit replaced by 0."""
    data, offsets = flatten_strings(
        pc.replace_substring_regex(pc.utf8_lower(lines), r"[^\x00-\x7F\pL\pM]+", " ")
    )
    data = np.frombuffer(data.tobytes().translate(_ASCII_NORMALIZATION_TABLE), np.uint8)
    is_space = data == ord(" ")
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
    collapsed = build_binary_array(
        np.delete(data, extra_spaces), offsets - np.searchsorted(extra_spaces, offsets)
    )
    return pc.ascii_trim(collapsed.view(pa.large_string()), " ")


def _sampling_interval() -> int:
    """Return the anchor key sampling interval for detecting skewed buckets. It only affects how work is partitioned."""
    return max(1, SLICE_ROWS // SAMPLES_PER_SLICE)


def _build_sketch_block(
    lines: Sequence[str], keys: Sequence[bytes], match: LineMatchSettings, step: int
) -> pa.Array:
    """Pack the lines' sketches into one struct. Each header's key equals Spark's ``xxhash64`` of the line's digest."""
    lengths = np.fromiter(map(len, lines), np.int32, len(lines))
    hashes = np.array([xxh64_intdigest(key, 42) for key in keys], np.uint64).view(
        np.int64
    )
    batches = list(match.by_scale(lengths))
    headers = np.empty(
        sum(len(line_indices) for _, line_indices in batches), _MEMBER_DTYPE
    )
    shards = [[] for _ in _ANCHOR_COLUMNS]
    start = 0
    sample = [np.empty(0, np.int64)]
    for scale_idx, line_indices in batches:
        signatures, anchors = match.signatures_and_anchors(
            [lines[i] for i in line_indices.tolist()], scale_idx
        )
        batch_headers = headers[start : start + len(line_indices)]
        anchor_hashes = anchors.values.to_numpy()
        batch_headers["meeting"], batch_headers["signature"] = (
            scale_idx << HASH_BITS,
            signatures,
        )
        batch_headers["key"], batch_headers["length"] = (
            hashes[line_indices],
            lengths[line_indices],
        )
        entries = (
            np.repeat(
                (start + np.arange(len(batch_headers))) << HASH_BITS,
                np.diff(anchors.offsets.to_numpy()),
            )
            | anchor_hashes
        )
        anchor_keys = anchor_hashes | scale_idx << HASH_BITS
        start = start + len(batch_headers)
        shard_ids = _bucket_ids(anchor_keys, len(shards))
        for i, shard in enumerate(shards):
            shard.append(entries.compress(shard_ids == i))
        sample.append(anchor_keys[batch_headers["key"][0] % step :: step])
    sample = np.concatenate(sample)
    fields = [
        pa.array([headers.tobytes()]),
        build_list_array(sample, np.array([0, len(sample)])),
    ]
    fields += [pa.array([b"".join(shard)]) for shard in shards]
    return pa.StructArray.from_arrays(fields, ["heads", "sample", *_ANCHOR_COLUMNS])


def _pack_sketches(lines: Sequence[str], match: LineMatchSettings) -> pa.Array:
    """Pack each line's sketches for all of its scales into one binary value."""
    batches = []
    for scale_idx, batch_indices in match.by_scale(
        np.fromiter(map(len, lines), np.int32, len(lines))
    ):
        rows, line_indices = match.sketches(
            [lines[i] for i in batch_indices.tolist()], scale_idx
        )
        batches.append((rows, batch_indices[line_indices]))
    rows, line_indices = map(np.concatenate, zip(*batches))
    sorted_rows = rows.take(np.argsort(line_indices, kind="stable"), axis=0).view(
        np.uint8
    )
    return build_binary_array(
        sorted_rows.ravel(),
        lengths_to_offsets(np.bincount(line_indices)) * sorted_rows.shape[1],
    ).cast(pa.binary())


@contextlib.contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def _find_duplicate_lines(texts: DataFrame, match: LineMatchSettings) -> DataFrame:
    """Return ``document`` and ``line_no`` for every occurrence except the first in each duplicate group."""
    spark = texts.sparkSession
    location = struct("document", "line_no")
    with _eager_shuffle_cleanup(spark):
        occurrences_and_groups = materialize_result(
            spark, lambda: _find_occurrences_and_groups(texts, match)
        )
        occurrences = occurrences_and_groups.filter(col("key").isNotNull()).select(
            "document", "line_no", "key"
        )
        aggregations = F.min(location).alias("value"), count("*").alias("n_places")
        distinct_lines = materialize_columnar(
            occurrences.groupBy("key").agg(*aggregations)
        )
        candidate_groups = occurrences_and_groups.filter(
            col("hash").isNotNull()
        ).select("hash", "groups")
        candidates = distinct_lines.select(
            "key", "value.*", xxhash64("key").alias("hash")
        ).join(candidate_groups, "hash")
        edges = materialize_result(
            spark,
            lambda: _verify_candidates(
                _attach_candidate_text(candidates, texts, match), match
            ),
        )

    min_locations = component_minimum(edges, distinct_lines).union(
        distinct_lines.filter(col("n_places") > 1).select("key", "value")
    )
    first_occurrences = materialize_columnar(
        min_locations.groupBy("key").agg(F.min("value").alias("keeper"))
    )
    return (
        join_lookup(occurrences, col("key"), first_occurrences)
        .filter(location != col("keeper"))
        .select("document", "line_no")
    )


def _collect_line_numbers(occurrences: DataFrame) -> DataFrame:
    """Collect each document's line numbers into an array, whose size is bounded by the document's line count."""
    return occurrences.groupBy("document").agg(collect_set("line_no").alias("line_nos"))


def _find_occurrences_and_groups(
    texts: DataFrame, match: LineMatchSettings
) -> DataFrame:
    """Union the location and ``key`` of each possible duplicate with the ``hash`` and ``groups`` of each candidate.

    A candidate is a line in a candidate pair. Sketches are dropped so they can be freed before any text is shuffled.
    """
    sketched = materialize_columnar(sketch_lines(texts, match))
    candidate_groups = materialize_result(
        texts.sparkSession, lambda: _find_candidate_groups(sketched, match)
    )
    occurrences = sketched.drop("sketches").withColumn("hash", xxhash64("key"))
    possible_duplicates = (
        occurrences.groupBy("hash")
        .count()
        .filter("count > 1")
        .select("hash")
        .union(candidate_groups.select("hash"))
    )
    return (
        prefilter_by_bitmap(occurrences, possible_duplicates, "hash")
        .drop("hash")
        .unionByName(candidate_groups, allowMissingColumns=True)
    )


def _find_candidate_groups(lines: DataFrame, match: LineMatchSettings) -> DataFrame:
    """Return the ``groups`` for each line's digest ``hash``: sets of lines connected by candidate pairs on one anchor.

    Anchors are hash-partitioned into buckets of half a slice and shuffled in packed batches, as one row per anchor would
    cost far more than the comparisons. A group's ID (``name``) is derived from its scale and members, so a group found
    on several anchors is listed once, with the smallest anchor.
    """
    n_lines = cached_row_count(lines)
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    n_passes = min(MAX_PASSES, max(1, math.ceil(n_lines / LINES_WORTH_A_PASS)))
    n_tasks = max(
        min(parallelism, math.ceil(n_lines * match.n_anchors / SLICE_ROWS)),
        n_lines // MIN_LINES_PER_TASK + 1,
    )
    n_buckets = max(
        8 * parallelism * n_passes, 2 * n_lines * match.n_anchors / SLICE_ROWS
    )
    # Round up to a multiple of the shard count so that each bucket falls within a single shard.
    n_buckets = len(_ANCHOR_COLUMNS) * math.ceil(n_buckets / len(_ANCHOR_COLUMNS))

    sampled = lines.select(explode("sketches.sample").alias("meeting"))
    n_slices = ceil(count("*") * _sampling_interval() / SLICE_ROWS).alias("n_slices")
    bucket_sizes = sampled.groupBy((col("meeting") % n_buckets).alias("key")).agg(
        n_slices
    )
    skewed_buckets = materialize_columnar(bucket_sizes.filter("n_slices > 1"))

    def find_groups(tiles: pa.Table) -> pa.RecordBatch:
        data, offsets = flatten_strings(tiles["members"].combine_chunks())
        tile_buffers = np.split(
            data, offsets[np.flatnonzero(np.diff(tiles["tile"].to_numpy() >> 2)) + 1]
        )
        columns = zip(
            *(
                _find_groups_in_tile(buffer.view(_MEMBER_DTYPE), match)
                for buffer in tile_buffers
            )
        )
        return pa.record_batch(
            list(map(np.concatenate, columns)), ["hash", "name", "meeting"]
        )

    pass_results = []
    for pass_idx in range(n_passes):
        blocks = lines.select(
            *[
                f"sketches.{name}"
                for name in ("heads", *_ANCHOR_COLUMNS[pass_idx::n_passes])
            ]
        )
        blocks = blocks.filter(col("heads").isNotNull()).coalesce(n_tasks)
        bucketed = blocks.mapInArrow(
            lambda batches: _group_members_by_bucket(batches, n_buckets),
            "bucket long, members binary",
        )
        tiled = assign_tiles(bucketed, skewed_buckets, "members").select(
            "tile", "members"
        )
        groups = map_tiles(
            tiled, find_groups, "hash long, name long, meeting long", n_tasks
        )
        pass_results.append(materialize_columnar(groups))
    groups = reduce(DataFrame.union, pass_results).repartition("hash")
    groups = groups.groupBy("hash", "name").agg(F.min("meeting").alias("meeting"))
    return groups.groupBy("hash").agg(
        collect_list(struct("name", "meeting")).alias("groups")
    )


def _run_ids(values: np.ndarray) -> np.ndarray:
    """Label each element with the index of its run of consecutive equal values."""
    return np.cumsum(np.diff(values, prepend=values[:1]) != 0)


def _group_members_by_bucket(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Expand batches of sketch blocks (``heads``, then anchor shards) into packed ``members`` for each ``bucket``."""

    def pack_buckets(blocks: pa.RecordBatch) -> pa.RecordBatch:
        (headers, starts), shards = flatten_strings(blocks["heads"]), [
            flatten_strings(shard) for shard in blocks.columns[1:]
        ]
        headers, starts = (
            headers.view(_MEMBER_DTYPE),
            starts[:-1] // _MEMBER_DTYPE.itemsize,
        )
        entries = np.concatenate([data for data, _ in shards]).view("<i8")
        header_indices = np.concatenate(
            [np.repeat(starts, np.diff(offsets) // 8) for _, offsets in shards]
        )
        header_indices += entries >> HASH_BITS & MAX_LINES - 1
        anchor_keys = (
            headers["meeting"].copy()[header_indices] | entries & (1 << HASH_BITS) - 1
        )
        buckets = _bucket_ids(anchor_keys, n_buckets)
        order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
        sizes = np.bincount(buckets)
        members = headers.take(header_indices[order])
        nonempty_buckets = np.flatnonzero(sizes)
        members["meeting"] = anchor_keys[order]
        data = build_binary_array(
            members.view(np.uint8),
            lengths_to_offsets(sizes[nonempty_buckets]) * _MEMBER_DTYPE.itemsize,
        )
        return pa.record_batch(
            {"bucket": nonempty_buckets, "members": data.cast(pa.binary())}
        )

    warm_up_allocator()
    for batch in batches:
        n_headers = (
            pc.binary_length(batch["heads"]).to_numpy() // _MEMBER_DTYPE.itemsize
        )
        yield from (
            pack_buckets(batch[start:end])
            for start, end in balanced_ranges(n_headers, SKETCHES_PER_BATCH)
        )


def _bucket_ids(anchor_keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Compute ``anchor_keys % n_buckets`` using floor division, which is several times faster than ``%`` in NumPy."""
    multiples = anchor_keys // n_buckets
    multiples *= n_buckets
    return np.subtract(anchor_keys, multiples, out=multiples)


def _find_groups_in_tile(
    members: np.ndarray, match: LineMatchSettings
) -> list[np.ndarray]:
    """Return the line key, group ID and anchor key of each member that is in a candidate pair."""
    anchor_keys = members["meeting"].copy()
    order = np.argsort(anchor_keys)
    groups = _run_ids(anchor_keys[order])
    shared_indices = np.flatnonzero(np.bincount(groups)[groups] > 1)
    order = order[shared_indices]
    groups = groups[shared_indices]
    keys, lengths = members["key"].copy()[order], members["length"].copy()[order]
    # Fill the bits unused by group and length with the key, so the same sort also makes a line's duplicates adjacent.
    sort_keys = groups << int(lengths.max(initial=0)).bit_length() | lengths
    n_free_bits = 63 - int(sort_keys.max(initial=0)).bit_length()
    length_order = np.argsort(sort_keys << n_free_bits | keys & (1 << n_free_bits) - 1)
    is_distinct = (np.diff(groups, prepend=-1) != 0) | (
        np.diff(keys[length_order], prepend=0) != 0
    )
    members, groups = (
        members.take(order[length_order[is_distinct]]),
        groups[is_distinct],
    )

    keys, scales = members["key"], members["meeting"] >> HASH_BITS
    roots = np.arange(len(keys))
    key_sums = np.zeros(len(keys), np.int64)

    def in_different_components(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return roots[left] != roots[right]

    for left, right in match.candidates(
        groups, scales, members["length"], members["signature"], in_different_components
    ):
        union_pairs(roots, left, right)
    np.add.at(key_sums, roots, keys.copy())
    is_candidate = np.bincount(roots)[roots] > 1
    return [
        column[is_candidate]
        for column in (keys, key_sums[roots] + scales, members["meeting"])
    ]


def _attach_candidate_text(
    candidates: DataFrame, texts: DataFrame, match: LineMatchSettings
) -> DataFrame:
    """Replace each candidate's location with its normalised ``line`` and sketches, and materialize the result."""

    def normalise_and_sketch(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        warm_up_allocator()
        for lines in map(normalised, batches):
            yield lines, pc.utf8_length(lines), _pack_sketches(
                lines.to_numpy(False), match
            )

    # The hash is the first join key because Spark sorts numbers far faster than structs.
    location_hash = xxhash64("document", "line_no")
    join_keys = ["place", "document", "line_no"]
    candidates = materialize_columnar(
        candidates.withColumn("place", location_hash).select(
            *join_keys, "key", "groups"
        )
    )
    lines = texts.select(
        "document", posexplode_outer(split("text", "\n")).alias("line_no", "line")
    )
    prefiltered = prefilter_by_bitmap(
        lines.withColumn("place", location_hash), candidates, "place"
    )
    joined = (
        candidates.hint("merge")
        .join(prefiltered, join_keys)
        .dropDuplicates(join_keys)
        .drop(*join_keys)
    )
    schema = "line string, length int, sketches binary"
    return materialize_columnar(
        add_computed_columns(
            joined, col("line"), normalise_and_sketch, schema, SKETCH_BYTES
        )
    )


def _earlier_anchor_masks(
    groups: np.ndarray, line_indices: np.ndarray, earlier_anchors: np.ndarray
) -> np.ndarray:
    """Return a bitmask per line marking which of its group's 64 most frequent ``earlier_anchors`` it contains."""
    entries = (
        groups[line_indices] << 32
        | pa.array(earlier_anchors).dictionary_encode().indices.to_numpy()
    )
    unique_entries, inverse, counts = np.unique(
        entries, return_inverse=True, return_counts=True
    )
    entry_groups = unique_entries >> 32
    ranks = np.empty(len(unique_entries), np.uint64)
    ranks[np.lexsort((-counts, entry_groups))] = np.arange(
        len(entry_groups)
    ) - np.searchsorted(entry_groups, entry_groups)
    masks = np.zeros(len(groups), np.uint64)
    np.bitwise_or.at(
        masks, line_indices, np.where(ranks < 64, 1 << ranks % 64, 0)[inverse]
    )
    return masks


def _build_spanning_forest(tiles: pa.Table, match: LineMatchSettings) -> pa.RecordBatch:
    """Return the edges of a spanning forest over the duplicate lines in each tile.

    Pairs that are already connected are skipped. So are pairs known to share a smaller anchor than their group's, as
    they are verified in that anchor's group.
    """
    groups = _run_ids(tiles["tile"].to_numpy() >> 2)
    (rows,) = (
        tiles.take(np.lexsort((tiles["length"].to_numpy(), groups)))
        .combine_chunks()
        .to_batches()
    )
    lines = rows["line"].to_numpy(False).tolist()
    lengths = rows["length"].to_numpy()
    group_anchors = rows["meeting"].to_numpy()
    roots = np.arange(len(lines))
    max_edits = match.budgets(lengths)
    scales = group_anchors >> HASH_BITS
    tile_sides = (rows["tile"].to_numpy() & 3).astype(np.uint8)

    sketches, line_indices = match.unpacked(rows["sketches"])
    on_scale = sketches[:, _MEETINGS.start] >> HASH_BITS == scales[line_indices]
    sketches = sketches[on_scale]
    line_indices = line_indices[on_scale]
    signatures = np.zeros((len(lines), SIGNATURE_BYTES // 8), "<u8")
    signatures[line_indices], anchor_keys = (
        sketches[:, _SIGNATURE].view(np.uint64),
        sketches[:, _MEETINGS],
    )
    is_earlier = (anchor_keys >= 0) & (anchor_keys < group_anchors[line_indices, None])
    earlier_masks = _earlier_anchor_masks(
        groups, np.repeat(line_indices, is_earlier.sum(axis=1)), anchor_keys[is_earlier]
    )

    def needs_verification(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_first_comparison = (earlier_masks[left] & earlier_masks[right] == 0) & (
            tile_sides[left] & tile_sides[right] == 0
        )
        return is_first_comparison & (roots[left] != roots[right])

    for left, right in match.candidates(
        groups, scales, lengths, signatures, needs_verification
    ):
        # Verify each line's nearest candidates first, which connects a duplicate group in about one check per line.
        pending = np.argsort((right << 32) - left)
        checks_per_line = 1
        while len(pending := pending[roots[left[pending]] != roots[right[pending]]]):
            in_batch = (
                np.arange(len(pending))
                - np.searchsorted(right[pending], right[pending])
                < checks_per_line
            )
            a, b, pending = (
                left[pending[in_batch]],
                right[pending[in_batch]],
                pending[~in_batch],
            )
            pairs = [(lines[x], lines[y]) for x, y in zip(a.tolist(), b.tolist())]
            is_match = batch_within_edit_distance(
                pairs, max_edits[b], likely=checks_per_line == 1
            )
            checks_per_line = 2 * checks_per_line
            union_pairs(roots, a[is_match], b[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"a": rows["key"].take(non_roots), "b": rows["key"].take(roots[non_roots])}
    )


def _verify_candidates(candidates: DataFrame, match: LineMatchSettings) -> DataFrame:
    """Return edges connecting the verified duplicates in each group. More text replication means more shuffle passes."""
    members = candidates.select("*", inline("groups")).withColumnRenamed(
        "name", "bucket"
    )
    n_bytes = F.sum(col("length") + length("sketches")).alias("n_bytes")
    n_slices = ceil(
        F.sum(ceil(col("length") / CHARS_PER_ROW)) / SLICE_ROWS_WITH_TEXT
    ).alias("n_slices")
    bucket_sizes = materialize_columnar(
        members.groupBy(col("bucket").alias("key")).agg(n_bytes, n_slices)
    )
    (candidate_bytes,), (shuffle_bytes,) = (
        candidates.agg(n_bytes).first(),
        bucket_sizes.selectExpr("sum(n_bytes * n_slices)").first(),
    )
    n_passes = (
        math.ceil(
            shuffle_bytes / max(COPIES_PER_PASS * candidate_bytes, BYTES_WORTH_A_PASS)
        )
        if shuffle_bytes
        else 1
    )

    tiled = assign_tiles(
        members, bucket_sizes.filter("n_slices > 1").drop("n_bytes"), "key"
    )
    columns = "tile", "meeting", "key", "length", "line", "sketches"
    pass_results = []
    for pass_idx in range(n_passes):
        pass_tiles = tiled.filter(
            pmod(shiftright("tile", 2), lit(n_passes)) == pass_idx
        ).select(*columns)
        edges = map_tiles(
            pass_tiles,
            lambda tiles: _build_spanning_forest(tiles, match),
            "a binary, b binary",
            min_bytes=VERIFY_BATCH_BYTES,
        )
        pass_results.append(materialize_columnar(edges))
    return reduce(DataFrame.union, pass_results).distinct()
