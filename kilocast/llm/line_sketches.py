"""Line sketches built from sliding character windows (shingles), which are robust to small edits.

Windows wrap around from the end of a line to its start via the line break. A line's anchors, its smallest window hashes,
serve as blocking keys. Its signature, a MinHash of narrower windows, filters out lines that merely share a phrase.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from kilocast.llm.arrays import (
    balanced_ranges,
    code_points,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)

# A signature keeps four bits of each MinHash value, so one in sixteen values matches by chance.
N_MINHASHES = 64
SIGNATURE_BYTES = N_MINHASHES // 2
HASH_BITS = 46
MAX_LINES = 1 << (64 - HASH_BITS)

# Loops that scan the same windows repeatedly process them in chunks of this size, which fit in the CPU cache.
STRIP_BYTES = 1 << 18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATION_MULTIPLIER = np.uint32(0x2C9277B5)


class CircularLineBuffer:
    """Concatenated lines, each padded with its own prefix so that windows of up to ``max_width`` can wrap around.

    Window hashes are extended incrementally from narrower ones, so requesting widths in increasing order is fastest.
    """

    def __init__(self, lines: Sequence[str], max_width: int):
        padded_lines = [
            line + (f"\n{line[:max_width]}" * max_width)[:max_width] for line in lines
        ]
        self.sizes = np.fromiter(map(len, padded_lines), np.int64, len(padded_lines))
        self.offsets = lengths_to_offsets(self.sizes)
        self._chars = code_points("".join([*padded_lines, " " * max_width]))
        self._surplus = self.offsets[1:, None] - np.arange(1, max_width)
        self._state = np.zeros(self.offsets[-1], np.uint64)
        self._width = 0

    def __len__(self) -> int:
        return len(self.sizes)

    def hashes(self, width: int) -> np.ndarray:
        """Return the window hash at each position. Positions past a line's last window repeat its first hash."""
        if width < self._width:
            self._state[:], self._width = 0, 0
        hashes = np.empty_like(self._state)
        chunk_size = STRIP_BYTES // self._state.itemsize
        for start in range(0, len(hashes), chunk_size):
            state = self._state[start : start + chunk_size]
            mixed = hashes[start : start + chunk_size]
            chars = self._chars[start : start + chunk_size + width].astype(np.uint64)
            for shift in range(self._width, width):
                state ^= chars[shift : shift + len(state)]
                state *= _HASH_MULTIPLIER
            np.right_shift(state, 29, out=mixed)
            mixed ^= state
            mixed *= _HASH_MULTIPLIER
        self._width = width
        hashes[self._surplus] = hashes[self.offsets[:-1], None]
        return hashes


def compute_anchors(
    lines: Sequence[str] | CircularLineBuffer, width: int, count: int | None
) -> pa.Array:
    """Return each line's ``count`` smallest distinct window hashes, or all if None. Supports up to ``MAX_LINES`` lines."""
    line_buffer = (
        lines
        if isinstance(lines, CircularLineBuffer)
        else CircularLineBuffer(lines, width)
    )
    hashes = line_buffer.hashes(width)
    sizes = line_buffer.sizes
    offsets = line_buffer.offsets
    line_prefixes = np.arange(len(lines), dtype=np.uint64) << HASH_BITS

    def rank_hashes(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ranked = (
            np.repeat(line_prefixes, np.diff(np.searchsorted(positions, offsets)))
            | hashes[positions] >> 64 - HASH_BITS
        )
        ranked.sort()
        ranked = np.delete(ranked, np.flatnonzero(ranked[1:] == ranked[:-1]))
        starts = np.searchsorted(ranked, line_prefixes)
        return ranked, starts, np.diff(starts, append=len(ranked)).clip(0, count)

    # Sort only hashes whose high bits are within a threshold. Fall back to a full sort for lines left with too few.
    thresholds = np.minimum(0xFFFF, (2 * (count or sizes) << 16) // sizes).astype(
        np.uint16
    )
    ranked, starts, anchor_counts = rank_hashes(
        np.flatnonzero(hashes.view("<u2")[3::4] <= np.repeat(thresholds, sizes))
    )
    if len(
        fallback_lines := np.flatnonzero(
            (anchor_counts != count) & (thresholds < 0xFFFF)
        )
    ):
        fallback_ranked, fallback_starts, fallback_counts = rank_hashes(
            concat_ranges(offsets[fallback_lines], sizes[fallback_lines])
        )
        starts[fallback_lines], anchor_counts[fallback_lines] = (
            len(ranked) + fallback_starts[fallback_lines],
            fallback_counts[fallback_lines],
        )
        ranked = np.concatenate([ranked, fallback_ranked])
    return build_list_array(
        ranked[concat_ranges(starts, anchor_counts)].view(np.int64)
        & (1 << HASH_BITS) - 1,
        lengths_to_offsets(anchor_counts),
    )


def minhash_signatures(line_buffer: CircularLineBuffer, width: int) -> np.ndarray:
    """Compute each line's 4-bit MinHash signature over ``N_MINHASHES`` permutations, stored as one word per bit plane."""
    hashes = line_buffer.hashes(width).view("<u4")[1::2]
    offsets = line_buffer.offsets
    minhashes = np.empty((N_MINHASHES, len(line_buffer)), np.uint32)
    for start, end in balanced_ranges(
        line_buffer.sizes, STRIP_BYTES // hashes.itemsize
    ):
        chunk = hashes[offsets[start] : offsets[end]].copy()
        starts = offsets[start:end] - offsets[start]
        for row in minhashes[:, start:end]:
            chunk *= _PERMUTATION_MULTIPLIER
            np.minimum.reduceat(chunk, starts, out=row)
    nibbles = (minhashes.T * _HASH_MULTIPLIER >> 60).astype(np.uint8, order="C")
    return _as_signatures(
        np.packbits(nibbles[:, None] & np.array([[1], [2], [4], [8]], np.uint8))
    )


def char_count_bitmaps(lines: Sequence[str]) -> np.ndarray:
    """Return each line's character counts as one byte per character bucket, unary-encoded and capped at eight."""
    row_offsets = np.repeat(
        np.arange(len(lines)) * SIGNATURE_BYTES, [len(line) for line in lines]
    )
    counts = np.bincount(
        row_offsets + code_points("".join(lines)) % SIGNATURE_BYTES,
        minlength=len(lines) * SIGNATURE_BYTES,
    )
    return _as_signatures(((1 << counts.clip(0, 8)) - 1).astype(np.uint8))


def count_matching_minhashes(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the matching MinHash values for each pair. ``signatures`` has one column of 64-bit words per signature."""
    mismatches = signatures[0][left] ^ signatures[0][right]
    for bit_plane in signatures[1:]:
        mismatches |= bit_plane[left] ^ bit_plane[right]
    return N_MINHASHES - np.bitwise_count(mismatches)


def edit_distance_lower_bound(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Lower-bound each pair's edit distance from its character count ``bitmaps``, as one edit flips at most two bits."""
    return (
        sum(
            (np.bitwise_count(word[left] ^ word[right]) for word in bitmaps),
            np.uint16(1),
        )
        >> 1
    )


def _as_signatures(data: np.ndarray) -> np.ndarray:
    return data.view("<u8").reshape(-1, SIGNATURE_BYTES // 8)
