"""Levenshtein distance and edit-distance threshold checks."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kilocast.llm.arrays import balanced_ranges, code_points, lengths_to_offsets

ANCHOR_CHARS = 16
PIECE_CHARS, LONG_PIECE_CHARS = 6, 16

# Above this edit budget, it is worth trying a heuristic alignment before computing the optimal one.
LARGE_BUDGET = 400

# The corresponding threshold for likely duplicates, where the heuristic pays off sooner.
MEDIUM_BUDGET = 48

# Total band width, in bits, of the pairs compared in one batch. Resolved pairs are dropped after each chunk.
MAX_BAND_BITS_PER_BATCH = 1 << 16
CHUNK_CHARS = 32

# With at least this many pairs, vectorizing character comparisons across pairs is faster than along each band.
MIN_BATCH_PAIRS = 24


def within_edit_distance(a: str, b: str, budget: int) -> bool:
    """Return whether the Levenshtein distance is at most ``budget``. Cheap bounds short-circuit most cases."""
    return abs(len(a) - len(b)) <= budget and (
        _distance_upper_bound(a, b) <= budget or levenshtein(a, b) <= budget
    )


def batch_within_edit_distance(
    pairs: Sequence[tuple[str, str]], budgets: np.ndarray, likely: bool = False
) -> np.ndarray:
    """Evaluate ``within_edit_distance`` for a batch of pairs.

    ``likely`` hints that the pairs are probably duplicates. It only affects which method is tried first.
    """
    feasible = np.array([abs(len(a) - len(b)) for a, b in pairs]) <= budgets
    within = np.zeros(len(pairs), bool)
    for n in np.flatnonzero(
        feasible & (budgets > (MEDIUM_BUDGET if likely else LARGE_BUDGET))
    ).tolist():
        within[n] = _has_heuristic_alignment(*pairs[n], int(budgets[n]))

    pending = np.flatnonzero(feasible & ~within)
    pending = pending[np.argsort(budgets[pending])]
    for budget_group in np.split(
        pending, np.flatnonzero(np.diff(np.log2(budgets[pending] + 16).astype(int))) + 1
    ):
        for start, end in balanced_ranges(
            budgets[budget_group] + 8, MAX_BAND_BITS_PER_BATCH
        ):
            batch = budget_group[start:end]
            within[batch] = _banded_within_edit_distance(
                [pairs[n] for n in batch.tolist()], budgets[batch]
            )
    return within


def levenshtein(a: str, b: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    short, long = sorted(_strip_common_affixes(a, b), key=len)
    if not short:
        return len(long)
    char_masks: dict[str, int] = {}
    for position, char in enumerate(long):
        char_masks[char] = char_masks.get(char, 0) | 1 << position

    # A column of the distance matrix is encoded as bit vectors of its positive and negative vertical deltas (vp, vn).
    # hp and hn are the horizontal equivalents, and d0 marks diagonal deltas of zero.
    mask = (1 << len(long)) - 1
    vp, vn = mask, 0
    for char in short:
        equal = char_masks.get(char, 0)
        d0 = (((equal & vp) + vp) ^ vp) | equal | vn
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (d0 & vp) << 1
        vp, vn = (hn | ~(d0 | hp)) & mask, hp & d0 & mask
    return len(short) + vp.bit_count() - vn.bit_count()


def _banded_within_edit_distance(
    pairs: Sequence[tuple[str, str]], budgets: np.ndarray
) -> np.ndarray:
    """Evaluate ``within_edit_distance`` with the banded algorithm of Hyyrö (2003).

    The lengths of each pair must differ by no more than its budget. An alignment within the budget stays in a band of
    ``budget + 1`` diagonals of the distance matrix. Along the final diagonal the distance never decreases and grows by
    at most one per step, which allows early termination for most pairs.
    """
    width = (int(budgets.max()) + 9) // 8 * 8
    # A common suffix doesn't change the distance, and characters outside a string never affect its final diagonal.
    suffix, padding = " " * CHUNK_CHARS, " " * width
    chars = code_points(
        suffix.join([padding, *(text for pair in pairs for text in pair), padding])
    )
    chars = chars.astype(np.min_scalar_type(chars.max()))
    columns = sliding_window_view(chars, CHUNK_CHARS)
    rows = sliding_window_view(chars, CHUNK_CHARS + width - 1)

    lengths = np.array([len(text) for pair in pairs for text in pair])
    starts = lengths_to_offsets(lengths + CHUNK_CHARS)[:-1] + width + CHUNK_CHARS
    # A common prefix doesn't change the distance either, so skip it in whole chunks.
    idx = np.arange(len(lengths)).reshape(-1, 2).T
    while (
        idx := idx[
            :,
            np.equal(*columns[starts[idx]]).all(1)
            & (lengths[idx] >= CHUNK_CHARS).all(0),
        ]
    ).size:
        starts[idx] += CHUNK_CHARS
        lengths[idx] -= CHUNK_CHARS

    length_diff = lengths[::2] - lengths[1::2]
    bits = np.arange(width)
    top = (width - 2 - length_diff) // 2
    first_rows = starts[::2] - top
    first_columns = starts[1::2]
    n_columns = lengths[1::2]
    flags = (
        (bits >= top[:, None]) & (bits < width - 1),
        bits < top[:, None],
        bits < (top + length_diff)[:, None],
    )
    vp, vn, score_mask = np.packbits(flags, bitorder="little").reshape(
        3, len(pairs), -1
    )

    within, active, offset = np.zeros(len(pairs), bool), np.arange(len(pairs)), 0
    while len(active):
        matches = _build_match_masks(
            rows[first_rows[active] + offset], columns[first_columns[active] + offset]
        )
        vp, vn, n_zero_deltas = _advance(matches, vp, vn)
        top, offset = top + CHUNK_CHARS - n_zero_deltas, offset + CHUNK_CHARS
        n_positive, n_negative = (
            np.bitwise_count(deltas & score_mask).sum(axis=1, dtype=int)
            for deltas in (vp, vn)
        )
        remaining_budget = budgets[active] - (top + n_positive - n_negative)
        within[active] = remaining_budget >= np.maximum(n_columns[active] - offset, 0)
        pending = np.flatnonzero((remaining_budget >= 0) & ~within[active])
        active, top, vp, vn, score_mask = (
            x.take(pending, 0) for x in (active, top, vp, vn, score_mask)
        )
    return within


def _build_match_masks(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Build a bitmask over all bands for each column of a chunk, marking the rows that match its character."""
    (n_pairs, n_rows), size = rows.shape, rows.itemsize
    width = n_rows - CHUNK_CHARS + 1
    if n_pairs < MIN_BATCH_PAIRS:
        bands = np.ndarray(
            (CHUNK_CHARS, n_pairs, width),
            rows.dtype,
            rows,
            strides=(size, n_rows * size, size),
        )
        equal = np.equal(bands, columns.T[:, :, None], order="C")
        return np.packbits(equal, bitorder="little").reshape(CHUNK_CHARS, -1)
    shape = (8, width // 8, columns.size)
    strides = (n_pairs * size, 8 * n_pairs * size, size)
    diagonals = np.ndarray(shape, rows.dtype, rows.T.copy(), strides=strides)
    columns = columns.T.ravel()
    packed = np.zeros(shape[1:], np.uint8)
    for strided_diagonals in diagonals[::-1]:
        packed += packed
        packed |= np.equal(strided_diagonals, columns, order="C").view(np.uint8)
    return packed.T.copy().reshape(CHUNK_CHARS, -1)


def _advance(
    matches: np.ndarray, rising: np.ndarray, falling: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Advance the bands by one chunk, returning their vertical deltas and each top diagonal's count of zero deltas.

    All bands are packed into one integer. The highest bit of each stays zero to stop carries into the next band.
    """
    low_bits = np.zeros_like(rising)
    band_bits = np.full_like(rising, 255)
    low_bits[:, 0], band_bits[:, -1] = 1, 127
    vp, vn, top_mask, mask = (
        int.from_bytes(x.tobytes(), "little")
        for x in (rising, falling, low_bits, band_bits)
    )
    n_zero_deltas = 0
    for column in matches:
        equal = int.from_bytes(column.tobytes(), "little")
        d0 = ((((equal & vp) + vp) ^ vp) | equal | vn) & mask
        hp = vn | mask ^ (d0 | vp)
        d0_shifted = d0 >> 1 & mask
        vp, vn = d0 & vp | mask ^ (d0_shifted | hp), d0_shifted & hp
        n_zero_deltas += d0 & top_mask
    packed = b"".join(
        x.to_bytes(rising.size, "little") for x in (vp, vn, n_zero_deltas)
    )
    rising, falling, counts = np.frombuffer(packed, np.uint8).reshape(3, *rising.shape)
    return rising, falling, counts[:, 0]


def _has_heuristic_alignment(a: str, b: str, budget: int) -> bool:
    """Return whether a fast heuristic finds an alignment within ``budget``. False negatives are possible."""
    if _has_anchor_alignment(a, b, budget, PIECE_CHARS, 3 * PIECE_CHARS):
        return True
    if budget <= LARGE_BUDGET:
        return False
    return (
        _has_anchor_alignment(a, b, budget, LONG_PIECE_CHARS, budget // 8)
        or _distance_upper_bound(a, b) <= budget
    )


def _has_anchor_alignment(
    a: str, b: str, budget: int, size: int, lookahead: int
) -> bool:
    """Return whether the strings share in-order substrings (anchors) whose gaps cost at most ``budget`` edits.

    The search for an anchor stops ``lookahead`` past its expected position, as short ones would match by chance
    further away.
    """
    short, long = sorted((a, b), key=len)
    start = short_offset = long_offset = 0
    last_start = len(long) - size
    while start <= last_start:
        gap = start - long_offset
        anchor = long[start : start + size]
        start = start + size
        match_start = short.find(
            anchor, short_offset, short_offset + gap + gap // 4 + size + lookahead
        )
        if match_start >= 0:
            if gap or match_start > short_offset:
                budget -= max(gap, match_start - short_offset)
            short_offset = match_start + size
            for step in (8 * size, size):
                while start <= len(long) - step and short.startswith(
                    long[start : start + step], short_offset
                ):
                    start = start + step
                    short_offset = short_offset + step
            long_offset = start
        elif gap > budget:
            return False
    return max(len(long) - long_offset, len(short) - short_offset) <= budget


def _distance_upper_bound(a: str, b: str) -> int:
    """Bound the edit distance from above by aligning on common substrings. The bound is tight when edits are few."""
    a, b = _strip_common_affixes(a, b)
    middle = len(a) // 2
    for start in range(
        middle, min(len(a) - ANCHOR_CHARS, middle + 4 * ANCHOR_CHARS), ANCHOR_CHARS
    ):
        slack = abs(len(a) - len(b)) + len(a) // 16 + ANCHOR_CHARS
        match_start = b.find(
            a[start : start + ANCHOR_CHARS],
            max(0, start - slack),
            start + slack + ANCHOR_CHARS,
        )
        if match_start >= 0:
            return _distance_upper_bound(
                a[:start], b[:match_start]
            ) + _distance_upper_bound(a[start:], b[match_start:])
    return max(len(a), len(b))


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    prefix_length = _common_prefix_length(a, b)
    a, b = a[prefix_length:], b[prefix_length:]
    suffix_length = _common_prefix_length(a[::-1], b[::-1])
    return a[: len(a) - suffix_length], b[: len(b) - suffix_length]


def _common_prefix_length(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
        )
    return low
