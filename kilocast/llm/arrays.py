"""Helpers for the NumPy and Arrow arrays that tasks work on."""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MALLOC_WARMUP_BYTES = 12 << 20


def warm_up_allocator() -> None:
    """Spare a loop over large temporary arrays a page fault for each page of them.

    The C library hands freed memory back to the system unless it has seen a larger block freed. It then keeps up to
    twice that size. The block is never written, so it takes no memory itself.
    """
    np.empty(MALLOC_WARMUP_BYTES, np.uint8)


def balanced_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive ranges of about equal total size: at most ``limit`` plus one item each."""
    ends = np.cumsum(sizes, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    n_ranges = max(1, math.ceil(total / limit))
    cuts = np.searchsorted(
        ends, np.arange(1, n_ranges) * (total / n_ranges), side="right"
    )
    return pairwise(np.unique(np.r_[0, cuts, len(ends)]).tolist())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by the end of the last."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + length - 1``, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings as one array, without copying, and the strings' offsets into it."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``: a binary array of the stretches between the offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list array of the stretches between the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


class TokenizedTexts(NamedTuple):
    """The words of some texts in order: the text that holds each, and its place in the list of distinct words."""

    text_no: np.ndarray
    ids: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at runs of ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    ids = coded.indices.to_numpy()
    real = ids != pc.index(coded.dictionary, "").as_py()
    text_no = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
    return TokenizedTexts(text_no[real], ids[real], coded.dictionary)
