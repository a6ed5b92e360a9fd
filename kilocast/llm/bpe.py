"""Byte-pair encoding (BPE) using a trie of distinct words, and the matching decoder.

Removing the last token from an encoding gives the encoding of the remaining prefix. The only state needed per prefix
is therefore its last token, which can be derived from shorter prefixes. Each task builds a trie of the distinct words
in a batch of texts and traverses it depth-first, so each shared prefix is computed only once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from kilocast.llm.arrays import (
    build_binary_array,
    build_list_array,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
)
from kilocast.llm.frames import add_computed_columns, sanitize_text
from kilocast.llm.vocabulary import Vocabulary, WordSplitter

PACKED_ID = np.dtype("<u4")


def encode(
    docs: DataFrame,
    tokenizer: str | None = None,
    text_col: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Encode each full text with the byte-level BPE file ``tokenizer``, adding ``ids`` and ``n_tokens``.

    ``ids`` is an array or, if ``packed``, binary little-endian 32-bit integers as used in training shards. No special
    tokens are added, but any that appear in the text map to their ids. Null or empty text yields no tokens. Runtime
    is linear in text and word length, and rows are neither shuffled nor merged.
    """
    return _encode_documents(docs, tokenizer, text_col, packed, with_decoding=False)


def encode_and_decode(
    docs: DataFrame,
    tokenizer: str | None = None,
    text_col: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Apply ``encode`` followed by ``decode``, using one Python worker instead of two."""
    return _encode_documents(docs, tokenizer, text_col, packed, with_decoding=True)


def decode(
    df: DataFrame, tokenizer: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids (array or packed) into a ``decoded`` column, including special tokens.

    Null decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    vocabulary = Vocabulary.read(tokenizer)
    packed = df.select(ids_col).dtypes[0][1] == "binary"

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        codec = Codec(vocabulary)
        for sequences in batches:
            if packed:
                data, offsets = flatten_strings(sequences)
                yield (
                    codec.decode(data.view(PACKED_ID), offsets // PACKED_ID.itemsize),
                )
            else:
                offsets = lengths_to_offsets(sequences.value_lengths().to_numpy())
                yield (
                    codec.decode(sequences.flatten().fill_null(-1).to_numpy(), offsets),
                )

    ids = coalesce(col(ids_col), lit(b"") if packed else array().cast("array<int>"))
    return add_computed_columns(df, ids, decode_batches, "decoded string")


def _encode_documents(
    docs: DataFrame,
    tokenizer: str | None,
    text_col: str,
    packed: bool,
    with_decoding: bool,
) -> DataFrame:
    vocabulary = Vocabulary.read(tokenizer)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        codec = Codec(vocabulary)
        for texts in batches:
            ids, offsets = codec.encode(texts)
            ids_array = (
                build_binary_array(ids, offsets * PACKED_ID.itemsize)
                if packed
                else build_list_array(ids, offsets)
            )
            yield [ids_array, np.diff(offsets)] + (
                [codec.decode(ids, offsets)] if with_decoding else []
            )

    schema = (
        f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
        + ", decoded string" * with_decoding
    )
    return add_computed_columns(docs, sanitize_text(text_col), encode_batches, schema)


class Trie(NamedTuple):
    """Array-backed trie in depth-first order, storing each node's byte and depth and each word's terminal node."""

    labels: np.ndarray
    depths: np.ndarray
    word_nodes: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Trie":
        """Build a trie from distinct, non-empty words, sorting them so each branches off its predecessor's path."""
        order = pc.sort_indices(words).to_numpy()
        data, offsets = flatten_strings(words.take(order))
        starts, lengths = offsets[:-1], np.diff(offsets)

        prefix_lengths = np.zeros(len(words), np.int64)
        active = np.arange(1, len(words))
        while len(active):
            positions = prefix_lengths[active]
            active = active[
                data[starts[active] + positions] == data[starts[active - 1] + positions]
            ]
            prefix_lengths[active] += 1
            active = active[prefix_lengths[active] < lengths[active - 1]]

        suffix_lengths = lengths - prefix_lengths
        word_nodes = np.empty(len(words), np.int64)
        word_nodes[order] = np.cumsum(suffix_lengths) - 1
        return cls(
            data[concat_ranges(starts + prefix_lengths, suffix_lengths)],
            concat_ranges(prefix_lengths + 1, suffix_lengths),
            word_nodes,
        )


class Codec:
    """Per-task BPE encoder and decoder."""

    def __init__(self, vocabulary: Vocabulary):
        self._special = vocabulary.special
        self._splitter = WordSplitter(list(vocabulary.special))
        self._spellings = pa.array([*vocabulary.tokens, b""], pa.large_binary())
        self._byte_ids = np.array(vocabulary.byte_ids)
        self._lengths = [len(token) for token in vocabulary.tokens]

        # Merge rules indexed by right token: {left token: (rank, merged token)}.
        self._left_merges: list[dict[int, tuple[int, int]]] = [
            {} for _ in vocabulary.tokens
        ]
        # Right spine of each token's merge tree, as (suffix token, rank at which it is merged) pairs.
        sentinel_rank = len(vocabulary.merges)
        self._right_ends = [
            ((token, sentinel_rank),) for token in range(len(vocabulary.tokens))
        ]
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            self._left_merges[right][left] = rank, merged
            self._right_ends[merged] = (
                *self._right_ends[right][:-1],
                (right, rank),
                (merged, sentinel_rank),
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = flatten_strings(texts)
        if not len(data):
            return np.empty(0, PACKED_ID), text_offsets
        word_offsets = self._splitter.word_offsets(data, text_offsets)
        words = build_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_strings(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            ids.view(PACKED_ID),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // PACKED_ID.itemsize,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence delimited by ``offsets`` into a string."""
        unknown_id = len(self._spellings) - 1
        data, byte_offsets = flatten_strings(
            self._spellings.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        texts = build_binary_array(data, byte_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words as packed ids by backtracking from their terminal trie nodes."""
        trie = Trie.of(words)
        last_tokens, backpointers = self._propagate(trie)
        nodes = trie.word_nodes
        for special_text, token in self._special.items():
            if (word_index := pc.index(words, special_text).as_py()) >= 0:
                nodes[word_index] = len(last_tokens)
                last_tokens.append(token)
                backpointers.append(-1)

        node_tokens = np.array(last_tokens, PACKED_ID)
        prev_nodes = np.array(backpointers)
        active = np.arange(len(words))
        steps = []
        counts = np.zeros(len(words), np.int64)
        while len(nodes):
            steps.append((active, node_tokens[nodes]))
            counts[active] += 1
            nodes = prev_nodes[nodes]
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]

        offsets = lengths_to_offsets(counts)
        ids = np.empty(offsets[-1], PACKED_ID)
        for offset_from_end, (word_indices, tokens) in enumerate(steps, 1):
            ids[offsets[word_indices + 1] - offset_from_end] = tokens
        return build_binary_array(ids, offsets * PACKED_ID.itemsize)

    def _propagate(self, trie: Trie) -> tuple[list[int], list[int]]:
        """Compute the last token of each node's prefix and a backpointer to the node before it (-1 for the root).

        Each node starts as a single-byte token. It merges with a suffix token of the preceding prefix if that merge
        has a lower rank than the suffix token's own merge to the left. This repeats until no merge applies.
        """
        lengths = self._lengths
        left_merges = self._left_merges
        right_spines = self._right_ends
        height = int(trie.depths.max()) + 1
        path_spines = [()] * height
        path_nodes = [-1] * height
        last_tokens, backpointers = [], []
        for node, (depth, token) in enumerate(
            zip(trie.depths.tolist(), self._byte_ids[trie.labels].tolist())
        ):
            start = depth - 1
            while merges := left_merges[token]:
                for left, rank_limit in path_spines[start]:
                    if left in merges and merges[left][0] < rank_limit:
                        token = merges[left][1]
                        start -= lengths[left]
                        break
                else:
                    break
            path_spines[depth], path_nodes[depth] = right_spines[token], node
            last_tokens.append(token)
            backpointers.append(path_nodes[start])
        return last_tokens, backpointers
