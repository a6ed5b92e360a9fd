"""Counting tokens with the tokenizer's own library, without ever holding the tokens of a whole text.

Texts are cut at safe boundaries, which no token can span, so that the counts of the pieces add up. The pieces are
encoded in batches of about equal bytes, and only their lengths are kept.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kilocast.llm.arrays import (
    balanced_ranges,
    build_binary_array,
    flatten_strings,
    lengths_to_offsets,
)
from kilocast.llm.frames import add_computed_columns, sanitize_text
from kilocast.llm.vocabulary import (
    WordSplitter,
    uses_byte_level_pretokenizer,
    resolve_tokenizer_path,
)

# A task remembers the lengths of short pieces, which recur, and starts afresh when it holds this many.
MAX_REMEMBERED = 600_000
MAX_CACHED_CHARS = 32

_SINGLE_SPACE_PATTERN = re.compile(rb"(?<=[A-Za-z0-9.,]) (?=[A-Za-z0-9])")


def count_tokens(
    docs: DataFrame,
    tokenizer: str | None = None,
    text_col: str = "text",
    batch_bytes: int = 1 << 16,
    piece_bytes: int = 1 << 14,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each whole text; both are 0 for a null or empty one.

    ``tokenizer`` is a ``.json`` file of ``tokenizers`` or a ``.model`` file of ``sentencepiece``. No begin or end
    tokens are added, and nothing is truncated or padded. Texts longer than ``piece_bytes`` are cut, and with a
    byte-level tokenizer all are cut into words, of which most recur. A stretch without a safe boundary is encoded
    whole. Neither size changes a count, and rows are neither shuffled nor merged.
    """
    path = resolve_tokenizer_path(tokenizer)
    content = path.read_bytes()
    kind = _SentencePieceTokenizer if path.suffix == ".model" else _JsonTokenizer

    def compute(slices: Iterator[pa.Array]) -> Iterator[tuple]:
        encoder = kind(content, piece_bytes)
        remembered = {}
        for texts in slices:
            data, text_offsets = flatten_strings(texts)
            cuts, pieces = encoder.cut(data, text_offsets)
            pieces = pieces.dictionary_encode()
            lengths = _lengths(
                pieces.dictionary.cast(pa.large_string()),
                encoder,
                remembered,
                batch_bytes,
            )
            running = lengths_to_offsets(lengths[pieces.indices.to_numpy()])
            yield np.diff(text_offsets), np.diff(
                running[np.searchsorted(cuts, text_offsets)]
            )

    return add_computed_columns(
        docs, sanitize_text(text_col), compute, "n_bytes long, n_tokens long"
    )


class _JsonTokenizer:
    def __init__(self, content: bytes, piece_bytes: int):
        # A task has one core, and the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._piece_bytes = piece_bytes
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(content)
        special = [token["content"].encode() for token in config["added_tokens"]]
        self._splitter = (
            WordSplitter(special) if uses_byte_level_pretokenizer(config) else None
        )
        splits_at_spaces = self._words("ab, cd ef") == [
            *self._words("ab,"),
            *self._words(" cd"),
            *self._words(" ef"),
        ]
        self._spaces_are_safe = splits_at_spaces and not any(
            b" " in token for token in special
        )

    def _words(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            [word for word, _ in splitter.pre_tokenize_str(text)]
            if splitter is not None
            else [text]
        )

    def cut(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Safe offsets and the pieces between them. A space goes with the piece after it."""
        if self._splitter:
            cuts = self._splitter.word_offsets(data, text_offsets)
        else:
            spaces = (
                _find_split_points(data, text_offsets, self._piece_bytes)
                if self._spaces_are_safe
                else ()
            )
            cuts = np.union1d(text_offsets, np.fromiter(spaces, np.int64))
        return cuts, build_binary_array(data, cuts)

    def lengths(self, pieces: list[str]) -> list[int]:
        return list(
            map(
                len, self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
            )
        )


class _SentencePieceTokenizer:
    def __init__(self, content: bytes, piece_bytes: int):
        self._model = SentencePieceProcessor(model_proto=content)
        self._piece_bytes = piece_bytes
        tokens = self._model.id_to_piece(list(range(len(self._model))))
        restores_space = self._model.encode("ab cd") == self._model.encode(
            "ab"
        ) + self._model.encode("cd")
        self._spaces_are_safe = restores_space and not any(
            "▁" in token.lstrip("▁") for token in tokens
        )

    def cut(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Safe offsets and the pieces between them, without the spaces at the cuts: the model puts those back."""
        spaces = set(
            _find_split_points(data, text_offsets, self._piece_bytes)
            if self._spaces_are_safe
            else ()
        )
        cuts = np.union1d(text_offsets, np.fromiter(spaces, np.int64))
        pieces = [
            data[start + (start in spaces) : end].tobytes()
            for start, end in pairwise(cuts.tolist())
        ]
        return cuts, pa.array(pieces, pa.large_binary())

    def lengths(self, pieces: list[str]) -> list[int]:
        return list(map(len, self._model.encode(pieces, num_threads=1)))


def _find_split_points(
    data: np.ndarray, text_offsets: np.ndarray, distance: int
) -> Iterator[int]:
    """The positions of single spaces between two words, at least ``distance`` bytes apart within each text."""
    for position, end in pairwise(text_offsets.tolist()):
        while space := _SINGLE_SPACE_PATTERN.search(
            data.data, position + distance, end
        ):
            position = space.start()
            yield position


def _lengths(
    pieces: pa.Array,
    encoder: _JsonTokenizer | _SentencePieceTokenizer,
    remembered: dict[str, int],
    batch_bytes: int,
) -> np.ndarray:
    """The number of tokens in each of the distinct ``pieces``."""
    if len(remembered) > MAX_REMEMBERED:
        remembered.clear()
    lengths = np.fromiter(
        map(remembered.get, pieces.to_numpy(zero_copy_only=False), repeat(-1)),
        np.int64,
        len(pieces),
    )
    new = np.flatnonzero(lengths < 0)
    unseen = pieces.take(new)
    for start, end in balanced_ranges(pc.binary_length(unseen).to_numpy(), batch_bytes):
        batch = unseen[start:end].to_numpy(zero_copy_only=False).tolist()
        lengths[new[start:end]] = counts = encoder.lengths(batch)
        remembered.update(
            entry for entry in zip(batch, counts) if len(entry[0]) <= MAX_CACHED_CHARS
        )
    return lengths
