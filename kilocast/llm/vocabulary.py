"""Tokenizer file loading and byte-level BPE pre-tokenization."""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

LETTER, NUMBER, OTHER, SPACE, UNKNOWN = range(5)

# Suffixes that form a single word with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def resolve_tokenizer_path(path: str | None = None) -> Path:
    """Return ``path`` if given, or else the default tokenizer under the ``TOKENIZER_DIR`` environment variable."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def uses_byte_level_pretokenizer(config: dict) -> bool:
    """Return whether a tokenizer config has no normalizer and pre-tokenizes text the same way as ``WordSplitter``."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. ``merges`` lists the ids (left, right, merged) in the order in which they apply."""

    tokens: list[bytes]
    byte_ids: list[int]
    merges: list[tuple[int, int, int]]
    special: dict[bytes, int]

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` unless it is a plain byte-level BPE tokenizer."""
        config = json.loads(resolve_tokenizer_path(path).read_bytes())
        model = config["model"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            model["type"] != "BPE"
            or not uses_byte_level_pretokenizer(config)
            or any(map(model.get, unsupported))
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")

        vocab = model["vocab"]
        char_to_byte = _unicode_to_bytes()
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {token_id: text for text, token_id in special_tokens.items()}
        id_to_bytes |= {
            n: bytes(char_to_byte[char] for char in text)
            for text, n in vocab.items()
            if n not in id_to_bytes
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        byte_ids = [vocab[char] for char in char_to_byte]

        seen_ids = set(byte_ids)
        for left, right, merged in merges:
            if merged in seen_ids or left not in seen_ids or right not in seen_ids:
                raise ValueError(
                    "Every token must come from one merge of two earlier tokens."
                )
            seen_ids.add(merged)
        return cls(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 1)],
            byte_ids,
            merges,
            special_tokens,
        )


def _unicode_to_bytes() -> dict[str, int]:
    """Map tokenizer file characters to bytes. Visible bytes keep their code point; the rest count up from U+0100."""
    fallback_codes = count(256)
    return {
        chr(
            byte if chr(byte).isprintable() and byte != 0x20 else next(fallback_codes)
        ): byte
        for byte in range(256)
    }


class WordSplitter:
    """A vectorized pre-tokenizer that splits a batch of texts into the words that BPE encodes separately.

    A word is a special token, a contraction, whitespace, or a run of letters, of numbers or of other symbols with at
    most one leading space.
    """

    def __init__(self, special_tokens: list[bytes]):
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self._probe = ByteLevel(add_prefix_space=False)
        self._classes = np.full(0x110000, UNKNOWN, np.uint8)
        self._learn(np.arange(128))

    def word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return each word's start offset in the concatenated UTF-8 texts ``data``, followed by the total length."""
        special_spans = list(self._special_spans(data, text_offsets))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        is_boundary[np.array(special_spans, np.int64).ravel()] = True

        classes = self._byte_classes(data)
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= classes[1:] != classes[:-1]

        # Split the last character off a whitespace run; if it is a plain space, attach it to the next word.
        is_space = classes == SPACE
        run_ends = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
        is_word_start[run_ends[data[run_ends] == 0x20] + 1] = False
        while (is_continuation := data[run_ends] & 0xC0 == 0x80).any():
            run_ends -= is_continuation
        is_word_start[run_ends] = True

        apostrophes = np.flatnonzero((data == 0x27) & is_word_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_word_start[matches + 1] = False
            is_word_start[matches + 1 + len(suffix)] = True

        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        return np.flatnonzero(is_word_start)

    def _special_spans(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        for start, end in pairwise(text_offsets.tolist()):
            yield from (
                match.span() for match in self._special.finditer(data.data, start, end)
            )

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        classes = self._classes[:256][data]
        lead_offsets = np.flatnonzero(data >= 0xC0)
        widths = (
            2 + (data[lead_offsets] >= 0xE0).astype(int) + (data[lead_offsets] >= 0xF0)
        )
        for width in (2, 3, 4):
            char_starts = lead_offsets[widths == width]
            code_points = data[char_starts].astype(np.int64) & (0x7F >> width)
            for offset in range(1, width):
                code_points = code_points << 6 | data[char_starts + offset] & 0x3F
            self._learn(code_points)
            classes[char_starts[:, None] + np.arange(width)] = self._classes[
                code_points, None
            ]
        return classes

    def _learn(self, code_points: np.ndarray) -> None:
        """Classify and cache unseen code points using ``tokenizers``, whose Unicode version differs from Python's."""
        for code_point in np.unique(
            code_points[self._classes[code_points] == UNKNOWN]
        ).tolist():
            same_class = [
                len(self._probe.pre_tokenize_str(sample + chr(code_point))) == 1
                for sample in "a1!"
            ]
            self._classes[code_point] = (
                same_class.index(True) if any(same_class) else SPACE
            )
