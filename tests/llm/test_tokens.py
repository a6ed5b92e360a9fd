"""Tests for token encoding, decoding and counting against the reference tokenizer libraries."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kilocast.llm import bpe, token_counts
from kilocast.llm.arrays import balanced_ranges
from kilocast.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"'st a1!é中😀\n\t \x1c=",
    "re",
    "ll",
    "  ",
    "aaa",
    " the",
    "<|endoftext|>",
    "<|",
    "<s>",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path()))


@pytest.fixture(scope="module")
def codec() -> bpe.Codec:
    return bpe.Codec(Vocabulary.read())


def test_trie_shares_nodes_for_common_prefixes():
    trie = bpe.Trie.of(pa.array([b"tea", b"to", b"team", b"a", b"ten"]))
    assert bytes(trie.labels) == b"ateamno"
    assert trie.depths.tolist() == [1, 1, 2, 3, 4, 3, 2]
    assert trie.word_nodes.tolist() == [3, 6, 4, 0, 5]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoding_matches_reference_and_round_trips(codec, library, texts):
    ids, offsets = codec.encode(pa.array(texts))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected
    assert codec.decode(ids, offsets).to_pylist() == texts


def test_shuffled_vocabulary_encoding_matches_reference(codec, library):
    text = library.decode(
        np.random.default_rng(0).permutation(library.get_vocab_size()).tolist()
    )
    assert (
        codec.encode(pa.array([text]))[0].tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_texts_round_trip(spark, library, packed):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "ids", "n_tokens", "decoded"
    )
    for row in bpe.decode(bpe.encode(docs_df, packed=packed)).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids
        assert ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.decoded, row.key) == (len(ids), row.text or "", "key")
    assert bpe.encode_and_decode(docs_df.limit(0), packed=packed).collect() == []


def test_malformed_sequence_decoding_matches_reference(spark, library):
    rng = random.Random(1)
    sequences = [
        [],
        [50256, 60000],
        *(rng.choices(range(300), k=12) for _ in range(50)),
    ]
    df = make_df(
        spark,
        enumerate([*sequences, None, [None, -1, 64]]),
        "doc_id long, ids array<int>",
    ).coalesce(1)
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert collect_column(bpe.decode(df), "decoded") == [*expected, "", "a"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_counts(spark, monkeypatch, name):
    monkeypatch.setattr(token_counts, "MAX_REMEMBERED", 10)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 3000),
        *("".join(rng.choices(FRAGMENTS, k=200)) for _ in range(40)),
    ]
    if name.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(
            [text or "" for text in texts]
        )
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )

    docs_df = with_conflicting_columns(make_documents_df(spark, texts), "n_tokens")
    rows = sorted(
        token_counts.count_tokens(docs_df, path, batch_bytes=500, piece_bytes=20)
        .drop("text")
        .collect()
    )
    assert [row.n_tokens for row in rows] == [len(tokens) for tokens in encoded]
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert token_counts.count_tokens(docs_df.limit(0), path).collect() == []


def test_all_null_input_has_zero_tokens(spark):
    assert collect_column(
        token_counts.count_tokens(make_documents_df(spark, [None])), "n_tokens"
    ) == [0]


def test_batches_are_balanced_by_bytes():
    assert list(balanced_ranges(np.array([1, 1, 1, 1, 4, 2, 2]), 5)) == [
        (0, 4),
        (4, 5),
        (5, 7),
    ]
    assert list(balanced_ranges(np.array([0, 0]), 5)) == [(0, 2)]
    assert list(balanced_ranges(np.array([]), 5)) == []
