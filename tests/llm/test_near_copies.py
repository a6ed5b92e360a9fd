"""Tests for connected components, SimHash grouping and fuzzy line deduplication against all-pairs references."""

import random
import re
from collections.abc import Iterable
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from kilocast.llm import components, edit_distance, line_dedup, line_sketches, simhash
from kilocast.llm.edit_distance import (
    batch_within_edit_distance,
    levenshtein,
    within_edit_distance,
)
from kilocast.llm.fingerprints import iter_pair_indices, majority_bits
from kilocast.operators import joins
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

ALL_BITS = 2**64 - 1


def reference_simhash(hashes: list[int]) -> int:
    values = np.array(hashes, np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(values >> bit & 1) > len(hashes)
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def reference_edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (x != y)))
    return row[-1]


def apply_random_edits(rng: random.Random, text: str) -> str:
    words = text.split(" ")
    words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def test_majority_bits_match_reference_for_any_group_size():
    counts = np.array([0, 1, 2, 254, 255, 256, 0, 510, 3000, 0])
    hashes = np.random.default_rng(0).integers(
        0, 2**64, counts.sum(), np.uint64
    ) | np.uint64(5)
    expected = [
        reference_simhash(group.tolist())
        for group in np.split(hashes, counts.cumsum()[:-1])
    ]
    assert majority_bits(hashes, counts).view(np.uint64).tolist() == expected


def test_component_minimum_on_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_LINKS_IN_A_TASK", 15)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(500, n) for n in range(100, 400)]
        + [(900, 901), (901, 900)]
    )
    edges_df = make_df(spark, [*edges, (950, 950), (951, None)], "a long, b long")
    result_df = components.component_minimum(
        edges_df, spark.range(1000).selectExpr("id AS key", "id AS value")
    )
    assert dict(collect_sorted_tuples(result_df)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sets(st.integers(0, 63), max_size=6),
    st.integers(1, max(simhash.KEY_SEGMENT_COUNTS)),
)
def test_similar_fingerprints_share_a_bucket_that_passes_the_chain_filter(
    bits, n_key_segments
):
    diff_mask = sum(1 << bit for bit in bits)
    ring = simhash.segment_masks(len(bits) + 1) * 2
    assert any(
        all(
            (diff_mask & sum(ring[start : start + length])).bit_count() < length
            for length in range(1, len(bits) + 2)
        )
        for start, mask in simhash.chain_masks(len(bits), n_key_segments)
        if not diff_mask & mask
    )


def test_key_length_grows_with_corpus_to_bound_bucket_size():
    counts = {
        n: simhash.choose_key_segments(n, 4)
        for n in (0, *(10**power for power in range(14)))
    }
    assert list(counts.values()) == sorted(counts.values()) and set(
        counts.values()
    ) == set(simhash.KEY_SEGMENT_COUNTS)
    for n, n_key_segments in counts.items():
        assert all(
            n / 2 ** mask.bit_count() < simhash.SLICE_ROWS
            for _, mask in simhash.chain_masks(4, n_key_segments)
        )


@pytest.mark.parametrize(
    ("slice_rows", "keyed_links"), [(2048, 5), (2048, 4), (2048, 3), (16, 2)]
)
def test_edges_give_same_components_as_all_pairs_even_with_skewed_buckets(
    spark, monkeypatch, slice_rows, keyed_links
):
    monkeypatch.setattr(simhash, "SLICE_ROWS", slice_rows)
    rng = random.Random(3)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    values = [0, -1, *(rng.getrandbits(63) for _ in range(5))]
    for _ in range(500):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.choice([1, 4, 4, 5])))
        )
    nodes = set(values)
    near_pairs = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= 4
    ]
    edges = simhash.find_near_duplicate_edges(
        make_df(session, zip(nodes), "fingerprint long"), 4, keyed_links
    ).collect()
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, near_pairs)


def test_near_duplicate_groups_match_brute_force(spark):
    def compute_fingerprint(text: str | None) -> int:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles = (
            [words[n : n + 4] for n in range(max(1, len(words) - 3))] if words else []
        )
        return reference_simhash(
            [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
        )

    rng = random.Random(4)
    texts = [random_text(rng, 400) for _ in range(8)]
    for _ in range(60):
        texts.append(apply_random_edits(rng, rng.choice(texts)))
    texts += [texts[0].upper(), "É a b", "é a b", *EDGE_CASE_TEXTS]
    hashes = [compute_fingerprint(text) for text in texts]
    near_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    expected = reference_connected_components(range(len(texts)), near_pairs)
    assert len(set(expected.values())) < len(set(hashes))

    actual = collect_sorted_tuples(
        simhash.near_duplicate_groups(
            with_conflicting_columns(
                make_documents_df(spark, texts), "fingerprint", "document"
            )
        )
    )
    assert [(n, bits & ALL_BITS, group) for n, bits, group in actual] == [
        (n, hashes[n], expected[n]) for n in expected
    ]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A  b"),
        (None, "a b"),
        (7, "c"),
        (None, "d"),
        (9, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string"), "row", "_stays", "n_rows"
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, "d"),
        (5, "a b"),
        (7, "c"),
        (8, ""),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    *[
        st.lists(
            st.sampled_from(["a", "b", "é", "the same long stretch of text"]),
            max_size=10,
        ).map("".join)
    ]
    * 2
)
def test_edit_distance_matches_reference(a, b):
    distance = reference_edit_distance(a, b)
    assert levenshtein(a, b) == distance
    assert within_edit_distance(a, b, distance) and not within_edit_distance(
        a, b, distance - 1
    )


def test_batch_edit_distance_check_matches_scalar_levenshtein():
    rng = random.Random(7)
    pairs = [
        tuple("".join(rng.choices("ab é中", k=rng.randrange(192))) for _ in range(2))
        for _ in range(1000)
    ]
    pairs += [
        ("", ""),
        ("", "ab"),
        ("ab", ""),
        ("a" * 191, "a" * 130),
        ("a" * 2000, "a" * 1990),
    ]
    distances = np.array([levenshtein(*pair) for pair in pairs])
    assert (
        batch_within_edit_distance(pairs, distances).all()
        and not batch_within_edit_distance(pairs, distances - 1).any()
    )


def test_edit_distance_exits_early_for_lines_sharing_only_a_suffix(monkeypatch):
    # The lines are synthetic.
    rng = random.Random(11)
    calls = []
    original_advance = edit_distance._advance
    suffix, *prefixes = ("".join(rng.choices("abcdefghij ", k=1000)) for _ in range(11))
    pairs = [(a + suffix, b + suffix) for a, b in combinations(prefixes, 2)]
    monkeypatch.setattr(
        edit_distance,
        "_advance",
        lambda *args: calls.append(args) or original_advance(*args),
    )
    assert not batch_within_edit_distance(pairs, np.full(len(pairs), 400)).any()
    assert 0 < len(calls) * edit_distance.CHUNK_CHARS < 700


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("ab é中", max_size=90), st.text("ab é中", max_size=90))
def test_banded_edit_distance_matches_reference_at_narrowest_band(a, b):
    distance = np.array([reference_edit_distance(a, b)])
    assert (
        batch_within_edit_distance([(a, b)], distance)[0]
        and not batch_within_edit_distance([(a, b)], distance - 1)[0]
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_dedup_lines_matches_brute_force(spark, monkeypatch, crowded):
    if crowded:
        for name in ("SLICE_ROWS", "SLICE_ROWS_WITH_TEXT", "MAX_BROADCAST_LINES"):
            monkeypatch.setattr(line_dedup, name, 3)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 40)
        monkeypatch.setattr(line_dedup, "LINES_WORTH_A_PASS", 60)
    rng = random.Random(5)
    lines = [random_text(rng, 40) for _ in range(12)]
    for _ in range(90):
        lines.append(apply_random_edits(rng, rng.choice(lines[:3] + lines[12:])))
    lines += [" ".join(reversed(line.split())) for line in lines[:4]] + lines[:20]
    rng.shuffle(lines)

    def is_near_duplicate(a: int, b: int) -> bool:
        return 5 * levenshtein(lines[a], lines[b]) <= max(len(lines[a]), len(lines[b]))

    indices = range(len(lines))
    roots = reference_connected_components(
        indices, [pair for pair in combinations(indices, 2) if is_near_duplicate(*pair)]
    )
    assert len(set(roots.values())) < len(set(lines)) - 30
    groups = [indices[start : start + 5] for start in indices[::5]]
    deduped_df = line_dedup.dedup_lines(
        make_documents_df(
            spark, ["\n".join(lines[n] for n in group) for group in groups]
        )
    )
    assert collect_column(deduped_df, "text") == [
        "\n".join(lines[n] for n in group if roots[n] == n) for group in groups
    ]


def test_dedup_lines_matches_edit_similarity_for_any_line_length(spark):
    # The lines and their typos are synthetic.
    rng, lines = random.Random(8), ["abcd", "abxcd", "klmnopqrst", "klxnopqxst"]
    for n_words in (2, 3, 4, 6, 10, 20, 40, 120) * 3:
        line = random_text(rng, n_words)
        step = 5 if len(line) < 32 else 16
        mistyped = "".join(
            "x" if n % step == step - 1 else char for n, char in enumerate(line)
        )
        reworded = " ".join(
            random_text(rng, 1) if n % 6 == 3 else word
            for n, word in enumerate(line.split())
        )
        lines += [
            line,
            mistyped,
            reworded,
            line[len(line) // 5 :].strip(),
            line[: len(line) // 2].strip(),
        ]
    rng.shuffle(lines)

    indices = range(len(lines))
    max_edits = {
        (a, b): max(len(lines[a]), len(lines[b])) // 5
        for a, b in combinations(indices, 2)
    }
    roots = reference_connected_components(
        indices,
        [
            (a, b)
            for a, b in max_edits
            if within_edit_distance(lines[a], lines[b], max_edits[a, b])
        ],
    )
    deduped_df = line_dedup.dedup_lines(make_documents_df(spark, lines))
    assert collect_column(deduped_df, "text") == [
        lines[n] if roots[n] == n else "" for n in indices
    ]


def test_dedup_lines_handles_edge_cases(spark):
    rng = random.Random(6)
    long_line = random_text(rng, 50_000)
    cjk_line = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(2000))
    cases = [
        (
            1,
            "© 2019 Some Shop.\n\n---\nsome shop\r\nSome shop",
            "© 2019 Some Shop.\n\n---\nsome shop\r",
            5,
            1,
        ),
        (2, "own\n\n---\n2020, some  SHOP", "own\n\n---", 4, 1),
        (3, None, None, 0, 0),
        (4, "", "", 1, 0),
        (5, "twice\nown", "twice", 2, 1),
        (5, "twice\nown", "twice", 2, 1),
        (None, "twice", "", 1, 1),
        (6, f"{long_line}\n{cjk_line}", f"{long_line}\n{cjk_line}", 2, 0),
        (
            7,
            f"{apply_random_edits(rng, apply_random_edits(rng, long_line))}\nnew\n{cjk_line[1:]}",
            "new",
            3,
            2,
        ),
        (8, "again\n" * 20_000, "again\n", 20_001, 19_999),
    ]
    docs = with_conflicting_columns(
        make_df(spark, cases, "doc_id long, text string"),
        "n_lines",
        "document",
        "_parts",
        "_gone",
    )
    actual = (
        line_dedup.dedup_lines(docs)
        .select("doc_id", "text", "n_lines", "n_removed", "_parts")
        .collect()
    )
    assert sorted(map(tuple, actual), key=repr) == sorted(
        ((case[0], *case[2:], "_parts") for case in cases), key=repr
    )


def test_sketches_are_materialized_once_and_deleted_before_text_passes(
    spark, monkeypatch
):
    # The lines are synthetic: chains of small edits, so the same lines co-occur in many candidate groups.
    rng = random.Random(9)
    lines = [random_text(rng, 30)]
    for _ in range(150):
        lines.append(apply_random_edits(rng, lines[-1]))
    lines += [random_text(rng, 30) for _ in range(100)]
    sketch_paths = []
    sketches_exist_per_pass = []
    original_materialize = line_dedup.materialize_columnar

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        if "sketches" in materialized_df.columns and materialized_df.count() >= len(
            set(lines)
        ):
            sketch_paths.append(
                Path(materialized_df.inputFiles()[0].removeprefix("file://"))
            )
        if materialized_df.columns == ["a", "b"]:
            sketches_exist_per_pass.append(any(path.exists() for path in sketch_paths))
        return materialized_df

    monkeypatch.setattr(line_dedup, "materialize_columnar", materialize_spy)
    monkeypatch.setattr(line_dedup, "BYTES_WORTH_A_PASS", 1, raising=False)
    deduped_df = line_dedup.dedup_lines(make_documents_df(spark, lines))
    assert collect_column(deduped_df, "text") == [lines[0], *[""] * 150, *lines[151:]]
    assert len(sketch_paths) == 1
    assert len(sketches_exist_per_pass) > 1 and not any(sketches_exist_per_pass)


def test_pair_blocks_cover_each_candidate_pair_once():
    starts = np.r_[
        np.zeros(700, int),
        np.arange(700, 720),
        np.maximum(720, np.arange(720, 1000) - 70),
    ]
    blocks = [
        np.broadcast_arrays(left, right) for left, right in iter_pair_indices(starts)
    ]
    actual = [
        (b, a)
        for left, right in blocks
        for a, b in zip(left.flat, right.flat)
        if starts[b] <= a < b
    ]
    assert sorted(actual) == [
        (b, a) for b in range(len(starts)) for a in range(starts[b], b)
    ]


def test_anchors_are_the_smallest_hashes_even_for_repetitive_lines():
    rng = random.Random(10)
    lines = [
        random_text(rng, n_words) * repeats
        for n_words in (1, 3, 8, 200)
        for repeats in (1, 50)
    ] + ["", "a" * 9000]
    all_hashes = line_sketches.compute_anchors(lines, 7, None).to_pylist()
    assert line_sketches.compute_anchors(lines, 7, 16).to_pylist() == [
        hashes[:16] for hashes in all_hashes
    ]
    assert (
        line_sketches.compute_anchors(lines[-1:], 7, 16).to_pylist() == all_hashes[-1:]
    )


def test_common_prefixes_and_obvious_duplicates_skip_the_dp_table(monkeypatch):
    # The lines are synthetic.
    rng = random.Random(12)
    calls = []
    original_advance = edit_distance._advance
    monkeypatch.setattr(
        edit_distance,
        "_advance",
        lambda *args: calls.append(args) or original_advance(*args),
    )
    line = random_text(rng, 200)
    assert not batch_within_edit_distance(
        [(line + "x" * 20, line + "y" * 20)], np.array([19])
    )[0]
    assert 0 < len(calls) <= 2

    calls.clear()
    duplicate_pairs = [
        (line, apply_random_edits(rng, apply_random_edits(rng, line)))
        for _ in range(20)
    ]
    assert (
        batch_within_edit_distance(
            duplicate_pairs, np.full(20, len(line) // 5), likely=True
        ).all()
        and not calls
    )


@pytest.mark.parametrize("large_budget", [20, 400])
def test_fast_paths_for_likely_duplicates_do_not_change_results(
    monkeypatch, large_budget
):
    # The lines and their edits are synthetic.
    monkeypatch.setattr(edit_distance, "LARGE_BUDGET", large_budget)
    rng, pairs = random.Random(13), []
    for _ in range(300):
        line = edited = random_text(rng, rng.choice([2, 60])) * rng.randrange(1, 6)
        for _ in range(rng.randrange(8)):
            pos = rng.randrange(len(edited) + 1)
            edited = (
                edited[:pos]
                + "中" * rng.choice([0, 1, 30])
                + edited[pos + rng.choice([0, 1, 30]) :]
            )
        pairs.append((line, edited))
    distances = np.array([levenshtein(*pair) for pair in pairs])
    assert batch_within_edit_distance(pairs, distances, likely=True).all()
    assert not batch_within_edit_distance(pairs, distances - 1, likely=True).any()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("aBÉ中7 ,—\t", max_size=8), min_size=1, max_size=6))
def test_batch_normalisation_preserves_line_boundaries(lines):
    expected = [
        " ".join(re.findall(r"\w+", line.lower().replace("7", "0"))) for line in lines
    ]
    assert line_dedup.normalised(pa.array(lines)).to_pylist() == expected


def test_anchors_are_independent_of_previously_requested_widths():
    lines = ["", "ab", "é中 short", random_text(random.Random(14), 30)]
    buffer = line_sketches.CircularLineBuffer(lines, 12)
    for width in (4, 12, 7):
        assert line_sketches.compute_anchors(
            buffer, width, None
        ) == line_sketches.compute_anchors(lines, width, None)


def test_unmatched_lines_are_filtered_before_grouping_occurrences(spark, monkeypatch):
    # The lines are synthetic.
    rng = random.Random(15)
    grouped_counts = []
    original_materialize = line_dedup.materialize_columnar
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=80)) for _ in range(200)
    ]

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        if "n_places" in materialized_df.columns:
            grouped_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(line_dedup, "materialize_columnar", materialize_spy)
    deduped_df = line_dedup.dedup_lines(
        make_documents_df(spark, [*lines, lines[0], lines[1] + "x"])
    )
    assert collect_column(deduped_df, "text") == [*lines, "", ""]
    assert grouped_counts == [3]


def test_task_sketches_each_line_once_and_assigns_each_anchor_to_one_pass(spark):
    # The lines are synthetic.
    rng = random.Random(16)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=300)) for _ in range(40)
    ]
    docs = make_df(
        spark, [(1, "\n".join(["---", *lines * 5]))], "document long, text string"
    )
    sketch_rows = (
        line_dedup.sketch_lines(docs)
        .selectExpr("xxhash64(key) AS hash", "sketches")
        .collect()
    )
    (block,) = [row.sketches for row in sketch_rows if row.sketches]
    headers = np.frombuffer(block.heads, line_dedup._MEMBER_DTYPE)
    assert [row.hash for row in sketch_rows] == headers["key"].tolist() * 5

    batches = [
        pa.record_batch({"heads": [block.heads], name: [block[name]]})
        for name in line_dedup._ANCHOR_COLUMNS
    ]
    buckets = pa.Table.from_batches(
        line_dedup._group_members_by_bucket(iter(batches), 35)
    )
    members = np.frombuffer(
        b"".join(buckets["members"].to_pylist()), line_dedup._MEMBER_DTYPE
    )
    sketches, _ = line_dedup.LineMatchSettings().sketches(lines, 3)
    expected = [
        (key, anchor)
        for key, row in zip(headers["key"], sketches)
        for anchor in row[line_dedup._MEETINGS]
    ]
    assert sorted(zip(members["key"], members["meeting"])) == sorted(expected)
    assert sorted(buckets["bucket"].to_pylist()) == list(range(35))


def test_dedup_lines_leaves_texts_without_letters_unchanged(spark):
    texts = ["---\n12", "", None]
    assert (
        collect_column(line_dedup.dedup_lines(make_documents_df(spark, texts)), "text")
        == texts
    )


def test_sketches_are_independent_of_chunk_size(monkeypatch):
    lines = [random_text(random.Random(n), n) for n in range(40)]
    match_settings = line_dedup.LineMatchSettings()
    expected, _ = match_settings.sketches(lines, 3)
    monkeypatch.setattr(line_sketches, "STRIP_BYTES", 200)
    assert np.array_equal(match_settings.sketches(lines, 3)[0], expected)


def test_anchor_alignment_handles_long_line_with_deleted_span():
    # The line is synthetic.
    line = "".join(random.Random(17).choices("abcdefghij ", k=4000))
    shortened = line[:1000] + line[1300:]
    anchor_length = edit_distance.LONG_PIECE_CHARS
    assert edit_distance._has_anchor_alignment(line, shortened, 800, anchor_length, 100)
    assert not edit_distance._has_anchor_alignment(
        line, shortened, 299, anchor_length, 100
    )
