"""Tests for the toxicity and quality classifiers. The abusive and low-quality texts are synthetic."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from kilocast.llm import quality, toxicity
from kilocast.llm.logistic import Sparse, fit_logistic, sigmoid
from kilocast.llm.queries import read
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def corpus_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    dense = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.5)
    matrix = Sparse(*np.nonzero(dense), dense[dense != 0], dense.shape)
    assert fit_logistic(
        matrix, rng.random(20_000) < sigmoid(dense @ weights), 0.1
    ) == pytest.approx(weights, abs=0.1)


def test_toxicity_recall_and_false_positive_rate_on_holdout(spark, corpus_dir):
    docs = read(spark, corpus_dir, "documents")
    labels = read(spark, corpus_dir, "labels")
    is_holdout = col("doc_id") % 5 == 0
    chain = toxicity.fit_from_flags(docs, labels.filter(~is_holdout))
    counts = Counter(
        collect_sorted_tuples(
            chain.score(docs.join(labels.filter(is_holdout), "doc_id")),
            "toxic",
            "rejected",
        )
    )
    assert counts[1, True] >= 0.9 * (counts[1, True] + counts[1, False])
    assert counts[0, True] <= 0.01 * counts[0, False]


def test_downstream_models_train_on_out_of_fold_probabilities(spark, monkeypatch):
    fits = []

    def fit_spy(matrix: Sparse, labels: np.ndarray, penalty: float) -> np.ndarray:
        fits.append((matrix, fit_logistic(matrix, labels, penalty)))
        return fits[-1][1]

    monkeypatch.setattr(toxicity, "fit_logistic", fit_spy)
    rng = random.Random(1)
    rows = [
        (
            f"{random_text(rng, 20)} {'grr' * (n % 4 == 0)}",
            int(n % 4 == 0),
            int(n % 4 == 0),
        )
        for n in range(120)
    ]
    chain = toxicity.fit_chain(
        make_df(spark, rows, "text string, rude int, toxic int"),
        ["rude", "toxic"],
        n_folds=2,
    )

    full_matrix = fits[2][0]
    downstream_matrix = fits[-1][0]
    oof_probs = downstream_matrix.values[
        downstream_matrix.columns == downstream_matrix.shape[1] - 1
    ]
    for matrix, weights in fits[:2]:
        holdout = np.setdiff1d(np.arange(len(rows)), matrix.rows)
        assert len(holdout) > 30 and oof_probs[holdout] == pytest.approx(
            sigmoid(full_matrix.times(weights))[holdout]
        )
    assert chain.weights[1][-1] > 0


def test_toxicity_handles_edge_case_inputs_and_caps_sample_size(spark):
    rng = random.Random(2)
    suffixes = ["you IDIOT!", "utter scum,", *[""] * 4]
    texts = (
        [f"{random_text(rng, 30)} {suffixes[n % 6]}" for n in range(300)]
        + EDGE_CASE_TEXTS
        + [f"{'calm ' * 50_000} idiot scum"]
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "id", "toxic", "rejected", "fold"
    )
    flags = [(n, int(n % 6 < 2 and n < 300)) for n in range(308)] + [
        (None, 1),
        (3, None),
        (0, 1),
        (999, 1),
    ]
    labels = make_df(spark, flags, "doc_id long, toxic int")
    assert (
        toxicity.sample_labelled_examples(
            docs.union(docs), labels, ["toxic"], max_examples=50
        ).count()
        <= 50
    )

    rows = sorted(
        toxicity.fit_from_flags(docs, labels).score(docs).drop("text").collect()
    )
    assert [row.rejected for row in rows] == [n % 6 < 2 for n in range(300)] + [
        False
    ] * len(EDGE_CASE_TEXTS) + [True]
    assert (
        rows[0].p_insult > 0.5 > rows[0].p_contempt
        and rows[1].p_contempt > 0.5 > rows[1].p_insult
    )
    assert (rows[300].p_toxic, rows[300].toxic) == (0, "toxic")


def test_toxicity_rejects_nothing_without_labels(spark):
    docs = make_documents_df(spark, ["you idiot", None])
    chain = toxicity.fit_from_flags(docs, make_df(spark, [], "doc_id long, toxic int"))
    assert collect_column(chain.score(docs), "rejected") == [False, False]


def reference_signals(text: str) -> tuple[int, ...]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.mark.parametrize("batch_rows", ["1", "10000"])
def test_quality_signals_match_reference(spark, batch_rows):
    rng = random.Random(3)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    parts = ["a ", "a ", "a ", "b ", "é#\n", "\n", "\r\n", " ", "<😀> "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(150)),
    ]
    signals_df = quality.add_signals(
        with_conflicting_columns(make_documents_df(session, texts), "n_words")
    )
    actual = collect_sorted_tuples(signals_df, "doc_id", *quality.SIGNALS[:5])
    assert [row[1:] for row in actual] == [
        reference_signals(text or "") for text in texts
    ]


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(4)
    accuracy = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    y_true = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracy, y_true, -y_true) * (
        rng.random((50_000, 5)) < 0.8
    )
    model = quality.LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracy, abs=0.02)
    assert model.right_on_bad == pytest.approx(accuracy, abs=0.02)


def test_quality_predictions_agree_with_unseen_labels(spark, corpus_dir):
    scored_df = quality.score_quality(
        read(spark, corpus_dir, "documents")
    ).withColumnRenamed("quality", "posterior")
    rows = (
        scored_df.join(read(spark, corpus_dir, "labels"), "doc_id")
        .select("quality", "kept", "votes")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality]) >= 0.99
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.1
    assert any(row.kept and -1 in row.votes for row in rows)


def test_quality_keeps_clean_corpus_and_rejects_empty_texts(spark):
    rng = random.Random(5)
    rows = [
        (n // 2 or None, random_text(rng, rng.randint(12, 200))) for n in range(80)
    ] + [(1, None), (1, " ")]
    scored_df = quality.score_quality(
        with_conflicting_columns(
            make_df(spark, rows, "doc_id long, text string"), "votes", "id"
        )
    )
    assert Counter(
        collect_sorted_tuples(scored_df.select(col("n_words") > 0, "kept"))
    ) == {(True, True): 80, (False, False): 2}
