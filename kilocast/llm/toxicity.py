"""Toxicity detection with a classifier chain (Read et al., 2011): one logistic regression per category.

Each model is trained on the out-of-fold probabilities of the earlier ones, so its weights reflect how well they
generalize to unseen texts. Spark draws a bounded sample of labelled documents and selects the predictive terms;
only the counts of those terms are collected to the driver for fitting. Scoring reads full texts and needs no shuffle.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    pmod,
    regexp_extract_all,
    sort_array,
    transform,
    when,
    xxhash64,
)

from kilocast.llm.arrays import balanced_ranges, build_list_array, split_words
from kilocast.llm.frames import add_computed_columns, sanitize_text
from kilocast.llm.logistic import Sparse, fit_logistic, sigmoid
from kilocast.runtime import materialize_columnar, temporary_tables

# Seed words that assign a category to a text already labelled as toxic.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "strangle"),
}

# Word prefixes of these lengths also count as terms, so that inflected forms share features.
STEM_CHARS = (3, 4, 5, 6, 7)

# Longer texts match more terms by chance. The length correction is capped here so that padding can't mask toxicity.
MAX_MITIGATING_WORDS = 1_000

# A term is selected only if it reaches this odds ratio and this log-likelihood ratio for at least one category.
MIN_LIFT = 3.0
MIN_EVIDENCE = 6.0

# Feature selection counts every stem of every word, which takes tens of times the text's size in memory.
ALL_TERMS_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityClassifierChain:
    """Fitted models in chain order, each with weights for terms, text length, intercept and earlier probabilities."""

    categories: tuple[str, ...]
    terms: list[str]
    weights: list[np.ndarray]

    def score(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add ``p_<category>`` for each category, and ``rejected``, true if the last one exceeds ``threshold``.

        A text that is null or has no words gets probability 0 in every category.
        """

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
            terms = pa.array(self.terms, pa.string())
            for texts in batches:
                counts, n_words, _ = _term_counts(texts, terms)
                features = _build_feature_matrix(counts, n_words)
                probabilities = []
                for weights in self.weights:
                    probabilities.append(
                        sigmoid(features.times(weights)) * (n_words > 0)
                    )
                    features = features.with_column(probabilities[-1])
                yield [*probabilities, probabilities[-1] > threshold]

        schema = (
            "".join(f"`p_{category}` double, " for category in self.categories)
            + "rejected boolean"
        )
        return add_computed_columns(
            docs, sanitize_text(text_col), score_batches, schema
        )


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``text`` and the 0/1 ``categories`` for up to ``max_examples`` labelled ids, sampled by hash.

    Labels with a null id or category are ignored. Duplicate ids resolve to the highest label and the first text in
    sort order. Near duplicates with equal labels are deduplicated, or their words would falsely appear predictive.
    """
    flags = [
        F.max((col(name).cast("double") > 0).cast("int")).alias(name)
        for name in categories
    ]
    valid_labels = (
        labels.dropna(subset=[id_col, *categories])
        .groupBy(col(id_col).alias("id"))
        .agg(*flags)
    )
    sampled = broadcast(valid_labels.orderBy(xxhash64("id"), "id").limit(max_examples))
    examples = docs.select(
        col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    ).join(sampled, "id")
    for dedup_key in (col("id"), _near_duplicate_signature(col("text"))):
        examples = examples.groupBy(dedup_key.alias("id"), *categories).agg(
            F.min("text").alias("text")
        )
    return examples.drop("id")


def add_seeded_categories(
    examples: DataFrame,
    flag: str = "toxic",
    seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS,
) -> DataFrame:
    """Add a 0/1 column per category, set for flagged examples whose ``text`` contains one of its seed words."""

    def contains_any(words: Sequence[str]) -> Column:
        return col("text").rlike(rf"(?iu)\b(?:{'|'.join(map(re.escape, words))})\b")

    flagged = col(flag) == 1
    return examples.withColumns(
        {
            name: (flagged & contains_any(words)).cast("int")
            for name, words in seeds.items()
        }
    )


@temporary_tables()
def fit_chain(
    examples: DataFrame,
    categories: Sequence[str],
    n_folds: int = 3,
    max_terms: int = 2_000,
    penalty: float = 0.1,
) -> ToxicityClassifierChain:
    """Fit the ``categories`` in order on the output of ``sample_labelled_examples``; the last one decides rejection.

    At most ``max_terms`` counts per example are collected. With no examples, the chain rejects nothing.
    """
    fold = pmod(xxhash64("text"), lit(n_folds)).alias("fold")
    examples = materialize_columnar(
        examples.select("text", fold, array(*categories).alias("labels"))
    )
    terms, term_masks = _select_predictive_terms(
        examples, len(categories), n_folds, max_terms
    )
    features, labels, folds = _collect_training_data(examples, terms)

    chain = []
    for target in labels.reshape(-1, len(categories)).T:
        out_of_fold = np.zeros(len(folds))
        for held_out in range(n_folds + 1):
            feature_mask = np.r_[
                term_masks[held_out], np.ones(features.shape[1] - len(terms), bool)
            ]
            weights = fit_logistic(
                features.only(folds != held_out, feature_mask), target, penalty
            )
            out_of_fold = np.where(
                folds == held_out, sigmoid(features.times(weights)), out_of_fold
            )
        # The last fold is empty, so the final fit uses all examples.
        chain.append(weights)
        features = features.with_column(out_of_fold)
    return ToxicityClassifierChain(tuple(categories), terms, chain)


def fit_from_flags(
    docs: DataFrame, labels: DataFrame, flag: str = "toxic", max_examples: int = 20_000
) -> ToxicityClassifierChain:
    """Fit a chain from binary toxicity labels: the seeded categories first, then ``flag``."""
    examples = add_seeded_categories(
        sample_labelled_examples(docs, labels, [flag], max_examples), flag
    )
    return fit_chain(examples, [*CATEGORY_SEEDS, flag])


def _near_duplicate_signature(text: Column) -> Column:
    """Return the two lowest hashes of a text and its long words, shared by exact and most near duplicates."""
    parts = array_append(regexp_extract_all(text, lit(r"(?<!\S)\S{9,}"), 0), text)
    return F.slice(
        sort_array(array_distinct(transform(parts, lambda part: xxhash64(part)))), 1, 2
    )


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the lowercased, punctuation-trimmed words and their stems (null unless shorter than the word)."""
    cleaned = pc.utf8_trim(
        pc.utf8_lower(words.cast(pa.string())),
        r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~¡«»¿‘’“”„…""",
    )
    lengths = pc.utf8_length(cleaned)
    stems = [
        pc.utf8_slice_codeunits(pc.if_else(pc.greater(lengths, n), cleaned, None), 0, n)
        for n in STEM_CHARS
    ]
    return [cleaned, *(pc.binary_join_element_wise(stem, "*", "") for stem in stems)]


def _term_counts(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[Sparse, np.ndarray, pa.Array]:
    """Return the document-term matrix, each text's word count, and the ``terms`` (by default, all that occur)."""
    words = split_words(texts)
    forms = pa.concat_arrays(_extract_terms(words.distinct))
    terms = forms.drop_null().unique() if terms is None else terms
    term_ids = (
        pc.index_in(forms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_CHARS), -1)
    )
    has_term = (term_ids >= 0).any(axis=0)[words.ids]
    term_ids = term_ids[:, words.ids[has_term]]
    cells, counts = np.unique(
        (words.text_no[has_term] << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    n_words = np.bincount(words.text_no, minlength=len(texts))
    return (
        Sparse(cells >> 32, cells & 0xFFFFFFFF, counts, (len(texts), len(terms))),
        n_words,
        terms,
    )


def _build_feature_matrix(counts: Sparse, n_words: np.ndarray) -> Sparse:
    log_length = np.log10(
        np.clip(n_words, 1, MAX_MITIGATING_WORDS) / MAX_MITIGATING_WORDS
    )
    return (
        counts._replace(values=np.log1p(counts.values))
        .with_column(log_length)
        .with_column(np.ones(len(n_words)))
    )


def _select_predictive_terms(
    examples: DataFrame, n_categories: int, n_folds: int, max_terms: int
) -> tuple[list[str], np.ndarray]:
    """Return the predictive terms and, per held-out fold, a mask of those that qualify on the other folds alone."""
    folds = range(n_folds + 1)
    categories = range(n_categories)
    conditions = {f"n_{fold}": col("fold") != fold for fold in folds}
    for fold, category in product(folds, categories):
        conditions[f"hits_{fold}_{category}"] = conditions[f"n_{fold}"] & (
            col("labels")[category] == 1
        )
    names = list(conditions)
    indicators = examples.select(
        "text", *[conditions[name].cast("int").alias(name) for name in names]
    )
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in names]
    totals = indicators.agg(*sums).first()

    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in balanced_ranges(
                pc.binary_length(batch["text"]).to_numpy(), ALL_TERMS_BYTES
            ):
                counts, _, terms = _term_counts(batch["text"][start:end])
                group_term_ids = (
                    counts.columns[batch[name].to_numpy()[start + counts.rows] == 1]
                    for name in names
                )
                columns = [
                    np.bincount(term_ids, minlength=len(terms)).astype(np.int32)
                    for term_ids in group_term_ids
                ]
                yield pa.record_batch([terms, *columns], ["term", *names])

    def score_term(fold: int, category: int) -> Column:
        base_rate = (totals[f"hits_{fold}_{category}"] + 0.5) / (
            totals[f"n_{fold}"] + 1
        )
        n = col(f"n_{fold}")
        hits = col(f"hits_{fold}_{category}")
        negatives_llr = when(
            n > hits, (n - hits) * log((n - hits) / (n * (1 - base_rate)))
        ).otherwise(0.0)
        exceeds_min_lift = hits * (1 - base_rate) > MIN_LIFT * (n - hits) * base_rate
        return when(
            exceeds_min_lift, hits * log(hits / (n * base_rate)) + negatives_llr
        ).otherwise(0.0)

    partial = indicators.mapInArrow(
        count_docs_per_term, "term string" + "".join(f", {name} int" for name in names)
    )
    doc_freqs = partial.groupBy("term").agg(*sums)
    fold_scores = array(
        *[
            array_max(array(*[score_term(fold, cat) for cat in categories]))
            for fold in folds
        ]
    )
    ranked = doc_freqs.select("term", fold_scores.alias("evidence")).orderBy(
        array_max("evidence").desc(), "term"
    )
    selected = [
        row
        for row in ranked.limit(max_terms).collect()
        if max(row.evidence) >= MIN_EVIDENCE
    ]
    term_masks = (
        np.array([row.evidence for row in selected]).reshape(-1, len(folds))
        >= MIN_EVIDENCE
    )
    return [row.term for row in selected], term_masks.T


def _collect_training_data(
    examples: DataFrame, terms: list[str]
) -> tuple[Sparse, np.ndarray, np.ndarray]:
    """Collect the features, labels and folds to the driver, in an order that doesn't depend on partitioning."""

    def count_terms(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in batches:
            counts, n_words, _ = _term_counts(texts, pa.array(terms, pa.string()))
            offsets = np.searchsorted(counts.rows, np.arange(len(texts) + 1))
            yield build_list_array(counts.columns, offsets), build_list_array(
                counts.values, offsets
            ), n_words

    counts_df = add_computed_columns(
        examples,
        col("text"),
        count_terms,
        "terms array<int>, counts array<int>, n_words long",
    )
    table = (
        counts_df.withColumn("order", xxhash64("text", "labels"))
        .drop("text")
        .toArrow()
        .sort_by("order")
    )
    columns, counts, labels = (
        pc.list_flatten(table[name]).to_numpy()
        for name in ("terms", "counts", "labels")
    )
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["terms"]).to_numpy()
    )
    matrix = Sparse(rows, columns, counts, (len(table), len(terms)))
    return (
        _build_feature_matrix(matrix, table["n_words"].to_numpy()),
        labels,
        table["fold"].to_numpy(),
    )
