"""Document quality scoring with weak supervision (Dawid and Skene, 1979).

Labeling rules vote "good" or "bad", or abstain. Expectation-maximisation (EM) estimates each rule's accuracy from
their agreement across the corpus, without labels. The quality score is the posterior probability that a document is
good. Unlike requiring every rule to pass, this prevents a single noisy rule from rejecting a document.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from kilocast.llm.arrays import (
    TokenizedTexts,
    flatten_strings,
    lengths_to_offsets,
    split_words,
)
from kilocast.llm.frames import add_computed_columns, sanitize_text
from kilocast.llm.logistic import sigmoid
from kilocast.runtime import materialize_columnar

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_other_chars",
    "n_letter_words",
    "n_upper_words",
    "n_decorated_words",
    "n_stutters",
    "n_top_word",
)

# Fitting collects one row per distinct vote pattern to the driver, up to 3 ** MAX_RULES rows.
MAX_RULES = 12

# Priors and their weight as a document pseudo-count. A single defect makes a document bad, so each rule is expected
# to have low recall on bad documents.
PRIOR_GOOD = 0.8
PRIOR_RIGHT_ON_GOOD = 0.98
PRIOR_RIGHT_ON_BAD = 0.4
PRIOR_DOCUMENTS = 20
MAX_EM_STEPS = 500


class LabelingRule(NamedTuple):
    """A pair of SQL predicates over the ``SIGNALS`` columns. The rule abstains if neither is true."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        """Return the rule's vote: -1 for bad, 1 for good or 0 to abstain."""
        return (
            when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0).cast("byte")
        )


# The rules avoid word lists so that they apply to any space-delimited language.
RULES = (
    LabelingRule("length", "n_words < 10", "n_words >= 50"),
    LabelingRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
        "word_chars > 4 * n_words",
    ),
    LabelingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    LabelingRule(
        "letters",
        "n_other_chars > 0.2 * word_chars",
        "n_other_chars < 0.1 * word_chars",
    ),
    LabelingRule(
        "real_words", "n_letter_words < 0.8 * n_words", "n_letter_words > 0.9 * n_words"
    ),
    LabelingRule(
        "shouting", "n_upper_words > 0.5 * n_words", "n_upper_words < 0.1 * n_words"
    ),
    LabelingRule(
        "decoration",
        "n_decorated_words > 0.2 * n_words",
        "n_decorated_words < 0.05 * n_words",
    ),
    LabelingRule(
        "stutter", "n_stutters > 0.2 * n_words", "n_stutters < 0.05 * n_words"
    ),
    LabelingRule(
        "top_word", "n_top_word > 5 + 0.2 * n_words", "n_top_word < 0.15 * n_words"
    ),
    LabelingRule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_dup_lines < 0.1 * n_lines AND n_lines > 2",
    ),
    LabelingRule(
        "repeated_phrases",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the fraction of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model with EM on the distinct vote patterns and their document counts."""

        def smoothed_rate(
            successes: np.ndarray, total: np.ndarray, prior: float
        ) -> np.ndarray:
            return (successes + PRIOR_DOCUMENTS * prior) / (total + PRIOR_DOCUMENTS)

        n_good = n_bad = np.zeros(len(counts))
        for _ in range(MAX_EM_STEPS):
            model = cls(
                smoothed_rate(n_good.sum(), n_good.sum() + n_bad.sum(), PRIOR_GOOD),
                smoothed_rate(
                    n_good @ (patterns > 0),
                    n_good @ (patterns != 0),
                    PRIOR_RIGHT_ON_GOOD,
                ),
                smoothed_rate(
                    n_bad @ (patterns < 0), n_bad @ (patterns != 0), PRIOR_RIGHT_ON_BAD
                ),
            )
            prior, vote_weights = model.log_odds()
            expected = counts * sigmoid(
                prior
                + vote_weights[np.arange(len(vote_weights)), patterns + 1].sum(axis=1)
            )
            if np.allclose(expected / counts, n_good / counts, rtol=0, atol=1e-9):
                break
            n_good, n_bad = expected, counts - expected
        return model

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log-odds of being good and each rule's log-likelihood ratios for (bad, abstain, good)."""
        bad_weights = np.log((1 - self.right_on_good) / self.right_on_bad)
        good_weights = np.log(self.right_on_good / (1 - self.right_on_bad))
        prior = float(np.log(self.good_share / (1 - self.good_share)))
        return prior, np.column_stack(
            [bad_weights, np.zeros(len(bad_weights)), good_weights]
        )

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        prior, vote_weights = self.log_odds()
        logit = sum(
            (
                lit(weights)[votes[i] + 1]
                for i, weights in enumerate(vote_weights.tolist())
            ),
            lit(prior),
        )
        return 1 / (1 + exp(-logit))


def score_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[LabelingRule] = RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return each row's id, signals, rule ``votes``, ``quality`` score and ``kept`` flag.

    Texts are scanned once. The model is fitted on all rows, including duplicates. Null texts and texts with no words
    score 0.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    votes = (
        add_signals(texts)
        .drop("text")
        .withColumn("votes", array(*[rule.vote() for rule in rules]))
    )
    votes = materialize_columnar(votes)
    quality = when(
        col("n_words") > 0, fit_label_model(votes, len(rules)).posterior(col("votes"))
    ).otherwise(0.0)
    return votes.withColumns(
        {"quality": quality, "kept": quality >= min_quality}
    ).withColumnRenamed("id", id_col)


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` column of all rows."""
    if not 0 < n_rules <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    rows = sorted(votes_df.groupBy("votes").count().collect())
    patterns = np.array([votes for votes, _ in rows], np.int64).reshape(-1, n_rules)
    return LabelModel.fit(patterns, np.array([count for _, count in rows], float))


def add_signals(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the quality signal columns used by the labeling rules.

    Words are split on ASCII whitespace. All signals are 0 for a text with no words.

    - ``word_chars``: code points in words.
    - ``n_other_chars``: non-letter ASCII characters in words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines``: non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in a 5-gram that occurs more than once.
    - ``n_letter_words``: words containing a letter.
    - ``n_upper_words``: uppercase words.
    - ``n_decorated_words``: words containing consecutive symbols, such as ``!!`` or ``##``.
    - ``n_stutters``: words identical to the previous word.
    - ``n_top_word``: occurrences of the most frequent word.
    """
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    return add_computed_columns(
        docs,
        sanitize_text(text_col),
        lambda batches: map(_compute_signals, batches),
        schema,
    )


def _compute_signals(texts: pa.Array) -> list[np.ndarray]:
    words, n_texts = split_words(texts), len(texts)
    text_offsets = np.searchsorted(words.text_no, np.arange(n_texts + 1))
    data, offsets = flatten_strings(words.distinct)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_values)[text_offsets])

    def lookup_and_sum(vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        return sum_per_text(np.asarray(vocab_values)[words.ids])

    def count_chars(chars: Sequence[int]) -> np.ndarray:
        return lookup_and_sum(
            np.diff(
                lengths_to_offsets(np.isin(np.arange(256), list(chars))[data])[offsets]
            )
        )

    same_text = np.diff(words.text_no, prepend=-1) == 0
    text_word_keys, frequencies = np.unique(
        words.text_no << 32 | words.ids, return_counts=True
    )
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, text_word_keys >> 32, frequencies)
    text_lines = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]

    signals = {
        "n_words": np.diff(text_offsets),
        "word_chars": lookup_and_sum(pc.utf8_length(words.distinct)),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": np.array([len(lines) - len(set(lines)) for lines in text_lines]),
        "n_repeat_words": sum_per_text(_in_repeated_window(words)),
        "n_lines": np.array([len(lines) for lines in text_lines]),
        "n_other_chars": count_chars(
            [byte for byte in range(128) if not chr(byte).isalpha()]
        ),
        "n_letter_words": lookup_and_sum(
            pc.match_substring_regex(words.distinct, r"\pL")
        ),
        "n_upper_words": lookup_and_sum(pc.utf8_is_upper(words.distinct)),
        "n_decorated_words": lookup_and_sum(
            pc.match_substring_regex(words.distinct, r"[!?#*$%&|<>=~^@+]{2}")
        ),
        "n_stutters": sum_per_text(same_text & (np.diff(words.ids, prepend=-1) == 0)),
        "n_top_word": top_word_counts,
    }
    return [signals[name] for name in SIGNALS]


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Flag words in n-grams that repeat within a text. Candidates are found by hash, then compared exactly."""
    n_windows = max(0, len(words.ids) - WINDOW_WORDS + 1)
    columns = [
        words.text_no[:n_windows],
        *(words.ids[shift : shift + n_windows] for shift in range(WINDOW_WORDS)),
    ]
    hashes = np.zeros(n_windows, np.int64)
    for column in columns:
        hashes = (hashes + column) * 0x2545F4914F6CDD1D
    sorted_hashes = np.sort(hashes)
    is_candidate = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    starts = np.flatnonzero(
        np.asarray(is_candidate) & (columns[0] == words.text_no[WINDOW_WORDS - 1 :])
    )

    starts = starts[np.lexsort([column[starts] for column in columns])]
    equals_next = np.all([np.diff(column[starts]) == 0 for column in columns], axis=0)
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[
        np.r_[starts[1:][equals_next], starts[:-1][equals_next]][:, None]
        + np.arange(WINDOW_WORDS)
    ] = True
    return is_repeated
