"""Report queries that run each operator on a full table in a data directory, with reference SQL for some of them.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    format_string,
    sha2,
    size,
    transform,
)

from kilocast.llm.bpe import encode_and_decode
from kilocast.llm.line_dedup import dedup_lines
from kilocast.llm.mixing import plan_mix
from kilocast.llm.pii import RECOGNIZERS, detect_pii
from kilocast.llm.quality import score_quality
from kilocast.llm.simhash import near_duplicate_groups
from kilocast.llm.token_counts import count_tokens
from kilocast.llm.toxicity import fit_from_flags
from kilocast.llm.url_filter import extract_aliases, classify_urls
from kilocast.llm.vector_search import find_nearest_neighbours
from kilocast.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4
TOKEN_LIMIT = 512
QUERY_SAMPLE_INTERVAL = 20
N_NEIGHBOURS = 20

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per base PII type, a digest of the base spans, and all spans with scores."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detect_pii(read(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            count_spans(recognizer.kind)
            for recognizer in RECOGNIZERS
            if recognizer.base
        ],
        sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        col("spans.score").alias("scores"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized = encode_and_decode(read(spark, data_dir, "documents"), packed=True)
    digests = [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return tokenized.select("doc_id", "n_tokens", *digests)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    docs = read(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, max_bits=MAX_DIFFERING_BITS
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and the number of words it contributes to the mix."""
    mix_plan = plan_mix(read(spark, data_dir, "documents"), SOURCE_WEIGHTS, MAX_EPOCHS)
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and reason, based on URL rules and the aliases declared in its HTML."""
    pages = read(spark, data_dir, "pages")
    rules = spark.createDataFrame(
        list(URL_RULES), "action string, host string, path string"
    )
    classified = classify_urls(
        pages.select("page_id", "url"), rules, extract_aliases(pages)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "reason")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the ``TOKEN_LIMIT`` context length."""
    counts = count_tokens(read(spark, data_dir, "documents"))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labels and return each document's toxicity flag and per-category probabilities."""
    docs = read(spark, data_dir, "documents")
    model = fit_from_flags(docs, read(spark, data_dir, "labels"))
    probability_cols = [f"p_{category}" for category in reversed(model.categories)]
    return model.score(docs).select(
        "doc_id", col("rejected").alias("toxic"), *probability_cols
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product of every 20th embedding, excluding itself."""
    vectors = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors,
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        N_NEIGHBOURS,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main signals and quality score. Very short or repetitive texts are always rejected."""
    scored = score_quality(read(spark, data_dir, "documents"))
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    passes_filters = (~base_failed & col("kept")).alias("kept")
    return scored.select(
        "doc_id",
        *signal_cols,
        base_failed.alias("base_failed"),
        passes_filters,
        "quality",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences. Return each text with its original and removed line counts."""
    return dedup_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


# DuckDB reference query for the ``url_verdicts`` columns that depend only on the rules.
LONGEST_RULE_SQL = f"""
WITH rules(action, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, arg_max(rules.host || rules.path, length(rules.host || rules.path)) AS rule
FROM urls
LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
GROUP BY ALL
"""
