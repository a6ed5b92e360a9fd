"""Tests for the table-level reports and the corpus pipeline."""

import hashlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kilocast.llm import queries
from kilocast.llm.vocabulary import resolve_tokenizer_path
from kilocast.runtime import get_checkpoint_dir
from kilocast.sources.files import FileSystemClient
from kilocast.sources.tables import table_path
from tests.helpers import (
    assert_same_rows,
    make_df,
    physical_plan,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

REPORT_COLUMNS = {
    queries.personal_data: "doc_id n_email n_ip n_card n_phone base_sha256 spans scores",
    queries.token_digests: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.near_duplicates: "doc_id fingerprint component_id",
    queries.source_mix: "doc_id size source_size target taken copies source",
    queries.url_verdicts: "page_id host path rule verdict reason",
    queries.token_counts: "doc_id n_bytes n_tokens over_limit",
    queries.toxicity_scores: "doc_id toxic p_toxic p_threat p_contempt p_insult",
    queries.similar_vectors: "query_id rank vec_id score",
    queries.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept quality",
    queries.deduplicated_lines: "doc_id text n_lines n_removed",
}


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("report", REPORT_COLUMNS)
def test_empty_tables_produce_empty_reports(spark, sample_dir, tmp_path, report):
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_table(table_path(sample_dir, name)).slice(0, 0),
            table_path(str(tmp_path), name),
        )
    result = report(spark, str(tmp_path))
    assert (result.columns, result.collect()) == (REPORT_COLUMNS[report].split(), [])


def test_digests_match_operator_outputs(spark, tmp_path):
    # The email address and SSN are synthetic.
    text = "é a@b.org SSN 123-45-6789"
    make_documents_df(spark, [text, None]).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    assert [
        row[1:7]
        for row in collect_sorted_tuples(queries.personal_data(spark, str(tmp_path)))
    ] == [
        (1, 0, 0, 0, sha256(b"email:2:9"), "email:2:9,ssn:14:25"),
        (0, 0, 0, 0, sha256(b""), ""),
    ]
    ids = Tokenizer.from_file(str(resolve_tokenizer_path())).encode(text).ids
    assert collect_sorted_tuples(queries.token_digests(spark, str(tmp_path))) == [
        (0, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(text.encode())),
        (1, 0, sha256(b""), sha256(b"")),
    ]


@pytest.mark.parametrize(
    "report", [queries.personal_data, queries.token_digests, queries.token_counts]
)
def test_row_level_reports_prune_columns_and_use_one_udf_pass(
    spark, sample_dir, report
):
    plan = physical_plan(report(spark, sample_dir))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


@pytest.mark.parametrize(
    "report",
    [queries.near_duplicates, queries.url_verdicts, queries.deduplicated_lines],
)
def test_graph_reports_clean_up_unused_checkpoints(spark, larger_dir, report):
    checkpoint_dir = get_checkpoint_dir(spark)
    existing_tables = set(
        FileSystemClient(spark, checkpoint_dir).names(checkpoint_dir, "table-*")
    )
    result = report(spark, larger_dir)
    new_tables = (
        set(FileSystemClient(spark, checkpoint_dir).names(checkpoint_dir, "table-*"))
        - existing_tables
    )
    assert new_tables and new_tables <= {
        path.split("/")[-2] for path in result.inputFiles()
    }
    assert result.collect()


def test_url_rules_match_reference_sql(spark, larger_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW pages AS SELECT * FROM '{table_path(larger_dir, 'pages')}'"
        )
        expected = connection.sql(queries.LONGEST_RULE_SQL).to_arrow_table()
    assert_same_rows(
        queries.url_verdicts(spark, larger_dir).select(expected.column_names), expected
    )


def test_pipeline_applies_every_stage(spark, larger_dir, tmp_path, monkeypatch):
    sample_df = queries.read(spark, larger_dir, "documents")
    edge_case_rows = [
        (-1 - i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None, "no id", "en", "x", 5)]
    docs_df = with_conflicting_columns(
        sample_df.union(make_df(spark, edge_case_rows, sample_df.schema.toDDL())),
        "rejected",
        "row",
        "size",
        "n_lines",
    )
    docs_df.coalesce(2).write.parquet(table_path(str(tmp_path), "documents"))
    (tmp_path / "labels.parquet").symlink_to(table_path(larger_dir, "labels"))

    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, df, data_dir):
            assert df.dtypes == docs_df.dtypes
            stage_inputs.append(df.collect())
            return stage(session, df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    tokenized = corpus_pipeline.run(spark, str(tmp_path)).collect()
    raw, non_toxic, line_deduped, doc_deduped, mixed = stage_inputs

    labels = dict(
        collect_sorted_tuples(
            queries.read(spark, larger_dir, "labels"), "doc_id", "toxic"
        )
    )
    non_toxic_ids = {row.doc_id for row in non_toxic}
    assert np.mean(
        [(doc_id in non_toxic_ids) != toxic for doc_id, toxic in labels.items()]
    ) >= 0.95 and len(non_toxic) < len(raw)

    line_counts = Counter(
        line
        for row in line_deduped
        if (row.doc_id or 0) > 0
        for line in row.text.split("\n")
    )
    assert len(line_deduped) == len(non_toxic) and all(
        count == 1 for line, count in line_counts.items() if any(map(str.isalpha, line))
    )
    assert all(
        row.n_chars == len(row.text) for row in line_deduped if row.n_chars is not None
    )

    assert (
        len({row.doc_id for row in doc_deduped})
        == len({row.text for row in doc_deduped})
        == len(doc_deduped)
        < len(line_deduped)
    )
    assert set(mixed) < set(doc_deduped) and 1 < max(Counter(mixed).values()) <= 3

    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in tokenized)
    assert all(
        row[name] == name
        for row in tokenized
        for name in ("rejected", "row", "size", "n_lines")
    )
