"""Tests for schema enforcement, CSV ingestion and table storage."""

import csv

import pytest
from kilocast.operators.deliveries import get_latest_days
from kilocast.operators.ranking import max_row_per_key
from kilocast.plans import ingestion
from kilocast.sources.store import DatePartitionedTable, write_table
from kilocast.sources.tables import (
    TABLE_SCHEMAS,
    SchemaError,
    enforce_schema,
    read_table,
)
from tests.helpers import make_df, sql, collect_sorted_tuples


def test_schema_error_lists_all_mismatches(spark, odd_dir):
    history_df = read_table(spark, odd_dir, "load_history")
    with pytest.raises(SchemaError, match="year is string, not int; h7 is absent"):
        enforce_schema(
            history_df.drop("h7").withColumn("year", history_df.year.cast("string")),
            TABLE_SCHEMAS["load_history"],
            "history",
        )


def test_write_table_overwrites_only_previous_output(spark, tmp_path):
    output_dir = tmp_path / "results"
    for _ in range(2):
        write_table(spark.range(3), str(output_dir))
    (output_dir / "notes.txt").write_text("kept")
    for path in (output_dir, output_dir / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(3), str(path))
    assert (output_dir / "notes.txt").read_text() == "kept"


def test_rejected_uploads_have_reasons(spark, odd_dir):
    assert collect_sorted_tuples(ingestion.upload_rejects(spark, odd_dir)) == [
        (1, "blank_line", 1),
        (1, "unreadable_key", 1),
        (4, "unreadable_key", 3),
        (4, "wrong_field_count", 2),
        (5, "missing_column", 1),
        (6, "repeated_column", 1),
        (9, "no_header", 0),
        (10, "no_header", 0),
    ]


class TestDatedTable:
    SCHEMA = "id int, version int, day int"

    @pytest.fixture
    def table(self, spark, tmp_path) -> DatePartitionedTable:
        table = DatePartitionedTable(
            spark, str(tmp_path / "table"), self.SCHEMA, ["day"]
        )
        self.upsert(spark, table, [(1, 1, 1), (2, 5, 1), (3, 1, 2)])
        return table

    def upsert(self, spark, table, rows) -> None:
        updates_df = make_df(spark, rows, self.SCHEMA)
        table.merge(
            updates_df,
            lambda target_df, source_df: max_row_per_key(
                target_df.union(source_df), ["id", "day"], ["version"]
            ),
        )

    def test_upsert_rewrites_only_affected_partitions(self, spark, table, tmp_path):
        unaffected_files = set((tmp_path / "table/day=2").iterdir())
        self.upsert(spark, table, [(1, 2, 1), (2, 4, 1), (4, 1, 3)])
        assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "table"))) == [
            (1, 2, 1),
            (2, 5, 1),
            (3, 1, 2),
            (4, 1, 3),
        ]
        assert set((tmp_path / "table/day=2").iterdir()) == unaffected_files

    def test_merge_recovers_from_interrupted_overwrite_without_data_loss(
        self, spark, table, tmp_path, monkeypatch
    ):
        def clear_partition_and_fail(*_):
            for file in (tmp_path / "table/day=1").iterdir():
                file.unlink()
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(DatePartitionedTable, "_write", clear_partition_and_fail)
            self.upsert(spark, table, [(1, 2, 1)])
        self.upsert(spark, table, [(1, 2, 1)])
        assert collect_sorted_tuples(table.read()) == [(1, 2, 1), (2, 5, 1), (3, 1, 2)]

    def test_append_new_is_idempotent(self, spark, table):
        for _ in range(2):
            table.append_new(
                make_df(spark, [(1, 1, 1), (7, 1, 1), (7, 1, 1)], self.SCHEMA), ["id"]
            )
        assert collect_sorted_tuples(table.read([(1,)])) == [
            (1, 1, 1),
            (2, 5, 1),
            (7, 1, 1),
        ]


def test_quarantined_deliveries_retain_all_columns(spark, odd_dir, tmp_path):
    ingestion.validate_histories(spark, odd_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/temp_history"))
    assert quarantined_df.columns == [*TABLE_SCHEMAS["temp_history"], "reason"]
    assert collect_sorted_tuples(quarantined_df.select("reason").distinct()) == [
        ("impossible_date",),
        ("missing_key",),
    ]
