"""Test helpers for building small DataFrames, running the SQL statements, and comparing results."""

import datetime as dt
import math
import os
from collections.abc import Iterable, Mapping, Sequence

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kilocast.columns import HOURS_PER_DAY, KEY_COLUMNS
from kilocast.plans.sql import build_statement
from kilocast.sources.tables import TABLE_SCHEMAS, table_path


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_day_rows(
    spark: SparkSession, id_col: str, series: Mapping[int, Sequence[float | None]]
) -> DataFrame:
    """Create one row per series and day from hourly series that start at hour 1 of 30 December 2007."""
    rows = []
    for series_id, values in series.items():
        padded = [*values, *[None] * HOURS_PER_DAY]
        for day in range(math.ceil(len(values) / HOURS_PER_DAY)):
            readings = padded[day * HOURS_PER_DAY : (day + 1) * HOURS_PER_DAY]
            rows.append(
                (series_id, dt.date(2007, 12, 30) + dt.timedelta(days=day), readings)
            )
    return make_df(spark, rows, f"{id_col} long, date date, readings array<double>")


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def sql(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            if os.path.exists(path := table_path(data_dir, table)):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(build_statement(name)).to_arrow_table()


def to_sorted_pandas(
    data: DataFrame | pa.Table, key: Sequence[str] = KEY_COLUMNS
) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by the key columns."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.to_pandas().sort_values(list(key), ignore_index=True)


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a 1e-9 tolerance."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert tables[0].num_rows == tables[1].num_rows
    scalar_fields = [f for f in tables[0].schema if not pa.types.is_list(f.type)]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual_table, expected_table = (table.sort_by(sort_keys) for table in tables)
    for name in actual_table.column_names:
        left, right = (
            actual_table[name].combine_chunks(),
            expected_table[name].combine_chunks(),
        )
        if pa.types.is_list(left.type):
            assert left.value_lengths().equals(right.value_lengths()), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            values = [column.drop_null().to_numpy() for column in (left, right)]
            np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-9, err_msg=name)
        else:
            assert left.equals(right), name


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
