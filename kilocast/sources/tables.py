"""Schemas and readers for the seven input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kilocast.columns import DAY_COLUMNS, HOUR_COLUMNS, TIME_COLUMNS

ColumnTypes = Mapping[str, str]


def wide_columns(id_col: str) -> dict[str, str]:
    """Return the column names and types of the wide format."""
    return {
        id_col: "bigint",
        **dict.fromkeys(DAY_COLUMNS, "int"),
        **dict.fromkeys(HOUR_COLUMNS, "double"),
    }


DELIVERY_COLUMNS = {"delivery_id": "bigint", "received_at": "timestamp_ntz"}
ZONE_HOUR_COLUMNS = {"zone_id": "bigint", **dict.fromkeys(TIME_COLUMNS, "int")}
FEED_COLUMNS = {
    **ZONE_HOUR_COLUMNS,
    "load": "double",
    "reading_id": "bigint",
    "received_at": "timestamp_ntz",
}

TABLE_SCHEMAS: dict[str, ColumnTypes] = {
    "load_history": {**wide_columns("zone_id"), **DELIVERY_COLUMNS},
    "temp_history": {**wide_columns("station_id"), **DELIVERY_COLUMNS},
    "load_feed": FEED_COLUMNS,
    "shifted_feed": FEED_COLUMNS,
    "outside_forecasts": {
        **ZONE_HOUR_COLUMNS,
        "predicted_load": "double",
        "forecaster": "string",
        "forecast_id": "bigint",
        "issued_at": "timestamp_ntz",
    },
    "forecast_requests": {
        "request_id": "bigint",
        **ZONE_HOUR_COLUMNS,
        "temperature": "double",
        "requested_at": "timestamp_ntz",
    },
    "load_uploads": {
        "file_id": "bigint",
        "file_name": "string",
        "content": "string",
        "received_at": "timestamp_ntz",
    },
}

# Source types that may be cast to each declared type. Integer overflow fails the cast, and therefore the job.
CASTABLE_TYPES = {
    "int": {"tinyint", "smallint", "bigint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def to_ddl(columns: ColumnTypes) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def enforce_schema(df: DataFrame, columns: ColumnTypes, table_name: str) -> DataFrame:
    """Select and cast the declared columns, or raise ``SchemaError`` listing every missing or incompatible column."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{column} is {actual_types[column]}, not {dtype}"
            if column in actual_types
            else f"{column} is absent"
        )
        for column, dtype in columns.items()
        if actual_types.get(column) not in {dtype, *CASTABLE_TYPES.get(dtype, ())}
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.selectExpr(
        *[
            f"cast(`{column}` AS {dtype}) AS `{column}`"
            for column, dtype in columns.items()
        ]
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS`` and enforce its schema."""
    return enforce_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLE_SCHEMAS[name], name
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Stream the files of a table in ``TABLE_SCHEMAS``. ``options`` such as ``maxBytesPerTrigger`` set batch size."""
    # The file source accepts a directory or glob but not a single file, so express the name as a glob.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
        .options(**options)
        .parquet(pattern)
    )
