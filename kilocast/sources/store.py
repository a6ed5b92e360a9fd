"""Plain Parquet result tables with idempotent writes, safe for reruns and replays."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from kilocast.sources.files import FileSystemClient, run_once, safe_overwrite_writer

Partition = tuple[int, ...]


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame backed by the written files."""
    safe_overwrite_writer(df, path).parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist yet."""
    parsed_schema = StructType.fromDDL(schema)
    if not FileSystemClient(spark, path).exists(path):
        return create_empty_df(spark, parsed_schema)
    return spark.read.schema(parsed_schema).parquet(path).select(*parsed_schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


class DatePartitionedTable:
    """A Parquet table partitioned by date columns, where writes touch only the affected partitions.

    Compatible with any Parquet reader. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ):
        self._spark = spark
        self._path = path
        self._partition_by = list(partition_by)
        self._schema = StructType.fromDDL(schema)
        self._staged = f"{path}.staged"
        self._flag = f"{path}.publishing"
        self._files = FileSystemClient(spark, path)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in ``df``. The date range bounds the result size."""
        return sorted(map(tuple, df.select(*self._partition_by).distinct().collect()))

    def read(self, partitions: Iterable[Partition] = ((),)) -> DataFrame:
        """Read the whole table or only the given partitions, each of which may be a prefix of the partition key."""
        partition_dirs = self._existing(partitions)
        if not partition_dirs:
            return create_empty_df(self._spark, self._schema)
        df = (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*partition_dirs)
        )
        return df.select(*self._schema.names)

    def fill_once(self, df: DataFrame) -> None:
        """Initialize the table with ``df``, unless a previous run already completed the initial write."""
        initial_rows = df.select(*self._schema.names)
        run_once(
            self._spark,
            f"{self._path}/_FILLED",
            lambda: write_table(initial_rows, self._path, self._partition_by),
        )

    def merge(
        self, updates: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> list[Partition]:
        """Rewrite the affected partitions with ``merge_fn(existing, updates)`` and return those partitions.

        Overwriting in place would destroy the rows needed to retry the merge. The result is therefore written to a
        staging directory first, and a flag file stays set until it is published. The next merge completes any
        interrupted publish before it starts. ``merge_fn`` must be idempotent when the same updates are reapplied.
        """
        if self._files.size(self._flag):
            self._publish_staged()
        partitions = self.partitions_of(updates)
        merged = merge_fn(self.read(partitions), updates).select(*self._schema.names)
        if self._existing(partitions):
            write_table(merged, self._staged)
            self._files.write(self._flag, b"1")
            self._publish_staged()
        elif partitions:
            self._write(merged, "overwrite")
        return partitions

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> list[Partition]:
        """Append one row per key not yet in the table, so replays are idempotent. Return the partitions of ``df``."""
        if partitions := self.partitions_of(df):
            new_rows = df.dropDuplicates(list(keys)).join(
                self.read(partitions), list(keys), "left_anti"
            )
            self._write(new_rows.select(*self._schema.names), "append")
        return partitions

    def _publish_staged(self) -> None:
        self._write(
            self._spark.read.schema(self._schema).parquet(self._staged), "overwrite"
        )
        self._files.write(self._flag, b"")

    def _write(self, df: DataFrame, mode: str) -> None:
        # Rebalance to limit the file count of small partitions and spread large partitions across tasks.
        writer = df.hint("rebalance", *self._partition_by).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._path, mode=mode, partitionBy=self._partition_by)

    def _folder(self, partition: Partition) -> str:
        return "/".join(
            [
                self._path,
                *(
                    f"{name}={value}"
                    for name, value in zip(self._partition_by, partition)
                ),
            ]
        )

    def _existing(self, partitions: Iterable[Partition]) -> list[str]:
        return [
            partition_dir
            for partition_dir in map(self._folder, partitions)
            if self._files.exists(partition_dir)
        ]
