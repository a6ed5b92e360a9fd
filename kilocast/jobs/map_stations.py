"""Find the weather station that best explains each zone's load, and store the map."""

from pyspark.sql import DataFrame, SparkSession

from kilocast.jobs.common import preparation_reports, take_in, write_reports
from kilocast.runtime import temporary_tables


@temporary_tables()
def run(
    spark: SparkSession, load_path: str, temp_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write ``station_map`` and reports on duplicate days, stage counts, correlations and weakly correlated zones."""
    prepared, ingest_reports = take_in(spark, load_path, temp_path)
    return write_reports(
        spark, {**preparation_reports(prepared), **ingest_reports}, output_dir
    )
