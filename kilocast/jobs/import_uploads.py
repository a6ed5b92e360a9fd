"""Read a folder of hand-exported CSV files into typed zone-days."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kilocast.jobs.common import write_reports
from kilocast.runtime import materialize, temporary_tables
from kilocast.sources.uploads import (
    file_report,
    lines_of_folder,
    parse_lines,
    readable_rows,
    rejected_lines,
)


@temporary_tables()
def run(spark: SparkSession, folder: str, output_dir: str) -> dict[str, DataFrame]:
    """Write ``zone_days`` and a per-file report, and quarantine invalid files and lines with a rejection reason."""
    parsed = materialize(parse_lines(lines_of_folder(spark, folder)))
    builders = {
        "zone_days": readable_rows,
        "quarantine/uploads": rejected_lines,
        "reports/files": file_report,
    }
    return write_reports(
        spark,
        {name: partial(builder, parsed) for name, builder in builders.items()},
        output_dir,
    )
