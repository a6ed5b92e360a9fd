"""Merge a folder of uploaded CSV files into the stored load history, accounting for every file and line."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, max_by, struct, when, xxhash64

from kilocast.columns import DAY_COLUMNS, HOUR_COLUMNS, LOAD, MONTH_COLUMNS
from kilocast.jobs.common import read_history, run_parts, write_reports
from kilocast.operators.deliveries import (
    count_conflicting_hours,
    get_latest_days,
    day_rejection_reason,
)
from kilocast.operators.joins import skew_aware_lookup_join
from kilocast.operators.reshape import to_wide
from kilocast.runtime import materialize, materialize_columnar, temporary_tables
from kilocast.sources.store import DatePartitionedTable
from kilocast.sources.tables import enforce_schema, to_ddl
from kilocast.sources.uploads import (
    UPLOAD_COLUMNS,
    file_report,
    lines_of_folder,
    parse_lines,
    rejected_lines,
)

ARRIVAL_COLUMNS = {
    "file": "string",
    "file_id": "bigint",
    "received_at": "timestamp_ntz",
}
STORED_COLUMNS = {
    **UPLOAD_COLUMNS,
    "action": "string",
    "file_id": "bigint",
    "n_lines": "bigint",
    "conflict": "boolean",
    "received_at": "timestamp_ntz",
}

ZONE_DAY_KEY = ["zone_id", *DAY_COLUMNS]
UPSERT_COLUMNS = [*HOUR_COLUMNS, "file_id", "received_at"]


@temporary_tables()
def run(
    spark: SparkSession,
    folder: str,
    load_path: str,
    output_dir: str,
    arrivals_path: str | None = None,
) -> dict[str, DataFrame]:
    """Upsert uploaded zone-days into ``history``, which the first run seeds with the latest records in ``load_path``.

    Uploads are deduplicated to the latest line per zone-day, ordered by arrival time, file id and line position.
    That line replaces the entire stored row if it arrived later. ``action`` records each row's last change. Only
    month partitions present in the uploads are rewritten. Reruns are idempotent, even after an interrupted run.

    The table at ``arrivals_path`` maps each ``file`` name to its ``file_id`` and ``received_at``. For unlisted files,
    these default to a hash of the file name and the modification time.
    """
    parsed = parse_lines(lines_of_folder(spark, folder))
    invalid_key_reason = when(col("line").isNotNull(), day_rejection_reason("zone_id"))
    parsed = materialize_columnar(
        parsed.withColumn("reason", coalesce("reason", invalid_key_reason))
    )
    valid_lines = parsed.filter("line IS NOT NULL AND reason IS NULL")
    updates = materialize(
        _deduplicate_upload_lines(_add_arrival_metadata(valid_lines, arrivals_path))
    )
    history, reports = read_history(spark, load_path, LOAD)

    def merge_history() -> dict[str, DataFrame]:
        table = DatePartitionedTable(
            spark, f"{output_dir}/history", to_ddl(STORED_COLUMNS), MONTH_COLUMNS
        )
        audit_defaults = [
            "'kept' AS action",
            "bigint(null) AS file_id",
            "0L AS n_lines",
            "false AS conflict",
        ]
        table.fill_once(
            to_wide(get_latest_days(history, "zone_id"))
            .hint("rebalance", *MONTH_COLUMNS)
            .selectExpr("*", *audit_defaults)
        )
        table.merge(updates, _upsert_uploads)
        return {"history": table.read()}

    reports = {
        **reports,
        "quarantine/uploads": partial(rejected_lines, parsed),
        "reports/files": partial(file_report, parsed),
        "reports/conflicting_days": lambda: updates.filter("conflict").select(
            *ZONE_DAY_KEY, "n_lines", "file_id"
        ),
    }
    return run_parts(
        spark, merge_history, partial(write_reports, spark, reports, output_dir)
    )


def _add_arrival_metadata(lines: DataFrame, arrivals_path: str | None) -> DataFrame:
    defaults = {"file_id": xxhash64("file"), "received_at": col("changed_at")}
    if arrivals_path is None:
        return lines.withColumns(defaults)
    arrivals = enforce_schema(
        lines.sparkSession.read.parquet(arrivals_path), ARRIVAL_COLUMNS, arrivals_path
    )
    joined = skew_aware_lookup_join(lines, arrivals, ["file"], list(defaults), "left")
    return joined.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def _deduplicate_upload_lines(lines: DataFrame) -> DataFrame:
    deduped = lines.groupBy(*ZONE_DAY_KEY).agg(
        max_by(
            struct(*UPSERT_COLUMNS), struct("received_at", "file_id", "place")
        ).alias("_winner"),
        count("*").alias("n_lines"),
        (count_conflicting_hours() > 0).alias("conflict"),
    )
    return deduped.select(*ZONE_DAY_KEY, "_winner.*", "n_lines", "conflict")


def _upsert_uploads(stored: DataFrame, days: DataFrame) -> DataFrame:
    updates = days.select(
        *ZONE_DAY_KEY, struct(*UPSERT_COLUMNS, "n_lines", "conflict").alias("_upload")
    )
    should_upsert = "action IS NULL OR _upload.received_at > received_at"
    return stored.join(updates, ZONE_DAY_KEY, "full").selectExpr(
        *ZONE_DAY_KEY,
        *[
            f"if({should_upsert}, _upload.{name}, {name}) AS {name}"
            for name in UPSERT_COLUMNS
        ],
        f"CASE WHEN action IS NULL THEN 'inserted' WHEN {should_upsert} THEN 'replaced' ELSE action END AS action",
        *[
            f"coalesce(_upload.{name}, {name}) AS {name}"
            for name in ("n_lines", "conflict")
        ],
    )
