"""End-to-end job tests, from CSV input to output directories."""

import datetime as dt

import numpy as np
import pytest
from kilocast.jobs import merge_uploads
from kilocast.runtime import get_checkpoint_dir
from kilocast.sources.tables import to_ddl, read_table
from tests.helpers import make_df, sql, collect_sorted_tuples
from tests.odd_tables import CSV_HEADER, CSV_HOURLY_ONES


def test_merge_uploads_is_idempotent_and_reports_every_file_regardless_of_name(
    spark, tmp_path
):
    def make_csv_line(day: int, h1_value: object) -> str:
        return f"7,2008,2,{day},{h1_value},{CSV_HOURLY_ONES[2:]}"

    # Synthetic uploads: file name -> (file ID, arrival day in March, CSV lines).
    uploads = {
        "_x.csv": (
            1,
            3,
            [
                CSV_HEADER,
                make_csv_line(1, 10),
                make_csv_line(1, 11),
                make_csv_line(30, 12),
                "7,2008",
            ],
        ),
        ".y": (
            2,
            2,
            [
                CSV_HEADER,
                make_csv_line(1, 20),
                make_csv_line(2, 21),
                make_csv_line(4, 22),
            ],
        ),
        "a+b %20[1].csv": (3, 2, [CSV_HEADER, make_csv_line(4, "NA")]),
        "empty.csv": (4, 9, []),
        "_empty": (5, 9, []),
        "header.csv": (6, 9, [CSV_HEADER]),
    }
    (tmp_path / "inbox").mkdir()
    for name, (_, _, lines) in uploads.items():
        (tmp_path / "inbox" / name).write_text("\n".join(lines))
    arrivals = [
        (name, file_id, dt.datetime(2008, 3, arrival_day))
        for name, (file_id, arrival_day, _) in uploads.items()
    ]
    arrivals_df = make_df(spark, arrivals, to_ddl(merge_uploads.ARRIVAL_COLUMNS))
    arrivals_df.write.parquet(str(tmp_path / "arrivals"))
    history_lines = [
        f"{CSV_HEADER},received_at",
        *(f"{make_csv_line(day, 0)},2008-03-02T00:00:00" for day in (1, 2, 3)),
    ]
    (tmp_path / "load.csv").write_text("\n".join(history_lines))

    for _ in range(2):
        outputs = merge_uploads.run(
            spark,
            *(
                str(tmp_path / name)
                for name in ("inbox", "load.csv", "out", "arrivals")
            ),
        )
        assert collect_sorted_tuples(
            outputs["history"], "day", "h1", "action", "file_id", "n_lines", "conflict"
        ) == [
            (1, 11, "replaced", 1, 3, True),
            (2, 0, "kept", None, 1, False),
            (3, 0, "kept", None, 0, False),
            (4, None, "inserted", 3, 2, False),
        ]
    assert collect_sorted_tuples(outputs["quarantine/uploads"], "file", "reason") == [
        ("_empty", "no_header"),
        ("_x.csv", "impossible_date"),
        ("_x.csv", "wrong_field_count"),
        ("empty.csv", "no_header"),
    ]
    expected_counts = dict.fromkeys(uploads, (0, 0, 0)) | {
        "_x.csv": (2, 2, 0),
        ".y": (3, 0, 0),
        "a+b %20[1].csv": (1, 0, 1),
    }
    assert {
        row[0]: row[1:] for row in collect_sorted_tuples(outputs["reports/files"])
    } == expected_counts
    assert collect_sorted_tuples(outputs["reports/conflicting_days"], "day") == [(1,)]
