"""Command-line interface with one subcommand per batch job."""

import argparse
import datetime as dt
from collections.abc import Sequence
from types import ModuleType

import kilocast
from kilocast.jobs import (
    evaluate_neighbours,
    forecast_month,
    forecast_week,
    import_uploads,
    map_stations,
    merge_uploads,
    verify_week,
)
from kilocast.models.boosting import METHODS
from kilocast.session import get_session
from kilocast.sources.tables import SchemaError


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Options map to job parameters by name, and omitted options use the job's defaults."""
    parser = argparse.ArgumentParser(prog="kilocast", description=kilocast.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: ModuleType, history_args: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        if history_args:
            subparser.add_argument(
                "--load",
                dest="load_path",
                required=True,
                help="load history, CSV or *.parquet",
            )
            subparser.add_argument(
                "--temp",
                dest="temp_path",
                required=True,
                help="weather history, CSV or *.parquet",
            )
        subparser.add_argument(
            "--output", dest="output_dir", required=True, help="folder for the results"
        )
        return subparser

    add_command("map-stations", map_stations)

    month_parser = add_command("forecast-month", forecast_month)
    month_parser.add_argument("--year", type=int)
    month_parser.add_argument("--month", type=int)
    month_parser.add_argument(
        "--method", choices=METHODS, help="how the trees are fitted"
    )

    week_parser = add_command("forecast-week", forecast_week)
    verify_parser = add_command("verify-week", verify_week)
    verify_parser.add_argument(
        "--feed", dest="feed_path", required=True, help="true loads, as Parquet"
    )
    for subparser in (week_parser, verify_parser):
        subparser.add_argument(
            "--start",
            type=dt.date.fromisoformat,
            help="first day to forecast, as YYYY-MM-DD",
        )
        subparser.add_argument(
            "--days", dest="n_days", type=int, help="number of days to forecast"
        )

    merge_parser = add_command("merge-uploads", merge_uploads, history_args=False)
    merge_parser.add_argument("--folder", required=True, help="CSV files")
    merge_parser.add_argument(
        "--load",
        dest="load_path",
        required=True,
        help="load history to start from, CSV or *.parquet",
    )
    merge_parser.add_argument(
        "--arrivals",
        dest="arrivals_path",
        help="Parquet table of file, file_id and received_at",
    )

    add_command("evaluate-neighbours", evaluate_neighbours).add_argument(
        "--k", type=int, help="number of neighbours"
    )
    add_command("import-uploads", import_uploads, history_args=False).add_argument(
        "--folder", required=True, help="CSV files"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, print its output paths, and preview each report."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    try:
        outputs = args.pop("job").run(get_session(), **args)
    except (SchemaError, FileExistsError) as exc:
        parser.error(str(exc))
    for name, df in outputs.items():
        print(f"{args['output_dir']}/{name}")
        if name.startswith("reports/"):
            df.show(truncate=False)
