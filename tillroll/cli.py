"""Run the sales jobs. The exit code is 0 if all went well and 1 if something needs attention."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from tillroll import commands
from tillroll.errors import TillrollError
from tillroll.registry import discover_queries
from tillroll.runtime.session import build_session

log = logging.getLogger(__name__)

_CSV_FOLDER_HELP = "folder of CSV files, subfolders included"
_PARQUET_FOLDER_HELP = "folder of Parquet files, subfolders included"
_OUTPUT_TABLE_HELP = "such as OUTPUT_ROOT/stores/summary_store"


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the command that ``arguments`` name, by default those of the process."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        return options.command(
            build_session(options.master, dict(options.conf)), options
        )
    except (TillrollError, FileNotFoundError) as error:
        log.error("%s", error)
        return commands.NEEDS_ATTENTION


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, **required: str) -> argparse.ArgumentParser:
        added = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(command=command)
        for name, meaning in required.items():
            added.add_argument(
                "--" + name.replace("_", "-"), required=True, help=meaning
            )
        return added

    rollup = add(commands.rollup, output_root="where stores/ and plots/ go")
    refresh = add(commands.refresh_top_five, output_root="where stores/ is")
    add(
        commands.load_table,
        csv_folder=_CSV_FOLDER_HELP,
        table="database.table",
        location="its files",
    )
    add(
        commands.load_files,
        csv_folder=_CSV_FOLDER_HELP,
        target="where the table and its ledger are",
    )
    add(
        commands.check_files,
        csv_folder=_CSV_FOLDER_HELP,
        output="a new folder for the reports",
    )

    vetted = add(
        commands.publish_vetted,
        csv_folder=_CSV_FOLDER_HELP,
        output_root="where stores/ is",
        records="a new folder for the records, filed by outcome",
    )
    with_history = "where stores/ and history/ are"
    history = add(
        commands.load_history,
        parquet_folder=_PARQUET_FOLDER_HELP,
        output_root=with_history,
    )
    withdraw = add(commands.withdraw_loads, output_root=with_history)
    withdraw.add_argument(
        "start", type=date.fromisoformat, help="the first day to take back"
    )
    withdraw.add_argument("end", type=date.fromisoformat, help="the day after the last")
    close = add(
        commands.close_months,
        parquet_folder=_PARQUET_FOLDER_HELP,
        target="where figures go",
    )
    close.add_argument(
        "--delay-hours", type=float, default=72, help="from month's end to close"
    )

    load = add(
        commands.apply_load,
        parquet_folder=_PARQUET_FOLDER_HELP,
        load_id="names the load, so that it is never applied twice",
        target="where the table is kept",
    )
    load.add_argument("kind", choices=commands.INCREMENTAL_TABLES)

    stream = add(commands.stream, output_root="where stores/, live/ and progress/ go")
    stream.add_argument("job", choices=commands.STREAMING_JOBS)
    stream.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    watched = stream.add_mutually_exclusive_group(required=True)
    watched.add_argument("--csv-folder", help=_CSV_FOLDER_HELP)
    watched.add_argument("--parquet-folder", help=_PARQUET_FOLDER_HELP)

    queries = discover_queries()
    query = add(commands.query, data_dir="folder that holds <table>.parquet")
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those below"
    )
    query.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(queries[name]).splitlines()[0]}"
        for name in sorted(queries)
    )
    show = add(commands.show, path=_OUTPUT_TABLE_HELP)
    show.add_argument(
        "--kind",
        choices=commands.INCREMENTAL_TABLES,
        help="if the path is a target of apply-load",
    )
    add(commands.unused_folders, path=_OUTPUT_TABLE_HELP)

    for ranking in (rollup, refresh):
        ranking.add_argument("--table", help="catalog table to read, as database.table")
        ranking.add_argument(
            "--csv-folder", help=f"{_CSV_FOLDER_HELP}, read if the table cannot be"
        )
        ranking.add_argument(
            "--mixed-headers",
            action="store_true",
            help="read each CSV file by its own header",
        )
        ranking.add_argument(
            "--top-five-store", default="top_five_store", help="its name"
        )
    for publishing in (rollup, stream, vetted, history, withdraw):
        publishing.add_argument(
            "--summary-store", default="summary_store", help="its name"
        )
    for publishing in (rollup, stream, vetted):
        publishing.add_argument(
            "--writer",
            help="module:function that opens an item writer for a store name",
        )
    for delivering in (refresh, close, query, show):
        delivering.add_argument(
            "--output", help="write the whole result to this new folder"
        )
        delivering.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
        delivering.add_argument(
            "--rows", type=int, default=20, help="rows to show otherwise"
        )
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value
