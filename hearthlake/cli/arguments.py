"""The arguments of each command."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import date, datetime

from hearthlake.cli import commands
from hearthlake.jobs.daily import JOB_IDS, REPORT_JOB_IDS
from hearthlake.jobs.run_log import utc_now
from hearthlake.queries.listing import discover_queries

_NAME_OR_PATH = "a catalog name or a Parquet path"


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hearthlake",
        description="Build and check the lakehouse. Times are in UTC.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *shared: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_arguments in shared:
            add_arguments(subparser)
        return subparser

    for command, job_ids in (
        (commands.daily, JOB_IDS),
        (commands.reports, REPORT_JOB_IDS),
    ):
        day = add(command, _lakehouse, _sources)
        day.add_argument("--job", choices=job_ids, help="run only this job")
        day.add_argument(
            "--redo",
            action="store_true",
            help="also run the jobs that are done for this run time",
        )

    configured = add(commands.configured, _lakehouse, _sources, _control)
    configured.add_argument(
        "--job", help="run only this job id and those it depends on"
    )

    add(commands.incremental, _lakehouse, _sources, _control)

    stream = add(commands.stream, _lakehouse, _sources)
    stream.add_argument("feed", help="the name of the feed")
    stream.add_argument(
        "--every",
        help="such as '1 minute', to keep running; by default it ends when caught up",
    )
    stream.add_argument("--files-per-batch", type=int)

    reload = add(commands.reload, _lakehouse, _sources)
    reload.add_argument("feed", help="the name of the feed")
    reload.add_argument(
        "--days",
        required=True,
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
    )

    curate = add(commands.curate, _lakehouse)
    curate.add_argument(
        "--folder", required=True, help="the folder that holds the date folders"
    )
    curate.add_argument(
        "--schema",
        required=True,
        help="the files' columns, such as 'id bigint, note string'",
    )
    curate.add_argument("--table", required=True, help="the table to replace")

    reconcile = add(commands.reconcile, _lakehouse, _two_sides)
    reconcile.add_argument(
        "--compare", required=True, nargs="+", help="the columns that must agree"
    )
    reconcile.add_argument(
        "--min-accuracy",
        type=float,
        default=100,
        help="the percentage of keys that must match",
    )

    release = add(commands.release, _lakehouse, _two_sides)
    release.add_argument("--release-id", required=True)
    release.add_argument(
        "--scripts", help="a folder of SQL validation scripts to run as well"
    )

    status = add(commands.status, _lakehouse)
    status.add_argument(
        "--days", type=int, default=30, help="how far to look back from the run time"
    )

    add(commands.health, _lakehouse)

    trend = add(commands.trend, _lakehouse)
    trend.add_argument("--subject", required=True, help="what was reconciled")
    trend.add_argument("--key", required=True, nargs="+", help="the key columns")
    trend.add_argument(
        "--since",
        required=True,
        type=datetime.fromisoformat,
        help="the run time of the earlier run",
    )

    compact = add(commands.compact, _lakehouse)
    compact.add_argument("tables", nargs="+", metavar="TABLE")

    add(commands.query, _query)
    return parser


def _lakehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lakehouse", required=True, help="the root folder of the tables"
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="such as 2025-07-01T09:00; by default now",
    )


def _sources(parser: ArgumentParser) -> None:
    either = parser.add_mutually_exclusive_group(required=True)
    either.add_argument(
        "--settings", help="a JSON or YAML file that describes the source systems"
    )
    either.add_argument(
        "--extracts",
        help="a folder of Parquet extracts that stands for the source systems",
    )


def _control(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--control", required=True, help=f"the control table: {_NAME_OR_PATH}"
    )


def _two_sides(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help=f"the rows as they were: {_NAME_OR_PATH}"
    )
    parser.add_argument("--target", required=True, help="the rows as they arrived")
    parser.add_argument("--key", required=True, nargs="+", help="the key columns")
    parser.add_argument(
        "--subject", required=True, help="what is compared; it names the audit tables"
    )


def _query(parser: ArgumentParser) -> None:
    queries = discover_queries()
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those listed below"
    )
    parser.add_argument("--extracts", required=True)
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    parser.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name:36}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
