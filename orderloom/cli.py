"""Command line: run the batch jobs, a streaming job or a ready-made query."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from orderloom.analytics.returns import revenue_after_returns
from orderloom.plans import amendments
from orderloom.plans.analysis import analyse
from orderloom.plans.bronze import (
    BatchRejectedError,
    ingest_checked_csv,
    ingest_csv,
    ingest_gated_csv,
    ingest_json,
)
from orderloom.plans.lake import Lake
from orderloom.plans.maintenance import compact, find_idle_customers
from orderloom.plans.medallion import STAGES, run_medallion
from orderloom.plans.silver import store_totals, transform
from orderloom.plans.star import StarSchema
from orderloom.quality.files import audit_csv_files
from orderloom.queries import catalogue
from orderloom.schemas import ORDER_FEED, ORDER_RETURNS
from orderloom.session import build_session
from orderloom.settings import Settings
from orderloom.sources.archive import read_csv_lines
from orderloom.sources.tables import read_table, write_table
from orderloom.streaming.jobs import JOBS, run_job

CommandHandler = Callable[[Lake, argparse.Namespace], object]

_LOADERS = {
    "csv": ingest_csv,
    "checked-csv": ingest_checked_csv,
    "gated-csv": ingest_gated_csv,
    "json": ingest_json,
}


def _open_lake(arguments: argparse.Namespace) -> Lake:
    if arguments.settings:
        settings = Settings.from_yaml(arguments.settings, arguments.root)
    elif arguments.root:
        settings = Settings.under(arguments.root)
    else:
        raise SystemExit("say where the layers are with --root or --settings")
    spark = build_session(settings.app_name)
    if settings.shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", settings.shuffle_partitions)
    return Lake(spark, settings)


def _handle_audit(lake: Lake, _: argparse.Namespace) -> None:
    lines_df = read_csv_lines(lake.spark, lake.csv_landing)
    audit_df = (
        lines_df.select("file_id", "file_name")
        .distinct()
        .join(audit_csv_files(lines_df), "file_id")
    )
    report_df = lake.gold("csv_file_audit", audit_df.schema).overwrite(audit_df).read()
    report_df.filter("header_status <> 'ok' OR duplicate_of IS NOT NULL").orderBy(
        "file_id"
    ).show(truncate=False)


def _handle_ingest(lake: Lake, arguments: argparse.Namespace) -> None:
    _LOADERS[arguments.source](lake, "append" if arguments.append else "overwrite")


def _handle_run(lake: Lake, arguments: argparse.Namespace) -> None:
    run_medallion(lake, arguments.run_id, arguments.until, _LOADERS[arguments.source])


def _handle_merge(lake: Lake, arguments: argparse.Namespace) -> None:
    amendments.merge(lake, read_table(lake.spark, arguments.feed, schema=ORDER_FEED))
    store_totals(lake)


def _parse_month(text: str) -> date:
    try:
        return date.fromisoformat(f"{text}-01")
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text} is not a month such as 2024-06"
        ) from None


def _handle_backfill(lake: Lake, arguments: argparse.Namespace) -> None:
    feed_df = read_table(lake.spark, arguments.feed, schema=ORDER_FEED)
    amendments.backfill(lake, feed_df, arguments.month.year, arguments.month.month)
    store_totals(lake)


def _handle_anonymise(lake: Lake, arguments: argparse.Namespace) -> None:
    if arguments.customers:
        amendments.erase_customers(lake, read_table(lake.spark, arguments.customers))
    elif arguments.as_of:
        amendments.erase_customers(
            lake,
            find_idle_customers(lake.sales(), arguments.idle_days, arguments.as_of),
        )
    else:
        raise SystemExit("say with --as-of from which day the idle days count back")


def _handle_returns(lake: Lake, arguments: argparse.Namespace) -> None:
    returns_df = read_table(lake.spark, arguments.notices, schema=ORDER_RETURNS)
    lake.gold("revenue_after_returns").overwrite(
        revenue_after_returns(lake.sales(), returns_df)
    )


def _handle_star(lake: Lake, _: argparse.Namespace) -> None:
    StarSchema(lake).load(lake.sales())


def _handle_stream(lake: Lake, arguments: argparse.Namespace) -> None:
    run_job(lake, arguments.job, arguments.every)


def _handle_query(arguments: argparse.Namespace) -> None:
    result = catalogue()[arguments.name](build_session(), arguments.data_dir)
    if arguments.output:
        write_table(result, arguments.output, mode="errorifexists")
    else:
        result.show(truncate=40)


def _handle_list_queries(_: argparse.Namespace) -> None:
    for name, query in catalogue().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--source", choices=_LOADERS, default="csv", help="kind of files to load"
    )
    feed_parser = argparse.ArgumentParser(add_help=False)
    feed_parser.add_argument(
        "feed", help="Parquet table of the ten order columns and received_at"
    )

    def add_lake_command(
        name: str,
        handler: CommandHandler,
        help_text: str,
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=help_text)
        subparser.add_argument(
            "--root", help="folder that holds bronze/, silver/ and gold/"
        )
        subparser.add_argument("--settings", help="YAML settings file")
        subparser.set_defaults(
            action=lambda arguments: handler(_open_lake(arguments), arguments)
        )
        return subparser

    add_lake_command(
        "audit", _handle_audit, "check the CSV landing folder before loading it"
    )
    command = add_lake_command(
        "ingest", _handle_ingest, "load the landing folder into bronze", source_parser
    )
    command.add_argument(
        "--append", action="store_true", help="add to bronze instead of replacing it"
    )
    add_lake_command(
        "transform",
        lambda lake, _: transform(lake),
        "rebuild silver and its totals from bronze",
    )
    add_lake_command(
        "analyse", lambda lake, _: analyse(lake), "store the standing reports in gold"
    )
    add_lake_command(
        "star", _handle_star, "publish silver in gold as facts and dimensions"
    )
    command = add_lake_command(
        "returns",
        _handle_returns,
        "store in gold the monthly revenue after cancellations and returns",
    )
    command.add_argument(
        "notices",
        help="Parquet table of return_id, order_id, kind, units and received_at",
    )

    command = add_lake_command(
        "run", _handle_run, "ingest, transform and analyse", source_parser
    )
    command.add_argument(
        "--run-id", help="name of the run; starting it again resumes it"
    )
    command.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="last stage to run"
    )

    add_lake_command(
        "merge", _handle_merge, "apply new and corrected orders to silver", feed_parser
    )
    command = add_lake_command(
        "backfill",
        _handle_backfill,
        "bring one month of silver up to date",
        feed_parser,
    )
    command.add_argument("month", type=_parse_month, help="such as 2024-06")
    add_lake_command(
        "compact",
        lambda lake, _: compact(lake.silver),
        "merge the small files of silver",
    )

    command = add_lake_command(
        "anonymise",
        _handle_anonymise,
        "move customers' orders in silver to the walk-in account",
    )
    customer_options = command.add_mutually_exclusive_group(required=True)
    customer_options.add_argument(
        "--customers", help="Parquet table with their customer_id"
    )
    customer_options.add_argument(
        "--idle-days",
        type=int,
        help="all who have not ordered for more than this many days",
    )
    command.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day up to which idle days count, as 2024-06-30",
    )

    command = add_lake_command(
        "stream", _handle_stream, "run a streaming job on the landing folders"
    )
    command.add_argument("job", choices=JOBS)
    command.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes', instead of catching up once",
    )

    command = subparsers.add_parser("query", help="run a ready-made query")
    command.add_argument("name", choices=catalogue(), metavar="name")
    command.add_argument("data_dir", help="folder of the input tables")
    command.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    command.set_defaults(action=_handle_query)
    subparsers.add_parser("queries", help="list the ready-made queries").set_defaults(
        action=_handle_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except BatchRejectedError as error:
        raise SystemExit(f"bad delivery: {error}") from None
