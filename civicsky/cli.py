"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from civicsky import rules
from civicsky.jobs import publish, review, runs, upserts
from civicsky.jobs.refresh import MartRefresh
from civicsky.plans.slicers import SLICERS
from civicsky.queries.catalog import all_queries
from civicsky.scratch import ScratchScope
from civicsky.session import build_session
from civicsky.sources import landing
from civicsky.sources.tables import InputTables
from civicsky.streaming import ingest
from civicsky.warehouse import Warehouse

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("civicsky").setLevel(logging.INFO)
    with ScratchScope():
        return arguments.command(arguments) or 0


def _cmd_init(arguments: Arguments) -> None:
    """create a warehouse, empty or on top of existing raw tables"""
    warehouse = _open_warehouse(arguments)
    warehouse.create(
        InputTables(warehouse.spark, arguments.history) if arguments.history else None
    )


def _cmd_backfill(arguments: Arguments) -> int:
    """the first run: create the tables, load 90 days, build the mart"""
    return _report_run_outcome(
        runs.backfill(_open_warehouse(arguments), *_read_landed_inputs(arguments))
    )


def _cmd_run(arguments: Arguments) -> int:
    """the daily run: load, refresh the mart, log and check; exits with 1 if an attempt failed"""
    lookbacks = arguments.complaint_lookback, arguments.weather_lookback
    return _report_run_outcome(
        runs.run_attempts(
            _open_warehouse(arguments), *_read_landed_inputs(arguments), *lookbacks
        )
    )


def _cmd_resume(arguments: Arguments) -> None:
    """load the complaint pages that an interrupted load has not stored"""
    runs.load_pending_pages(
        _open_warehouse(arguments), _read_landed_inputs(arguments)[0]
    )


def _cmd_stream(arguments: Arguments) -> None:
    """load the files that have landed since the last call, exactly once, and refresh the mart"""
    warehouse = _open_warehouse(arguments)
    pages_df, responses_df, stations_df = _read_landed_inputs(arguments, streaming=True)
    ingest.ingest_complaints(warehouse, pages_df)
    ingest.ingest_weather(warehouse, responses_df, stations_df)
    MartRefresh.of(warehouse).update()


def _cmd_refresh(arguments: Arguments) -> None:
    """bring the mart up to date with the raw tables"""
    refresh = MartRefresh.of(_open_warehouse(arguments))
    if arguments.full:
        refresh.rebuild()
    else:
        refresh.update()


def _cmd_upsert(arguments: Arguments) -> None:
    """merge new loads into the tables of current complaints and latest readings"""
    upserts.update_current_complaints(_open_warehouse(arguments))
    upserts.update_latest_readings(_open_warehouse(arguments))


def _cmd_quarantine(arguments: Arguments) -> None:
    """store the raw complaints that staging drops, with the reason"""
    review.quarantine_rejected(_open_warehouse(arguments))


def _cmd_publish(arguments: Arguments) -> None:
    """bring the mart up to date, write the dashboard's datasets and print their folder"""
    warehouse = _open_warehouse(arguments)
    publish.publish_dashboard(warehouse)
    print(warehouse.current_release(publish.DASHBOARD))


def _cmd_export(arguments: Arguments) -> None:
    """write recent clean complaints as JSON pages and print their folder"""
    warehouse = _open_warehouse(arguments)
    publish.export_complaints(warehouse, arguments.run_day, arguments.lookback)
    print(warehouse.current_release(publish.COMPLAINT_EXPORT))


def _cmd_unused(arguments: Arguments) -> None:
    """print the folders of replaced versions and failed writes, which may be deleted between runs"""
    for folder in _open_warehouse(arguments).unused_folders():
        print(folder)


def _cmd_sql(arguments: Arguments) -> None:
    """run Spark SQL over the staging views, the mart and the run log"""
    warehouse = _open_warehouse(arguments)
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(arguments.statement), arguments)


def _cmd_query(arguments: Arguments) -> None:
    """run a ready-made query"""
    options = {
        name: value
        for name in (*SLICERS, "page_size")
        if (value := getattr(arguments, name)) is not None
    }
    _write_or_show(
        all_queries()[arguments.name](build_session(), arguments.data, **options),
        arguments,
    )


def _cmd_list(_arguments: Arguments) -> None:
    """list the ready-made queries"""
    for name, query in all_queries().items():
        print(f"{name:32}{query.__doc__}")


def _open_warehouse(arguments: Arguments) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse)


def _read_landed_inputs(
    arguments: Arguments, streaming: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    inputs = InputTables(build_session(), arguments.inputs)
    if arguments.json:
        return (
            landing.read_pages(inputs.spark, inputs.folder, streaming),
            landing.read_responses(inputs.spark, inputs.folder, streaming),
            landing.read_stations(inputs.spark, inputs.folder),
        )
    if streaming:
        return (
            inputs.stream("complaint_pages"),
            inputs.stream("weather_responses"),
            inputs.read("stations"),
        )
    return inputs.landed()


def _report_run_outcome(report: runs.RunReport) -> int:
    """Print the run summary and return the exit status, 1 if any attempt failed so the scheduler detects it."""
    print(
        ", ".join(f"{name}={value}" for name, value in report.checks.asDict().items())
    )
    for (file,) in report.misnamed_files.toLocalIterator():
        print(f"not loaded because of its name: {file}")
    if not report.failed_count:
        return 0
    report.attempts.filter("NOT succeeded").select(
        "attempt_id", "rows_complaints"
    ).orderBy("attempt_id").show()
    return 1


def _write_or_show(df: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    def build_parent_parser() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    warehouse_parser = build_parent_parser()
    input_parser = build_parent_parser()
    output_parser = build_parent_parser()
    warehouse_parser.add_argument("warehouse", help="the warehouse's folder")
    input_parser.add_argument(
        "inputs", help="the folder with the landed answers and the stations"
    )
    input_parser.add_argument(
        "--json",
        action="store_true",
        help="the answers are JSON files, not Parquet tables",
    )
    output_parser.add_argument(
        "--output",
        help="a new folder to write Parquet to, instead of showing the first rows",
    )

    parser = argparse.ArgumentParser(
        prog="civicsky", description="City complaints joined with daily weather."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("init", _cmd_init, warehouse_parser).add_argument(
        "--history", help="a folder of raw tables and their run log"
    )
    add_command("backfill", _cmd_backfill, warehouse_parser, input_parser)
    run_parser = add_command("run", _cmd_run, warehouse_parser, input_parser)
    run_parser.add_argument(
        "--complaint-lookback",
        type=int,
        default=rules.DAILY_COMPLAINT_LOOKBACK,
        metavar="DAYS",
    )
    run_parser.add_argument(
        "--weather-lookback",
        type=int,
        default=rules.DAILY_WEATHER_LOOKBACK,
        metavar="DAYS",
    )
    add_command("resume", _cmd_resume, warehouse_parser, input_parser)
    add_command("stream", _cmd_stream, warehouse_parser, input_parser)
    add_command("refresh", _cmd_refresh, warehouse_parser).add_argument(
        "--full", action="store_true", help="recompute all days"
    )
    add_command("upsert", _cmd_upsert, warehouse_parser)
    add_command("quarantine", _cmd_quarantine, warehouse_parser)
    add_command("publish", _cmd_publish, warehouse_parser)
    export_parser = add_command("export", _cmd_export, warehouse_parser)
    export_parser.add_argument(
        "--run-day", type=date.fromisoformat, default=date.today(), metavar="YYYY-MM-DD"
    )
    export_parser.add_argument(
        "--lookback", type=int, default=rules.BACKFILL_LOOKBACK, metavar="DAYS"
    )
    add_command("unused", _cmd_unused, warehouse_parser)
    add_command("sql", _cmd_sql, warehouse_parser, output_parser).add_argument(
        "statement"
    )
    query_parser = add_command("query", _cmd_query, output_parser)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the command 'list'"
    )
    query_parser.add_argument("data", help="a folder of input tables, or a warehouse")
    for slicer in SLICERS:
        query_parser.add_argument(
            f"--{slicer.replace('_', '-')}",
            help="a slicer's value, for the queries that take one",
        )
    query_parser.add_argument(
        "--page-size", type=int, help="the records per request, for paging_completeness"
    )
    add_command("list", _cmd_list)
    return parser
