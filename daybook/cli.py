"""Run a job or a built-in query with ``python -m daybook <command>`` or ``spark-submit``."""

from __future__ import annotations

import csv
import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from daybook.catalog import get_all_queries
from daybook.controls.mart_lag import compute_mart_lag
from daybook.controls.run_log import find_steps_to_restart
from daybook.jobs import exchange, load, month_end, restate, resumable, withdraw
from daybook.jobs.intake import add_received_at
from daybook.jobs.marts import MartBuilder
from daybook.ledger import Ledger
from daybook.periods import Period
from daybook.plans.rates import RateOverlapPolicy
from daybook.reporting import REPORTS, ReportContext
from daybook.schemas import DETAIL_TABLES, FORM101_COPY, MARTS
from daybook.settings import start_session
from daybook.sources.archive import ArchivedDelivery
from daybook.sources.database import Database
from daybook.sources.deliveries import DirectorySource
from daybook.sources.feeds import DETAIL_FEEDS, POSTING_FEED, FORM101_FEED, Feed
from daybook.storage.warehouse import Warehouse
from daybook.streaming import files, marts, monitors, replay
from daybook.streaming.consumer import Consumer

# Exit code for a load that completed but rejected files or found files that match no feed.
EXIT_FILES_REJECTED = 3

_FEEDS = {feed.name: feed for feed in DETAIL_FEEDS}
_TABLES = {spec.name: spec for spec in (*DETAIL_TABLES, *MARTS, FORM101_COPY)}

_STREAMS: dict[str, Callable[[Warehouse], Consumer]] = {
    "posting-files": files.PostingFileStream,
    "account-files": files.AccountFileStream,
    "turnover": lambda warehouse: marts.TurnoverStream(warehouse.ledger(), warehouse),
    "distinct-postings": monitors.DistinctPostingStream,
    "arrivals": lambda warehouse: monitors.ArrivalMonitor(
        warehouse.ledger().accounts, warehouse
    ),
    "debit-bursts": monitors.DebitBurstMonitor,
    "reversals": monitors.ReversalMonitor,
}

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "required": True}

_OPTIONS = {
    "warehouse": {"required": True, "help": "the warehouse's folder"},
    "input": {"required": True, "help": "the folder to read files from"},
    "output": {"required": True, "help": "the folder to write files to"},
    "data": {"required": True, "help": "a folder of <table>.parquet files"},
    "table": {"choices": list(_FEEDS), "help": "load only this table"},
    "resume": {
        "action": "store_true",
        "help": "finish the last run instead of starting anew",
    },
    "day": _DATE_OPTION,
    "first": _DATE_OPTION,
    "last": _DATE_OPTION,
    "report-date": {**_DATE_OPTION, "help": "the day after the reported month"},
    "report-dates": {
        **_DATE_OPTION,
        "nargs": "+",
        "help": "the day after each reported month",
    },
    "rates": {
        "type": RateOverlapPolicy,
        "default": RateOverlapPolicy.LATEST,
        "metavar": "{latest,repeat}",
        "help": "of overlapping rates, take the latest or give a row for each",
    },
    "stored-table": {"choices": list(_TABLES), "required": True},
    "url": {"required": True, "help": "a JDBC address"},
    "database-table": {"required": True},
    "split-by": {
        "required": True,
        "help": "a date or number column by whose ranges tasks share the reading",
    },
    "single-file": {"action": "store_true"},
    "stream": {"choices": list(_STREAMS), "required": True},
    "poll-every": {
        "help": "keep running, e.g. '1 minute'; by default stop when the folder is drained"
    },
    "name": {
        "required": True,
        "choices": sorted(get_all_queries()),
        "metavar": "QUERY",
    },
    "statement": {"required": True, "help": "e.g. 'SELECT * FROM dm.dm_f101_round_f'"},
    "report": {"required": True, "choices": list(REPORTS)},
    "files": {
        "required": True,
        "nargs": "+",
        "help": "the names under which the files were loaded",
    },
    "start-afresh": {
        "action": "store_true",
        "help": "empty the balance mart and open from the source's snapshot",
    },
    "save-to": {
        "help": "write the result to this new Parquet folder instead of printing it as CSV"
    },
}

_COMMANDS: dict[str, tuple[Callable[[Namespace], int | None], tuple[str, ...]]] = {}


def _register_command(name: str, *options: str):
    def register(handler: Callable[[Namespace], int | None]):
        _COMMANDS[name] = handler, options
        return handler

    return register


@_register_command("adopt", "warehouse", "data")
def _register_tables(args: Namespace) -> None:
    """Register existing Parquet tables as the detail layer without copying them."""
    _open_warehouse(args).adopt(args.data)


@_register_command("restore-files", "data", "output")
def _restore_files(args: Namespace) -> None:
    """Restore a delivery archived as line tables to a directory of CSV files."""
    ArchivedDelivery(start_session(), args.data).restore(DETAIL_FEEDS, args.output)


@_register_command("quarantine", "warehouse", "input")
def _quarantine(args: Namespace) -> None:
    """Write a delivery's invalid lines to quarantined_lines without loading the delivery."""
    load.quarantine(_open_warehouse(args), _open_delivery(args))


@_register_command("check-files", "warehouse", "input", "save-to")
def _check_files(args: Namespace) -> int:
    """Report the validation result for each input file without loading it."""
    validation_df = load.validate_delivery(_open_warehouse(args), _open_delivery(args))
    _show_or_save(
        validation_df.select(
            "file_name",
            "verdict",
            "data_lines",
            "bad_lines",
            "first_bad_line",
            "reasons",
        ),
        args,
    )
    return (
        0
        if validation_df.filter("verdict <> 'accepted'").isEmpty()
        else EXIT_FILES_REJECTED
    )


@_register_command("load", "warehouse", "input", "table", "resume")
def _load(args: Namespace) -> int:
    """Load input CSV files: overwrite the postings and upsert the other tables."""
    warehouse = _open_warehouse(args)
    delivery = _open_delivery(args)
    if args.table:
        return _show_load_results(
            [load.load(warehouse, delivery, _FEEDS[args.table])], args
        )
    return _show_load_results(load.load_all(warehouse, delivery, args.resume), args)


@_register_command("append-postings", "warehouse", "input")
def _append_postings(args: Namespace) -> int:
    """Append the posting files that have not been loaded yet."""
    return _show_load_results(
        [
            load.append_new_files(
                _open_warehouse(args), _open_delivery(args), POSTING_FEED
            )
        ],
        args,
    )


@_register_command("withdraw", "warehouse", "files")
def _withdraw(args: Namespace) -> None:
    """Roll back incorrectly delivered files from the detail tables."""
    withdraw.withdraw_files(_open_warehouse(args), args.files)


@_register_command("close", "warehouse", "report-date", "start-afresh")
def _close_month(args: Namespace) -> None:
    """Build a month's marts and report from the previous month's stored closing balances."""
    month_end.close_month(_open_warehouse(args), args.report_date, args.start_afresh)


@_register_command("build", "warehouse", "first", "last", "report-dates", "save-to")
def _build(args: Namespace) -> None:
    """Reinitialise the balance mart as of the day before --first, then build turnover, balances and Form 101."""
    builder = _create_mart_builder(args)
    period = _get_period(args)
    builder.build(period.eve, period, args.report_dates)
    _show_or_save(builder.control_totals().orderBy("mart", "on_date"), args)


@_register_command("open-balances", "warehouse", "day", "rates")
def _init_balances(args: Namespace) -> None:
    """Reset the balance mart to the source balances for a given date."""
    _create_mart_builder(args).open_balances(args.day, args.rates)


@_register_command("turnover", "warehouse", "first", "last", "rates")
def _turnover(args: Namespace) -> None:
    """Rebuild a date range in the turnover mart."""
    _create_mart_builder(args).fill_turnover(_get_period(args), args.rates)


@_register_command("balance-day", "warehouse", "day")
def _roll_balances_forward(args: Namespace) -> None:
    """Roll the stored balances forward by one day."""
    _create_mart_builder(args).fill_balance_day(args.day)


@_register_command("balances", "warehouse", "first", "last")
def _rebuild_balances(args: Namespace) -> None:
    """Rebuild a date range in the balance mart."""
    _create_mart_builder(args).fill_balances(_get_period(args))


@_register_command("resume-balances", "warehouse", "first", "last")
def _resume_balances(args: Namespace) -> None:
    """Build turnover and balances incrementally, resuming after the last completed day."""
    resumable.build_balances(_create_mart_builder(args), _get_period(args))


@_register_command("form101", "warehouse", "report-dates")
def _rebuild_form101(args: Namespace) -> None:
    """Rebuild Form 101 from the stored marts for the month before each report date."""
    _create_mart_builder(args).fill_form101(args.report_dates)


@_register_command("refresh", "warehouse", "input", "first", "last", "report-dates")
def _refresh(args: Namespace) -> int:
    """Load corrections and recompute the affected dates and reports."""
    load_results = restate.refresh_after_delivery(
        _open_warehouse(args),
        _open_delivery(args),
        _get_period(args),
        args.report_dates,
    )
    return _show_load_results(load_results, args)


@_register_command("export", "warehouse", "output", "single-file")
def _export(args: Namespace) -> None:
    """Export all stored Form 101 periods as CSV."""
    exchange.export_form101(_open_warehouse(args), args.output, args.single_file)


@_register_command("import", "warehouse", "input")
def _import(args: Namespace) -> int:
    """Append exported Form 101 files to the copy of the report table."""
    return _show_load_results(
        [exchange.import_form101(_open_warehouse(args), args.input)],
        args,
        [FORM101_FEED],
    )


@_register_command("to-database", "warehouse", "stored-table", "url", "database-table")
def _export_to_database(args: Namespace) -> None:
    """Append a warehouse table to a table in a relational database."""
    spec = _TABLES[args.stored_table]
    Database(start_session(), args.url).append(
        _open_warehouse(args).table(spec).read(), spec, args.database_table
    )


@_register_command(
    "from-database", "warehouse", "stored-table", "url", "database-table", "split-by"
)
def _import_from_database(args: Namespace) -> None:
    """Overwrite a warehouse table with a table from a relational database."""
    spec = _TABLES[args.stored_table]
    source_df = Database(start_session(), args.url).read(
        spec, args.database_table, args.split_by
    )
    _open_warehouse(args).table(
        _FEEDS[spec.name].stored_table if spec.name in _FEEDS else spec
    ).overwrite(add_received_at(source_df))


@_register_command(
    "month-end", "warehouse", "input", "report-date", "output", "start-afresh"
)
def _run_month_end(args: Namespace) -> int:
    """Load input files, close the month, export the reports and import them into the report table's copy."""
    load_results = month_end.run_month_end(
        _open_warehouse(args),
        _open_delivery(args),
        args.report_date,
        args.output,
        args.start_afresh,
    )
    return _show_load_results(load_results, args)


@_register_command("watch", "warehouse", "input", "stream", "poll-every")
def _watch(args: Namespace) -> None:
    """Run a streaming job on files arriving in the input directory."""
    _STREAMS[args.stream](_open_warehouse(args)).start(
        args.input, args.poll_every
    ).awaitTermination()


@_register_command("replay", "warehouse", "data", "stream")
def _replay(args: Namespace) -> None:
    """Backfill a streaming job's tables from stored history."""
    consumer = _STREAMS[args.stream](_open_warehouse(args))
    if isinstance(consumer, files.FileConsumer):
        replay.replay_files(
            consumer, ArchivedDelivery(start_session(), args.data), instalments=1
        )
    else:
        replay.replay_postings(
            consumer, Ledger.from_folder(start_session(), args.data).postings, cut_at=[]
        )


@_register_command(
    "watch-balances", "warehouse", "input", "first", "last", "poll-every"
)
def _watch_balances(args: Namespace) -> None:
    """Incrementally update a period's closing balances from a stream of postings."""
    warehouse = _open_warehouse(args)
    stream = marts.BalanceStream(warehouse.ledger(), warehouse, _get_period(args))
    stream.start(args.input, args.poll_every).awaitTermination()


@_register_command("watch-form101", "warehouse", "input", "report-dates", "poll-every")
def _watch_form101(args: Namespace) -> None:
    """Incrementally update Form 101 for consecutive months from a stream of postings."""
    warehouse = _open_warehouse(args)
    months = sorted(map(Period.reported_on, args.report_dates))
    stream = marts.Form101Stream(
        warehouse.ledger(), warehouse, Period(months[0].first, months[-1].last), months
    )
    stream.start(args.input, args.poll_every).awaitTermination()


@_register_command("report", "warehouse", "report", "first", "last", "save-to")
def _run_report(args: Namespace) -> None:
    """Run a report, data quality check or analysis on the warehouse for a date range."""
    _show_or_save(
        REPORTS[args.report](ReportContext(_open_warehouse(args), _get_period(args))),
        args,
    )


@_register_command("lag", "warehouse", "save-to")
def _show_mart_lag(args: Namespace) -> None:
    """Show how far the marts lag behind the loaded postings for each date."""
    _show_or_save(compute_mart_lag(_open_warehouse(args)).orderBy("on_date"), args)


@_register_command("unfinished", "warehouse", "save-to")
def _show_unfinished_steps(args: Namespace) -> None:
    """Show the logged steps whose latest attempt did not complete."""
    _show_or_save(find_steps_to_restart(_open_warehouse(args).log.read()), args)


@_register_command("unused-folders", "warehouse")
def _list_unused_folders(args: Namespace) -> None:
    """List directories left by superseded or incomplete writes, for use by a retention job."""
    for table in _open_warehouse(args).tables():
        for folder in table.unused_folders():
            print(folder)


@_register_command("sql", "warehouse", "statement", "save-to")
def _run_sql(args: Namespace) -> None:
    """Query the warehouse tables and the run log with Spark SQL."""
    _show_or_save(_open_warehouse(args).sql(args.statement), args)


@_register_command("queries")
def _list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in get_all_queries().items():
        print(f"{name:32}{inspect.getdoc(query)}")


@_register_command("query", "name", "data", "save-to")
def _run_query(args: Namespace) -> None:
    """Run a built-in query on a directory of Parquet tables."""
    _show_or_save(get_all_queries()[args.name](start_session(), args.data), args)


def main(argv: Sequence[str] | None = None) -> int:
    parser = ArgumentParser(
        prog="daybook", description="A bank's ledger warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    return args.run(args) or 0


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(start_session(), args.warehouse)


def _open_delivery(args: Namespace) -> DirectorySource:
    return DirectorySource(start_session(), args.input)


def _create_mart_builder(args: Namespace) -> MartBuilder:
    warehouse = _open_warehouse(args)
    return MartBuilder(warehouse.ledger(), warehouse)


def _get_period(args: Namespace) -> Period:
    return Period(args.first, args.last)


def _print_csv(df: DataFrame) -> None:
    """Print every row as CSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(
        df.select(
            *(df[index].cast("string") for index in range(len(df.columns)))
        ).toLocalIterator()
    )


def _show_or_save(df: DataFrame, args: Namespace) -> None:
    if args.save_to:
        df.write.parquet(args.save_to)
    else:
        _print_csv(df)


def _show_load_results(
    results: Sequence[load.LoadResult],
    args: Namespace,
    feeds: Sequence[Feed] = DETAIL_FEEDS,
) -> int:
    exit_code = 0
    if results:
        _print_csv(summary_df := load.summarise_loads(results))
        exit_code = (
            0
            if summary_df.filter("files_refused > 0").isEmpty()
            else EXIT_FILES_REJECTED
        )
    if (unmatched_files_df := _open_delivery(args).unclaimed(feeds)) is not None:
        _print_csv(unmatched_files_df.selectExpr("file_name AS unclaimed_file"))
        exit_code = EXIT_FILES_REJECTED
    return exit_code
