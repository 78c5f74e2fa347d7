"""Run month-end closes in sequence, each starting from the previous month's stored closing balances."""

from __future__ import annotations

from datetime import date

from daybook.jobs.exchange import export_form101, import_trusted_export
from daybook.jobs.load import LoadResult, load_all
from daybook.jobs.marts import MartBuilder
from daybook.periods import Period, days_in
from daybook.sources.deliveries import FileSource
from daybook.storage.paths import Location
from daybook.storage.warehouse import Warehouse


class MonthNotClosedError(RuntimeError):
    """Raised when a month has no prior closing balances to start from."""


class MissingPostingsError(RuntimeError):
    """Raised when rerunning a close would delete turnover whose postings are no longer stored."""


def close_month(
    warehouse: Warehouse, report_date: date, start_afresh: bool = False
) -> None:
    """Write the marts and Form 101 for the month before ``report_date``, leaving other months unchanged.

    Opening balances come from the stored balance mart, so the previous month must be closed. Only a
    warehouse's first month opens from the source system's snapshot, which must exist in that case.
    ``start_afresh`` treats this month as the first: it truncates the balance mart and uses the
    source snapshot even if it is empty.

    Rerunning a close requires the month's postings, which a later load may have overwritten. Changes
    do not propagate to later months, so rerun those too.
    """
    month = Period.reported_on(report_date)
    marts = MartBuilder(warehouse.ledger(), warehouse)
    with warehouse.log.step(f"building the marts for {month}"):
        if start_afresh:
            marts.build(month.eve, month, [report_date])
            return
        is_first_month = not _follows_closed_month(marts, month)
        _require_postings(marts, month)
        if (
            is_first_month
            and marts.ledger.balances.filter(
                Period.of_day(month.eve).holds("on_date")
            ).isEmpty()
        ):
            raise MonthNotClosedError(
                f"no earlier month is closed, and the source has no balances of {month.eve}"
            )
        if is_first_month and marts.opened_on:
            marts.reopen_balances()
        elif is_first_month:
            marts.open_balances(month.eve)
        marts.extend(month, [report_date])


def run_month_end(
    warehouse: Warehouse,
    source: FileSource,
    report_date: date,
    export_dir: Location,
    start_afresh: bool = False,
) -> list[LoadResult]:
    """Run the load, ``close_month``, export and import stages. A failed stage is logged and aborts the run."""
    if not start_afresh:
        # The load overwrites the postings, so reject an out-of-order month before loading.
        _follows_closed_month(
            MartBuilder(warehouse.ledger(), warehouse), Period.reported_on(report_date)
        )
    load_results = load_all(warehouse, source)
    close_month(warehouse, report_date, start_afresh)
    export_form101(warehouse, export_dir)
    import_trusted_export(warehouse, export_dir)
    return load_results


def _follows_closed_month(marts: MartBuilder, month: Period) -> bool:
    """Return True if the previous month is closed, or False for the warehouse's first month. Raise otherwise."""
    if marts.opened_on in (None, month.eve):
        return False
    if not marts.is_closed(previous_month := Period.reported_on(month.first)):
        raise MonthNotClosedError(f"{previous_month} is not closed")
    return True


def _require_postings(marts: MartBuilder, month: Period) -> None:
    if stored_days := set(marts.turnover.days()).intersection(month.days):
        if missing_days := stored_days.difference(
            days_in(marts.ledger.postings.filter(month.holds("oper_date")), "oper_date")
        ):
            days = ", ".join(map(str, sorted(missing_days)))
            raise MissingPostingsError(
                f"no postings are left for {days}; load them, or first refill those days' turnover"
            )
