"""Tests for consecutive month-end runs and reporting on a shared warehouse. Input files are synthetic."""

from datetime import UTC, date, datetime

import pytest

from daybook.cli import main
from daybook.jobs.marts import MartBuilder
from daybook.jobs.month_end import (
    MonthNotClosedError,
    MissingPostingsError,
    close_month,
    run_month_end,
)
from daybook.periods import Period
from daybook.plans.queries import current_time
from daybook.reporting import REPORTS, ReportContext
from daybook.schemas import BALANCE_MART, FORM101, MARTS
from daybook.sources.deliveries import DirectorySource
from daybook.storage.warehouse import Warehouse
from tests.building import write_files
from tests.comparing import assert_same_rows, collect_rows

POSTING_HEADER = (
    "oper_date;credit_account_rk;debet_account_rk;credit_amount;debet_amount\n"
)
SNAPSHOT_HEADER = "on_date;account_rk;balance_out\n"

FILES_BY_DATE = {
    date(2018, 4, 1): {
        "md_account_d_1.csv": "data_actual_date;data_actual_end_date;account_rk;account_number;char_type;currency_rk;"
        "currency_code\n2018-01-01;2050-12-31;1;30102;А;10;810",
        "ft_balance_f_1.csv": SNAPSHOT_HEADER + "28.02.2018;1;100",
        "ft_posting_f_1.csv": POSTING_HEADER + "15-03-2018;2;1;20;20",
    },
    date(2018, 5, 1): {
        "ft_balance_f_2.csv": SNAPSHOT_HEADER + "31.03.2018;1;999",
        "ft_posting_f_2.csv": POSTING_HEADER + "10-04-2018;2;1;3;3",
    },
}
APRIL = Period(date(2018, 4, 1), date(2018, 4, 30))


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@pytest.fixture(scope="module")
def closed(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse with the March and April month-end runs completed."""
    base_dir = tmp_path_factory.mktemp("months")
    for report_date, files in FILES_BY_DATE.items():
        source = DirectorySource(spark, write_files(base_dir / str(report_date), files))
        run_month_end(
            Warehouse(spark, base_dir / "warehouse"),
            source,
            report_date,
            base_dir / "export",
        )
    return Warehouse(spark, base_dir / "warehouse")


def test_second_month_opens_from_stored_balances_and_preserves_first_month(closed):
    reports_df = (
        closed.table(FORM101)
        .read()
        .selectExpr("month(to_date)", "balance_in_total", "balance_out_total")
    )
    assert_same_rows(collect_rows(reports_df), [(3, 100, 120), (4, 120, 123)])
    assert (
        closed.table(BALANCE_MART).days() == Period(date(2018, 2, 28), APRIL.last).days
    )


def test_close_month_is_idempotent_and_raises_if_postings_were_overwritten(closed):
    rows_before = collect_rows(MartBuilder(closed.ledger(), closed).stored_figures())
    close_month(closed, date(2018, 5, 1))
    with pytest.raises(MissingPostingsError, match="2018-03-15"):
        close_month(closed, APRIL.first)
    assert_same_rows(
        collect_rows(MartBuilder(closed.ledger(), closed).stored_figures()), rows_before
    )


def test_skipping_a_month_raises_without_modifying_tables(spark, closed, tmp_path):
    def get_warehouse_state() -> list:
        return [
            closed.ledger_state(),
            *(closed.table(mart).commit_number() for mart in MARTS),
        ]

    state_before = get_warehouse_state()
    with pytest.raises(MonthNotClosedError, match="2018-05-01 to 2018-05-31"):
        run_month_end(
            closed,
            DirectorySource(spark, tmp_path),
            date(2018, 7, 1),
            tmp_path / "export",
        )
    assert get_warehouse_state() == state_before


def test_missing_opening_snapshot_raises_instead_of_defaulting_to_zero(warehouse):
    with pytest.raises(MonthNotClosedError, match="2018-03-31"):
        close_month(warehouse, date(2018, 5, 1))
    with pytest.raises(LookupError, match="2018-03-31"):
        REPORTS["statements"](ReportContext(warehouse, APRIL))


def test_statements_and_lateness_reports_reflect_loaded_files(spark, closed, tmp_path):
    def run_report(name: str):
        period_args = f"--first={APRIL.first}", f"--last={APRIL.last}"
        main(
            [
                "report",
                f"--warehouse={closed.root}",
                f"--report={name}",
                *period_args,
                f"--save-to={tmp_path / name}",
            ]
        )
        return spark.read.parquet(str(tmp_path / name))

    (row,) = run_report("statements").filter("account_rk = 1").collect()
    assert (row.oper_date, row.amount, row.balance_after) == (date(2018, 4, 10), 3, 123)
    delay = row.received_at.date() - row.oper_date
    assert collect_rows(run_report("lateness").select("late", "max_delay")) == [
        (1, delay.days)
    ]


def test_all_report_plans_resolve_against_warehouse(closed):
    context = ReportContext(closed, APRIL)
    assert all(report(context).columns for report in REPORTS.values())


def test_loaded_postings_have_current_utc_ingestion_timestamp(cramped, awkward_dir):
    start_time = utc_now()
    postings_df = current_time(cramped, awkward_dir)
    end_time = utc_now()
    ((received_at,),) = postings_df.select("received_at").distinct().collect()
    assert start_time < received_at < end_time
