"""Test that corrections refresh only affected data and that each change is traceable to a source line."""

import pytest

from daybook.functions.money import totals
from daybook.jobs import restate
from daybook.jobs.marts import MartBuilder
from daybook.jobs.sql import REFRESH_REPORTS_AFTER_DELIVERY
from daybook.periods import Period
from daybook.plans.form101 import TOTAL_CHANGES
from daybook.plans.marts import Marts
from daybook.quarter import FEBRUARY, JANUARY, OPENING_DAY
from daybook.reports import queries
from daybook.reports.restatement import Restatement
from daybook.schemas import REPORT_ROW_KEY
from daybook.sources.deliveries import DirectorySource
from tests import worked_example
from tests.building import make_df, jan, write_files
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.stopping import stopped_before_commit

CHANGES = list(TOTAL_CHANGES.values())
LATE_POSTING = {
    "ft_posting_f_5.csv": "oper_date;credit_account_rk;debet_account_rk;debet_amount\n28-1-2018;9;1;3"
}


@pytest.fixture
def loaded(spark, warehouse):
    for spec, rows in worked_example.TABLES.items():
        warehouse.table(spec).overwrite(make_df(spark, spec, rows))
    return warehouse


def test_refresh_recovers_from_failure_without_rewriting_earlier_partitions(
    spark, loaded, tmp_path
):
    builder = MartBuilder(loaded.ledger(), loaded)
    builder.build(OPENING_DAY, JANUARY, [FEBRUARY.first])

    def get_earlier_partition_files() -> set[str]:
        days = Period(OPENING_DAY, jan(27)).days
        return {
            *builder.turnover.read(days).inputFiles(),
            *builder.balances.read(days).inputFiles(),
        }

    files_before = get_earlier_partition_files()
    source = DirectorySource(spark, write_files(tmp_path / "inbox", LATE_POSTING))
    with stopped_before_commit(builder.balances):
        restate.refresh_after_delivery(loaded, source, JANUARY, [FEBRUARY.first])
    restate.refresh_after_delivery(loaded, source, JANUARY, [FEBRUARY.first])

    ledger = loaded.ledger()
    assert get_earlier_partition_files() == files_before
    assert_same_rows(
        collect_rows(builder.reports.read()),
        collect_rows(Marts.of(ledger, JANUARY).form101(ledger.chart, [JANUARY])),
    )
    assert builder.reports.read().filter("turn_deb_rub = 411").count() == 1


def test_each_correction_type_is_traced_to_its_source_line(spark, loaded, tmp_path):
    account_header = worked_example.FILES["md_account_d.csv"].splitlines()[0]
    files = LATE_POSTING | {
        "md_account_d_1.csv": f"{account_header}\n2018-01-01;2018-12-31;6;45201810000000000006;А;10;810",
        "md_ledger_account_s_2.csv": "chapter;ledger1_account;ledger_account;start_date\nА;408;40817;2014-1-1",
        "ft_balance_f_3.csv": "on_date;account_rk;balance_out\n31.12.2017;5;70\n31.12.2017;1;1001",
        "md_exchange_rate_d_4.csv": "data_actual_date;currency_rk;reduced_cource\n2018-01-10;20;61",
    }
    ledger_before = loaded.ledger()
    load_results = restate.apply_corrections(
        loaded, DirectorySource(spark, write_files(tmp_path / "inbox", files))
    )
    lines_by_table = {name: result.files.rows for name, result in load_results.items()}
    explanations_df = Restatement(
        ledger_before, loaded.ledger(), lines_by_table, JANUARY, [JANUARY]
    ).explain()

    assert_same_rows(
        collect_rows(
            explanations_df.select(
                "table_name", "file_id", "line_no", "account_rk", "chapter", *CHANGES
            )
        ),
        [
            ("md_account_d", 1, 2, 6, "А", 0, 0, 0, 40),
            ("md_ledger_account_s", 2, 2, 4, None, 0, 0, -5, -5),
            ("md_ledger_account_s", 2, 2, 4, "А", 0, 0, 5, 5),
            ("ft_balance_f", 3, 3, 1, "А", 1, 0, 0, 1),
            ("md_exchange_rate_d", 4, 2, 2, "А", 0, 5, 0, 5),
            ("ft_posting_f", 5, 2, 1, "А", 0, 3, 0, 3),
        ],
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_explanations_reconcile_with_restatement_totals(
    spark, awkward_dir, small_dir, tables
):
    data_dir = awkward_dir if tables == "awkward_dir" else small_dir
    has_changes = " OR ".join(f"{column} <> 0" for column in CHANGES)
    totals_df = (
        queries.explain_restated_figures(spark, data_dir)
        .groupBy(*REPORT_ROW_KEY)
        .agg(*totals(*CHANGES))
    )

    reference_sql = f"SELECT * EXCLUDE (change) FROM ({REFRESH_REPORTS_AFTER_DELIVERY}) WHERE {has_changes}"
    assert_matches_sql(totals_df.filter(has_changes), data_dir, reference_sql)
