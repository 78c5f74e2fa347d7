"""Check physical plans for performance problems that small test tables would not reveal."""

import re

import pytest
from pyspark.sql import DataFrame

from daybook.analytics.habits import compute_anomaly_scores
from daybook.catalog import get_all_queries
from daybook.ledger import Ledger
from daybook.periods import Period
from daybook.plans.marts import Marts
from daybook.plans.turnover import account_turnover
from daybook.quarter import MONTHS, QUARTER
from daybook.schemas import ACCOUNTS, POSTINGS, RECEIVED_POSTINGS
from daybook.settings import BROADCAST_ROWS
from tests import worked_example
from tests.building import make_df, jan


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operator_details(plan: str, operator_name: str) -> list[str]:
    """Return the details section of each matching operator in a formatted plan."""
    return re.findall(
        rf"^\(\d+\) {operator_name}.*?\n\n", plan, re.MULTILINE | re.DOTALL
    )


def test_quarterly_reports_scan_postings_once_with_pushdown_and_column_pruning(
    spark, small_dir, plan_of
):
    ledger = Ledger.from_folder(spark, small_dir)
    plan = plan_of(Marts.of(ledger, QUARTER).form101(ledger.chart, MONTHS))

    (scan,) = [
        scan
        for scan in get_operator_details(plan, "Scan parquet")
        if "credit_account_rk" in scan
    ]
    assert "GreaterThanOrEqual(oper_date,2018-01-01)" in scan
    assert "received_at" not in scan


def test_single_day_turnover_prunes_posting_partitions(spark, warehouse, plan_of):
    warehouse.table(POSTINGS).overwrite(
        make_df(spark, POSTINGS, worked_example.TABLES[POSTINGS])
    )
    plan = plan_of(account_turnover(warehouse.ledger(), Period.of_day(jan(9))))

    assert re.search(r"PartitionFilters: \[.*oper_date#\d+ <= 2018-01-09", plan)


@pytest.mark.parametrize("name", ["top_accounts_by_ledger", "suggest_credit_accounts"])
def test_top_n_queries_apply_partial_limit_before_shuffle(
    spark, small_dir, plan_of, name
):
    limits = get_operator_details(
        plan_of(get_all_queries()[name](spark, small_dir)), "WindowGroupLimit"
    )
    assert any("Partial" in limit for limit in limits)


@pytest.mark.parametrize(
    "name",
    [
        "form101_equation_check",
        "daily_trial_balance",
        "turnover_cube",
        "balance_ageing",
        "currency_revaluation",
    ],
)
def test_mart_plans_avoid_broadcast_cartesian_python_and_single_partition(
    cramped, small_dir, plan_of, name
):
    plan = plan_of(get_all_queries()[name](cramped, small_dir))
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_anomaly_scoring_with_many_patterns_does_not_shuffle_postings(spark, plan_of):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.key, "50")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Synthetic data covering every combination of amount band and timing category.
    amounts = [
        "",
        0,
        *(
            sign * round(10 ** (band / 2 - 0.25))
            for band in range(1, 31)
            for sign in (1, -1)
        ),
    ]
    arrivals = [
        (day, f"{jan(day + lag)} {hour}:00")
        for day in (7, 9)
        for lag in (-1, 0, 1, 9)
        for hour in (12, 23)
    ]
    lines = [
        f"{jan(day)};1;1;;{amount};{arrival}"
        for amount in amounts
        for day, arrival in arrivals
    ]
    accounts_df = make_df(session, ACCOUNTS, "2018-01-01;2018-12-31;1;30102;А;10;810")
    scored_df = compute_anomaly_scores(
        make_df(session, RECEIVED_POSTINGS, "\n".join(lines)), accounts_df
    )

    assert not any(
        "received_at" in shuffle
        for shuffle in get_operator_details(plan_of(scored_df), "Exchange")
    )
    assert len(
        {(row.amount_band, row.timing) for row in scored_df.collect() if row.score > 0}
    ) == len(lines)
    assert scored_df.select("score").distinct().count() == 1
