"""Tests for estimates, samples and scores, compared with exact results computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from math import sqrt

import pytest

from daybook.analytics import estimates, habits, queries
from daybook.controls.postings import audit_sample
from daybook.ledger import Ledger
from daybook.plans import sql
from daybook.quarter import QUARTER
from daybook.schemas import ACCOUNTS, POSTINGS, RECEIVED_POSTINGS
from tests.building import make_df, jan
from tests.comparing import assert_same_rows, fetch_rows, collect_rows


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def legs(data_dir) -> list[tuple]:
    return fetch_rows(
        data_dir, f"SELECT on_date, account_rk, other_rk FROM {sql.legs()}"
    )


def test_approx_counterparties(spark, data_dir, legs):
    counterparties = defaultdict(list)
    for day, account, counterparty in legs:
        counterparties[day.replace(day=1), account].append(counterparty)

    result = collect_rows(queries.approx_counterparties(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result],
        [(*key, len(accounts)) for key, accounts in counterparties.items()],
    )
    for month, account, _, estimate in result:
        assert estimate == pytest.approx(
            len(set(counterparties[month, account]) - {account}), rel=0.05
        )


def test_approx_active_accounts(spark, data_dir, legs):
    active_by_day = defaultdict(set)
    for day, account, _ in legs:
        active_by_day[day].add(account)

    result = sorted(collect_rows(queries.approx_active_accounts(spark, data_dir)))
    assert [row[0] for row in result] == QUARTER.days
    for day, *counts in result:
        exact = [
            len(
                set().union(
                    *(
                        active_by_day[d]
                        for d in active_by_day
                        if 0 <= (day - d).days < window
                    )
                )
            )
            for window in (1, 7, 30)
        ]
        assert counts == pytest.approx(exact, rel=0.05)


def test_approx_busiest_accounts(spark, data_dir, legs):
    account_counts = Counter((day.replace(day=1), account) for day, account, _ in legs)
    month_counts = Counter(day.replace(day=1) for day, _, _ in legs)

    result = collect_rows(queries.approx_busiest_accounts(spark, data_dir))
    assert {row[:2] for row in result} >= {
        key for key, n in account_counts.items() if n >= 0.01 * month_counts[key[0]]
    }
    for month, account, estimate, month_leg_count in result:
        assert month_leg_count == month_counts[month]
        assert (
            0.005 * month_leg_count
            <= account_counts[month, account]
            == pytest.approx(estimate, abs=0.001 * month_leg_count)
        )


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    postings_df = spark.range(200_000).selectExpr(
        "DATE '2018-01-09' AS oper_date",
        "id AS credit_account_rk",
        "IF(id % 50 = 0, -1, -id - 2) AS debet_account_rk",
    )
    ((_, account, leg_count, month_leg_count),) = collect_rows(
        estimates.find_heavy_hitter_accounts(POSTINGS.conform(postings_df), share=0.01)
    )

    assert (account, leg_count, month_leg_count) == (
        -1,
        pytest.approx(4000, abs=400),
        400_000,
    )


def assert_within_rank_error(
    sorted_amounts: list[Decimal], estimates_by_quantile: dict[float, Decimal]
) -> None:
    for quantile, estimate in estimates_by_quantile.items():
        ranks = range(
            bisect_left(sorted_amounts, estimate) + 1,
            bisect_right(sorted_amounts, estimate) + 1,
        )
        assert any(
            abs(rank - quantile * len(sorted_amounts))
            <= 0.005 * len(sorted_amounts) + 1
            for rank in ranks
        )


def test_approx_amount_quantiles(spark, data_dir):
    groups = fetch_rows(
        data_dir,
        f"""SELECT left(account_number, 5), currency_code, list(debet_amount ORDER BY debet_amount)
            FROM {sql.legs()} JOIN {sql.effective_versions(sql.legs())} USING (on_date, account_rk)
            WHERE debet_amount IS NOT NULL GROUP BY ALL""",
    )
    result = sorted(collect_rows(queries.approx_amount_quantiles(spark, data_dir)))

    for (*expected_key, amounts), (*key, count, p50, p90, p99, max_amount) in zip(
        sorted(groups), result, strict=True
    ):
        assert (key, count, max_amount) == (expected_key, len(amounts), amounts[-1])
        assert_within_rank_error(amounts, {0.5: p50, 0.9: p90, 0.99: p99})


def test_quantiles_distinguish_amounts_beyond_double_precision(spark):
    amounts = [Decimal(10**14) + Decimal(n).scaleb(-8) for n in range(100)]
    postings_df = make_df(
        spark, POSTINGS, [(jan(1), 2, 1, None, amount) for amount in amounts]
    )
    accounts_df = make_df(spark, ACCOUNTS, "2018-01-01;2018-01-01;1;30102;А;10;810")
    row = estimates.estimate_debit_quantiles(
        postings_df, accounts_df, {"p50": 0.5, "p90": 0.9}
    ).first()

    assert_within_rank_error(amounts, {0.5: row.p50, 0.9: row.p90})


def test_audit_sample_matches_inclusion_probabilities_and_is_order_independent(
    spark, data_dir
):
    amounts_sql = f"SELECT {', '.join(POSTINGS.columns)}, abs(debet_amount_rub) FROM {sql.CONVERTED_POSTINGS}"
    amounts = {row[:5]: row[5] for row in fetch_rows(data_dir, amounts_sql)}
    probabilities = {
        posting: min(1, float(amount or 0) / 1e6) for posting, amount in amounts.items()
    }
    ledger = Ledger.from_folder(spark, data_dir)
    sample = collect_rows(audit_sample(ledger, 1_000_000))

    assert {row[:5] for row in sample} >= {
        posting for posting, p in probabilities.items() if p == 1
    }
    assert all(
        row[5:] == (amounts[row[:5]], pytest.approx(1 / probabilities[row[:5]]))
        for row in sample
    )
    stddev = sqrt(sum(p * (1 - p) for p in probabilities.values()))
    assert len(sample) == pytest.approx(sum(probabilities.values()), abs=5 * stddev + 1)
    shuffled_ledger = ledger.with_table(
        POSTINGS, ledger.postings.union(ledger.postings).repartition(5)
    )
    assert_same_rows(collect_rows(audit_sample(shuffled_ledger, 1_000_000)), sample)


def test_every_posting_gets_one_finite_anomaly_score(cramped, awkward_dir):
    scored_df = queries.posting_anomaly_scores(cramped, awkward_dir).filter(
        "score BETWEEN 0 AND 100"
    )

    assert_same_rows(
        collect_rows(scored_df.select(*RECEIVED_POSTINGS.columns)),
        fetch_rows(awkward_dir, "FROM ft_posting_f"),
    )


def test_each_anomaly_type_ranks_highest_on_its_component_score(spark):
    noon = datetime(2018, 1, 9, 12)
    normal_postings = [(jan(9), 2, 1, None, Decimal(150 + n), noon) for n in range(100)]
    anomalies = {
        "pair_score": (jan(9), 1, 2, None, Decimal(200), noon),
        "amount_score": (jan(9), 2, 1, None, Decimal(10**9), noon),
        "timing_score": (jan(7), 2, 1, None, Decimal(200), datetime(2018, 2, 20, 3)),
    }
    accounts_df = make_df(
        spark,
        ACCOUNTS,
        "2018-01-01;2018-12-31;1;30102;А;10;810\n2018-01-01;2018-12-31;2;40702;П;10;810",
    )
    scored_rows = habits.compute_anomaly_scores(
        make_df(spark, RECEIVED_POSTINGS, normal_postings + list(anomalies.values())),
        accounts_df,
    ).collect()

    def get_top_postings(score_col: str, n: int) -> set[tuple]:
        return {
            tuple(row)[:6]
            for row in sorted(scored_rows, key=lambda row: -row[score_col])[:n]
        }

    assert get_top_postings("score", 3) == set(anomalies.values())
    assert all(
        get_top_postings(score_col, 1) == {posting}
        for score_col, posting in anomalies.items()
    )
