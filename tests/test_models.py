"""Tests for the ML models, with predictions evaluated on held-out data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.analytics import forecast, models, queries
from daybook.functions.accounts import ACTIVE, PASSIVE
from daybook.ledger import Ledger
from daybook.periods import Period
from daybook.plans import sql
from daybook.quarter import FEBRUARY, JANUARY, MARCH
from daybook.schemas import ACCOUNTS, POSTINGS
from tests.building import make_df
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    fetch_rows,
    collect_rows,
)

KNOWN_ACCOUNT_TRANSFERS_SQL = """
    SELECT oper_date, debet_account_rk AS payer, credit_account_rk AS payee FROM ft_posting_f
    WHERE payer <> payee AND payer IN (SELECT account_rk FROM md_account_d)
      AND payee IN (SELECT account_rk FROM md_account_d)"""


def test_account_type_model_beats_majority_class_baseline(spark, medium_dir):
    result = queries.account_type_model(spark, medium_dir).collect()
    labelled_rows = [row for row in result if row.stated_type in (ACTIVE, PASSIVE)]
    correct_count = sum(row.stated_type == row.predicted_type for row in labelled_rows)
    majority_count = max(Counter(row.stated_type for row in labelled_rows).values())

    assert len(labelled_rows) < len(result) and all(
        0 <= row.p_active <= 1 for row in result
    )
    assert (correct_count - majority_count) / len(labelled_rows) >= 0.10


def test_account_label_does_not_leak_into_its_prediction(spark, awkward_dir):
    ledger = Ledger.from_folder(spark, awkward_dir)

    def predict_with_label(label: str) -> float:
        accounts_df = ledger.accounts.withColumn(
            "char_type", F.expr(f"IF(account_rk = 3, '{label}', char_type)")
        )
        return (
            models.predict_account_types(ledger.postings, accounts_df)
            .filter("account_rk = 3")
            .first()
            .p_active
        )

    assert predict_with_label(ACTIVE) == pytest.approx(predict_with_label(PASSIVE))


def test_models_handle_single_posting(spark):
    postings_df = make_df(spark, POSTINGS, "2018-01-09;1;1")
    accounts_df = make_df(spark, ACCOUNTS, "2018-01-01;2018-12-31;1;30102;А;10;810")

    assert collect_rows(models.predict_account_types(postings_df, accounts_df)) == [
        (1, ACTIVE, ACTIVE, 0.5)
    ]
    assert collect_rows(models.segment_accounts(postings_df, count=8)) == [
        (1, 1, 1, 0, 0, 1, 0)
    ]


def test_segments_have_low_within_cluster_variance(spark, medium_dir):
    result = np.array(
        collect_rows(queries.account_segments(spark, medium_dir).drop("account_rk")),
        dtype=float,
    )
    features, labels = np.log1p(result[:, :-1]), result[:, -1].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(8)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert set(labels) == set(range(8))
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.9
    assert (
        squared_distances[np.arange(len(features)), labels].sum()
        <= 0.4 * (features**2).sum()
    )


def test_segment_features_match_reference_sql(spark, awkward_dir):
    expected_sql = f"""
        SELECT account_rk, count(*) FILTER (side = 'D') AS debits, count(*) FILTER (side = 'C') AS credits,
               {sql.total("abs(debet_amount)")} AS debit_volume, {sql.total("abs(credit_amount)")} AS credit_volume,
               count(DISTINCT on_date)::INT AS active_days
        FROM {sql.legs()} GROUP BY ALL"""
    assert_matches_sql(
        queries.account_segments(spark, awkward_dir).drop("segment"),
        awkward_dir,
        expected_sql,
    )


def test_forecast_beats_daily_mean_baseline(spark, medium_dir):
    legs = fetch_rows(
        medium_dir,
        f"""SELECT left(account_number, 5), on_date FROM {sql.legs()}
            JOIN {sql.latest_per_key("md_account_d")} USING (account_rk) WHERE on_date >= DATE '2018-01-01'""",
    )
    result = collect_rows(queries.ledger_activity_forecast(spark, medium_dir))
    horizon = Period(MARCH.first.replace(day=18), MARCH.last)
    actual_counts = Counter(legs)
    train_counts = Counter(
        ledger_account for ledger_account, day in legs if day < horizon.first
    )

    expected = [
        (ledger_account, day, actual_counts[ledger_account, day])
        for ledger_account in train_counts
        for day in horizon.days
    ]
    assert_same_rows(
        [(ledger_account, day, count) for ledger_account, day, _, count in result],
        expected,
    )
    total_abs_error = sum(abs(prediction - count) for _, _, prediction, count in result)
    assert total_abs_error <= 0.85 * sum(
        abs(train_counts[ledger_account] / 76 - count)
        for ledger_account, _, _, count in result
    )


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    ledger = Ledger.from_folder(spark, awkward_dir)
    full_data_forecast, train_only_forecast = (
        collect_rows(
            forecast.forecast_legs(
                postings_df, ledger.accounts, JANUARY, FEBRUARY
            ).drop("actual_legs")
        )
        for postings_df in (
            ledger.postings,
            ledger.postings.filter(JANUARY.holds("oper_date")),
        )
    )
    assert_same_rows(full_data_forecast, train_only_forecast)


@pytest.mark.parametrize(
    ("tables", "least_hit_rate"), [("medium_dir", 0.4), ("awkward_dir", 0)]
)
def test_suggestions_come_from_training_data_and_meet_holdout_hit_rate(
    spark, request, tables, least_hit_rate
):
    data_dir = request.getfixturevalue(tables)
    postings = fetch_rows(data_dir, KNOWN_ACCOUNT_TRANSFERS_SQL)
    train_pairs = {
        (payer, payee) for day, payer, payee in postings if day < MARCH.first
    }
    payers = {payer for payer, _ in train_pairs}
    result = collect_rows(queries.suggest_credit_accounts(spark, data_dir))
    suggested_pairs = {(payer, payee) for payer, _, payee in result}

    assert suggested_pairs <= train_pairs and len(suggested_pairs) == len(result)
    assert {payer for payer, rank, _ in result if rank == 1} == payers
    hits = [
        (payer, payee) in suggested_pairs
        for day, payer, payee in postings
        if day in MARCH.days and payer in payers
    ]
    assert np.mean(hits) >= least_hit_rate
