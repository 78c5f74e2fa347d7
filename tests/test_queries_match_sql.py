"""Compare each query that has an exact result with its DuckDB reference SQL.

All queries run on the edge-case tables. By default, a subset also runs on the sample tables, on
empty tables and with every large-table code path forced; ``--exhaustive`` runs all combinations.
"""

from __future__ import annotations

from importlib import import_module

import pytest

from daybook.catalog import PACKAGES, get_package_queries
from tests.comparing import assert_matches_sql

CASES = {
    name: (query, getattr(import_module(f"daybook.{package}.sql"), name.upper(), None))
    for package in PACKAGES
    for name, query in get_package_queries(package).items()
}

# These queries have no exact expected result, so their behaviour is tested elsewhere.
QUERIES_WITHOUT_SQL = {
    "account_segments",
    "account_type_model",
    "approx_active_accounts",
    "approx_amount_quantiles",
    "approx_busiest_accounts",
    "approx_counterparties",
    "audit_log",
    "audit_sample",
    "current_time",
    "explain_restated_figures",
    "ledger_activity_forecast",
    "posting_anomaly_scores",
    "suggest_credit_accounts",
}

# The queries run by default in each scenario.
QUERIES_BY_SCENARIO = {
    "awkward": list(CASES),
    "sample": [
        "job_load_all",
        "account_turnover_range",
        "account_balance_range",
        "form101",
    ],
    "empty": [
        "job_files_to_report",
        "stream_account_balance",
        "account_flow_rank",
        "job_withdraw_files",
    ],
    "cramped": [
        "load_balances",
        "account_balance_range",
        "correspondence_matrix",
        "account_statement",
        "unusual_amounts",
        "log_steps_to_restart",
        "form101_carry_breaks",
        "reversed_postings",
        "trace_unknown_funds",
        "stream_debit_bursts",
    ],
}


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "case" in metafunc.fixturenames:
        exhaustive = metafunc.config.getoption("exhaustive")
        cases = {
            scenario: CASES if exhaustive else names
            for scenario, names in QUERIES_BY_SCENARIO.items()
        }
        metafunc.parametrize(
            "case",
            [(scenario, name) for scenario in cases for name in cases[scenario]],
            ids="-".join,
        )


def test_query_matches_reference_sql(
    case, spark, cramped, awkward_dir, small_dir, empty_dir
):
    scenario, name = case
    session = cramped if scenario == "cramped" else spark
    data_dir = {"sample": small_dir, "empty": empty_dir}.get(scenario, awkward_dir)
    query, reference_sql = CASES[name]
    if reference_sql is None:
        query(session, data_dir).collect()
    else:
        assert_matches_sql(query(session, data_dir), data_dir, reference_sql)


def test_only_inexact_queries_lack_reference_sql():
    assert {
        name for name, (_, reference_sql) in CASES.items() if reference_sql is None
    } == QUERIES_WITHOUT_SQL
