"""Individual steps of the mart pipeline as queries over a directory of Parquet tables.

Each query returns one intermediate result, so an unexpected figure can be traced from the
postings to the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.accounts import (
    balance_change,
    is_rouble,
    ledger_label,
    ledger_number,
    ledger_prefix,
)
from daybook.functions.dates import as_date
from daybook.functions.money import applied_rate, to_money, coalesce_zero, totals
from daybook.jobs.load import append_new_files
from daybook.ledger import Ledger
from daybook.operators.intervals import (
    END,
    START,
    holds,
    latest,
    overlaps,
    explode_to_days,
)
from daybook.operators.skew import join_lookup
from daybook.periods import Period
from daybook.plans.balances import daily_balances, opening_balances
from daybook.plans.form101 import account_figures, reported_versions
from daybook.plans.legs import (
    CREDIT,
    DEBIT,
    legs,
    posted_accounts,
    with_account_version,
    with_rouble_amounts,
)
from daybook.plans.marts import Marts
from daybook.plans.rates import (
    RATE_KEY,
    RateOverlapPolicy,
    account_currencies,
    daily_rates,
)
from daybook.plans.turnover import ACCOUNT_DAY_KEY, account_turnover, daily_sums
from daybook.quarter import FIRST_WORKING_DAY, JANUARY, MONTHS, OPENING_DAY, QUARTER
from daybook.schemas import (
    BALANCE_MART,
    FIGURES,
    POSTINGS,
    TEXT,
    TOTALS,
    TURNOVER_MART,
    Field,
)
from daybook.sources.archive import ArchivedDelivery
from daybook.sources.feeds import POSTING_FEED
from daybook.storage.warehouse import Warehouse

_VERSION_KEY = ("account_rk", START)


def project_with_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return January's opening source balances with the month's start and end dates."""
    opening = Ledger.from_folder(spark, data_dir).balances.filter(
        F.col("on_date") == OPENING_DAY
    )
    bounds = F.lit(JANUARY.first).alias("from_date"), F.lit(JANUARY.last).alias(
        "to_date"
    )
    return opening.select(
        *bounds, "account_rk", F.col("balance_out").alias("balance_in")
    )


def filter_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings for the first working day."""
    return Ledger.from_folder(spark, data_dir).postings.filter(
        F.col("oper_date") == FIRST_WORKING_DAY
    )


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings for January."""
    return Ledger.from_folder(spark, data_dir).postings.filter(
        JANUARY.holds("oper_date")
    )


def filter_valid_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account versions valid on the first working day."""
    return Ledger.from_folder(spark, data_dir).accounts.filter(holds(FIRST_WORKING_DAY))


def filter_period_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account versions that overlap the January reporting period."""
    return Ledger.from_folder(spark, data_dir).accounts.filter(overlaps(JANUARY))


def currency_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each account version as a rouble or foreign-currency account."""
    accounts = Ledger.from_folder(spark, data_dir).accounts
    return accounts.select(
        *_VERSION_KEY, "currency_code", is_rouble().alias("is_rouble")
    )


def account_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ledger account prefix from each version's account number."""
    return Ledger.from_folder(spark, data_dir).accounts.select(
        *_VERSION_KEY, ledger_prefix().alias("ledger_account")
    )


def cast_text_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account version's numeric join key for the chart of accounts, or null if it has none."""
    return Ledger.from_folder(spark, data_dir).accounts.select(
        *_VERSION_KEY, ledger_number().alias("ledger_number")
    )


def date_minus_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day before each account version starts, whose closing balance is carried forward."""
    return Ledger.from_folder(spark, data_dir).accounts.select(
        *_VERSION_KEY, F.date_sub(START, 1).alias("carried_from")
    )


def date_minus_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-month reporting period preceding each business day."""
    report_dates = (
        Ledger.from_folder(spark, data_dir)
        .postings.selectExpr("oper_date AS report_date")
        .distinct()
    )
    return report_dates.selectExpr(
        "*", "add_months(report_date, -1) AS from_date", "report_date - 1 AS to_date"
    )


def date_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each account version into one row per day it is valid in January."""
    return explode_to_days(
        Ledger.from_folder(spark, data_dir).accounts, JANUARY
    ).select(*_VERSION_KEY, "on_date")


def cast_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by business date and arrival date."""
    postings = Ledger.from_folder(spark, data_dir).postings
    return postings.groupBy(
        "oper_date", as_date("received_at").alias("received_on")
    ).agg(F.count("*").alias("postings"))


def current_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered postings and return the stored rows with their UTC load timestamps."""
    warehouse = Warehouse.temporary(spark)
    append_new_files(warehouse, ArchivedDelivery(spark, data_dir), POSTING_FEED)
    return warehouse.ledger().postings


def concat_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a label that identifies each account version in messages."""
    label = F.concat("account_number", F.lit(" from "), START, F.lit(" to "), END)
    return Ledger.from_folder(spark, data_dir).accounts.select(
        *_VERSION_KEY, label.alias("label")
    )


def union_posted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct accounts debited or credited on each day."""
    return (
        legs(Ledger.from_folder(spark, data_dir).postings)
        .select(*ACCOUNT_DAY_KEY)
        .distinct()
    )


def sum_credit_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum credits per credited account and day."""
    return _daily_sums_for_side(spark, data_dir, CREDIT)


def sum_debit_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum debits per debited account and day."""
    return _daily_sums_for_side(spark, data_dir, DEBIT)


def join_credit_debit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily credit and debit totals for accounts that have either."""
    return daily_sums(Ledger.from_folder(spark, data_dir).postings)


def add_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily net debit (debits minus credits)."""
    net_debit = to_money(F.col("debet_amount") - F.col("credit_amount"))
    return join_credit_debit(spark, data_dir).select(
        *ACCOUNT_DAY_KEY, net_debit.alias("net_debit")
    )


def signed_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily balance change, signed according to the account's type on that day."""
    accounts = Ledger.from_folder(spark, data_dir).accounts
    net_debits = with_account_version(
        add_subtract(spark, data_dir), accounts, ["char_type"], how="inner"
    )
    return net_debits.select(
        *ACCOUNT_DAY_KEY,
        "char_type",
        balance_change("char_type", "net_debit").alias("movement"),
    )


def named_subqueries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum debit turnover in roubles by snapshot currency, composing the library's plans in SQL."""
    ledger = Ledger.from_folder(spark, data_dir)
    return spark.sql(
        """
        WITH per_account AS (
            SELECT account_rk, sum(debet_amount_rub) AS debited FROM {turnover} GROUP BY account_rk
        )
        SELECT currency_rk, count(*) AS accounts, CAST(sum(debited) AS decimal(23,8)) AS debet_amount_rub
        FROM per_account LEFT JOIN {currencies} USING (account_rk)
        GROUP BY currency_rk
        """,
        turnover=account_turnover(
            ledger, Period.covering(ledger.postings, "oper_date")
        ),
        currencies=account_currencies(ledger.balances),
    )


def lookup_account_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the turnover currency of each account with postings; null if it has no balance snapshot."""
    ledger = Ledger.from_folder(spark, data_dir)
    return posted_accounts(ledger.postings).join(
        account_currencies(ledger.balances), "account_rk", "left"
    )


def join_rate_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each balance snapshot to every exchange rate valid for its currency and date."""
    ledger = Ledger.from_folder(spark, data_dir)
    rates = daily_rates(
        ledger.rates,
        Period.covering(ledger.balances, "on_date"),
        RateOverlapPolicy.REPEAT,
    )
    return join_lookup(ledger.balances, rates, RATE_KEY)


def coalesce_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the mart defaults to ``join_rate_interval``: 0 for a null amount and 1 for a null rate."""
    defaults = coalesce_zero("balance_out").alias("balance_out"), applied_rate(
        "rate"
    ).alias("rate")
    return join_rate_interval(spark, data_dir).select(*ACCOUNT_DAY_KEY, *defaults)


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every posting with both legs converted to roubles."""
    ledger = Ledger.from_folder(spark, data_dir)
    return with_rouble_amounts(ledger.postings, ledger).select(
        *POSTINGS.columns, "credit_amount_rub", "debet_amount_rub"
    )


def join_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join versions valid on the first working day to that day's turnover, keeping those with no activity."""
    turnover = account_turnover(
        Ledger.from_folder(spark, data_dir), Period.of_day(FIRST_WORKING_DAY)
    )
    return (
        filter_valid_on(spark, data_dir)
        .select(*_VERSION_KEY)
        .join(turnover.drop("on_date"), "account_rk", "left")
    )


def join_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the account versions valid on 1 January to the previous day's balances."""
    ledger = Ledger.from_folder(spark, data_dir)
    valid_versions = ledger.accounts.filter(holds(JANUARY.first)).select(
        *_VERSION_KEY, "account_number"
    )
    return valid_versions.join(
        opening_balances(ledger, JANUARY.eve).drop("on_date"), "account_rk", "left"
    )


def cast_on_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back each snapshot with its padded ledger account and rouble value.

    The exact rouble value is rounded to 8 decimal places on write.
    """
    account_numbers = latest(
        Ledger.from_folder(spark, data_dir).accounts, ["account_rk"], ["account_number"]
    )
    derived_columns = {
        "balance_out_rub": F.col("balance_out") * applied_rate("rate"),
        "ledger_account": ledger_label(),
    }
    table = Warehouse.temporary(spark).table(
        BALANCE_MART.like("dm_valued_snapshot_f", Field("ledger_account", TEXT))
    )
    table.overwrite(
        join_rate_interval(spark, data_dir)
        .join(account_numbers, "account_rk", "left")
        .withColumns(derived_columns)
    )
    return table.read()


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily balances for January without materializing a mart."""
    return BALANCE_MART.conform(
        daily_balances(Marts.of(Ledger.from_folder(spark, data_dir), JANUARY).spans())
    )


def join_ledger_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each account version to every chart row matching its ledger account number."""
    ledger = Ledger.from_folder(spark, data_dir)
    versions = ledger.accounts.select(
        *_VERSION_KEY, ledger_number().alias("ledger_account")
    )
    return join_lookup(
        versions,
        ledger.chart.select("ledger_account", "chapter", "start_date"),
        ["ledger_account"],
    )


def join_period_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return January's opening and closing balances in roubles for accounts that have either."""
    marts = Marts.of(Ledger.from_folder(spark, data_dir), JANUARY)
    balances = marts.opening.unionByName(marts.balances([JANUARY.last]))
    figures = account_figures(TURNOVER_MART.empty(spark), balances, [JANUARY])
    return figures.select("account_rk", "balance_in", "balance_out")


def sum_period_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum debits and credits in roubles per account with postings for each month of the quarter."""
    turnover = account_turnover(Ledger.from_folder(spark, data_dir), QUARTER)
    figures = account_figures(turnover, BALANCE_MART.empty(spark), MONTHS)
    return figures.select("from_date", "to_date", "account_rk", "turn_deb", "turn_cre")


def sum_by_currency_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum January's report figures by account type and currency class (rouble or foreign)."""
    marts = Marts.of(Ledger.from_folder(spark, data_dir), JANUARY)
    versions = reported_versions(marts.accounts, marts.figures([JANUARY]), [JANUARY])
    return versions.groupBy("char_type", is_rouble().alias("is_rouble")).agg(
        *totals(*FIGURES)
    )


def sum_by_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return January's four report totals by chapter, ledger account and account type."""
    ledger = Ledger.from_folder(spark, data_dir)
    report = Marts.of(ledger, JANUARY).form101(ledger.chart, [JANUARY])
    return report.select("chapter", "ledger_account", "characteristic", *TOTALS)


def _daily_sums_for_side(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    postings = Ledger.from_folder(spark, data_dir).postings
    return postings.groupBy("oper_date", f"{side}_account_rk").agg(
        *totals(f"{side}_amount")
    )
