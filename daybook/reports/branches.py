"""Consolidation, diffs and arithmetic checks for branch Form 101 exports.

Only accepted files are included. Each has a ``branch_id``, and a higher ``file_id`` means a later export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import to_money, totals
from daybook.operators.intervals import latest
from daybook.operators.sets import changed_sums
from daybook.operators.skew import join_lookup
from daybook.plans.form101 import TOTAL_CHANGES
from daybook.reports.form101_views import expected_closing_balance
from daybook.schemas import FIGURES, FORM101, MEASURES, REPORT_ROW_KEY
from daybook.sources.validation import ValidationResult


def consolidate(exports: ValidationResult) -> DataFrame:
    """Aggregate the latest export of every branch, dropping exact duplicate rows within each file."""
    return (
        join_lookup(
            exports.rows,
            _latest_exports(exports, 1).select("file_name"),
            ["file_name"],
            "left_semi",
        )
        .select("branch_id", *FORM101.columns)
        .distinct()
        .groupBy(*REPORT_ROW_KEY)
        .agg(F.count_distinct("branch_id").alias("branches"), *totals(*MEASURES))
    )


def export_differences(exports: ValidationResult) -> DataFrame:
    """Return the rows added, removed or changed between each branch's last two exports."""
    compared_files = (
        _latest_exports(exports, 2)
        .withColumn("exports", F.count("*").over(Window.partitionBy("branch_id")))
        .filter("exports = 2")
        .selectExpr("file_name", "age = 1 AS is_new")
    )
    snapshots = join_lookup(exports.rows, compared_files, ["file_name"], "inner")
    return changed_sums(snapshots, ["branch_id", *REPORT_ROW_KEY], TOTAL_CHANGES)


def find_rule_violations(exports: ValidationResult) -> DataFrame:
    """Return one row per line and violated rule, with the reported minus the expected amount.

    Each figure's total must equal its rouble plus its foreign-currency part. ``equation`` checks that
    the opening balance and turnover reconcile to the closing balance. ``carry`` checks that the opening
    balance equals the previous period's closing balance in the same file. Null amounts are treated as 0.
    """
    lines = exports.rows.selectExpr(
        "file_name",
        "file_id",
        "line_no",
        *REPORT_ROW_KEY,
        *(f"coalesce({name}, 0) AS {name}" for name in MEASURES),
    )
    join_keys = [
        "file_name",
        "chapter",
        "ledger_account",
        "characteristic",
        "from_date",
    ]
    closing_balances = lines.filter("to_date IS NOT NULL").withColumns(
        {"from_date": F.date_add("to_date", 1), "carried": F.col("balance_out_total")}
    )
    lines = join_lookup(
        lines,
        latest(closing_balances, join_keys, ["carried"], by="line_no"),
        join_keys,
        nulls_match=True,
    )
    differences = {
        **{
            figure: F.expr(f"{figure}_total - {figure}_rub - {figure}_val")
            for figure in FIGURES
        },
        "equation": F.col("balance_out_total") - expected_closing_balance(),
        "carry": F.expr("balance_in_total - carried"),
    }
    return (
        lines.withColumns(
            {rule: to_money(difference) for rule, difference in differences.items()}
        )
        .unpivot(["file_id", "line_no"], list(differences), "rule", "difference")
        .filter("difference <> 0")
    )


def _latest_exports(exports: ValidationResult, limit: int) -> DataFrame:
    """Return the latest ``limit`` accepted files per branch; ``age`` is 1 for the most recent."""
    recency_rank = F.row_number().over(
        Window.partitionBy("branch_id").orderBy(F.desc("file_id"))
    )
    return (
        exports.verdicts.filter("accepted")
        .withColumn("age", recency_rank)
        .filter(F.col("age") <= limit)
    )
