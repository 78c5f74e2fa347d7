"""A resumable balance build that commits in batches to minimise reprocessing after a restart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import total
from daybook.jobs.marts import MartBuilder
from daybook.periods import Period

# Balance mart metadata key for the checkpoint, which is committed atomically with the partitions it covers.
# The checkpoint holds the opening day and each run's last completed day.
_CHECKPOINT_KEY = "resumable_build"


def build_balances(
    marts: MartBuilder, period: Period, days_per_commit: int = 31
) -> None:
    """Build the turnover and balance marts, resuming after the last completed day if there is one.

    Any data an interrupted run wrote beyond that day is uncommitted and is never read.
    """
    run_no = marts.warehouse.runs("balance").add({"period": str(period)})
    opening_day = str(period.eve)
    checkpoint = marts.balances.marks().get(_CHECKPOINT_KEY)
    if checkpoint is None or checkpoint["opening_day"] != opening_day:
        marts.open_balances(period.eve)
        checkpoint = {"opening_day": opening_day, "complete_through": {}}

    last_completed_day = date.fromisoformat(
        max(checkpoint["complete_through"].values(), default=opening_day)
    )
    remaining_days = Period.after(last_completed_day, period.last).days
    for start in range(0, len(remaining_days), days_per_commit):
        batch = Period.spanning(remaining_days[start : start + days_per_commit])
        checkpoint["complete_through"][str(run_no)] = str(batch.last)
        marts.fill_turnover(batch)
        marts.fill_balances(batch, {_CHECKPOINT_KEY: checkpoint})


def build_progress_report(marts: MartBuilder) -> DataFrame:
    """Return control totals for each stored balance day, with the number of the run that completed it."""
    run_no = F.lit(None).cast("int")
    last_day_by_run = (
        marts.balances.marks().get(_CHECKPOINT_KEY, {}).get("complete_through", {})
    )
    for run, last_day in reversed(last_day_by_run.items()):
        run_no = F.when(
            F.col("on_date") <= date.fromisoformat(last_day), int(run)
        ).otherwise(run_no)
    return (
        marts.balances.read()
        .groupBy("on_date", run_no.alias("run_no"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("balance_out")).alias("null_balances"),
            total("balance_out_rub", "total_rub"),
        )
    )
