"""Parse the run log into step runs with their duration and completion status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import micros_between
from daybook.operators.ordered import with_next
from daybook.operators.skew import HotKeys, join_lookup
from daybook.storage.scratch import checkpoint

# (message template, whether it starts a step), in matching order.
MESSAGE_TEMPLATES = (
    ("Start {step}", True),
    ("{step} has started", True),
    ("End {step}", False),
    ("{step} successfully completed", False),
    ("{step} has completed successfully", False),
)


def parse_step_messages(log_df: DataFrame) -> DataFrame:
    """Parse start and end messages into ``step`` and ``is_start`` columns, ignoring extra spaces."""
    text = F.col("text")
    match_exprs = []
    for template, is_start in MESSAGE_TEMPLATES:
        prefix, suffix = template.split("{step}")
        step = F.substr(
            text, F.lit(len(prefix) + 1), F.length(text) - len(prefix + suffix)
        )
        parsed_message = F.struct(step.alias("step"), F.lit(is_start).alias("is_start"))
        match_exprs.append(
            F.when(text.like(f"{prefix}_%{suffix}"), F.array(parsed_message))
        )
    return log_df.withColumn(
        "text", F.trim(F.regexp_replace("log_info", " {2,}", " "))
    ).select("log_id", "log_date_time", F.inline(F.coalesce(*match_exprs)))


def get_step_runs(log_df: DataFrame) -> DataFrame:
    """Return one row per step start, marked ``completed`` if the step's next message is an end message."""
    messages_df = parse_step_messages(log_df)
    return (
        with_next(
            messages_df,
            HotKeys(messages_df, ["step"]),
            "log_id",
            ["log_id", "log_date_time", "is_start"],
        )
        .filter("is_start")
        .withColumn("ending", F.expr("IF(next.is_start, NULL, next)"))
        .select(
            F.col("log_id").alias("start_log_id"),
            "step",
            F.col("log_date_time").alias("started_at"),
            F.isnotnull("ending").alias("completed"),
            F.col("ending.log_id").alias("end_log_id"),
            micros_between("log_date_time", "ending.log_date_time").alias(
                "duration_us"
            ),
        )
    )


def find_steps_to_restart(log_df: DataFrame) -> DataFrame:
    """Return steps whose latest run is incomplete, with the number of attempts since their last completion."""
    runs_df = checkpoint(get_step_runs(log_df))
    unfinished_steps_df = (
        runs_df.groupBy("step")
        .agg(
            F.expr("max(start_log_id) AS last_start"),
            F.expr("max_by(started_at, start_log_id) AS last_started_at"),
            F.expr("max(end_log_id) AS last_end"),
            F.expr("count_if(completed) AS completed_runs"),
        )
        .filter("last_end IS NULL OR last_start > last_end")
    )
    return (
        join_lookup(
            runs_df.select("step", "start_log_id"),
            unfinished_steps_df,
            ["step"],
            "inner",
        )
        .filter("last_end IS NULL OR start_log_id > last_end")
        .groupBy(*unfinished_steps_df.columns)
        .count()
        .selectExpr(
            "step",
            "last_start AS start_log_id",
            "last_started_at AS started_at",
            "count AS failed_attempts",
            "completed_runs",
        )
    )
