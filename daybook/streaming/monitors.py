"""Monitor the posting feed for duplicates, debit bursts, reversals and hourly data quality."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import as_date, explode_date_range
from daybook.functions.money import totals
from daybook.operators.sets import (
    filter_candidate_groups,
    union_snapshots,
    union_by_name,
    find_new_rows,
)
from daybook.operators.skew import Lookup, SemiJoinFilter, join_lookup, join_on
from daybook.periods import ONE_DAY, Period, days_in
from daybook.plans.legs import legs, with_account_facts
from daybook.plans.mirrors import (
    HAS_BOTH_DIRECTIONS,
    MIRROR_KEY,
    POSTING_MATCH_COLUMNS,
    filter_reversible_postings,
    with_mirror_key,
)
from daybook.schemas import (
    DATE,
    LONG,
    MONEY,
    POSTINGS,
    RECEIVED_POSTINGS,
    TIME,
    Field,
    TableSpec,
)
from daybook.settings import HOT_KEY_ROWS
from daybook.storage.scratch import checkpoint
from daybook.storage.warehouse import Warehouse
from daybook.streaming.consumer import MicroBatch, Consumer, stage_sorted_by_account

DISTINCT_POSTINGS = POSTINGS.like(
    "ft_distinct_posting_f", Field("posting_hash", LONG), sort_by=("posting_hash",)
)

_HOURLY_COUNT_CONDITIONS = {
    "postings": "true",
    "back_dated": "oper_date < date(received_at)",
    "incomplete": "credit_amount IS NULL OR debet_amount IS NULL",
    "unknown_account": "credit_known IS NULL OR debet_known IS NULL",
}

HOURLY_ARRIVALS = TableSpec(
    "watch",
    "hourly_arrivals",
    (
        Field("window_start", TIME),
        *(Field(name, LONG) for name in _HOURLY_COUNT_CONDITIONS),
        Field("oldest_oper_date", DATE),
    ),
    key=("window_start",),
)

DEBIT_RUNS = TableSpec(
    "watch",
    "debit_runs",
    (
        Field("debet_account_rk", LONG),
        Field("first_at", TIME),
        Field("last_at", TIME),
        Field("postings", LONG),
        Field("debet_amount", MONEY),
        Field("ended_on", DATE),
    ),
    key=("debet_account_rk", "first_at", "last_at"),
    partition_by=("ended_on",),
    sort_by=("debet_account_rk",),
)

_ARRIVAL = TableSpec(
    "watch",
    "arrival",
    tuple(f for f in RECEIVED_POSTINGS.fields if f.name != "oper_date"),
)
SEEN_ARRIVALS = _ARRIVAL.like(
    "seen_arrivals",
    Field("received_on", DATE),
    Field("mirror_hash", LONG),
    partition_by=("received_on",),
    sort_by=("mirror_hash",),
)
REVERSAL_ALERTS = _ARRIVAL.like("reversal_alerts", Field("reversal_received_at", TIME))

# Maximum number of salt buckets, and therefore join tasks, per mirror key.
_MAX_PIECES = 1024


class DistinctPostingStream(Consumer):
    """Deduplicates postings, keeping the first occurrence no matter how late a duplicate arrives."""

    name = "distinct_postings"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse, warehouse.table(DISTINCT_POSTINGS))

    def postings(self) -> DataFrame:
        return self.table.read().drop("posting_hash")

    def apply(self, batch: MicroBatch) -> None:
        hashed_df = batch.rows.withColumn("posting_hash", F.xxhash64(*POSTINGS.columns))
        self.table.append(
            find_new_rows(hashed_df, self.stored_like(hashed_df)), batch.marks
        )


class ArrivalMonitor(Consumer):
    """Counts total postings and data quality issues in hourly tumbling windows of arrival time."""

    name = "arrival_monitor"

    def __init__(self, accounts: DataFrame, warehouse: Warehouse) -> None:
        super().__init__(warehouse, warehouse.table(HOURLY_ARRIVALS))
        self._accounts = accounts

    @cached_property
    def _known(self) -> DataFrame:
        return stage_sorted_by_account(
            self._accounts.selectExpr("account_rk", "true AS known").distinct()
        )

    def apply(self, batch: MicroBatch) -> None:
        account_filter = SemiJoinFilter(legs(batch.rows), "account_rk")
        postings_df = with_account_facts(
            batch.rows, Lookup(account_filter(self._known), account_filter.size)
        )
        flags_df = postings_df.select(
            F.window("received_at", "1 hour").start.alias("window_start"),
            *(
                F.expr(f"bigint({condition}) AS {name}")
                for name, condition in _HOURLY_COUNT_CONDITIONS.items()
            ),
            F.col("oper_date").alias("oldest_oper_date"),
        )
        counts_df = (
            flags_df.unionByName(self.table.read())
            .groupBy("window_start")
            .agg(
                *(F.sum(name).alias(name) for name in _HOURLY_COUNT_CONDITIONS),
                F.min("oldest_oper_date").alias("oldest_oper_date"),
            )
        )
        self.table.overwrite(counts_df, batch.marks)


class DebitBurstMonitor(Consumer):
    """Sessionizes each account's debits, grouping those that arrive at most ``gap`` apart.

    Short sessions are stored too, because a late posting can extend one or merge two.
    """

    name = "debit_bursts"

    def __init__(
        self, warehouse: Warehouse, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(warehouse, warehouse.table(DEBIT_RUNS))
        self.gap = gap

    def bursts(self, min_postings: int) -> DataFrame:
        return (
            self.table.read().filter(F.col("postings") >= min_postings).drop("ended_on")
        )

    def apply(self, batch: MicroBatch) -> None:
        # Debits in the same gap-sized time bucket always belong to one session. Pre-aggregating
        # before the window function reduces even a hot account to one row per bucket.
        bucket_start = F.window(
            "received_at", f"{int(self.gap.total_seconds())} seconds"
        ).start
        buckets_df = checkpoint(
            batch.rows.groupBy("debet_account_rk", bucket_start.alias("slot")).agg(
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
                F.count("*").alias("postings"),
                *totals("debet_amount"),
            )
        )
        nearby_sessions_df = checkpoint(self._runs_near(buckets_df))
        # Skip unchanged sessions, and delete those that were merged into a larger session.
        changes_df = (
            union_snapshots(
                nearby_sessions_df,
                self._merged(union_by_name([buckets_df, nearby_sessions_df])),
            )
            .groupBy(*DEBIT_RUNS.key, "ended_on")
            .agg(
                *(
                    F.expr(f"max({name}) FILTER (WHERE is_new) AS {name}")
                    for name in ("postings", "debet_amount")
                ),
                F.expr("max(postings) FILTER (WHERE NOT is_new) AS stored_postings"),
            )
            .filter("postings IS DISTINCT FROM stored_postings")
        )
        self.table.revise(
            changes_df,
            DEBIT_RUNS.key,
            batch.marks,
            added=F.isnull("stored_postings"),
            deleted=F.isnull("postings"),
        )

    def _runs_near(self, buckets_df: DataFrame) -> DataFrame:
        """Return the stored sessions within ``gap`` of the time range of their account's new debits."""
        bounds_df = buckets_df.groupBy("debet_account_rk").agg(
            (F.min("first_at") - F.lit(self.gap)).alias("reach_from"),
            (F.max("last_at") + F.lit(self.gap)).alias("reach_to"),
        )
        arrival_period = Period.covering(
            buckets_df.select(as_date("first_at").alias("day")), "day"
        )
        candidate_days = [
            day
            for day in self.table.days()
            if (arrival_period.first - day).days <= ceil(self.gap / ONE_DAY)
        ]
        account_filter = SemiJoinFilter(buckets_df, "debet_account_rk")

        def filter_nearby_sessions(sessions_df: DataFrame) -> DataFrame:
            overlaps_bounds = F.expr("last_at >= reach_from AND first_at <= reach_to")
            sessions_df = account_filter.pushed_into(sessions_df)
            return join_lookup(
                sessions_df,
                bounds_df,
                ["debet_account_rk"],
                "left_semi",
                size=account_filter.size,
                where=overlaps_bounds,
            )

        return self.table.read(candidate_days, narrow=filter_nearby_sessions)

    def _merged(self, sessions_df: DataFrame) -> DataFrame:
        account_window = Window.partitionBy("debet_account_rk").orderBy("first_at")
        max_previous_end = F.max("last_at").over(
            account_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        continues_session = F.col("first_at") <= max_previous_end + F.lit(self.gap)
        return (
            sessions_df.withColumn("begins", F.when(continues_session, 0).otherwise(1))
            .withColumn("run", F.sum("begins").over(account_window))
            .groupBy("debet_account_rk", "run")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("postings").alias("postings"),
                *totals("debet_amount"),
            )
            .withColumn("ended_on", as_date("last_at"))
        )


class ReversalMonitor(Consumer):
    """Emits an alert when a posting is followed by its reversal at most ``within`` later."""

    name = "reversal_alerts"

    def __init__(
        self, warehouse: Warehouse, within: timedelta = timedelta(hours=72)
    ) -> None:
        super().__init__(warehouse, warehouse.table(SEEN_ARRIVALS))
        self.alerts = warehouse.table(REVERSAL_ALERTS)
        self.within = within
        self._reach = ceil(within / ONE_DAY)

    def apply(self, batch: MicroBatch) -> None:
        arrivals_df = with_mirror_key(
            filter_reversible_postings(batch.rows)
        ).withColumn("received_on", as_date("received_at"))
        arrivals_df = SEEN_ARRIVALS.conform(
            arrivals_df.withColumn("mirror_hash", F.xxhash64(*MIRROR_KEY))
        )
        if not batch.is_in(self.alerts):
            day_offsets = range(-self._reach, self._reach + 1)
            candidate_days = {
                day + ONE_DAY * offset
                for day in days_in(arrivals_df, "received_on")
                for offset in day_offsets
            }
            existing_df = self.table.read(
                candidate_days, narrow=SemiJoinFilter(arrivals_df, "mirror_hash")
            )
            self.alerts.append(
                self.new_pairs(union_snapshots(existing_df, arrivals_df)), batch.marks
            )
            self.alerts.compact()
        self.table.append(arrivals_df, batch.marks)

    def new_pairs(self, arrivals_df: DataFrame) -> DataFrame:
        """Return reversal pairs where either posting ``is_new``, so that each is emitted in exactly one batch.

        Only new postings are on the left side of the join. Hot keys are salted: their postings are
        hashed into salt buckets, and their new postings are replicated to every bucket.
        """
        arrivals_df = checkpoint(
            filter_candidate_groups(
                with_mirror_key(arrivals_df),
                MIRROR_KEY,
                having=f"{HAS_BOTH_DIRECTIONS} AND any(is_new)",
            )
            .groupBy(*SEEN_ARRIVALS.columns, *MIRROR_KEY, "forward")
            .agg(F.expr("every(is_new) AS is_new"))
        )
        spark = arrivals_df.sparkSession
        join_keys = [*MIRROR_KEY, "forward", "day", "piece"]
        salt_count_sql = f"least(ceil(double(count(*)) * count_if(is_new) / {HOT_KEY_ROWS.of(spark)}), count(*), {_MAX_PIECES})"
        hot_keys_df = checkpoint(
            arrivals_df.groupBy("mirror_hash")
            .agg(F.expr(f"{salt_count_sql} AS pieces"))
            .filter("pieces > 1")
        )
        num_hot_keys, num_partitions = hot_keys_df.agg(
            F.count("*"), F.max("pieces")
        ).first()
        arrivals_df = join_lookup(
            arrivals_df, hot_keys_df, ["mirror_hash"], size=num_hot_keys
        ).fillna({"pieces": 1})

        # Include the day in the join key to avoid comparing postings that are far apart in time.
        new_df = (
            arrivals_df.filter("is_new")
            .withColumn(
                "day",
                explode_date_range(
                    F.date_sub("received_on", self._reach),
                    F.date_add("received_on", self._reach),
                ),
            )
            .withColumn("piece", F.expr("explode(sequence(0, pieces - 1))"))
        )
        candidates_df = arrivals_df.selectExpr(
            *MIRROR_KEY,
            "NOT forward AS forward",
            "received_on AS day",
            "pmod(xxhash64(received_at), pieces) AS piece",
            "received_at AS mirror_at",
            "is_new AS mirror_is_new",
        )
        if num_partitions:
            # A small input can produce many pairs, so prevent AQE from coalescing these partitions by size.
            num_partitions = max(
                num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
            )
            new_df = new_df.repartition(num_partitions, *join_keys)
            candidates_df = candidates_df.repartition(num_partitions, *join_keys)
        delay = F.col("mirror_at") - F.col("received_at")
        # If both postings are new, emit the pair only from the earlier one to avoid duplicates.
        should_emit = F.expr(
            "mirror_at > received_at OR (mirror_at < received_at AND NOT mirror_is_new)"
        )
        opposite_columns = dict(
            zip(
                POSTING_MATCH_COLUMNS,
                (
                    POSTING_MATCH_COLUMNS[1],
                    POSTING_MATCH_COLUMNS[0],
                    POSTING_MATCH_COLUMNS[3],
                    POSTING_MATCH_COLUMNS[2],
                ),
            )
        )
        return join_on(
            new_df,
            candidates_df,
            join_keys,
            "inner",
            should_emit & (F.abs(delay) <= self.within),
        ).selectExpr(
            *(
                f"IF(mirror_at > received_at, {column}, {opposite}) AS {column}"
                for column, opposite in opposite_columns.items()
            ),
            "least(received_at, mirror_at) AS received_at",
            "greatest(received_at, mirror_at) AS reversal_received_at",
        )
