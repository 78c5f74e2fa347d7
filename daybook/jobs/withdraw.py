"""Roll back incorrectly delivered files from the detail tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import functions as F

from daybook.jobs.intake import FileIngestion
from daybook.operators.skew import join_lookup
from daybook.operators.upsert import compact_changes, upsert_columns
from daybook.parallel import run_concurrently
from daybook.periods import days_in
from daybook.sources.deliveries import LINE_ORDER
from daybook.sources.feeds import DETAIL_FEEDS, Feed
from daybook.storage.scratch import checkpoint
from daybook.storage.warehouse import Warehouse


def withdraw_files(warehouse: Warehouse, file_names: Collection[str]) -> None:
    """Rewrite the detail tables as if the given files had never been loaded.

    Each table is updated in a single commit, and withdrawing a file again is a no-op. If any file
    was never ingested, the job fails before changing any table. A withdrawn file can be ingested
    again, so correct it or remove it from the delivery folder. The marts are not rebuilt.
    """
    spark = warehouse.spark
    with warehouse.log.step("withdrawing files"):
        withdrawals = run_concurrently(
            spark,
            *(
                partial(_Withdrawal, warehouse, feed, file_names)
                for feed in DETAIL_FEEDS
            ),
        )
        if unknown_files := set(file_names).difference(
            *(withdrawal.is_held for withdrawal in withdrawals)
        ):
            raise LookupError(f"no table has taken in {sorted(unknown_files)}")
        run_concurrently(
            spark,
            *(
                withdrawal.run
                for withdrawal in withdrawals
                if any(withdrawal.is_held.values())
            ),
        )


class _Withdrawal:
    """Withdraws files from a single table."""

    def __init__(
        self, warehouse: Warehouse, feed: Feed, file_names: Collection[str]
    ) -> None:
        self._log = warehouse.log
        self._table = warehouse.table(feed.stored_table)
        self._intake = FileIngestion(warehouse, feed, self._table)
        self._loaded = checkpoint(self._intake.loaded_files())
        requested_files = self._loaded.filter(F.col("file_name").isin(list(file_names)))
        self.is_held = dict(
            requested_files.groupBy("file_name").agg(F.max("held")).collect()
        )

    def run(self) -> None:
        table, history = self._table, self._intake.history
        withdrawn = history.withdrawn | dict.fromkeys(
            self.is_held, table.commit_number()
        )
        commit_metadata = table.marks() | replace(history, withdrawn=withdrawn).marks
        with self._log.step(f"withdrawing files from {table.spec.name}"):
            if table.spec.key:
                self._replay_keys(commit_metadata)
            else:
                self._delete_rows(commit_metadata)

    def _delete_rows(self, commit_metadata: dict) -> None:
        """Delete rows by source file name, rewriting only the affected date partitions."""
        table = self._table
        is_withdrawn = F.coalesce(
            F.col("file_name").isin(list(self.is_held)), F.lit(False)
        )
        affected_days = days_in(
            table.read().filter(is_withdrawn), *table.spec.partition_by
        )
        table.replace(
            table.read(affected_days).filter(~is_withdrawn),
            affected_days,
            commit_metadata,
        )

    def _replay_keys(self, commit_metadata: dict) -> None:
        """Restore the affected keys to their state before the first withdrawn file, then replay the remaining files.

        That snapshot must not have been removed by a retention job.
        """
        table, spec = self._table, self._table.spec
        files = self._loaded.withColumn(
            "held", F.col("held") & ~F.col("file_name").isin(list(self.is_held))
        )
        base_commit = files.filter("NOT held").agg(F.min("commit_before")).first()[0]
        lines = self._intake.kept_lines(
            files.filter(F.col("commit_before") >= base_commit)
        )
        affected_keys = checkpoint(
            lines.filter("NOT held").select(*spec.key).distinct()
        )
        join_affected_keys = partial(
            join_lookup, table=affected_keys, keys=spec.key, size=affected_keys.count()
        )

        changes = compact_changes(
            join_affected_keys(lines.filter("held"), how="left_semi"),
            spec,
            ["precedence", *LINE_ORDER],
        )
        replayed = upsert_columns(
            join_affected_keys(table.read(as_of=base_commit), how="left_semi"),
            changes,
            spec,
        )
        if spec.partition_by:
            affected_days = days_in(affected_keys, *spec.partition_by)
            table.replace(
                join_affected_keys(
                    table.read(affected_days), how="left_anti"
                ).unionByName(replayed),
                affected_days,
                commit_metadata,
            )
        else:
            table.overwrite(
                join_affected_keys(table.read(), how="left_anti").unionByName(replayed),
                commit_metadata,
            )
