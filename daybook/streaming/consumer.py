"""Shared base for streaming jobs: checkpointing and exactly-once micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from daybook.functions.dates import is_in_dates
from daybook.operators.skew import SemiJoinFilter
from daybook.periods import days_in
from daybook.schemas import RECEIVED_POSTINGS
from daybook.storage.paths import Location, SharedPath
from daybook.storage.revisions import RevisableTable
from daybook.storage.scratch import stage
from daybook.storage.table import Table
from daybook.storage.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a restart, Spark replays an unfinished batch with the same batch ID."""

    stream: str
    number: int
    rows: DataFrame

    @property
    def marks(self) -> dict[str, int]:
        """Progress markers to commit with a write, recording that this batch was applied to the table."""
        return {self.stream: self.number}

    def is_in(self, table: Table) -> bool:
        return table.marks().get(self.stream, -1) >= self.number


class Consumer(ABC):
    """Applies each file in a landing folder to ``table`` exactly once.

    ``apply`` must commit ``table`` last, and skip any other table that has already committed the batch.
    ``name`` identifies the stream's checkpoint and progress markers within the warehouse.
    """

    name: str

    def __init__(self, warehouse: Warehouse, table: RevisableTable) -> None:
        self.warehouse = warehouse
        self.table = table

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None: ...

    def prepare(self) -> None:
        """Initialize any tables or staged data needed before the first batch."""

    def source(self, reader: DataStreamReader, folder: SharedPath) -> DataFrame:
        """Return the streaming source. Defaults to Parquet files of postings with arrival timestamps."""
        return reader.schema(RECEIVED_POSTINGS.ddl).parquet(
            folder.escaped(), recursiveFileLookup=True
        )

    def start(
        self,
        folder: Location,
        poll_every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query from its checkpoint. Without ``poll_every``, process the available files and stop."""
        self.prepare()
        spark = self.warehouse.spark
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return (
            self.source(reader, SharedPath(spark, folder))
            .writeStream.foreachBatch(self.offer)
            .option(
                "checkpointLocation", str(self.warehouse.root / "_streams" / self.name)
            )
            .trigger(
                **(
                    {"processingTime": poll_every}
                    if poll_every
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def offer(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch unless it has already been committed."""
        batch = MicroBatch(self.name, batch_id, batch_df)
        if not batch.is_in(self.table):
            with self.warehouse.log.step(f"streaming a batch of {self.name}"):
                self.apply(batch)
                self.table.compact()

    def stored_like(self, df: DataFrame) -> DataFrame:
        """Return the stored rows that may match ``df`` on both the partition date and the sort column.

        Only late rows for existing partitions are looked up, so this usually reads little and needs no shuffle.
        """
        (partition_column,), (sort_column,) = (
            self.table.spec.partition_by,
            self.table.spec.sort_by,
        )
        late_df = df.filter(is_in_dates(partition_column, self.table.days()))
        return self.table.read(
            days_in(late_df, partition_column),
            narrow=SemiJoinFilter(late_df, sort_column),
        )


def stage_sorted_by_account(df: DataFrame) -> DataFrame:
    """Stage a static table sorted by ``account_rk``, so that per-batch lookups benefit from data skipping."""
    return stage(df.orderBy("account_rk"))
