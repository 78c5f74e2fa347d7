"""Load CSV files as they land in a folder."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from daybook.jobs.intake import FileIngestion, add_received_at
from daybook.operators.intervals import latest
from daybook.operators.skew import SemiJoinFilter, join_on
from daybook.schemas import ACCOUNTS, LONG, STORED_POSTINGS, TEXT, Field
from daybook.sources.deliveries import LINE_ORDER, SourceFiles, scan_text
from daybook.sources.feeds import ACCOUNT_FEED, POSTING_FEED, Feed
from daybook.storage.paths import SharedPath
from daybook.storage.scratch import checkpoint
from daybook.storage.warehouse import Warehouse
from daybook.streaming.consumer import MicroBatch, Consumer

_FILE_COLUMN_TYPES = {"file_id": LONG, "file_suffix": TEXT, "file_name": TEXT}
_SOURCE_COLUMN_NAMES = {name: f"source_{name}" for name in _FILE_COLUMN_TYPES}

# The same account table, read with source file lineage columns. These are null for rows written by a batch job.
ACCOUNTS_WITH_SOURCE_FILE = ACCOUNTS.like(
    ACCOUNTS.name,
    *(
        Field(_SOURCE_COLUMN_NAMES[name], data_type)
        for name, data_type in _FILE_COLUMN_TYPES.items()
    ),
    sort_by=("account_rk",),
)


class FileConsumer(Consumer):
    """Validates a feed's files with the batch loader's rules and records each file's result.

    Files must land atomically, via a rename. Leave ``files_per_batch`` unset if files arrive as
    folders of part files, because it counts parts and could split a file across two batches.
    """

    feed: Feed

    @abstractmethod
    def store(self, records_df: DataFrame, marks: dict) -> None:
        """Commit the parsed records from a batch's accepted files."""

    def source(self, reader: DataStreamReader, folder: SharedPath) -> DataFrame:
        return scan_text(reader, folder, f"{folder.escaped()}/{self.feed.glob}")

    def apply(self, batch: MicroBatch) -> None:
        ingestion = FileIngestion(self.warehouse, self.feed, self.table)
        files = SourceFiles.of_text(batch.rows, self.feed)
        if not self.feed.table.key:
            files = ingestion.new_among(files)
        records_df = ingestion.check(files, f"{self.name} {batch.number}").rows
        self.store(records_df, batch.marks | ingestion.history.marks)


class PostingFileStream(FileConsumer):
    """Appends each valid posting file that has not already been loaded into the posting table."""

    name = "posting_files"
    feed = POSTING_FEED

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse, warehouse.table(STORED_POSTINGS))

    def store(self, records_df: DataFrame, marks: dict) -> None:
        self.table.append(add_received_at(records_df), marks)


class AccountFileStream(FileConsumer):
    """Upserts account versions. The latest file in delivery order takes precedence, regardless of arrival order."""

    name = "account_files"
    feed = ACCOUNT_FEED

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse, warehouse.table(ACCOUNTS_WITH_SOURCE_FILE))

    def store(self, records_df: DataFrame, marks: dict) -> None:
        key_columns = ACCOUNTS.key
        incoming_df = checkpoint(
            latest(
                records_df,
                key_columns,
                [*ACCOUNTS.value_columns, *_FILE_COLUMN_TYPES],
                by=F.struct(*LINE_ORDER),
            )
        )
        existing_df = self.table.read(
            narrow=SemiJoinFilter(incoming_df, "account_rk")
        ).select(*key_columns, *_SOURCE_COLUMN_NAMES.values())
        is_stale = F.struct(
            *(
                F.col(source_column).alias(name)
                for name, source_column in _SOURCE_COLUMN_NAMES.items()
            )
        ) > F.struct(*_FILE_COLUMN_TYPES)
        upserts_df = join_on(
            incoming_df, existing_df, key_columns, "left_anti", is_stale
        )
        self.table.revise(
            upserts_df.withColumnsRenamed(_SOURCE_COLUMN_NAMES), key_columns, marks
        )
