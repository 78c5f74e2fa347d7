"""Replay historical data through a streaming job to backfill its tables before it goes live.

The data arrives in batches. The job stops after each batch and resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import as_date
from daybook.sources.archive import ArchivedDelivery
from daybook.storage.paths import SharedPath
from daybook.storage.scratch import create_scratch_dir
from daybook.streaming.consumer import Consumer
from daybook.streaming.files import FileConsumer


def replay_postings(
    consumer: Consumer, postings: DataFrame, cut_at: Sequence[date]
) -> None:
    """Replay postings in arrival order, starting a new batch on each date in ``cut_at``."""
    staging_dir = create_scratch_dir(postings.sparkSession, "replay") / "waiting"
    batch_index = sum(
        ((as_date("received_at") >= day).cast("int") for day in cut_at), F.lit(0)
    )
    postings.withColumn("instalment", batch_index).write.parquet(
        str(staging_dir), partitionBy="instalment"
    )
    partitions = sorted(
        staging_dir.names("instalment=*"), key=lambda name: int(name.partition("=")[2])
    )
    _replay_batches(consumer, staging_dir, ([name] for name in partitions))


def replay_files(
    consumer: FileConsumer, archive: ArchivedDelivery, instalments: int
) -> None:
    """Replay a feed's archived files, assigning them to batches round-robin so they arrive out of order."""
    staging_dir = archive.restore([consumer.feed])
    names = staging_dir.names(consumer.feed.glob)
    _replay_batches(
        consumer,
        staging_dir,
        (names[batch_index::instalments] for batch_index in range(instalments)),
    )


def _replay_batches(
    consumer: Consumer, staging_dir: SharedPath, instalments: Iterable[Sequence[str]]
) -> None:
    inbox = staging_dir.parent / "inbox"
    inbox.make_folder()
    for names in [names for names in instalments if names] or [[]]:
        for name in names:
            (staging_dir / name).move_to(inbox / name)
        consumer.start(inbox).awaitTermination()
