"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from daybook.storage.paths import SharedPath

_SCRATCH_DIR_LOCK = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _SCRATCH_DIR_LOCK:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="daybook-")
            SharedPath(spark, shared_dir).remove_at_exit()
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(
    spark: SparkSession, purpose: str, within: SharedPath | None = None
) -> SharedPath:
    """Create a directory that is deleted on application exit, by default under the shared directory."""
    name = f"daybook-{purpose}-{uuid4().hex}"
    # Inside a caller-supplied directory, the underscore prefix hides it from readers.
    scratch_dir = (
        within / f"_{name}"
        if within
        else SharedPath(spark, get_shared_dir(spark)) / name
    )
    scratch_dir.make_folder()
    scratch_dir.remove_at_exit()
    return scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, folder: SharedPath | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in a new ``folder``, or in a temporary directory by default.

    This is more expensive to write than a checkpoint, but enables column pruning and gives the
    planner accurate size statistics.
    """
    folder = folder or create_scratch_dir(rows.sparkSession, "stage") / "rows"
    rows.write.parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.escaped())
