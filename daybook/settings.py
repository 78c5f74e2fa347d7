"""Spark configuration for the library and session setup for the CLI."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that is read from the session config on every access."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum row count for broadcasting a lookup table.
BROADCAST_ROWS = IntSetting("spark.daybook.broadcastRows", 1_000_000)

# Skew threshold: a key with more rows than this is treated as a hot key and split across several tasks.
HOT_KEY_ROWS = IntSetting("spark.daybook.hotKeyRows", 250_000)

# Approximate maximum number of rows per task when sorting or aggregating a large table.
TASK_ROWS = IntSetting("spark.daybook.taskRows", 2_000_000)

SESSION_DEFAULTS = {
    # An amount that overflows its column must fail the job instead of becoming null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keys and amounts compress well, so even a small shuffle benefits from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams and resumable builds run the same plans repeatedly; these settings reduce per-query overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the settings that the jobs are tuned for."""
    settings = SESSION_DEFAULTS | (overrides or {})
    return SparkSession.builder.appName("daybook").config(map=settings).getOrCreate()
