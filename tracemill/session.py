"""Library settings and SparkSession setup for the CLI. Library functions accept any session."""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer setting read from the Spark configuration."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Minimum row count for a hot key. Keys with fewer rows are never split.
MIN_HOT_ROWS = IntSetting("spark.tracemill.minHotRows", 100_000)
# A lookup table is broadcast only if its measured size is below both thresholds.
BROADCAST_BYTES = IntSetting("spark.tracemill.broadcastBytes", 32 * 2**20)
BROADCAST_ROWS = IntSetting("spark.tracemill.broadcastRows", 1_000_000)
# Target rows per task when a shuffle is sized by row count.
TASK_ROWS = IntSetting("spark.tracemill.taskRows", 250_000)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that bounds the rows per task and uses all available cores."""
    return max(
        math.ceil(row_count / TASK_ROWS.of(spark)),
        spark.sparkContext.defaultParallelism,
    )


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the value from spark-submit is used."""
    builder = SparkSession.builder.appName("tracemill").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
