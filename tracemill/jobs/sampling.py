"""Sample a trace for quick analysis. Unlike a single shard, the sample preserves complete task histories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, pmod, xxhash64

from tracemill.functions.columns import all_not_null
from tracemill.operators.keyed import union_by_name
from tracemill.scratch import new_scratch_path
from tracemill.sources.logs import Trace
from tracemill.sources.schemas import TASK_EVENTS, TASK_USAGE, LogSchema
from tracemill.sources.sinks import claim_output, for_each_concurrently, write_result
from tracemill.vocabulary import TASK_KEY

_NUM_HASH_BUCKETS = 2**32


def is_sampled(fraction: float, seed: int) -> Column:
    """Return whether a row's task is in the sample.

    Only the task key and the seed are hashed, so the sample is consistent across logs and runs.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be from 0 to 1, not {fraction}")
    return all_not_null(*TASK_KEY) & (
        pmod(xxhash64(lit(seed), *TASK_KEY), _NUM_HASH_BUCKETS)
        < int(fraction * _NUM_HASH_BUCKETS)
    )


def sample_trace_by_task(
    spark: SparkSession,
    trace_dir: str,
    output_path: str,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a trace with all events and usage for a random fraction of tasks, and return row counts per task.

    Rerunning an interrupted job with the same arguments writes only the missing output.
    """
    trace = Trace(spark, trace_dir)
    sample_filter = is_sampled(fraction, seed)
    claim_output(spark, output_path, trace_dir, fraction, seed)

    def write_sample(log: LogSchema) -> DataFrame:
        sample = write_result(
            trace.read(log).filter(sample_filter),
            f"{output_path}/{log.name}.parquet",
            resume=True,
        )
        return sample.select(*TASK_KEY, lit(True).alias(log.name))

    sampled_rows = union_by_name(
        *for_each_concurrently(spark, write_sample, [TASK_EVENTS, TASK_USAGE])
    )
    return sampled_rows.groupBy(*TASK_KEY).agg(
        count(TASK_EVENTS.name).alias("event_rows"),
        count(TASK_USAGE.name).alias("usage_rows"),
    )


def query_sample_trace_by_task(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return row counts per task for a 10% sample of tasks."""
    return sample_trace_by_task(spark, trace_dir, new_scratch_path(spark, "sample"))
