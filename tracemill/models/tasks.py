"""Models that predict task eviction and peak memory usage.

Tasks within a job are highly correlated, so the train/test split is by job to avoid overly optimistic test metrics.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, lit, log, log1p

from tracemill.functions.columns import all_not_null
from tracemill.models.linear import Classifier, Regressor
from tracemill.operators.keyed import first_per_key
from tracemill.operators.skew import skew_aware_join
from tracemill.operators.timeline import RunningSum
from tracemill.plans.common import get_first_job_attribute, filter_recorded_events
from tracemill.plans.tasks.runs import Runs
from tracemill.sources.schemas import JOB_EVENTS, TASK_EVENTS, TASK_USAGE
from tracemill.vocabulary import CPU, EVENT_ORDER, JOB_KEY, RAM, TASK_KEY, TaskEventType

HOLDOUT_MODULUS = 5


def is_held_out_job() -> Column:
    """Return a predicate that assigns one in five jobs to the test set."""
    return col("job_id") % HOLDOUT_MODULUS == 0


class EvictionRiskModel(Classifier):
    """Predicts a run's eviction probability at scheduling time. Failed runs are excluded."""

    logs = [TASK_EVENTS]
    reported = ["start_seq", "label", "score"]
    numbers = ["earlier_evictions", "earlier_other_runs", CPU.request, RAM.request]
    names = ["priority", "scheduling_class"]

    def examples(self, task_events: DataFrame) -> DataFrame:
        runs = Runs(task_events, *self.names, CPU.request, RAM.request)
        is_evicted = (col("end_type") == TaskEventType.EVICT).cast("int")
        prior_counts = {
            "earlier_evictions": RunningSum(is_evicted, inclusive=False),
            "earlier_other_runs": RunningSum(1 - is_evicted, inclusive=False),
        }
        return (
            runs.by_task.annotate(runs.ended, **prior_counts)
            .filter(col("end_type") != TaskEventType.FAIL)
            .withColumns({name: log1p(name) for name in prior_counts})
            .withColumns({"label": is_evicted, "held_out": is_held_out_job()})
            .select("start_seq", *self.numbers, *self.names, "label", "held_out")
        )


class PeakMemoryModel(Regressor):
    """Predicts a task's peak memory from its first request. The label is the log ratio of peak to request."""

    logs = [TASK_EVENTS, TASK_USAGE, JOB_EVENTS]
    reported = [*TASK_KEY, "requested", "actual_peak", "predicted_peak"]
    numbers = ["log_request", "requests_nothing"]
    names = ["logical_job_name", "user_name", "priority", "scheduling_class"]

    # Offset to avoid log(0), equal to 0.1% of the largest machine's memory.
    floor = 1e-3

    def examples(
        self, task_events: DataFrame, task_usage: DataFrame, job_events: DataFrame
    ) -> DataFrame:
        request_cols = [RAM.request, "user_name", "priority", "scheduling_class"]
        requests = first_per_key(
            filter_recorded_events(task_events, [*TASK_KEY, RAM.request]),
            TASK_KEY,
            EVENT_ORDER,
            request_cols,
        )
        memory_samples = task_usage.filter(all_not_null("max_memory_usage"))
        peaks = memory_samples.groupBy(*TASK_KEY).agg(
            F.max("max_memory_usage").alias("actual_peak")
        )
        tasks = requests.join(peaks, TASK_KEY).withColumnRenamed(
            RAM.request, "requested"
        )
        enriched_tasks = skew_aware_join(
            tasks,
            get_first_job_attribute(job_events, "logical_job_name"),
            JOB_KEY,
            "left",
            like=task_events,
        )
        return enriched_tasks.withColumns(
            {
                "log_request": self._logarithm("requested"),
                "requests_nothing": (col("requested") <= 0).cast("int"),
                "label": self._logarithm("actual_peak") - self._logarithm("requested"),
                "held_out": is_held_out_job(),
            }
        )

    def prediction(self, raw_prediction):
        peak = exp(raw_prediction + col("log_request")) - self.floor
        return greatest(peak, lit(0.0)).alias("predicted_peak")

    def quality(self, predictions):
        return predictions.agg(
            count("*").alias("examples"),
            avg(F.abs(col("predicted_peak") - col("actual_peak"))).alias(
                "mean_absolute_error"
            ),
            avg(F.abs(col("requested") - col("actual_peak"))).alias("error_of_request"),
        )

    def _logarithm(self, memory_col: str) -> Column:
        return log(greatest(memory_col, lit(0.0)) + self.floor)


def query_eviction_risk_model(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return eviction probabilities for the runs of held-out jobs."""
    return EvictionRiskModel.from_scratch(spark, trace_dir)


def query_peak_memory_model(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return predicted peak memory for the tasks of held-out jobs."""
    return PeakMemoryModel.from_scratch(spark, trace_dir)
