"""Models that predict job failure and duration at submission time.

The train/test split is time-based: train on jobs that ended before the cutoff, test on jobs submitted from then on.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tracemill.functions.numbers import micros_to_seconds
from tracemill.models.linear import Classifier, Regressor
from tracemill.operators.keyed import last_per_key
from tracemill.plans.common import has_event_type, filter_recorded_events
from tracemill.sources.schemas import JOB_EVENTS
from tracemill.vocabulary import (
    BEFORE_TRACE_START,
    DAY,
    EVENT_ORDER,
    JOB_KEY,
    TaskEventType,
)

SUBMISSION_COLUMNS = ["logical_job_name", "user_name", "scheduling_class"]
TRAIN_CUTOFF = 3 * DAY


def get_submitted_jobs(job_events: DataFrame, cutoff: int) -> DataFrame:
    """Return the first submission, last event type and elapsed seconds of each job submitted during the trace."""
    submission = struct(
        col("event_time").alias("submit_time"), "seq", *SUBMISSION_COLUMNS
    )
    jobs = last_per_key(
        filter_recorded_events(job_events, JOB_KEY),
        JOB_KEY,
        EVENT_ORDER,
        ["event_time", "event_type"],
        submission=F.min(when(has_event_type(TaskEventType.SUBMIT), submission)),
    )
    submit_time = col("submission.submit_time")
    last_event_time = col("event_time")
    return jobs.filter(submit_time != BEFORE_TRACE_START).select(
        *JOB_KEY,
        *[f"submission.{name}" for name in SUBMISSION_COLUMNS],
        "event_type",
        micros_to_seconds(last_event_time - submit_time).alias("actual_s"),
        when(submit_time >= cutoff, True)
        .when(last_event_time < cutoff, False)
        .alias("held_out"),
    )


class JobFailureModel(Classifier):
    """Predicts the probability that a job fails rather than finishes."""

    logs = [JOB_EVENTS]
    reported = [*JOB_KEY, "label", "score"]
    names = SUBMISSION_COLUMNS
    cutoff = TRAIN_CUTOFF

    def examples(self, job_events: DataFrame) -> DataFrame:
        jobs = get_submitted_jobs(job_events, self.cutoff).filter(
            has_event_type(TaskEventType.FAIL, TaskEventType.FINISH)
        )
        return jobs.withColumn("label", has_event_type(TaskEventType.FAIL).cast("int"))


class JobDurationModel(Regressor):
    """Predicts job duration in seconds. The label is log-transformed because durations span orders of magnitude."""

    logs = [JOB_EVENTS]
    reported = [*JOB_KEY, "actual_s", "predicted_s"]
    names = SUBMISSION_COLUMNS
    cutoff = TRAIN_CUTOFF

    def examples(self, job_events: DataFrame) -> DataFrame:
        jobs = get_submitted_jobs(job_events, self.cutoff).filter(
            has_event_type(TaskEventType.FINISH)
        )
        return jobs.withColumn("label", log1p("actual_s"))

    def prediction(self, raw_prediction):
        return greatest(expm1(raw_prediction), lit(0.0)).alias("predicted_s")

    def quality(self, predictions):
        return predictions.agg(
            count("*").alias("examples"),
            avg(F.abs(log1p("predicted_s") - log1p("actual_s"))).alias(
                "mean_log_error"
            ),
            stddev_pop(log1p("actual_s")).alias("spread_of_log_duration"),
        )


def query_job_failure_model(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return failure probabilities for jobs submitted at or after the cutoff."""
    return JobFailureModel.from_scratch(spark, trace_dir)


def query_job_duration_model(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return predicted durations for jobs submitted at or after the cutoff."""
    return JobDurationModel.from_scratch(spark, trace_dir)
