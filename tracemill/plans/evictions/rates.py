"""Eviction rates and recovery metrics for evicted tasks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    grouping_id,
    product,
)

from tracemill.functions.columns import all_not_null
from tracemill.functions.numbers import period_no, micros_to_seconds, total
from tracemill.operators.keyed import count_per_key
from tracemill.operators.timeline import Lead
from tracemill.plans.common import (
    max_event_time,
    compute_machine_slot_loads,
    has_event_type,
    filter_recorded_events,
)
from tracemill.plans.overview.questions import (
    count_evictions,
    with_eviction_probability,
)
from tracemill.plans.tasks.runs import Runs
from tracemill.sources.logs import Trace
from tracemill.vocabulary import (
    DAY,
    MINUTE,
    SLOT,
    SUM_TOLERANCE,
    TASK_KEY,
    TaskEventType,
)

LOAD_BANDS_PER_MACHINE = 10


def eviction_probability_cube(task_events: DataFrame) -> DataFrame:
    """Compute eviction probability for every combination of scheduling class, priority and day.

    ``grouping_level`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively),
    which distinguishes subtotals from null dimension values.
    """
    dimensions = ["scheduling_class", "priority", "day_no"]
    events = filter_recorded_events(task_events, TASK_KEY).withColumn(
        "day_no", period_no("event_time", DAY)
    )
    eviction_counts = count_evictions(events, dimensions).filter(
        col("evicted") + col("non_evicted") > 0
    )
    cube = eviction_counts.cube(*dimensions).agg(
        grouping_id().cast("int").alias("grouping_level"),
        F.sum("evicted").alias("evicted"),
        F.sum("non_evicted").alias("non_evicted"),
    )
    return with_eviction_probability(
        cube.select("grouping_level", *dimensions, "evicted", "non_evicted")
    )


def eviction_probability_by_arrival(task_events: DataFrame) -> DataFrame:
    """Compute eviction probability per scheduling class, pairing events by arrival order instead of event time.

    Compare with ``eviction_probability`` to see how much late-arriving records distort the result.
    """
    return with_eviction_probability(
        count_evictions(task_events, ["scheduling_class"], order=["seq"])
    )


def eviction_recovery(task_events: DataFrame) -> DataFrame:
    """Summarize eviction recovery per priority: restarts, delays, same-machine restarts and repeat evictions."""
    runs = Runs(task_events, "machine_id", "priority")
    runs_with_next = runs.by_task.annotate(
        runs.ended,
        restart=Lead("start_time"),
        next_machine=Lead("machine_id"),
        next_end=Lead("end_type"),
    )
    restart_delay = micros_to_seconds(col("restart") - col("end_time"))
    return (
        runs_with_next.filter(col("end_type") == TaskEventType.EVICT)
        .groupBy("priority")
        .agg(
            count("*").alias("evictions"),
            count("restart").alias("recovered"),
            count_if(col("next_machine") == col("machine_id")).alias("same_machine"),
            count_if(col("next_end") == TaskEventType.EVICT).alias("evicted_again"),
            avg(restart_delay).alias("mean_delay_s"),
            F.max(restart_delay).alias("max_delay_s"),
        )
    )


def eviction_survival_curve(task_events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for minutes until eviction, per scheduling class.

    Runs that end for another reason, or are still active when the log ends, are right-censored.
    The windows operate on one aggregated row per class and minute, not on individual runs.
    """
    runs = Runs(task_events, "scheduling_class")
    observed_duration = coalesce("end_time", max_event_time(runs.events)) - col(
        "start_time"
    )
    is_evicted = col("end_type").eqNullSafe(TaskEventType.EVICT)
    class_window = Window.partitionBy("scheduling_class")
    at_risk = F.sum(col("evicted") + col("censored")).over(
        class_window.orderBy(desc("minute_no"))
    )
    survival = product(1 - col("evicted") / col("at_risk")).over(
        class_window.orderBy("minute_no")
    )
    return (
        runs.all.withColumn("seen_for", observed_duration)
        .groupBy("scheduling_class", period_no("seen_for", MINUTE).alias("minute_no"))
        .agg(
            count_if(is_evicted).alias("evicted"),
            count_if(~is_evicted).alias("censored"),
        )
        .select(
            "scheduling_class",
            "minute_no",
            at_risk.alias("at_risk"),
            "evicted",
            "censored",
        )
        .withColumn("survival", survival)
    )


def evictions_by_machine_load(
    task_usage: DataFrame, task_events: DataFrame
) -> DataFrame:
    """Compute evictions per task by machine CPU load in each five-minute slot, bucketed into bands of 0.1."""
    slot_key = ["machine_id", "slot_no"]
    eviction_key = ["machine_id", *TASK_KEY, "event_time"]
    evictions = (
        task_events.filter(
            has_event_type(TaskEventType.EVICT) & all_not_null(*eviction_key)
        )
        .select(*eviction_key)
        .distinct()
    )
    eviction_counts = count_per_key(
        evictions.withColumn("slot_no", period_no("event_time", SLOT)),
        slot_key,
        "evictions",
    )
    return (
        compute_machine_slot_loads(task_usage)
        .join(eviction_counts, slot_key, "left")
        .groupBy(
            floor(LOAD_BANDS_PER_MACHINE * col("cpu_load") + SUM_TOLERANCE).alias(
                "load_band"
            )
        )
        .agg(
            count("*").alias("slot_count"),
            F.sum("task_count").alias("task_slots"),
            count("evictions").alias("slots_with_eviction"),
            total("evictions").alias("evictions"),
        )
        .withColumn("evictions_per_task", col("evictions") / col("task_slots"))
    )


def query_eviction_probability_cube(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Compute eviction probability by scheduling class, priority and day, with all subtotals."""
    return eviction_probability_cube(Trace(spark, trace_dir).task_events())


def query_eviction_probability_by_arrival(
    spark: SparkSession, trace_dir: str
) -> DataFrame:
    """Compute eviction probability per scheduling class using arrival order."""
    return eviction_probability_by_arrival(Trace(spark, trace_dir).task_events())


def query_eviction_recovery(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Summarize the recovery of evicted tasks by priority."""
    return eviction_recovery(Trace(spark, trace_dir).task_events())


def query_eviction_survival_curve(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Estimate the probability that a run lasts a given time without eviction."""
    return eviction_survival_curve(Trace(spark, trace_dir).task_events())


def query_evictions_by_machine_load(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Compute eviction frequency by measured machine load."""
    trace = Trace(spark, trace_dir)
    return evictions_by_machine_load(trace.task_usage(), trace.task_events())
