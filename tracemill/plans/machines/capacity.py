"""Machine capacity, resource requests and utilization over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    last,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from tracemill.functions.columns import named, all_not_null
from tracemill.functions.numbers import period_no, total, total_seconds
from tracemill.operators.intervals import (
    Limbs,
    sample_levels_at_ticks,
    explode_interval_deltas,
    split_at_boundaries,
    build_step_function,
)
from tracemill.operators.keyed import last_per_key, union_by_name
from tracemill.operators.timeline import LastNonNull, Lead, Lag, RowNumber, Timeline
from tracemill.plans.common import (
    deduplicate_usage_periods,
    duration,
    is_removal,
    max_event_time,
    filter_recorded_events,
)
from tracemill.plans.machines.availability import build_machine_spans
from tracemill.plans.tasks.runs import Runs
from tracemill.scratch import new_scratch_path
from tracemill.sources.logs import Trace
from tracemill.sources.sinks import write_result
from tracemill.vocabulary import (
    CPU,
    EVENT_ORDER,
    HOUR,
    MACHINE_KEY,
    RAM,
    SUM_TOLERANCE,
    TASK_KEY,
)

CAPACITIES = ["capacity_cpu", "capacity_mem"]
CONFIGURATION = ["platform_id", *CAPACITIES]


def cluster_capacity_timeline(machine_events: DataFrame, step: int = HOUR) -> DataFrame:
    """Sample the number of machines up and down, and the CPU and memory online, at intervals of ``step``."""
    is_up = ~is_removal()
    return sample_levels_at_ticks(
        build_machine_spans(machine_events, *CAPACITIES),
        [],
        step,
        max_event_time(filter_recorded_events(machine_events, MACHINE_KEY)),
        machines_up=is_up.cast("int"),
        machines_down=(~is_up).cast("int"),
        cpu_up=when(is_up, col("capacity_cpu")),
        mem_up=when(is_up, col("capacity_mem")),
    )


def cluster_demand_timeline(
    machine_events: DataFrame,
    task_events: DataFrame,
    task_usage: DataFrame,
    step: int = HOUR,
) -> DataFrame:
    """Sample the CPU and memory online, requested by running tasks and used, at intervals of ``step``.

    The gap between requested and used is reclaimable capacity. Sampling stops at the end of the task event log.
    """
    online_spans = build_machine_spans(machine_events, *CAPACITIES).filter(
        ~is_removal()
    )
    runs = Runs(task_events, CPU.request, RAM.request)
    periods = deduplicate_usage_periods(task_usage, *TASK_KEY, CPU.measure, RAM.measure)
    source_columns = {
        "cpu_online": "capacity_cpu",
        "cpu_requested": CPU.request,
        "cpu_used": CPU.measure,
        "mem_online": "capacity_mem",
        "mem_requested": RAM.request,
        "mem_used": RAM.measure,
    }
    metrics = {name: col(source) for name, source in source_columns.items()}
    return sample_levels_at_ticks(
        union_by_name(online_spans, runs.all, periods),
        [],
        step,
        max_event_time(runs.events),
        **metrics
    )


def machine_capacity_versions(machine_events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of machine configurations for point-in-time lookups."""
    events = filter_recorded_events(machine_events, MACHINE_KEY).select(
        *MACHINE_KEY, *EVENT_ORDER, *CONFIGURATION
    )
    timeline = Timeline(events, MACHINE_KEY, EVENT_ORDER)
    configuration = struct(*CONFIGURATION)
    filled_events = timeline.annotate(
        timeline.pin(events), **{name: LastNonNull(name) for name in CONFIGURATION}
    )
    changes = timeline.annotate(filled_events, before=Lag(configuration)).filter(
        ~configuration.eqNullSafe(col("before"))
    )
    return timeline.annotate(
        changes, version_no=RowNumber(), valid_to=Lead("event_time")
    ).select(
        *MACHINE_KEY,
        col("version_no").cast("int"),
        *CONFIGURATION,
        col("event_time").alias("valid_from"),
        "valid_to"
    )


def with_hourly_capacity(
    machine_hours: DataFrame, machine_events: DataFrame
) -> DataFrame:
    """Add the capacities last known before the end of the hour to each (``machine_id``, ``hour_no``) row.

    Events are pre-aggregated per machine and hour, so the window size is bounded by the number of hours.
    """
    latest_capacities = {
        name: max_by(name, when(all_not_null(name), struct(*EVENT_ORDER)))
        for name in CAPACITIES
    }
    updates = (
        machine_events.filter(all_not_null(*MACHINE_KEY, "event_time"))
        .groupBy(*MACHINE_KEY, period_no("event_time", HOUR).alias("hour_no"))
        .agg(*named(latest_capacities))
    )
    fill_window = (
        Window.partitionBy(*MACHINE_KEY)
        .orderBy("hour_no", "wanted")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_by_name(machine_hours.withColumn("wanted", lit(True)), updates)
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(fill_window)
                for name in CAPACITIES
            }
        )
        .filter("wanted")
        .drop("wanted")
    )


def machine_utilization_hourly(
    task_usage: DataFrame, machine_events: DataFrame, horizon: int | None = None
) -> DataFrame:
    """Compute each machine's mean hourly CPU and memory usage relative to its capacity in that hour.

    Each period is exploded into one row per hour it overlaps, so a corrupt end time can produce billions of rows.
    To guard against this, pass ``horizon`` to cap the end time of every period.
    """
    periods = deduplicate_usage_periods(
        task_usage.filter(all_not_null(*MACHINE_KEY)),
        *MACHINE_KEY,
        CPU.measure,
        RAM.measure
    )
    if horizon is not None:
        periods = periods.withColumn("end_time", least("end_time", lit(horizon)))
    hour_fraction = col("overlap") / HOUR
    hourly_usage = (
        split_at_boundaries(periods, HOUR, "hour_no")
        .groupBy(*MACHINE_KEY, "hour_no")
        .agg(
            count("*").alias("sample_count"),
            total(col(CPU.measure) * hour_fraction).alias("cpu_used"),
            total(col(RAM.measure) * hour_fraction).alias("mem_used"),
        )
    )
    utilization = {
        "cpu_utilization": try_divide("cpu_used", "capacity_cpu"),
        "mem_utilization": try_divide("mem_used", "capacity_mem"),
    }
    return with_hourly_capacity(hourly_usage, machine_events).withColumns(utilization)


def machine_overcommit(task_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Compute each machine's peak concurrent CPU requests and how long requests exceeded its capacity."""
    runs = Runs(task_events, "machine_id", CPU.request)
    requested_cpu = Limbs(task_events, CPU.request)
    levels = {"runs": lit(1), **requested_cpu.split()}
    run_deltas = explode_interval_deltas("start_time", "end_time", **levels)
    capacity_events = machine_events.filter(
        all_not_null(*MACHINE_KEY, "event_time", "capacity_cpu")
    )
    capacities = last_per_key(
        capacity_events, [*MACHINE_KEY, "event_time"], ["seq"], ["capacity_cpu"]
    )
    changes = union_by_name(
        runs.ended.filter(all_not_null(*MACHINE_KEY) & (duration() > 0)).select(
            *MACHINE_KEY, run_deltas
        ),
        capacities.withColumnRenamed("event_time", "time"),
    )

    timeline = runs.timeline(MACHINE_KEY, "time", beside=capacity_events)
    step_duration = col("until") - col("time")
    is_overcommitted = requested_cpu.total() - col("capacity") > SUM_TOLERANCE
    return (
        build_step_function(
            timeline.colocate(changes),
            timeline,
            list(levels),
            capacity=LastNonNull("capacity_cpu"),
        )
        .filter(col("runs") > 0)
        .groupBy(*MACHINE_KEY)
        .agg(
            F.max("runs").alias("peak_runs"),
            F.max(requested_cpu.total()).alias("peak_cpu"),
            total_seconds(step_duration).alias("busy_s"),
            total_seconds(step_duration, is_overcommitted).alias("overcommitted_s"),
        )
    )


def query_cluster_capacity_timeline(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return hourly snapshots of the machines, CPU and memory online."""
    return cluster_capacity_timeline(Trace(spark, trace_dir).machine_events())


def query_cluster_demand_timeline(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return hourly snapshots of the CPU and memory online, requested and used."""
    trace = Trace(spark, trace_dir)
    return cluster_demand_timeline(
        trace.machine_events(), trace.task_events(), trace.task_usage()
    )


def query_machine_capacity_versions(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Write machine configurations and their validity periods as a table, and return the result."""
    versions = machine_capacity_versions(Trace(spark, trace_dir).machine_events())
    return write_result(versions, new_scratch_path(spark, "machine_capacity_versions"))


def query_machine_utilization_hourly(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return hourly CPU and memory utilization per machine."""
    trace = Trace(spark, trace_dir)
    return machine_utilization_hourly(trace.task_usage(), trace.machine_events())


def query_machine_overcommit(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return CPU overcommit metrics per machine."""
    trace = Trace(spark, trace_dir)
    return machine_overcommit(trace.task_events(), trace.machine_events())
