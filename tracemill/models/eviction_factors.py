"""Association between task eviction and resource usage above the requested amount.

A direct comparison of evicted and finished tasks is confounded: low priority, long runtime and high machine load
also lead to evictions and may correlate with overuse. Logistic regression adjusts for them, but its odds ratios
are not causal. Runs within a job are correlated, so confidence intervals use standard errors clustered by job.
"""

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cosh,
    count,
    count_if,
    exp,
    expr,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from tracemill.functions.columns import named
from tracemill.functions.numbers import period_no, micros_to_seconds
from tracemill.models.moments import compute_gram_matrix
from tracemill.operators.intervals import asof_join
from tracemill.operators.keyed import create_literal_df, max_per_key, union_by_name
from tracemill.operators.skew import skew_aware_join
from tracemill.plans.common import (
    duration,
    compute_machine_slot_loads,
    assign_usage_slots,
)
from tracemill.plans.machines.capacity import with_hourly_capacity
from tracemill.plans.tasks.runs import Runs
from tracemill.scratch import materialize_and_measure, ensure_materialized
from tracemill.sources.logs import Trace
from tracemill.vocabulary import (
    CPU,
    HOUR,
    JOB_KEY,
    MACHINE_KEY,
    RESOURCES,
    SLOT,
    TASK_KEY,
    TaskEventType,
)

# Levels encoded as dummy variables; level 0 is the reference category.
CATEGORICAL_LEVELS = {"priority": range(1, 12), "scheduling_class": range(1, 4)}

# Weak prior on each log odds ratio. Keeps coefficients finite when a rare level is always or never evicted.
PRIOR_VARIANCE = 25.0

Z_95 = 1.959964

RESULT_SCHEMA = (
    "term string, is_overuse boolean, run_count bigint, term_mean double, crude_odds_ratio double, "
    "odds_ratio double, odds_ratio_low double, odds_ratio_high double, p_value double, "
    "unmeasured_runs bigint, failed_runs bigint"
)


def get_runs_with_usage(
    task_events: DataFrame, task_usage: DataFrame, machine_events: DataFrame
) -> DataFrame:
    """Return each ended run with its ``sample_count``, peak usage and ``machine_load``.

    ``machine_load`` is the mean fraction of the machine's CPU used by other tasks. The run's own usage
    is excluded because it is one of the predictors being studied.
    """
    start_cols = [*CATEGORICAL_LEVELS, *[resource.request for resource in RESOURCES]]
    runs = Runs(task_events, *start_cols).ended

    slot_key = [*MACHINE_KEY, "slot_no"]
    usage_cols = [resource.measure for resource in RESOURCES]
    loads = compute_machine_slot_loads(task_usage).withColumn(
        "hour_no", period_no("slot_no", HOUR // SLOT)
    )
    loads = with_hourly_capacity(loads, machine_events).select(
        *slot_key, "cpu_load", "capacity_cpu"
    )
    usage = assign_usage_slots(task_usage).filter(col("end_time") > col("start_time"))
    sample_key = [*TASK_KEY, *slot_key, "start_time", "end_time"]
    samples = skew_aware_join(
        max_per_key(usage.select(*sample_key, *usage_cols), sample_key),
        loads,
        slot_key,
        like=usage,
    )
    other_tasks_load = try_divide(col("cpu_load") - col(CPU.measure), "capacity_cpu")
    samples = ensure_materialized(
        samples.select(*sample_key, *usage_cols, other_tasks_load.alias("load"))
    )

    # Match each sample to the latest run that started before the sample ended, provided the two overlap.
    run_cols = ["start_seq", "start_time", "end_time", "end_type", *start_cols]
    run_struct = struct(*run_cols).alias("run")
    run_starts = ensure_materialized(
        runs.select(
            *TASK_KEY, col("start_time").alias("began"), "start_seq", run_struct
        )
    )
    matched_samples = (
        asof_join(
            samples,
            "end_time",
            run_starts,
            TASK_KEY,
            ["began", "start_seq"],
            ["start_time", *MACHINE_KEY],
        )
        .filter(col("start_time") < col("run.end_time"))
        .select(*TASK_KEY, "run.*", *usage_cols, "load", "slot_no")
    )
    peak_aggs = [F.max(name).alias(name) for name in usage_cols]
    return (
        union_by_name(matched_samples, run_starts.select(*TASK_KEY, "run.*"))
        .groupBy(*TASK_KEY, *run_cols)
        .agg(
            count("slot_no").alias("sample_count"),
            *peak_aggs,
            avg("load").alias("machine_load"),
        )
    )


def estimate_eviction_odds_ratios(runs: DataFrame) -> DataFrame:
    """Return one row per term with its adjusted odds ratio for eviction and a 95% confidence interval.

    The three overuse terms also report the unadjusted ``crude_odds_ratio``. Constant terms have no
    estimate. Missing values are imputed as 0 and flagged by the matching ``..._unknown`` indicator.
    ``run_count`` excludes only ``failed_runs``, whose eviction outcome is undefined, and
    ``unmeasured_runs``.
    """
    overuse = {f"overuses_{r.name}": col(r.measure) > col(r.request) for r in RESOURCES}
    nullable_terms = {**overuse, "machine_load": col("machine_load")}
    in_range = {
        name: when(col(name).between(0, levels[-1]), True)
        for name, levels in CATEGORICAL_LEVELS.items()
    }
    terms: dict[str, Column] = {
        **nullable_terms,
        "log_run_seconds": log1p(micros_to_seconds(duration())),
        **{
            f"{name}_{level}": expr(f"{name} = {level}")
            for name, levels in CATEGORICAL_LEVELS.items()
            for level in levels
        },
        **{
            f"{name}_unknown": value.isNull()
            for name, value in (nullable_terms | in_range).items()
        },
    }
    columns = {"label": col("end_type") == TaskEventType.EVICT, **terms}
    is_failed = col("end_type") == TaskEventType.FAIL
    is_unmeasured = col("sample_count") == 0
    runs, excluded_counts = materialize_and_measure(
        runs,
        unmeasured=count_if(is_unmeasured & ~is_failed),
        failed=count_if(is_failed),
    )
    numeric_cols = {
        name: coalesce(column.cast("double"), lit(0.0))
        for name, column in columns.items()
    }
    examples, stats = materialize_and_measure(
        runs.filter(~is_failed & ~is_unmeasured).select(*JOB_KEY, *named(numeric_cols)),
        run_count=count("*"),
        **{name: avg(name) for name in columns},
        **{f"{name}_varies": expr(f"min({name}) < max({name})") for name in columns},
        **{f"{name}_evicted": expr(f"avg({name} * label)") for name in overuse},
    )
    varying_terms = [
        name for name in terms if stats[f"{name}_varies"] and stats["label_varies"]
    ]
    estimates = (
        _fit(examples, varying_terms, stats["run_count"]) if varying_terms else {}
    )

    def compute_crude_odds_ratio(name: str) -> float | None:
        if name not in overuse or name not in estimates:
            return None
        p_both = stats[f"{name}_evicted"]
        p_overuse_only = stats[name] - p_both
        p_evicted_only = stats["label"] - p_both
        p_neither = 1 - p_both - p_overuse_only - p_evicted_only
        return (
            p_both * p_neither / (p_overuse_only * p_evicted_only)
            if p_overuse_only * p_evicted_only
            else None
        )

    def build_result_row(name: str) -> tuple:
        summary = (
            name,
            name in overuse,
            stats["run_count"],
            stats[name],
            compute_crude_odds_ratio(name),
        )
        return (
            *summary,
            *estimates.get(name, [None] * 4),
            excluded_counts["unmeasured"],
            excluded_counts["failed"],
        )

    return create_literal_df(
        runs.sparkSession, map(build_result_row, terms), RESULT_SCHEMA
    )


def _fit(examples: DataFrame, terms: list[str], run_count: int) -> dict[str, tuple]:
    """Fit a logistic regression and return each term's odds ratio, confidence bounds and two-sided p-value."""
    vectors = VectorAssembler(inputCols=terms, outputCol="features").transform(examples)
    penalty = 1 / (PRIOR_VARIANCE * run_count)
    model = LogisticRegression(regParam=penalty, standardization=False, tol=1e-4).fit(
        vectors
    )

    coefficients = model.coefficients.toArray().tolist()
    log_odds = (
        sum(coef * col(term) for coef, term in zip(coefficients, terms))
        + model.intercept
    )
    # The Fisher information weights each run by p * (1 - p), expressed here in terms of the log odds.
    fisher_info = compute_gram_matrix(
        examples, terms, weight=1 / (2 + 2 * cosh(log_odds))
    )
    covariance = np.linalg.inv(
        fisher_info + np.diag([0, *[1 / PRIOR_VARIANCE] * len(terms)])
    )
    # Cluster-robust sandwich estimator from per-job gradients. It underestimates the variance with few jobs.
    resid = col("label") - 1 / (1 + exp(-log_odds))
    gradients = examples.groupBy(*JOB_KEY).agg(
        F.sum(resid).alias("base"), *[F.sum(resid * col(t)).alias(t) for t in terms]
    )
    robust_covariance = (
        covariance
        @ compute_gram_matrix(gradients, ["base", *terms])[1:, 1:]
        @ covariance
    )
    std_errors = np.sqrt(
        np.maximum(np.diag(covariance), np.diag(robust_covariance))[1:]
    )
    return {
        term: (
            math.exp(coef),
            math.exp(coef - Z_95 * std_error),
            math.exp(coef + Z_95 * std_error),
            math.erfc(abs(coef) / std_error / math.sqrt(2)),
        )
        for term, coef, std_error in zip(terms, coefficients, std_errors)
    }


def query_eviction_driver_analysis(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return eviction odds ratios for CPU, memory and disk overuse, adjusted for confounders."""
    trace = Trace(spark, trace_dir)
    return estimate_eviction_odds_ratios(
        get_runs_with_usage(
            trace.task_events(), trace.task_usage(), trace.machine_events()
        )
    )
