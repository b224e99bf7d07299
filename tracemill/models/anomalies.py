"""Anomaly detection on hourly machine metrics.

The baseline is the mean and covariance of the hourly features. Each machine-hour is scored by its Mahalanobis
distance from the baseline, which also catches unusual combinations of normal values, such as memory without CPU.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, pandas_udf, struct, try_divide

from tracemill.functions.columns import named, all_not_null
from tracemill.functions.numbers import period_no, total
from tracemill.models.moments import compute_gram_matrix
from tracemill.operators.intervals import split_at_boundaries
from tracemill.operators.keyed import create_literal_df, union_by_name
from tracemill.operators.timeline import RowNumber, annotate
from tracemill.plans.common import has_event_type, filter_recorded_events
from tracemill.plans.machines.capacity import with_hourly_capacity
from tracemill.scratch import materialize, materialize_and_measure, new_scratch_path
from tracemill.sources.logs import Trace
from tracemill.sources.sinks import write_result
from tracemill.vocabulary import HOUR, MACHINE_KEY, TASK_KEY, TaskEventType

# Metrics summed across a machine's tasks, mapped to the capacity column that normalizes them, if any.
SUMMED_MEASURES = {
    "mean_cpu_usage_rate": "capacity_cpu",
    "sampled_cpu_usage": "capacity_cpu",
    "canonical_memory_usage": "capacity_mem",
    "assigned_memory_usage": "capacity_mem",
    "unmapped_page_cache": "capacity_mem",
    "total_page_cache": "capacity_mem",
    "mean_disk_io_time": None,
    "mean_local_disk_space_used": None,
}
PEAK_MEASURES = ["max_cpu_usage", "max_memory_usage", "max_disk_io_time"]
AVERAGED_MEASURES = [
    "cycles_per_instruction",
    "memory_accesses_per_instr",
    "sample_portion",
]
COUNTED_END_EVENTS = {
    "task_failures": [TaskEventType.FAIL, TaskEventType.LOST],
    "task_evictions": [TaskEventType.EVICT],
}

FEATURES = [*SUMMED_MEASURES, *PEAK_MEASURES, *AVERAGED_MEASURES, *COUNTED_END_EVENTS]
MACHINE_HOUR = [*MACHINE_KEY, "hour_no"]

# Added to the covariance diagonal so that near-constant or collinear features do not dominate the score.
VARIANCE_FLOOR = 0.05

# The squared distance averages at most 1 per feature; hours above four times that are flagged as anomalous.
ANOMALY_THRESHOLD = math.sqrt(4 * len(FEATURES))


def build_machine_hour_features(
    task_usage: DataFrame, task_events: DataFrame, machine_events: DataFrame
) -> DataFrame:
    """Build features for each machine-hour with usage records or a FAIL, LOST or EVICT event.

    A usage interval contributes to every hour it overlaps. A feature is null if it has no measurements
    or the capacity used to normalize it is unknown.
    """
    usage = split_at_boundaries(
        task_usage.where(all_not_null(*MACHINE_KEY)).distinct(), HOUR, "hour_no"
    )
    end_events = (
        filter_recorded_events(task_events, MACHINE_KEY)
        .where(
            has_event_type(
                *[code for codes in COUNTED_END_EVENTS.values() for code in codes]
            )
        )
        .select(*MACHINE_KEY, *TASK_KEY, "event_time", "event_type")
        .distinct()
        .withColumn("hour_no", period_no("event_time", HOUR))
    )
    feature_aggs = {
        **{
            name: F.sum(col(name) * (col("overlap") / HOUR)) for name in SUMMED_MEASURES
        },
        **{name: F.max(name) for name in PEAK_MEASURES},
        **{name: avg(name) for name in AVERAGED_MEASURES},
        **{
            name: total(lit(1.0), has_event_type(*codes))
            for name, codes in COUNTED_END_EVENTS.items()
        },
    }
    hourly_df = (
        union_by_name(usage, end_events)
        .groupBy(*MACHINE_HOUR)
        .agg(*named(feature_aggs))
    )
    utilization = {
        name: try_divide(name, capacity)
        for name, capacity in SUMMED_MEASURES.items()
        if capacity
    }
    return (
        with_hourly_capacity(hourly_df, machine_events)
        .withColumns(utilization)
        .select(*MACHINE_HOUR, *FEATURES)
    )


@dataclass(frozen=True)
class NormalBehaviour:
    """Baseline mean and covariance of the features, transformed by ln(1 + value / typical) to reduce skewness."""

    typical: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def first_guess(cls, scales: list[float]) -> "NormalBehaviour":
        """Create an initial baseline of independent features centred on their typical values, ``scales``."""
        return cls(
            np.array(scales), np.full(len(FEATURES), math.log(2)), np.eye(len(FEATURES))
        )

    def refit(self, hourly_df: DataFrame) -> "NormalBehaviour":
        """Fit a new baseline, estimating each covariance from pairwise-complete observations."""
        indicators = {
            f"{name}_known": all_not_null(name).cast("double") for name in FEATURES
        }
        deviations_df = (
            hourly_df.withColumns(indicators)
            .withColumns(self._deviations())
            .fillna(0, FEATURES)
        )
        value_block, indicator_block = np.vsplit(
            compute_gram_matrix(deviations_df, [*FEATURES, *indicators])[1:, 1:], 2
        )
        products, sums = np.hsplit(value_block, 2)
        counts = np.hsplit(indicator_block, 2)[1].clip(min=1)
        mean_shifts = sums / counts
        # A pairwise covariance matrix may not be positive semidefinite, so clip negative eigenvalues.
        eigvals, eigvecs = np.linalg.eigh(
            products / counts - mean_shifts * mean_shifts.T
        )
        return NormalBehaviour(
            self.typical,
            self.mean + np.diag(mean_shifts),
            eigvecs * eigvals.clip(min=0) @ eigvecs.T,
        )

    def score(self, hourly_df: DataFrame) -> DataFrame:
        """Add the Mahalanobis distance over non-null features (``score``) and its top contributor (``main_feature``)."""
        covariance = self.covariance + VARIANCE_FLOOR * np.eye(len(FEATURES))
        names = np.array(FEATURES)

        @pandas_udf("score double, main_feature string")
        def compute_mahalanobis(features: pd.DataFrame) -> pd.DataFrame:
            deviations = features.to_numpy(float)
            is_observed = np.isfinite(deviations)
            null_patterns = pd.Series(is_observed @ 2 ** np.arange(len(names)))
            # Per-feature contributions, which sum to the squared distance.
            contribs = np.zeros(deviations.shape)
            for row_idx in null_patterns.groupby(null_patterns).indices.values():
                mask = is_observed[row_idx[0]]
                observed = deviations[np.ix_(row_idx, mask)]
                contribs[np.ix_(row_idx, mask)] = observed * (
                    observed @ np.linalg.inv(covariance[np.ix_(mask, mask)])
                )
            return pd.DataFrame(
                {
                    "score": np.sqrt(contribs.sum(axis=1).clip(0)),
                    "main_feature": names[contribs.argmax(1)],
                }
            )

        scored = hourly_df.withColumn(
            "distance", compute_mahalanobis(struct(*named(self._deviations())))
        )
        return scored.select(*hourly_df.columns, "distance.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the baseline as one row per feature."""
        rows = zip(
            FEATURES,
            self.typical.tolist(),
            self.mean.tolist(),
            self.covariance.tolist(),
        )
        schema = "feature string, typical double, mean double, covariance array<double>"
        write_result(create_literal_df(spark, rows, schema), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NormalBehaviour":
        """Load a baseline written by ``save``."""
        rows = {row.feature: row for row in spark.read.parquet(path).collect()}
        return cls(
            *[
                np.array([rows[name][field] for name in FEATURES])
                for field in ["typical", "mean", "covariance"]
            ]
        )

    def _deviations(self) -> dict[str, Column]:
        """Return a log-transformed, mean-centred expression for each feature. Nulls are preserved."""
        return {
            name: expr(f"log1p(abs({name}) / {scale!r}D) - {mean!r}D")
            for name, scale, mean in zip(
                FEATURES, self.typical.tolist(), self.mean.tolist()
            )
        }


def machine_anomaly_detection(
    spark: SparkSession, trace_dir: str, output_path: str
) -> DataFrame:
    """Fit a baseline and rank all machine-hours by anomaly score, writing ``model`` and ``ranking``.

    Outliers inflate the covariance, which masks them. The baseline is therefore fitted twice, with the
    second pass excluding the hours flagged by the first.
    """
    trace = Trace(spark, trace_dir)
    features = build_machine_hour_features(
        trace.task_usage(), trace.task_events(), trace.machine_events()
    )
    nonzero_means = {name: expr(f"avg(nullif(abs({name}), 0))") for name in FEATURES}
    hourly_df, scales = materialize_and_measure(features, **nonzero_means)

    is_anomaly = col("score") > ANOMALY_THRESHOLD
    initial_baseline = NormalBehaviour.first_guess(
        [scales[name] or 1.0 for name in FEATURES]
    ).refit(hourly_df)
    baseline = initial_baseline.refit(
        materialize(initial_baseline.score(hourly_df)).where(~is_anomaly)
    )
    baseline.save(spark, f"{output_path}/model")

    scored = baseline.score(hourly_df).withColumn("lowest_first", -col("score"))
    ranked = annotate(scored, [], ["lowest_first", *MACHINE_HOUR], rank_no=RowNumber())
    score_cols = ["score", is_anomaly.alias("is_anomaly"), "main_feature"]
    return write_result(
        ranked.select("rank_no", *MACHINE_HOUR, *score_cols, *FEATURES),
        f"{output_path}/ranking",
    )


def query_machine_anomaly_detection(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return all machine-hours ranked by anomaly score."""
    return machine_anomaly_detection(
        spark, trace_dir, new_scratch_path(spark, "anomalies")
    )
