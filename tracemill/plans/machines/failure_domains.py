"""Failure domains: groups of machines that go down together, such as a rack on one power feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tracemill.functions.numbers import period_no
from tracemill.operators.coincidence import find_cooccurrence_components
from tracemill.operators.timeline import KeyAggregate, annotate
from tracemill.plans.common import is_removal, filter_recorded_events
from tracemill.sources.logs import Trace
from tracemill.vocabulary import BEFORE_TRACE_START, MACHINE_KEY, SECOND


def failure_domains(machine_events: DataFrame) -> DataFrame:
    """Return the failure domain, domain size and direct link count of every machine that was ever removed.

    Two machines are linked if they were removed in the same second at least twice, since a single
    co-occurrence may be chance. A domain is a connected component, identified by its smallest machine id.
    """
    removals = filter_recorded_events(machine_events, MACHINE_KEY).filter(
        is_removal() & (col("event_time") > BEFORE_TRACE_START)
    )
    occurrences = (
        removals.select(*MACHINE_KEY, period_no("event_time", SECOND))
        .toDF("item", "occasion")
        .distinct()
    )
    components = find_cooccurrence_components(occurrences).withColumnRenamed(
        "item", "machine_id"
    )
    machines = (
        removals.select(*MACHINE_KEY)
        .distinct()
        .join(components, MACHINE_KEY, "left")
        .fillna(0, ["link_count"])
    )
    machines = machines.withColumn("domain_id", coalesce("component", "machine_id"))
    with_domain_size = annotate(
        machines, ["domain_id"], MACHINE_KEY, domain_size=KeyAggregate(lit(1))
    )
    return with_domain_size.select(
        *MACHINE_KEY, "domain_id", "domain_size", "link_count"
    )


def query_failure_domains(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return the failure domains inferred from simultaneous machine removals."""
    return failure_domains(Trace(spark, trace_dir).machine_events())
