"""Maximum requests and peak usage per task, the basis of every request-versus-usage analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tracemill.functions.columns import named, explode_records, all_not_null
from tracemill.functions.numbers import safe_ratio
from tracemill.operators.keyed import max_per_key, union_by_name
from tracemill.plans.common import has_event_type
from tracemill.vocabulary import TASK_KEY, Resource


def request_column(resource: Resource, event_type: int | None = None) -> str:
    """Return the name of the resource's request column in the output of ``compute_task_peaks``."""
    return (
        f"requested_{resource.name}"
        if event_type is None
        else f"requested_{resource.name}_{event_type}"
    )


def used_column(resource: Resource) -> str:
    """Return the name of the resource's usage column in the output of ``compute_task_peaks``."""
    return f"used_{resource.name}"


def compute_task_peaks(
    task_events: DataFrame,
    task_usage: DataFrame,
    resources: Sequence[Resource],
    event_types: Sequence[int] | None = None,
) -> DataFrame:
    """Return one row per task with its maximum request and peak usage of each resource, or null where missing.

    If ``event_types`` is given, requests are aggregated separately for each of those types. Both logs
    are unioned and aggregated per task in a single shuffle, which also works on two streaming inputs.
    """
    if event_types is None:
        requests = {
            request_column(resource): resource.request for resource in resources
        }
    else:
        task_events = task_events.filter(has_event_type(*event_types))
        requests = {
            request_column(resource, event_type): when(
                has_event_type(event_type), col(resource.request)
            )
            for resource in resources
            for event_type in event_types
        }
    measures = {used_column(resource): resource.measure for resource in resources}
    requests_and_usage = union_by_name(
        task_events.select(*TASK_KEY, *named(requests)),
        task_usage.select(*TASK_KEY, *named(measures)),
    )
    return max_per_key(requests_and_usage.filter(all_not_null(*TASK_KEY)), TASK_KEY)


def unpivot_task_peaks(
    task_events: DataFrame,
    task_usage: DataFrame,
    resources: Sequence[Resource],
    event_types: Sequence[int] | None = None,
) -> DataFrame:
    """Unpivot the output of ``compute_task_peaks`` to one row per task, ``resource`` and ``event_type``.

    Each row has ``requested``, ``used`` and their ``ratio``, which is 0 for a zero request.
    Rows with a null request or usage are dropped.
    """
    records = [
        {
            "resource": lit(resource.name),
            **({} if event_type is None else {"event_type": lit(event_type)}),
            "requested": request_column(resource, event_type),
            "used": used_column(resource),
        }
        for resource in resources
        for event_type in event_types or [None]
    ]
    return (
        compute_task_peaks(task_events, task_usage, resources, event_types)
        .select(*TASK_KEY, explode_records(records))
        .filter(all_not_null("requested", "used"))
        .withColumn("ratio", safe_ratio("used", "requested"))
    )
