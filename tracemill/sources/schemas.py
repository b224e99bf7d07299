"""Schemas and CSV field order for the four logs in a trace."""

from collections.abc import Mapping
from dataclasses import dataclass

from tracemill.vocabulary import (
    JOB_KEY,
    MACHINE_KEY,
    TASK_KEY,
    MachineEventType,
    TaskEventType,
)


@dataclass(frozen=True, eq=False)
class LogSchema:
    """Schema definition for one log.

    ``fields`` maps each column to its SQL type, in CSV field order. ``required`` lists the key fields that
    must be non-null. Event logs have event type codes from 0 to ``last_code`` and are stored with
    an arrival sequence number, ``seq``.
    """

    name: str
    lines_name: str
    fields: Mapping[str, str]
    entity: list[str]
    required: list[str]
    last_code: int | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def stored_fields(self) -> dict[str, str]:
        """Column names and SQL types of the stored table, including ``seq`` for event logs."""
        return (
            dict(self.fields)
            if self.last_code is None
            else {"seq": "bigint", **self.fields}
        )

    @property
    def stored_schema(self) -> str:
        return to_ddl(self.stored_fields)


def to_ddl(fields: Mapping[str, str]) -> str:
    """Format column names and SQL types as a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())


# Unparsed text: one row per line of a shard, with 1-based line numbers.
LINES_SCHEMA = "file_name string, line_no bigint, raw_line string"

MACHINE_EVENTS = LogSchema(
    name="machine_events",
    lines_name="machine_lines",
    fields={
        "event_time": "bigint",
        "machine_id": "bigint",
        "event_type": "int",
        "platform_id": "string",
        "capacity_cpu": "double",
        "capacity_mem": "double",
    },
    entity=MACHINE_KEY,
    required=["event_time", "machine_id", "event_type"],
    last_code=MachineEventType.UPDATE,
)

JOB_EVENTS = LogSchema(
    name="job_events",
    lines_name="job_lines",
    fields={
        "event_time": "bigint",
        "missing_info": "int",
        "job_id": "bigint",
        "event_type": "int",
        "user_name": "string",
        "scheduling_class": "int",
        "job_name": "string",
        "logical_job_name": "string",
    },
    entity=JOB_KEY,
    required=["event_time", "job_id", "event_type"],
    last_code=TaskEventType.UPDATE_RUNNING,
)

TASK_EVENTS = LogSchema(
    name="task_events",
    lines_name="task_lines",
    fields={
        "event_time": "bigint",
        "missing_info": "int",
        "job_id": "bigint",
        "task_index": "int",
        "machine_id": "bigint",
        "event_type": "int",
        "user_name": "string",
        "scheduling_class": "int",
        "priority": "int",
        "resource_req_cpu": "double",
        "resource_req_ram": "double",
        "resource_req_disk": "double",
        "constraint_flag": "int",
    },
    entity=TASK_KEY,
    required=["event_time", "job_id", "task_index", "event_type"],
    last_code=TaskEventType.UPDATE_RUNNING,
)

TASK_USAGE = LogSchema(
    name="task_usage",
    lines_name="usage_lines",
    fields={
        "start_time": "bigint",
        "end_time": "bigint",
        "job_id": "bigint",
        "task_index": "int",
        "machine_id": "bigint",
        "mean_cpu_usage_rate": "double",
        "canonical_memory_usage": "double",
        "assigned_memory_usage": "double",
        "unmapped_page_cache": "double",
        "total_page_cache": "double",
        "max_memory_usage": "double",
        "mean_disk_io_time": "double",
        "mean_local_disk_space_used": "double",
        "max_cpu_usage": "double",
        "max_disk_io_time": "double",
        "cycles_per_instruction": "double",
        "memory_accesses_per_instr": "double",
        "sample_portion": "double",
        "aggregation_type": "int",
        "sampled_cpu_usage": "double",
    },
    entity=TASK_KEY,
    required=["start_time", "end_time", "job_id", "task_index"],
)

EVENT_LOGS = [MACHINE_EVENTS, JOB_EVENTS, TASK_EVENTS]
LOGS = [*EVENT_LOGS, TASK_USAGE]
