"""Event type codes, key columns and units used in cluster traces."""

from typing import NamedTuple


class MachineEventType:
    """Values of ``event_type`` in the machine log."""

    ADD = 0
    REMOVE = 1
    UPDATE = 2


class TaskEventType:
    """Values of ``event_type`` in the job and task logs."""

    SUBMIT = 0
    SCHEDULE = 1
    EVICT = 2
    FAIL = 3
    FINISH = 4
    KILL = 5
    LOST = 6
    UPDATE_PENDING = 7
    UPDATE_RUNNING = 8


# Event types grouped by the resulting task state: pending, running or terminated.
PENDING_EVENTS = [TaskEventType.SUBMIT, TaskEventType.UPDATE_PENDING]
RUNNING_EVENTS = [TaskEventType.SCHEDULE, TaskEventType.UPDATE_RUNNING]
TERMINAL_EVENTS = [
    TaskEventType.EVICT,
    TaskEventType.FAIL,
    TaskEventType.FINISH,
    TaskEventType.KILL,
    TaskEventType.LOST,
]

# Terminal events counted as "not evicted". FAIL says nothing about the scheduler, so it is excluded from both counts.
NON_EVICTION_END_EVENTS = [TaskEventType.FINISH, TaskEventType.KILL, TaskEventType.LOST]

# Key columns that identify each entity.
MACHINE_KEY = ["machine_id"]
JOB_KEY = ["job_id"]
TASK_KEY = ["job_id", "task_index"]

# Records arrive out of order, so sort by event time and use the arrival sequence only as a tiebreaker.
EVENT_ORDER = ["event_time", "seq"]

# Timestamps are microseconds since the trace epoch.
SECOND = 1_000_000
MINUTE = 60 * SECOND
SLOT = 5 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinel timestamps for events that occurred outside the trace window.
BEFORE_TRACE_START = 0
AFTER_TRACE_END = 2**63 - 1

# Resource values are normalized to the largest machine. Sums that differ by less than this are treated as equal.
SUM_TOLERANCE = 1e-9


class Resource(NamedTuple):
    """A resource type, with its request column in the task log and its measurement column in the usage log."""

    name: str
    request: str
    measure: str


CPU = Resource("cpu", "resource_req_cpu", "mean_cpu_usage_rate")
RAM = Resource("ram", "resource_req_ram", "canonical_memory_usage")
DISK = Resource("disk", "resource_req_disk", "mean_local_disk_space_used")
RESOURCES = [CPU, RAM, DISK]
