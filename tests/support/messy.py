"""A small synthetic trace with far more data quality issues than a real one.

Timestamps use coarse steps, so ties and exact boundary values are common. The data is skewed: one machine
and one task account for about a third of their logs. Every column has nulls, and records can be late,
duplicated or have unknown event codes.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.tables import LINE_FIELDS, make_arrow_table, write_log
from tracemill.sources.schemas import (
    JOB_EVENTS,
    LOGS,
    MACHINE_EVENTS,
    TASK_EVENTS,
    TASK_USAGE,
    LogSchema,
)
from tracemill.vocabulary import AFTER_TRACE_END, DAY, HOUR, MINUTE, SECOND, SLOT

TIME_STEPS = [0, 0, 1, SECOND, SECOND, MINUTE, SLOT, SLOT, 2 * SLOT]
START_TIMES = [-SLOT, 0, SLOT, HOUR - SLOT, DAY - SLOT]
RESOURCE_AMOUNTS = [0.0, 0.125, 0.25, 0.3, 0.5, 1.0]
# Synthetic names that differ only in case, whitespace or Unicode normalization form.
NAMES = ["ana", "Ana", "ana ", "café", "café", 'say "hi"']
# Synthetic field values that are deliberately malformed or unusually formatted.
EDGE_CASE_FIELDS = [
    "NaN",
    "n/a",
    " 1",
    "1 ",
    '"1',
    "+1",
    "-0",
    "01",
    "1.",
    ".5",
    "0.50",
    "2e-7",
    "1e999",
    "1d",
    "0x1",
    "Infinity",
    "٣",
    "2147483648",
    "9" * 25,
    "",
    "-",
]


def write_messy_trace(trace_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    generators = {
        MACHINE_EVENTS: _generate_machine_events,
        JOB_EVENTS: _generate_job_events,
        TASK_EVENTS: _generate_task_events,
        TASK_USAGE: _generate_task_usage,
    }
    for log_schema, generate_rows in generators.items():
        stored_rows = _corrupt_rows(rng, log_schema, list(generate_rows(rng)))
        write_log(
            trace_dir,
            log_schema,
            [{**row, "seq": 7 * index} for index, row in enumerate(stored_rows)],
        )
        incoming_rows = _corrupt_rows(
            rng, log_schema, list(generate_rows(rng))
        ) + rng.sample(stored_rows, len(stored_rows) // 5)
        pq.write_table(
            make_arrow_table(
                LINE_FIELDS, _to_raw_lines(rng, log_schema, incoming_rows)
            ),
            trace_dir / f"{log_schema.lines_name}.parquet",
        )
    return str(trace_dir)


def write_empty_trace(trace_dir: Path) -> str:
    for log_schema in LOGS:
        write_log(trace_dir, log_schema, [])
        pq.write_table(
            make_arrow_table(LINE_FIELDS, []),
            trace_dir / f"{log_schema.lines_name}.parquet",
        )
    return str(trace_dir)


def _random_machine_id(chance) -> int:
    return chance.choice([1, 1, 1, 2, 3, 4, 5, 99])


def _generate_machine_events(chance):
    for machine_id in range(1, 16):
        event_time = chance.choice(START_TIMES)
        for _ in range(70 if machine_id == 1 else chance.choice([1, 6, 12])):
            yield {
                "event_time": event_time,
                "machine_id": machine_id,
                "event_type": chance.choice([0, 1, 1, 2]),
                "platform_id": chance.choice(NAMES[:2]),
                "capacity_cpu": chance.choice(RESOURCE_AMOUNTS),
                "capacity_mem": chance.choice(RESOURCE_AMOUNTS[:2]),
            }
            event_time += chance.choice([*TIME_STEPS, HOUR])
        for outage_slot in chance.sample(range(1, 9), 3):
            yield {
                "event_time": outage_slot * SLOT + machine_id,
                "machine_id": machine_id,
                "event_type": 1,
            }


def _generate_job_events(chance):
    for job_id in range(2, 60):
        logical_job_name = NAMES[0] if job_id < 25 else chance.choice(NAMES[1:])
        event_time = job_id * HOUR if job_id < 25 else chance.choice(START_TIMES)
        for event_type in chance.choice(
            [[0], [0, 1, 4], [0, 0, 1, 3], [1, 5], [0, 1, 2, 0], [0, 7, 1, 8, 4]]
        ):
            yield {
                "event_time": event_time,
                "job_id": job_id,
                "event_type": event_type,
                "user_name": chance.choice(NAMES),
                "scheduling_class": chance.choice([0, 1, 2, 12]),
                "job_name": f"\U0001f600 {job_id}",
                "logical_job_name": logical_job_name,
            }
            event_time += chance.choice(TIME_STEPS)


def _task_ids():
    return [
        (job_id, index)
        for job_id, num_tasks in enumerate([3, 30, 1, 8, 2, 5], 1)
        for index in range(num_tasks)
    ]


def _generate_task_events(chance):
    for job_id, task_index in _task_ids():
        event_time = chance.choice(START_TIMES)
        for _ in range(
            80 if (job_id, task_index) == (2, 0) else chance.choice([1, 3, 6])
        ):
            run_fields = {
                "job_id": job_id,
                "task_index": task_index,
                "machine_id": _random_machine_id(chance),
                "user_name": chance.choice(NAMES),
                "scheduling_class": chance.choice([0, 1, 3]),
                "constraint_flag": chance.choice([0, 1]),
            }
            outcome = chance.choice([2, 2, 2, 3, 3, 3, 4, 4, 5, 6])
            for event_type in chance.choice(
                [
                    [0, 1, outcome],
                    [0, 1, outcome],
                    [1, outcome],
                    [0, 7, 1, 8, outcome],
                    [1],
                ]
            ):
                requests = {
                    f"resource_req_{name}": chance.choice(RESOURCE_AMOUNTS)
                    for name in ["cpu", "ram", "disk"]
                }
                priority = chance.choice([0, 1, 4, 9])
                yield {
                    **run_fields,
                    **requests,
                    "event_time": event_time,
                    "event_type": event_type,
                    "priority": priority,
                }
                event_time += chance.choice(
                    TIME_STEPS[:5] if task_index % 2 else TIME_STEPS
                )
    yield from _generate_preemption_events(chance)


def _generate_preemption_events(chance):
    """Yield events for a few tasks that repeatedly preempt each other, and themselves, within seconds."""
    for task_index in range(5):
        event_time = HOUR
        for step in range(40):
            ids = {
                "job_id": 7,
                "task_index": task_index,
                "machine_id": chance.choice([1, 2]),
            }
            yield {
                **ids,
                "event_time": event_time,
                "event_type": 1 + step % 2,
                "priority": chance.randrange(4),
            }
            event_time += chance.choice([0, 1, SECOND // 2, SECOND])


def _generate_task_usage(chance):
    metric_columns = [
        name for name, dtype in TASK_USAGE.fields.items() if dtype == "double"
    ]
    for job_id, task_index in [*_task_ids()[2:], (77, 0)]:
        start_time = chance.choice(START_TIMES)
        for _ in range(
            150 if (job_id, task_index) == (2, 0) else chance.choice([1, 5, 12])
        ):
            yield {
                **{name: chance.choice(RESOURCE_AMOUNTS) for name in metric_columns},
                "mean_cpu_usage_rate": chance.choice(
                    [0.0, 0.01, 0.01, 0.02, 0.02, 0.1, 0.3]
                ),
                "start_time": start_time,
                "end_time": start_time
                + chance.choice([*TIME_STEPS, SLOT, SLOT, -SECOND, 2 * HOUR]),
                "job_id": job_id,
                "task_index": task_index,
                "machine_id": _random_machine_id(chance),
            }
            start_time += chance.choice(TIME_STEPS)


def _corrupt_rows(chance, log_schema: LogSchema, rows: list[dict]) -> list[dict]:
    for row in rows:
        if chance.random() < 0.25:
            row[chance.choice(log_schema.columns)] = None
        if chance.random() < 0.02:
            row["event_type"] = chance.choice([-1, 9])
        if chance.random() < 0.02:
            row["event_time"] = AFTER_TRACE_END
            if (row.get("start_time") or 0) >= DAY - SLOT:
                row["end_time"] = AFTER_TRACE_END
                # Shorten samples that have a machine_id, or they would explode into billions of hourly rows.
                if row.get("machine_id") is not None:
                    row["start_time"] = AFTER_TRACE_END - SLOT
    duplicates = [dict(row) for row in chance.sample(rows, len(rows) // 10)]
    for row in duplicates[::3]:
        row[log_schema.columns[-2]] = None
    rows = rows + duplicates + [chance.choice(rows)] * 20
    chance.shuffle(rows)
    return rows


def _to_raw_lines(chance, log_schema: LogSchema, rows: list[dict]) -> list[tuple]:
    shards = {
        "B.csv": [],
        "a 1.csv": [],
        "a+2.csv": [],
        "é.csv": [",".join(log_schema.columns), "", ","],
    }
    for row in rows:
        fields = [
            "" if row.get(name) is None else str(row[name])
            for name in log_schema.columns
        ]
        if chance.random() < 0.15:
            fields[chance.randrange(len(fields))] = chance.choice(EDGE_CASE_FIELDS)
        if chance.random() < 0.05:
            fields = chance.choice(
                [fields[: chance.randrange(len(fields))], [*fields, "surplus"]]
            )
        chance.choice(list(shards.values())).append(",".join(fields))
    return [
        (name, line_no, line)
        for name, lines in shards.items()
        for line_no, line in enumerate(lines, 1)
    ]
