"""A synthetic CSV trace that is small enough to verify results by hand."""

from pathlib import Path

from tests.support.tables import write_shards

MACHINE_LINES = """\
0,1,0,pA,0.5,0.25
0,2,0,pA,,
0,3,0,pB,1,
0,4,0,,0.25,0.25
0,5,0,pA,0.5,0.5
3600000000,2,2,pA,0.25,0.25
7200000000,1,1,pA,0.5,0.25
9000000000,1,0,pA,1,0.25
10800000000,2,1,pA,0.25,0.25
10800000000,6,1,pB,0.5,0.5
10861000000,6,2,pB,0.5,0.5
14400000000,1,2,pA,1,0.5
""".splitlines()

JOB_LINES = """\
0,,10,0,u1,0,j10,l10
0,,20,0,u2,1,j20,l20
0,,30,0,u3,3,j30,l30
5,,10,1,u1,0,j10,l10
""".splitlines()

TASK_LINES = """\
0,,10,0,,0,u1,0,1,0.1,0.1,0.5,0
1,,10,0,1,1,u1,0,1,0.1,0.1,0.5,0
2,,10,0,1,2,u1,0,1,0.1,0.1,0.25,0
2,,10,0,,0,u1,0,1,0.1,0.1,0.5,0
3,,10,0,2,1,u1,0,1,0.1,0.1,0.5,0
4,,10,0,2,2,u1,0,1,0.1,0.1,0.5,0
5,,10,0,2,1,u1,0,1,0.1,0.1,1,0
6,,10,0,2,4,u1,0,1,0.1,0.1,1,0
7,,10,1,1,1,u1,0,1,0.1,0.1,0.5,0
8,,10,1,1,3,u1,0,1,0.1,0.1,0.5,0
9,,20,0,3,1,u2,1,9,0.1,0.1,0.125,1
10,,20,0,3,8,u2,2,9,0.1,0.1,0.125,1
11,,20,0,3,2,u2,1,9,0.1,0.1,0.125,1
12,,20,1,3,1,u2,1,9,0.1,0.1,0,0
13,,20,1,3,4,u2,1,9,0.1,0.1,0,0
14,,20,2,5,1,u2,1,9,,,,
15,,20,2,5,2,u2,1,9,,,,
16,,20,3,5,1,u2,1,9,0.1,0.1,0.5,0
17,,20,3,5,5,u2,1,9,0.1,0.1,0.5,0
18,,20,4,5,1,u2,1,9,0.1,0.1,0.5,0
19,,20,4,5,6,u2,1,9,0.1,0.1,0.5,0
20,,30,0,,7,u3,3,0,0.1,0.1,0.5,0
21,,30,1,6,4,u3,3,0,0.1,0.1,0.5,0
""".splitlines()

USAGE_LINES = """\
1,2,10,0,1,0,0,0,0,0,0,0,0.125,0,0,,,0,0,0
3,6,10,0,2,0,0,0,0,0,0,0,0.25,0,0,,,0,0,0
7,8,10,1,1,0,0,0,0,0,0,0,0.5,0,0,,,0,0,0
9,11,20,0,3,0,0,0,0,0,0,0,0.25,0,0,,,0,0,0
12,13,20,1,3,0,0,0,0,0,0,0,0.5,0,0,,,0,0,0
14,15,20,2,5,0,0,0,0,0,0,0,0.5,0,0,,,0,0,0
""".splitlines()

LINES = {
    "machine_events": MACHINE_LINES,
    "job_events": JOB_LINES,
    "task_events": TASK_LINES,
    "task_usage": USAGE_LINES,
}


def write_golden_trace(trace_dir: Path) -> Path:
    """Write one directory of shards per log. The first shard boundary separates two task events with the
    same timestamp, and the later shards are larger, so Spark reads them first."""
    for name, lines in LINES.items():
        write_shards(
            trace_dir / name,
            {
                "part-0.csv": lines[:3],
                "part-1.csv": lines[3:11],
                "part-2.csv.gz": lines[11:],
            },
        )
    return trace_dir
