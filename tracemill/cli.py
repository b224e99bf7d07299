"""Command-line interface. Each command is a library function whose signature defines its arguments."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tracemill.catalog import all_queries
from tracemill.jobs import loading, merging, reports, sampling, summary, usage_tables
from tracemill.models.anomalies import machine_anomaly_detection
from tracemill.models.jobs import JobDurationModel, JobFailureModel
from tracemill.models.machines import MachineLoadForecast, MachineRemovalModel
from tracemill.models.tasks import EvictionRiskModel, PeakMemoryModel
from tracemill.models.workloads import workload_clusters
from tracemill.session import get_session
from tracemill.sources.schemas import LOGS
from tracemill.sources.sinks import write_result
from tracemill.streaming.evictions import (
    EvictionBurstStream,
    EvictionProbabilityStream,
    UsageBeforeEvictionStream,
)
from tracemill.streaming.ingest import ShardIngest
from tracemill.streaming.machines import (
    CpuCapacityStream,
    MachineDowntimeStream,
    MachineLoadStream,
)
from tracemill.streaming.workload import ClassCountStream, DiskRatioStream

STREAMS = {
    "shard_ingest": ShardIngest,
    "class_counts": ClassCountStream,
    "cpu_capacity": CpuCapacityStream,
    "machine_downtime": MachineDowntimeStream,
    "machine_load": MachineLoadStream,
    "eviction_probability": EvictionProbabilityStream,
    "eviction_bursts": EvictionBurstStream,
    "usage_before_eviction": UsageBeforeEvictionStream,
    "disk_ratio": DiskRatioStream,
}

MODELS = {
    "eviction_risk": EvictionRiskModel,
    "peak_memory": PeakMemoryModel,
    "job_failure": JobFailureModel,
    "job_duration": JobDurationModel,
    "machine_load": MachineLoadForecast,
    "machine_removal": MachineRemovalModel,
}


def query(
    spark: SparkSession,
    named_query: Callable,
    trace_dir: str,
    output_path: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Run a named query on a trace directory, and write its result if an output path is given."""
    result_df = named_query(spark, trace_dir)
    return (
        write_result(result_df, output_path, table_format) if output_path else result_df
    )


def stream(
    spark: SparkSession,
    stream_job: type,
    trace_dir: str,
    output_path: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Run a streaming job on the available trace data, or keep it running if a trigger interval is given."""
    return stream_job(spark, output_path).follow(trace_dir, files_per_batch, interval)


def train(
    spark: SparkSession, model: type, trace_dir: str, output_path: str
) -> DataFrame:
    """Train and save a model, and return its holdout evaluation metrics."""
    model().train(spark, trace_dir, output_path)
    return spark.read.parquet(f"{output_path}/quality")


COMMANDS = [
    reports.cpu_capacity_report,
    reports.machine_downtime_report,
    reports.scheduling_class_report,
    reports.eviction_probability_report,
    reports.disk_usage_by_outcome_report,
    summary.trace_summary,
    loading.shard_manifest,
    loading.quarantine_bad_lines,
    loading.load_log,
    merging.merge_task_deliveries,
    merging.upsert_machine_inventory,
    usage_tables.compact_task_usage,
    usage_tables.refresh_usage_rollup,
    sampling.sample_trace_by_task,
    workload_clusters,
    machine_anomaly_detection,
    query,
    stream,
    train,
]


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping required parameters to positional arguments and the rest to options."""
    parser = argparse.ArgumentParser(
        prog="tracemill", description="Load, check and analyse cluster traces."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark property",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default 20)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    logs = {log.name: log for log in LOGS}
    choices_by_parameter = {
        "log": logs,
        "named_query": all_queries(),
        "stream_job": STREAMS,
        "model": MODELS,
    }
    for command in COMMANDS:
        description = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_argument(
                subparser, parameter, choices_by_parameter.get(parameter.name)
            )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser,
    parameter: inspect.Parameter,
    choices: Mapping | None,
) -> None:
    def resolve_choice(name: str):
        if name not in choices:
            raise argparse.ArgumentTypeError(f"choose from {', '.join(choices)}")
        return choices[name]

    value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    option = f"--{parameter.name.replace('_', '-')}"
    if choices:
        parser.add_argument(
            parameter.name, type=resolve_choice, help=f"one of {', '.join(choices)}"
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=value_type)
    elif value_type is bool:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option,
            type=value_type,
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
            default=parameter.default,
            help="default: %(default)s",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    master = args.pop("master")
    rows_to_show = args.pop("show")
    spark_conf = dict(pair.split("=", 1) for pair in args.pop("conf"))
    if command is None:
        for name, query_fn in all_queries().items():
            print(f"{name:32} {inspect.getdoc(query_fn)}")
        return
    result_df = command(get_session(master, spark_conf), **args)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=False)
