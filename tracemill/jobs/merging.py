"""Jobs that merge deliveries into stored tables, handling late-arriving and duplicate records.

Each job compares incoming records with the existing table and applies its changes in a single commit.
Writes are therefore idempotent: rerunning a completed or interrupted job produces the same table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, lit, when

from tracemill.functions.columns import all_not_null
from tracemill.functions.numbers import total
from tracemill.jobs.loading import get_max_seq
from tracemill.operators.keyed import last_per_key, union_by_name, sum_per_key
from tracemill.plans.common import is_removal, filter_recorded_events
from tracemill.scratch import materialize_and_measure, new_scratch_path
from tracemill.sources.lines import read_lines, with_arrival_order
from tracemill.sources.logs import Trace, read_log, scan_raw_log
from tracemill.sources.parsing import parse_lines
from tracemill.sources.schemas import LINES_SCHEMA, MACHINE_EVENTS, TASK_EVENTS
from tracemill.sources.tables import AppendTable, KeyedTable
from tracemill.vocabulary import EVENT_ORDER, JOB_KEY, MACHINE_KEY, TASK_KEY

MACHINE_STATE_COLUMNS = [
    "event_time",
    "event_type",
    "platform_id",
    "capacity_cpu",
    "capacity_mem",
]


def merge_task_deliveries(
    spark: SparkSession, stored_path: str, delivery_path: str, output_path: str
) -> DataFrame:
    """Merge incoming task events into a copy of the stored task log and return merge statistics per job.

    Lines are deduplicated on all fields against stored rows and earlier lines. New rows are appended to
    ``OUTPUT/task_events`` in delivery order, with ``seq`` values above the stored maximum. Lines missing
    a timestamp, task key or event type are written to ``OUTPUT/quarantine``.
    """
    log = TASK_EVENTS
    table = AppendTable(spark, f"{output_path}/{log.name}", log.stored_schema)
    if not table.exists():
        table.commit(read_log(spark, stored_path, log))
    stored_df = table.read()

    is_valid = all_not_null(*log.required)
    event_time = col("event_time")
    lines_df = parse_lines(
        with_arrival_order(
            read_lines(spark, delivery_path), after=get_max_seq(stored_df)
        ),
        log,
    )
    lines_df = lines_df.withColumn("raw_line", when(~is_valid, col("raw_line")))
    lines_df, bounds = materialize_and_measure(
        lines_df, first=F.min(event_time), last=F.max(event_time)
    )
    quarantine = KeyedTable(
        spark, f"{output_path}/quarantine", ["file_name", "line_no"], LINES_SCHEMA
    )
    quarantine.commit(
        lines_df.filter(~is_valid).select("file_name", "line_no", "raw_line")
    )

    incoming_df = lines_df.filter(is_valid).select(*log.stored_fields)
    overlapping_df = stored_df.filter(
        event_time.between(lit(bounds["first"]), lit(bounds["last"]))
    ).drop("seq")
    inserted_df = table.commit(
        union_by_name(incoming_df, overlapping_df)
        .groupBy(*log.columns)
        .agg(F.min("seq").alias("seq"), every(all_not_null("seq")).alias("is_new"))
        .filter("is_new")
        .select(*log.stored_fields)
    )
    return _compute_merge_stats(stored_df, incoming_df, inserted_df)


def _compute_merge_stats(
    stored_df: DataFrame, incoming_df: DataFrame, inserted_df: DataFrame
) -> DataFrame:
    sources = {"stored": stored_df, "offered": incoming_df, "inserted": inserted_df}
    task_counts_df = sum_per_key(
        union_by_name(
            *[df.select(*TASK_KEY, lit(1).alias(name)) for name, df in sources.items()]
        ),
        TASK_KEY,
    )
    return task_counts_df.groupBy(*JOB_KEY).agg(
        total("stored").alias("stored_rows"),
        total("inserted").alias("inserted_rows"),
        (total("offered") - total("inserted")).alias("skipped_lines"),
        (total("stored") + total("inserted")).alias("merged_rows"),
        count("task_index").alias("task_count"),
    )


def get_latest_machine_states(events_df: DataFrame) -> DataFrame:
    """Return each machine's latest recorded event, with a flag for whether the machine is up."""
    latest_df = last_per_key(
        filter_recorded_events(events_df, MACHINE_KEY),
        MACHINE_KEY,
        EVENT_ORDER,
        MACHINE_STATE_COLUMNS,
    )
    return latest_df.withColumn("is_up", ~is_removal())


def upsert_machine_inventory(
    spark: SparkSession, stored_path: str, delivery_path: str, table_path: str
) -> DataFrame:
    """Upsert the latest machine states into the inventory and return it with the action taken per machine.

    The table is initialised from the stored machine log. A machine's latest incoming event replaces its
    entire row. Events older than the stored row are ignored.
    """
    inventory = KeyedTable(spark, table_path, MACHINE_KEY)
    if not inventory.exists():
        inventory.commit(
            get_latest_machine_states(read_log(spark, stored_path, MACHINE_EVENTS))
        )
    stored_df = inventory.read().select(
        *MACHINE_KEY, col("event_time").alias("known_time")
    )

    is_new = col("known_time").isNull()
    incoming_df = get_latest_machine_states(
        scan_raw_log(spark, delivery_path, MACHINE_EVENTS)
    )
    upserts_df = incoming_df.join(stored_df, MACHINE_KEY, "left").filter(
        is_new | (col("event_time") >= col("known_time"))
    )
    written_df = inventory.commit(upserts_df.drop("known_time")).select(
        *MACHINE_KEY, lit(True).alias("written")
    )

    action = when(is_new, "inserted").when(col("written"), "updated").otherwise("kept")
    result_df = (
        inventory.read()
        .join(stored_df, MACHINE_KEY, "left")
        .join(written_df, MACHINE_KEY, "left")
    )
    return result_df.select(*incoming_df.columns, action.alias("upsert_action"))


def query_merge_task_deliveries(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Merge incoming task events with the stored log and return inserted and skipped counts per job."""
    trace = Trace(spark, trace_dir)
    stored_path = trace.path(TASK_EVENTS)
    delivery_path = trace.delivery_path(TASK_EVENTS)
    return merge_task_deliveries(
        spark, stored_path, delivery_path, new_scratch_path(spark, "merge")
    )


def query_upsert_machine_inventory(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return the machine inventory after upserting the incoming machine events."""
    trace = Trace(spark, trace_dir)
    stored_path = trace.path(MACHINE_EVENTS)
    delivery_path = trace.delivery_path(MACHINE_EVENTS)
    return upsert_machine_inventory(
        spark, stored_path, delivery_path, new_scratch_path(spark, "inventory")
    )
