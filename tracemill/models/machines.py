"""Models that predict machine load five minutes ahead and next-day machine removal."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    log1p,
    sequence,
    sqrt,
    struct,
    when,
)

from tracemill.functions.columns import named, all_not_null
from tracemill.functions.numbers import period_no, total
from tracemill.models.linear import Classifier, Regressor
from tracemill.plans.common import is_removal, assign_usage_slots
from tracemill.sources.schemas import MACHINE_EVENTS, TASK_USAGE
from tracemill.vocabulary import CPU, DAY, EVENT_ORDER, MACHINE_KEY, SLOT, TASK_KEY


class MachineLoadForecast(Regressor):
    """Forecasts an active machine's CPU load in the next five-minute slot. The label is the change in load.

    The strongest predictor is the load from tasks still reporting usage at the end of the current slot.
    """

    logs = [TASK_USAGE]
    reported = [*MACHINE_KEY, "slot_no", "cpu_load", "next_load", "predicted_load"]
    numbers = [
        "cpu_load",
        "previous_load",
        "continuing_load",
        "arriving_load",
        "task_count",
        "continuing_tasks",
    ]
    shrinkage = 0.01
    first_test_slot = 3 * DAY // SLOT

    def examples(self, task_usage: DataFrame) -> DataFrame:
        usage = assign_usage_slots(task_usage)
        slot_no = col("slot_no")
        task_slots = usage.groupBy(*MACHINE_KEY, "slot_no", *TASK_KEY).agg(
            F.max(CPU.measure).alias("rate"),
            (period_no(F.max("end_time"), SLOT) > slot_no).alias("continues"),
            (F.min("start_time") % SLOT != 0).alias("arrives"),
        )
        machine_slots = task_slots.groupBy(*MACHINE_KEY, "slot_no").agg(
            F.sum("rate").alias("cpu_load"),
            total("rate", col("continues")).alias("continuing_load"),
            total("rate", col("continues") & col("arrives")).alias("arriving_load"),
            count("*").alias("task_count"),
            count_if("continues").alias("continuing_tasks"),
        )
        # One row per machine and slot, so the window partition size is bounded by the trace duration.
        machine_window = Window.partitionBy(*MACHINE_KEY).orderBy("slot_no")

        def get_load_at_offset(offset: int) -> Column:
            is_adjacent = lead(slot_no, offset).over(machine_window) == slot_no + offset
            return when(
                is_adjacent, lead("cpu_load", offset).over(machine_window)
            ).otherwise(0.0)

        # Exclude the last slot before the test period to avoid leakage: its label comes from that period.
        held_out = when(slot_no >= self.first_test_slot, True).when(
            slot_no < self.first_test_slot - 1, False
        )
        return (
            machine_slots.withColumns(
                {
                    "previous_load": get_load_at_offset(-1),
                    "next_load": get_load_at_offset(1),
                }
            )
            .filter(slot_no < usage.agg(F.max(slot_no)).scalar())
            .withColumns(
                {"label": col("next_load") - col("cpu_load"), "held_out": held_out}
            )
        )

    def prediction(self, raw_prediction):
        return greatest(col("cpu_load") + raw_prediction, lit(0.0)).alias(
            "predicted_load"
        )

    def quality(self, predictions):
        def compute_rmse(forecast_col: str) -> Column:
            return sqrt(avg((col(forecast_col) - col("next_load")) ** 2))

        return predictions.agg(
            count("*").alias("examples"),
            compute_rmse("predicted_load").alias("root_mean_squared_error"),
            compute_rmse("cpu_load").alias("error_of_no_change"),
        )


class MachineRemovalModel(Classifier):
    """Predicts the probability that a machine is removed on a given day, using its events before that day.

    There is one example per machine per day, starting on day 1. Examples for ``test_day`` are held out.
    """

    logs = [MACHINE_EVENTS]
    reported = [*MACHINE_KEY, "label", "score"]
    numbers = ["removals_per_day", "removal_day_share", "is_down", "capacity_cpu"]
    names = ["platform_id"]
    test_day = 3

    def examples(self, machine_events: DataFrame) -> DataFrame:
        machine_days = (
            machine_events.filter(all_not_null(*MACHINE_KEY, "event_time"))
            .groupBy(*MACHINE_KEY, period_no("event_time", DAY).alias("event_day"))
            .agg(
                countDistinct(when(is_removal(), col("event_time"))).alias("removals"),
                F.max(
                    struct(*EVENT_ORDER, is_removal().cast("int").alias("is_down"))
                ).alias("last"),
                F.max("capacity_cpu").alias("capacity_cpu"),
                F.max("platform_id").alias("platform_id"),
            )
        )
        day = col("day_no")
        was_removed = col("removals") > 0
        is_prior_day = col("event_day") < day

        def get_historical_max(col_name: str) -> Column:
            return F.max(when(is_prior_day, col(col_name)))

        feature_aggs = {
            "removals_per_day": log1p(total("removals", is_prior_day) / day),
            "removal_day_share": count_if(is_prior_day & was_removed) / day,
            "is_down": get_historical_max("last")["is_down"],
            "capacity_cpu": get_historical_max("capacity_cpu"),
            "platform_id": get_historical_max("platform_id"),
            "label": bool_or((col("event_day") == day) & was_removed).cast("int"),
            "held_out": day == self.test_day,
        }
        return (
            machine_days.withColumn(
                "day_no", explode(sequence(lit(1), lit(self.test_day)))
            )
            .groupBy(*MACHINE_KEY, "day_no")
            .agg(*named(feature_aggs))
            .filter(all_not_null("is_down"))
        )


def query_machine_load_forecast(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return five-minute load forecasts for active machines in the test period."""
    return MachineLoadForecast.from_scratch(spark, trace_dir)


def query_machine_removal_model(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Return each machine's removal probability for the test day."""
    return MachineRemovalModel.from_scratch(spark, trace_dir)
