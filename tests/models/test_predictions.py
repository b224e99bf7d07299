"""Test that each model uses the expected holdout set, beats its baseline on it, and can be saved and reloaded."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.support.compare import assert_rows_equal, fetch_sql_rows
from tests.support.parallel import run_selected_cases
from tests.support.tables import frame
from tracemill.cli import MODELS
from tracemill.models.names import fit_target_encoding, apply_target_encoding
from tracemill.sources.logs import Trace
from tracemill.vocabulary import DAY, SLOT


class Training(NamedTuple):
    trace_dir: str
    output_path: str
    predictions: DataFrame
    table: pd.DataFrame


@pytest.fixture(scope="module")
def trainings(request, spark, large_trace, messy_trace, empty_trace, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("models")
    traces = {"large": large_trace, "messy": messy_trace, "empty": empty_trace}

    def train(case) -> Training:
        model_name, trace = case
        output_path = str(output_dir / f"{model_name}-{trace}")
        predictions_df = MODELS[model_name]().train(spark, traces[trace], output_path)
        return Training(
            traces[trace], output_path, predictions_df, predictions_df.toPandas()
        )

    return run_selected_cases(request, train)


def examples_sql(model_name: str) -> str:
    return "({{models/" + model_name + "_examples}})"


def parametrize_cases(model_names, traces=("large",)):
    return pytest.mark.parametrize(
        "case",
        [(name, trace) for name in model_names for trace in traces],
        ids="-".join,
    )


@parametrize_cases(MODELS, ["large", "messy", "empty"])
def test_every_held_out_example_gets_a_valid_prediction(trainings, case):
    training = trainings[case].result()
    *example_cols, prediction_col = training.predictions.columns
    expected = fetch_sql_rows(
        training.trace_dir,
        f"SELECT * EXCLUDE (held_out) FROM {examples_sql(case[0])} WHERE held_out",
    )
    assert_rows_equal(training.predictions.select(*example_cols), expected)
    assert (
        training.table[prediction_col]
        .between(0, 1 if prediction_col == "score" else 1e12)
        .all()
    )


@parametrize_cases(["eviction_risk", "job_failure", "machine_removal"])
def test_classifiers_meet_auc_threshold_and_are_calibrated(spark, trainings, case):
    training = trainings[case].result()
    label = training.table["label"]
    score = training.table["score"].to_numpy()
    auc = np.mean(np.sign(score[label == 1][:, None] - score[label == 0])) / 2 + 0.5
    assert (
        auc
        >= {"eviction_risk": 0.62, "job_failure": 0.8, "machine_removal": 0.62}[case[0]]
    )
    assert abs(score.mean() - label.mean()) < 0.05
    assert_rows_equal(
        spark.read.parquet(f"{training.output_path}/quality"),
        [(len(label), auc, label.mean(), score.mean())],
    )


def training_median(training: Training, model_name: str, column: str) -> float:
    [(median,)] = fetch_sql_rows(
        training.trace_dir,
        f"SELECT median({column}) FROM {examples_sql(model_name)} WHERE NOT held_out",
    )
    return median


@parametrize_cases(["job_duration"])
def test_duration_model_beats_median_baseline(trainings, case):
    training = trainings[case].result()

    def log_mae(predicted) -> float:
        return (np.log1p(predicted) - np.log1p(training.table["actual_s"])).abs().mean()

    assert log_mae(training.table["predicted_s"]) <= 0.7 * log_mae(
        training_median(training, case[0], "actual_s")
    )


@parametrize_cases(["peak_memory"])
def test_peak_memory_model_beats_request_and_median_baselines(trainings, case):
    training = trainings[case].result()

    def mae(predicted) -> float:
        return (predicted - training.table["actual_peak"]).abs().mean()

    baselines = [
        training.table["requested"],
        training_median(training, case[0], "actual_peak"),
    ]
    assert mae(training.table["predicted_peak"]) <= 0.4 * min(map(mae, baselines))


@parametrize_cases(["machine_load"])
def test_load_forecast_beats_persistence_baseline(trainings, case):
    predictions_pdf = trainings[case].result().table

    def rmse(predicted) -> float:
        return np.sqrt(((predicted - predictions_pdf["next_load"]) ** 2).mean())

    assert rmse(predictions_pdf["predicted_load"]) <= 0.85 * rmse(
        predictions_pdf["cpu_load"]
    )


@parametrize_cases(MODELS, ["large", "empty"])
def test_reloaded_model_reproduces_predictions(spark, trainings, case):
    training = trainings[case].result()
    model = MODELS[case[0]].load(spark, training.output_path)
    examples_df = model.examples(
        *map(Trace(spark, training.trace_dir).read, model.logs)
    )
    assert_rows_equal(
        model.predict(examples_df.where("held_out")).select(*model.reported),
        training.predictions,
    )


@pytest.mark.parametrize(
    "name, keys, known_by_then, scored_by_then",
    [
        (
            "machine_removal",
            ["machine_id", "day_no"],
            f"event_time < {3 * DAY}",
            "true",
        ),
        (
            "machine_load",
            ["machine_id", "slot_no"],
            f"start_time div {SLOT} NOT BETWEEN 900 AND 1100",
            "slot_no < 900",
        ),
        ("eviction_risk", ["start_seq"], f"event_time < {2 * DAY}", "true"),
    ],
)
def test_features_do_not_leak_future_data(
    spark, realistic_trace, name, keys, known_by_then, scored_by_then
):
    model = MODELS[name]()
    log_df = Trace(spark, realistic_trace).read(*model.logs)
    columns = [*keys, *model.numbers, *model.names]
    point_in_time_df = (
        model.examples(log_df.where(known_by_then))
        .where(scored_by_then)
        .select(*columns)
    )
    full_history_df = model.examples(log_df).select(*columns)
    assert not point_in_time_df.isEmpty()
    assert_rows_equal(
        point_in_time_df, full_history_df.join(point_in_time_df, keys, "semi")
    )


def test_target_encoding_is_leave_one_out_for_training_rows(spark, tiny_slices):
    train_df = frame(
        spark,
        "user string, deviation double",
        [("a", 1.0), ("a", 2.0), ("once", 9.0), (None, -12.0)],
    )
    encoding = fit_target_encoding(train_df, ["user"], col("deviation"))
    encoded_df = apply_target_encoding(
        train_df, encoding, ["user"], own_deviation=col("deviation")
    )
    assert_rows_equal(
        encoded_df.drop("deviation"),
        [("a", 2 / 3), ("a", 1 / 3), ("once", 0.0), (None, 0.0)],
    )
    inference_df = frame(spark, "user string", [("a",), ("unseen",), (None,)])
    assert_rows_equal(
        apply_target_encoding(inference_df, encoding, ["user"]),
        [("a", 0.75), ("unseen", 0.0), (None, 0.0)],
    )
