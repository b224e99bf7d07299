"""Test each corpus pipeline stage on synthetic cases, edge cases and empty input, and the pipeline end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.examples import EDGE_CASE_ROWS, documents, generate_text
from tests.support.parallel import run_selected_cases

STAGES = dict(corpus_pipeline.STAGES)
# Two synthetic languages and three equally sized sources with weights 5, 2 and 1.
ALPHABETS = {"en": "etaoinshrdlucmfw", "ru": "оеаинтсрвлкмдпуя"}
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 100, ALPHABETS[lang]), lang, "abc"[doc_id % 3])
    for doc_id, lang in enumerate(["en", "ru"] * 48)
]
EXACT_DUPLICATE_ROW = (100, CLEAN_ROWS[0][1].replace(" ", "", 1), "en", "a")
NEAR_DUPLICATE_ROW = (101, CLEAN_ROWS[2][1] + " more", "en", "a")
NO_LANGUAGE_ROW = (102, "0123 4567 !!!", "en", "a")
CORPUS_ROWS = [*CLEAN_ROWS, EXACT_DUPLICATE_ROW, NEAR_DUPLICATE_ROW, NO_LANGUAGE_ROW]
INPUTS = {"planted": CORPUS_ROWS + EDGE_CASE_ROWS, "empty": []}


@pytest.fixture(scope="module")
def outputs(request, spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")

    def run_case(case: tuple[str, str] | str) -> list:
        session = spark.newSession()
        if case == "whole":
            documents(session, CORPUS_ROWS).write.parquet(
                f"{corpus_dir}/documents.parquet"
            )
            return corpus_pipeline.run(session, str(corpus_dir)).collect()
        input_df = documents(session, INPUTS[case[1]])
        output_df = STAGES[case[0]](session, input_df, "unused")
        assert case[0] == "packing" or output_df.dtypes == input_df.dtypes
        return output_df.collect()

    return run_selected_cases(request, run_case)


@pytest.mark.parametrize("case", ["whole"])
def test_end_to_end_output_reflects_all_stages(outputs, case):
    doc_counts = Counter(
        chunk.doc_id for chunk in outputs[case].result() if chunk.piece == 0
    )
    assert Counter(CLEAN_ROWS[doc_id][3] for doc_id in doc_counts.elements()) == {
        "a": 60,
        "b": 24,
        "c": 12,
    }


@pytest.mark.parametrize(
    "case, dropped",
    [
        (("language_id", "planted"), [102, 9001, 9002, 9003, 9004, None]),
        (("exact_dedup", "planted"), [100, 9001, 9002, 9007, None, None]),
        (("near_dedup", "planted"), [100, 101, 9007, 2**63 - 1, None]),
    ],
)
def test_filter_stage_drops_only_expected_rows(outputs, case, dropped):
    input_counts = Counter(INPUTS["planted"])
    output_counts = Counter(row[:4] for row in outputs[case].result())
    assert output_counts <= input_counts
    assert Counter(
        row[0] for row in (input_counts - output_counts).elements()
    ) == Counter(dropped)


@pytest.mark.parametrize("case", [("source_mix", "planted")])
def test_source_mix_upsamples_whole_rows_at_most_three_times(outputs, case):
    input_counts = Counter(INPUTS["planted"])
    output_counts = Counter(row[:4] for row in outputs[case].result())
    assert all(count <= 3 * input_counts[row] for row, count in output_counts.items())
    assert output_counts[9007, "this row comes twice", "en", "web"] == 6
    assert output_counts[None, "a row without an id", "en", "web"] == 3


@pytest.mark.parametrize("case", [("packing", "planted")])
def test_every_row_is_packed(outputs, case):
    packed_counts = Counter(
        chunk.doc_id for chunk in outputs[case].result() if chunk.piece == 0
    )
    assert packed_counts == Counter(row[0] for row in INPUTS["planted"])


@pytest.mark.parametrize("case", [(name, "empty") for name in STAGES], ids="-".join)
def test_empty_input_produces_empty_output(outputs, case):
    assert outputs[case].result() == []
