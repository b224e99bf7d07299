"""Test that every operator returns an empty result for an empty DataFrame."""

import pytest

from tests.llm.examples import documents
from tests.support.parallel import run_selected_cases
from tracemill.llm.embedding_dedup import embedding_groups
from tracemill.llm.exact_dedup import exact_duplicates
from tracemill.llm.jaccard import jaccard_groups
from tracemill.llm.language import train_language_classifier
from tracemill.llm.lm_scoring import train_language_model
from tracemill.llm.mixing import mix_sources
from tracemill.llm.packing import pack_documents
from tracemill.llm.secret_scan import find_secrets
from tracemill.llm.sharding import assign_shards

OPERATORS = {
    "jaccard": jaccard_groups,
    "embeddings": lambda df: embedding_groups(
        df.selectExpr("doc_id AS vec_id", "array(1.0F) AS embedding")
    ),
    "secrets": find_secrets,
    "mixing": mix_sources,
    "exact": exact_duplicates,
    "likelihood": lambda df: train_language_model(df).score(df),
    "packing": pack_documents,
    "language": lambda df: df.select(train_language_classifier(df).identify(df.text)),
    "sharding": lambda df: assign_shards(df, 4),
}


@pytest.fixture(scope="module")
def results(request, spark):
    return run_selected_cases(
        request,
        lambda name: OPERATORS[name](documents(spark.newSession(), [])).collect(),
    )


@pytest.mark.parametrize("case", OPERATORS)
def test_empty_input_returns_empty_result(results, case):
    assert results[case].result() == []
