"""Test the string kernel against reference n-gram sets and evaluate the classifier on held-out documents."""

import math
import zlib

import pytest
from pyspark.sql.functions import col

from tests.llm.examples import EDGE_CASE_ROWS, documents, generate_text
from tracemill.llm.arrays import IncidenceMatrix
from tracemill.llm.corpus import read_table
from tracemill.llm.language import (
    _NgramExtractor,
    presence_kernel,
    query_document_languages,
    train_language_classifier,
)

# Synthetic languages distinguished by their alphabets.
ALPHABETS = {
    "en": "etaoinshr",
    "ru": "оеаинтсрв",
    "zh": "的一是不了人我在有",
    "xx": "etaoinkqz",
}


def test_kernel_counts_shared_ngrams_up_to_three_characters():
    def extract_ngrams(normalized_text: str) -> set[str]:
        padded = f" {normalized_text}   "
        return {
            padded[start : start + length]
            for start in range(len(padded) - 2)
            for length in (1, 2, 3)
        }

    left = extract_ngrams("banana  bread")
    right = extract_ngrams("bandana é")
    spectra = _NgramExtractor().spectra(["Banana, bread", "BANDANA7é"])
    expected = len(left & right) / math.sqrt(len(left) * len(right))
    assert presence_kernel(spectra, IncidenceMatrix(spectra)).ravel() == pytest.approx(
        [1, expected, expected, 1]
    )


def test_classifier_handles_rare_languages_long_texts_and_edge_cases(spark):
    counts = {"en": 300, "xx": 40, "ru": 40, "zh": 1}
    rows = [
        (i, generate_text(i, 40, ALPHABETS[lang]), lang)
        for lang, count in counts.items()
        for i in range(count)
    ]
    classifier = train_language_classifier(
        documents(spark, rows + EDGE_CASE_ROWS), sample_rows=120, landmarks=30
    )
    assert len(classifier.landmarks.sizes) == 30

    expected = {
        generate_text(999, 25, alphabet): lang for lang, alphabet in ALPHABETS.items()
    }
    expected |= {
        "1 " * 100_000 + generate_text(5, 30, ALPHABETS["ru"]): "ru"
    } | dict.fromkeys([None, "", "12 + 34 😀"], "und")
    df = documents(spark, [*enumerate(expected), *EDGE_CASE_ROWS])
    predictions = dict(df.select("text", classifier.identify(col("text"))).collect())
    assert {text: predictions[text].lang_pred for text in expected} == expected
    assert all(
        (score == 0) == (lang == "und") and 0 <= score <= 1
        for lang, score in predictions.values()
    )


def test_predicts_undetermined_without_training_labels(spark):
    df = documents(spark, [(1, "some text", None)])
    assert tuple(
        df.select(train_language_classifier(df).identify(df.text)).first()[0]
    ) == ("und", 0)


def test_held_out_accuracy(spark, data_dir):
    sf_dir = f"{data_dir}/sf0.01"
    predictions = (
        query_document_languages(spark, sf_dir)
        .join(read_table(spark, sf_dir).drop("text"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0
