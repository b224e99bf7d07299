"""Test Grace hash deduplication against the reference SQL and hand-computed results."""

import duckdb

from tests.llm.examples import (
    EDGE_CASE_ROWS,
    documents,
    make_skewed_documents,
    generate_text,
)
from tests.support.compare import assert_rows_equal
from tracemill.catalog import load_query_sql
from tracemill.llm import exact_dedup
from tracemill.llm.exact_dedup import (
    ContentHashTable,
    exact_duplicates,
    query_exact_duplicates,
)


def run_reference_sql(df) -> list[tuple]:
    connection = duckdb.connect()
    connection.register("documents", df.select("doc_id", "text").toArrow())
    return connection.execute(load_query_sql(query_exact_duplicates)).fetchall()


def test_hash_table_resolves_collisions_by_comparing_content():
    table = ContentHashTable(hash_of=lambda content: 1023)
    contents = [str(i).encode() for i in range(600)]
    assert [table.number(content) for content in contents * 2] == list(range(600)) * 2


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    rows = [(1, "ab c"), (3, "a  b c"), (2, " a\tbc\n"), (4, "ab c"), (5, "AB c")]
    df = documents(spark, rows + EDGE_CASE_ROWS)
    actual = exact_duplicates(df).drop("row_key").collect()
    results_by_id = {
        row.doc_id: (row.keep_id, row.group_size, row.kept) for row in actual
    }
    assert [results_by_id[doc_id] for doc_id in range(1, 6)] == [
        (2, 3, False),
        (2, 3, True),
        (2, 3, False),
        (4, 1, True),
        (5, 1, True),
    ]
    assert results_by_id[9001] == (9003, 4, False)
    assert results_by_id[9006] == (9006, 2, True)
    assert sorted(row.kept for row in actual if row.doc_id == 9007) == [False, True]
    assert_rows_equal(actual, run_reference_sql(df))


def test_heavily_duplicated_input_spills_recursively(spark, monkeypatch):
    levels = []
    original_resolve = exact_dedup._resolve

    def resolve_spy(records, level, table_bytes):
        levels.append(level)
        return original_resolve(records, level, table_bytes)

    monkeypatch.setattr(exact_dedup, "_resolve", resolve_spy)
    rows = [
        (i, generate_text(i % 3 and i % 200, 40) + " " * (i % 7)) for i in range(900)
    ]
    df = documents(spark, rows + EDGE_CASE_ROWS)
    assert_rows_equal(
        exact_duplicates(df, table_bytes=6000).drop("row_key"), run_reference_sql(df)
    )
    assert max(levels) >= 2


def test_hot_key_is_split_and_deduplicated_to_one_row(spark, monkeypatch):
    group_sizes = []
    original_resolve = exact_dedup._resolve

    def resolve_spy(records, level, table_bytes):
        if level == 1:
            group_sizes.extend(
                row.group_size for row in records.filter("doc_id = 0").collect()
            )
        return original_resolve(records, level, table_bytes)

    monkeypatch.setattr(exact_dedup, "_resolve", resolve_spy)
    actual = exact_duplicates(
        make_skewed_documents(spark, 900, 12), table_bytes=12_000
    ).collect()
    duplicates = sorted(
        (row.keep_id, row.group_size, row.kept) for row in actual if row.doc_id == 0
    )
    assert duplicates == [(0, 300, False)] * 299 + [(0, 300, True)]
    assert sum(row.kept for row in actual) == 601
    assert sum(group_sizes) == 300 and max(group_sizes) <= 100


def test_query_matches_reference_sql(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    assert_rows_equal(
        query_exact_duplicates(spark, f"{data_dir}/sf0.01"), run_reference_sql(df)
    )
