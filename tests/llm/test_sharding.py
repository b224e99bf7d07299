"""Test that shards are balanced, have contiguous slots and are split along the widest dimension."""

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit

from tests.llm.examples import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import assert_rows_equal
from tests.support.parallel import run_selected_cases
from tracemill.llm.sharding import assign_shards

VARIED_ROWS = [
    (i, generate_text(i // 2, 1 + random.Random(i // 2).randrange(20)))
    for i in range(1500)
]
CASES = {
    "varied": ([*VARIED_ROWS, (-1, generate_text(0, 60))], 16),
    "flood": (
        [
            *VARIED_ROWS,
            *[(2000 + i, generate_text(7777, 12)) for i in range(750)],
            *[(5, "same")] * 2000,
        ],
        7,
    ),
    "odd": (EDGE_CASE_ROWS, 4),
    "few": (VARIED_ROWS[:3], 8),
}


@pytest.fixture(scope="module")
def placements(request, spark):
    return run_selected_cases(
        request,
        lambda case: assign_shards(
            documents(spark, CASES[case][0]), CASES[case][1]
        ).collect(),
    )


@pytest.mark.parametrize("case", CASES)
def test_rows_have_unique_slots_and_shards_are_balanced_within_one_document(
    placements, case
):
    (rows, num_shards), assignments = CASES[case], placements[case].result()
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    assert_rows_equal(
        [row[:3] for row in assignments],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts],
    )
    assert {row.shard for row in assignments} <= set(range(num_shards))
    sizes = [row.size for row in assignments]
    for shard in range(num_shards):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(
            sum(row.size for row in shard_rows) - sum(sizes) / num_shards
        ) <= max(sizes)


@pytest.mark.parametrize("case", ["varied"])
def test_small_duplicate_groups_share_a_shard(placements, case):
    shards_by_checksum = defaultdict(set)
    for row in placements[case].result():
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert {len(shards) for shards in shards_by_checksum.values()} == {1}


def test_grid_is_split_along_widest_dimension_until_target_size(spark):
    grid_df = documents(
        spark, [(100 * x + y, "nine byte") for x in range(12) for y in range(8)]
    )
    dimensions = [
        col("doc_id") % 100,
        floor(col("doc_id") / 100),
        lit(float("nan")),
        lit(None),
    ]
    assignments = assign_shards(
        grid_df, target_bytes=240, dimensions=dimensions
    ).collect()
    assert all(
        row.shard == 2 * (row.doc_id // 100 >= 6) + (row.doc_id % 100 >= 4)
        for row in assignments
    )
