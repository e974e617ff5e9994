"""Test that shard sizes are exact and the shuffle is uniform."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabsmith.llm import jobs
from tabsmith.llm.sharding import (
    assign_shards,
    sample_communication_matrix,
    sample_hypergeometric,
)
from tests.llm import made_up


def assert_contiguous_shard_slots(rows, n_shards: int) -> None:
    sizes = [
        len(rows) // n_shards + (shard < len(rows) % n_shards)
        for shard in range(n_shards)
    ]
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = Counter(sample_hypergeometric(rng, 7, 5, 8) for _ in range(10_000))
    assert set(counts) == {3, 4, 5, 6, 7}
    for n_successes, count in counts.items():
        expected = (
            10_000
            * math.comb(7, n_successes)
            * math.comb(5, 8 - n_successes)
            / math.comb(12, 8)
        )
        assert abs(count - expected) < 4 * math.sqrt(expected)


@pytest.mark.parametrize("unit", [100, 10**10])
def test_communication_matrix_has_exact_marginals_and_expected_variance(unit):
    row_totals = [3 * unit, 0, unit]
    column_totals = [unit, unit, 0, 2 * unit]
    matrices = np.array(
        [
            sample_communication_matrix(row_totals, column_totals, seed)
            for seed in range(30)
        ]
    )
    assert (matrices.sum(axis=2) == row_totals).all() and (
        matrices.sum(axis=1) == column_totals
    ).all()
    z_scores = (matrices[:, 0, 0] - 0.75 * unit) / (0.375 * math.sqrt(unit))
    assert abs(z_scores.mean()) < 0.7 and 0.6 < z_scores.std() < 1.4


def test_shard_and_slot_are_independent_of_id_and_partitioning(spark):
    docs = spark.range(20_003).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id)) text"
    )
    rows = sorted(assign_shards(docs, 5).collect())
    assert_contiguous_shard_slots(rows, 5)
    cell_counts = Counter(
        (row.doc_id * 10 // 20_003, row.shard, row.slot * 4 // 4001) for row in rows
    )
    # Two-sided chi-squared test with 171 degrees of freedom: reject overly skewed or overly even counts.
    assert 110 < sum((count - 100) ** 2 / 100 for count in cell_counts.values()) < 245
    assert sorted(assign_shards(docs.repartition(3), 5).collect()) == rows
    assert sorted(assign_shards(docs, 5, seed=1).collect()) != rows


def test_assigns_shards_to_all_edge_case_and_duplicate_rows(spark):
    texts = [*made_up.EDGE_CASE_TEXTS, "long " * 500_000, "no id", *["again"] * 60]
    ids = [*range(len(made_up.EDGE_CASE_TEXTS) + 1), None, *[99] * 60]
    docs = made_up.with_conflicting_columns(
        made_up.documents(spark, texts, ids), "Shard", "slot"
    )
    rows = assign_shards(docs, 4, block_rows=5).collect()
    assert_contiguous_shard_slots(rows, 4)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(zip(ids, texts))
    made_up.assert_extra_columns_preserved(rows)


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    rows = assign_shards(made_up.documents(spark, ["text"] * n_rows), 8).collect()
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, 0) for shard in range(n_rows)
    ]


def test_job_writes_every_document_without_python_udfs(spark, corpus, tmp_path):
    result = jobs.shuffled_shards(spark, corpus)
    rows = sorted(result.collect())
    assert_contiguous_shard_slots(rows, 40)
    texts = sorted(
        (d["doc_id"], (d["text"] or "").encode())
        for d in made_up.read_supplied_rows(corpus)
    )
    assert [row[:4] for row in rows] == [
        (i, len(t) + 16, zlib.crc32(t), "rows") for i, t in texts
    ]
    assert sorted(jobs.shuffled_shards(spark, corpus, str(tmp_path)).collect()) == rows
    [shard_file] = tmp_path.glob("shards/shard=39/*/*.parquet")
    assert pq.ParquetFile(shard_file).read()["slot"].to_pylist() == list(
        range(len(rows) // 40)
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "RDD", "SinglePartition")
    )
