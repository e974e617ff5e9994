"""Test exactly-once recovery of streams. Uninterrupted runs are compared with SQL elsewhere."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabsmith import catalog
from tabsmith.plans.bank import PAYMENT_PREDICTORS
from tabsmith.sources.versions import Table, VersionedFolder
from tabsmith.streaming import jobs, sinks
from tests import brute_force, made_up_tables
from tests.compare import assert_same_rows, read_pandas, run_sql

JOBS_WITH_SQL = [
    job for job in catalog.get_equivalent_sql() if job.startswith("stream_")
]


def run_with_two_crashes(job, spark, data_dir, output_dir, monkeypatch):
    """Crash a job before its second micro-batch write and after its third, then let it finish."""
    original_append = Table.append
    for crash_batch_id, crash_after_write in ((1, False), (2, True)):

        def append_with_crash(
            table,
            rows,
            batch_id,
            crash_batch_id=crash_batch_id,
            crash_after_write=crash_after_write,
        ):
            if batch_id != crash_batch_id or crash_after_write:
                original_append(table, rows, batch_id)
            if batch_id == crash_batch_id:
                raise OSError("stopped for the test")

        with monkeypatch.context() as patch:
            patch.setattr(Table, "append", append_with_crash)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                job(spark, data_dir, output_dir)
    return job(spark, data_dir, output_dir)


@pytest.fixture
def arriving(odd_bank, tmp_path):
    """Return a data directory with an empty payments folder, and a function to add files to it."""
    payments_dir = tmp_path / "data" / "payments.parquet"
    payments_dir.mkdir(parents=True)
    shutil.copy(f"{odd_bank}/parties.parquet", payments_dir.parent)

    def add_payments_file(name, rows):
        pq.write_table(
            made_up_tables.make_arrow_table("payments", rows),
            payments_dir / f"{name}.parquet",
        )

    return str(payments_dir.parent), add_payments_file


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_restarts_do_not_change_results(spark, odd_bank, tmp_path, monkeypatch, name):
    job = catalog.get_jobs()[name]
    result = run_with_two_crashes(job, spark, odd_bank, str(tmp_path), monkeypatch)
    assert_same_rows(
        result.collect(), run_sql(odd_bank, catalog.get_equivalent_sql()[name])[1]
    )
    assert len(VersionedFolder(spark, tmp_path / "table").commits()) >= 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert not spark.streams.active


def test_each_payment_is_scored_once_across_restarts(
    spark, varied_bank, tmp_path, monkeypatch
):
    job = jobs.stream_score_payments
    result = run_with_two_crashes(job, spark, varied_bank, str(tmp_path), monkeypatch)
    scores = result.toPandas().sort_values("payment_id")
    assert VersionedFolder(spark, tmp_path / "classifier").commits()[-1].number == 0

    payments = read_pandas(varied_bank, "payments").sort_values("payment_id")
    train_df, _ = brute_force.split_by_date(
        brute_force.filter_usable_rows(payments, PAYMENT_PREDICTORS)
    )
    deduplicated_df = payments.drop_duplicates("payment_id")
    complete_df = brute_force.filter_complete_rows(deduplicated_df, PAYMENT_PREDICTORS)
    assert list(scores.payment_id) == list(deduplicated_df.payment_id)
    assert scores[~scores.scored][["probability", "alert"]].isna().all(axis=None)

    scored_df = scores[scores.scored]
    expected_probabilities = brute_force.fit_logistic_scorer(
        train_df, PAYMENT_PREDICTORS
    )(complete_df)
    assert list(scored_df.payment_id) == list(complete_df.payment_id)
    assert np.abs(scored_df.probability - expected_probabilities).max() <= 0.005
    assert list(scored_df.alert) == list(scored_df.probability >= 0.7)


def test_late_file_upserts_only_affected_group(spark, arriving, tmp_path):
    (data_dir, add_payments_file), output_dir = arriving, str(tmp_path / "out")
    rows = made_up_tables.make_edge_case_rows()["payments"][:100]
    add_payments_file("first", rows)
    before = jobs.stream_daily_summary(spark, data_dir, output_dir).toPandas()
    add_payments_file("late", rows[:1])
    after = jobs.stream_daily_summary(spark, data_dir, output_dir).toPandas()
    assert (len(after), after.n_rows.sum()) == (len(before), 101)
    assert (
        spark.read.parquet(
            VersionedFolder(spark, f"{output_dir}/table").latest()
        ).count()
        == 1
    )


def test_duplicate_in_later_run_is_not_rescored(spark, arriving, tmp_path):
    (data_dir, add_payments_file), output_dir = arriving, str(tmp_path / "out")
    rows = made_up_tables.make_edge_case_rows()["payments"]
    add_payments_file("first", rows[:200])
    before = jobs.stream_score_payments(spark, data_dir, output_dir).collect()
    add_payments_file("second", rows[:50] + rows[200:210] * 2)
    after = jobs.stream_score_payments(spark, data_dir, output_dir).collect()
    assert len(after) == 210 and set(before) < set(after)


def test_empty_stream_returns_empty_result(spark, arriving, tmp_path):
    result = jobs.stream_payment_features(spark, arriving[0], str(tmp_path / "out"))
    assert result.isEmpty() and "flags" in result.columns


def test_late_duplicate_costs_one_lookup_and_is_not_transformed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    (tmp_path / "in").mkdir()
    queries, transformed_keys = [], []

    def run_stream(batches, transform):
        for name, keys in batches.items():
            pq.write_table(pa.table({"key": keys}), tmp_path / "in" / f"{name}.parquet")
        reader = spark.readStream.schema("key bigint").option("maxFilesPerTrigger", 1)
        return sinks.append_deduplicated(
            reader.parquet(f"{tmp_path}/in"), transform, "key", tmp_path
        )

    def record_batch(batch_df):
        queries.extend(spark.streams.active)
        transformed_keys.extend(row.key for row in batch_df.collect())
        return batch_df

    run_stream(
        {n: range(100 * n, 100 * n + 100) for n in range(30)}, lambda batch_df: batch_df
    )
    result = run_stream({"late": [0, 3000, 3000]}, record_batch)
    assert sorted(row.key for row in result.collect()) == list(range(3001))
    assert transformed_keys == [3000]
    [state_operator] = queries[0].lastProgress.stateOperators
    assert (
        state_operator.numRowsTotal == 3001
        and state_operator.customMetrics["rocksdbGetCount"] < 10
    )


def test_modified_single_file_source_raises(spark, tmp_path):
    rows = made_up_tables.make_edge_case_rows()["payments"]
    data_dir = made_up_tables.write(tmp_path, {"payments": rows[:2]})
    jobs.stream_payment_features(spark, data_dir, f"{tmp_path}/out")
    made_up_tables.write(tmp_path, {"payments": rows[:20]})
    with pytest.raises(RuntimeError, match="has changed"):
        jobs.stream_payment_features(spark, data_dir, f"{tmp_path}/out")
