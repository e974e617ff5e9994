"""Test that every job with an exact result matches its SQL in DuckDB and has a scalable plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tabsmith import catalog
from tabsmith.operators import skew
from tests.compare import assert_same_rows, run_sql

SQL = catalog.get_equivalent_sql()
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython"
)
# Disable automatic broadcast joins and change settings that must not affect the results.
NON_DEFAULT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}
CASES = {
    "supplied": ("bank", {}),
    "odd": ("odd_bank", {}),
    "odd-salted": ("odd_bank", NON_DEFAULT_SETTINGS),
    "extreme": ("extreme_bank", {}),
    "constant": ("constant_bank", {}),
    "empty": ("empty_bank", {}),
}


@pytest.fixture(scope="module", params=CASES)
def runs(spark, request):
    """Run every job for a test case and return the data directory and the completed futures.

    The jobs are small, so they run concurrently.
    """
    dataset_fixture, settings = CASES[request.param]
    data_dir = request.getfixturevalue(dataset_fixture)

    def run_job(job):
        result = catalog.get_jobs()[job](spark, data_dir)
        return result.columns, result.collect(), result._jdf.queryExecution().toString()

    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        if settings:
            patch.setattr(skew, "MIN_HOT_ROWS", 1)
        futures = {job: pool.submit(run_job, job) for job in SQL}
    for name, value in original_settings.items():
        spark.conf.set(name, value)
    return data_dir, futures


@pytest.mark.parametrize("job", SQL)
def test_job_matches_equivalent_sql(runs, job):
    data_dir, futures = runs
    columns, rows, plan = futures[job].result()
    expected_columns, expected_rows = run_sql(data_dir, SQL[job])
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)
