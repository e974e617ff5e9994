"""Test corpus jobs with exact results against their equivalent SQL in DuckDB."""

import random

import duckdb
import pytest

from tabsmith.cli import main
from tabsmith.llm import jobs
from tests.compare import assert_same_rows
from tests.llm import made_up


@pytest.mark.parametrize("job", jobs.get_equivalent_sql())
def test_job_matches_equivalent_sql(spark, tmp_path, job):
    rng = random.Random(1)
    text = made_up.generate_prose(rng, 120)
    texts = [
        *made_up.EDGE_CASE_TEXTS * 2,
        *(made_up.replace_random_words(rng, text, n_edits) for n_edits in range(12)),
    ]
    made_up.documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = jobs.get_jobs()[job](spark, str(tmp_path))
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = connection.sql(jobs.get_equivalent_sql()[job])
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def test_cli_lists_every_corpus_job_with_description(capsys):
    main(["list"], jobs.get_jobs())
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(jobs.get_jobs())
    assert all(line.endswith(".") for line in lines)
