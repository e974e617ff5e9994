"""Tests for the command-line interface."""

from tabsmith import catalog
from tabsmith.cli import main
from tabsmith.sources.versions import Table


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.get_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_result_and_additional_outputs(spark, small_bank, tmp_path, capsys):
    main(
        [
            "run",
            "standard_scale",
            "--data",
            small_bank,
            "--output",
            str(tmp_path),
            "--rows",
            "2",
        ]
    )
    assert "scaled_amount" in capsys.readouterr().out
    assert Table(spark, tmp_path / "result").read().count() > 1000
    assert Table(spark, tmp_path / "scaling").read().count() == 4


def test_every_sql_file_belongs_to_a_job():
    assert set(catalog.get_equivalent_sql()) <= set(catalog.get_jobs())
