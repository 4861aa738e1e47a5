"""The command-line runner."""

import pytest

from calora.__main__ import job_names, main


def test_every_job_is_offered():
    names = job_names()
    assert {"energy_saving", "silo_autonomy", "daily_discomfort", "portfolio_refresh"} <= set(names)
    assert "table_path" not in names and not any(n.startswith("_") for n in names)


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/tmp"])


def test_runs_a_job_with_keyword_options(spark, sf0001, tmp_path):
    out = str(tmp_path / "energy")
    assert main(["energy_saving", sf0001, "--as-of", "2024-03-10", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
