"""The command-line runner lists jobs and writes a job's result."""

import os

from regiolens import jobs
from regiolens.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(available_jobs())
    assert {"department_profile", "flatten_census", "export_model_csv"} <= listed


def test_runs_a_job_to_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "profile")
    assert main(["department_profile", sf0001, out]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in jobs.department_profile(spark, sf0001).collect())
