"""The command line: job lookup and option passing."""

from __future__ import annotations

import os

from dockflow.__main__ import available_jobs, job_kwargs, main, parse_args


def test_every_job_is_listed():
    names = available_jobs()
    for name in ("station_overview", "station_activity", "map_page", "ingest_feed", "compact_store"):
        assert name in names


def test_only_accepted_options_are_passed():
    jobs = available_jobs()
    args = parse_args(["station_activity", "/data", "--llid", "5", "--llid", "7", "--hours", "3",
                       "--start", "2024-03-01 00:00"])
    assert job_kwargs(jobs["station_activity"], args) == {"llids": [5, 7], "start": "2024-03-01 00:00"}
    assert job_kwargs(jobs["station_overview"], args) == {"hours": 3.0}


def test_runs_a_job_and_writes_it(spark, data_dir, scratch):
    out = os.path.join(scratch, "overview")
    assert main(["rank_by_activity", f"{data_dir}/sf0.001", "--hours", "24", "--format", "json", "--out", out]) == 0
    assert spark.read.json(out).count() >= 0
    assert main(["no_such_job", "x"]) == 2
