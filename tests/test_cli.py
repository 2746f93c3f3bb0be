"""The command line runs a job by name and signals a failing quality run."""

from __future__ import annotations

from earshot.__main__ import available_jobs, main


def test_every_job_is_offered():
    names = available_jobs()
    assert {"build_marts", "top_episodes_past_7_days", "run_quality_checks", "stream_clean_events"} <= set(names)


def test_runs_a_job_and_writes_its_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "mix")
    assert main(["event_type_mix", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 4


def test_failing_quality_run_exits_non_zero(sf0001):
    assert main(["run_quality_checks", sf0001]) == 1
