"""The command-line runner lists and runs jobs."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from nutrilake import __main__ as cli


def test_lists_jobs(capsys):
    jobs = cli.available()
    assert {"weekly_nutrition_report", "run_weekly_batch", "stream_meal_dedup", "top_foods_per_goal"} <= set(jobs)
    assert not any(name.endswith("_stream") or name.startswith("_") for name in jobs)
    cli.main(["--list"])
    assert "goal_compliance_summary" in capsys.readouterr().out.split()


def test_runs_a_job(spark, sf0001, scratch):
    cli.main(["value_ranges", sf0001, "--out", f"{scratch}/ranges"])
    assert {r.measure for r in spark.read.parquet(f"{scratch}/ranges").collect()} == {
        "daily_calorie_target", "join_date", "log_date"}
    with pytest.raises(AnalysisException, match="(?i)exists"):           # results never replace a folder
        cli.main(["value_ranges", sf0001, "--out", f"{scratch}/ranges"])
