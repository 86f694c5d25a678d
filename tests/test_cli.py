"""The command line: job listing, a job run written to a folder, and SQL."""

from __future__ import annotations

import os
import tempfile

from wager_analytics.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert {"top_games_by_revenue", "check_references", "windowed_revenue", "publish_dataset"} <= names


def test_run_and_sql(spark, small_root, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["run", "betting_summary", small_root, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["sql", small_root, "SELECT count(*) AS n FROM bets"]) == 0
    assert "n" in capsys.readouterr().out
