"""The command line lists the jobs and runs one."""

from __future__ import annotations

import os

from eventflow import cli


def test_run_writes_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "daily")
    assert cli.main(["run", "daily_category_counts", "--tables", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_list_prints_names(capsys):
    assert cli.main(["list"]) == 0
    assert "clean_topic_pins" in capsys.readouterr().out.split()
