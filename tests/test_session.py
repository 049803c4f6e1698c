"""Job state goes under the application's checkpoint folder."""

from __future__ import annotations

from eventflow.session import run_folder, work_root


def test_run_folders_live_under_checkpoint_dir(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a.startswith(f"{root}/eventflow/job/") and b.startswith(f"{root}/eventflow/job/")
    assert a != b
