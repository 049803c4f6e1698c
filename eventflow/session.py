"""Where jobs keep checkpoints, progress and intermediate tables.

Everything a job writes for itself goes under the folder the cluster names in
``spark.checkpoint.dir`` (a shared, fault-tolerant location on a cluster).
Only a local session may leave it unset; a private temporary folder is then
created and registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this application.

    Raises ValueError on a cluster that names none: a folder of one machine
    would not be seen by the others."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventflow-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{work_root(spark)}/eventflow/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers of the application, once, so
    that functions run there can import it however the job was submitted."""
    sc = spark.sparkContext
    if sc.applicationId not in _shipped:
        package = os.path.dirname(os.path.abspath(__file__))
        root, name = os.path.split(package)
        archive = os.path.join(tempfile.mkdtemp(prefix=f"{name}-package-"), name)
        sc.addPyFile(shutil.make_archive(archive, "zip", root, name))
        _shipped.add(sc.applicationId)
