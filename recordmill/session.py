"""Where jobs keep intermediate and published data, and how their Python code reaches
the executors.

Jobs never pick a machine-local folder on a cluster. They read the shared folder that
the cluster names in ``spark.checkpoint.dir`` (or the SparkContext checkpoint
directory) and write their snapshots and progress below it. Only a local-mode
session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises on a cluster if none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (for example on HDFS or S3); "
                "jobs write snapshots and progress there"
            )
        path = tempfile.mkdtemp(prefix="recordmill-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() use the shared folder and return it."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Add this package to the Python workers' path, once per SparkContext.

    Steps that run Python inside tasks (the change replay and the binary decoders)
    call this, so they work however the job was launched; with ``--py-files`` it
    only adds a second copy of the same code.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="recordmill-pkg-"), "recordmill.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
