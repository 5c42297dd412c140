"""Session settings the library relies on and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Event times carry no zone and are read as UTC, so the session zone must be UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables and streaming checkpoints go below it, so they survive the loss
    of an executor. The setting belongs to the cluster; the library only reads it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


_CREATED: set[str] = set()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of one job."""
    path = f"{shared_dir(spark)}/ledgerwatch/{purpose}-{uuid.uuid4().hex[:12]}"
    _CREATED.add(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder made by :func:`new_work_dir` in this process. Any other path
    is left alone."""
    if path not in _CREATED:
        return
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    _CREATED.discard(path)
