"""Session helpers: time zone and the shared work folder.

Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system such as HDFS or an object store),
so every executor can read what another wrote and lineage can be cut safely.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Trip times carry no zone; all event-time arithmetic is done in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change a setting for the jobs that run inside."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job tables"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    return f"{shared_dir(spark)}/ridelake/{name}-{uuid.uuid4().hex[:12]}"


def set_checkpoint_dir_if_unset(spark: SparkSession, path: str) -> None:
    """Name a checkpoint folder only where the cluster has not named one."""
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
