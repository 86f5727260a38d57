"""Small file-system helpers for path-based tables (Hadoop file system API, any scheme)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (e.g. a staging table)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_parquet_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of one partition column present under a partitioned table's folder."""
    prefix = f"{column}="
    return [d[len(prefix):] for d in child_dirs(spark, path) if d.startswith(prefix)]


def folder_state(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the files directly under ``path`` (or of the file itself); '' if it is absent.

    Two equal states mean that the same files are there.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return ""
    return "\n".join(sorted(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(p)))
