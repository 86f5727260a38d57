"""Table writers over Parquet folders and the session catalog.

Parquet tables in the session catalog support no MERGE, UPDATE or DELETE, so
changes are written as whole partitions (dynamic partition overwrite) or as a
fresh copy. One writer per table is assumed; a multi-partition rewrite is not
atomic across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import day_of
from ridelake.operators.sizing import distribute_for_partitioned_write, small_scans
from ridelake.session import run_dir, session_setting
from ridelake.sinks.paths import remove_own_dir

# Trip ids are hexadecimal text, which this codec stores in about half the room that Spark's default takes.
STORED_CODEC = "zstd"
FILE = "file_number"


def materialize_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                      mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a Parquet table (replacing it by default) and return it read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing data."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Add rows; duplicates are left for later steps."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_repartitioned(df: DataFrame, path: str, n: int) -> None:
    """Overwrite a folder with ``n`` files of similar size.

    One task writes each file, however large. So that it need not fetch its rows from a shuffle, where they take
    several times their size on disk, all tasks first deal their rows in turn over ``n`` compressed folders.
    """
    spark, staged = df.sparkSession, run_dir(df.sparkSession, "dealt_rows")
    turn = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(n)).cast("int")
    dealt = df.withColumn(FILE, turn)
    with small_scans(spark):
        dealt.write.option("compression", STORED_CODEC).partitionBy(FILE).parquet(staged)
    rows = spark.read.schema(dealt.schema).parquet(staged)
    files = [rows.where(F.col(FILE) == i).drop(FILE).coalesce(1) for i in range(n)]
    with session_setting(spark, "spark.sql.unionOutputPartitioning", "false"):  # else the union of single tasks is one task
        reduce(DataFrame.unionAll, files).write.mode("overwrite").parquet(path)
    remove_own_dir(spark, staged)


def write_partitioned(df: DataFrame, path: str, ts: str, day_col: str = "pickup_date",
                      mode: str = "overwrite") -> None:
    """Daily partitions from a timestamp.

    Rows are shuffled by day first, so each task writes whole days instead of
    every task writing a small file into every day (see
    ``distribute_for_partitioned_write`` for how hot days are split).
    """
    dated = df.withColumn(day_col, day_of(ts))
    distribute_for_partitioned_write(dated, [day_col]).write.mode(mode).partitionBy(day_col).parquet(path)


def write_clustered(df: DataFrame, path: str, ts: str, cluster_by: Sequence[str],
                    day_col: str = "pickup_date", mode: str = "overwrite") -> None:
    """Daily partitions with rows sorted by ``cluster_by`` inside each file.

    Sorted files give tight min/max statistics per row group, so a filter on a
    clustering column skips row groups inside the chosen days.
    """
    dated = df.withColumn(day_col, day_of(ts))
    (distribute_for_partitioned_write(dated, [day_col]).sortWithinPartitions(day_col, *cluster_by)
     .write.mode(mode).partitionBy(day_col).parquet(path))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog namespace if it is absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def save_catalog_table(df: DataFrame, name: str, partition_by: Sequence[str] | None = None,
                       sort_by: Sequence[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Create or replace a catalog table from a query (the full refresh)."""
    data = df
    if partition_by:
        data = distribute_for_partitioned_write(data, partition_by)
    if sort_by:
        data = data.sortWithinPartitions(*(list(partition_by or []) + list(sort_by)))
    writer = data.write.mode(mode).format("parquet").option("compression", STORED_CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def truncate_insert(df: DataFrame, name: str) -> DataFrame:
    """Create the catalog table if absent, then empty and reload it, keeping its schema."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.limit(0).write.format("parquet").saveAsTable(name)
    target_cols = spark.table(name).columns
    df.select(*target_cols).write.insertInto(name, overwrite=True)
    return spark.table(name)


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 100_000,
               mode: str = "overwrite", properties: dict | None = None) -> None:
    """Replace a database table, inserting in batches; no index column is written."""
    (df.write.mode(mode).option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def replace_partitions(df: DataFrame, path: str, column: str, replaced: Sequence[str]) -> None:
    """Replace the partitions named in ``replaced`` by the rows of ``df``, which lie in them.

    A dynamic overwrite leaves alone what gets no rows, so each partition without new rows is
    overwritten with an empty file. ``df`` is read twice; pass a stored table.
    """
    filled = {str(r[0]) for r in df.select(F.col(column).cast("string")).distinct().collect()}
    overwrite_partitions(df, path, [column])
    for value in sorted(set(replaced) - filled):
        df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def file_stats_columns():
    """Columns describing the files behind a DataFrame, from the scan's metadata."""
    return [F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_size").alias("file_size")]
