"""Catalog tables partitioned by month, changed one month at a time.

The catalog holds the columns, so a column added later needs no look into the
files: older ones simply read NULL. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.functions.time import month_of
from ridelake.operators.sizing import distribute_for_partitioned_write
from ridelake.sinks.paths import partition_values, path_exists, remove_own_dir
from ridelake.sinks.tables import STORED_CODEC, replace_partitions

NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


class MonthlyTable:
    """The Parquet table ``name`` at ``path``, partitioned by the month of its column ``ts``."""

    def __init__(self, spark: SparkSession, name: str, path: str, ts: str = "pickup_datetime", month: str = "month_part"):
        self.spark, self.name, self.path, self.ts, self.month = spark, name, path, ts, month

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name) and path_exists(self.spark, self.path)

    def read(self, months: Iterable[dt.date] | None = None) -> DataFrame:
        """The stored rows, or those of some months; only their folders are read."""
        rows = self.spark.table(self.name)
        if months is not None:
            rows = rows.where(F.col(self.month).isin(list(months)))
        return rows.drop(self.month)

    def create(self, rows: DataFrame, finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Store ``rows`` as the whole table.

        ``finish`` adds columns after the rows have been brought together by month, so that they are not
        moved between tasks. It must keep ``ts`` and every row.
        """
        placed = self._distributed(rows)
        if finish:
            placed = finish(placed.drop(self.month)).withColumn(self.month, month_of(self.ts))
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        (placed.write.mode("overwrite").option("compression", STORED_CODEC).partitionBy(self.month)
         .option("path", self.path).saveAsTable(self.name))

    def append(self, rows: DataFrame) -> None:
        """Add rows; no stored file is touched."""
        self._add_columns(rows.schema)
        self._distributed(rows).write.mode("append").partitionBy(self.month).parquet(self.path)
        self._refresh()

    def replace(self, rows: DataFrame, months: Iterable[dt.date]) -> None:
        """Put ``rows``, all of them picked up in ``months``, in place of what these months hold. Others stay as stored."""
        self._add_columns(rows.schema)
        staged = f"{self.path}__staged-{uuid.uuid4().hex[:12]}"
        self._distributed(rows).write.parquet(staged)
        stored = {v for v in partition_values(self.spark, self.path, self.month)} & {str(m) for m in months}
        replace_partitions(self.spark.read.parquet(staged), self.path, self.month, sorted(stored))
        remove_own_dir(self.spark, staged)
        self._refresh()

    def latest(self) -> dt.datetime | None:
        """The largest ``ts``, read from the newest month that holds rows."""
        months = sorted((v for v in partition_values(self.spark, self.path, self.month) if v != NO_MONTH), reverse=True)
        for month in months:
            found = self.read([dt.date.fromisoformat(month)]).agg(F.max(self.ts)).first()[0]
            if found is not None:
                return found
        return None

    def _distributed(self, rows: DataFrame) -> DataFrame:
        return distribute_for_partitioned_write(rows.withColumn(self.month, month_of(self.ts)), [self.month])

    def _add_columns(self, schema: StructType) -> None:
        known = {c.lower() for c in self.spark.table(self.name).columns}
        new = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name.lower() not in known]
        if new:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(new)})")

    def _refresh(self) -> None:
        self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)
