"""Relations derived from a folder of raw tables, stored once and read by every later job."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import ensure_utc, run_dir
from ridelake.sinks.monthly import MonthlyTable
from ridelake.sinks.paths import folder_state, path_exists
from ridelake.sinks.tables import ensure_database, save_catalog_table
from ridelake.sources import tables as T


class TripStore:
    """A catalog database for the relations made from the raw tables under ``root``.

    It is named after the state of the raw files. A new or changed file thus leads to a new, empty
    database, and nothing stored from older files is read. ``database`` names another one instead.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        ensure_utc(spark)
        self.spark, self.root = spark, root
        if database is None:
            state = "\n\n".join(folder_state(spark, T.table_path(root, t)) for t in sorted(T.TABLE_SCHEMAS))
            database = f"trips_{hashlib.md5(f'{root} {state}'.encode()).hexdigest()[:12]}"
        self.database = database
        if not spark.catalog.databaseExists(database):
            ensure_database(spark, database, f"{run_dir(spark, 'trip_store')}/{database}.db")
        self.location = spark.catalog.getDatabase(database).locationUri.rstrip("/")

    def name(self, relation: str) -> str:
        return f"{self.database}.{relation}"

    def has(self, relation: str) -> bool:
        return self.spark.catalog.tableExists(self.name(relation)) and path_exists(self.spark, f"{self.location}/{relation}")

    def table(self, relation: str, build: Callable[[], DataFrame], partition_by: Sequence[str] | None = None,
              sort_by: Sequence[str] | None = None) -> DataFrame:
        """The stored relation; ``build`` gives its rows if nothing has stored it yet."""
        if not self.has(relation):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(relation)}")
            save_catalog_table(build(), self.name(relation), partition_by, sort_by)
        return self.spark.table(self.name(relation))

    def monthly(self, relation: str, ts: str = "pickup_datetime") -> MonthlyTable:
        """A relation that is stored by month and changed in place."""
        return MonthlyTable(self.spark, self.name(relation), f"{self.location}/{relation}", ts)
