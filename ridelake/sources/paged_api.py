"""Paged JSON ride APIs: numbered pages, no total, the first empty or missing page ends the read.

Two entry points:

- ``pages_until_end`` / ``records_from_pages`` work on pages already landed as a
  table of (page, body): the end of the sequence is found with set operations,
  and bodies are parsed on the executors.
- ``PagedJsonDataSource`` is a Python data source for a live API: it finds the
  end by doubling and bisecting (assuming non-empty pages are contiguous), then
  plans one input partition per range of pages, fetched on the executors.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from ridelake.functions.time import parse_timestamp

# Fields of one ride record as the API sends them.
RIDE_RECORD_SCHEMA = StructType([
    StructField("vendor_name", StringType()),
    StructField("Trip_Pickup_DateTime", StringType()),
    StructField("Trip_Dropoff_DateTime", StringType()),
    StructField("Passenger_Count", LongType()),
    StructField("Trip_Distance", DoubleType()),
    StructField("Start_Lon", DoubleType()),
    StructField("Start_Lat", DoubleType()),
    StructField("Rate_Code", StringType()),
    StructField("store_and_forward", StringType()),
    StructField("End_Lon", DoubleType()),
    StructField("End_Lat", DoubleType()),
    StructField("Payment_Type", StringType()),
    StructField("Fare_Amt", DoubleType()),
    StructField("surcharge", DoubleType()),
    StructField("mta_tax", DoubleType()),
    StructField("Tip_Amt", DoubleType()),
    StructField("Tolls_Amt", DoubleType()),
    StructField("Total_Amt", DoubleType()),
])
TIME_FIELDS = {"Trip_Pickup_DateTime", "Trip_Dropoff_DateTime"}


def snake_case(name: str) -> str:
    """'Trip_Pickup_DateTime' -> 'trip_pickup_date_time', 'Tip_Amt' -> 'tip_amt'."""
    parts = []
    for part in name.split("_"):
        parts.extend(re.findall(r"[A-Z]+(?=[A-Z][a-z])|[A-Z]?[a-z0-9]+|[A-Z]+", part) or [part])
    return "_".join(p.lower() for p in parts if p)


def _is_empty_body(body) -> F.Column:
    return F.regexp_replace(F.coalesce(body, F.lit("")), r"\s", "") == "[]"


def pages_until_end(pages: DataFrame, first: int = 1) -> DataFrame:
    """Pages from ``first`` up to (not including) the first empty or missing page.

    The first missing page is the smallest number from ``first`` on that is not
    present: the smallest of ``first`` and every present page + 1 that is itself
    absent (an anti join). The first empty page is a minimum over the empties.
    Both are one-row aggregates; only the end page number reaches the driver.
    """
    present = pages.where(F.col("page") >= first).select("page")
    candidates = present.select((F.col("page") + 1).alias("page")).unionByName(
        pages.sparkSession.range(first, first + 1).select(F.col("id").alias("page")))
    missing = candidates.join(present, "page", "left_anti").agg(F.min("page").alias("end"))
    empty = pages.where((F.col("page") >= first) & _is_empty_body(F.col("body"))) \
        .agg(F.min("page").alias("end"))
    end = missing.unionByName(empty).agg(F.min("end").alias("end")).first()[0]
    return pages.where((F.col("page") >= first) & (F.col("page") < F.lit(end)))


def records_from_pages(pages: DataFrame, record_schema: StructType = RIDE_RECORD_SCHEMA,
                       drop_all_null: bool = True) -> DataFrame:
    """One row per record in the pages' JSON arrays, fields renamed to lower snake case.

    Time fields are parsed from 'yyyy-MM-dd HH:mm:ss'. Fields NULL in every
    record give no column (found with one aggregate of non-NULL counts).
    """
    recs = pages.select(F.explode(F.from_json("body", ArrayType(record_schema))).alias("r")).select("r.*")
    cols = []
    for f in record_schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in TIME_FIELDS:
            c = parse_timestamp(c, exact=False)
        cols.append(c.alias(snake_case(f.name)))
    out = recs.select(*cols)
    if drop_all_null:
        counts = out.agg(*[F.count(F.col(c)).alias(c) for c in out.columns]).first().asDict()
        out = out.select(*[c for c in out.columns if counts[c] > 0])
    return out


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not one whole JSON array, such as one cut off midway, with the length of the body.

    Their records cannot be trusted to be complete and should be asked for again. The JSON reader stops at the end of a value;
    inside brackets it must read on, so trailing text shows.
    """
    alone = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<string>")
    whole = F.coalesce((F.size(alone) == 1) & F.startswith(F.get(alone, F.lit(0)), F.lit("[")), F.lit(False))
    return pages.where(~whole).select("page", F.length("body").alias("body_length"))


def ride_summary(rides: DataFrame) -> DataFrame:
    """First and last pickup, percentage paid exactly 'Credit', total tips, in one aggregate."""
    return rides.agg(
        F.min("trip_pickup_date_time").alias("start_date"),
        F.max("trip_pickup_date_time").alias("end_date"),
        F.round(F.try_divide(F.count_if(F.col("payment_type") == "Credit").cast("double") * 100.0,
                             F.count(F.lit(1)).cast("double")), 2).alias("credit_card_pct"),
        F.round(F.sum(F.col("tip_amt").cast("decimal(18,3)")), 2).cast("double").alias("total_tips"),
    )


# A live paged API as a Python data source -------------------------------------------------

def find_last_page(fetch: Callable[[int], list], first: int = 1) -> int:
    """Largest page number with records, or ``first - 1`` if the first page is empty.

    Doubles until an empty page, then bisects; O(log n) fetches on the driver.
    """
    if not fetch(first):
        return first - 1
    lo, hi = first, first + 1
    while fetch(hi):
        lo, hi = hi, first + 2 * (hi - first) + 1
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if fetch(mid):
            lo = mid
        else:
            hi = mid
    return lo


try:
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class PageRange(InputPartition):
        def __init__(self, start: int, end: int):
            self.start, self.end = start, end

    class _PagedReader(DataSourceReader):
        def __init__(self, fetch, first: int, pages_per_partition: int):
            self.fetch, self.first, self.per = fetch, first, pages_per_partition

        def partitions(self):
            last = find_last_page(self.fetch, self.first)
            return [PageRange(s, min(s + self.per - 1, last)) for s in range(self.first, last + 1, self.per)]

        def read(self, partition):
            for page in range(partition.start, partition.end + 1):
                records = self.fetch(page)
                if not records:
                    return
                yield (page, json.dumps(records))

    class PagedJsonDataSource(DataSource):
        """``spark.read.format('paged_json').option('fetch', <module:function>)``.

        The fetch function maps a page number to a list of records (empty when
        the sequence has ended) and is called on executors.
        """

        @classmethod
        def name(cls):
            return "paged_json"

        def schema(self):
            return "page bigint, body string"

        def reader(self, schema):
            import importlib
            module, func = self.options["fetch"].split(":")
            fetch = getattr(importlib.import_module(module), func)
            return _PagedReader(fetch, int(self.options.get("first", 1)),
                                int(self.options.get("pages_per_partition", 8)))

    def scan_paged_json(spark: SparkSession, fetch_ref: str, first: int = 1,
                        pages_per_partition: int = 8) -> DataFrame:
        """Pages of a live API as (page, body) rows; ``fetch_ref`` is 'module:function'."""
        spark.dataSource.register(PagedJsonDataSource)
        return (spark.read.format("paged_json").option("fetch", fetch_ref).option("first", first)
                .option("pages_per_partition", pages_per_partition).load())
except ImportError:  # Spark without Python data sources
    PagedJsonDataSource = None
    scan_paged_json = None
