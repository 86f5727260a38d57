"""The star schema as stored relations, each made from the stored ones before it.

Seeds and tables are written to the catalog; staging is a view over the raw
files and stores nothing. The trip fact and the revenue mart are stored by month,
so that a late or corrected file rewrites only the months it touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import month_of
from ridelake.operators.filters import _ts
from ridelake.operators.ordering import union_all
from ridelake.operators.sizing import small_scans
from ridelake.plans import star
from ridelake.plans.store import TripStore
from ridelake.quality.checks import run_check_suites
from ridelake.quality.contract import enforce_contract
from ridelake.quality.model_tests import all_model_tests
from ridelake.sinks.monthly import MonthlyTable
from ridelake.sinks.tables import materialize_view
from ridelake.sources import tables as T

# Kind and order of the relations.
KINDS = {
    "taxi_zones": "seed", "payment_types": "seed",
    "stage_green_trips": "view", "stage_yellow_trips": "view", "stage_fhv_trips": "view",
    "union_trips": "table", "clean_trips": "table", "dim_zones": "table",
    "trip_fact": "incremental", "dim_vendors": "table", "monthly_zone_revenue": "table",
}
# The relations that the declared tests run on, by the tests' own names.
TESTED = {"stg_green": "stage_green_trips", "stg_yellow": "stage_yellow_trips", "stg_fhv": "stage_fhv_trips", "int_trips": "clean_trips",
          "dim_zones": "dim_zones", "dim_vendors": "dim_vendors", "fct_trips": "trip_fact",
          "fct_monthly_zone_revenue": "monthly_zone_revenue", "payment_lookup": "payment_types"}


class StarSchema(TripStore):
    """Stored relations of the star schema; asking for one builds what is still missing below it."""

    def relation(self, name: str) -> DataFrame:
        spark, root, get = self.spark, self.root, self.relation
        if KINDS[name] == "view":
            view = f"{self.database}_{name}"
            if spark.catalog.tableExists(view):
                return spark.table(view)
            stage = {"stage_green_trips": lambda: star.stage_green(T.green(spark, root)),
                     "stage_yellow_trips": lambda: star.stage_yellow(T.yellow(spark, root)),
                     "stage_fhv_trips": lambda: star.stage_fhv(T.fhv(spark, root))}[name]
            return materialize_view(stage(), view)
        if name == "trip_fact":
            return self.fact().read()
        if name == "monthly_zone_revenue":
            return self.mart().read()
        with small_scans(spark):
            return self.table(name, {
                "taxi_zones": lambda: T.zones(spark, root), "payment_types": lambda: T.payments(spark, root),
                "union_trips": lambda: star.union_trips(get("stage_green_trips"), get("stage_yellow_trips")),
                "clean_trips": lambda: star.clean_trips(get("union_trips"), get("payment_types")),
                "dim_zones": lambda: star.dim_zones(get("taxi_zones")),
                "dim_vendors": lambda: star.dim_vendors(get("trip_fact"))}[name])

    def fact(self) -> MonthlyTable:
        """The stored trip fact. Output whose columns differ from the declared ones is refused."""
        table = self.monthly("trip_fact")
        if not table.exists():
            zones = self.relation("dim_zones")
            # A trip's id follows from its key. It takes over a third of a row's room in a shuffle, so it is made again afterwards.
            table.create(self.relation("clean_trips").drop("trip_id"),
                         lambda trips: enforce_contract(star.fact_trips(star.with_trip_id(trips), zones), star.FACT_CONTRACT))
        return table

    def mart(self) -> MonthlyTable:
        """The stored revenue mart, made from the stored fact."""
        table = self.monthly("monthly_zone_revenue", "revenue_month")
        if not table.exists():
            table.create(star.monthly_zone_revenue(self.relation("trip_fact")))
        return table


def build_star_schema(schema: StarSchema) -> DataFrame:
    """Build all relations, run the declared tests on them as stored, and count their rows.

    The test results are stored beside the relations as ``data_tests``. A second call adds to the fact
    only what is newer than its latest trip, and leaves the other relations as they are.
    """
    stored = schema.monthly("trip_fact").exists()
    relations = {name: schema.relation(name) for name in KINDS}
    if stored:
        load_newer(schema.fact(), star.fact_trips(relations["clean_trips"], relations["dim_zones"]))
    schema.table("data_tests", lambda: run_check_suites(all_model_tests({model: relations[name] for model, name in TESTED.items()})))
    return union_all([relations[name].agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("relation"), F.lit(kind).alias("kind"), "row_count") for name, kind in KINDS.items()])


def star_schema_build_job(spark: SparkSession, root: str) -> DataFrame:
    return build_star_schema(StarSchema(spark, root))


# Changing the stored fact -----------------------------------------------------------------

def load_newer(fact: MonthlyTable, trips: DataFrame, lookback: dt.timedelta | None = None, key: str = "trip_id") -> None:
    """Take trips picked up after the fact's latest pickup; columns it lacks are added, stored trips reading NULL.

    A trip's id contains its pickup time, so none of these trips can be stored already and they are
    simply appended. With ``lookback``, trips up to that much older are taken too: they replace stored
    trips of the same id, in the months they fall in. An absent fact takes everything.
    """
    if not fact.exists():
        fact.create(trips)
        return
    high = fact.latest()
    if high is None or not lookback:
        fact.append(trips if high is None else trips.where(F.col(fact.ts) > _ts(high)))
        return
    taken = trips.where(F.col(fact.ts) > _ts(high - lookback))
    months = months_of(taken, fact.ts)
    kept = fact.read(months).join(taken.select(key), key, "left_anti")
    fact.replace(kept.unionByName(taken, allowMissingColumns=True), months)


def months_of(rows: DataFrame, ts: str) -> list[dt.date]:
    """The months in which ``rows`` fall."""
    return sorted(r[0] for r in rows.select(month_of(ts).alias("month")).distinct().collect() if r[0] is not None)


def in_months(ts: str, months: Sequence[dt.date]) -> Column:
    """Whether a time falls in one of ``months``, as ranges on the time itself, so that a scan can skip the rest."""
    found = F.lit(False)
    spans = []
    for month in sorted(months):
        after = dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)
        if spans and spans[-1][1] == month:
            spans[-1][1] = after
        else:
            spans.append([month, after])
    for first, after in spans:
        found = found | ((F.col(ts) >= _ts(first)) & (F.col(ts) < _ts(after)))
    return found


def rebuild_months(fact: MonthlyTable, build: Callable[[Callable[[str], Column]], DataFrame], months: Sequence[dt.date]) -> None:
    """Make some months of the fact anew from all rows picked up in them, whichever file brought them.

    ``build`` gives the fact of the raw trips whose pickup column passes the given test.
    """
    if months:
        fact.replace(build(lambda ts: in_months(ts, months)), months)
