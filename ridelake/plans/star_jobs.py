"""Star-schema jobs over a folder of trip tables.

Each job takes ``(spark, root)``: ``root`` holds the raw tables as
``{root}/{name}.parquet``. Jobs that publish tables write them under a fresh
folder inside the cluster's shared checkpoint folder and return what they
read back. Reports read the stored star schema, which the first of them builds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import month_of
from ridelake.operators.aggregates import mean_of
from ridelake.plans import star
from ridelake.plans.star_schema import TESTED, StarSchema
from ridelake.quality.checks import assert_checks_pass, run_check_suites, run_checks, DataTest
from ridelake.quality.contract import contract_differences, enforce_contract
from ridelake.quality.model_tests import all_model_tests, fact_tests
from ridelake.session import run_dir
from ridelake.sinks.tables import materialize_table
from ridelake.sources import tables as T


def staged_green(spark: SparkSession, root: str) -> DataFrame:
    return star.stage_green(T.green(spark, root))


def staged_yellow(spark: SparkSession, root: str) -> DataFrame:
    return star.stage_yellow(T.yellow(spark, root))


def staged_fhv(spark: SparkSession, root: str) -> DataFrame:
    return star.stage_fhv(T.fhv(spark, root))


def unioned_trips(spark: SparkSession, root: str) -> DataFrame:
    return star.union_trips(staged_green(spark, root), staged_yellow(spark, root))


def cleaned_trips(spark: SparkSession, root: str) -> DataFrame:
    return star.clean_trips(unioned_trips(spark, root), T.payments(spark, root))


def zone_dimension(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_zones(T.zones(spark, root))


def trip_fact(spark: SparkSession, root: str, window: tuple | None = None) -> DataFrame:
    """The 27-column trip fact as a plan (not written)."""
    return star.build_fact(T.green(spark, root), T.yellow(spark, root),
                           T.payments(spark, root), T.zones(spark, root), window)


def dim_zones_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the zone seed, publish it as the zone dimension and test its key."""
    out = run_dir(spark, "dim_zones")
    seed = materialize_table(T.zones(spark, root), f"{out}/taxi_zone_lookup")
    dim = materialize_table(star.dim_zones(seed), f"{out}/dim_zones")
    assert_checks_pass(run_checks(dim, [DataTest("unique", "location_id"),
                                        DataTest("not_null", "location_id")]))
    return dim


def trip_fact_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Full build of the fact: contract-checked, written, and read back."""
    fact = enforce_contract(trip_fact(spark, root), star.FACT_CONTRACT)
    return materialize_table(fact, f"{run_dir(spark, 'fct_trips')}/fct_trips")


def dim_vendors_job(spark: SparkSession, root: str) -> DataFrame:
    return StarSchema(spark, root).relation("dim_vendors")


def monthly_zone_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and test the layers, then write and test the revenue mart."""
    out = run_dir(spark, "revenue_mart")
    fact = materialize_table(enforce_contract(trip_fact(spark, root), star.FACT_CONTRACT),
                             f"{out}/fct_trips")
    zones_dim = star.dim_zones(T.zones(spark, root))
    assert_checks_pass(run_checks(fact, fact_tests(fact, zones_dim)))
    mart = materialize_table(star.monthly_zone_revenue(fact), f"{out}/fct_monthly_zone_revenue")
    assert_checks_pass(run_checks(mart, [DataTest(
        "unique_combination", columns=["pickup_zone", "revenue_month", "service_type"])]))
    return mart


def fact_data_tests_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the fact, then run its nine declared tests on the stored table; the run fails
    if any test fails. The tests read the written fact instead of rebuilding it per test."""
    fact = materialize_table(trip_fact(spark, root), f"{run_dir(spark, 'fact_tests')}/fct_trips")
    return assert_checks_pass(run_checks(fact, fact_tests(fact, zone_dimension(spark, root))))


def all_model_data_tests_job(spark: SparkSession, root: str) -> DataFrame:
    """All 34 declared tests of the models and seeds on the stored relations. Reports failures without raising."""
    schema = StarSchema(spark, root)
    return run_check_suites(all_model_tests({model: schema.relation(name) for model, name in TESTED.items()}))


def fact_contract_check_job(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Differences between the stored fact's columns and the 27 declared; a fact that has any is not written at all."""
    return contract_differences(spark, StarSchema(spark, root, database).relation("trip_fact"), star.FACT_CONTRACT)


def fact_mart_reconciliation(fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Per service and month: fact counts and totals next to the mart's sums."""
    f = (fact.groupBy("service_type", month_of("pickup_datetime").alias("revenue_month"))
         .agg(F.count(F.lit(1)).alias("fact_trips"),
              F.sum("total_amount").cast("decimal(28,3)").alias("fact_total")))
    m = (mart.groupBy("service_type", "revenue_month")
         .agg(F.sum("total_monthly_trips").cast("bigint").alias("mart_trips"),
              F.sum("revenue_monthly_total_amount").cast("decimal(28,3)").alias("mart_total")))
    j = f.join(m, ["service_type", "revenue_month"], "left")
    matches = (F.coalesce(F.col("fact_trips") == F.col("mart_trips"), F.lit(False))
               & F.col("fact_total").eqNullSafe(F.col("mart_total")))
    return j.select("service_type", "revenue_month", "fact_trips", "mart_trips", "fact_total",
                    "mart_total", matches.alias("matches"))


def fact_mart_reconciliation_job(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """The stored fact against the stored mart, so that a mart left behind by its fact shows."""
    schema = StarSchema(spark, root, database)
    return fact_mart_reconciliation(schema.relation("trip_fact"), schema.relation("monthly_zone_revenue"))


def zone_pair_trip_stats(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per service and borough pair."""
    return fact.groupBy("service_type", "pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast("decimal(28,3)").alias("revenue"),
        mean_of("trip_duration_minutes").alias("avg_duration_minutes"),
    )


def zone_pair_trip_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return zone_pair_trip_stats(StarSchema(spark, root).relation("trip_fact"))


def payment_mix_by_month(fact: DataFrame) -> DataFrame:
    """Share of trips per payment description within each service and pickup month.

    The per-month total comes from a second, much smaller aggregate joined back,
    not from a window over all rows of a month.
    """
    counts = (fact.groupBy("service_type", month_of("pickup_datetime").alias("pickup_month"),
                           "payment_type_description")
              .agg(F.count(F.lit(1)).alias("trips")))
    totals = counts.groupBy("service_type", "pickup_month").agg(F.sum("trips").alias("__all"))
    return (counts.join(totals, ["service_type", "pickup_month"])
            .withColumn("share", F.col("trips").cast("double") / F.col("__all").cast("double"))
            .drop("__all"))


def payment_mix_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_mix_by_month(StarSchema(spark, root).relation("trip_fact"))


def top_revenue_zones(mart: DataFrame, service: str = "Green", year: int = 2024,
                      k: int = 3) -> DataFrame:
    """The k zones with the highest revenue of one service in one year."""
    sums = (mart.where((F.col("service_type") == service) & (F.year("revenue_month") == year))
            .groupBy("pickup_zone")
            .agg(F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("revenue_total")))
    return sums.orderBy(F.col("revenue_total").desc_nulls_last(), F.col("pickup_zone").asc()).limit(k)


def top_revenue_zones_job(spark: SparkSession, root: str, service: str = "Green",
                          year: int = 2024, k: int = 3) -> DataFrame:
    return top_revenue_zones(StarSchema(spark, root).relation("monthly_zone_revenue"), service, year, k)


def monthly_trip_total(mart: DataFrame, service: str = "Green", year: int = 2023,
                       month: int = 10) -> DataFrame:
    """Trips of one service in one month, summed from the mart; 0 if none."""
    sel = mart.where((F.col("service_type") == service) & (F.year("revenue_month") == year)
                     & (F.month("revenue_month") == month))
    return sel.agg(F.coalesce(F.sum("total_monthly_trips"), F.lit(0)).cast("bigint").alias("trip_total"))


def monthly_trip_total_job(spark: SparkSession, root: str, service: str = "Green",
                           year: int = 2023, month: int = 10) -> DataFrame:
    return monthly_trip_total(StarSchema(spark, root).relation("monthly_zone_revenue"), service, year, month)


def vendor_monthly_kpis(fact: DataFrame) -> DataFrame:
    """Per vendor and pickup month: trips, revenue, fare per mile over trips with a positive
    distance, and the share of trips paid by card (payment code 1)."""
    positive = F.col("trip_distance") > 0
    return (fact.groupBy("vendor_id", month_of("pickup_datetime").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").cast("decimal(28,3)").alias("revenue"),
                 F.try_divide(F.sum(F.when(positive, F.col("fare_amount"))).cast("double"),
                              F.sum(F.when(positive, F.col("trip_distance"))).cast("double")).alias("fare_per_mile"),
                 (F.count_if(F.col("payment_type") == 1).cast("double") / F.count(F.lit(1))).alias("card_share")))


def vendor_monthly_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return vendor_monthly_kpis(StarSchema(spark, root).relation("trip_fact"))


def hot_zone_hourly_profile(fact: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone name ('Unknown Zone' when missing) and hour of day."""
    return (fact.groupBy(F.coalesce(F.col("pickup_zone"), F.lit(star.UNKNOWN_ZONE)).alias("pickup_zone"),
                         F.hour("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast("decimal(28,3)").alias("revenue")))


def hot_zone_hourly_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return hot_zone_hourly_profile(StarSchema(spark, root).relation("trip_fact"))
