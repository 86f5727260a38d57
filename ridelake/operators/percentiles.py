"""Exact percentiles of groups of any size, without sorting a whole group anywhere."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.session import run_dir

# Ranges per factor of e in the first step, and equal ranges within one of those in the second.
RANGES_PER_E = 16
SUBRANGES = 1024


def _narrowed(values: DataFrame, wanted: DataFrame, part: Column) -> tuple[DataFrame, DataFrame]:
    """Find the range that holds each wanted rank, and keep the values of these ranges alone.

    ``values`` has a row per group and distinct value ``x`` with its count, ``wanted`` a rank within a
    group. Both come back with the range as part of the group.
    """
    ranged = values.withColumn("part", part)
    counts = ranged.groupBy("group", "part").agg(F.sum("n").alias("inside"), F.min("x").alias("low"), F.max("x").alias("high"))
    before = F.sum("inside").over(Window.partitionBy("group").orderBy("part")) - F.col("inside")
    held = (wanted.drop("low", "high").join(counts.withColumn("before", before), "group")
            .where((F.col("before") <= F.col("rank")) & (F.col("rank") < F.col("before") + F.col("inside"))))
    inner = F.struct("group", "part").alias("group")
    wanted = held.select(inner, *[c for c in wanted.columns if c not in ("group", "rank", "low", "high")],
                         (F.col("rank") - F.col("before")).alias("rank"), "low", "high")
    kept = wanted.select("group", F.col("low").alias("from"), F.col("high").alias("to")).distinct()
    return ranged.select(inner, "x", "n").join(kept, "group"), wanted


def exact_percentiles(rows: DataFrame, keys: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """Per group its keys, ``n`` and ``percentiles``: for each share p the value at position p * (n - 1).

    Positions count from 0 in ascending order; between two values it interpolates. NULL values are left
    out. Values are counted by range, first on a logarithmic scale and then evenly within the range that
    holds the rank, so only a small part of a group is ever put in order.
    """
    spark = rows.sparkSession
    group = F.struct(*keys) if keys else F.struct(F.lit(0).alias("all"))
    path = run_dir(spark, "value_counts")
    (rows.select(group.alias("group"), F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
     .groupBy("group", "x").agg(F.count(F.lit(1)).alias("n")).write.parquet(path))
    values = spark.read.parquet(path)
    place = F.lit([float(s) for s in shares])
    sizes = values.groupBy("group").agg(F.sum("n").alias("size"))
    wanted = sizes.select("group", F.col("group").alias("of"), "size", F.posexplode(F.transform(place, lambda p: p * (F.col("size") - 1))).alias("i", "at"))
    wanted = wanted.select("group", "of", "size", "i", "at", F.explode(F.array_distinct(F.array(F.floor("at"), F.ceil("at")))).alias("rank"))

    scale = F.floor(F.signum("x") * F.log1p(F.abs(F.col("x")) * 1e6) * RANGES_PER_E)
    values, wanted = _narrowed(values, wanted, scale)
    width = F.col("to") - F.col("from")
    values, wanted = _narrowed(values, wanted, F.when(width > 0, F.floor((F.col("x") - F.col("from")) / width * SUBRANGES)).otherwise(0))
    _, wanted = _narrowed(values, wanted, F.col("x"))

    low, high, share = F.min("low"), F.max("low"), F.first("at") - F.floor(F.first("at"))
    each = wanted.groupBy("of", "size", "i").agg((low + (high - low) * share).alias("value"))
    found = each.groupBy("of", "size").agg(F.array_sort(F.collect_list(F.struct("i", "value"))).alias("found"))
    return found.select(*[F.col(f"of.{k}").alias(k) for k in keys], F.col("size").alias("n"), F.col("found.value").alias("percentiles"))
