"""First row per key, sorts, top-k and unions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_first(df: DataFrame, keys: Sequence[str], order_key: Column, deterministic: bool = True) -> DataFrame:
    """Keep the row with the smallest ``order_key`` per key.

    Implemented as ``min_by`` in a grouped aggregate, which Spark runs partially
    on each partition before the shuffle: a key holding a large share of the
    rows still moves one row per partition. ``order_key`` should be one
    orderable scalar (see ``timestamp_order_key``). Rows that tie on it are
    ordered by a 64-bit hash of their other columns, so reruns and incremental
    builds keep the same row.
    """
    cols = df.columns
    others = [c for c in cols if c not in keys]
    ordering = F.struct(order_key, F.xxhash64(*others)) if deterministic else order_key
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*others), ordering).alias("__first"))
    return first.select(*[F.col(k) if k in keys else F.col(f"__first.{k}").alias(k) for k in cols])


def timestamp_order_key(c, nulls_last: bool = True) -> Column:
    """A long that orders a timestamp ascending, NULLs last (or first)."""
    col = F.col(c) if isinstance(c, str) else c
    micros = F.unix_micros(col.cast("timestamp"))
    edge = F.lit(9223372036854775807 if nulls_last else -9223372036854775808)
    return F.when(col.isNull(), edge).otherwise(micros)


def preview(df: DataFrame, n: int) -> DataFrame:
    return df.limit(n)


def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    return df.orderBy(*keys)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """First k rows of an ordering (planned as TakeOrderedAndProject: no global sort)."""
    return df.orderBy(*order_by).limit(k)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Bag union that fills columns missing from an input with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
