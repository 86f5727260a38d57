"""Joins to small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.sizing import estimated_bytes

# Size, as Spark estimates it from the files behind the plan, up to which a dimension is broadcast
# (the same bound Spark uses for its own automatic broadcast joins).
MAX_BROADCAST_BYTES = 10 * 1024 * 1024


def checked_broadcast(dim: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``dim`` only when the planner's estimate proves it small.

    The estimate is an upper bound for scans, filters and projections and costs no job.
    A larger dimension gets no hint: adaptive execution still broadcasts it if it turns out
    small when the query runs, and shuffles it otherwise.
    """
    return F.broadcast(dim) if estimated_bytes(dim) <= max_bytes else dim


def join_inner_lookup(fact: DataFrame, dim: DataFrame, on, checked: bool = True) -> DataFrame:
    return fact.join(checked_broadcast(dim) if checked else dim, on, "inner")


def join_left_lookup(fact: DataFrame, dim: DataFrame, on, checked: bool = True) -> DataFrame:
    return fact.join(checked_broadcast(dim) if checked else dim, on, "left")


def join_roles(fact: DataFrame, dim: DataFrame, dim_key: str, roles: dict[str, str],
               columns: Sequence[str], how: str = "left") -> DataFrame:
    """Join one dimension once per role.

    ``roles`` maps a fact key column to a prefix; each dimension column ``c`` in
    ``columns`` arrives as ``{prefix}_{c}``.
    """
    small = checked_broadcast(dim)
    out = fact
    for fact_key, prefix in roles.items():
        renamed = small.select(
            F.col(dim_key).alias(f"__{prefix}_key"),
            *[F.col(c).alias(f"{prefix}_{c}") for c in columns],
        )
        out = out.join(renamed, out[fact_key] == renamed[f"__{prefix}_key"], how).drop(f"__{prefix}_key")
    return out


def join_with_default(fact: DataFrame, dim: DataFrame, key: str, dim_key: str, label: str,
                      null_key=0, default="Unknown", out: str | None = None) -> DataFrame:
    """NULL key becomes ``null_key`` before the join; no match gives ``default``."""
    out = out or label
    small = checked_broadcast(dim).select(F.col(dim_key).alias("__k"), F.col(label).alias("__label"))
    keyed = fact.withColumn(key, F.coalesce(F.col(key), F.lit(null_key).cast(fact.schema[key].dataType)))
    joined = keyed.join(small, keyed[key] == small["__k"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__label"), F.lit(default))).drop("__k", "__label")


def join_anti(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    return left.join(right, keys, "left_anti")
