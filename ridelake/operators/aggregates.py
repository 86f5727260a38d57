"""Aggregations. All use partial (map-side) aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def count_distinct_values(df: DataFrame, c: str, name: str = "distinct_count") -> DataFrame:
    """Exact distinct count of non-NULL values.

    Expressed as distinct-then-count so the distinct step is a partial hash
    aggregate on every partition, shuffling at most one row per value.
    """
    return df.select(c).where(F.col(c).isNotNull()).distinct().agg(F.count(F.lit(1)).alias(name))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values or tuples; NULL counts as a value."""
    return df.select(*cols).distinct()


def value_range(df: DataFrame, c: str) -> DataFrame:
    return df.agg(F.min(c).alias("min_value"), F.max(c).alias("max_value"))


def group_aggregate(df: DataFrame, keys: Sequence, measures: Sequence[Column]) -> DataFrame:
    return df.groupBy(*keys).agg(*measures)


def conditional_share(predicate: Column, percent: bool = True, scale: int | None = 2) -> Column:
    """Share of rows matching ``predicate``: as a percentage to ``scale`` places, or a fraction."""
    share = F.try_divide(F.count_if(predicate).cast("double"), F.count(F.lit(1)).cast("double"))
    if percent:
        share = share * F.lit(100.0)
    return F.round(share, scale) if scale is not None else share


def rounded_total(c, scale: int = 2) -> Column:
    """Sum of a money column, summed exactly as decimal and rounded."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(F.sum(col.cast("decimal(18,3)")), scale).cast("double")


def mean_of(c) -> Column:
    """Sum of non-NULL values over their count, as a double; NULL if none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))
