"""Incremental and idempotent loads as pure functions that return DataFrames.

The caller writes the result; see ``ridelake.plans.loads`` for the jobs that
stage, merge and publish.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.filters import _ts


class DuplicateKeyError(ValueError):
    """An upsert source holds the same key twice."""


def merge_insert_only(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                      dedup_source: bool = False) -> DataFrame:
    """Source rows whose key the target lacks; the target is never updated.

    Copies inside the source are all inserted unless ``dedup_source``. Only the
    key columns of the target are read.
    """
    src = source.dropDuplicates(list(keys)) if dedup_source else source
    if target is None:
        return src
    seen = target.select(*keys)
    return src.join(seen, list(keys), "left_anti")


def merge_upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                 check_unique: bool = True) -> DataFrame:
    """The target with matching rows replaced by the source's and the rest inserted.

    Columns new in the source are added to the target (old rows read NULL).
    """
    if check_unique:
        dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
        if dup:
            raise DuplicateKeyError(f"source holds key {dup[0][:len(keys)]} more than once")
    if target is None:
        return source
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return append_new_columns(kept, source)


def after_high_water(source: DataFrame, target: DataFrame | None, ts: str,
                     lookback: dt.timedelta | None = None) -> DataFrame:
    """Source rows strictly newer than the target's largest ``ts``.

    An empty or absent target counts as a first run and takes everything. The
    target's maximum is one small aggregate, brought to the driver as a literal
    so the filter reaches the source's scan.
    """
    if target is None:
        return source
    high = target.agg(F.max(ts)).first()[0]
    if high is None:
        return source
    if lookback:
        high = high - lookback
    return source.where(F.col(ts) > _ts(high))


def append_new_columns(target: DataFrame, source: DataFrame) -> DataFrame:
    """Bag union; columns only in the source are added to the target as NULL."""
    return target.unionByName(source, allowMissingColumns=True)


def replace_interval(target: DataFrame | None, source: DataFrame, ts: str, start, end) -> DataFrame:
    """Target outside ``[start, end)`` plus the source's rows inside it.

    Target rows with a NULL time are outside every window and are kept.
    """
    lo, hi = _ts(start), _ts(end)
    inside = (F.col(ts) >= lo) & (F.col(ts) < hi)
    new = source.where(inside)
    if target is None:
        return new
    kept = target.where(F.col(ts).isNull() | ~inside)
    return kept.unionByName(new)


def delete_insert(target: DataFrame | None, source: DataFrame, key: str) -> DataFrame:
    """Replace every target row sharing a ``key`` value with the source (e.g. a month)."""
    if target is None:
        return source
    keys = source.select(key).distinct()
    return target.join(keys, key, "left_anti").unionByName(source)
