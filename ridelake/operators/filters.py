"""Projections and predicates.

Range filters on a timestamp can also name a date partition column, so the
scan prunes whole partitions: Spark does not derive a partition filter from a
filter on the timestamp itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ts(value):
    """A literal timestamp without zone, from text, date or datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value).cast("timestamp_ntz")


def _date(value):
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value).cast("date")


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and alias: ``mapping`` is {source column: output name}, in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def conform_columns(df: DataFrame, renames: Mapping[str, str], keep: Sequence[str]) -> DataFrame:
    """Rename service-specific columns to shared names and keep the wanted ones that exist."""
    present = {k: v for k, v in renames.items() if k in df.columns}
    out = df.withColumnsRenamed(present) if present else df
    return out.select(*[c for c in keep if c in out.columns])


def add_constants(df: DataFrame, values: Mapping[str, tuple]) -> DataFrame:
    """Add typed literal columns: {name: (value, spark type name)}."""
    return df.withColumns({k: F.lit(v).cast(t) for k, (v, t) in values.items()})


def add_lineage(df: DataFrame, service: str, extracted_at, file_col: str | None = None) -> DataFrame:
    """Stamp rows with their file name (without .gz), service and the load time passed in."""
    file_expr = (F.col(file_col) if file_col else F.col("_metadata.file_name"))
    return df.withColumns({
        "filename": F.regexp_replace(file_expr, r"\.gz$", ""),
        "taxi_type": F.lit(service),
        "extracted_at": _ts(extracted_at),
    })


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def filter_interval(df: DataFrame, ts: str, start, end, partition_col: str | None = None) -> DataFrame:
    """Half-open range ``start <= ts < end``."""
    out = df.where((F.col(ts) >= _ts(start)) & (F.col(ts) < _ts(end)))
    if partition_col:
        end_dt = _ts(end)
        out = out.where((F.col(partition_col) >= _date(start)) &
                        (F.col(partition_col) <= F.to_date(end_dt)))
    return out


def filter_days(df: DataFrame, ts: str, first, last, partition_col: str | None = None) -> DataFrame:
    """Whole days, both ends included: ``first <= date(ts) <= last``.

    Written as a range on ``ts`` so the Parquet reader can skip row groups.
    """
    first_d, last_d = _date(first), _date(last)
    out = df.where((F.col(ts) >= first_d.cast("timestamp_ntz")) &
                   (F.col(ts) < F.date_add(last_d, 1).cast("timestamp_ntz")))
    if partition_col:
        out = out.where(F.col(partition_col).between(first_d, last_d))
    return out


def filter_between(df: DataFrame, ts: str, lo, hi, partition_col: str | None = None) -> DataFrame:
    """Closed range on the timestamp itself: ``lo <= ts <= hi``."""
    out = df.where(F.col(ts).between(_ts(lo), _ts(hi)))
    if partition_col:
        out = out.where(F.col(partition_col).between(F.to_date(_ts(lo)), F.to_date(_ts(hi))))
    return out


def filter_in(df: DataFrame, c: str, values: Sequence, negate: bool = False) -> DataFrame:
    cond = F.col(c).isin(list(values))
    return df.where(~cond if negate else cond)


def filter_like(df: DataFrame, c: str, pattern: str) -> DataFrame:
    return df.where(F.col(c).like(pattern))


def filter_compare(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(predicate)
