"""Casts with explicit failure behaviour, independent of the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Money and distance are stored exactly, to the tenth of a cent.
MONEY = "decimal(18,3)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ansi_enabled() -> bool:
    spark = SparkSession.getActiveSession()
    return spark is not None and str(spark.conf.get("spark.sql.ansi.enabled", "false")).lower() == "true"


def strict_cast(c, data_type: str, ansi: bool | None = None) -> Column:
    """Cast that fails the job when a non-NULL value cannot be represented.

    Under ANSI mode the plain cast already fails; otherwise the check is explicit.
    Pass ``ansi`` when casting many columns to look the setting up once.
    """
    src = _col(c)
    if ansi is None:
        ansi = ansi_enabled()
    if ansi:
        return src.cast(data_type)
    out = src.try_cast(data_type)
    return F.when(src.isNotNull() & out.isNull(), F.raise_error(
        F.concat(F.lit(f"value cannot be cast to {data_type}: "), src.cast("string"))
    ).cast(data_type)).otherwise(out)


def safe_cast(c, data_type: str) -> Column:
    """Cast that gives NULL where the value cannot be represented."""
    return _col(c).try_cast(data_type)


def to_money(c) -> Column:
    """Double to decimal(18,3), rounded half up; NULL stays NULL."""
    return F.round(_col(c).cast("double"), 3).cast(MONEY)


def default_if_null(c, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def round_to(c, scale: int) -> Column:
    """Half-up rounding of a computed value."""
    return F.round(_col(c), scale)
