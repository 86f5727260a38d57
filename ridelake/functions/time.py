"""Time arithmetic and parsing on zoneless trip times.

Trip times are TIMESTAMP_NTZ. Jobs run with the session time zone set to UTC, so
conversions between zoneless and instant timestamps never shift a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Exactly 'yyyy-MM-dd HH:mm:ss': a fractional second or missing digits do not match.
TEXT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# The start of the year 10000.
MAX_EPOCH_MILLIS = 253_402_300_800_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_between(start, end) -> Column:
    """Minute boundaries crossed from start to end (both truncated to the minute).

    10:00:59 to 10:01:01 gives 1; negative when end precedes start.
    """
    s = F.date_trunc("minute", _col(start).cast("timestamp"))
    e = F.date_trunc("minute", _col(end).cast("timestamp"))
    return F.timestamp_diff("MINUTE", s, e).cast("bigint")


def hours_between(start, end) -> Column:
    """Elapsed whole seconds divided by 3,600, as a double."""
    secs = F.unix_timestamp(_col(end).cast("timestamp")) - F.unix_timestamp(_col(start).cast("timestamp"))
    return secs.cast("double") / F.lit(3600.0)


def day_of(ts) -> Column:
    return F.to_date(_col(ts))


def month_of(ts) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def time_part(ts, part: str) -> Column:
    part = part.lower()
    funcs = {"year": F.year, "month": F.month, "day": F.dayofmonth, "hour": F.hour, "minute": F.minute}
    return funcs[part](_col(ts))


def parse_timestamp(c, fmt: str = TEXT_TIME_FORMAT, exact: bool = True) -> Column:
    """Text to TIMESTAMP_NTZ; NULL where the text does not match the format.

    With ``exact`` the text must match 'yyyy-MM-dd HH:mm:ss' digit for digit.
    """
    col = _col(c)
    parsed = F.try_to_timestamp(col, F.lit(fmt)).cast("timestamp_ntz")
    if exact and fmt == TEXT_TIME_FORMAT:
        return F.when(col.rlike(TEXT_TIME_PATTERN), parsed)
    return parsed


def parse_epoch_or_text(c) -> Column:
    """A number is epoch milliseconds (UTC); anything else is 'yyyy-MM-dd HH:mm:ss' text.

    Numbers may have a fraction or an exponent. Returns an instant (TIMESTAMP), NULL where
    neither reading works or the number lies beyond the year 9999.
    """
    col = _col(c).cast("string")
    millis = col.try_cast("decimal(38,6)").try_cast("bigint")
    as_text = parse_timestamp(col).cast("timestamp")
    return (F.when(F.abs(millis) < MAX_EPOCH_MILLIS, F.timestamp_millis(millis))
            .when(millis.isNull(), as_text))


def period_label(service: str, d) -> Column:
    """Monthly file name: '{service}_tripdata_yyyy-MM.csv'."""
    return F.format_string(f"{service}_tripdata_%s.csv", F.date_format(_col(d), "yyyy-MM"))
