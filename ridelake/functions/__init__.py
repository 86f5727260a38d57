"""Column expressions used across the trip jobs. All are native Spark expressions."""

from ridelake.functions.casts import safe_cast, strict_cast, to_money, default_if_null, round_to
from ridelake.functions.hashing import row_hash, surrogate_key
from ridelake.functions.codes import decode_codes, VENDOR_NAMES
from ridelake.functions.time import (
    day_of,
    hours_between,
    minutes_between,
    month_of,
    parse_epoch_or_text,
    parse_timestamp,
    period_label,
    time_part,
)

__all__ = [
    "safe_cast",
    "strict_cast",
    "to_money",
    "default_if_null",
    "round_to",
    "row_hash",
    "surrogate_key",
    "decode_codes",
    "VENDOR_NAMES",
    "day_of",
    "hours_between",
    "minutes_between",
    "month_of",
    "parse_epoch_or_text",
    "parse_timestamp",
    "period_label",
    "time_part",
]
