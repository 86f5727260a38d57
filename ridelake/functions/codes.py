"""Code-to-label decoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor codes that have a published name; any other code has none.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}


def decode_codes(c, mapping: Mapping, default=None) -> Column:
    """CASE expression built from a dictionary; an unlisted code gives ``default``."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, label in mapping.items():
        expr = (F.when(col == F.lit(code), F.lit(label)) if expr is None
                else expr.when(col == F.lit(code), F.lit(label)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
