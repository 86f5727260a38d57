"""Row identities built from column values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Text that stands for NULL inside a surrogate key, so (NULL, 'a') and ('', 'a') differ.
NULL_KEY_TEXT = "_null_"


def _as_text(df_schema, c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(c, str) and df_schema is not None:
        field = df_schema[c]
        if isinstance(field.dataType, (DoubleType, FloatType)):
            # Doubles print differently across engines (1.0E7); hash their exact decimal text.
            col = F.round(col, 3).cast("decimal(18,3)")
    return col.cast("string")


def row_hash(cols: Sequence, sep: str = "", schema=None) -> Column:
    """MD5 hex of the values as text, joined by ``sep``; NULL counts as empty text.

    Pass the DataFrame's schema so doubles are written as decimal(18,3) text.
    """
    parts = [F.coalesce(_as_text(schema, c), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def surrogate_key(cols: Sequence, schema=None) -> Column:
    """MD5 hex of the values as text joined by '-', NULL written as a sentinel."""
    parts = [F.coalesce(_as_text(schema, c), F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
