"""Schema contracts: refuse output whose column names or types differ from a declaration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

DIFF_SCHEMA = StructType([
    StructField("column_name", StringType()),
    StructField("expected_type", StringType()),
    StructField("actual_type", StringType()),
])


class ContractViolation(RuntimeError):
    """Raised instead of writing a table that breaks its contract."""


def _normalise(type_name: str) -> str:
    t = type_name.strip().lower().replace(" ", "")
    return {"integer": "int", "long": "bigint", "short": "smallint", "byte": "tinyint"}.get(t, t)


def contract_differences_list(schema: StructType, contract: Sequence[tuple[str, str]]) -> list[tuple]:
    """Differences between a schema and a declared (name, type) list; names ignore case."""
    actual = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in schema.fields}
    declared = {n.lower(): (n, _normalise(t)) for n, t in contract}
    rows = []
    for key, (name, expected) in declared.items():
        if key not in actual:
            rows.append((name, expected, None))
        elif _normalise(actual[key][1]) != expected:
            rows.append((name, expected, actual[key][1]))
    for key, (name, actual_type) in actual.items():
        if key not in declared:
            rows.append((name, None, actual_type))
    return rows


def contract_differences(spark: SparkSession, df: DataFrame,
                         contract: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per difference; an empty result passes. Only the schema is inspected."""
    return spark.createDataFrame(contract_differences_list(df.schema, contract), DIFF_SCHEMA)


def enforce_contract(df: DataFrame, contract: Sequence[tuple[str, str]]) -> DataFrame:
    """Return ``df`` unchanged if it meets the contract; raise otherwise."""
    diffs = contract_differences_list(df.schema, contract)
    if diffs:
        raise ContractViolation(f"schema differs from contract: {diffs}")
    return df
