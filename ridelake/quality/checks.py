"""Data tests. Each check returns its violating rows; an empty result passes.

``run_checks`` evaluates many checks on one table in a single aggregate pass
(row checks and relationships to small parents) plus one grouped pass per
uniqueness test.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ridelake.operators.lookups import MAX_BROADCAST_BYTES
from ridelake.operators.sizing import estimated_bytes


class DataTestFailure(RuntimeError):
    """Raised when a run of data tests has failures."""


def check_not_null(df: DataFrame, c: str) -> DataFrame:
    return df.where(F.col(c).isNull())


def check_unique(df: DataFrame, c: str) -> DataFrame:
    """Values occurring more than once; NULL is ignored."""
    return df.where(F.col(c).isNotNull()).groupBy(c).count().where(F.col("count") > 1)


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*cols).count().where(F.col("count") > 1)


def check_accepted_values(df: DataFrame, c: str, values: Sequence) -> DataFrame:
    """Values outside the list; NULL passes."""
    return df.where(F.col(c).isNotNull() & ~F.col(c).isin(list(values)))


def check_relationships(df: DataFrame, c: str, parent: DataFrame, parent_field: str) -> DataFrame:
    """Non-NULL foreign keys with no parent row."""
    keys = parent.select(F.col(parent_field).alias("__parent")).distinct()
    child = df.where(F.col(c).isNotNull())
    return child.join(keys, child[c] == keys["__parent"], "left_anti")


def check_sign(df: DataFrame, c: str, strict: bool = False) -> DataFrame:
    """``non_negative`` (at least 0) or, with ``strict``, ``positive`` (above 0)."""
    return df.where(F.col(c) <= 0) if strict else df.where(F.col(c) < 0)


@dataclass(frozen=True)
class ScalarCheck:
    """A question whose one answer must equal a number. Its SQL names tables in braces: ``SELECT count(*) FROM {trips}``."""

    name: str
    question: str
    expected: int


def check_scalar(spark: SparkSession, check: ScalarCheck, tables: dict[str, DataFrame]) -> DataFrame:
    """One row: ``check, observed, expected``; ``observed`` is NULL if the question has no answer."""
    used = {name: df for name, df in tables.items() if f"{{{name}}}" in check.question}
    answer = spark.sql(check.question, **used)
    return (answer.agg(F.first(answer.columns[0]).cast("bigint").alias("observed"))
            .select(F.lit(check.name).alias("check"), "observed", F.lit(check.expected).cast("bigint").alias("expected")))


@dataclass
class DataTest:
    """A declared test: ``kind`` is not_null, unique, accepted_values, relationships,
    unique_combination, non_negative or positive."""

    kind: str
    column: str | None = None
    columns: Sequence[str] = field(default_factory=list)
    values: Sequence = field(default_factory=list)
    parent: DataFrame | None = None
    parent_field: str | None = None
    model: str = ""

    @property
    def name(self) -> str:
        target = self.column if self.column else "+".join(self.columns)
        prefix = f"{self.model}." if self.model else ""
        return f"{prefix}{self.kind}:{target}"


def _row_condition(t: DataTest) -> Column | None:
    c = F.col(t.column) if t.column else None
    if t.kind == "not_null":
        return c.isNull()
    if t.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(list(t.values))
    if t.kind == "non_negative":
        return c < 0
    if t.kind == "positive":
        return c <= 0
    return None


def _failures(df: DataFrame, t: DataTest) -> DataFrame:
    """Failure count of one grouped test, as a one-row DataFrame."""
    if t.kind == "unique":
        bad = check_unique(df, t.column)
    elif t.kind == "unique_combination":
        bad = check_unique_combination(df, t.columns)
    elif t.kind == "relationships":
        bad = check_relationships(df, t.column, t.parent, t.parent_field)
    else:
        raise ValueError(f"unknown test kind {t.kind}")
    return bad.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(t.name).alias("test"), "failures")


RESULT_SCHEMA = StructType([StructField("test", StringType()), StructField("failures", LongType()),
                            StructField("status", StringType())])


def run_checks(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """One row per test: the failing row count and 'pass' or 'fail'.

    Row-level tests and relationship tests against a parent of proven small
    size share one aggregate over the table (each parent's keys are broadcast
    and left-joined); uniqueness tests, and relationships to a large parent,
    add one aggregate each.
    """
    def small_parent(t: DataTest) -> bool:
        return t.kind == "relationships" and estimated_bytes(t.parent) <= MAX_BROADCAST_BYTES

    row_tests = [t for t in tests if _row_condition(t) is not None]
    joined_tests = [t for t in tests if small_parent(t)]
    grouped = [t for t in tests if _row_condition(t) is None and not small_parent(t)]
    parts = []
    if row_tests or joined_tests:
        wide = df
        conds = [(t.name, _row_condition(t)) for t in row_tests]
        for i, t in enumerate(joined_tests):
            marker = f"__parent{i}"
            keys = F.broadcast(t.parent.select(F.col(t.parent_field).alias(marker)).distinct())
            wide = wide.join(keys, wide[t.column] == keys[marker], "left")
            conds.append((t.name, F.col(t.column).isNotNull() & F.col(marker).isNull()))
        agg = wide.agg(*[F.count_if(c).alias(f"t{i}") for i, (_, c) in enumerate(conds)])
        stack = ", ".join(f"'{name}', t{i}" for i, (name, _) in enumerate(conds))
        parts.append(agg.selectExpr(f"stack({len(conds)}, {stack}) as (test, failures)"))
    parts.extend(_failures(df, t) for t in grouped)
    if not parts:
        return df.sparkSession.createDataFrame([], RESULT_SCHEMA)
    out = reduce(lambda a, b: a.unionByName(b), parts)
    out = out.select("test", F.col("failures").cast("bigint").alias("failures"))
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def run_check_suites(suites: Sequence[tuple[DataFrame, Sequence[DataTest]]]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [run_checks(df, tests) for df, tests in suites])


def assert_checks_pass(results: DataFrame) -> DataFrame:
    """Fail the run when any test fails; returns the (small) results, materialised."""
    rows = results.collect()
    failed = [r["test"] for r in rows if r["status"] != "pass"]
    if failed:
        raise DataTestFailure(f"data tests failed: {', '.join(failed)}")
    return results.sparkSession.createDataFrame(rows, RESULT_SCHEMA)
