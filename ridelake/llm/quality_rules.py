"""Quality rules as a short-circuit cascade.

Each rule rejects a text by one measure of it. A sample tells what a rule costs
and how often it rejects; the rules then run in the order of rejections per
second, and a text that one rule rejects is not looked at by the rest. The
order decides only the time taken and which of several failing rules is named,
never whether a text is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import rows

SYMBOLS = "#*$%&|<>"
_WHITE = " \t\n\x0b\x0c\r"


class TextMeasures:
    """Measures of one text, each computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, _WHITE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        lines = [line for line in self.text.split("\n") if line.strip(_WHITE)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that the text holds more than once."""
        if self.n_words < 4:
            return 0
        number: dict[bytes, int] = {}
        code = np.fromiter((number.setdefault(w, len(number)) for w in self.words), np.int64, self.n_words)
        pair = np.unique(code[:-1] * len(number) + code[1:], return_inverse=True)[1]
        _, window, count = np.unique(pair[:-1] * len(number) + code[2:], return_inverse=True, return_counts=True)
        repeated = count[window] > 1
        inside = np.zeros(self.n_words, bool)
        for shift in range(3):
            inside[shift:shift + len(repeated)] |= repeated
        return int(inside.sum())

    @cached_property
    def n_capitals(self) -> int:
        return sum(map(str.isupper, self.text))


@dataclass(frozen=True)
class Rule:
    """``rejects`` says whether a text with these measures goes."""

    name: str
    rejects: Callable[[TextMeasures], bool]


RULES = (
    Rule("too_short", lambda m: m.n_words < 50),
    Rule("repetitive", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    Rule("symbols", lambda m: 100 * m.n_symbols > 30 * m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.text.count("\n") + 1),
    Rule("capitals", lambda m: 2 * m.n_capitals > m.word_chars),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text",
                sample_rows: int = 2000, id_column: str = "doc_id") -> list[Rule]:
    """The rules by rejections per second on about ``sample_rows`` texts, chosen by a hash of their ids, best first.

    The sample is as large for any number of documents, and is tried where it lies.
    """
    def trial(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = sum(rule.rejects(TextMeasures(t)) for t in texts)
                yield pa.RecordBatch.from_pydict({"rule": [i], "rejected": [rejected], "seconds": [time.perf_counter() - began]})

    share = int(sample_rows / max(docs.count(), 1) * (1 << 40))
    chosen = F.pmod(F.xxhash64(docs[id_column]), F.lit(1 << 40)) < share
    sample = docs.where(chosen).select(docs[text_column].alias("text"))
    found = (sample.mapInArrow(trial, "rule bigint, rejected bigint, seconds double")
             .groupBy("rule").agg((F.sum("rejected") / F.sum(F.col("seconds") + 1e-9)).alias("worth")).collect())
    worth = {r["rule"]: r["worth"] for r in found}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-worth.get(i, 0.0), i))]


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, measures: Sequence[str] = ("n_words",),
                id_column: str = "doc_id", text_column: str = "text", sample_rows: int = 2000) -> DataFrame:
    """One row per document: its id, the asked ``measures`` and ``failed_rule`` (null: kept).

    A null text counts as empty and fails like any text without words. Repeated
    rows each give a row; an empty table gives an empty result; other columns
    are ignored.
    """
    ordered = order_rules(docs, rules, text_column, sample_rows, id_column)
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))

    def scan(batches):
        for batch in batches:
            schema = pa.schema([batch.schema.field("id"), *((m, pa.int64()) for m in measures), ("failed_rule", pa.string())])
            out = {name: [] for name in schema.names}
            for text in batch.column("text"):
                measured = TextMeasures(text.as_py())
                out["failed_rule"].append(next((r.name for r in ordered if r.rejects(measured)), None))
                for name in measures:
                    out[name].append(getattr(measured, name))
            yield rows(out | {"id": batch.column("id")}, schema)

    columns = ", ".join([f"id {source.schema['id'].dataType.simpleString()}", *(f"{m} bigint" for m in measures), "failed_rule string"])
    return source.mapInArrow(scan, columns).withColumnRenamed("id", id_column)
