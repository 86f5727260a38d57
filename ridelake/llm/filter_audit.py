"""What each filter of a chain removes, in every order in which the chain can run.

Documents fail some of the filters and pass the rest, so a part of the corpus
is described in full by how many documents fail each combination. Those few
cells, not the documents, are then run through all orders: every cell folds
along each order up to the first filter that it fails, and the results of a
part's cells are added position by position. The work after the first grouping
depends on the number of parts and filters alone.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import rows, stored

# Filters in the order of their bits: few words, few different words, many capitals, symbols, copy of another text.
FILTERS = "ABCDE"
COPY_BIT = 1 << FILTERS.index("E")
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*|"
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_filters(text: bytes, characters: int) -> int:
    """The filters that a text fails by itself, one bit each."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return ((len(words) < 50) | (100 * len(set(words)) < 65 * len(words)) << 1
            | (100 * capitals > 5 * characters) << 2 | (symbols > 0) << 3)


def document_failures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      part_column: str = "source") -> DataFrame:
    """One row per document: ``id, part, failed`` with a bit for each filter that it fails.

    A document is a copy if a smaller id has the same text anywhere in the table. Rows that share the
    smallest id of a text are all taken as the original; rows without an id come after all others. A
    null text counts as empty and a null part as the empty string. Texts are read whole; an empty
    table gives no rows.
    """
    source = docs.select(docs[id_column].alias("id"), F.coalesce(docs[part_column].cast("string"), F.lit("")).alias("part"),
                         F.coalesce(docs[text_column], F.lit("")).alias("text"))
    source = source.select("id", "part", F.length("text").alias("characters"), F.col("text").cast("binary").alias("text"))

    def scan(batches):
        for batch in batches:
            texts = [t.as_py() for t in batch.column("text")]
            failed = [failed_filters(t, n) for t, n in zip(texts, batch.column("characters").to_pylist())]
            schema = pa.schema([batch.schema.field("id"), batch.schema.field("part"), ("failed", pa.int32()), ("text", pa.binary())])
            yield rows({"id": batch.column("id"), "part": batch.column("part"), "failed": failed,
                        "text": [hashlib.sha256(t).digest() for t in texts]}, schema)

    found = source.mapInArrow(scan, f"id {source.schema['id'].dataType.simpleString()}, part string, failed int, text binary")
    found = stored(found, "filter_failures")
    originals = found.groupBy(F.col("text").alias("same")).agg(F.min("id").alias("original"))
    copy = F.when(F.col("same").isNull(), COPY_BIT).otherwise(0)
    return (found.join(originals, (F.col("text") == F.col("same")) & F.col("id").eqNullSafe(F.col("original")), "left")
            .select("id", "part", F.col("failed").bitwiseOR(copy).alias("failed")))


def _along_orders(cell: Column, orders: Column, n: int) -> Column:
    """A cell's counts after each step of each order, one struct a step."""
    def fails(number):
        return F.getbit(cell["failed"], number) == 1

    def counts(order):
        def step(number, i, first):
            here = fails(number)
            removed = i == first

            def of(name, condition):
                return F.when(condition, cell[name]).otherwise(F.lit(0).cast("bigint"))

            return F.struct(
                of("n", i < first).alias("kept"), of("n", removed).alias("removed"), of("n", here & (i > first)).alias("redundant"),
                of("n", here & (F.bit_count(cell["failed"]) == 1)).alias("unique_fails"),
                of("good", removed).alias("good_lost"), of("toxic", removed).alias("toxic_lost"))

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(n - 1)), F.lit(n),
            lambda first, i: F.when((first == n) & fails(order[i]), i).otherwise(first),
            lambda first: F.transform(order, lambda number, i: step(number, i, first)))

    return F.flatten(F.transform(orders, counts))


def audit_filters(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Counts per part, filter order and step from rows of ``part, failed, good, toxic``.

    ``failed`` has a bit for each filter that the document fails, in the order of ``filters``; a null
    ``good`` or ``toxic`` counts as false. ``kept`` documents remain after the step and ``removed`` ones
    go in it; ``redundant`` ones fail its filter but went earlier; ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are the removed ones so labelled. ``shapley`` is what the step's
    filter removes in all orders together. A part has a row for every order and step, zeros included.
    """
    n = len(filters)
    numbers = [list(p) for p in permutations(range(n))]
    orders = F.from_json(F.lit(str(numbers)), "array<array<int>>")
    cells = (failures.groupBy("part", "failed")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
             .groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells")))  # at most 2^n a part
    nothing = F.array_repeat(F.struct(*[F.lit(0).cast("bigint").alias(m) for m in MEASURES]), n * len(numbers))

    def added(a, b):
        return F.struct(*[(a[m] + b[m]).alias(m) for m in MEASURES])

    def with_shapley(steps):
        by_filter = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda number: F.aggregate(
            F.zip_with(steps, F.flatten(orders), lambda s, f: F.when(f == number, s["removed"]).otherwise(0)),
            F.lit(0).cast("bigint"), lambda total, removed: total + removed))
        # The sums by filter are bound to a variable, so that they are not made anew for each step.
        return F.flatten(F.transform(F.array(by_filter), lambda sums: F.zip_with(steps, F.flatten(orders), lambda s, f: F.struct(
            *[s[m].alias(m) for m in MEASURES], F.get(sums, f).alias("shapley")))))

    summed = F.aggregate("cells", nothing, lambda total, cell: F.zip_with(total, _along_orders(cell, orders, n), added), with_shapley)
    steps = cells.select("part", F.posexplode(summed).alias("at", "counts"))
    names = F.lit(["".join(filters[i] for i in order) for order in numbers])
    return steps.select("part", F.get(names, F.floor(F.col("at") / n).cast("int")).alias("filter_order"),
                        (F.col("at") % n + 1).cast("int").alias("step"), "counts.*")
