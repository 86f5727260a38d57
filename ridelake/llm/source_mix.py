"""Mixes a corpus to target weights by a low-discrepancy schedule of its sources.

The mix is a row of slots. A slot's point, the fractional part of its number times the
golden ratio, falls into the interval of one source, where intervals are as long as the
sources' shares. Such points spread so evenly that every stretch of the mix holds each
source near its share. The words that a source gives are cut into as many equal blocks as
the schedule has slots for it, and its n-th slot takes the n-th block. A source's documents
come in shuffled order and start again when they run out.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.common import stored

GOLDEN = (5 ** 0.5 - 1) / 2
WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
# Slots are this much more than full blocks would need, so that a source with few slots for its share still has blocks within the length.
SPARE_SLOTS = 17 / 16
# Rows that are put in order together.
_RANKED_ROWS = 1 << 12
# Parts of the range from 0 to 1 in which points meet the sources' intervals.
_CELLS = 1 << 12


def source_targets(sized: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """``source, number, source_size, target`` for each source of ``source, size``.

    The sources, by code point and null last, take the weights in turn. All sizes together are shared by
    weight, but no source gives more than ``most_repeats`` times its size; what exceeds that is shared again.
    Only tables with one row per source are put in order as a whole.
    """
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
               .withColumn("weight", F.get(F.lit([float(w) for w in weights]), F.col("number") % len(weights)))
               .withColumn("limit", most_repeats * F.col("source_size").cast("double")))
    # A source reaches its limit if sharing by weight up to that point takes no more than there is; those with the
    # smallest limit for their weight do so first.
    total, every = F.sum("source_size").over(Window.partitionBy()), F.sum("weight").over(Window.partitionBy())
    before = Window.orderBy(F.col("limit") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    limits, used = F.coalesce(F.sum("limit").over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    full = limits + F.col("limit") / F.col("weight") * (every - used) <= total
    marked = sources.withColumn("full", full).withColumn("total", total)
    given = F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(Window.partitionBy())
    sharing = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(Window.partitionBy())
    target = F.when(F.col("full"), F.col("limit")).otherwise((F.col("total") - given) * F.col("weight") / sharing)
    return marked.select("source", "number", "source_size", target.alias("target"))


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """``number, block, slot``: the slot of each source's n-th block. ``targets`` has a row per source."""
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    start = F.coalesce(F.sum("target").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)) / max(total, 1.0)
    intervals = targets.where("target > 0").select("number", start.alias("start"))
    intervals = intervals.withColumn("end", F.lead("start", 1, 2.0).over(Window.orderBy("number")))
    cells = F.sequence(F.floor(F.col("start") * _CELLS), F.least(F.floor(F.col("end") * _CELLS), F.lit(_CELLS)))
    # Two factors keep the product exact enough for trillions of slots.
    point = (F.floor(F.col("slot") / (1 << 20)) * ((GOLDEN * (1 << 20)) % 1.0) + F.col("slot") % (1 << 20) * GOLDEN) % 1.0
    slots = (targets.sparkSession.range(math.ceil(total / block_words * SPARE_SLOTS)).select(F.col("id").alias("slot"))
             .withColumn("point", point).withColumn("cell", F.floor(F.col("point") * _CELLS)))
    found = (slots.join(intervals.withColumn("cell", F.explode(cells)), "cell").where("start <= point AND point < end")
             .select("slot", "number", F.floor(F.col("slot") / _RANKED_ROWS).alias("stretch")))
    return _running(found, ["number"], "stretch", ["slot"], F.lit(1).cast("bigint"), "block").select("number", "block", "slot")


def _running(df: DataFrame, keys: list[str], bucket: str, order: list[str], value, name: str) -> DataFrame:
    """Adds the sum of ``value`` over all earlier rows of the same keys.

    Rows are in order of ``bucket`` and then ``order``. Only the rows of one bucket are sorted
    together, so a key that holds most of the rows is spread over many tasks.
    """
    df = df.withColumn("__value", value)
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = (df.groupBy(*keys, bucket).agg(F.sum("__value").alias("__sum"))
              .select(*keys, bucket, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before")))
    inside = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = df.withColumn("__inside", F.coalesce(F.sum("__value").over(inside), F.lit(0)))
    return (placed.join(totals, [*keys, bucket])
            .withColumn(name, F.col("__before") + F.col("__inside")).drop("__value", "__before", "__inside"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1,), block_words: int = BLOCK_WORDS, most_repeats: int = 3,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> tuple[DataFrame, DataFrame]:
    """The mix and the documents' sizes.

    The sources, by code point and null last, take the ``weights`` in turn; together they share as many
    words as the corpus has, none giving more than ``most_repeats`` times its own.

    The mix has ``slot, id, row, first_word, n_words``: the words of a document that a slot takes, about
    ``block_words`` in all. Slots in ascending order make up the mix. A source gives its target to the word,
    unless that is so small that the schedule has no slot for it: then it gives nothing. The second table has
    ``id, row, size, number, source_size, target`` for every document; ``row`` tells rows apart that share an id or have none.

    A null source is a source of its own; null texts and texts without words have size zero and take no part.
    The order is fixed by the ids, so the same table always gives the same mix. Repeated rows are
    placed one by one. An empty table gives an empty mix. Other columns are ignored.
    """
    sized = stored(docs.select(docs[id_column].alias("id"), docs[source_column].alias("source"),
                               F.coalesce(F.regexp_count(docs[text_column], F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                               F.monotonically_increasing_id().alias("row")), "sizes")
    targets = stored(source_targets(sized, weights, most_repeats), "source-targets")
    slots = stored(schedule(targets, block_words), "slots")
    given = slots.groupBy(F.col("number").alias("of")).agg(F.count(F.lit(1)).alias("slots"))
    sized = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select("id", "row", "size", "number", "source_size", "target")

    buckets = max(1, sized.count() // _RANKED_ROWS)
    order = F.xxhash64("id")
    shuffled = (sized.where("size > 0").withColumn("order", order)
                .withColumn("bucket", F.pmod(F.shiftrightunsigned("order", 20), F.lit(buckets))))
    placed = _running(shuffled, ["number"], "bucket", ["order", "id", "size", "row"], F.col("size"), "place")

    # A document's words in each pass over its source, up to the source's target, cut at the ends of the blocks:
    # of a source's n blocks, the first ``longer`` ones have one word more than ``words``.
    end = F.floor("target")
    passes = (placed.join(given, F.col("number") == F.col("of")).withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
              .withColumn("from", F.col("pass") * F.col("source_size") + F.col("place"))
              .withColumn("to", F.least(F.col("from") + F.col("size"), end)).where("from < to")
              .withColumn("n", F.least("slots", end)).withColumn("words", F.floor(end / F.col("n"))).withColumn("longer", end % F.col("n")))

    def block_of(word):
        head = F.col("longer") * (F.col("words") + 1)
        return F.when(word < head, F.floor(word / (F.col("words") + 1))).otherwise(F.col("longer") + F.floor((word - head) / F.col("words")))

    def start_of(block):
        return block * F.col("words") + F.least(block, F.col("longer"))

    start = F.greatest(F.col("from"), start_of(F.col("block")))
    pieces = (passes.withColumn("block", F.explode(F.sequence(block_of(F.col("from")), block_of(F.col("to") - 1))))
              .select("number", "block", "id", "row", (start - F.col("from")).alias("first_word"),
                      (F.least(F.col("to"), start_of(F.col("block") + 1)) - start).alias("n_words")))
    mix = pieces.join(slots, ["number", "block"]).select("slot", F.col("id").alias(id_column), "row", "first_word", "n_words")
    return mix, sized.withColumnRenamed("id", id_column)
