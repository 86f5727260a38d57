"""Benchmark passages in documents, found by a prefix-filtered join on word shingles.

A benchmark item is a set of windows of consecutive words. A document holds a
window only if it holds every shingle of it, so it is enough to join on the
window's rarest shingle in the documents, a prefix of length one in the order of rarity.
The shingle's place in the window and in the document then bounds where the window
can lie, and the words there are compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import rows, stored, text_slices

SHINGLE_WORDS = 5
# Bits of the filter of benchmark shingles that every task holds: 2 MB at any size of benchmark.
FILTER_BITS = 24

_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z lower-cased."""
    return (text or "").encode().translate(_TO_WORDS).split()


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` words."""
    n = max(0, len(word_hashes) - width + 1)
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = (out ^ word_hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def benchmark_shingles(items: DataFrame, window_words: int, id_column: str, text_column: str) -> DataFrame:
    """``item_id, window array<string>, place, width, shingle`` for each shingle of each window."""
    source = items.select(items[id_column].cast("string").alias("item_id"), items[text_column].alias("text"))
    schema = pa.schema([("item_id", pa.string()), ("window", pa.list_(pa.string())), ("place", pa.int32()), ("width", pa.int32()), ("shingle", pa.int64())])

    def cut(batches):
        for batch in batches:
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text")):
                words = words_of(text.as_py())
                length = min(window_words, len(words))
                width = min(SHINGLE_WORDS, length)
                found = shingle_hashes(_hashes(words), width).view(np.int64) if words else []
                spoken = [w.decode() for w in words]
                out = [(item, spoken[i:i + length], p, width, found[i + p])
                       for i in range(len(words) - length + 1 if words else 0) for p in range(length - width + 1)]
                if out:
                    yield rows(dict(zip(schema.names, zip(*out))), schema)

    return source.mapInArrow(cut, "item_id string, window array<string>, place int, width int, shingle bigint")


def _shingle_filter(shingles: DataFrame) -> np.ndarray:
    """Bits set for the benchmark's shingles, as 64-bit words; at most 2 MB, however many there are."""
    place = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
    words = (shingles.select((place / 64).cast("int").alias("slot"), F.expr("shiftleft(1L, cast(shiftrightunsigned(shingle, 40) % 64 as int))").alias("bit"))
             .groupBy("slot").agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[words["slot"]] = words["bits"]
    return table.view(np.uint64)


def _candidates(docs: DataFrame, shingles: DataFrame, window_words: int, id_column: str, text_column: str) -> DataFrame:
    """``id, n_words, hits``: the places in each document whose shingle may be one of the benchmark's."""
    widths = [r["width"] for r in shingles.select("width").distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast(_shingle_filter(shingles))
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    hit = pa.struct([("shingle", pa.int64()), ("start", pa.int64()), ("before", pa.int32()), ("around", pa.list_(pa.string()))])

    def scan(batches):
        table = shared.value
        for part in text_slices(batches, "text"):
            texts = [words_of(t.as_py()) for t in part.column("text")]
            words = [w for t in texts for w in t]
            ends = np.cumsum([len(t) for t in texts])
            hashes, hits = _hashes(words), [[] for _ in texts]
            for width in widths:
                found = shingle_hashes(hashes, width)
                bit = found >> np.uint64(64 - FILTER_BITS)
                at = np.flatnonzero(table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1))
                doc = np.searchsorted(ends, at, side="right")
                for p, d, h in zip(at.tolist(), doc.tolist(), found[at].view(np.int64).tolist()):
                    first, end = int(ends[d]) - len(texts[d]), int(ends[d])
                    if p + width <= end:
                        # A window shorter than a shingle is that shingle; only longer ones reach beyond it.
                        reach = window_words if width == SHINGLE_WORDS else width
                        left = max(first, p - reach + width)
                        hits[d].append({"shingle": h, "start": p - first, "before": p - left,
                                        "around": [w.decode() for w in words[left:min(end, p + reach)]]})
            schema = pa.schema([part.schema.field("id"), ("n_words", pa.int64()), ("hits", pa.list_(hit))])
            yield rows({"id": part.column("id"), "n_words": [len(t) for t in texts], "hits": hits}, schema)

    return source.mapInArrow(scan, f"id {source.schema['id'].dataType.simpleString()}, n_words bigint, "
                                   "hits array<struct<shingle:bigint,start:bigint,before:int,around:array<string>>>")


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window_words: int = 10, id_column: str = "doc_id",
                            text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document: ``id, n_words, n_hit, item_ids``.

    A window is ``window_words`` consecutive words of an item; an item of fewer
    words is one window, and an item without words has none. ``n_hit`` counts document words
    inside any occurrence of a window, ``item_ids`` the items (as strings, sorted)
    with such windows. Null texts have no words; null item ids are not listed,
    but their words count as hit. Rows that repeat a document id share the findings of
    all of them; rows without an id each have their own. Other columns are ignored.
    """
    shingles = stored(benchmark_shingles(items, window_words, item_id_column, item_text_column), "benchmark-shingles")
    # Rows without an id are told apart by a number.
    number = F.when(F.col("id").isNull(), F.monotonically_increasing_id()).alias("row")
    scanned = stored(_candidates(docs, shingles, window_words, id_column, text_column).select("*", number), "shingle-hits")
    hits = scanned.select("id", "row", F.explode("hits").alias("hit")).select("id", "row", "hit.*")

    rarity = hits.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = (shingles.join(rarity, "shingle", "left")
              .groupBy("item_id", "window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")).alias("prefix"))
              .where("prefix.n > 0").select("item_id", "window", "prefix.shingle", "prefix.place"))
    first = F.col("before") - F.col("place")
    found = (hits.join(rarest, "shingle")
             .where((first >= 0) & (first + F.size("window") <= F.size("around")))
             .where(F.slice("around", first + 1, F.size("window")) == F.col("window"))
             .select("id", "row", "item_id", (F.col("start") - F.col("place")).alias("first"), F.size("window").alias("length")))
    inside = F.flatten(F.transform("places", lambda p: F.sequence(p["first"], p["first"] + p["length"] - 1)))
    by_doc = (found.groupBy("id", "row").agg(F.collect_set(F.struct("first", "length")).alias("places"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
              .select(F.col("id").alias("found_id"), F.col("row").alias("found_row"), F.size(F.array_distinct(inside)).cast("bigint").alias("n_hit"), "item_ids"))
    counted = scanned.select("id", "row", "n_words")
    return (counted.join(by_doc, F.col("id").eqNullSafe(F.col("found_id")) & F.col("row").eqNullSafe(F.col("found_row")), "left")
            .select(F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
