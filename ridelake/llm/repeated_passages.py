"""Passages that occur more than once anywhere in a corpus, cut out byte by byte.

A byte goes when a string of ``length`` bytes that covers it also starts somewhere
else. The strings are compared as a suffix array sorted to a depth of ``length`` would
compare them, by refining buckets of suffixes: strings of eight bytes are their own bucket
identifiers, and the identifiers at an offset and at a later offset together give
those of strings twice as long, up to ``length``. Identifiers are computed from the
bytes alone, so equal strings get equal ones on every machine.

Shuffling an identifier for every byte would cost many times the input. Suffixes are
therefore refined in parts. All strings that share their smallest 32-byte anchor form one
part: a part whose whole extent occurs twice is repeated, and a part whose core, the bytes
common to all its strings, occurs once is not. Only parts that are neither, which
hold the ends of repeated passages, are split into smaller parts and
refined again, down to single strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import rows, stored

ANCHOR_BYTES = 32
# Strings in a part, by round; the first round's parts follow the anchors.
PART_STRINGS = (None, 16, 1)
# Strings that a task looks at together; longer texts are cut, with overlap.
PIECE_STRINGS = 1 << 16


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bucket identifiers of strings made of two parts, from the parts' identifiers."""
    out = a * np.uint64(0x9E3779B97F4A7C15)
    out += b
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out


def _refined(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Identifiers of anchors, of the longest strings up to ``length`` whose width is a power of two, and that width."""
    ids = data.astype(np.uint64)
    for width in (1, 2, 4):
        ids = ids[:-width] | ids[width:] << np.uint64(8 * width)
    width, anchors = 8, ids
    while width * 2 <= length:
        ids = _joined(ids[:-width], ids[width:])
        width *= 2
        if width == ANCHOR_BYTES:
            anchors = ids
    return anchors, ids, width


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def parts(texts: list[bytes], length: int, strings: int | None) -> tuple[np.ndarray, ...]:
    """Parts of the texts' strings: ``text, first, last, core, whole``.

    A part is a run of starts of strings. Where a string falls in a part depends on
    its own bytes alone, so every copy of a string has a part with the same core.
    """
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    anchors, ids, width = _refined(data, length - (strings or 1) + 1)

    def named(at, size):
        out = ids[at]
        for later in (*range(width, size - width, width), size - width):
            out = _joined(out, ids[at + later])
        return out

    low = np.uint64(0xFFFFFFFF)
    keys = (anchors & ~low) | np.arange(len(anchors), dtype=np.uint64)
    anchor = (_least(keys, length - ANCHOR_BYTES + 1) & low).astype(np.int64)
    at = np.flatnonzero(np.repeat(ends, sizes)[:len(anchor)] - np.arange(len(anchor)) >= length)
    anchor = anchor[at]
    split = np.diff(anchor) != 0
    if strings:
        step = (anchor - at) // strings
        split |= np.diff(step) != 0
    cut = np.flatnonzero(split) + 1
    head = np.r_[0, cut]
    first, last, anchor = at[head], at[np.r_[cut - 1, len(at) - 1]], anchor[head]
    core = named(anchor - strings * step[head], length - strings + 1) if strings else anchors[anchor]
    whole = _joined(_joined(named(first, length), named(last, length)), (last - first).astype(np.uint64))
    text = np.searchsorted(ends, first, side="right")
    before = (ends - sizes)[text]
    return text, first - before, last - before, core.view(np.int64), whole.view(np.int64)


def _part_rows(sources: DataFrame, length: int, strings: int | None) -> DataFrame:
    """``id, base, first, last, core, whole`` of the parts of ``id, base, data``.

    ``base`` is where ``data`` starts in its document; first and last count from the document's start.
    """
    id_type = sources.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field("id"), *((n, pa.int64()) for n in ("base", "first", "last", "core", "whole"))])
            held, owner, offset, size = [], [], [], 0
            bases = batch.column("base").to_numpy()

            def found():
                text, first, last, core, whole = parts(held, length, strings)
                row, start = np.array(owner)[text], np.array(offset)[text]
                base = bases[row]
                return rows({"id": batch.column("id").take(pa.array(row)), "base": base, "first": base + start + first,
                             "last": base + start + last, "core": core, "whole": whole}, schema)

            for row, data in enumerate(batch.column("data")):
                data = data.as_py()
                for start in range(0, len(data) - length + 1, PIECE_STRINGS):
                    held.append(data[start:start + PIECE_STRINGS + length - 1])
                    owner.append(row)
                    offset.append(start)
                    size += len(held[-1])
                    if size >= PIECE_STRINGS:
                        yield found()
                        held, owner, offset, size = [], [], [], 0
            if held:
                yield found()

    return sources.mapInArrow(scan, f"id {id_type}, base bigint, first bigint, last bigint, core bigint, whole bigint")


def repeated_spans(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, first, last``: runs of starts of strings of ``length`` bytes that also start elsewhere."""
    sources = docs.select(docs[id_column].alias("id"), F.lit(0).cast("bigint").alias("base"), docs[text_column].cast("binary").alias("data"))
    sources = sources.where(F.length("data") >= length)
    if not sources.where("id IS NULL").isEmpty():
        # Rows without an id are told apart by a number, which takes room in every part and so is added only where needed.
        number = F.when(F.col("id").isNull(), F.monotonically_increasing_id())
        numbered = stored(sources.withColumn("id", F.struct("id", number.alias("row"))), "passage-sources")
        return _repeated(numbered, length).select("id.id", "first", "last")
    return _repeated(sources, length)


def _repeated(sources: DataFrame, length: int) -> DataFrame:
    """``id, first, last`` for rows of ``id, base, data`` whose ids are never null."""
    repeated = []
    for strings in PART_STRINGS:
        found = stored(_part_rows(sources, length, strings), "passage-parts")
        wholes = found.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("id", "base", "first", "last")).alias("one"))
        if strings != 1:
            wholes = stored(wholes, "passage-buckets")
        again = wholes.where("n > 1").select("core", "whole")
        repeated.append(found.join(again, ["core", "whole"], "left_semi").select("id", "first", "last"))
        if strings == 1:
            break
        # Cores with several extents around them hold the end of a repeated passage; one copy of each extent is enough.
        mixed = wholes.groupBy("core").agg(F.count("*").alias("extents")).where("extents > 1").select("core")
        unsettled = wholes.join(mixed, "core", "left_semi").select("one.*")
        start = F.col("first") - F.col("base") + 1
        sources = stored(sources.join(unsettled, ["id", "base"])
                         .select("id", F.col("first").alias("base"),
                                 F.substring("data", start.cast("int"), (F.col("last") - F.col("first") + length).cast("int")).alias("data")), "passage-ends")
    return reduce(DataFrame.union, repeated)


def remove_repeated_passages(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id, removed array<struct<start, end>>, kept binary``.

    ``removed`` lists the maximal runs of bytes that strings of ``length`` bytes
    found elsewhere cover, with exclusive ends, and ``kept`` holds the other bytes. All copies go, the first
    included; strings never span documents. ``length`` must be at least 64. Null texts count as empty. Repeated rows are copies of each
    other, so both lose what they share. An id should name one text: rows that share an id lose the runs
    found in any of them. Rows with a null id are compared but stay whole. Other columns are ignored.
    """
    spans = (repeated_spans(docs, length, id_column, text_column)
             .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")))
    source = docs.select(docs[id_column].alias("id"), docs[text_column].cast("binary").alias("data"))
    id_type = source.schema["id"].dataType.simpleString()
    run = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def cut(batches):
        for batch in batches:
            removed, kept = [], []
            for data, spans in zip(batch.column("data"), batch.column("spans")):
                data, runs = data.as_py() or b"", []
                for span in spans.as_py() or ():
                    start, end = span["first"], min(span["last"] + length, len(data))
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], end)
                    elif start < end:
                        runs.append({"start": start, "end": end})
                edges = [0, *(e for r in runs for e in (r["start"], r["end"])), len(data)]
                removed.append(runs)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            schema = pa.schema([batch.schema.field("id"), ("removed", pa.list_(run)), ("kept", pa.binary())])
            yield rows({"id": batch.column("id"), "removed": removed, "kept": kept}, schema)

    return (source.join(spans, "id", "left").mapInArrow(cut, f"id {id_type}, removed array<struct<start:bigint,end:bigint>>, kept binary")
            .withColumnRenamed("id", id_column))
