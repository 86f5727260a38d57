"""Groups of near-duplicate documents, found by SimHash fingerprints and pivot distance tables.

A fingerprint sums up a text's word shingles in 64 bits; texts that share most
shingles differ in few bits. To find all fingerprints within ``max_bits`` bits
without comparing every pair, each one gets a table of its Hamming distances to
fixed reference fingerprints. The references lie in eight groups, one for each
byte: distances to a group's references, less the distance to zero, depend on that
byte alone. Of any two fingerprints that differ in at most ``max_bits`` bits, all but
``max_bits`` groups of distances agree, so only fingerprints that agree on some
choice of groups are compared. Of these, a pair is discarded when any coordinate of
their distance tables differs by more than ``max_bits`` (the triangle inequality), and
the survivors' fingerprints are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import rows, stored
from ridelake.llm.components import components

GROUPS = 8
# Bits of its byte that each of a group's references has set.
PATTERNS = (0b11111111, 0b00001111, 0b00110011, 0b01010101)
REFERENCES = np.array([0, *(p << 8 * g for g in range(GROUPS) for p in PATTERNS)], np.uint64)
_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    A-Z is lower-cased; repeated shingles count each time; a text of fewer words is one
    shingle, and a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest, width = xxhash.xxh64_intdigest, min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(width)))
    hashes = np.fromiter((digest(b" ".join(s), _SEED) for s in shingles), "<u8", len(words) - width + 1)
    ones = sum(np.unpackbits(hashes[i:i + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), _CHUNK))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, fingerprint bigint`` of each row (the 64 bits as a signed number)."""
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))

    def scan(batches):
        for batch in batches:
            schema = pa.schema([batch.schema.field("id"), ("fingerprint", pa.int64())])
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield rows({"id": batch.column("id"), "fingerprint": found.view(np.int64)}, schema)

    return source.mapInArrow(scan, f"id {source.schema['id'].dataType.simpleString()}, fingerprint bigint")


def distance_table(prints: np.ndarray) -> np.ndarray:
    """Hamming distances of each fingerprint to each reference."""
    return np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)


def agreement_keys(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """A key for each choice of all but ``max_bits`` groups, from the distances to those groups."""
    table = distance_table(prints)
    weights = 17 ** np.arange(len(PATTERNS), dtype=np.int64)
    groups = ((table[:, 1:] - table[:, :1] + 8).astype(np.int64).reshape(len(prints), GROUPS, len(PATTERNS)) @ weights).astype(np.uint64)
    keys = []
    for number, chosen in enumerate(combinations(range(GROUPS), GROUPS - max_bits)):
        key = np.full(len(prints), number + 1, np.uint64)
        for g in chosen:
            key = (key ^ groups[:, g]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        keys.append(key)
    return np.stack(keys, axis=1)


def links_within(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of links among fingerprints with equal keys (``keys`` sorted).

    Each linked fingerprint is tied to the first one that it reaches, so a
    dense group gives as many links as it has members, not as it has pairs.
    """
    table, root = distance_table(prints), np.arange(len(prints))
    lefts, rights = [], []
    for shift in range(1, len(prints)):
        left = np.flatnonzero(keys[shift:] == keys[:-shift])
        if not len(left):
            break
        left = left[(np.abs(table[left] - table[left + shift]) <= max_bits).all(axis=1)]
        left = left[np.bitwise_count(prints[left] ^ prints[left + shift]) <= max_bits]
        lefts.append(left)
        rights.append(left + shift)
    if not lefts:
        return prints[:0], prints[:0]
    left, right = np.concatenate(lefts), np.concatenate(rights)
    while True:
        least = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, least)
        np.minimum.at(root, right, least)
        root = root[root]
        if (root == before).all():
            break
    tied = np.flatnonzero(root != np.arange(len(root)))
    return prints[tied], prints[root[tied]]


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints of ``distinct`` within ``max_bits`` bits of each other."""
    def keyed(batches):
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            keys = agreement_keys(prints, max_bits)
            yield pa.RecordBatch.from_pydict({"key": keys.ravel().view(np.int64), "fingerprint": np.repeat(prints, keys.shape[1]).view(np.int64)})

    def linked(batches):
        # Rows arrive sorted by key; the last key of a batch may go on in the next.
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(keys, prints):
            shared = np.zeros(len(keys), bool)
            shared[1:] = keys[1:] == keys[:-1]
            shared[:-1] |= shared[1:]
            a, b = links_within(keys[shared], prints[shared], max_bits)
            return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield found(keys[:done], prints[:done])
            keys, prints = keys[done:], prints[done:]
        yield found(keys, prints)

    pairs = distinct.select("fingerprint").mapInArrow(keyed, "key bigint, fingerprint bigint")
    return pairs.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id, fingerprint bigint, component_id``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits``
    differing bits, the document's own included. Null texts count as empty, and all texts
    without words form one group with any others near fingerprint zero. Repeated rows
    each give a row. Null ids are never a group's id unless it has no other. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    found = components(fingerprint_links(distinct, max_bits))
    labelled = (distinct.join(found, distinct["fingerprint"] == found["node"], "left")
                .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
