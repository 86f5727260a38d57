"""Token ids on disk: fixed-size blocks, split into byte planes, each plane compressed.

Documents are written in ascending id order, each followed by an end id. A
stored row is a segment of whole documents. Its ids are cut into blocks of
``BLOCK_IDS``; a block's ids, as little-endian 32-bit integers, are transposed
so that all lowest bytes come first, then all second bytes, and so on. High
planes are almost constant and shrink to nothing, which plain compression of
interleaved bytes cannot reach. ``plane_bytes`` is the chunk index: the
compressed size of each plane of each block, from which a reader finds any block
without decoding those before it.

The segments are rows of Parquet files, so they can be written to and read from
any store that Spark reaches, and a failed task leaves nothing behind.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.common import rows, text_slices

BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 18
# Text that is encoded at a time. Each distinct word in it is encoded once, so longer runs take less work and more memory.
ENCODED_BYTES = 16 << 20

_SEGMENT = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                      ("doc_lengths", pa.list_(pa.int64())), ("plane_bytes", pa.list_(pa.int32())), ("planes", pa.binary())])
_SEGMENT_DDL = "shard int, start bigint, doc_ids array<bigint>, doc_lengths array<bigint>, plane_bytes array<int>, planes binary"
# Stands between pieces of text; the few texts that hold it themselves are not cut.
_CUT = "\x1f"
_SPACE = "\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
_MARK = r"!-&(-/:-@\[-`{-~"  # without the apostrophe, which may belong to the letters after it
# Pieces that the tokenizer takes as one word.
_WORD = f"^ ?([{_LETTER}]+|[0-9]+|[{_MARK}]+)$"


def byte_alphabet() -> np.ndarray:
    """The character that byte-level BPE writes for each byte: its own if it can be seen, else one from 256 on."""
    seen = np.r_[33:127, 161:173, 174:256]
    alphabet = np.zeros(256, "<u4")
    alphabet[seen] = seen
    alphabet[alphabet == 0] = np.arange(256, 512 - len(seen))
    return alphabet


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer first splits a text into words and never merges bytes of two
    of them. It always splits between a letter and a mark, and before white space
    that follows anything else. So texts are cut there, and each distinct piece is
    encoded alone. Texts that hold a special token go through the tokenizer whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.alphabet = byte_alphabet()
        self.alphabet[ord("\n")] = ord("\n")  # stands between words, never in one
        self.uncut = "|".join([_CUT, *(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())])

    def _encode(self, texts: pa.Array) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]

    def _encode_words(self, words: pa.Array) -> Iterator[list[int]]:
        """The ids of texts that match ``_WORD``, straight from the tokenizer's merges."""
        data = "\n".join(words.to_numpy(zero_copy_only=False)).encode()
        written = self.alphabet[np.frombuffer(data, np.uint8)].tobytes().decode("utf-32-le")
        for word in written.split("\n")[:len(words)]:
            yield [token.id for token in self.model.tokenize(word)]

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        texts = pa.array(texts, pa.string())
        pieces = _pieces(texts)
        places = pieces.values.dictionary_encode()
        is_word = pc.match_substring_regex(places.dictionary, _WORD)
        # The ids of all distinct pieces, first of the words and then of the others.
        known, lengths = array("I"), []
        for ids in chain(self._encode_words(places.dictionary.filter(is_word)), self._encode(places.dictionary.filter(pc.invert(is_word)))):
            known.extend(ids)
            lengths.append(len(ids))
        known, lengths = np.array(known, "<u4"), np.array(lengths, np.int64)
        order = np.argsort(np.argsort(~is_word.to_numpy(zero_copy_only=False), kind="stable"))
        piece = order[places.indices.to_numpy()]
        sizes = lengths[piece]
        ends = np.cumsum(sizes)
        # Each id's place in ``known``: its piece's start there plus its place in the piece.
        taken = np.repeat((np.cumsum(lengths) - lengths)[piece] - (ends - sizes), sizes)
        taken += np.arange(len(taken))
        ids = known[taken]
        bounds = np.r_[0, ends][pieces.offsets.to_numpy()].tolist()
        encoded = [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        for i in np.flatnonzero(pc.match_substring_regex(texts, self.uncut).to_numpy(zero_copy_only=False)).tolist():
            encoded[i] = np.array(self._encode(texts[i:i + 1])[0], "<u4").tobytes()
        return encoded


def _pieces(texts: pa.Array) -> pa.ListArray:
    """Each text cut into pieces that a byte-level BPE tokenizer encodes alone as it does together."""
    cut = pc.replace_substring(pc.replace_substring(texts, " ", f"{_CUT} "), "\n", f"{_CUT}\n")
    cut = pc.replace_substring_regex(cut, f"([{_SPACE}]){_CUT}", r"\1")  # runs of white space stay whole
    cut = pc.replace_substring_regex(cut, f"{_CUT}\n([^{_SPACE}])", f"{_CUT}\n{_CUT}\\1")
    cut = pc.replace_substring_regex(cut, f"([{_LETTER}])([{_MARK}'])", f"\\1{_CUT}\\2")
    return pc.split_pattern(cut, _CUT)


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder; reading the tokenizer again for each task would take longer than many tasks do."""
    return WordEncoder(tokenizer_file)


def to_planes(ids: bytes, block_ids: int = BLOCK_IDS) -> tuple[list[int], bytes]:
    """Compressed planes of each block and their sizes."""
    compress = zstandard.ZstdCompressor(level=1).compress
    values = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    planes = [compress(np.ascontiguousarray(values[i:i + block_ids, p]).data)
              for i in range(0, len(values), block_ids) for p in range(4)]
    return list(map(len, planes)), b"".join(planes)


def from_planes(plane_bytes: list[int], planes: bytes) -> bytes:
    """The ids that ``to_planes`` was given."""
    decompress = zstandard.ZstdDecompressor().decompress
    ends = np.cumsum([0, *plane_bytes])
    parts = [decompress(planes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    blocks = []
    for i in range(0, len(parts), 4):
        block = np.empty((len(parts[i]), 4), np.uint8)
        for p in range(4):
            block[:, p] = np.frombuffer(parts[i + p], np.uint8)
        blocks.append(block.tobytes())
    return b"".join(blocks)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text and write the ids to ``path`` in ascending id order.

    A null text counts as empty and gives its end id alone. Null ids come first;
    rows that share an id are ordered by text. An empty table gives a store
    without segments. ``tokenizer_file`` must exist on every node.
    """
    end = np.array([end_id], "<u4").tobytes()
    source = (docs.select(docs[id_column].cast("bigint").alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
              .repartitionByRange("id").sortWithinPartitions("id", "text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        ids, texts, held = [], [], 0

        def segment():
            sizes, planes = to_planes(b"".join(texts))
            return rows({"shard": [shard], "start": [start], "doc_ids": [ids], "doc_lengths": [[len(t) // 4 for t in texts]],
                         "plane_bytes": [sizes], "planes": [planes]}, _SEGMENT)

        for part in text_slices(batches, "text", ENCODED_BYTES):
            for doc, tokens in zip(part.column("id").to_pylist(), encoder(tokenizer_file).encode(part.column("text"))):
                ids.append(doc)
                texts.append(tokens + end)
                held += len(tokens) // 4 + 1
                if held >= SEGMENT_IDS:
                    yield segment()
                    start, ids, texts, held = start + held, [], [], 0
        if ids:
            yield segment()

    source.mapInArrow(encode, _SEGMENT_DDL).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds the
    document's ids, end id included, as little-endian 32-bit integers.
    """
    stored = spark.read.schema(_SEGMENT_DDL).parquet(path)
    # One row per written file: small enough to order in one task and to broadcast.
    length = F.aggregate("doc_lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)
    shards = stored.groupBy("shard").agg(F.max(F.col("start") + length).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))

    def decode(batches):
        schema = pa.schema([("shard", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids, lengths = from_planes(row["plane_bytes"], row["planes"]), np.array(row["doc_lengths"])
                ends = np.cumsum(lengths)
                yield rows({"shard": np.full(len(ends), row["shard"]), "doc_id": row["doc_ids"], "start": row["start"] + ends - lengths,
                            "n_tokens": lengths, "ids": [ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]}, schema)

    found = stored.mapInArrow(decode, "shard int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    return (found.join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids"))
