"""Secrets in texts and code: known forms, and strings that nothing around them explains.

Keys and passwords of known forms are found by pattern. Others give themselves
away by being random: near a word such as ``credential``, a string is compressed
with zstandard, primed with common identifiers and with the text around the
string. Names and words shrink to a few bytes; what does not shrink is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ridelake.llm.common import rows

# Kinds in the order in which spans at one position are listed.
KINDS = ("assign", "access", "hex", "novel")

_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
# Run on lower-cased bytes, so it finds either case. Bytes of other letters match nothing here.
_ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]++)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(rb"[0-9a-f]{16,}")
MIN_ASSIGNED = 12

SENSITIVE = (b"passw", b"passphrase", b"pwd", b"secret", b"token", b"apikey", b"api_key", b"api-key", b"private key", b"private_key",
             b"access key", b"access_key", b"credential", b"bearer", b"authorization", b"signature")
_SENSITIVE = re.compile(b"|".join(map(re.escape, SENSITIVE)))
_CANDIDATE = re.compile(rb"(?<![A-Za-z0-9+/_-])[A-Za-z0-9][A-Za-z0-9+/_-]{14,}=*")
# A candidate starts within so many bytes after a sensitive word; so many bytes on each side prime the compressor.
REACH = 48
AROUND = 512
# Share of a candidate's bytes that must remain after compression: random strings keep all, names 0.6 to 0.9.
MIN_NOVELTY = 0.95
_BLOCK_HEADER = 3

# Parts of common identifiers.
IDENTIFIERS = (
    "access account action address admin agent alias api app application archive argument array attribute auth author backup base batch "
    "binary bucket buffer build cache callback cert certificate channel check class client cluster code column command comment commit "
    "config connection constant container content context cookie count create credential current customer data database date debug default "
    "delete description device directory document domain download email enable encoding endpoint engine environment error event example "
    "export expires factory field file filter format function gateway generate global group handler hash header host image import index "
    "input instance integration interface internal invoice item job json key label language level library limit link list local location "
    "login manager master max message meta method model module name network node number object option order output owner package page parameter "
    "parent password path payment permission pipeline placeholder plugin policy port prefix primary private process product production "
    "profile project property protocol provider proxy public query queue read record refresh region release remote request resource response retry "
    "result role route sample schema scope script search second secret section security select server service session setting signature socket "
    "source stack staging start state status storage stream string subject support system table target template temporary test text thread "
    "timeout timestamp title token total transaction type update upload user username value variable vault version view webhook window worker write your")


@lru_cache(maxsize=8)
def _primed(identifiers: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=words, write_content_size=False)


def novelty(candidate: bytes, around: bytes, identifiers: bytes) -> float:
    """Bytes that ``candidate`` adds to the compressed text around it, per byte of its own."""
    stream = _primed(identifiers).compressobj()
    stream.compress(around + b" ")
    stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    added = stream.compress(candidate) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    return (len(added) - _BLOCK_HEADER) / len(candidate)


def _assigned(lower: bytes) -> Iterator[tuple[int, int]]:
    if any(word in lower for word in _KEYWORDS):
        for m in _ASSIGN.finditer(lower):
            if m.end(1) - m.start(1) >= MIN_ASSIGNED:
                yield m.span()


def _novel(text: bytes, lower: bytes, known: list[tuple[int, int]], identifiers: bytes) -> Iterator[tuple[int, int]]:
    """Random strings near sensitive words, outside the ``known`` spans. Repeats of a string share its first judgement."""
    if not any(word in lower for word in SENSITIVE):
        return
    known, at, free, judged = sorted(known), 0, 0, {}
    for word in _SENSITIVE.finditer(lower):
        begin = max(free, word.end())
        while head := _CANDIDATE.search(text, begin, max(begin, word.end() + REACH) + 15):
            start, end = _CANDIDATE.match(text, head.start()).span()
            if start > word.end() + REACH:
                break
            begin = free = end
            while at < len(known) and known[at][1] <= start:
                at += 1
            found = text[start:end]
            if (at < len(known) and known[at][0] < end) or not re.search(rb"[0-9]", found) or not re.search(rb"[A-Za-z]", found):
                continue
            if found not in judged:
                around = lower[max(0, start - AROUND):start] + lower[end:end + AROUND].replace(found.lower(), b"")
                judged[found] = novelty(found.lower(), around, identifiers)
            if judged[found] >= MIN_NOVELTY:
                yield start, end


def find_secrets(text: str, identifiers: str = IDENTIFIERS) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets in code points, by start and then by kind."""
    data = text.encode()
    lower = data.lower()
    found = [(*span, 0) for span in _assigned(lower)]
    found += [(*m.span(), 1) for m in _ACCESS.finditer(data)]
    found += [(*m.span(), 2) for m in _HEX.finditer(data)]
    found += [(*span, 3) for span in _novel(data, lower, [s[:2] for s in found], identifiers.encode())]
    found.sort(key=lambda s: (s[0], s[2]))
    if not text.isascii():
        # Characters up to each offset, counted from one offset to the next.
        place, characters, before = {}, 0, 0
        for offset in sorted({o for s in found for o in s[:2]}):
            characters += len(data[before:offset].decode())
            place[offset], before = characters, offset
        found = [(place[start], place[end], kind) for start, end, kind in found]
    return [(start, end, KINDS[kind]) for start, end, kind in found]


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def scan_secrets(docs: DataFrame, identifiers: str = IDENTIFIERS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its secrets: ``id, spans array<struct<kind, start, end>>``.

    Offsets count code points and ends are exclusive. Spans of one kind never overlap, and ``novel`` ones
    lie outside all others. ``identifiers`` are words that count as known wherever they stand. Texts are
    read whole, whatever their length; a null or empty text has no spans. Repeated rows each give a row,
    an empty table gives none, and other columns are ignored.
    """
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))

    def scan(batches):
        for batch in batches:
            schema = pa.schema([batch.schema.field("id"), pa.field("spans", pa.list_(_SPAN))])
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t.as_py() or "", identifiers)]
                     for t in batch.column("text")]
            yield rows({"id": batch.column("id"), "spans": spans}, schema)

    out = source.mapInArrow(scan, f"id {source.schema['id'].dataType.simpleString()}, spans array<struct<kind:string,start:bigint,end:bigint>>")
    return out.withColumnRenamed("id", id_column)
