"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Every kind has a pattern. Payment cards must pass the Luhn check and IBANs the
mod-97 check; addresses and phone numbers have limits on their parts. A
confirmed span starts with its kind's score, and words near it that usually
introduce such data raise the score. Kinds without a checksum of their own,
such as national identity numbers, are reported only with such context.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.llm.common import rows

# Kinds in the order in which spans at one position are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
# Score of a confirmed span without context; spans below MIN_SCORE are not reported.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.6, "iban": 0.9, "national_id": 0.3}
CONTEXT = {
    "email": ("email", "e-mail", "mail", "contact"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "credit", "visa", "mastercard", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank"),
    "national_id": ("ssn", "social security", "national id", "identity number"),
}
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40
MIN_SCORE = 0.5

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_IBAN_HEAD = re.compile(r"\b[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9]{4})")
# Characters of an IBAN by country.
_IBAN_LENGTHS = {country: int(length) for length, countries in (item.split(":") for item in (
    "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV",
    "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG", "25:LY PT ST",
    "26:IS TR", "27:BI DJ FR GR IT MC MR SM", "28:AL AZ BY CY DO GT HN HU LB NI PL SV", "29:BR EG PS QA UA", "30:JO KW MU YE",
    "31:MT SC", "32:LC", "33:RU")) for country in countries.split()}
_IBAN_OF_LENGTH = {n: re.compile(rf"[A-Z0-9]{{4}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") + r"\b")
                   for n in set(_IBAN_LENGTHS.values())}
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod97(iban: str) -> bool:
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Going from one @ to the next keeps long runs of letters linear; a pattern
    # for the part before the @ would rescan such a run from each of its letters.
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = at - (len(name) - len(name.rstrip(_LOCAL)))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield m.span()


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                yield m.span()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    # The country says where an IBAN ends, so words after it are not taken in. For other countries the longest end counts.
    free = 0
    for head in _IBAN_HEAD.finditer(text):
        if head.start() < free:
            continue
        m = _IBAN_OF_LENGTH.get(_IBAN_LENGTHS.get(head[0][:2]), _IBAN).match(text, head.start())
        code = m[0].replace(" ", "") if m else ""
        if 15 <= len(code) <= 34 and passes_mod97(code):
            free = m.end()
            yield m.span()


def _national_ids(text: str) -> Iterator[tuple[int, int]]:
    for m in _NATIONAL_ID.finditer(text):
        yield m.span()


_FINDERS = {"email": _emails, "ip": _ips, "card": _cards, "phone": _phones, "iban": _ibans, "national_id": _national_ids}


def score_span(text: str, kind: str, start: int, end: int) -> float:
    """The kind's own score, raised when an introducing word stands near the span."""
    near = f"{text[max(0, start - CONTEXT_CHARS):start]} {text[end:end + CONTEXT_CHARS]}".lower()
    found = any(re.search(rf"\b{re.escape(word)}\b", near) for word in CONTEXT[kind])
    return SCORES[kind] + CONTEXT_BONUS * found


def find_spans(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, kind, score) of all personal data, by start and then by kind."""
    found = []
    for kind in KINDS:
        for start, end in _FINDERS[kind](text):
            score = score_span(text, kind, start, end)
            if score >= MIN_SCORE:
                found.append((start, end, kind, score))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its spans: ``id, spans array<struct<kind, start, end, score>>``.

    Offsets count code points and ends are exclusive. Spans of one kind never
    overlap. A null or empty text has no spans; repeated rows each give a row;
    other columns are ignored.
    """
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def scan(batches):
        for batch in batches:
            schema = pa.schema([batch.schema.field("id"), pa.field("spans", pa.list_(_SPAN))])
            spans = [[{"kind": k, "start": a, "end": b, "score": s} for a, b, k, s in find_spans(t.as_py() or "")]
                     for t in batch.column("text")]
            yield rows({"id": batch.column("id"), "spans": spans}, schema)

    out = source.mapInArrow(scan, f"id {id_type}, spans array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    return out.withColumnRenamed("id", id_column)
