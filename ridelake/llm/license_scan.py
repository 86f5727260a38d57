"""Licence texts in documents, found by patience alignment with templates.

Words that occur exactly once in both the document and the template are safe anchors.
The longest run of anchors in the same order on both sides is kept, and the gaps between
them are aligned in the same way, so edits inside a licence cost only the
words they touch. The share of template words that were aligned is the coverage.

Related licences differ in a word or a number, which coverage cannot tell. A template marks such
words with brackets, and a place counts only if it holds them exactly.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.llm.common import rows
from ridelake.llm.license_templates import TEMPLATES

MIN_COVERAGE = 0.8
_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
_VERSION = re.compile(r"v?([0-9]+(?:\.[0-9]+)*?)(?:\.0)*")
_MARKED = re.compile(r"\[([^]]*)\]")


def words_of(text: str | None) -> list[str]:
    """Words and numbers in lower case; v3, 3 and 3.0 are the same."""
    return [w if w[-1] > "9" else _VERSION.sub(r"\1", w) if _VERSION.fullmatch(w) else w for w in _WORD.findall((text or "").lower())]


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest selection of pairs, sorted by first part, whose second parts also increase."""
    tails, ends, before = [], [], {}
    for pair in pairs:
        at = bisect_left(tails, pair[1])
        before[pair] = ends[at - 1] if at else None
        tails[at:at + 1], ends[at:at + 1] = [pair[1]], [pair]
    chain, pair = [], ends[-1] if ends else None
    while pair:
        chain.append(pair)
        pair = before[pair]
    return chain[::-1]


def patience_align(left: Sequence[str], right: Sequence[str]) -> list[tuple[int, int]]:
    """Places of equal words in both sequences, in order on both sides."""
    found, gaps = [], [(0, len(left), 0, len(right))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and left[a] == right[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and left[b - 1] == right[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        once_left, once_right = ({w for w, n in Counter(side).items() if n == 1} for side in (left[a:b], right[c:d]))
        shared = once_left & once_right
        place = {right[j]: j for j in range(c, d) if right[j] in shared}
        anchors = longest_increasing([(i, place[left[i]]) for i in range(a, b) if left[i] in shared])
        if anchors:
            found += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(found)


@lru_cache(maxsize=4)
def _prepared(templates: tuple) -> list[tuple[str, list[str], Counter, list[tuple[int, int]]]]:
    """Name, words, their counts and the places of the marked runs of each template."""
    out = []
    for name, text in templates:
        marked = [(len(words_of(text[:m.start()])), len(words_of(text[:m.end()]))) for m in _MARKED.finditer(text)]
        out.append((name, words_of(text), Counter(words_of(text)), marked))
    return out


def _marked_places(words: list[str], template: list[str], marked: list[tuple[int, int]], reach: int) -> Iterator[list[tuple[int, int]]]:
    """The template aligned around each place of its first marked run, where the other runs are whole, too."""
    first, end = marked[0]
    name, at = template[first:end], -1
    for _ in range(words.count(name[0])):
        at = words.index(name[0], at + 1)
        if words[at:at + len(name)] != name:
            continue
        # Both sides are aligned from the name outwards, so that the nearest words count.
        before = patience_align(words[max(0, at - reach):at][::-1], template[:first][::-1])
        after = patience_align(words[at + len(name):at + len(name) + reach], template[end:])
        pairs = ([(at - 1 - i, first - 1 - j) for i, j in before[::-1]] + [(at + k, first + k) for k in range(len(name))]
                 + [(at + len(name) + i, end + j) for i, j in after])
        place = {j: i for i, j in pairs}
        if all(place.get(j, -1) == place.get(a, -2) + j - a for a, b in marked for j in range(a, b)):
            yield pairs


def find_licenses(text: str | None, templates: tuple = TEMPLATES, min_coverage: float = MIN_COVERAGE) -> list[tuple[str, float, int, int]]:
    """(licence, coverage, first word, end word) of the best place of each licence found.

    Every stretch of the text that could hold a template is aligned with it: a place where one of the
    template's rarest words in the text stands, with room for the template on both sides. Templates with marked
    words are aligned wherever these stand.
    """
    words = words_of(text)
    counts, best = Counter(words), {}
    for name, template, needed, marked in _prepared(templates):
        if sum(min(n, counts[w]) for w, n in needed.items()) < min_coverage * len(template):
            continue
        reach = int(len(template) / min_coverage) + 1
        if marked:
            for pairs in _marked_places(words, template, marked, reach):
                coverage = len(pairs) / len(template)
                if coverage >= max(min_coverage, best.get(name, (0,))[0]):
                    best[name] = (coverage, pairs[0][0], pairs[-1][0] + 1)
            continue
        # At most a fifth of the words may be missing, so one of these must be there.
        spare = int((1 - min_coverage) * len(template)) + 1
        rare, allowance = set(), 0
        for word in sorted(needed, key=lambda w: (counts[w], w)):
            rare.add(word)
            allowance += needed[word]
            if allowance >= spare:
                break
        tried = -1
        for i in (i for i, w in enumerate(words) if w in rare):
            if i < tried:
                continue
            start, tried = max(0, i - reach), i + reach // 2 + 1
            pairs = patience_align(words[start:tried + reach], template)
            coverage = len(pairs) / len(template)
            if coverage >= max(min_coverage, best.get(name, (0,))[0]):
                best[name] = (coverage, start + pairs[0][0], start + pairs[-1][0] + 1)
    return [(name, *place) for name, place in sorted(best.items())]


_FOUND = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("end_word", pa.int64())])


def scan_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, min_coverage: float = MIN_COVERAGE,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id, licenses array<struct<license, coverage, first_word, end_word>>``, by name.

    ``templates`` are pairs of a licence and its text, in which brackets mark the words that a place must hold exactly.
    Null texts, and texts without a licence, give an empty array. Of several places with one licence, the
    one with the best coverage counts, the later on a tie. Repeated rows each give a row; other columns are ignored.
    """
    source, templates = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")), tuple(map(tuple, templates))

    def scan(batches):
        for batch in batches:
            schema = pa.schema([batch.schema.field("id"), ("licenses", pa.list_(_FOUND))])
            found = [[dict(zip(("license", "coverage", "first_word", "end_word"), f)) for f in find_licenses(t.as_py(), templates, min_coverage)]
                     for t in batch.column("text")]
            yield rows({"id": batch.column("id"), "licenses": found}, schema)

    return source.mapInArrow(scan, f"id {source.schema['id'].dataType.simpleString()}, "
                                   "licenses array<struct<license:string,coverage:double,first_word:bigint,end_word:bigint>>").withColumnRenamed("id", id_column)
