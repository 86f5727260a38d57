"""Filter audits against running every chain over every document."""

import random
from itertools import permutations

from ridelake.llm.filter_audit import FILTERS, audit_filters, document_failures
from ridelake.llm.jobs import filter_interactions

SCHEMA = "doc_id bigint, text string, source string, part int, failed string"


def failures(docs):
    """The letters of the filters that each document fails, one rule at a time."""
    out = []
    for i, text, *_ in docs:
        text = text or ""
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        failed = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
        failed += "C" * (100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text)) + "D" * any(c in "#$%&*|" for c in text)
        failed += "E" * any((t or "") == text and j is not None and (i is None or j < i) for j, t, *_ in docs)
        out.append(failed)
    return out


def brute_force(docs, labels):
    failed = failures(docs)
    rows = {}
    for part in {s or "" for _, _, s, *_ in docs}:
        mine = [(f, *labels.get(d[0], (0, 0))) for d, f in zip(docs, failed) if (d[2] or "") == part]
        lost = dict.fromkeys(FILTERS, 0)
        for order in map("".join, permutations(FILTERS)):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[0]]
                left = [m for m in left if name not in m[0]]
                lost[name] += len(gone)
                rows[part, order, step] = [len(left), len(gone), sum(name in m[0] for m in mine) - len(gone), sum(m[0] == name for m in mine),
                                           sum(m[1] == 1 for m in gone), sum(m[2] == 1 for m in gone)]
        for (p, order, step), counts in rows.items():
            if p == part:
                counts.append(lost[order[step - 1]])
    return rows


def made_up_documents():
    pick = random.Random(2)
    base = [" ".join(pick.choice(["river", "Stone", "under", "$5", "CLOUD", "é", *[f"w{i}" for i in range(60)]]) for _ in range(pick.choice([3, 49, 50, 70, 200])))
            for _ in range(25)]
    texts = [None, "", " \n\t", "x " * 60, "w " * 90_000, *base, *pick.choices(base, k=20)]
    return [(i, t, pick.choice(["a", "b", None, ""]), 1, "x") for i, t in enumerate(texts)]


def test_counts_match_every_chain(spark, tmp_path):
    docs = made_up_documents()
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)}
    spark.createDataFrame(docs, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *q) for i, q in labels.items()], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {tuple(r)[:3]: list(r)[3:] for r in filter_interactions(spark, str(tmp_path)).collect()}
    assert found == brute_force(docs, labels)


def test_copies_rows_sharing_an_id_and_rows_without_one(spark):
    rows = [(3, "same", "a", 1, "x"), (3, "same", "a", 1, "x"), (5, "same", "b", 1, "x"), (None, "same", "b", 1, "x"), (None, "alone", "b", 1, "x")]
    found = document_failures(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r["id"]), r["failed"] >> 4) for r in found) == [("3", 0), ("3", 0), ("5", 1), ("None", 0), ("None", 1)]


def test_no_documents(spark):
    failed = document_failures(spark.createDataFrame([], SCHEMA)).selectExpr("*", "true AS good", "true AS toxic")
    assert audit_filters(failed).collect() == []
