"""Corpus operators against brute force on small made-up texts, odd rows included."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import keep_one_of_each
from ridelake.llm import repeated_passages, source_mix, url_filter
from ridelake.llm.components import components
from ridelake.llm.decontamination import find_benchmark_passages
from ridelake.llm.jobs import filtered_pages, mixed_documents
from ridelake.llm.license_scan import find_licenses, patience_align, scan_licenses
from ridelake.llm.license_templates import TEMPLATES
from ridelake.llm.personal_data import find_personal_data, find_spans
from ridelake.llm.quality_model import score_quality
from ridelake.llm.quality_rules import RULES, apply_rules
from ridelake.llm.repeated_passages import remove_repeated_passages
from ridelake.llm.simhash_groups import fingerprint, fingerprint_links, near_duplicate_groups
from ridelake.llm.source_mix import mix_sources, schedule, source_targets
from ridelake.llm.token_store import WordEncoder, from_planes, read_tokens, to_planes, write_tokens
from ridelake.llm.url_filter import Rule, canonical_url, filter_urls

SCHEMA = "doc_id bigint, text string, source string, lang string, id bigint, size string, spans int"
LONG = " ".join(f"w{i * i % 977}" for i in range(30_000))


def docs_of(spark, texts, sources=("a",)):
    """Documents with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, sources[i % len(sources)], "en", 7, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def odd(spark):
    """Null, empty, blank, very long and repeated texts, and a repeated row."""
    df = docs_of(spark, [None, "", " \n\t ", LONG, "same text here", "same text here", "ünï çödé 字"], ("a", None, "b"))
    return df.union(df.where("doc_id = 4"))


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice("the of river stone cloud under seven bright paper window") + str(pick.randrange(40)) for _ in range(n))


def test_components_follow_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = dict(components(spark.createDataFrame(links, "x bigint, y bigint")).collect())
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_fingerprint_links_connect_all_close_pairs(spark):
    pick = random.Random(5)
    prints = {pick.getrandbits(64) for _ in range(60)}
    prints |= {p ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64) for p in list(prints)[:40] for _ in range(6)}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    found = dict(components(fingerprint_links(df, 2)).collect())
    close = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert close and all(found[a] == found[b] for a, b in close)
    root = {p: p for p in signed}
    for _ in signed:
        changed = False
        for a, b in close:
            least = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = least
        if not changed:
            break
    assert all(found.get(p, p) == root[p] for p in signed)


def test_near_duplicates_on_odd_rows(spark):
    found = near_duplicate_groups(odd(spark)).collect()
    assert len(found) == 8
    group = {r["doc_id"]: r["component_id"] for r in found}
    assert group[0] == group[1] == group[2] == 0 and group[4] == group[5] == 4 and group[3] == 3
    assert fingerprint(None, 3) == 0
    assert near_duplicate_groups(odd(spark).limit(0)).count() == 0


def removed_by_brute_force(texts, length):
    starts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if starts[t[i:i + length]] > 1:
                gone[i:i + length] = True
        yield bytes(np.frombuffer(t, np.uint8)[~gone])


def test_repeated_passages_match_brute_force(spark):
    pick = random.Random(2)
    base = prose(1, 400)
    texts = [prose(i, 60) for i in range(4)]
    for _ in range(25):
        a, n = pick.randrange(len(base) - 500), pick.randrange(60, 500)
        copy = base[a:a + n]
        if pick.random() < 0.4:
            copy = copy[:n // 2] + "#" + copy[n // 2:]
        texts.append(prose(pick.random(), 10) + copy + prose(pick.random(), 10))
    texts += ["a" * 300, "b" * 129, "é" * 90, None, "", "short", texts[0]]
    found = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeated_passages(docs_of(spark, texts), 128).collect()}
    expected = removed_by_brute_force([(t or "").encode() for t in texts], 128)
    assert found == dict(enumerate(expected))


def test_benchmark_passages_match_brute_force(spark):
    items = [prose(50, 30), prose(51, 10), "Just four words, here", "", None, "x", prose(50, 30)]
    filler = prose(60, 40)
    texts = [filler, filler + " " + items[0], items[0].upper()[:150], "well JUST four-words HERE ok", "x y x", None, LONG, items[1] + "!" + items[0]]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)], "item_id int, text string, n_words string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in find_benchmark_passages(docs_of(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        words, hit, names = re.findall(r"[a-z0-9]+", (text or "").lower()), set(), set()
        for name, item in enumerate(items):
            wanted = re.findall(r"[a-z0-9]+", (item or "").lower())
            n = min(10, len(wanted))
            windows = {tuple(wanted[k:k + n]) for k in range(len(wanted) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    names.add(str(name))
        assert found[i] == (len(words), len(hit), sorted(names)), i
    assert find_benchmark_passages(docs_of(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_benchmark_passages_are_found_in_rows_without_an_id(spark):
    item = prose(3, 12)
    docs = spark.createDataFrame([(None, f"{prose(1, 30)} {item}"), (None, prose(2, 30)), (1, item), (2, prose(4, 30))], "doc_id bigint, text string")
    found = find_benchmark_passages(docs, spark.createDataFrame([("q", item)], "item_id string, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_hit"], r["item_ids"]) for r in found) == [(0, 0, []), (0, 12, ["q"]), (1, 12, ["q"]), (2, 0, [])]


def test_planes_round_trip():
    ids = np.random.default_rng(0).integers(0, 50_000, 150_001, np.uint32).tobytes()
    for data in (b"", ids[:4], ids):
        assert from_planes(*to_planes(data)) == data


def test_tokens_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(odd(spark), str(tmp_path / "tokens"), path)
    found = read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    whole = WordEncoder(path).tokenizer
    rows = sorted(((r["doc_id"], r["text"] or "") for r in odd(spark).collect()))
    start = 0
    assert len(found) == len(rows)
    for row, (doc, text) in zip(found, rows):
        ids = [*whole.encode(text, add_special_tokens=False).ids, 0]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_words_encode_as_in_whole_texts():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pick = random.Random(3)
    parts = ["a", "B", "é", " ", " ", "\n", "'s", "'", ".", ",", "1", "\t", "\x1c", "　", "字", "\r\n"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(5000)]
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == [encoder.tokenizer.encode(t).ids for t in texts]


def test_marks_and_special_tokens_encode_as_in_whole_texts():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pick = random.Random(4)
    parts = ["the", "a", "ß", "ж", "字", "\u0301", "7", " ", "  ", "\n", "\n\n", "\x1f", "\xa0", "'ll", "_", "$", "...", "-", "<|endoftext|>", "<|"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(5000)]
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == [encoder.tokenizer.encode(t).ids for t in texts]


def test_each_distinct_word_is_encoded_once():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    seen = []

    class Counted:
        """The part of a tokenizer that merges bytes, or the whole of it, with a list of what it was given."""
        def __init__(self, wrapped):
            self.wrapped = wrapped

        def tokenize(self, word):
            seen.append(word)
            return self.wrapped.tokenize(word)

        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return self.wrapped.encode_batch_fast(texts, **options)

    whole, encoder.tokenizer = encoder.tokenizer, Counted(encoder.tokenizer)
    encoder.model = Counted(whole.model)
    texts = ["so it is, it is.\nso it is", "so  it is; is it\nso"] * 50
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == [whole.encode(t).ids for t in texts]
    assert sorted(seen) == sorted(["so", "Ġit", "Ġis", ",", ".", "\n", "  it", ";"])


def test_personal_data_is_confirmed():
    # All numbers and addresses are made up for the test or come from published examples.
    text = "mail jo@ex.org or x@y, 10.0.0.300 and 10.0.0.30, card 4111 1111 1111 1111 not 4111 1111 1111 1112, +1 (555) 010-9999, GB82 WEST 1234 5698 7654 32"
    assert [(k, text[a:b]) for a, b, k, _ in find_spans(text)] == [
        ("email", "jo@ex.org"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert [s[2] for s in find_spans("SSN 078-05-1120")] == ["national_id"] and not find_spans("part 078-05-1120")


def test_ibans_end_where_their_country_says():
    # Published example numbers; the words around them are made up for the test.
    codes = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "PL61 1090 1014 0000 0712 1981 2874", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947",
             "DE89370400440532013000", "FR14 2004 1010 0505 0001 3M02 606"]
    for code in codes:
        for after in (" BIC CAIXESBB", " 12", " ABCD 1234", "", ", then"):
            text = f"REF AB12 3456 {code}{after}"
            assert [text[a:b] for a, b, kind, _ in find_spans(text) if kind == "iban"] == [code]
    assert [s[2] for s in find_spans(" ".join(codes)) if s[2] == "iban"] == ["iban"] * len(codes)
    assert not [s for s in find_spans("ES91 2100 0418 4502 0005 1333 BIC") if s[2] == "iban"]


def test_long_runs_take_linear_time(spark):
    texts = ["a" * 300_000 + "@", "1" * 300_000, "1." * 100_000, "+1" + "(" * 200_000]
    assert [len(find_spans(t)) for t in texts] == [0, 0, len(re.findall("x", "")) + 25_000, 0]
    assert find_personal_data(odd(spark)).where(F.size("spans") > 0).count() == 0


def test_rules_short_circuit_to_the_same_verdict(spark):
    texts = [prose(1, 80), "one two three " * 40, re.sub("[0-9]", "", prose(2, 80)).upper(), "few words", None]
    found = {r["doc_id"]: r for r in apply_rules(docs_of(spark, texts), measures=["n_words", "n_repeat_words"]).collect()}
    assert [found[i]["failed_rule"] is None for i in range(5)] == [True, False, False, False, False]
    assert found[1]["n_repeat_words"] == 120 and found[4]["n_words"] == 0
    assert apply_rules(odd(spark).limit(0)).count() == 0 and apply_rules(odd(spark), RULES[:1]).count() == 8


def test_quality_model_separates_held_out_documents(spark):
    texts = [prose(i, 60) if i % 3 else " ".join(w + "$$$" for w in prose(i, 60).split()) for i in range(120)] + [None, ""]
    docs = docs_of(spark, texts, ("a", "b", None))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] + [(500, 1), (3, None)], "doc_id bigint, quality int")
    found = {r["doc_id"]: r["kept"] for r in score_quality(docs, labels).collect()}
    assert all(found[i] == (i % 3 > 0) for i in range(60, 120)) and not found[120] and not found[121]
    assert score_quality(docs, labels.limit(0)).where("kept").count() == 120
    assert score_quality(docs.limit(0), labels).count() == 0


def test_toxic_documents_go_however_well_written(spark):
    # Prose and insults are made up for the test.
    texts = [prose(i, 60 if i % 7 else 2000) + (f" You {('blockhead', 'dimwit')[i % 8 // 4]}! " + prose(i + 500, 40) if i % 4 == 0 else "") for i in range(160)]
    docs = docs_of(spark, texts + ["$$$ " * 60] * 20)
    labels = spark.createDataFrame([(i, int(i < 160), int(i < 160 and i % 4 == 0)) for i in [*range(100), *range(160, 180)]], "doc_id bigint, quality int, toxic int")
    found = {r["doc_id"]: r["kept"] for r in score_quality(docs, labels).collect()}
    assert all(found[i] == (i % 4 > 0) for i in range(100, 160))


def test_mix_meets_its_targets(spark):
    docs = docs_of(spark, [prose(i, 20 + i * 7 % 90) for i in range(300)], ("a", "a", "a", "b", None)).union(odd(spark).withColumn("doc_id", F.col("doc_id") + 1000))
    mix, sized = mix_sources(docs, (1, 2, 3), block_words=16)
    taken = dict(mix.join(sized.dropDuplicates(["doc_id"]), "doc_id").groupBy("number").agg(F.sum("n_words")).collect())
    for row in sized.select("number", "source_size", "target").distinct().collect():
        assert abs(taken.get(row["number"], 0) - row["target"]) <= 1 and row["target"] <= 3 * row["source_size"]
    assert mix.groupBy("slot").agg(F.sum("n_words").alias("n")).where("n > 16").join(mix.agg(F.max("slot").alias("slot")), "slot", "left_anti").count() == 0
    assert sorted(mix.collect()) == sorted(mix_sources(docs, (1, 2, 3), block_words=16)[0].collect())
    assert mix_sources(docs.limit(0))[0].count() == 0


def test_every_stretch_of_the_schedule_keeps_the_shares(spark):
    targets = spark.createDataFrame([("a", 0, 1, 600.0), ("b", 1, 1, 300.0), ("c", 2, 1, 100.0)], "source string, number int, source_size bigint, target double")
    slots = schedule(targets, 1).toPandas().sort_values("slot")
    assert (slots.groupby("number").block.apply(lambda b: b.tolist() == list(range(len(b))))).all()
    for start in range(0, 900, 100):
        counts = slots.number[start:start + 100].value_counts()
        assert abs(counts[0] - 60) <= 4 and abs(counts[1] - 30) <= 4 and abs(counts[2] - 10) <= 4


def shares(spark, sizes, weights):
    found = source_targets(spark.createDataFrame([(f"s{i:05}", n) for i, n in enumerate(sizes)], "source string, size bigint"), weights, 3)
    return [r["target"] for r in found.orderBy("number").collect()]


def test_shares_stop_at_the_limit(spark):
    assert shares(spark, [10, 100, 100], [1]) == [30.0, 90.0, 90.0]
    assert shares(spark, [0, 5], [1]) == [0.0, 5.0] and shares(spark, [], [1]) == []
    pick = random.Random(7)
    sizes, weights = [int(pick.lognormvariate(5, 3)) for _ in range(2000)], [1, 2, 3]
    found = shares(spark, sizes, weights)
    assert abs(sum(found) - sum(sizes)) < 1e-6 * sum(sizes)
    per_weight = [t / weights[i % 3] for i, t in enumerate(found) if t < 3 * sizes[i]]
    assert max(per_weight) - min(per_weight) < 1e-6 * max(per_weight)
    assert all(t <= 3 * n and (t < 3 * n or t / weights[i % 3] <= max(per_weight) * (1 + 1e-9)) for i, (t, n) in enumerate(zip(found, sizes)))


def test_only_scheduled_sources_give_words(spark, monkeypatch):
    docs = docs_of(spark, [prose(i, 100) for i in range(20)], ("a", "b"))
    monkeypatch.setattr(source_mix, "schedule", lambda targets, words: schedule(targets, words).where("number = 1"))
    mix, sized = mix_sources(docs, (1, 2))
    assert [r["number"] for r in mix.join(sized, "row").select("number").distinct().collect()] == [1]


def test_urls(spark):
    urls = ["http://www.Bad.net/x/?b=2&a=1&utm_source=q#t", "https://bad.net/x?a=1&b=2", "https://bad.net/x?a=2", "https://sub.ok.org/", "http://ok.org", None, "no scheme", "http://a.com/de/1"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id bigint, url string, id string, block string")
    rules = [Rule("org", "/", "allow"), Rule("com", "/de/", "block"), Rule("a.com", "/de/1", "allow")]
    listed = spark.createDataFrame([("https://bad.net:443/x?b=2&a=1",), (None,), ("https://bad.net:443/x?b=2&a=1",), ("http://ok.org/",)], "url string")
    found = {r["page_id"]: r for r in filter_urls(pages, listed, rules).collect()}
    assert [found[i]["verdict"] for i in range(8)] == ["block", "block", "allow", "allow", "block", "allow", "allow", "allow"]
    assert found[3]["rule"] == "org/" and found[4]["rule"] is None and found[7]["rule"] == "a.com/de/1" and found[6]["host"] == ""
    assert filter_urls(pages, listed.limit(0), rules).where("verdict = 'block'").count() == 0
    assert pages.select(canonical_url(F.col("url"))).distinct().count() == 6


def test_licenses(spark):
    mit = TEMPLATES[0][1]
    edited = prose(1, 50) + " " + mit.replace("sublicense", "lend").replace("WITHOUT WARRANTY", "WITH NO WARRANTY") + " " + prose(2, 50)
    name, coverage, first, end = find_licenses(edited)[0]
    assert name == "MIT" and 0.9 < coverage < 1 and first == 50 and end == 50 + len(re.findall(r"\w+", mit)) + 1
    assert find_licenses(mit[:len(mit) // 2]) == [] and find_licenses(None) == []
    assert patience_align("a b c d e".split(), "a x c d y e".split()) == [(0, 0), (2, 2), (3, 3), (4, 5)]
    assert scan_licenses(odd(spark)).where(F.size("licenses") > 0).count() == 0


def test_related_licences_are_told_apart():
    for name, text in TEMPLATES:
        notice = re.sub(r"[][]", "", text)
        assert [f[0] for f in find_licenses(f"{prose(1, 30)} {notice} {prose(2, 30)}")] == [name]
    gpl = re.sub(r"[][]", "", dict(TEMPLATES)["GPL-3.0-or-later"])
    for other in ("Licensed under CC BY-ND 4.0.", "Licensed under CC BY-NC-SA 4.0.", "Licensed under CC BY 3.0.", "Licensed under the Apache License, Version 1.1.",
                  "This work is licensed under the GNU General Public License, version 2.", "This work is licensed under the GNU Lesser General Public License, version 3.",
                  gpl.replace("version 3", "version 2"), gpl.replace("General", "Affero General")):
        assert find_licenses(other) == []
    both = find_licenses("Text licensed under CC BY-NC 4.0. Data licensed under CC BY 4.0. Code licensed under the Apache License v2.")
    assert [(f[0], f[2], f[3]) for f in both] == [("Apache-2.0", 14, 20), ("CC-BY-4.0", 8, 13), ("CC-BY-NC-4.0", 1, 7)]


def test_rows_that_share_an_id_are_mixed_one_by_one(spark, tmp_path):
    df = docs_of(spark, [prose(i, 40) for i in range(6)], ("a", "b"))
    df = df.union(df.where("doc_id = 1")).union(df.where("doc_id = 2").withColumn("doc_id", F.lit(None).cast("bigint")))
    df.write.parquet(str(tmp_path / "documents.parquet"))
    found = mixed_documents(spark, str(tmp_path)).collect()
    assert len(found) == 8 and all(r["taken"] <= 3 * r["size"] for r in found)
    for target in {r["target"] for r in found}:
        assert abs(sum(r["taken"] for r in found if r["target"] == target) - target) <= 1


def test_one_of_repeated_rows_stays_in_the_corpus(spark):
    df = docs_of(spark, ["same text here", "same text here", prose(1, 40), prose(2, 40)])
    kept = keep_one_of_each(spark, df.union(df.where("doc_id in (0, 2)")), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3] and kept.columns == df.columns


def test_listed_pages_pass_through_the_filter(spark, monkeypatch):
    pages = spark.createDataFrame([(1, "http://a.com/x"), (2, "http://a.com/y")], "page_id bigint, url string")
    listed = pages.where("page_id = 1").select("url")
    assert {r["page_id"]: r["verdict"] for r in filter_urls(pages, listed).collect()} == {1: "block", 2: "allow"}
    built = url_filter.url_filter
    monkeypatch.setattr(url_filter, "url_filter", lambda canonical: built(canonical).limit(0))
    assert {r["page_id"]: r["verdict"] for r in filter_urls(pages, listed).collect()} == {1: "allow", 2: "allow"}


def test_pages_without_text_are_listed(spark, tmp_path):
    full = "<html><script>" + "var x; " * 200 + "</script><p>" + "word " * 80 + "</p></html>"
    pages = [(1, "http://a.com/full", full), (2, "http://a.com/thin", full.replace("word ", "")), (3, "http://www.a.com/thin?ref=1", full),
             (4, "http://best-casino.net/", full), (5, "http://a.com/none", None), (6, None, full)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r["page_id"]: r["verdict"] for r in filtered_pages(spark, str(tmp_path)).collect()}
    assert found == {1: "allow", 2: "block", 3: "block", 4: "block", 5: "block", 6: "allow"}


def test_passages_shared_with_a_row_without_an_id_are_cut(spark):
    pick = random.Random(9)
    shared, own = (" ".join(str(pick.random()) for _ in range(50))[:900] for _ in range(2))
    texts = [(None, "a" * 300 + shared), (1, own[:130] + shared), (2, own)]
    df = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id bigint, text string, id string")
    found = {r["doc_id"]: bytes(r["kept"]).decode() for r in repeated_passages.remove_repeated_passages(df).collect()}
    assert found == {None: texts[0][1], 1: own[:130], 2: own}


def test_a_one_word_item_carries_one_word_per_hit(spark):
    items = spark.createDataFrame([("a", "river"), ("b", "two words"), ("c", None)], "item_id string, text string")
    docs = docs_of(spark, ["river " * 500 + "two words", "Two, words. rivers", None])
    found = {r["doc_id"]: (r["n_hit"], r["item_ids"]) for r in find_benchmark_passages(docs, items).collect()}
    assert found == {0: (502, ["a", "b"]), 1: (2, ["b"]), 2: (0, [])}


def test_corpus_mix_keeps_every_source_and_rows_without_an_id(spark):
    lone = prose(1, 5000)
    rows = [(0, lone, "lone"), *[(i, prose(i, 100), "many") for i in range(1, 60)], (None, prose(99, 100), "many"), (None, None, "many")]
    docs = spark.createDataFrame([(i, t, s, len(t or "")) for i, t, s in rows], "doc_id bigint, text string, source string, n_chars bigint")
    kept = corpus_pipeline.mix(spark, docs, "").collect()
    words = {s: sum(len(r["text"].split()) for r in kept if r["source"] == s) for s in ("lone", "many")}
    total = sum(len((t or "").split()) for _, t, _ in rows)
    assert abs(words["lone"] - total / 3) <= 2 and abs(words["many"] - total * 2 / 3) <= 2
    assert all(r["n_chars"] == len(r["text"]) for r in kept) and any(r["doc_id"] is None for r in kept)
    assert all(lone.startswith(r["text"]) for r in kept if r["source"] == "lone")
    assert corpus_pipeline.mix(spark, docs.limit(0), "").collect() == []


def test_quality_is_scored_in_a_session_that_observes_metrics(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    docs = docs_of(spark, [prose(i, 120) if i % 2 else "### $$$ !!! " * 9 for i in range(60)])
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS quality", "0 AS toxic")
    assert score_quality(docs, labels).count() == 60
