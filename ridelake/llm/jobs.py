"""Corpus jobs over a folder of tables: ``documents``, ``pages``, ``labels`` and ``benchmark``.

Each takes ``(spark, root)`` and reads ``{root}/{table}.parquet`` in whole; conversations are passed in as a table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.common import stored
from ridelake.llm.conversation_repair import conversation_digests, plan_repairs, repaired_turns
from ridelake.llm.decontamination import find_benchmark_passages
from ridelake.llm.filter_audit import audit_filters, document_failures
from ridelake.llm.license_scan import scan_licenses
from ridelake.llm.personal_data import find_personal_data
from ridelake.llm.quality_model import score_quality
from ridelake.llm.quality_rules import apply_rules
from ridelake.llm.repeated_passages import remove_repeated_passages
from ridelake.llm.secret_scan import scan_secrets
from ridelake.llm.simhash_groups import near_duplicate_groups
from ridelake.llm.source_mix import mix_sources
from ridelake.llm.token_store import read_tokens, write_tokens
from ridelake.llm.url_filter import Rule, canonical_url, filter_urls, url_host
from ridelake.session import run_dir

MIX_WEIGHTS = (1, 2, 3)
URL_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
# Hosts named like this are taken as spam; pages seen on them are listed.
SPAM_HOST = r"spam|casino|pills"
# Pages that show fewer words are listed too.
MIN_PAGE_WORDS = 50


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    mix, sized = mix_sources(table(spark, root, "documents"), MIX_WEIGHTS)
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return (sized.join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encodes the corpus to a token store and reads each document's place and checksum back."""
    path = run_dir(spark, "tokens")
    write_tokens(table(spark, root, "documents"), path, tokenizer_file())
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _spans_of(*kinds: str):
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _listed(spans):
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, counted: tuple[str, ...]) -> DataFrame:
    """Spans per document with the number of each ``counted`` kind and a hash of the counted spans."""
    return found.select("doc_id", *[F.size(_spans_of(k)).cast("bigint").alias(f"n_{k}") for k in counted],
                        F.sha2(_listed(_spans_of(*counted)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts by kind, and where it stands."""
    return _span_report(find_personal_data(table(spark, root, "documents")), ("email", "ip", "card", "phone"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Keys, passwords and random strings in each document: counts by kind, and where they stand."""
    return _span_report(scan_secrets(table(spark, root, "documents")), ("assign", "access", "hex"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    found = near_duplicate_groups(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def filtered_pages(spark: SparkSession, root: str) -> DataFrame:
    """Judges every page by host rules and by a list of URLs that led to spam hosts or to pages with hardly any text.

    The list holds canonical URLs, so it also blocks a listed page under its other addresses.
    """
    pages = table(spark, root, "pages")
    seen = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>", " "), r"<[^>]*>", " ")
    thin = F.coalesce(F.regexp_count(seen, F.lit(r"\S+")), F.lit(0)) < MIN_PAGE_WORDS
    listed = pages.where(url_host(F.col("url")).rlike(SPAM_HOST) | thin).select(canonical_url(F.col("url")).alias("canonical"))
    listed = listed.select(F.concat(F.lit("http://"), "canonical").alias("url"))
    return filter_urls(pages, listed, URL_RULES)


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return scan_licenses(table(spark, root, "documents"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document, from its text and from its source."""
    return score_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def ruled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document and the verdict of the quality rules."""
    found = apply_rules(table(spark, root, "documents"), measures=("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (found.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("failed_rule").isNull())
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rule"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages found elsewhere are cut."""
    found = remove_repeated_passages(table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return (found.withColumn("n_removed", removed)
            .select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
                    F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in each document."""
    found = find_benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each source in every order, and which labelled documents go with it."""
    failures = document_failures(table(spark, root, "documents"))
    labels = (table(spark, root, "labels").groupBy(F.col("doc_id").alias("id"))
              .agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")))
    return audit_filters(failures.join(labels, "id", "left"))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns``, with a hash of the repaired turns."""
    turns = stored(turns, "conversation_turns")
    plans = stored(plan_repairs(turns), "conversation_repairs")
    digests = conversation_digests(repaired_turns(turns, plans))
    hashes = digests.select(F.col("conv_id").alias("of"), F.col("sha256").alias("repaired_sha256"))
    return (plans.join(hashes, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
            .fillna({"repaired_sha256": hashlib.sha256(b"").hexdigest()}))
