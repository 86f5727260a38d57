"""Turns raw documents into a training corpus of token ids.

Poor documents go, one document of each group of near-duplicates stays, documents with
benchmark passages go, the rest is mixed to target weights and encoded.
"""

from __future__ import annotations

import re
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ridelake.llm import jobs
from ridelake.llm.common import stored
from ridelake.llm.decontamination import find_benchmark_passages
from ridelake.llm.quality_model import score_quality
from ridelake.llm.simhash_groups import near_duplicate_groups
from ridelake.llm.source_mix import mix_sources
from ridelake.llm.token_store import read_tokens, write_tokens
from ridelake.session import run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality model rejects."""
    scores = score_quality(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.join(scores.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates, and of rows that repeat it, one."""
    groups = near_duplicate_groups(docs)
    kept = docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    return (kept.join(shared, "doc_id", "left_anti").select(docs.columns)
            .union(kept.join(shared, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of benchmark items."""
    found = find_benchmark_passages(docs, jobs.table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its share of words.

    A document comes once for each time that the mix takes all of its words. Where the mix takes only its
    first words, which happens to one document of a source, a copy holds just these. Rows are told apart by a
    number, so neither shared nor missing ids matter. The token store puts documents in order of their ids.
    """
    numbered = stored(docs.withColumn("mix_row", F.monotonically_increasing_id()), "numbered")
    slots, sized = mix_sources(numbered, jobs.MIX_WEIGHTS, id_column="mix_row")
    taken = (slots.groupBy("mix_row").agg(F.sum("n_words").alias("words")).join(sized.select("mix_row", "size"), "mix_row")
             .select("mix_row", F.floor(F.col("words") / F.col("size")).alias("copies"), (F.col("words") % F.col("size")).alias("rest")))
    whole = numbered.join(taken.where("copies > 0"), "mix_row").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    part = numbered.join(taken.where("rest > 0"), "mix_row").withColumn("text", first_words("text", "rest"))
    if "n_chars" in docs.columns:
        part = part.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return whole.select(docs.columns).union(part.select(docs.columns))


@F.pandas_udf(StringType())
def first_words(text: pd.Series, n: pd.Series) -> pd.Series:
    """Each text up to the end of its n-th word."""
    return pd.Series([t[:next(islice(WORD.finditer(t), k - 1, None)).end()] for t, k in zip(text, n)], dtype=object)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the corpus as token ids; returns where each document lies in it."""
    path = run_dir(spark, "corpus-tokens")
    write_tokens(docs, path, jobs.tokenizer_file())
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("token output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's result is written before the next one reads it."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
