"""Document quality from a classifier and from what else its site holds.

A logistic model gives each document evidence of its own. The mean evidence of a host, and of a
path under it, says how good that site's documents usually are. Sites with few documents say
little, so each level's mean is drawn towards the level above it, more strongly the less the
sites of that level differ (empirical Bayes). The site's odds then shift the document's.

Well-formed prose can still be toxic, so a second logistic model weighs the words that a document holds
anywhere. It counts each word once: a single insult weighs as much in a long text as in a short one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import rows, stored
from ridelake.llm.quality_rules import TextMeasures
from ridelake.session import run_dir

FEATURES = ("symbols", "capitals", "repeats", "lines", "marks", "letters", "variety")
# Labelled documents that the model is fitted on at most.
TRAINING_ROWS = 20_000
THRESHOLD = 0.5
# Words that the toxicity model is fitted on at most, those that tell the labels apart best, and in how many documents each must occur.
VOCABULARY = 1 << 14
LEAST_DOCUMENTS = 3
# A site's odds may shift a document's by this many nats either way; good pages on poor sites stay.
MOST_SHIFT = 1.0
_WORD = re.compile(r"[^\W\d_]+")


def text_features(text: str | None) -> tuple[float, ...]:
    """Shares that tell prose from boilerplate and noise; all zero for a text without words."""
    m = TextMeasures(text)
    if not m.n_words:
        return (0.0,) * len(FEATURES)
    marks = sum(map(m.text.count, "!?|"))
    return (m.n_symbols / m.n_words, m.n_capitals / m.word_chars, m.n_repeat_words / m.n_words,
            m.n_dup_lines / (m.text.count("\n") + 1), marks / m.n_words, min(m.word_chars / m.n_words, 20) / 20, len(set(m.words)) / m.n_words)


def distinct_words(text: str | None) -> set[str]:
    """Runs of letters, in lower case."""
    return set(_WORD.findall((text or "").lower()))


class WordModel:
    """A logistic model of which words a text holds."""

    def __init__(self, intercept: float, weights: dict[str, float]):
        self.intercept, self.weights = intercept, weights

    def probability(self, words: Iterable[str]) -> float:
        odds = self.intercept + math.fsum(self.weights[w] for w in self.weights.keys() & words)
        return 1 / (1 + math.exp(-max(min(odds, 500.0), -500.0)))


def with_features(docs: DataFrame, text_column: str, keep: Sequence[str], toxic: WordModel | None = None) -> DataFrame:
    """The columns ``keep``, one column per feature and ``toxicity``, which is zero without a model of it."""
    source = docs.select(*keep, F.col(text_column).alias("__text"))
    names = (*FEATURES, "toxicity")

    def measured(text):
        return *text_features(text), toxic.probability(distinct_words(text)) if toxic and text else 0.0

    def measure(batches):
        for batch in batches:
            schema = pa.schema([*(batch.schema.field(k) for k in keep), *((f, pa.float64()) for f in names)])
            found = zip(*(measured(t.as_py()) for t in batch.column("__text"))) if batch.num_rows else [[]] * len(names)
            yield rows({k: batch.column(k) for k in keep} | dict(zip(names, found)), schema)

    types = [f"{k} {source.schema[k].dataType.simpleString()}" for k in keep] + [f"{f} double" for f in names]
    return source.mapInArrow(measure, ", ".join(types))


def _vectors(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def labelled_texts(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, max_rows: int) -> DataFrame:
    """``text, label`` of at most ``max_rows`` labelled documents, chosen by a hash of their ids."""
    chosen = (labels.where(F.col(label_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_rows))
    return docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).join(F.broadcast(chosen), "id").select("text", "label")


def train_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        label_column: str = "quality", max_rows: int = TRAINING_ROWS) -> LogisticRegressionModel | None:
    """A model fitted on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    None when no labelled document is found, or only one label.
    """
    sample = labelled_texts(docs, labels, id_column, text_column, label_column, max_rows)
    sample = stored(with_features(sample, "text", ["label"]), "quality-sample")
    if sample.select("label").distinct().count() < 2:
        return None
    path = run_dir(docs.sparkSession, "quality-weights")
    LogisticRegression(maxIter=40, regParam=1e-4).fit(_vectors(sample)).write().save(path)
    # A model just fitted holds on to the session, which cannot be sent to tasks once it observes metrics. A loaded one does not.
    return LogisticRegressionModel.load(path)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         label_column: str = "toxic", max_rows: int = TRAINING_ROWS) -> WordModel | None:
    """A model of the words in at most ``max_rows`` labelled documents; None as for the quality model, or without such a column."""
    if label_column not in labels.columns:
        return None

    def split(batches):
        for batch in batches:
            schema = pa.schema([("words", pa.list_(pa.string())), ("label", pa.float64())])
            yield rows({"words": [sorted(distinct_words(t.as_py())) for t in batch.column("text")], "label": batch.column("label")}, schema)

    sample = stored(labelled_texts(docs, labels, id_column, text_column, label_column, max_rows)
                    .mapInArrow(split, "words array<string>, label double"), "toxicity-sample")
    n, toxic = sample.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == n:
        return None
    # How far the toxic documents with a word are from the number expected by chance, in standard deviations.
    expected = F.col("n") * (toxic / n)
    surprise = F.abs(F.col("toxic") - expected) / F.sqrt(expected)
    found = (sample.select(F.explode("words").alias("word"), "label").groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
             .where(F.col("n") >= LEAST_DOCUMENTS).orderBy(surprise.desc(), "word").limit(VOCABULARY).collect())
    if not found:
        return None
    words = [r["word"] for r in found]
    vectors = CountVectorizerModel.from_vocabulary(words, inputCol="words", outputCol="features").setBinary(True).transform(sample)
    # The absolute penalty leaves weight only on words that matter, so long texts do not add up chance.
    model = LogisticRegression(maxIter=100, regParam=2e-3, elasticNetParam=1.0).fit(vectors)
    return WordModel(model.intercept, {words[i]: float(w) for i, w in enumerate(model.coefficients.toArray()) if w})


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def site_rates(evidence: DataFrame, levels: Sequence[str]) -> tuple[DataFrame, float]:
    """The mean evidence of each site, shrunk level by level, and that of all documents.

    ``evidence`` has the level columns and ``p``. A level's sites are drawn to their parent with the weight of as many
    documents as the spread between sites implies: many when the sites are alike, few when they differ.
    """
    sums = stored(evidence.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("p").alias("good")), "site-evidence")
    total = sums.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    rates, parent = None, []
    for depth in range(1, len(levels) + 1):
        keys = list(levels[:depth])
        sites = sums.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if rates is None:
            sites = sites.withColumn("above", F.lit(total))
        else:
            above = rates.select(*[F.col(k).alias(f"__{k}") for k in parent], F.col("rate").alias("above"))
            same = F.lit(True)
            for k in parent:
                same &= F.col(k).eqNullSafe(F.col(f"__{k}"))
            sites = sites.join(above, same).drop(*[f"__{k}" for k in parent])
        noise = F.col("above") * (1 - F.col("above"))
        spread = sites.agg(F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("above")) ** 2 - noise).alias("between"),
                           F.sum("n").alias("n"), F.avg(noise).alias("noise")).first()
        between = max((spread["between"] or 0.0) / (spread["n"] or 1), 1e-4)
        weight = max(1.0, (spread["noise"] or 0.25) / between - 1)
        rates, parent = sites.withColumn("rate", (F.col("good") + weight * F.col("above")) / (F.col("n") + weight)).select(*keys, "rate"), keys
    return rates, total


def score_quality(docs: DataFrame, labels: DataFrame, levels: Sequence[str] = ("source", "lang"), id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "quality", threshold: float = THRESHOLD, toxic_column: str = "toxic") -> DataFrame:
    """One row per document: ``id, evidence, site_rate, score, toxicity, kept``.

    A document is kept when its score reaches ``threshold`` and its toxicity, from its own words alone, is below one half.

    ``levels`` name the site's columns from host to path. A null host or path is a site like any other. Null texts
    and texts without words score zero. Without labels of both kinds nothing is known, and every text
    with words is kept with score one half; without toxic and other labels toxicity is zero. Repeated rows each give a row. Other columns are ignored.
    """
    model = train_quality_model(docs, labels, id_column, text_column, label_column)
    toxic = train_toxicity_model(docs, labels, id_column, text_column, toxic_column)
    names = [f"level{i}" for i in range(len(levels))]
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"), *[docs[c].cast("string").alias(n) for c, n in zip(levels, names)])
    measured = _vectors(with_features(source, "text", ["id", *names], toxic))
    p = vector_to_array("probability")[1] if model else F.lit(0.5)
    found = (model.transform(measured) if model else measured).select("id", *names, "toxicity", F.when(F.col("letters") > 0, p).otherwise(0.0).alias("p"))
    evidence = stored(found, "quality-evidence")
    rates, total = site_rates(evidence, names)
    rates = rates.select(*[F.col(n).alias(f"__{n}") for n in names], "rate")
    same = F.lit(True)
    for n in names:
        same &= F.col(n).eqNullSafe(F.col(f"__{n}"))
    shift = F.greatest(F.least(_logit(F.col("rate")) - _logit(F.lit(total)), F.lit(MOST_SHIFT)), F.lit(-MOST_SHIFT))
    score = F.when(F.col("p") > 0, 1 / (1 + F.exp(-(_logit(F.col("p")) + shift)))).otherwise(0.0) if model else F.col("p")
    return (evidence.join(rates, same, "left")
            .select(F.col("id").alias(id_column), F.col("p").alias("evidence"), F.col("rate").alias("site_rate"), score.alias("score"), "toxicity")
            .withColumn("kept", (F.col("score") >= threshold) & (F.col("toxicity") < 0.5)))
