"""Toxicity scores from boosted trees over a few dense features.

A lexicon gives the strongest signs: offensive words that come with the library,
and word beginnings that labelled toxic documents hold far more often than
others, learned in whatever languages the labels cover. The features are the
densities of both, how near they stand to words for "you", and the rates of
capitals, of exclamation and other marks, and of words disguised by digits or
symbols inside. Gradient-boosted trees rank the documents; isotonic regression
on rows that the trees haven't seen turns their output into a probability.

Labels are learned from a bounded sample of the labelled rows; every document is
scored, whole. Empty and null texts get a score too. Without labels of both
kinds the score follows the density of the given words alone. Labels that are
null or belong to no document are left out. Repeated rows get equal scores.
Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most labelled rows that are learned from.
LABELLED_ROWS = 20_000
#: Lengths of the word beginnings in the learned lexicon.
BEGINNINGS = range(4, 9)
#: Least documents that hold an entry, and least certainty (standard errors) that toxic ones hold it more often.
LEAST_DOCUMENTS, LEAST_CERTAINTY = 8, 4.0
#: Words between an offensive word and one for "you".
NEAR = 5

OFFENSIVE = frozenset("""
    idiot idiots idiotic moron morons stupid dumb trash garbage loser losers pathetic worthless clown clowns scum disgusting vermin filth
    bastard bitch asshole fuck fucking shit crap dumbass retard imbecile jerk
    dumm blöd idioten trottel arschloch abschaum scheiße dreck widerlich wertlos versager
    idiote imbécile débile connard salope merde ordure crétin dégoûtant minable
    idiota imbécil estúpido estúpida basura escoria asqueroso mierda cabrón gilipollas inútil patético
""".split())
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes vosotros".split())
DISGUISED = re.compile(r"[^\W\d_]+[\d@$!*|]+[^\W\d_]+")
FEATURES = ["offensive", "learned", "strongest", "hits", "near_you", "capitals", "exclaiming", "marks", "disguised", "length"]
EDGE = ".,;:!?\"'()[]{}*#%&$<>|-"


class Lexicon(dict):
    """A word's weight: that of its longest known beginning. As a dict, it keeps what it has looked up."""

    def __init__(self, beginnings: dict[str, float]) -> None:
        super().__init__()
        self.beginnings = beginnings

    def __missing__(self, word: str) -> tuple[bool, float]:
        plain = word.strip(EDGE)
        found = plain in OFFENSIVE, max((self.beginnings.get(plain[:n], 0.0) for n in BEGINNINGS if n <= len(plain)), default=0.0)
        if len(self) >= 300_000:
            self.clear()
        self[word] = found
        return found


def features(text: str, lexicon: Lexicon) -> list[float]:
    """The values of FEATURES for one text."""
    words = text.lower().split()
    n, size = max(len(words), 1), max(len(text), 1)
    found = list(map(lexicon.__getitem__, words))
    hits = [i for i, (offensive, weight) in enumerate(found) if offensive or weight]
    near = sum(any(w.strip(EDGE) in SECOND_PERSON for w in words[max(i - NEAR, 0):i + NEAR + 1]) for i in hits)
    weights = [found[i][1] for i in hits]
    disguised = len(DISGUISED.findall(text)) if any(c in text for c in "@$!*|0123456789") else 0
    letters = text.encode()
    upper = size - len(letters.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ").decode())
    marks = size - len(letters.translate(None, b"!?.,;:*#%&$@|").decode())
    return [sum(found[i][0] for i in hits) / n, sum(weights) / n, max(weights, default=0.0), float(len(hits)), near / n,
            upper / size, text.count("!") / size, marks / size, disguised / n, log(len(words) + 1)]


def _feature_rows(rows: DataFrame, beginnings: dict[str, float], keep: str = "") -> DataFrame:
    """``doc_id``, ``values`` and the columns in ``keep`` ("label int, fold int")."""
    schema = "doc_id long, values array<double>" + (keep and f", {keep}")

    def compute(batches):
        lexicon = Lexicon(beginnings)
        for batch in batches:
            values = pa.array([features(t.as_py() or "", lexicon) for t in batch.column("text")], pa.list_(pa.float64()))
            rest = [n for n in batch.schema.names if n not in ("doc_id", "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values, *map(batch.column, rest)], ["doc_id", "values", *rest])

    return rows.mapInArrow(compute, schema)


def learn_beginnings(sample: DataFrame) -> dict[str, float]:
    """Word beginnings that mark toxic documents of the sample, with their log-odds."""
    def count(batches):
        held = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                words = {w.strip(EDGE) for w in (text.as_py() or "").lower().split()}
                held[label].update({w[:n] for w in words for n in BEGINNINGS if n <= len(w)})
        terms = [t for t in held[0].keys() | held[1].keys()]
        for at in range(0, len(terms), 50_000):
            part = terms[at:at + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array([held[k][t] for t in part], pa.int64()) for k in (1, 0))], ["term", "toxic", "other"])

    sizes = {r[0]: r[1] for r in sample.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    counted = sample.select("text", "label").mapInArrow(count, "term string, toxic long, other long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    found = {}
    for term, a, b in counted.where(f"toxic >= {LEAST_DOCUMENTS} and toxic * {max(other, 1)} > 4 * other * {max(toxic, 1)}").collect():
        odds = log((a + 0.5) / (toxic - a + 0.5)) - log((b + 0.5) / (other - b + 0.5))
        if odds > LEAST_CERTAINTY * sqrt(1 / (a + 0.5) + 1 / (b + 0.5)) / 2 and odds > 1:
            found[term] = odds
    return found


def score_toxicity(docs: DataFrame, labelled: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document. ``labelled`` has ``doc_id`` and ``toxic`` (0 or 1)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labelled.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(4)).cast("int")
    sample = docs.join(F.broadcast(known), "doc_id").withColumn("fold", fold).checkpoint()

    beginnings = learn_beginnings(sample.where("fold < 2"))
    learned = _feature_rows(sample, beginnings, "label int, fold int").checkpoint()
    kinds = {tuple(r) for r in learned.select(F.col("fold") == 3, "label").distinct().collect()}
    scored = _feature_rows(docs, beginnings)
    if len(kinds) < 4:
        return scored.select("doc_id", (1 - F.exp(-50 * F.col("values")[0])).alias("score"))
    vector = array_to_vector("values").alias("features")
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=7, featuresCol="features", labelCol="label", checkpointInterval=-1)
    trees = trees.fit(learned.where("fold < 3").select(vector, F.col("label").cast("double").alias("label")).coalesce(4))
    rank = vector_to_array("probability")[1].alias("rank")
    held = trees.transform(learned.where("fold = 3").select(vector, F.col("label").cast("double").alias("label"))).select(rank, "label")
    calibrated = IsotonicRegression(featuresCol="rank", labelCol="label", predictionCol="calibrated").fit(held)
    scored = calibrated.transform(trees.transform(scored.select("doc_id", vector)).select("doc_id", rank))
    # Within a step of the calibration the trees' own order is kept, without leaving its side of one half.
    score = F.when(F.col("calibrated") >= 0.5, F.greatest(F.lit(0.5), 0.98 * F.col("calibrated") + 0.02 * F.col("rank"))).otherwise(
        F.least(F.lit(0.4999), 0.98 * F.col("calibrated") + 0.02 * F.col("rank")))
    return scored.select("doc_id", score.alias("score"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of four fifths of the documents."""
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    scored = score_toxicity(docs, labels.where(~held_out()))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
