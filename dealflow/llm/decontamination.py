"""Training documents that hold items of a benchmark.

The items form an inverted index with BM25 weights. Every passage of every
document, windows that overlap by half, is a query. An item is retrieved when
the passage scores a given share of what the item scores for itself. Bounds
keep most items from being scored: first from the largest weight of each word
over all items, then over each block of items (block-max). What is retrieved is
checked: the item's question and its answer must both occur in the document,
by their runs of words.

An item's answer is its last sentence, or its last quarter if it has one
sentence only. Case and ASCII punctuation don't count. Items and documents that
are null or have no words match nothing. Texts that share an id are items of their
own. Repeated rows are checked each. Other columns are ignored. A benchmark above a size limit is indexed in parts, so what
is sent to tasks stays bounded; weights rest on the whole benchmark, so they don't depend on the parts.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.texts import slices, window_hashes, word_hashes

#: BM25: how fast repeated words stop counting, and how much long items are discounted.
K1, B = 1.2, 0.75
#: Items per block of the index.
BLOCK = 8
#: Share of an item's own score that a passage must reach.
LEAST_SCORE = 0.5
#: Shares of the question's and the answer's runs of words that the document must hold.
LEAST_QUESTION, LEAST_ANSWER = 0.6, 0.5
RUN = 3
#: Bytes of items in one part of the index; its table of words by items takes some tens of MB.
PART_BYTES = 256 << 10

_PLAIN = bytes(32 if chr(i) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else i for i in range(256))
_FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _folded(text: bytes) -> bytes:
    """Without case in any script, so that "STRASSE" is "straße"; bytes that aren't UTF-8 stay."""
    return text.lower() if text.isascii() else text.decode(errors="surrogateescape").casefold().encode(errors="surrogateescape")


def _words(texts: list[bytes]) -> list[np.ndarray]:
    return word_hashes([_folded(t.translate(_PLAIN)) for t in texts])


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's two parts."""
    cut = [m.end() for m in re.finditer(r"[.!?]\s+(?=\S)", text)]
    if not cut:
        words = text.split()
        return " ".join(words[:-(len(words) // 4) or None]), " ".join(words[len(words) - len(words) // 4:])
    return text[:cut[-1]], text[cut[-1]:]


def _runs(words: np.ndarray) -> np.ndarray:
    return np.unique(window_hashes(words, min(RUN, len(words)))) if len(words) else words


class Statistics(NamedTuple):
    """What the weights need to know of the whole benchmark: number of items, and their mean and greatest length in words."""

    items: int
    mean_length: float
    longest: int


def _described(batches):
    for batch in batches:
        words = _words([text.encode() for text in batch.column("text").to_pylist()])
        terms = pa.array([np.unique(w).view(np.int64) for w in words], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array([len(w) for w in words], pa.int64()), terms], ["part", "length", "terms"])


class ItemIndex:
    """BM25 weights of the items' words, as shares of each item's score for itself, with block maxima."""

    def __init__(self, items: list[tuple[int, str]], whole: Statistics, held: dict[int, int]) -> None:
        """``held`` says how many items of the whole benchmark hold each word, by its hash as a signed number."""
        items = sorted(((i, t, w) for (i, t), w in zip(items, _words([t.encode() for _, t in items])) if len(w)), key=lambda x: (len(x[2]), x[0], x[1]))
        self.ids = np.array([i for i, _, _ in items], np.int64)
        parts = [question_and_answer(t) for _, t, _ in items]
        self.question, self.answer = ([_runs(w) for w in _words([p[k].encode() for p in parts])] for k in (0, 1))
        self.terms = np.unique(np.concatenate([w for _, _, w in items])) if items else np.zeros(0, np.uint64)
        count = np.zeros((len(self.terms), -(-len(items) // BLOCK) * BLOCK), np.float32)
        for at, (_, _, words) in enumerate(items):
            np.add.at(count[:, at], np.searchsorted(self.terms, words), 1)
        length = np.maximum(count.sum(0), 1)
        held = np.array([held[t] for t in self.terms.view(np.int64).tolist()])[:, None]
        rare = np.log1p((whole.items - held + 0.5) / (held + 0.5)) if items else count
        weight = rare * count * (K1 + 1) / (count + K1 * (1 - B + B * length / whole.mean_length) + 1e-9) if items else count
        self.weight = (weight / np.maximum(weight.sum(0), 1e-9)).astype(np.float32)
        self.block_max = self.weight.reshape(len(self.terms), -1, BLOCK).max(2) if items else self.weight
        self.most = self.weight.max(1, initial=0)
        self.stride = max(whole.longest, 32)

    def retrieve(self, words: np.ndarray, least: float) -> list[tuple[int, float]]:
        """Places and best scores of items that a passage of the document reaches."""
        at = np.searchsorted(self.terms, words)
        place = np.flatnonzero(self.terms[np.minimum(at, len(self.terms) - 1)] == words) if len(self.terms) else at[:0]
        if not len(place):
            return []
        half = place // self.stride
        pairs = np.unique(np.concatenate([half, np.maximum(half - 1, 0)]) * len(self.terms) + np.tile(at[place], 2))
        passage, term = pairs // len(self.terms), pairs % len(self.terms)
        first = np.flatnonzero(np.concatenate([[True], passage[1:] != passage[:-1]]))
        if not (np.add.reduceat(self.most[term], first) >= least).any():
            return []
        ends = np.append(first[1:], len(term))
        found: dict[int, float] = {}
        for p, block in zip(*np.nonzero(np.add.reduceat(self.block_max[term], first) >= least)):
            scores = self.weight[term[first[p]:ends[p]], block * BLOCK:(block + 1) * BLOCK].sum(0)
            for i in np.flatnonzero(scores >= least):
                item = int(block) * BLOCK + int(i)
                found[item] = max(found.get(item, 0.0), float(scores[i]))
        return sorted(found.items())

    def check(self, item: int, runs: np.ndarray) -> tuple[float, float]:
        """Shares of the item's question and answer that the document's runs of words hold."""
        share = lambda part: float(np.isin(part, runs).mean()) if len(part) else 1.0
        return share(self.question[item]), share(self.answer[item])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and both overlaps for each item that a document holds."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES) or 1
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts)))
    described = items.mapInArrow(_described, "part long, length long, terms array<long>").where("length > 0").checkpoint()
    whole = Statistics(*described.agg(F.count("*"), F.coalesce(F.avg("length"), F.lit(1.0)), F.coalesce(F.max("length"), F.lit(0))).first())
    terms = described.select("part", F.explode("terms").alias("term"))
    held = terms.groupBy("term").agg(F.count("*").alias("n"), F.collect_set("part").alias("parts")).checkpoint()
    found = None
    for part in range(parts):
        words = {r["term"]: r["n"] for r in held.where(F.array_contains("parts", F.lit(part).cast("long"))).select("term", "n").toLocalIterator()}
        index = ItemIndex([tuple(r) for r in items.where(F.col("part") == part).select("item_id", "text").collect()], whole, words)

        def scan(batches, index=index):
            for batch in batches:
                rows = []
                for start, texts in slices(batch):
                    for doc, words in zip(batch.column("doc_id").slice(start, len(texts)).to_pylist(), _words(texts)):
                        hits = index.retrieve(words, least)
                        if hits:
                            runs = np.unique(np.concatenate([window_hashes(words, n) for n in range(1, RUN + 1)]))
                            for item, score in hits:
                                asked, answered = index.check(item, runs)
                                if asked >= LEAST_QUESTION and answered >= LEAST_ANSWER:
                                    rows.append({"doc_id": doc, "item_id": int(index.ids[item]), "score": score, "question_overlap": asked, "answer_overlap": answered})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))

        more = docs.mapInArrow(scan, _FOUND)
        found = more if found is None else found.union(more)
    return found


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_benchmark_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
