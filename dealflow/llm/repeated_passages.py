"""Removal of passages that an earlier document already holds, word for word.

Method: fixed-block anchors. Every document is cut into non-overlapping blocks
of half a window; these blocks are the index. Every rolling window of a
block's length probes it. A passage of ``window`` words that two documents
share holds one whole block of either, wherever it starts, so each repeat is
hit. Around the hits, whole windows are compared by hash, and the windows that
an earlier document holds join into maximal repeats, which are cut out.

Defined results: a null text has no words. A null ``doc_id`` is neither earlier
nor later than others: the row stays as it is and removes nothing elsewhere.
Rows with the same ``doc_id`` count as one document and don't remove each
other's words. Texts shorter than a window stay whole. Other columns of the
input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.shared_keys import codes, parts_for, shared_keys
from dealflow.llm.texts import id_filter, others, passing, text_bytes, unpacked, window_hashes, word_hashes

#: Bytes by which blocks are told apart within a part of the key space.
WIDTH = 4
#: Bytes of text that a task returns at a time.
SLICE = 1 << 22

KEPT = "doc_id long, n_words long, n_removed long, kept string"


def _probes(window: int):
    """The rolling block-length windows of texts that can hold a repeat; those on a block boundary are anchors."""
    block = (window + 1) // 2

    def keys_of(texts):
        for words in word_hashes(texts):
            keys = window_hashes(words, block) if len(words) >= window else words[:0]
            yield keys, np.arange(len(keys)) % block == 0

    return keys_of


def _candidates(window: int, parts: int):
    """Hashes of the whole windows that hold a hit. An exact copy of an earlier text goes whole: its text isn't kept."""
    block = (window + 1) // 2

    def near_hits(words, hits):
        if not hits or len(words) < window:
            return None
        hit = np.isin(codes(window_hashes(words, block), parts, WIDTH), np.array(hits))
        before = np.concatenate([[0], np.cumsum(hit)])
        start = np.arange(len(words) - window + 1)
        near = before[start + window - block + 1] > before[start]
        return np.unique(window_hashes(words, window)[near]).astype(np.int64) if near.any() else None

    def windows(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts, rows = part.column("packed").to_pylist(), []
                for text, words, hits, copy in zip(texts, word_hashes(unpacked(texts)), part.column("codes").to_pylist(), part.column("copy").to_pylist()):
                    gone = bool(copy) and len(words) >= window
                    rows.append((len(words), None if gone else text, None if gone else near_hits(words, hits)))
                made = zip((pa.int64(), pa.binary(), pa.list_(pa.int64())), zip(*rows))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(v, kind) for kind, v in made)], ["doc_id", "n_words", "packed", "windows"])

    return windows


def exact_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` of documents whose whole text an earlier document has."""
    brief = docs.select("doc_id", F.octet_length("text").alias("n"), F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    first = brief.groupBy("n", "a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    return brief.join(first, ["n", "a", "b"]).where("doc_id > first").select("doc_id")


def _kept(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Batches of about SLICE bytes from ids, word counts before and after, and kept words."""
    held, size = [], 0
    for doc, n, words in rows:
        held.append((doc, n, n - len(words), b" ".join(words)))
        size += len(held[-1][3])
        if size > SLICE:
            yield _batch(held)
            held, size = [], 0
    yield _batch(held)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["doc_id", "n_words", "n_removed", "kept"])


def _cut(window: int):
    def rows(batches):
        for batch in batches:
            for doc, n, text, repeated in zip(*(batch.column(c) for c in ("doc_id", "n_words", "packed", "repeated"))):
                if not text.is_valid:  # an exact copy of an earlier text: only its length is known
                    yield doc.as_py(), n.as_py(), []
                    continue
                text, repeated = unpacked([text.as_py()])[0], repeated.values
                words = text.split()
                if repeated:
                    own = window_hashes(word_hashes([text])[0], window).astype(np.int64)
                    start = np.flatnonzero(np.isin(own, repeated.to_numpy()))
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + window, -1)
                    yield doc.as_py(), len(words), list(compress(words, np.cumsum(edge)[:-1] == 0))
                else:
                    yield doc.as_py(), len(words), words

    return lambda batches: _kept(rows(batches))


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold no repeat."""
    words = ((doc.as_py(), (text.as_py() or "").encode().split()) for batch in batches for doc, text in zip(batch.column("doc_id"), batch.column("text")))
    return _kept((doc, len(w), w) for doc, w in words)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words joined by one space.

    A word goes if a run of ``window`` words around it also starts in a
    document with a smaller ``doc_id``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = parts_for(text_bytes(docs))
    hits = shared_keys(docs.where("doc_id is not null"), _probes(window), parts, WIDTH)
    marks = hits.withColumn("copy", F.lit(False)).unionByName(exact_copies(docs.where("doc_id is not null")).select("doc_id", F.lit(None).cast("long").alias("code"), F.lit(True).alias("copy")))
    marks = marks.groupBy("doc_id").agg(F.collect_list("code").alias("codes"), F.max("copy").alias("copy")).checkpoint()
    marked = id_filter(marks)
    held = passing(docs, marked).join(marks, "doc_id", "left").mapInArrow(_candidates(window, parts), "doc_id long, n_words long, packed binary, windows array<long>")
    held = held.checkpoint()

    seen = held.where("windows is not null").select("doc_id", F.explode("windows").alias("w"))
    first = seen.groupBy("w").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    later = seen.join(first, "w").where("doc_id > first")
    later = later.groupBy("doc_id").agg(F.collect_list("w").alias("repeated"))
    changed = held.where("windows is null").drop("windows").withColumn("repeated", F.lit(None).cast("array<long>"))
    changed = changed.unionByName(held.where("windows is not null").drop("windows").join(later, "doc_id", "left"))
    return changed.mapInArrow(_cut(window), KEPT).unionByName(others(docs, marked, _whole, KEPT))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word counts before and after removal, with a digest of the kept words."""
    kept = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
