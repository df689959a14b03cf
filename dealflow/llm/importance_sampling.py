"""Sample of a corpus that resembles a target, by importance weights over hashed n-grams.

Every run of one to three words is a feature, hashed to one of ``BUCKETS``
buckets. A bucket gains by how much more often the target has it than the
corpus, and a document weighs the sum of its features' gains. Documents are
drawn without replacement in proportion to their weights' exponentials, by
adding Gumbel noise that depends on the seed and ``doc_id`` alone and taking
the highest scores.

Method: Arrow kernels lower and split whole texts, flatten the words and encode
them by a dictionary. Shifted dictionary indices form n-grams; a checksum is
computed once for each distinct pair of an (n-1)-gram and a word, and taken from
there for every place. Gains are summed by segments. Only bucket counts, which
have a fixed size, leave the tasks.

Defined results: a null or empty text has no features and weighs 0. A document
with a null ``doc_id`` is weighed but never drawn. Rows that share a ``doc_id``
are weighed and drawn separately.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKETS = 10_000
LONGEST = 3
#: Words are runs of a-z, 0-9 and everything beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of text held as words at a time; longer texts are taken in pieces.
PIECE = 1 << 20
SEED = 42


def _pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[str], np.ndarray]]:
    """Rows, texts and how many leading words only give context, in groups of about PIECE characters."""
    rows, held, context, size = [], [], [], 0
    for row, text in enumerate(texts):
        text, at, lead = text.as_py() or "", 0, 0
        while True:
            end = min(at + PIECE, len(text))
            while end < len(text) and not (text[end].isascii() and not text[end].isalnum()):
                end += 1
            rows.append(row)
            held.append(text[at:end])
            context.append(lead)
            size += end - at
            if size >= PIECE:
                yield np.array(rows), held, np.array(context)
                rows, held, context, size = [], [], [], 0
            if end >= len(text):
                break
            # The next piece begins with the words that its first n-grams reach back to.
            at, lead = end, 0
            while at and lead < LONGEST - 1:
                while at and text[at - 1].isascii() and not text[at - 1].isalnum():
                    at -= 1
                start = at
                while at and not (text[at - 1].isascii() and not text[at - 1].isalnum()):
                    at -= 1
                lead += at < start
    if held:
        yield np.array(rows), held, np.array(context)


@lru_cache(256)
def _carried(length: int) -> np.ndarray:
    """What each value of a checksum's four bytes turns into over ``length`` more bytes; the parts of a checksum join by exclusive or."""
    zeros = bytes(length)
    nothing, tables = zlib.crc32(zeros), np.zeros((4, 256), np.int64)
    for bit in range(32):
        table, at = tables[bit // 8], 1 << bit % 8
        table[at:2 * at] = table[:at] ^ zlib.crc32(zeros, 1 << bit) ^ nothing
    return tables


def longer(begun: np.ndarray, word: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Checksums of texts that go on with a word each, from the checksums so far."""
    alone = np.array([zlib.crc32(w) for w in words], np.int64)
    lengths, kind = np.unique([len(w) for w in words], return_inverse=True)
    if not len(word):
        return word
    tables, kind = np.stack([_carried(int(n)) for n in lengths]), kind[word]
    return alone[word] ^ tables[kind, 0, begun & 255] ^ tables[kind, 1, begun >> 8 & 255] ^ tables[kind, 2, begun >> 16 & 255] ^ tables[kind, 3, begun >> 24]


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of pieces: the row of each piece, its number of features, and all their buckets in order of pieces."""
    for rows, held, context in _pieces(texts):
        words = pc.split_pattern_regex(pc.ascii_lower(pa.array(held, pa.large_string())), BETWEEN)
        flat, owner = pc.list_flatten(words), pc.list_parent_indices(words).to_numpy()
        full = pc.not_equal(flat, "")
        coded, owner = flat.filter(full).dictionary_encode(), owner[full.to_numpy(zero_copy_only=False)]
        names, word = [w.encode() for w in coded.dictionary.to_pylist()], coded.indices.to_numpy().astype(np.int64)
        first = np.searchsorted(owner, np.arange(len(held)))
        place = np.arange(len(word)) - first[owner]
        new = place >= context[owner]
        checksums = np.array([zlib.crc32(w) for w in names], np.int64)
        spaced = [b" " + w for w in names]
        gram, found = word, [(owner[new], checksums[word[new]])]
        for n in range(1, LONGEST):
            # gram[i] names the n words before word i; with word i it makes the next longer n-gram.
            inside = np.flatnonzero(place >= n)
            pair = pa.array(gram[inside - 1] * max(len(names), 1) + word[inside]).dictionary_encode()
            distinct = pair.dictionary.to_numpy()
            checksums = longer(checksums[distinct // max(len(names), 1)], distinct % max(len(names), 1), spaced)
            gram = np.zeros(len(word), np.int64)
            gram[inside] = pair.indices.to_numpy()
            counted = inside[new[inside]]
            found.append((owner[counted], checksums[gram[counted]]))
        owner, checksum = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(owner, kind="stable")
        yield rows, np.bincount(owner, minlength=len(held)), checksum[order] % BUCKETS


def bucket_counts(texts: DataFrame, column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, buckets in features(batch.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    found = texts.select(column).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the target's share in a bucket to the corpus's, each count one higher."""
    more = (target + 1.0) * float(corpus.sum() + BUCKETS)
    return np.floor(1000 * np.log(more / ((corpus + 1.0) * float(target.sum() + BUCKETS)))).astype(np.int64)


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    def weigh(batches):
        for batch in batches:
            count, weight = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for rows, sizes, buckets in features(batch.column("text")):
                start, some = np.cumsum(sizes) - sizes, sizes > 0
                np.add.at(count, rows, sizes)
                if some.any():
                    np.add.at(weight, rows[some], np.add.reduceat(gains[buckets], start[some]))
            # n words have n + (n - 1) + (n - 2) runs, those of few words aside.
            words = np.where(count > 3, (count + 3) // 3, np.array([0, 1, 1, 2])[np.minimum(count, 3)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x) for x in (words, count, weight))], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = SEED) -> DataFrame:
    """Every document with ``n_features``, ``weight``, ``score`` and, if it is drawn, its ``rank``.

    Drawn are ``percent`` of a hundred of the documents that have ``least_words``
    words, those with the highest scores, ties to the smaller ``doc_id``.
    """
    scored = weighed(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)))
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    may = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    order = [F.col("may").desc(), F.col("score").desc(), F.col("doc_id")]
    # Ranks over all documents without a task that sees them all: parts in order, and how many rows the parts before each have.
    ranked = scored.withColumn("may", may).checkpoint().repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    place = F.monotonically_increasing_id()
    ranked = ranked.withColumn("part", F.shiftright(place, 33)).withColumn("at", place.bitwiseAND((1 << 33) - 1))
    sizes = ranked.groupBy("part").agg(F.count("*").alias("n"), F.count_if("may").alias("able"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    drawn = (sizes.agg(F.sum("able")).first()[0] or 0) * percent // 100
    rank = F.col("before") + F.col("at") + 1
    return ranked.join(F.broadcast(before), "part").select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight for resembling the benchmark texts, and the draw of a twentieth of them."""
    return resample(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
