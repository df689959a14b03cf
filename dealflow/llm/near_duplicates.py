"""Exact near-duplicate join on word shingles, by partitions of the universe.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least ``TOP / BOTTOM``. Then their sets differ in few elements for their
size. Per band of sizes, all shingles are dealt by hash to a fixed number of
segments, more than the differences allowed, so some segment must be equal in
both sets (pigeonhole). The content of each segment, and for some segments its
content less one element, are keys; documents that share a key are candidates.
How many segments of either kind a band has is the cheapest mix that still
leaves enough usable ones when some stay empty (see :func:`allocation`).

Candidates are not paired with one another. Each is compared with the smallest
document of its key, the centre. Of two documents of one centre that link,
either both link with the centre, or both differ from it in a same shingle;
so only the differences of those without a link to it are searched further.
Every comparison is exact, up to equal 64-bit hashes.

Defined results: a text without words has an empty set and links with nothing.
Rows with a null ``doc_id`` have a null component. Rows with one ``doc_id``
count as one document. Columns other than ``doc_id`` and the text are ignored.
"""

from __future__ import annotations

from functools import lru_cache
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.shared_keys import parts_for, shared_keys
from dealflow.llm.texts import id_filter, mixed, passing, slices, text_bytes, unpacked, window_hashes, word_hashes
from dealflow.operators.components import connected_components

SHINGLE = 5
#: Least similarity, as a fraction of whole numbers.
TOP, BOTTOM = 4, 5
#: Bytes by which keys are told apart within a part of the key space.
WIDTH = 5
#: Times that the shingles are dealt anew for a set that leaves too many segments empty.
DEALS = 8
#: Documents whose differences are searched in one task.
BLOCK = 4096


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; fewer words make one shingle."""
    return [distinct(window_hashes(w, min(SHINGLE, len(w)))) if len(w) else w for w in word_hashes(texts, lower=True)]


def similar(difference, sizes):
    """Whether sets of ``sizes`` elements together that differ in ``difference`` are similar enough."""
    return (BOTTOM + TOP) * difference <= (BOTTOM - TOP) * sizes


@lru_cache(None)
def band(size: int) -> tuple[int, int]:
    """The smallest and largest size of the band that holds ``size``."""
    low = 1
    while True:
        high = low if low < 16 else low * 5 // 4
        if size <= high:
            return low, high
        low = high + 1


@lru_cache(None)
def allocation(low: int, high: int) -> tuple[int, int, int]:
    """Exact segments, segments with one-deletion neighbourhoods, and the differences that the band allows.

    An exact segment can be spent on one difference and costs one key; one with
    deletions on two, for a key more per element. Empty segments are worth
    nothing. Of the mixes expected to suffice with two standard deviations to
    spare, the one with the fewest keys is taken.
    """
    allowed = (BOTTOM - TOP) * (high + high * BOTTOM // TOP) // (BOTTOM + TOP)
    best = None
    for deleting in range(min(allowed, 8) + 1):
        exact = max(allowed + 1 - 2 * deleting, 0)
        while exact + deleting:
            m = exact + deleting
            none = (1 - 1 / m) ** low
            one = low / m * (1 - 1 / m) ** (low - 1)
            worth = exact * (1 - none) + deleting * (2 - 2 * none - one)
            noise = exact * none * (1 - none) + deleting * (4 * none + one - (2 * none + one) ** 2)
            if worth - 2 * sqrt(max(noise, 0)) > allowed or m > 2 * high:
                cost = m + deleting * high / m
                best = min(best or (cost, exact, deleting), (cost, exact, deleting))
                break
            exact += max(1, allowed // 64)
    return best[1], best[2], allowed


def segment_keys(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """Keys of one set, for every band that holds a similar set of at most its size, and how many any similar set shares at least."""
    n, found, least = len(shingles), [], []
    at = band(-(-n * TOP // BOTTOM)) if n else (1, 0)
    while at[0] <= n:
        exact, deleting, allowed = allocation(*at)
        m = exact + deleting
        for deal in range(DEALS + 1):
            salt = np.uint64(at[1] << 8 | deal)
            segment = ((shingles * (mixed(np.array([salt])) | np.uint64(1)) >> np.uint64(32)) % np.uint64(m)).astype(np.int64)
            size, total = np.bincount(segment, minlength=m), np.zeros(m, np.uint64)
            np.add.at(total, segment, shingles)
            name = mixed(np.arange(m, dtype=np.uint64) + (salt << np.uint64(32)))
            # After the last deal, empty segments count as equal too: no similar pair is lost.
            found.append(mixed(total + name)[(size > 0) | (deal == DEALS)])
            less = (segment < deleting) & (size[segment] > 1)
            found.append(mixed(total[segment[less]] - shingles[less] + name[segment[less]]))
            worth = int(np.minimum(size, 1).sum() + (size[:deleting] > 1).sum())
            if not deal:
                differ = (BOTTOM - TOP) * (n + (n * BOTTOM // TOP if n <= at[1] else at[1])) // (BOTTOM + TOP)
                least.append(max(1, -(-(worth - differ) // (2 if deleting else 1))))
            if worth > allowed:
                break
        at = band(at[1] + 1)
    return (distinct(np.concatenate(found)), min(least)) if found else (shingles, 0)


def _keys(texts):
    for shingles in shingle_sets(texts):
        keys, _ = segment_keys(shingles)
        yield keys, np.ones(len(keys), bool)


def _describe(batches):
    """Each document's set in brief: its size and two sums of hashes."""
    for batch in batches:
        for start, texts in slices(batch):
            sets = shingle_sets(texts)
            sums = [[int(s.sum().astype(np.int64)) for s in sets], [int(mixed(s).sum().astype(np.int64)) for s in sets]]
            ids = batch.column(0).slice(start, len(texts))
            yield pa.RecordBatch.from_arrays([ids, pa.array([len(s) for s in sets], pa.int64()), *(pa.array(x, pa.int64()) for x in sums), pa.array([segment_keys(s)[1] for s in sets], pa.int64())], ["doc_id", "n_shingles", "a", "b", "least"])


def _compare(batches):
    """Each document against its centre: both sizes, whether they link, and the shingles in which they differ."""
    last, centre = None, None
    for batch in batches:
        rows = []
        sets = (s for start in range(0, batch.num_rows, 256) for s in shingle_sets(unpacked(batch.column("packed").slice(start, 256).to_pylist())))
        for doc, c, own, text in zip(batch.column("doc_id").to_pylist(), batch.column("centre").to_pylist(), sets, batch.column("centre_packed")):
            if c != last:
                last, centre = c, shingle_sets(unpacked([text.as_py()]))[0]
            differ = np.setxor1d(own, centre, assume_unique=True)
            rows.append({"centre": c, "doc_id": doc, "size": len(own), "linked": bool(similar(len(differ), len(own) + len(centre))), "differ": differ.tobytes()})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("centre", pa.int64()), ("doc_id", pa.int64()), ("size", pa.int64()), ("linked", pa.bool_()), ("differ", pa.binary())]))


def _among(table: pa.Table) -> pa.Table:
    """Links among documents of one centre, found through shared differences; enough of them to join what is linked."""
    ids, size = table.column("doc_id").to_numpy(), table.column("size").to_numpy()
    linked = table.column("linked").to_numpy(zero_copy_only=False).astype(bool)
    differ = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("differ")]
    count = np.array([len(x) for x in differ])
    _, token = np.unique(np.concatenate(differ), return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), count)
    order = np.argsort(token, kind="stable")
    holders, first = owner[order], np.concatenate([[0], np.cumsum(np.bincount(token))])
    cuts = np.concatenate([[0], np.cumsum(count)])
    group = np.where(linked, -1, np.arange(len(ids)))
    out = []
    for y in np.flatnonzero(~linked):
        held = token[cuts[y]:cuts[y + 1]]
        shared = np.bincount(np.concatenate([holders[first[t]:first[t + 1]] for t in held]), minlength=len(ids))
        near = np.flatnonzero((shared > 0) & similar(count[y] + count - 2 * shared, size[y] + size) & (group != group[y]))
        for g, z in zip(*np.unique(group[near], return_index=True)):
            out.append((ids[y], ids[near[z]]))
            group[group == g] = group[y]
    return pa.table({"doc_id": pa.array([a for a, _ in out], pa.int64()), "centre": pa.array([b for _, b in out], pa.int64())})


def near_duplicate_links(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Links ``doc_id``-``centre`` that join all similar documents among ``firsts``, directly or through others.

    ``firsts`` has ``doc_id`` and ``least``, the number of keys that any similar document shares with it.
    """
    parts = parts_for(text_bytes(docs))
    keyed = shared_keys(docs, _keys, parts, WIDTH).groupBy("doc_id").agg(F.collect_list("code").alias("codes"))
    # A set that shares fewer keys with all others than with any similar one has none.
    keyed = keyed.join(firsts, "doc_id").where("size(codes) >= least").select("doc_id", F.explode("codes").alias("code"))
    centres = keyed.groupBy("code").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).where("centre < last").drop("last")
    pairs = keyed.join(centres, "code").where("doc_id > centre").select("doc_id", "centre").distinct().checkpoint()

    needed = pairs.select("doc_id").union(pairs.select("centre")).distinct()
    texts = passing(docs, id_filter(needed)).join(needed, "doc_id", "left_semi").checkpoint()
    centre_texts = texts.select(F.col("doc_id").alias("centre"), F.col("packed").alias("centre_packed"))
    compared = pairs.join(texts, "doc_id").join(centre_texts, "centre").mapInArrow(
        _compare, "centre long, doc_id long, size long, linked boolean, differ binary").checkpoint()

    open_centres = compared.groupBy("centre").agg(F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("apart")).where("apart > 0 and n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rest = compared.join(open_centres.select("centre", blocks.alias("blocks")), "centre")
    # A centre of many documents is searched by pairs of blocks, each in a task of its own.
    rest = rest.withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rest = rest.select("*", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    among = rest.repartition("centre", "i", "j").groupBy("centre", "i", "j").applyInArrow(_among, "doc_id long, centre long")
    return compared.where("linked").select("doc_id", "centre").union(among)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = docs.mapInArrow(_describe, "doc_id long, n_shingles long, a long, b long, least long").checkpoint()
    firsts = sets.where("n_shingles > 0").groupBy("n_shingles", "a", "b").agg(F.min("doc_id").alias("first"), F.min("least").alias("least"))
    links = near_duplicate_links(docs.where("doc_id is not null"), firsts.select(F.col("first").alias("doc_id"), "least"))
    groups = connected_components(links, "doc_id", "centre")
    firsts = firsts.join(groups, F.col("first") == F.col("node"), "left").select("n_shingles", "a", "b", F.coalesce("component", "first").alias("group"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return sets.join(firsts, ["n_shingles", "a", "b"], "left").select("doc_id", "n_shingles", own.alias("component_id"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
