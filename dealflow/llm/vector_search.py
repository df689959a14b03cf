"""Exact top-k search by inner product over a pivot-distance index.

A bounded sample of vectors gives the pivots. Every vector is keyed by its
nearest pivot and its distance to it; sorted by both, vectors are packed into
blocks, each an annulus around one pivot. A query first searches the annulus it
lies in, which gives it a score to beat. By the triangle inequality, a vector x
of an annulus [near, far] around p is at least as far from the query q as
d(q, p) lies outside of it, and q.x = (|q|^2 + |x|^2 - d(q, x)^2) / 2 turns
that into an upper bound of the score. Annuli are visited in the order of their
bounds, in rounds of growing size. Each round raises the score to beat, and the
search stops when no bound of what is left reaches it. Annuli that are visited
are searched in full: the pivots change the speed only, never the result.

Components are whole numbers: floor(256 x). Vectors that are null or hold null
or non-finite components take no part. Of vectors of unequal length, the missing
components count as 0. Equal scores go to the smaller id. An id that occurs
more than once is searched as often, but never for itself. Scores must fit a
long; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
PIVOTS = 64
#: Vectors from which pivots are chosen; only the speed depends on it.
SAMPLE = 4096
#: Vectors of an annulus, and queries searched together.
BLOCK = 1024
#: Each round of a search visits so many times the annuli of all rounds before.
GROWTH = 8

_PACKED = "block long, pivot int, near double, far double, top double, width int, ids binary, vectors binary"


def _matrix(lists: list, width: int | None = None) -> np.ndarray:
    out = np.zeros((len(lists), width or max(map(len, lists), default=0)))
    for row, values in zip(out, lists):
        row[:len(values)] = values
    return out


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors of the sample that lie far apart: each next one is the farthest from all before."""
    chosen, away = [], np.full(len(sample), np.inf)
    while len(chosen) < count and len(sample) and away.max() > 0:
        chosen.append(sample[int(away.argmax())])
        away = np.minimum(away, ((sample - chosen[-1]) ** 2).sum(axis=1))
    return np.array(chosen) if chosen else np.zeros((1, sample.shape[1] if sample.ndim == 2 else 0))


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = max(vectors.shape[1], pivots.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, pivots))
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: in floats while these hold every sum exactly."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _open(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    return ids, np.frombuffer(row["vectors"], np.int64).reshape(len(ids), row["width"]).astype(np.float64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best scores, ties to smaller ids."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def _index(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def place(batches):
        for batch in batches:
            x = _matrix(batch.column("v").to_pylist())
            away = _distances(x, pivots)
            pivot = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(pivot, pa.int32()), pa.array(away[np.arange(len(x)), pivot]), batch.column("v")], ["id", "pivot", "away", "v"])

    def pack(batches):
        seq = TaskContext.get().partitionId() << 32
        for batch in batches:
            pivot = batch.column("pivot").to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], pivot[1:] != pivot[:-1]])).tolist() + [len(pivot)] if len(pivot) else []
            rows = []
            for a, b in [(s, min(s + BLOCK, b)) for a, b in zip(cuts, cuts[1:]) for s in range(a, b, BLOCK)]:
                part = batch.slice(a, b - a)
                x, away = _matrix(part.column("v").to_pylist()), part.column("away").to_numpy()
                rows.append({"block": seq, "pivot": int(pivot[a]), "near": away.min(), "far": away.max(), "top": (x * x).sum(1).max(), "width": x.shape[1],
                             "ids": part.column("id").to_numpy().tobytes(), "vectors": x.astype(np.int64).tobytes()})
                seq += 1
            if rows:
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("block", pa.int64()), ("pivot", pa.int32()), ("near", pa.float64()), ("far", pa.float64()), ("top", pa.float64()), ("width", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]))

    placed = vectors.mapInArrow(place, "id long, pivot int, away double, v array<double>")
    order = ["pivot", "away", "id"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, _PACKED)


def top_k_search(vectors: DataFrame, is_query: str, id_column: str = "vec_id", vector: str = "embedding", k: int = 5, scored: Accumulator | None = None) -> DataFrame:
    """For each row for which the SQL condition ``is_query`` holds, its ``k`` best other rows.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. ``scored`` counts the
    pairs whose score was worked out in the rounds; tasks that ran again count again.
    """
    clean = vectors.where(F.col(vector).isNotNull() & F.col(id_column).isNotNull())
    clean = clean.select(F.col(id_column).cast("long").alias("id"), F.expr(is_query).alias("asks"), F.col(vector).cast("array<double>").alias("v"))
    clean = clean.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    clean = clean.withColumn("v", F.transform("v", lambda x: F.floor(x * SCALE).cast("double")))
    sample = [r[0] for r in clean.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").collect()]
    pivots = choose_pivots(_matrix(sample))

    index = _index(clean.select("id", "v"), pivots).checkpoint()
    asked = clean.where("asks").select("id").distinct()

    def ask(batches):
        """Queries in blocks: each with the score to beat, found in its own annulus, and its reach around every pivot."""
        held, seq = [], TaskContext.get().partitionId() << 32

        def pack():
            ids, x, beat = (np.concatenate(c) for c in zip(*held))
            return {"queries": seq, "q_width": x.shape[1], "q_ids": ids.tobytes(), "q_vectors": x.astype(np.int64).tobytes(), "beat": beat.tobytes()}

        schema = pa.schema([("queries", pa.int64()), ("q_width", pa.int32()), ("q_ids", pa.binary()), ("q_vectors", pa.binary()), ("beat", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                ids, x = _open(row)
                mine = np.flatnonzero(np.isin(ids, row["asked"]))
                scores = _products(x[mine], x)
                beat = np.full(len(mine), np.iinfo(np.int64).min)
                for i, m in enumerate(mine):
                    other = np.sort(scores[i][ids != ids[m]])
                    if len(other) >= k:
                        beat[i] = other[-k]
                if held and (held[0][1].shape[1] != x.shape[1] or sum(len(h[0]) for h in held) + len(mine) > BLOCK):
                    yield pa.RecordBatch.from_pylist([pack()], schema)
                    held, seq = [], seq + 1
                held.append((ids[mine], x[mine], beat))
        if held:
            yield pa.RecordBatch.from_pylist([pack()], schema)

    def members(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), row["block"])), pa.array(ids)], ["block", "id"])

    own = index.select("block", "ids").mapInArrow(members, "block long, id long").join(asked, "id").groupBy("block").agg(F.collect_set("id").alias("asked"))
    # Few tasks with full blocks of queries each, and more of them as the queries grow.
    tasks = max(8, -(-asked.count() // BLOCK))
    queries = index.join(own, "block").coalesce(tasks).mapInArrow(ask, "queries long, q_width int, q_ids binary, q_vectors binary, beat binary").checkpoint()

    def reach(batches):
        """How near to and far from each pivot the queries of a block lie."""
        for batch in batches:
            for row in batch.to_pylist():
                away = _distances(np.frombuffer(row["q_vectors"], np.int64).reshape(-1, row["q_width"]).astype(np.float64), pivots)
                n = len(pivots)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, row["queries"])), pa.array(np.arange(n), pa.int32()), pa.array(away.min(0)), pa.array(away.max(0))], ["queries", "pivot", "low", "high"])

    def raise_beat(batches):
        """Scores to beat after a round, and the bound that an annulus must reach to matter to any query of the block."""
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                q = np.frombuffer(row["q_vectors"], np.int64).reshape(-1, row["q_width"]).astype(np.float64)
                better = {b["query_id"]: b["score"] for b in row["better"] or []}
                beat = np.array([max(b, better.get(i, b)) for i, b in zip(np.frombuffer(row["q_ids"], np.int64).tolist(), np.frombuffer(row["beat"], np.int64).tolist())], np.int64)
                rows.append({"queries": row["queries"], "beat": beat.tobytes(), "need": float((2.0 * beat - (q * q).sum(1)).min())})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("queries", pa.int64()), ("beat", pa.binary()), ("need", pa.float64())]))

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, x = _open(row)
                q_ids = np.frombuffer(row["q_ids"], np.int64)
                q = np.frombuffer(row["q_vectors"], np.int64).reshape(len(q_ids), row["q_width"]).astype(np.float64)
                beat = np.frombuffer(row["beat"], np.int64)
                away = _distances(q, pivots[row["pivot"]][None])[:, 0]
                gap = np.maximum(np.maximum(row["near"] - away, away - row["far"]) - 1e-6, 0)
                open_ = np.flatnonzero((q * q).sum(1) + row["top"] - gap**2 + 1 >= 2.0 * beat)
                if scored is not None:
                    scored.add(len(open_) * len(ids))
                scores, out = _products(q[open_], x), []
                for i, line in zip(open_, scores):
                    good = np.flatnonzero((line >= beat[i]) & (ids != q_ids[i]))
                    good = good[_best(line[good], ids[good], k)]
                    out.append((np.full(len(good), row["queries"]), np.full(len(good), q_ids[i]), ids[good], line[good]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)], ["queries", "query_id", "vec_id", "score"])

    def beats(better: DataFrame) -> DataFrame:
        return queries.join(better, "queries", "left").mapInArrow(raise_beat, "queries long, beat binary, need double").checkpoint()

    hit = "queries long, query_id long, vec_id long, score long"
    best = vectors.sparkSession.createDataFrame([], hit).withColumn("rank", F.lit(1))
    beat = beats(best.groupBy("queries").agg(F.collect_list(F.struct("query_id", "score")).alias("better")))
    reached = queries.mapInArrow(reach, "queries long, pivot int, low double, high double")
    gap = F.greatest(F.col("near") - F.col("high"), F.col("low") - F.col("far"), F.lit(1e-6)) - 1e-6
    bounds = index.select("block", "pivot", "near", "far", "top").join(reached, "pivot").select("block", "queries", (F.col("top") - gap * gap + 1).alias("bound"))
    place = F.row_number().over(Window.partitionBy("queries").orderBy(F.desc("bound"), "block"))
    visits = bounds.join(beat.select("queries", "need"), "queries").where("bound >= need").select("block", "queries", "bound", F.floor(F.log(place) / F.log(F.lit(float(GROWTH))) + 1e-9).alias("round")).checkpoint()
    rounds = visits.agg(F.max("round")).first()[0]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for n in range(0 if rounds is None else rounds + 1):
        due = visits.where(F.col("round") == n).join(beat.select("queries", "need"), "queries").where("bound >= need").select("block", "queries")
        if due.isEmpty():  # later bounds are lower still
            break
        found = due.join(index, "block").join(queries.drop("beat").join(beat, "queries"), "queries").mapInArrow(search, hit)
        best = best.drop("rank").unionByName(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).checkpoint()
        if n < rounds:
            beat = beats(best.where(F.col("rank") == k).groupBy("queries").agg(F.collect_list(F.struct("query_id", "score")).alias("better")))
    return best.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners of every fiftieth embedding."""
    return top_k_search(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id % 50 = 0")
