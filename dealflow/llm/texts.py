"""Words and word windows of whole texts, as 64-bit hashes in numpy arrays.

A word is a maximal run of bytes other than space and 0x09-0x0D, which is what
``bytes.split()`` returns. Hashes depend on the bytes alone, so every task of
a job, on any machine, gives the same word the same value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.session import new_run_dir

#: Bytes hashed at a time; longer texts are cut at white space, so memory stays bounded.
PIECE = 1 << 19

#: Bits of a filter for ids: 4 MB.
FILTER_BITS = 1 << 25

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * _B
    x = (x ^ (x >> np.uint64(29))) * _A
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(n, 64) - 1, _A)]))


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """Cut at white space into pieces of about PIECE bytes."""
    at = 0
    while at < len(data):
        end = at + PIECE
        while end < len(data):
            spaces = np.flatnonzero(_SPACE[data[end:end + PIECE]])
            if len(spaces):
                end += int(spaces[0])
                break
            end += PIECE
        yield data[at:end]
        at = end


def word_hashes(texts: list[bytes], lower: bool = False) -> list[np.ndarray]:
    """For each text, one hash per word. ``lower`` takes A-Z as a-z."""
    if not texts:
        return []
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    hashes, starts, offset = [], [], 0
    for piece in _pieces(data):
        full = ~_SPACE[piece]
        edge = np.diff(np.concatenate([[False], full, [False]]).astype(np.int8))
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        if len(begin):
            size = end - begin
            first = np.concatenate([[0], np.cumsum(size)[:-1]])
            place = np.arange(int(size.sum())) - np.repeat(first, size)
            letters = piece[full]
            value = _BYTE[_LOWER[letters] if lower else letters] * _powers(int(size.max()))[place]
            hashes.append(mixed(np.add.reduceat(value, first) + size.astype(np.uint64)))
            starts.append(begin + offset)
        offset += len(piece)
    if not hashes:
        return [np.zeros(0, np.uint64)] * len(texts)
    rows = np.cumsum([0] + [len(t) + 1 for t in texts])
    cuts = np.searchsorted(np.concatenate(starts), rows)
    every = np.concatenate(hashes)
    return [every[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, in order of their starts."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    join = lambda a, b: mixed(a * _B + b + _A)
    out, at, size, power = None, 0, 1, words
    while True:
        if length & size:
            part = power[at:at + n]
            out = part if out is None else join(out, part)
            at += size
        if 2 * size > length:
            return out
        power = join(power[:-size], power[size:])
        size *= 2


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive rows' texts as UTF-8 (null: empty), up to ``limit`` bytes at a time, with the first row's place."""
    values = batch.column(column).cast(pa.binary())
    start, held, size = 0, [], 0
    for value in values:
        text = value.as_py() or b""
        if held and size + len(text) > limit:
            yield start, held
            start, held, size = start + len(held), [], 0
        held.append(text)
        size += len(text)
    if held:
        yield start, held


def stored(rows: DataFrame) -> DataFrame:
    """The rows as a table in the shared folder: for many narrow rows, a fraction of what a checkpoint takes."""
    path = new_run_dir(rows.sparkSession, "corpus")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size for the ``doc_id`` values of ``ids``, however many there are.

    An id whose bit is off isn't among them. The more there are, the more others
    pass too, so what passes is still joined: results never depend on it.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(FILTER_BITS))
    words = ids.select(place.alias("p")).groupBy(F.floor(F.col("p") / 32).alias("w")).agg(F.expr("bit_or(shiftleft(1L, cast(p % 32 as int)))").alias("bits"))
    words, found = words.toPandas(), np.zeros(FILTER_BITS // 32, np.uint32)
    found[words["w"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return found


def _hits(batch: pa.RecordBatch, ids: np.ndarray) -> np.ndarray:
    place = batch.column("place").to_numpy()
    return (ids[place >> 5] >> (place & 31).astype(np.uint32)) & 1 == 1


def _placed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("place", F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)))


def passing(docs: DataFrame, ids: np.ndarray) -> DataFrame:
    """The documents that pass an :func:`id_filter`, with their text compressed as ``packed``.

    What a shuffle of texts moves is two to three times smaller for being compressed.
    """
    others = [c for c in docs.columns if c != "text"]

    def pack(batches):
        tool = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            batch = batch.filter(pa.array(_hits(batch, ids)))
            for start, texts in slices(batch):
                rest = [batch.column(c).slice(start, len(texts)) for c in others]
                yield pa.RecordBatch.from_arrays([*rest, pa.array([tool.compress(t) for t in texts], pa.binary())], [*others, "packed"])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
    return _placed(docs).mapInArrow(pack, ", ".join([*kinds, "packed binary"]))


def others(docs: DataFrame, ids: np.ndarray, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``work`` makes of the documents that don't pass an :func:`id_filter`, where they are read."""
    return _placed(docs).mapInArrow(lambda batches: work(batch.filter(pa.array(~_hits(batch, ids))) for batch in batches), schema)


def unpacked(values: list[bytes]) -> list[bytes]:
    tool = zstandard.ZstdDecompressor()
    return [tool.decompress(v) for v in values]


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """Bytes of all texts, the measure from which jobs derive how many parts they work in."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
