"""Removal of every byte string of a given length that occurs more than once in a corpus.

Method: prefix-free parsing. A rolling hash over a few bytes triggers phrase
ends, so equal text is cut alike wherever it stands. A phrase here spans all
windows of the wanted length that one trigger stands for. The distinct phrases
are the dictionary; the documents, as names of phrases, are the parse. A phrase
that the parse holds twice is repeated whole, and its text is never looked at
again, which is what makes highly repetitive text cheap. Phrases that share only
the text around their trigger may still have windows in common. For these, the
dictionary's windows are put into the order of their names, so that equal ones
become neighbours.

The order of the corpus matters only as far as a window reaches: names, 64-bit
hashes, stand for ranks, and no suffix is compared beyond the window.

Defined results: a null or empty text has no bytes. Matches never cross
documents. Rows that share a ``doc_id``, null or not, are documents of their own.
Other columns are ignored. Strings are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.shared_keys import codes, parts_for, shared_keys
from dealflow.llm.texts import id_filter, mixed, others, passing, stored, text_bytes, unpacked

#: Bytes of the rolling hash.
ROLL = 16
#: Bytes of text parsed at a time.
PIECE = 1 << 20
#: Bytes by which cores are told apart within a part of the key space.
WIDTH = 5

_BYTE = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def reach(length: int) -> int:
    """Starts that one trigger can stand for: as many as leave it the same trigger in every copy of a window."""
    return (length - ROLL) // 3


def rolled(data: np.ndarray) -> np.ndarray:
    """A hash for each run of ROLL bytes: a polynomial, put together from halves."""
    total, size, power = _BYTE[data], 1, np.array([_STEP])
    while size < ROLL:
        total = total[:-size] + total[size:] * power
        size, power = 2 * size, power * power
    return mixed(total)


def names(roll: np.ndarray, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """A hash of the ``size`` bytes from each ``start``, put together from rolling hashes."""
    size = np.broadcast_to(size, start.shape)
    found = mixed(size.astype(np.uint64))
    for at in range(0, int(size.max(initial=0)), ROLL):
        inside = at < size
        found = np.where(inside, mixed(found * _STEP + roll[start + np.where(inside, np.minimum(at, size - ROLL), 0)]), found)
    return found


def phrases(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of the texts that end at ``ends`` in ``data``: first and last window start, name of the core, name of the whole.

    The core is the text around the trigger that all windows of a phrase hold.
    """
    span = reach(length)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    roll = rolled(data)
    # The place in the low bits makes the last of equal hashes the smallest.
    places = np.arange(len(roll), dtype=np.uint64)
    least, size = (roll & ~np.uint64((1 << 24) - 1)) | (np.uint64((1 << 24) - 1) - places), 1
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < span:
        least = np.minimum(least[:size - span], least[span - size:])
    trigger = ((1 << 24) - 1 - (least & np.uint64((1 << 24) - 1)).astype(np.int64))
    trigger = trigger[np.concatenate([[True], trigger[1:] != trigger[:-1]])]
    last = trigger - span
    first = np.concatenate([[0], last[:-1] + 1])
    # Windows after the last trigger that stands for some: none, as each window has its own trigger inside.
    some = last >= 0
    first, last, trigger = np.maximum(first[some], 0), last[some], trigger[some]
    text = np.searchsorted(ends, last, "right")
    text = np.minimum(text, len(ends) - 1)
    begins = np.concatenate([[0], ends[:-1]])
    first, last = np.maximum(first, begins[text]), np.minimum(last, ends[text] - length)
    some = first <= last
    first, last, trigger = first[some], last[some], trigger[some]
    return first, last, names(roll, trigger - span, length + 1 - span), names(roll, first, last - first + length)

def text_phrases(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For groups of texts: each phrase's text, first and last window start, core and whole. Long texts come in overlapping pieces."""
    def group():
        ends = np.cumsum([len(t) for t in held])
        first, last, core, whole = phrases(np.frombuffer(b"".join(held), np.uint8), ends, length)
        piece = np.searchsorted(ends, first, "right")
        shift = (np.array(places) - np.concatenate([[0], ends[:-1]]))[piece]
        return np.array(rows)[piece], first + shift, last + shift, core, whole

    rows, held, places, size = [], [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(len(text) - length + 1, 0), PIECE):
            rows.append(row)
            held.append(text[at:at + PIECE + length - 1])
            places.append(at)
            size += len(held[-1])
            if size >= PIECE:
                yield group()
                rows, held, places, size = [], [], [], 0
    if held:
        yield group()


def _cores(length: int):
    def keys_of(texts):
        found = [(rows, core) for rows, _, _, core, _ in text_phrases(texts, length)] or [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        rows, core = (np.concatenate(x) for x in zip(*found))
        for keys in np.split(core, np.searchsorted(rows, np.arange(1, len(texts)))) if texts else ():
            yield keys, np.ones(len(keys), bool)

    return keys_of


def _groups(batch: pa.RecordBatch, column: str) -> Iterator[tuple[np.ndarray, list[bytes], list[pa.Array]]]:
    """Ids, texts and values of ``column`` of consecutive rows, about PIECE bytes of text at a time."""
    ids, start, held, size = batch.column("doc_id").to_numpy(), 0, [], 0
    for row, text in enumerate(batch.column("packed"), 1):
        held += unpacked([text.as_py()])
        size += len(held[-1])
        if size >= PIECE or row == batch.num_rows:
            yield ids[start:row], held, [value.values for value in batch.column(column)[start:row]]
            start, held, size = row, [], 0


def _shared_phrases(length: int, parts: int):
    """Phrases of the texts whose core occurs elsewhere too."""
    def found(batches):
        for batch in batches:
            for ids, texts, hits in _groups(batch, "codes"):
                # A code that one text shares is shared by every text that has it.
                hits = np.unique(pa.concat_arrays(hits).to_numpy())
                for row, first, last, core, whole in text_phrases(texts, length):
                    some = np.isin(codes(core, parts, WIDTH), hits)
                    columns = (ids[row[some]], first[some], last[some], core[some].view(np.int64), whole[some].view(np.int64))
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "first", "last", "core", "whole"])

    return found


def _windows(length: int):
    """Names of all windows in the given phrases."""
    def found(batches):
        for batch in batches:
            for ids, texts, spans in _groups(batch, "spans"):
                for doc, text, span in zip(ids, texts, spans):
                    first, last = (span.field(c).to_numpy() for c in ("first", "last"))
                    for piece in np.unique(first // PIECE):
                        here = first // PIECE == piece
                        begin, end = int(first[here].min()), int(last[here].max()) + length
                        n = last[here] - first[here] + 1
                        start = np.arange(int(n.sum())) + np.repeat(first[here] - np.cumsum(n) + n, n)
                        name = names(rolled(np.frombuffer(text[begin:end], np.uint8)), start - begin, length)
                        columns = (np.full(len(start), doc), start, name.view(np.int64))
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "at", "name"])

    return found


def _cut(length: int):
    def cut(batches):
        schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
        for batch in batches:
            rows, size = [], 0
            for doc, text, spans in zip(*(batch.column(c) for c in ("id", "packed", "spans"))):
                text, end, kept, runs = unpacked([text.as_py()])[0], 0, [], 0
                for first, last in sorted((s["first"], s["last"]) for s in spans.as_py() or ()):
                    if first > end or not runs:
                        kept.append(text[end:first])
                        runs += 1
                    end = max(end, last + length)
                kept = b"".join([*kept, text[end:]])
                rows.append((doc.as_py(), len(text), len(text) - len(kept), runs, kept))
                size += len(kept)
                if size > 4 * PIECE:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    return cut


def _by_text(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and the ``first`` and ``last`` of runs of places where a repeated string of ``length`` bytes starts."""
    texts = texts.select("doc_id", "text")
    parts = parts_for(text_bytes(texts))
    marks = shared_keys(texts, _cores(length), parts, WIDTH, within=True).groupBy("doc_id").agg(F.collect_list("code").alias("codes")).checkpoint()
    held = passing(texts, id_filter(marks)).join(marks, "doc_id")
    parse = stored(held.mapInArrow(_shared_phrases(length, parts), "doc_id long, first long, last long, core long, whole long"))
    dictionary = parse.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("place"))
    dictionary = stored(dictionary)
    whole = parse.join(dictionary.where("n > 1").select("core", "whole"), ["core", "whole"]).select("doc_id", "first", "last")

    # Phrases with a common core that differ further out, one of them met only once: their windows are compared.
    mixed = dictionary.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    edges = _by_text(dictionary.join(mixed, "core", "left_semi").select("place.*")).checkpoint()
    windows = stored(passing(texts, id_filter(edges)).join(edges, "doc_id").mapInArrow(_windows(length), "doc_id long, at long, name long"))
    shared = windows.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    partly = windows.join(shared, "name").select("doc_id", F.col("at").alias("first"), F.col("at").alias("last"))
    return whole.unionByName(partly)


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and the ``kept`` bytes.

    A byte goes if any string of ``length`` bytes around it starts at another
    place too, in the same document or elsewhere, overlapping or not.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    spans = _by_text(repeated_starts(docs, length)).checkpoint()
    marked = id_filter(spans)
    changed = passing(docs, marked).join(spans, "doc_id", "left").mapInArrow(_cut(length), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    whole = others(docs, marked, lambda batches: (batch.select(["id", "text"]) for batch in batches), "id long, text string")
    text, none = F.coalesce(F.col("text"), F.lit("")).cast("binary"), F.lit(0).cast("long")
    whole = whole.select("id", F.octet_length(text).cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), text.alias("kept"))
    return changed.unionByName(whole).withColumnRenamed("id", "doc_id")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's bytes before and after removal, with a digest of the kept ones."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
