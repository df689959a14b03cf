"""Which 64-bit keys occur in more than one document, for billions of keys.

Each task packs the keys of its documents into a few binary rows per part of
the key space, four or five bytes a key, so the shuffle stays near the size of
the keys themselves. A key that several documents of one task hold is known to
be shared on the spot: these documents are answered there, and only one of
them goes on to speak for it. So a part receives a key at most once per task,
however many documents hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Keys that a task holds before it packs them.
HELD = 1 << 19
#: Bytes of text whose keys make up one part.
PART_BYTES = 8 << 20

Keys = Callable[[list[bytes]], list[tuple[np.ndarray, np.ndarray]]]


def parts_for(n_bytes: int) -> int:
    return max(1, -(-n_bytes // PART_BYTES))


def codes(keys: np.ndarray, parts: int, width: int) -> np.ndarray:
    """Part and the key's low ``width`` bytes (its lowest bit left out) as one number."""
    part = (keys >> np.uint64(40)) % np.uint64(parts)
    return ((part << np.uint64(8 * width)) | (keys & np.uint64((1 << 8 * width) - 2))).astype(np.int64)


def _rows(docs: np.ndarray, keys: np.ndarray, anchor: np.ndarray, parts: int, width: int, spread: int, within: bool) -> Iterator[dict]:
    order = np.argsort(keys, kind="stable")
    ordered, owner = keys[order], docs[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    first = np.flatnonzero(new)
    other = np.concatenate([[False], ~new[1:] & (within | (owner[1:] != owner[:-1]))])
    several = np.logical_or.reduceat(other, first)
    anchored = np.logical_or.reduceat(anchor[order], first)
    code = codes(keys, parts, width)
    if several.any():  # shared within this task: all their documents are answered here
        mine = np.sort(order[np.repeat(several, np.diff(np.append(first, len(keys))))])
        yield {"part": parts + spread % parts, **_by_doc(docs[mine], code[mine], 8)}
    speak = np.sort(order[first])
    flag = np.zeros(len(keys), np.int64)
    flag[order[first]] = anchored
    low = (code[speak] & ((1 << 8 * width) - 1)) | flag[speak]
    part, who = code[speak] >> (8 * width), docs[speak]
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(cuts)):
        at = order[cuts[p]:cuts[p + 1]]
        yield {"part": int(p), **_by_doc(who[at], low[at], width)}


def _by_doc(docs: np.ndarray, values: np.ndarray, width: int) -> dict:
    first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
    return {"docs": np.diff(docs[first], prepend=0).tobytes(), "counts": np.diff(np.append(first, len(docs))).astype(np.int32).tobytes(),
            "keys": np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()}


def _open(row: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    docs = np.repeat(np.cumsum(np.frombuffer(row["docs"], np.int64)), np.frombuffer(row["counts"], np.int32))
    values = np.zeros((len(docs), 8), np.uint8)
    values[:, :width] = np.frombuffer(row["keys"], np.uint8).reshape(-1, width)
    return docs, values.view(np.int64).ravel()


def shared_keys(docs: DataFrame, keys_of: Keys, parts: int, width: int, within: bool = False) -> DataFrame:
    """``doc_id`` and ``code`` (see :func:`codes`) of keys that two or more documents hold, or, with ``within``, one document twice.

    ``docs`` has ``doc_id`` and ``text``. ``keys_of`` takes texts and gives for
    each its keys and which of them are anchors; a key counts only if it is an
    anchor in one document at least, or shared within one task. Keys are told apart by ``width`` bytes within a part, so
    a few codes are shared by chance: callers check what they select with them.
    """
    from dealflow.llm.texts import slices

    def ask(batches):
        held, size, spread = [], 0, 7919 * TaskContext.get().partitionId()

        def pack():
            rows = list(_rows(*(np.concatenate(x) for x in zip(*held)), parts, width, spread, within))
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for start, texts in slices(batch):
                for doc, (keys, anchor) in zip(ids[start:], keys_of(texts)):
                    if len(keys):
                        held.append((np.full(len(keys), doc, np.int64), keys, anchor))
                        size += len(keys)
                    if size >= HELD:
                        yield pack()
                        held, size, spread = [], 0, spread + 1
        if held:
            yield pack()

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        part = rows[0]["part"]
        if part >= parts:
            who, code = (np.concatenate(x) for x in zip(*(_open(r, 8) for r in rows)))
        else:
            who, low = (np.concatenate(x) for x in zip(*(_open(r, width) for r in rows)))
            order = np.argsort(low >> 1, kind="stable")
            key, owner = low[order] >> 1, who[order]
            new = np.concatenate([[True], key[1:] != key[:-1]])
            first = np.flatnonzero(new)
            good = np.logical_or.reduceat(np.concatenate([[False], ~new[1:] & (within | (owner[1:] != owner[:-1]))]), first)
            good &= np.logical_or.reduceat((low[order] & 1).astype(bool), first)
            at = order[np.repeat(good, np.diff(np.append(first, len(key))))]
            who, code = who[at], (part << 8 * width) | (low[at] & -2)
        return pa.table({"doc_id": pa.array(who, pa.int64()), "code": pa.array(code, pa.int64())})

    schema = pa.schema([("part", pa.int32()), ("docs", pa.binary()), ("counts", pa.binary()), ("keys", pa.binary())])
    asked = docs.mapInArrow(ask, "part int, docs binary, counts binary, keys binary")
    return asked.groupBy("part").applyInArrow(answer, "doc_id long, code long")
