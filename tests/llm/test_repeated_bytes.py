"""Removal of repeated byte strings against a plain scan, on small rows made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from dealflow.llm import repeated_bytes


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        yield len(d), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), bytes(b for b, g in zip(d, gone) if not g)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    text = lambda n: "".join(draw.choice("abcdefgh éß\n") for _ in range(n))
    base, out = text(1500), [None, "", "x", "a" * 900, " " * 400, "ab" * 300]
    for _ in range(40):
        at, n = draw.randrange(1000), draw.randrange(330, 500)
        copy = list(base)
        copy[draw.randrange(len(copy))] = "X"
        out += ["".join(copy), text(draw.randrange(90)) + base[at:at + n] + text(draw.randrange(90)), text(draw.randrange(900))]
    passage = text(380)
    return out + [base, base, passage + text(10) + passage, passage[:370] + "yz" + text(9000)]


@pytest.mark.parametrize("length", [400, 50])
def test_kept_bytes_equal_a_plain_scan(spark, texts, length):
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], "doc_id long, text string, kept string, first int")
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeated_bytes.remove_repeated_bytes(docs, length).collect()}
    assert found == dict(enumerate(plain(texts, length)))


def test_long_texts_in_pieces(spark, texts, monkeypatch):
    whole = "".join(t or "" for t in texts[60:90])
    phrase = lambda: {(f, l) for _, first, last, _, _ in repeated_bytes.text_phrases([b"short", whole.encode()], 400) for f, l in zip(first.tolist(), last.tolist())}
    covered = lambda spans: sorted(s for f, l in spans for s in range(f, l + 1))
    every = list(range(len(whole.encode()) - 399))
    assert covered(phrase()) == every
    monkeypatch.setattr(repeated_bytes, "PIECE", 1000)
    assert covered(phrase()) == every


def test_shared_ids_nulls_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "q" * 10 + "".join(map(str, range(300)))), (1, "".join(map(str, range(300)))), (None, None)], "doc_id long, text string")
    assert sorted(len(r["kept"]) for r in repeated_bytes.remove_repeated_bytes(docs).collect()) == [0, 0, 10]
    assert repeated_bytes.remove_repeated_bytes(docs.limit(0)).count() == 0
