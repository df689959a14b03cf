"""Importance sampling against a plain version, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from dealflow.llm import importance_sampling


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["É", "über-all", "The", "x's", "12", "İ"]
    return [" ".join(draw.choice(words) for _ in range(draw.randrange(60))) for _ in range(300)] + [None, "", "one", "one two", "one two three", " ,.", "one\x00two"]


def test_draw_equals_a_plain_one(spark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    target = [t for t in texts if t and t.startswith("w1")] + [None]
    found = importance_sampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    s, t = Counter(b for x in texts for b in plain_features(x)[1]), Counter(b for x in target for b in plain_features(x)[1])
    total, wanted, expected = sum(s.values()), sum(t.values()), {}
    for i, text in enumerate(texts):
        n_words, buckets = plain_features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (total + 10_000) / ((s[b] + 1) * (wanted + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, x in enumerate(texts) if plain_features(x)[0] >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(able[:5 * len(able) // 100], 1):
        expected[i][3] = rank
    assert {r["doc_id"]: list(r)[1:] for r in found} == expected


def test_long_texts_in_pieces(texts, monkeypatch):
    whole = " ".join(t or "" for t in texts)
    monkeypatch.setattr(importance_sampling, "PIECE", 100)
    found = Counter(b for _, _, buckets in importance_sampling.features(pa.array([whole, None])) for b in buckets.tolist())
    assert found == Counter(plain_features(whole)[1])


def test_no_documents_and_no_target(spark, texts):
    docs = spark.createDataFrame([(None, "a b"), (1, "c")], "doc_id long, text string")
    assert importance_sampling.resample(docs.limit(0), docs).count() == 0
    assert {r["rank"] for r in importance_sampling.resample(docs, docs.limit(0), percent=100, least_words=1).collect()} == {None, 1}
