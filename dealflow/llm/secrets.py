"""Secrets in text: known forms by pattern, unknown ones by tests of randomness.

Keys and tokens are drawn evenly from an alphabet; words are not. Every long run
of letters and digits gets an encoding (hex in lower or upper case, also in
groups as in a UUID, base32, lower or upper case with digits, base64) and a
battery of tests: chi-squared for an even use of the
alphabet, runs above and below its middle, and serial correlation of
neighbours. A string that fails one of them is not random.

Short words can pass by luck, long ones can't. So for each string that passes,
its likelihood as ordinary text, by this corpus's pairs of neighbouring letters
and digits, is divided by that of an even draw. Ordinary strings reach a ratio
of r or less with a chance of r at most. Over all strings, the false-discovery rate
of the added spans is held by the Benjamini-Hochberg rule, on a histogram of
these chances: its size is fixed, and rounding makes it stricter only.

A null text is empty. Rows are scanned one by one: repeated rows give repeated
results. Spans count code points, with an exclusive end.
"""

from __future__ import annotations

import re
from math import comb, erfc, exp, log, log10, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.texts import slices

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "random"]

#: Strings that are tested for randomness.
STRING = re.compile(r"[A-Za-z0-9+/_-]{20,}")
HEX_DIGITS, LOWER, UPPER = "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = {"hex": HEX_DIGITS, "upper_hex": HEX_DIGITS.upper(), "grouped_hex": HEX_DIGITS, "grouped_upper_hex": HEX_DIGITS.upper(), "base32": UPPER + "234567", "lower36": "0123456789" + LOWER, "upper36": "0123456789" + UPPER,
             "base64": UPPER + LOWER + "0123456789+/-_"}
#: Places of digits and letters, without case, in tables of pairs; other characters have 36.
_PLACE = [("0123456789" + LOWER).find(chr(i).lower()) % 37 if i < 128 else 36 for i in range(256)]
_PLACE_ARRAY = np.array(_PLACE)
_IN_STRING = np.array([chr(i) in ENCODINGS["base64"] for i in range(256)])
#: Chance at which one test rejects a random string.
REJECT = 0.001
#: Share of false finds allowed among the added spans.
FALSE_SHARE = 0.01
#: Steps per power of ten in the histogram of chances.
STEPS = 50

_SPAN = pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64())])
_FOUND = "doc_id long, spans array<struct<start:long,rank:int,end:long>>, tested long, steps array<int>, random array<struct<start:long,rank:int,end:long>>"


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind's rank, end)`` of secrets in a known form, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if ":" in text or "=" in text else []
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16] if "AKIA" in text else []
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def encoding(string: str) -> tuple[str, str]:
    """The smallest alphabet that holds the string, and what to test: hex in groups is tested without its hyphens.

    Letters alone are never taken for a small alphabet.
    """
    used = set(string)
    if used & set("0123456789"):
        for name in ("hex", "upper_hex", "base32", "lower36", "upper36"):
            if used <= set(ENCODINGS[name]):
                return name, string
        for name in ("hex", "upper_hex"):
            if used <= set(ENCODINGS[name]) | {"-"}:
                return f"grouped_{name}", string.replace("-", "")
    return "base64", string


def passes_as_random(string: str, alphabet: str) -> bool:
    """Whether none of the three tests rejects an even, independent draw from the alphabet."""
    n, k = len(string), len(alphabet) - 2 * (len(alphabet) > 64)
    values = np.array([alphabet.index(c) % k for c in string])
    tail = lambda z: erfc(abs(z) / sqrt(2))
    chi = k / n * float((np.bincount(values) ** 2).sum()) - n
    scale = 2 / (9 * (k - 1))  # a chi-squared value's cube root is nearly normal
    if erfc((((chi / (k - 1)) ** (1 / 3)) - 1 + scale) / sqrt(scale) / sqrt(2)) / 2 < REJECT:
        return False
    high = values >= k / 2
    a, b = int(high.sum()), int(n - high.sum())
    if not a or not b:
        return False
    runs, mean = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * a * b / n
    if tail((runs - mean) / sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))) < REJECT:
        return False
    x = values - values.mean()
    return tail(float((x[1:] * x[:-1]).sum() / (x * x).sum()) * sqrt(n)) >= REJECT


def chance_in_text(string: str, name: str, pairs: list[list[float]]) -> float:
    """How much likelier the string is as ordinary text than as a random one, which bounds the chance of the former.

    Text may be in capitals or join words by them: case counts by how often it changes. Where a new word may begin,
    after a sign or at a capital after a small letter, the pair counts for neither side.
    """
    place = [_PLACE[ord(c)] for c in string]
    joined = [(a, b) for a, b, x, y in zip(place, place[1:], string, string[1:]) if a < 36 and b < 36 and not (x.islower() and y.isupper())]
    ratio = sum(pairs[a][b] for a, b in joined)
    if name != "base64":
        return exp(max(min(ratio + len(joined) * log(len(ENCODINGS[name])), 0), -690))
    high = [c.isupper() for c in string if c.isalpha()]
    m, changes = max(len(high) - 1, 0), sum(a != b for a, b in zip(high, high[1:]))
    return exp(max(min(ratio + len(joined) * log(62) - log((m + 1) * comb(m, changes)), 0), -690))


def character_pairs(docs: DataFrame) -> dict[str, list[list[float]]]:
    """Per encoding, the logarithm of each character's share after each other one, in all texts but their long strings."""
    def count(batches):
        total = np.zeros(37 * 37, np.int64)
        for batch in batches:
            for _, texts in slices(batch):
                data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
                edge = np.flatnonzero(np.diff(_IN_STRING[data].view(np.int8)))
                begin, end = edge[::2] + 1, edge[1::2] + 1
                place, long = _PLACE_ARRAY[data], end - begin >= 20
                for a, b in zip(begin[long].tolist(), end[long].tolist()):
                    place[a:b] = 36
                total += np.bincount(place[:-1] * 37 + place[1:], minlength=37 * 37)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(37 * 37), pa.int32()), pa.array(total)], ["c", "n"])

    counted, pairs = np.zeros(37 * 37), {}
    for c, n in docs.select("text").mapInArrow(count, "c int, n long").groupBy("c").agg(F.sum("n")).collect():
        counted[c] = n
    for name, alphabet in ENCODINGS.items():
        inside = np.array(sorted({_PLACE[ord(c)] for c in alphabet} - {36}))
        n = counted.reshape(37, 37)[np.ix_(inside, inside)]
        share = (n.sum(0) + 1) / (n.sum() + len(inside))
        logs = np.zeros((36, 36))
        logs[np.ix_(inside, inside)] = np.log((n + len(inside) * share) / (n.sum(1, keepdims=True) + len(inside)))
        pairs[name] = logs.tolist()
    return pairs


def _cutoff(steps: list[tuple[int, int]], tested: int, share: float) -> int:
    """The least step (tenth powers of the chance, downwards) at which all finds from there on hold the rate."""
    found, best = 0, 1 << 30
    for step, n in sorted(steps, reverse=True):
        found += n
        if 10 ** (-step / STEPS) * tested <= share * found:
            best = step
    return best


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Per row: ``doc_id``, ``base`` and ``spans``, arrays of ``(start, rank, end)`` in order; rank: place in KINDS."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pairs = character_pairs(docs)

    def scan(batches):
        for batch in batches:
            out = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base, tested, steps, random = base_spans(text), 0, [], []
                for m in STRING.finditer(text):
                    if any(a < m.end() and m.start() < b for a, _, b in base):
                        continue
                    tested += 1
                    if len(set(m[0])) > 7:
                        name, string = encoding(m[0])
                        chance = chance_in_text(string, name, pairs[name])
                        if chance < 0.01 and passes_as_random(string, ENCODINGS[name]):
                            steps.append(int(-log10(chance) * STEPS))
                            random.append((m.start(), 3, m.end()))
                out.append((base, tested, steps, random))
            base, tested, steps, random = zip(*out) if out else ((), (), (), ())
            spans = lambda x: pa.array([[{"start": a, "rank": r, "end": b} for a, r, b in s] for s in x], pa.list_(_SPAN))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans(base), pa.array(tested, pa.int64()), pa.array(steps, pa.list_(pa.int32())), spans(random)], ["doc_id", "spans", "tested", "steps", "random"])

    found = docs.mapInArrow(scan, _FOUND).checkpoint()
    tested = found.agg(F.sum("tested")).first()[0] or 0
    steps = found.select(F.explode("steps").alias("step")).groupBy("step").count().collect()
    least = _cutoff([tuple(r) for r in steps], tested, false_share)
    added = F.transform(F.filter(F.arrays_zip("random", "steps"), lambda x: x["steps"] >= least), lambda x: x["random"])
    return found.select("doc_id", F.col("spans").alias("base"), F.array_sort(F.concat("spans", added)).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: counts per known kind, all spans, and a digest of the known ones."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    kinds = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    counts = [count(rank).alias(f"n_{KINDS[rank]}") for rank in range(3)]
    return found.select("doc_id", *counts, F.sha2(written("base").cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"))
