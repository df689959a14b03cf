"""SentencePiece encoding and decoding with a table of prefixes.

Merge-type (BPE) vocabularies encode a text by merging neighbours, best score
first. Here no merging is replayed. A prefix of a text has one encoding, so one
last token. An automaton lists the pieces that end at each place; of these, the
one fits that can stand after the last token of the prefix before it. Whether
two tokens can stand side by side follows from how each is merged when alone:
they can, unless at some time a merge across their border would come first. The
ids are then read from the end of the table backwards.

A piece holds white space only at its front, so texts are encoded run by run,
and the ids of common runs are kept. Characters outside the vocabulary become
bytes. A null text is encoded as an empty one. Other columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.texts import slices

SPACE = "▁"
RUN = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
#: Runs whose ids a task keeps, and the longest of them.
KEPT_RUNS, KEPT_LENGTH = 300_000, 48
#: Pairs of tokens whose compatibility a task keeps.
KEPT_PAIRS = 1 << 18

Model = dict[str, list]


def read_model(path: str) -> Model:
    """Pieces, their scores and kinds, from a model file on the machine that builds the job."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    kind = lambda i: "byte" if model.is_byte(i) else "control" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else "piece"
    return {"pieces": [model.id_to_piece(i) for i in ids], "scores": [model.get_score(i) for i in ids], "kinds": [kind(i) for i in ids],
            "ends": [model.bos_id(), model.eos_id()]}


class PieceTable(dict):
    """Encodes runs of text; as a dict, it keeps each run's ids as packed 32-bit integers."""

    def __init__(self, model: Model) -> None:
        super().__init__()
        self.pieces, self.ends = model["pieces"], model["ends"]
        normal = [i for i, kind in enumerate(model["kinds"]) if kind == "piece"]
        self.score = {self.pieces[i]: model["scores"][i] for i in normal}
        self.bytes = {int(p[1:-1], 16): i for i, (p, kind) in enumerate(zip(self.pieces, model["kinds"])) if kind == "byte"}
        self.text = [b"" if kind == "control" else bytes([int(p[1:-1], 16)]) if kind == "byte" else p.replace(SPACE, " ").encode()
                     for p, kind in zip(self.pieces, model["kinds"])]
        self.known = {p for p in self.score if len(p) == 1}
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.pieces))]
        self.automaton = ahocorasick.Automaton()
        for i in normal:
            self.automaton.add_word(self.pieces[i], (i, len(self.pieces[i])))
        self.automaton.make_automaton()
        self.merges, self.fits = cache(self._merges), lru_cache(KEPT_PAIRS)(self._fits)

    def _merges(self, token: int) -> tuple[list[float], list[str], list[str]] | None:
        """How a piece is merged alone: the scores, and the first and last part before and after each merge. None: it never forms."""
        parts, scores = list(self.pieces[token]), []
        left, right = [parts[0]], [parts[-1]]
        while len(parts) > 1:
            score, at = max((self.score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                return None
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
            scores.append(score)
            left.append(parts[0])
            right.append(parts[-1])
        return scores, left, right

    def _fits(self, before: int, after: int) -> bool:
        """Whether ``after`` stays a token of its own when it follows ``before`` (-1: it comes first)."""
        b = self.merges(after)
        if before < 0 or b is None:
            return b is not None
        a, i, j = self.merges(before), 0, 0
        while True:
            across = self.score.get(a[2][i] + b[1][j], -np.inf)
            first = a[0][i] if i < len(a[0]) else -np.inf
            second = b[0][j] if j < len(b[0]) else -np.inf
            if across > first and across >= second:
                return False
            if first == second == -np.inf:
                return True
            if first >= second:
                i += 1
            else:
                j += 1

    def _known(self, run: str) -> bytes:
        last, fits = [-1] + [None] * len(run), self.fits
        for end, (token, length) in self.automaton.iter(run):
            if last[end + 1] is None:
                before = last[end + 1 - length]
                if before is not None and fits(before, token):
                    last[end + 1] = token
        ids, at = [], len(run)
        while at:
            token = last[at]
            ids.append(self.packed[token])
            at -= len(self.pieces[token])
        return b"".join(ids[::-1])

    def run_ids(self, run: str) -> bytes:
        """Packed ids of a run; characters without a piece part it and become bytes."""
        if self.known.issuperset(run):
            return self._known(run)
        ids, start = [], 0
        for at, c in enumerate(run):
            if c not in self.known:
                ids += [self._known(run[start:at]), *(self.packed[self.bytes[b]] for b in c.encode())]
                start = at + 1
        return b"".join(ids) + self._known(run[start:])

    def __missing__(self, run: str) -> bytes:
        ids = self.run_ids(run)
        if len(run) <= KEPT_LENGTH:
            if len(self) >= KEPT_RUNS:
                self.clear()
            self[run] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """All ids of a text with the begin and end ids, as little-endian unsigned 32-bit integers."""
        begin, end = (self.packed[i] for i in self.ends)
        runs = RUN.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return begin + b"".join(map(self.__getitem__, runs)) + end

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, without the space that encoding puts in front."""
        text = b"".join(map(self.text.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.removeprefix(b" ").decode(errors="replace")


_TABLES: dict[str, PieceTable] = {}


def table_for(name: str, model: Model) -> PieceTable:
    """One table per model and Python process, so that tasks share what was learned of a vocabulary."""
    if name not in _TABLES:
        _TABLES[name] = PieceTable(model)
    return _TABLES[name]


def _mapped(rows: DataFrame, model_path: str, column: str, work, made: pa.Schema, schema: str) -> DataFrame:
    """``doc_id`` and what ``work`` makes of each value of a column, a few values at a time."""
    model, name = read_model(model_path), f"{model_path}:{os.path.getmtime(model_path)}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = table_for(name, model)
        for batch in batches:
            for start, values in slices(batch, column):
                done = zip(*(work(table, v) for v in values))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(values)), *map(pa.array, done, made.types)], schema=made.insert(0, pa.field("doc_id", pa.int64())))

    return rows.select(F.col("doc_id").cast("long").alias("doc_id"), column).mapInArrow(run, f"doc_id long, {schema}")


IDS, TEXT = pa.field("ids", pa.binary()), pa.field("text", pa.string())


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids``: the whole text's ids, packed as little-endian unsigned 32-bit integers."""
    return _mapped(docs, model_path, "text", lambda t, text: (t.encode(text.decode()),), pa.schema([IDS]), "ids binary")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the decoded ``text`` of packed ids (null: no ids)."""
    return _mapped(encoded, model_path, "ids", lambda t, ids: (ids, t.decode(ids)), pa.schema([IDS, TEXT]), "ids binary, text string")


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, the ``ids`` of each text and the ``text`` decoded from them, in one pass with one table in memory."""
    def both(table: PieceTable, text: bytes) -> tuple[bytes, str]:
        ids = table.encode(text.decode())
        return ids, table.decode(ids)

    return _mapped(docs, model_path, "text", both, pa.schema([IDS, TEXT]), "ids binary, text string")


def token_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document the number of ids and digests of the ids and of the text decoded from them."""
    return round_trip(docs, model_path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded with the 32k vocabulary in the folder that TOKENIZER_DIR names."""
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
