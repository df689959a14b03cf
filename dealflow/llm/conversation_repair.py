"""Repair of conversations whose turns are missing, empty, repeated, cut off or by the wrong speaker.

A repaired conversation has no turns, or an optional system turn and then user
and assistant in turn. Of all ways to get there by keeping, re-attributing,
deleting and inserting turns, the cheapest is taken; of equally cheap ones,
the one whose edits, written as initials, sort first.

Method: Viterbi with survivor coalescence. For each speaker who may have come
last, only the best edits so far survive. Survivors are leaves of a tree of
backpointers with reference counts. As soon as all of them share an ancestor,
the edits up to it are settled and leave memory. Survivors of equal cost are
told apart by all their unsettled edits: no survivor's edits begin another's,
so the order among them, kept from turn to turn, is the order of these edits.

Defined results: turns are taken by ``turn``, nulls first, then by role and
text. A null or blank text is blank; a turn whose role doesn't begin with s, u
or a can't be kept as it is. Rows with a null ``conv_id`` make one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
SPACE = " \t\n\x0b\x0c\r"
#: Who may follow: nobody yet (""), after system, user and assistant.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}

EDITS = "conv_id long, step long, edit string, turn long, fault string, misplaced boolean, role string, text string"
SCHEMA = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("fault", pa.string()),
                    ("misplaced", pa.bool_()), ("role", pa.string()), ("text", pa.string())])
SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Step:
    """The edits around one turn, and how many later steps or survivors build on it."""

    __slots__ = ("before", "letters", "row", "uses")

    def __init__(self, before: Step | None, letters: str, row: tuple | None):
        self.before, self.letters, self.row, self.uses = before, letters, row, 0
        if before:
            before.uses += 1


class Repair:
    """One conversation, taken a turn at a time."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.said, self.count, self.check_at, self.length = conv_id, "", 0, 64, 0
        self.root = Step(None, "", None)
        self.alive = [("", 0, self.root)]  # last speaker, cost, step: in the order of their edits
        self.root.uses = 1

    def add(self, role: str | None, fault: str | None, row: tuple) -> Iterator[tuple]:
        best, initial, late = {}, (role or "")[:1], TRUNCATED * (fault == "truncated")
        for rank, (last, cost, step) in enumerate(self.alive):
            options = [("D", last, cost + DELETE)]
            if fault in (None, "truncated"):
                for n in range(3):
                    if initial and (initial == NEXT[last] or initial == "s" and not last):
                        options.append(("I" * n + "K", initial, cost + n * INSERT + late))
                    options.append(("I" * n + "R", NEXT[last], cost + n * INSERT + REROLE + late))
                    last = NEXT[last]
            for letters, now, total in options:
                found = (total, rank, letters, step)
                if now not in best or found[:3] < best[now][:3]:
                    best[now] = found
        cost = {last: found[0] for last, found in best.items()}
        far = float("inf")
        user, assistant = cost.get("u", far), cost.get("a", far)
        full = min(assistant, user + INSERT)
        # Who can't win any more: its every ending is at hand for less from another survivor.
        least = {"": full + DELETE, "s": full, "u": assistant + INSERT, "a": user + INSERT}
        kept = sorted((rank, letters, last, total, step) for last, (total, rank, letters, step) in best.items() if total <= least[last])
        before, self.alive = self.alive, [(last, total, Step(step, letters, row)) for _, letters, last, total, step in kept]
        for _, _, step in self.alive:
            step.uses += 1
        for _, _, step in before:
            self._release(step)
        self.length += 1
        if len(self.alive) == 1 or self.length >= self.check_at:
            yield from self._settle()

    def _release(self, step: Step) -> None:
        step.uses -= 1
        while not step.uses and step.before:
            step = step.before
            step.uses -= 1

    def _settle(self) -> Iterator[tuple]:
        """Emit what all survivors have in common."""
        path, step = [], self.alive[0][2]
        while step is not self.root:
            path.append(step)
            step = step.before
        while path and self.root.uses == 1:
            step = path.pop()
            yield from self._edits(step)
            step.before, self.root = None, step
        self.length = len(path)
        self.check_at = 2 * self.length + 64

    def _edits(self, step: Step) -> Iterator[tuple]:
        for letter in step.letters:
            turn, fault, misplaced, role, text = step.row if letter != "I" else (None, None, None, None, "")
            if letter == "D":
                role = text = None
            elif letter == "K":
                self.said = role[0]
            else:
                self.said = NEXT[self.said]
                role = ROLES[self.said]
            yield self.conv_id, self.count, letter, turn, fault, misplaced, role, text
            self.count += 1

    def end(self) -> Iterator[tuple]:
        last = min((cost + n * INSERT, rank, n, step) for rank, (said, cost, step) in enumerate(self.alive)
                   for n in [{"": 0, "s": 2, "u": 1, "a": 0}[said]])
        self.alive = [("a", last[0], Step(last[3], "I" * last[2], None))]
        self.root.uses = 1
        path, step = [], self.alive[0][2]
        while step is not self.root:
            path.append(step)
            step = step.before
        for step in reversed(path):
            yield from self._edits(step)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, out = None, []
    for batch in batches:
        for conv_id, turn, fault, misplaced, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or now.conv_id != conv_id:
                out += now.end() if now else ()
                now = Repair(conv_id)
            out += now.add(role, fault, (turn, fault, misplaced, role, text))
        yield pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, row)) for row in out], SCHEMA)
        out = []
    if now:
        yield pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, row)) for row in now.end()], SCHEMA)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit: K(eep), R(erole), D(elete) or I(nsert), with the repaired role and text, null where a turn is deleted.

    ``fault`` is blank, duplicate or truncated, whichever is found first, and
    ``misplaced`` marks a turn whose speaker can't follow the one before it.
    A conversation's edits come together and in order, ``step`` counting them.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id")
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    trimmed = F.rtrim(F.col("text"), F.lit(SPACE))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    rows = rows.withColumn("copy", copy)
    pair = F.concat(F.lag(F.substring("role", 1, 1)).over(Window.partitionBy("conv_id").orderBy(*order)), F.substring("role", 1, 1))
    follows = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)) > 1
    fault = (F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, "blank").when(F.col("copy"), "duplicate")
             .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"))
    rows = rows.select("conv_id", "turn", fault.alias("fault"), (follows & ~F.coalesce(pair.isin("su", "ua", "au"), F.lit(False))).alias("misplaced"), "role", "text")
    return rows.sortWithinPartitions("conv_id", *order).mapInArrow(_repair, EDITS)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    cost = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
    now, schema = None, pa.schema([(n, pa.int64()) for n in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                                  + [("audit", pa.string()), ("repaired_sha256", pa.string())])

    def close(c):
        return {**c, "gaps": c["last"] - c["first"] + 1 - c["turns"] if c["turns"] else 0, "audit": "".join(c["audit"]), "repaired_sha256": c["sha"].hexdigest()}

    for batch in batches:
        done = []
        for conv_id, step, edit, turn, fault, misplaced, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if step == 0:
                done += [close(now)] if now else []
                now = {"conv_id": conv_id, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": [], "sha": hashlib.sha256(),
                       "first": turn, "last": None, "turns": 0, "kept": 0}
            if turn is not None and turn != now["last"]:
                now["first"] = turn if now["last"] is None else now["first"]
                now["last"], now["turns"] = turn, now["turns"] + 1
            if fault:
                now[fault] += 1
            now["illegal"] += bool(misplaced)
            now["cost"] += cost[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
            now["audit"].append(edit)
            if edit != "D":
                now["sha"].update(f"{chr(10) if now['kept'] else ''}{role}:{text}".encode())
                now["kept"] += 1
        yield pa.RecordBatch.from_pylist([{n: c[n] for n in schema.names} for c in done], schema)
    if now:
        last = close(now)
        yield pa.RecordBatch.from_pylist([{n: last[n] for n in schema.names}], schema)


def repair_summaries(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and initials of its edits, and a digest of its repaired ``role:text`` lines.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the turns whose speaker can't follow the one before.
    """
    return repair_conversations(turns).mapInArrow(_summaries, SUMMARY)
