"""Conversation repair against a search over all edits, on rows made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from dealflow.llm.conversation_repair import repair_conversations, repair_summaries

SPACE = r"[^\x20\x09-\x0D]"


def plain(rows):
    """Dijkstra over (rows used, role initials' state), ties by the edits' initials."""
    seen, turns, out = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn, role, text in rows:
        marks = re.findall(SPACE, text)
        fault = "blank" if not marks else "duplicate" if (role, text) in seen else "truncated" if marks[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            out[fault] += 1
        turns.append((role, text, fault))
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    out["illegal"] = sum(p not in ("su", "ua", "au") for p in pairs)
    known = {t for t, _, _ in rows if t is not None}
    out["gaps"] = max(known) - min(known) + 1 - len(known) if known else 0
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, made = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            text = "\n".join(f"{r}:{t}" for r, t in made)
            return {**out, "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256(text.encode()).hexdigest()}
        after = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        name = {"u": "user", "a": "assistant"}[after]
        heapq.heappush(heap, (cost + 2, audit + "I", i, after, made + ((name, ""),)))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, made))
            if fault in (None, "truncated"):
                late = fault == "truncated"
                heapq.heappush(heap, (cost + 2 + late, audit + "R", i + 1, after, made + ((name, text),)))
                if role[:1] == after or role[:1] == "s" and last == "":
                    heapq.heappush(heap, (cost + late, audit + "K", i + 1, role[0], made + ((role, text),)))


def test_repairs_equal_a_plain_search(spark):
    # Made-up turns: few roles and texts, so that faults and ties are common.
    draw, talks = random.Random(3), {}
    for conv in range(300):
        n = draw.choice([1, 2, 5, 9, 40])
        talks[conv] = [(draw.choice([None, *range(n)]), draw.choice(["user", "user", "assistant", "assistant", "system", " ", "tool"]),
                        draw.choice(["", " \n", "Yes.", "No", f"So {draw.random()}?", f"Thus {draw.random()}"])) for _ in range(n)]
    talks[300] = [(i, "user", f"{i}.") for i in range(2000)]
    talks[301] = [(i, "user", "again.") for i in range(2000)]
    rows = spark.createDataFrame([(c, *row, "x") for c, talk in talks.items() for row in talk], "conv_id long, turn long, role string, text string, edit string")
    order = lambda row: (row[0] is not None, row[0] or 0, row[1], row[2])
    found = {r["conv_id"]: r.asDict() for r in repair_summaries(rows).collect()}
    for conv, talk in talks.items():
        assert found.pop(conv) == {"conv_id": conv, **plain(sorted(talk, key=order))}
    assert not found


def test_nulls_and_no_rows(spark):
    rows = spark.createDataFrame([(None, 1, "user", None), (None, None, None, "Hm."), (4, 2, "assistant", "Well.")], "conv_id long, turn long, role string, text string")
    found = [(r["conv_id"], r["edit"], r["role"], r["text"]) for r in repair_conversations(rows).orderBy("conv_id", "step").collect()]
    assert found == [(None, "D", None, None), (None, "D", None, None), (4, "I", "user", ""), (4, "K", "assistant", "Well.")]
    assert repair_summaries(rows.limit(0)).count() == 0
