"""The whole cleaning pipeline over a few rows made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import sentencepiece

import corpus_pipeline

ITEM = "Which river runs through the old town of Brell? The river Ansa does, since the dam broke."


def write_tables(spark, root, docs, labels=(), items=()):
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": (labels, "doc_id long, quality int, toxic int"), "benchmark": (items, "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).write.parquet(f"{root}/{name}.parquet")


def test_each_stage_drops_its_own_and_keeps_the_rest(spark, scratch):
    # Made-up prose, insults and an address.
    draw = random.Random(4)
    prose = [" ".join(f"w{draw.randrange(500)}" for _ in range(60)) for _ in range(5)]
    texts = {0: prose[0], 1: prose[1], 2: prose[0], 3: prose[1] + " end", 4: "you idiot, you stupid worthless moron",
             5: f"{prose[2]} {ITEM} {prose[3]}", 6: f"{prose[4]} write to anna@x.com", 7: None, 8: ""}
    write_tables(spark, scratch, [(i, t, None, "s", len(t or "")) for i, t in texts.items()] + [(None, "no id here", None, None, None)],
                 [(0, 1, 0), (999, None, None)], [(1, ITEM), (2, None)])
    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(kept) == {0, 1, 6, 7, 8, None}
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = {i: model.decode(np.frombuffer(r["ids"], "<u4").tolist()) for i, r in kept.items()}
    assert text[0] == prose[0] and text[7] == text[8] == "" and "anna@x.com" not in text[6]
    assert text[6].startswith(f"{prose[4]} write to ")


def test_empty_tables_pass_through(spark, scratch):
    write_tables(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
