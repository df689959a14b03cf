"""Even placement of rows on shards that barely moves when shards come or go.

Every shard has its own order of preference over the slots of a table of prime
size: a start and a step, both from a hash of its name, which reach every slot.
Shards take turns claiming the first free slot on their list, so all get equally
many, to within one. A row goes to the shard that holds its key's slot. The
table has a fixed size and is broadcast.

Rows with a null key are spread by their whole content. Rows of one key are kept
together; hot keys that must be split are to be keyed by a second column too.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime, more than a hundred times the shards.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the place of its shard in ``shards``."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need names of their own, and no more of them than slots")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        orders.append([int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:16]) % (slots - 1) + 1])
    table, free = [-1] * slots, slots
    while free:
        for shard in sorted(range(len(shards)), key=shards.__getitem__)[:free]:
            at, step = orders[shard]
            while table[at] >= 0:
                at = (at + step) % slots
            table[at], orders[shard][0], free = shard, at, free - 1
    return table


def assign_shards(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard``, in place of any of these names."""
    spark = rows.sparkSession
    rows = rows.drop(*({"slot", "shard"} - {key}))
    table = spark.createDataFrame([(slot, shards[s]) for slot, s in enumerate(lookup_table(shards, slots))], "slot int, shard string")
    hashed = F.when(F.col(key).isNull(), F.xxhash64(*rows.columns)).otherwise(F.xxhash64(key))
    return rows.withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int")).join(F.broadcast(table), "slot")


def write_shards(rows: DataFrame, key: str, shards: list[str], path: str, rows_per_file: int = 1_000_000) -> None:
    """Write one folder per shard; large shards are written by several tasks."""
    placed = assign_shards(rows, key, shards)
    placed.repartition("shard", F.pmod("slot", F.lit(16))).drop("slot").write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The slot and shard of every document, over 64 shards."""
    placed = assign_shards(spark.read.parquet(f"{root}/documents.parquet"), "doc_id", [f"shard-{i:03d}" for i in range(64)])
    return placed.select("doc_id", "slot", "shard")
