"""Splitting a corpus into shards of nearly equal size through fixed virtual slots.

A document's key decides its slot for good; thousands of slots are dealt to a few shards by a
small table. To even out shards, or to add one, a new version of that table moves some slots.
All other documents stay where they are.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from termfit.layout import run_dir, write_table

SLOTS = 8192
#: Bytes of text in one file, about.
FILE_BYTES = 128 * 2**20
#: Share of the mean by which a shard may exceed it before slots move.
TOLERANCE = 0.001


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of ``text`` plus one for its end; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def slot_of(doc_id: Column, text: Column) -> Column:
    """The slot of a document: by its id, or by its text where that is null."""
    return F.pmod(F.xxhash64(F.coalesce(doc_id.cast("string"), text, F.lit(""))), F.lit(SLOTS)).cast("int")


def slot_sizes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """Bytes in every slot, summed in each task before one row a slot is left."""
    slots = docs.groupBy(slot_of(F.col(doc_id), F.col(text)).alias("slot")).agg(F.sum(text_bytes(F.col(text))).alias("size"))
    sizes = np.zeros(SLOTS, np.int64)
    for r in slots.collect():
        sizes[r.slot] = r["size"]
    return sizes


def deal(sizes: np.ndarray, shards: int, now: np.ndarray | None = None) -> np.ndarray:
    """The shard of every slot. ``now`` is the map to edit; without one all slots are dealt.

    All slots leave shards that are gone. Of shards that are too full those leave, largest
    first, without which the shard still reaches the mean. Each goes to the emptiest shard.
    """
    shard_of = np.full(len(sizes), -1, np.int32) if now is None else np.where(now < shards, now, -1).astype(np.int32)
    mean = sizes.sum() / shards
    load = np.bincount(shard_of[shard_of >= 0], sizes[shard_of >= 0], shards)
    for shard in np.flatnonzero(load > mean * (1 + TOLERANCE)):
        mine = np.flatnonzero(shard_of == shard)
        for slot in mine[np.argsort(-sizes[mine], kind="stable")]:
            if load[shard] - sizes[slot] >= mean:
                shard_of[slot], load[shard] = -1, load[shard] - sizes[slot]
    free = np.flatnonzero(shard_of < 0)
    queue = [(load[s], s) for s in range(shards)]
    heapq.heapify(queue)
    for slot in free[np.argsort(-sizes[free], kind="stable")]:
        filled, shard = queue[0]
        shard_of[slot] = shard
        heapq.heapreplace(queue, (filled + sizes[slot], shard))
    return shard_of


def save_map(spark: SparkSession, shard_of: np.ndarray, folder: str, version: int) -> None:
    """Keep a map as ``version``; earlier ones stay, and an existing version is an error."""
    rows = [(slot, int(shard)) for slot, shard in enumerate(shard_of)]
    write_table(spark.createDataFrame(rows, "slot int, shard int").coalesce(1), f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> np.ndarray:
    """The map of ``version``, by default the latest."""
    maps = spark.read.schema("slot int, shard int, version int").parquet(folder)
    version = maps.agg(F.max("version")).first()[0] if version is None else version
    rows = maps.where(F.col("version") == version).collect()
    shard_of = np.empty(len(rows), np.int32)
    for r in rows:
        shard_of[r.slot] = r.shard
    return shard_of


def write_shards(
    docs: DataFrame, folder: str, sizes: np.ndarray, shard_of: np.ndarray, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write ``docs``, all columns, into one folder a shard and return them.

    The result holds ``doc`` (a struct of the columns of ``docs``), ``shard``, ``file`` and
    ``place``, the row's number in its file. A file takes whole slots of one shard, about
    ``FILE_BYTES`` in all; a slot larger than that is spread over several.
    """
    rows, file = [], 0
    for shard in range(int(shard_of.max()) + 1):
        filled = 0
        for slot in np.flatnonzero(shard_of == shard):
            if filled and filled + sizes[slot] > FILE_BYTES:
                file, filled = file + 1, 0
            files = max(1, -(-int(sizes[slot]) // FILE_BYTES))
            rows.append((int(slot), shard, file, files))
            file, filled = file + files - 1, filled + int(sizes[slot]) // files
        file += 1
    layout = docs.sparkSession.createDataFrame(rows, "slot int, shard int, first int, files int")
    key = slot_of(F.col(doc_id), F.col(text))
    placed = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), key.alias("slot")).join(F.broadcast(layout), "slot")
    # Any file of the slot will do, so even copies of one row spread.
    pick = F.when(F.col("files") > 1, F.floor(F.rand(5) * F.col("files"))).otherwise(0)
    placed = placed.select("doc", "slot", "shard", (F.col("first") + pick).cast("int").alias("file"))
    order = Window.partitionBy("file").orderBy("slot", F.col("doc")[doc_id])
    placed = placed.select("doc", "shard", "file", (F.row_number().over(order) - 1).alias("place"))
    placed.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)


def numbered(written: DataFrame) -> DataFrame:
    """Add ``number``: each row's place in its shard, from 0 and without gaps."""
    sizes = written.groupBy("shard", "file").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    return written.join(F.broadcast(starts), "file").withColumn("number", F.col("start") + F.col("place")).drop("start")


def shard_documents(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write ``docs`` into ``shards`` shards whose texts have nearly the same number of bytes.

    Returns the written rows, see :func:`write_shards`, with their ``number`` in the shard. The
    map is kept beside the shards as version 1. Null texts count as empty. Rows that share an
    id are in one shard, and so are rows without an id that share a text. An empty table has
    no rows. A text larger than a shard's share makes that shard larger.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "shards")
    sizes = slot_sizes(docs, doc_id, text)
    shard_of = deal(sizes, shards)
    save_map(spark, shard_of, f"{folder}/map", 1)
    return numbered(write_shards(docs, f"{folder}/shards", sizes, shard_of, doc_id, text))
