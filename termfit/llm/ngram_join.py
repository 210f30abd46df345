"""Joining documents whose sets of word n-grams are similar, by MinHash banding.

A document's MinHash values are cut into bands. Two documents with Jaccard similarity s
agree in a band of r values with probability s**r, so enough bands bring nearly every
similar pair together once. Documents that meet, directly or through others, form a
cluster, and inside each cluster the full n-gram sets are compared.

Equal texts are one text with a number of copies throughout. Large clusters are cut into
blocks, and each pair of blocks is a task of its own that reports one row per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from termfit.layout import run_dir, write_table
from termfit.llm.batches import slices
from termfit.llm.columns import word_hashes
from termfit.llm.components import components

WORDS, SIMILARITY = 5, 0.8
#: Share of the pairs at exactly the threshold that banding must find, and the number of
#: MinHash values it may use for that.
RECALL, MOST_HASHES = 0.9999, 128
#: Documents of a cluster that are compared at once, and their words if these are many.
BLOCK, BLOCK_WORDS = 1000, 2_000_000
#: N-grams in more documents than this are counted by matrix products.
FREQUENT = 32


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the longest rows that reach ``recall`` within ``most`` values."""
    chosen = (most, 1)
    for rows in range(1, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows > most:
            break
        chosen = (bands, rows)
    return chosen


def ngrams(words: np.ndarray, width: int = WORDS) -> np.ndarray:
    """Hashes of all stretches of ``width`` words; a shorter text is one stretch."""
    words = words.view(np.uint64)
    width = min(width, len(words))
    out = np.full(len(words) - width + 1 if width else 0, width, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(out)]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def _signatures(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Replaces the last column, word hashes, by one hash for each band."""
    rng = np.random.default_rng(5)
    turns = rng.integers(1, 2**63, bands * rows, dtype=np.uint64) | np.uint64(1)
    mix = rng.integers(1, 2**63, rows, dtype=np.uint64) | np.uint64(1)
    for part in slices(batches):
        lists = part.column(part.num_columns - 1)
        ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
        grams = [ngrams(flat[a:b]) for a, b in zip(ends, ends[1:])]
        sizes = np.array([len(g) for g in grams])
        full, out = sizes > 0, np.zeros((int((sizes > 0).sum()), bands), np.uint64)
        if full.any():
            flat, starts = np.concatenate(grams), (np.cumsum(sizes) - sizes)[full]
            for k, turn in enumerate(turns):
                out[:, k // rows] += np.minimum.reduceat(flat * turn, starts) * mix[k % rows]
            out = (out ^ (out >> np.uint64(32))) * np.uint64(2 * bands + 1) + np.arange(bands, dtype=np.uint64)
        offsets = np.concatenate([[0], np.cumsum(np.where(full, bands, 0))]).astype(np.int32)
        made = pa.ListArray.from_arrays(pa.array(offsets), pa.array(out.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([*part.columns[:-1], made], names=[*part.schema.names[:-1], "bands"])


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the ``sets`` (distinct values) share."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, place, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    often, out = often[place], np.zeros((n, n), np.float32)
    few = (often > 1) & (often <= FREQUENT)
    docs, element = owner[few], place[few]
    for step in range(1, min(FREQUENT, n)):
        same = element[step:] == element[:-step]
        if not same.any():
            break
        out += np.bincount(docs[:-step][same] * n + docs[step:][same], minlength=n * n).reshape(n, n)
    out += out.T
    many = often > FREQUENT
    docs, (_, column) = owner[many], np.unique(place[many], return_inverse=True)
    for a in range(0, int(column.max(initial=-1)) + 1, 1000):
        here = (column >= a) & (column < a + 1000)
        holds = np.zeros((n, 1000), np.float32)
        holds[docs[here], column[here] - a] = 1
        out += holds @ holds.T
    return out


def _compare(table: pa.Table, similarity: float) -> pa.Table:
    """For each text of each task in ``table``: copies it is similar to, and the smallest
    text it hangs together with."""
    keys: list[bytes] = []
    roots: list[bytes] = []
    links: list[int] = []
    table = table.combine_chunks().sort_by([("component", "ascending"), ("low", "ascending"), ("high", "ascending"), ("key", "ascending")])
    task = list(zip(*(table[c].to_pylist() for c in ("component", "low", "high"))))
    cuts = [i for i in range(len(task)) if not i or task[i] != task[i - 1]] + [len(task)]
    names, copies = table["key"].to_pylist(), table["copies"].to_numpy()
    block, words = table["block"].to_numpy(), table["words"]
    for a, b in zip(cuts, cuts[1:]):
        if b - a < 2:
            continue
        sets = [np.unique(ngrams(words[i].values.to_numpy())) for i in range(a, b)]
        both, sizes = common_counts(sets), np.array([len(s) for s in sets])
        close = both >= similarity * (sizes[:, None] + sizes - both) - 1e-6
        np.fill_diagonal(close, False)
        if task[a][1] != task[a][2]:  # two blocks: pairs inside one belong to another task
            close &= block[a:b, None] != block[a:b]
        label, before = np.arange(b - a), None
        while before is None or (label != before).any():
            before, label = label, np.minimum(label, np.where(close, label, b - a).min(axis=1))
        for i in np.flatnonzero(close.any(axis=1)):
            keys.append(names[a + i])
            roots.append(names[a + label[i]])
            links.append(int(copies[a:b][close[i]].sum()))
    return pa.table([pa.array(keys, pa.binary()), pa.array(roots, pa.binary()), pa.array(links, pa.int64())], names=["key", "root", "links"])


def in_block_pairs(members: DataFrame, rows: int) -> DataFrame:
    """``members`` once for each pair of blocks (``low, high``) that its ``block`` is in.

    ``rows`` is how many that makes, counting texts of many words as several. Pairs with the same ``pack`` are compared in one go:
    many of small clusters, but few of a large one, whose members are in many pairs.
    """
    pack = F.pmod(F.xxhash64("component", "low", "high"), F.lit(max(1, rows // BLOCK)))
    return (
        members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .withColumn("pack", pack)
    )


def _grouped(docs: DataFrame, similarity: float, doc_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """``doc_id, key, n_words`` of each row, and what is found for each different text.

    The latter has its ``key``, the smallest id ``first`` among its ``copies``, the
    ``group_id`` and ``n_links`` of its rows, and whether it is ``kept`` for its group.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "ngrams")
    bands, rows = choose_bands(similarity)
    key = F.unhex(F.md5(F.coalesce(text, F.lit(""))))
    slim = docs.select(F.col(doc_id).alias("doc_id"), key.alias("key"), word_hashes(F.col(text)).alias("words"))
    slim = slim.select("doc_id", "key", F.size("words").alias("n_words"), "words")
    kind = slim.schema["doc_id"].dataType.simpleString()
    signed = write_table(
        slim.mapInArrow(partial(_signatures, bands=bands, rows=rows), f"doc_id {kind}, key binary, n_words int, bands array<long>"),
        f"{folder}/signatures",
    )
    texts = write_table(
        signed.where("n_words > 0").groupBy("key").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("n_words").alias("n_words"), F.first("bands").alias("bands")
        ),
        f"{folder}/texts",
    )

    # Texts that meet in a band, each linked to the smallest one there.
    met = texts.select("key", F.explode("bands").alias("band"))
    shared = met.groupBy("band").agg(F.min("key").alias("least"), F.count("*").alias("n")).where(F.col("n") > 1)
    clusters = components(met.join(shared, "band").select(F.col("key").alias("a"), F.col("least").alias("b")))

    # Blocks of each cluster, and for every member the pairs of blocks that it is in.
    clusters = clusters.withColumnRenamed("node", "key").join(texts.select("key", "first", "copies", "n_words"), "key")
    # How much of a block a text takes up.
    load = F.greatest(F.lit(1 / BLOCK), F.col("n_words") / BLOCK_WORDS)
    sizes = clusters.groupBy("component").agg(F.ceil(F.sum(load).cast("decimal(20,6)")).cast("int").alias("blocks"))
    members = (
        clusters.join(sizes, "component")
        .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    )
    members = write_table(members, f"{folder}/members")
    wanted = members.select(F.col("key").alias("of"), F.col("first"), "component", "blocks", "block", "copies")
    # The members grow with the input, so they are never broadcast.
    found = (
        docs.select(F.col(doc_id).alias("doc_id"), key.alias("key"), F.col(text).alias("text"))
        .join(wanted.hint("merge"), (F.col("key") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first")))
        .dropDuplicates(["key"])
    )
    rows = members.agg(F.sum(F.col("blocks") * load)).first()[0] or 0
    found = in_block_pairs(found, int(rows * BLOCK)).select(
        "key", "component", "block", "copies", "low", "high", "pack", word_hashes(F.col("text")).alias("words")
    )

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, similarity)

    compared = write_table(
        found.groupBy("pack").applyInArrow(compare, "key binary, root binary, links long"),
        f"{folder}/compared",
    )

    linked = compared.groupBy("key").agg(F.sum("links").alias("links"))
    group = components(compared.select(F.col("key").alias("a"), F.col("root").alias("b")))
    named = (
        texts.select("key", "first", "copies")
        .join(linked, "key", "left")
        .join(group.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
    )
    best = F.min(F.struct(F.col("first").isNull(), "first", "key"))
    firsts = named.groupBy("component").agg(best.alias("best"))
    return signed.drop("bands"), named.join(firsts, "component").select(
        "key",
        "first",
        F.col("best.first").alias("group_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col("key") == F.col("best.key")).alias("kept"),
    )


def similar_documents(
    docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, group_id, n_links`` for each row of ``docs``.

    ``n_links`` counts the other rows whose texts have five-word n-gram sets with Jaccard
    similarity of ``similarity`` or more. Rows that are linked, directly or through others,
    share a group, named by its smallest id. Words are compared as written. A text under
    five words is one n-gram; texts without words, null included, are linked to nothing.
    """
    rows, texts = _grouped(docs, similarity, doc_id, text)
    blank = rows.where("n_words = 0")
    return (
        rows.where("n_words > 0").join(texts, "key").select("doc_id", "group_id", "n_links")
        .unionByName(blank.select("doc_id", F.col("doc_id").alias("group_id"), F.lit(0).cast("long").alias("n_links")))
    )


def drop_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, columns unchanged, with one row left of each group.

    The row with the smallest id stays, one without an id only if the whole group has none.
    Of equal texts with equal ids one row stays. Texts without words all stay.
    """
    rows, texts = _grouped(docs, SIMILARITY, doc_id, text)
    same = rows.where("n_words > 0").groupBy("key", F.col("doc_id").alias("id")).count()
    stays = F.col("kept") & F.col("id").eqNullSafe(F.col("first"))
    judged = same.join(texts, "key").select("key", "id", "count", stays.alias("stays"))
    judged = write_table(judged.where(~F.col("stays") | (F.col("count") > 1)), run_dir(docs.sparkSession, "similar"))
    this = (F.unhex(F.md5(F.coalesce(docs[text], F.lit("")))) == judged["key"]) & docs[doc_id].eqNullSafe(judged["id"])
    left = docs.join(judged, this, "left_anti")
    repeated = judged.where("stays")
    if repeated.isEmpty():
        return left
    whole = docs.join(repeated, this, "left_semi").select(F.struct("*").alias("row"), F.md5(text).alias("key"))
    return left.unionByName(whole.dropDuplicates(["key"]).select("row.*"))
