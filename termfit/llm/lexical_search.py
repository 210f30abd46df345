"""Ranking a corpus for text queries with the Best Position Algorithm.

Documents are searched in blocks. A block keeps, for every query term, the documents that hold
it by falling impact, which is what the term adds to their score. The lists of a query are read
from the top. Whatever turns up is scored at once by direct accesses to all other lists, which
marks its positions there as seen too. A document not seen yet adds no more than the first
unseen position of each list; once these together stay below the k-th best score, the block
is done. The best of all blocks are then merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from termfit.layout import run_dir, write_table
from termfit.llm.batches import slices

#: Occurrences of query terms, a document and a term each, that a block holds at most.
BLOCK = 5_000_000
#: Positions read from every list before the first look at the threshold; doubled each time.
FIRST_READ = 64

#: Bytes of terms: letters, digits and whatever is not ASCII; A to Z become small, others spaces.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    return text.encode("utf-8").translate(_TERM_BYTES).split()


def index_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, times``: each text's length and the query terms in it, by number.

    Documents without a term are left out, and so count nowhere.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids, sizes, found, times, cuts = [], [], [], [], [0]
            for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                words = terms(text)
                if words:
                    counts = Counter(map(numbers.get, words))
                    counts.pop(None, None)
                    ids.append(doc)
                    sizes.append(len(words))
                    found += counts
                    times += counts.values()
                    cuts.append(len(found))
            at = pa.array(cuts, pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(x, pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, part.column(0).type), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n long, terms array<int>, times array<int>")


@dataclass
class ImpactList:
    """The documents of a block that hold one term, by falling impact."""

    docs: np.ndarray
    impacts: np.ndarray
    by_doc: np.ndarray  # positions in the order of the documents' numbers
    sorted_docs: np.ndarray

    @classmethod
    def of(cls, docs: np.ndarray, impacts: np.ndarray) -> ImpactList:
        """``docs`` rises."""
        order = np.argsort(-impacts, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return cls(docs[order], impacts[order], place, docs)

    def positions(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``docs`` are in the list, and their positions."""
        at = np.minimum(np.searchsorted(self.sorted_docs, docs), len(self.sorted_docs) - 1)
        held = np.flatnonzero(self.sorted_docs[at] == docs)
        return held, self.by_doc[at[held]]


def best_positions(lists: list[ImpactList], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Every document that may be among the ``k`` best over ``lists``, with its whole score."""
    seen = [np.zeros(len(x.docs) + 1, bool) for x in lists]  # the last one is never seen
    best = [0] * len(lists)
    docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    start, end = 0, FIRST_READ
    while True:
        new = [x.docs[start:end][~s[start : min(end, len(x.docs))]] for x, s in zip(lists, seen)]
        new = np.unique(np.concatenate(new))
        total = np.zeros(len(new), np.int64)
        for x, s in zip(lists, seen):
            held, at = x.positions(new)
            total[held] += x.impacts[at]
            s[at] = True
        docs, scores = np.append(docs, new), np.append(scores, total)
        most = 0
        for i, (x, s) in enumerate(zip(lists, seen)):
            best[i] += int(np.argmin(s[best[i] :]))
            most += int(x.impacts[best[i]]) if best[i] < len(x.impacts) else 0
        if most == 0 or (len(scores) >= k and most < np.partition(scores, -k)[-k]):
            return docs, scores
        start, end = end, 2 * end


def _search_block(parts: list[pa.RecordBatch], queries: list[tuple], weights: np.ndarray, mean: tuple[int, int], k: int) -> pa.Table:
    """``query, score, doc_id``: each query's ``k`` best of the documents in ``parts``."""
    block = pa.Table.from_batches(parts)
    ids = block["doc_id"].combine_chunks()
    n = block["n"].to_numpy()
    found, times = (block[c].combine_chunks() for c in ("terms", "times"))
    owner = np.repeat(np.arange(len(n)), found.value_lengths().to_numpy())
    found, times = found.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    docs, words = mean
    length = 50 + 50 * n * docs // words
    impacts = weights[found] * (1_000_000_000 * times // (1000 * times + 20 * length[owner]))
    kept = np.flatnonzero(impacts > 0)
    order = kept[np.argsort(found[kept], kind="stable")]
    owner, impacts, found = owner[order], impacts[order], found[order]
    edges = np.flatnonzero(np.diff(found, prepend=-1))
    lists = {int(found[a]): ImpactList.of(owner[a:b], impacts[a:b]) for a, b in zip(edges, [*edges[1:], len(found)])}
    # Ties go to smaller ids, so documents are compared by the place of their id.
    place = np.empty(len(ids), np.int64)
    place[pa.compute.sort_indices(ids).to_numpy()] = np.arange(len(ids))
    at, scores, numbers = [], [], []
    for number, wanted in queries:
        mine = [lists[t] for t in wanted if t in lists]
        if mine:
            seen, total = best_positions(mine, k)
            top = np.lexsort((place[seen], -total))[:k]
            at.append(seen[top])
            scores.append(total[top])
            numbers.append(np.full(len(top), number))
    whole = lambda x: np.concatenate([np.empty(0, np.int64), *x])
    return pa.table([pa.array(whole(numbers)), pa.array(whole(scores)), ids.take(pa.array(whole(at)))], names=["query", "score", "doc_id"])


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 50,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for every item's text.

    A document scores for each different term that it shares with the item, more for rare terms
    and for frequent occurrence in a short text. Only scores above 0 count, and ties go to
    smaller ids. Null texts have no terms. Rows without an id count in the statistics but are
    never results; rows that share an id are results of their own. Equal item rows are one item,
    and different ones each get their own ranking, also where they share an id. ``items`` is a
    set of queries that the driver can hold.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "ranking")
    asked = items.select(F.col(item_id).alias("item_id"), F.coalesce(item_text, F.lit("")).alias("text")).distinct()
    asked = asked.orderBy("item_id", "text").collect()
    wanted = [sorted(set(terms(r.text))) for r in asked]
    numbers = {t: i for i, t in enumerate(sorted({t for ts in wanted for t in ts}))}
    queries = [(i, [numbers[t] for t in ts]) for i, ts in enumerate(wanted)]

    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    index = write_table(index_terms(slim, numbers), f"{folder}/index")
    count, words = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[r.term] = math.floor(1000 * math.log((2 * count + 2) / (2 * r["count"] + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            parts.append(batch)
            held += len(batch.column("terms").flatten())
            if held > BLOCK:
                yield from _search_block(parts, queries, weights, (count, words), k).to_batches()
                parts, held = [], 0
        if parts:
            yield from _search_block(parts, queries, weights, (count, words), k).to_batches()

    kind = index.schema["doc_id"].dataType.simpleString()
    found = index.where("doc_id is not null").mapInArrow(run, f"query long, score long, doc_id {kind}")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(asked)], f"query long, item_id {items.schema[item_id].dataType.simpleString()}")
    return (
        found.withColumn("rank", rank).where(F.col("rank") <= k)
        .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
    )
