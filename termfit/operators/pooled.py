"""Token counts of each class's pooled text, without building the pooled text.

Pooling a class's texts into one string (joined with no separator, in id
order) lets a word or a Han run continue across the boundary of two texts.
Tokens never cross a character that is neither a Han character nor a word
character (letter, digit, ``+``, ``#``), nor a switch between the two kinds,
so the pooled text splits into independent *runs*.  This module counts the
tokens of those runs with the rows range-partitioned by ``(label, id)``, so a
class with a third of all rows spreads over many tasks:

1. each partition walks its rows of one class in id order, keeping only the
   run still open at the end of the text read so far, and counts the tokens
   of every closed run; the first and last run of each class stretch may
   continue in the neighbouring partition and are emitted as fragments. Runs
   are split many at a time, and counts are handed on whenever there are many;
2. fragments (at most two per partition and class) are grouped per class,
   stitched in partition order and their tokens counted.

The result is ``(label, term, tf)`` before the token filter.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termfit.functions.segment import Lexicon, _worker_segmenter, worker_splitter

# Maximal runs of Han characters, or of non-Han word characters, at the start and at the end of a text.
_RUN = r"(?V1)(?:(\p{Han}+)|([[\p{L}\p{N}+#]--\p{Han}]+))"
_FIRST, _LAST = regex.compile(_RUN), regex.compile("(?r)" + _RUN)
_LEADING_MARKS = "+#"

# Characters of closed text that are split at once, and counts that a task holds before it hands them on.
RUNS_AT_ONCE, MOST_COUNTS = 1 << 16, 100_000

COUNT_SCHEMA = "label string, term string, tf long"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def run_tokens(seg, kind: int, run: str) -> list[str]:
    """Tokens of one run: a segmented Han run, or one word without leading marks."""
    if kind == 1:
        return seg.split_run(run)
    word = run.lstrip(_LEADING_MARKS)
    return [word] if word else []


def edge_run(edge: regex.Pattern, text: str) -> tuple[int, str]:
    """Kind and text of the run that touches an edge of ``text``: 1 is Han, 2 is word, 0 is none."""
    m = edge.match(text)
    return (0, "") if m is None else (1 if m.group(1) is not None else 2, m.group(0))


class _Scanner:
    """Walks one partition's rows in (label, id) order, keeping only the open run.

    Tokens of runs that are closed on both sides are counted.  For each class
    stretch the scanner emits how it starts and how it ends: side 0 for the
    start, 2 for the end, or a single side 1 when one run spans the whole
    stretch; kind 0 (an empty "break") marks a stretch that starts or ends
    with a character no token can hold.  A row with ``c`` identical copies is
    handled arithmetically: its inner runs count ``c`` times and the run fused
    across each of the ``c - 1`` boundaries between copies counts ``c - 1``
    times, so copies are never concatenated.

    ``split`` gives the tokens of an array of texts. Closed runs, and all that lies between the
    first and the last run of a row, wait until there is enough to split; :meth:`take_counts` hands on what has been counted.
    """

    def __init__(self, split: Callable[[pa.Array], pa.ListArray]):
        self.split = split
        self.counts: Counter = Counter()
        self.waiting: list[tuple[str | None, int, str]] = []
        self.size = 0
        self.fragments: list = []
        self.label = None
        self.part = None
        self.open_kind = 0
        self.open: list[str] = []
        self.leading = True
        self.seen = False

    def _count(self, run: str, times: int = 1) -> None:
        if times > 0 and run:
            self.waiting.append((self.label, times, run))
            self.size += len(run)
            if self.size >= RUNS_AT_ONCE:
                self.count_waiting()

    def count_waiting(self) -> None:
        """Split the closed text that waits, and count its tokens."""
        if not self.waiting:
            return
        labels, times, runs = zip(*self.waiting)
        self.waiting, self.size = [], 0
        tokens = self.split(pa.array(runs, pa.string()))
        terms, names = tokens.values.dictionary_encode(), pa.array(labels, pa.string()).dictionary_encode("encode")
        held, kinds = np.diff(tokens.offsets.to_numpy()), max(len(terms.dictionary), 1)
        keys = np.repeat(names.indices.to_numpy().astype(np.int64), held) * kinds + terms.indices.to_numpy()
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=-1))
        if not len(first):
            return
        sums = np.add.reduceat(np.repeat(np.array(times, np.int64), held)[order], first).tolist()
        keys, terms, names = keys[order][first], terms.dictionary.to_pylist(), names.dictionary.to_pylist()
        for name, term, n in zip((keys // kinds).tolist(), (keys % kinds).tolist(), sums):
            self.counts[names[name], terms[term]] += n

    def take_counts(self) -> list[tuple[str | None, str, int]]:
        """What has been counted since the last call, as ``label, term, tf``."""
        counts, self.counts = self.counts, Counter()
        return [(label, term, n) for (label, term), n in counts.items()]

    def _cut(self) -> None:
        """A character no token holds: the open run, if any, is closed."""
        if self.leading:
            text = "".join(self.open)
            self.fragments.append((self.label, self.part, 0, self.open_kind if text else 0, text))
            self.leading = False
        elif self.open:
            self._count("".join(self.open))
        self.open_kind, self.open = 0, []

    def _extend(self, kind: int, run: str) -> None:
        """Append a run that touches the open end."""
        if self.open and self.open_kind != kind:
            self._cut()
        self.open_kind = kind
        self.open.append(run)

    def finish(self) -> None:
        if self.label is None or not self.seen:
            return
        text = "".join(self.open)
        if self.leading:
            self.fragments.append((self.label, self.part, 1, self.open_kind, text))
        else:
            self.fragments.append((self.label, self.part, 2, self.open_kind if text else 0, text))
        self.open_kind, self.open = 0, []

    def add(self, label, part: int, text: str, copies: int) -> None:
        if label != self.label:
            self.finish()
            self.label, self.part = label, part
            self.open_kind, self.open, self.leading, self.seen = 0, [], True, False
        n = len(text)
        if n == 0 or copies <= 0:
            return
        self.seen = True
        (first, head), (last, tail) = edge_run(_FIRST, text), edge_run(_LAST, text)
        if len(head) == n:
            self._extend(first, text * copies)
            return
        if first:
            self._extend(first, head)
        self._cut()
        self._count(text[len(head) : n - len(tail)], copies)
        if first == last:
            self._count(tail + head, copies - 1)
        else:
            self._count(tail, copies - 1)
            self._count(head, copies - 1)
        if last:
            self._extend(last, tail)


def pooled_counts(rows: DataFrame, lexicon: Lexicon, id_col: str, label: str = "label", text: str = "text") -> DataFrame:
    """``(label, term, tf)`` of every class's pooled text, unfiltered.

    Copies (rows sharing an id) are first collapsed with a count, combined
    map-side, so even a copy group holding a third of all rows is one row
    before the range partitioning.
    """
    bc, key, words = lexicon._bc, lexicon._key, lexicon._words
    parts = rows.sparkSession.sparkContext.defaultParallelism
    collapsed = (
        rows.select(F.col(label).alias("label"), F.col(id_col).alias("_id"), F.col(text).alias("text"))
        .where(F.col("text").isNotNull())
        .groupBy("label", "_id")
        .agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    )
    ordered = (
        collapsed.repartitionByRange(max(parts, rows.rdd.getNumPartitions()), "label", "_id")
        .sortWithinPartitions("label", "_id")
        .select("label", "text", "copies", F.spark_partition_id().alias("part"))
    )

    def rows_out(rec: str, names: list[str], rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            found = dict(zip(names, zip(*rows)), rec=[rec] * len(rows))
            kinds = {"tf": pa.int64(), "part": pa.int32(), "side": pa.int32(), "kind": pa.int32()}
            columns = ["rec", "label", "term", "tf", "part", "side", "kind", "text"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.get(c, [None] * len(rows)), kinds.get(c, pa.string())) for c in columns], columns
            )

    def per_partition(batches):
        scan = _Scanner(worker_splitter(key, bc, words))
        for batch in batches:
            for lab, txt, copies, part in zip(*(column.to_pylist() for column in batch.columns)):
                scan.add(lab, part, txt, copies)
                if len(scan.counts) >= MOST_COUNTS:
                    yield from rows_out("C", ["label", "term", "tf"], scan.take_counts())
        scan.finish()
        scan.count_waiting()
        yield from rows_out("C", ["label", "term", "tf"], scan.take_counts())
        yield from rows_out("F", ["label", "part", "side", "kind", "text"], scan.fragments)

    mixed = ordered.mapInArrow(
        per_partition,
        "rec string, label string, term string, tf long, part int, side int, kind int, text string",
    ).checkpoint()
    inner = mixed.where(F.col("rec") == "C").select("label", "term", "tf")
    fragments = mixed.where(F.col("rec") == "F").select("label", "part", "side", "kind", "text")

    def stitch(pdf: pd.DataFrame) -> pd.DataFrame:
        seg = _worker_segmenter(key, bc)
        pdf = pdf.sort_values(["part", "side"])
        counts: Counter = Counter()
        lab = pdf["label"].iloc[0]
        open_kind, open_text = None, []

        def flush():
            if open_text:
                counts.update(run_tokens(seg, open_kind, "".join(open_text)))

        for side, kind, txt in zip(pdf["side"], pdf["kind"], pdf["text"]):
            side, kind = int(side), int(kind)
            if kind == 0:
                flush()
                open_kind, open_text = None, []
            elif side == 0:
                if open_text and open_kind == kind:
                    open_text.append(txt)
                else:
                    flush()
                    open_kind, open_text = kind, [txt]
                flush()
                open_kind, open_text = None, []
            elif side == 1:
                if open_text and open_kind == kind:
                    open_text.append(txt)
                else:
                    flush()
                    open_kind, open_text = kind, [txt]
            else:
                flush()
                open_kind, open_text = kind, [txt]
        flush()
        return pd.DataFrame(
            [(lab, t, n) for t, n in counts.items()], columns=["label", "term", "tf"]
        )

    # Fragments are few bytes but many groups, which Spark would otherwise put in one task.
    stitched = fragments.repartition(parts, "label").groupBy("label").applyInPandas(stitch, COUNT_SCHEMA)
    return inner.unionByName(stitched).groupBy("label", "term").agg(F.sum("tf").alias("tf"))
