"""Removing lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are normalised: case, digits and punctuation do not count. Each line is filed under a few
of its runs of four words, those that come first in an order common to all lines. An edit
changes at most four runs, so similar lines nearly always share one of those filed. Lines that share one and
hold nearly the same kinds of words make clusters. Within these the edits between lines are
counted, and of each group of similar lines the first occurrence stays.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from termfit.layout import Steps
from termfit.llm.batches import REMEMBERED, slices
from termfit.llm.columns import let
from termfit.llm.components import components
from termfit.llm.ngram_join import BLOCK, common_counts, in_block_pairs

#: Lines under this many words say too little to be called copies.
MIN_WORDS = 4
#: Share of a line's words that may differ.
EDITS = 0.1
#: Words in a run, and runs under which a line is filed at most.
RUN, MOST_KEYS = 4, 8
#: Lines under one key that are compared in bulk, and those from which on none are.
SMALL, LARGE = 8, 5000
#: Parts in which lines and texts are shuffled, one after the other.
PARTS = 3

#: Chinese, Japanese, Thai, Lao, Burmese and Khmer characters.
_UNSPACED = re.compile("[\u2e80-\u9fff\uf900-\ufaff\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\U00020000-\U0003ffff]")
_DIGITS = bytes.maketrans(b"123456789", b"000000000")
_PUNCTUATION = string.punctuation.encode()
#: Which bytes are white space, and a random number for every byte.
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_NUMBERS = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)
_BASE = 0xD1342543DE82EF95
#: Words that are hashed at once.
_AT_ONCE = 100_000


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in normal form, the line that each is in, and each text's first line.

    Characters of scripts without spaces are words of their own.
    Lines are counted through all texts. A word's hash is a polynomial in its bytes. The sums
    of all bytes so far give it for many words at once.
    """
    normal = [_UNSPACED.sub(r" \g<0> ", t).lower().encode("utf-8").translate(_DIGITS, _PUNCTUATION) for t in texts]
    data = np.frombuffer(b"\n".join([*normal, b""]), np.uint8)
    feeds = np.flatnonzero(data == 10)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), _AT_ONCE):
        begin, end = starts[i : i + _AT_ONCE], ends[i : i + _AT_ONCE]
        part = data[begin[0] : end[-1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_NUMBERS[part] * np.cumprod(np.full(len(part), _BASE, np.uint64)), out=sums[1:])
        back = np.cumprod(np.full(len(part), pow(_BASE, -1, 2**64), np.uint64))
        hashes[i : i + _AT_ONCE] = (sums[end - begin[0]] - sums[begin - begin[0]]) * back[begin - begin[0]]
    hashes ^= hashes >> np.uint64(32)
    offsets = np.cumsum([0, *(len(n) + 1 for n in normal)])[:-1]
    return hashes, np.searchsorted(feeds, starts), np.searchsorted(feeds, offsets)


def line_name(words: np.ndarray) -> bytes:
    return hashlib.md5(words, usedforsecurity=False).digest()


def line_keys(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word runs under which each line is filed, and how many each line has.

    A line of n words is similar to none of more than n / (1 - ``EDITS``), which limits the
    edits. Without any the line is only looked up as a whole. One edit leaves a run in common for
    certain. With as many as a longer line may have, ``MOST_KEYS`` runs miss about one pair in
    200, and fewer the less the lines differ.
    """
    sizes = np.diff(np.append(starts, len(words)))
    most = (sizes * EDITS / (1 - EDITS) + 1e-6).astype(np.int64)
    line = np.repeat(np.arange(len(starts)), sizes)
    at = np.flatnonzero((line[: 1 - RUN] == line[RUN - 1 :]) & (most[line[RUN - 1 :]] > 0))
    runs = np.zeros(len(at), np.uint64)
    for i in range(RUN):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[at + i]
    runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    line = line[at]
    order = np.argsort(runs)
    order = order[np.argsort(line[order], kind="stable")]
    line, runs = line[order], runs[order]
    new = np.append(True, (line[1:] != line[:-1]) | (runs[1:] != runs[:-1]))[: len(line)]
    line, runs = line[new], runs[new]
    counts = np.bincount(line, minlength=len(starts))
    taken = np.arange(len(line)) - (np.cumsum(counts) - counts)[line] < np.minimum(RUN * most + 1, MOST_KEYS)[line]
    return runs[taken].view(np.int64), np.bincount(line[taken], minlength=len(starts))


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, pos, line, id, mark, mark2, keys`` for every line of ``MIN_WORDS`` or more words.

    ``id`` is half of the hash ``line``. A line that this task has met lately has no keys.
    """
    met: set[bytes] = set()
    for part in slices(batches, 50):
        words, line, first = hashed_words(part.column(1).to_pylist())
        number, starts, sizes = np.unique(line, return_index=True, return_counts=True)
        long = sizes >= MIN_WORDS
        owner = np.searchsorted(first, number[long], side="right") - 1
        names = [line_name(words[a : a + n]) for a, n in zip(starts[long], sizes[long])]
        fresh = np.zeros(len(starts), bool)
        for i, name in zip(np.flatnonzero(long), names):
            if name not in met:
                fresh[i] = True
                met.add(name)
        if len(met) > REMEMBERED:
            met.clear()
        keys, counts = line_keys(words, starts)
        keys, offsets = keys[np.repeat(fresh, counts)], np.append(0, np.cumsum((counts * fresh)[long])).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                part.column(0).take(pa.array(owner)), pa.array((number[long] - first[owner]).astype(np.int32)),
                pa.array(names, pa.binary()), pa.array(np.frombuffer(b"".join(names), np.int64)[::2]),
                *(pa.array(m.view(np.int64)) for m in line_marks(words, starts)[long].T.copy()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys)),
            ],
            names=["doc_id", "pos", "line", "id", "mark", "mark2", "keys"],
        )


def line_marks(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each line its size (16 bits) and of which of 112 kinds of words it has an odd number."""
    marks = np.zeros((len(starts), 2), np.uint64)
    if len(words):
        kind = words % np.uint64(112)
        bit = np.uint64(1) << (kind & np.uint64(63))
        for i in (0, 1):
            marks[:, i] = np.bitwise_xor.reduceat(np.where(kind >> np.uint64(6) == i, bit, np.uint64(0)), starts)
        marks[:, 1] |= np.minimum(np.diff(np.append(starts, len(words))), 0xFFFF).astype(np.uint64) << np.uint64(48)
    return marks


def may_be_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """False only for marks of lines that differ more than similar lines do.

    An edit changes the size by one at most, and two of the other bits.
    """
    size, other = ((x[..., 1] >> np.uint64(48)).astype(np.int64) for x in (a, b))
    most = (np.maximum(size, other) * EDITS + 1e-6).astype(np.int64)
    apart = np.bitwise_count(a[..., 0] ^ b[..., 0]).astype(np.int64) + np.bitwise_count((a[..., 1] ^ b[..., 1]) << np.uint64(16))
    return (np.abs(size - other) <= most) & (apart <= 2 * most)


def _group_links(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between lines that share a key and may be similar, for ``rows`` sorted by key.

    Lines of small groups are all compared and linked. In larger ones each is linked to the
    first of those that it hangs together with.
    """
    keys, ids, marks = rows[:, 0], rows[:, 1], rows[:, 2:].astype(np.uint64)
    edges = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)]), len(keys))
    sizes = np.repeat(np.diff(edges), np.diff(edges))
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    few = np.flatnonzero((sizes > 1) & (sizes <= SMALL))
    for step in range(1, min(SMALL, len(few))):
        x, y = few[step:], few[:-step]
        x, y = x[same := keys[x] == keys[y]], y[same]
        near = may_be_similar(marks[x], marks[y])
        a.append(ids[x[near]])
        b.append(ids[y[near]])
    for start, end in zip(edges, edges[1:]):
        if end - start > SMALL:
            group = marks[start:end]
            near = may_be_similar(group[:, None], group[None])
            label, before = np.arange(len(group)), None
            while before is None or (label != before).any():
                before, label = label, np.where(near, label, len(group)).min(axis=1)
            a.append(ids[start:end])
            b.append(ids[start:end][label])
    a, b = np.concatenate(a), np.concatenate(b)
    return a[a != b], b[a != b]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a, b``: lines that share a key and may be similar.

    Rows ``key, id, mark, mark2`` come sorted by key. Only the rows of the last key wait for the
    next batch. If they exceed ``LARGE``, all lines under that key are linked to its first.
    """
    emit = lambda a, b: pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
    rest, large = np.empty((0, 4), np.int64), None
    for batch in batches:
        rows = np.vstack([rest, np.column_stack([c.to_numpy() for c in batch.columns])])
        if large is not None and len(rows):
            more = int(np.searchsorted(rows[:, 0], large[0], side="right"))
            yield emit(rows[:more, 1], np.full(more, large[1]))
            rows = rows[more:]
        if len(rows):
            large, last = None, int(np.searchsorted(rows[:, 0], rows[-1, 0]))
            yield emit(*_group_links(rows[:last]))
            rows = rows[last:]
            if len(rows) > LARGE:
                large = rows[0, :2]
                yield emit(rows[1:, 1], np.full(len(rows) - 1, large[1]))
                rows = rows[:0]
        rest = rows
    yield emit(*_group_links(rest))


def edits(a: np.ndarray, b: np.ndarray) -> int:
    """The least number of words to replace, add or leave out to turn ``a`` into ``b``.

    Each column of the table of distances is kept as two numbers, whose bits say where it
    rises and where it falls.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    whole, last, distance = (1 << len(a)) - 1, 1 << len(a) >> 1, len(a)
    up, down = whole, 0
    for word in b.tolist():
        same = places.get(word, 0)
        level = (((same & up) + up) ^ up) | same
        right_up, right_down = down | (whole & ~(level | up)), up & level
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = (right_up << 1 | 1) & whole, right_down << 1 & whole
        up, down = right_down | (whole & ~(same | down | right_up)), right_up & (same | down)
    return distance if len(a) else len(b)


def told_apart(words: np.ndarray) -> np.ndarray:
    """``words`` in any order, with a new hash for each time that one occurs again."""
    words, place = np.sort(words), np.arange(len(words))
    first = np.append(True, words[1:] != words[:-1])[: len(words)]
    again = place - np.maximum.accumulate(np.where(first, place, 0))
    return words + again.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def similar_groups(lines: list[np.ndarray]) -> np.ndarray:
    """For each of the ``lines``, given as word hashes, the number of the first in its group.

    Similar lines, of which at most the share ``EDITS`` of the longer one's words are edits, are
    in one group, directly or through others. Words that only one of two lines has are edits at
    least, and words that differ place by place at most. Only what this leaves open is counted.
    """
    n, sizes = len(lines), np.array([len(x) for x in lines])
    longest = np.maximum(sizes[:, None], sizes)
    most = np.floor(longest * EDITS + 1e-6)
    possible = longest - common_counts([told_apart(x) for x in lines]) <= most
    alike = {size: np.array([lines[i] for i in np.flatnonzero(sizes == size)]) for size in np.unique(sizes)}
    group = np.full(n, -1)
    for start in range(n):
        if group[start] >= 0:
            continue
        group[start], queue = start, [start]
        while queue:
            at = queue.pop()
            open_ = possible[at] & (group < 0)
            if not open_.any():
                continue
            peers = np.flatnonzero(sizes == sizes[at])
            near = peers[open_[peers] & ((alike[sizes[at]] != lines[at]).sum(1) <= most[at, at])]
            open_[near] = False
            found = [*near, *(i for i in np.flatnonzero(open_) if edits(lines[at], lines[i]) <= most[at, i])]
            group[found] = start
            queue += found
    return group


def _group_lines(table: pa.Table) -> pa.Table:
    """``line, root`` for the lines of each cluster, or pair of blocks of one, in ``table``."""
    table = table.combine_chunks().sort_by([("component", "ascending"), ("low", "ascending"), ("high", "ascending"), ("line", "ascending")])
    task = list(zip(*(table[c].to_pylist() for c in ("component", "low", "high"))))
    cuts = [i for i in range(len(task)) if not i or task[i] != task[i - 1]] + [len(task)]
    names, found = table["line"].to_pylist(), []
    words, owner, _ = hashed_words(table["text"].to_pylist())
    edges = np.searchsorted(owner, np.arange(len(task) + 1))
    lines = [words[a:b] for a, b in zip(edges, edges[1:])]
    for a, b in zip(cuts, cuts[1:]):
        # Where rows share an id, the text at a line's place may be that of another.
        own = [i for i in range(a, b) if line_name(lines[i]) == names[i]]
        if len(own) > 1:
            group = similar_groups([lines[i] for i in own])
            found += [(names[i], names[own[g]]) for i, g in zip(own, group) if names[i] != names[own[g]]]
    columns = list(zip(*found)) or [(), ()]
    return pa.table([pa.array(c, pa.binary()) for c in columns], names=["line", "root"])


def _in_parts(steps: Steps, name: str, rows: DataFrame, key: str, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on all ``rows``, a part of the values of ``key`` at a time.

    What one part shuffles has left the disks before the next one starts.
    """
    part = F.pmod(F.xxhash64(F.lit("part"), key), F.lit(PARTS))
    done = [steps.write(work(rows.where(part == i)), f"{name}{i}") for i in range(PARTS)]
    return reduce(DataFrame.unionByName, done)


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, positions``: the lines (from 0) of each document that occur earlier.

    Earlier is in a document with a smaller id, or further up in the same one. Lines are
    cut at line feeds. Rows that share an id are one document.
    """
    steps = Steps(docs.sparkSession, "lines")
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    made = slim.mapInArrow(_lines, f"doc_id {kind}, pos int, line binary, id long, mark long, mark2 long, keys array<long>")
    lines = steps.write(made, "lines")
    place = F.struct("doc_id", "pos")
    distinct = steps.write(lines.groupBy("line", "id").agg(F.min(place).alias("first"), F.count("*").alias("n")), "distinct")

    # Lines that share a key and may be similar, and the clusters this makes.
    keyed = lines.select(F.explode("keys").alias("key"), "id", "mark", "mark2")

    def meet(part: DataFrame) -> DataFrame:
        return part.repartition("key").sortWithinPartitions("key").mapInArrow(_links, "a long, b long")

    shared = _in_parts(steps, "shared", keyed, "key", meet)
    clusters = components(shared).withColumnRenamed("node", "id")
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = clusters.join(sizes, "component").join(distinct, "id")
    block = F.pmod(F.xxhash64("line"), F.col("blocks")).cast("int").alias("block")
    members = steps.write(members.select("component", "blocks", block, "line", F.col("first.doc_id").alias("of"), F.col("first.pos").alias("at")), "members")

    # Their texts, from where they occur first; each document is cut into lines once.
    wanted = members.groupBy("of").agg(F.collect_list(F.struct("component", "blocks", "block", "line", "at")).alias("wanted"))
    pick = lambda found: F.transform("wanted", lambda m: m.withField("text", F.get(found, m["at"])))
    wanted = steps.write(wanted, "wanted")

    def fetch(part: DataFrame) -> DataFrame:
        found = part.join(wanted.hint("merge"), F.col("doc_id").eqNullSafe(F.col("of")))
        return found.select(F.inline(let(F.split("text", "\n"), pick))).where("text is not null")

    texts = _in_parts(steps, "texts", slim, "doc_id", fetch)
    rows = members.agg(F.sum("blocks")).first()[0] or 0
    packs = in_block_pairs(texts, rows).select("component", "low", "high", "pack", "line", "text")
    links = steps.write(packs.groupBy("pack").applyInArrow(_group_lines, "line binary, root binary"), "links")
    steps.remove("wanted", *(f"{name}{i}" for name in ("shared", "texts") for i in range(PARTS)))

    groups = components(links.toDF("a", "b")).withColumnRenamed("node", "line")
    named = distinct.join(groups, "line", "left").select("line", "first", "n", F.coalesce("component", "line").alias("component"))
    keepers = named.groupBy("component").agg(F.min("first").alias("keep"), F.sum("n").alias("n")).where(F.col("n") > 1)
    keep = named.join(keepers.drop("n"), "component").select("line", "keep")
    repeats = lines.join(keep, "line").where(~place.eqNullSafe(F.col("keep")))
    found = steps.write(repeats.groupBy("doc_id").agg(F.collect_set("pos").alias("positions")), "repeats")
    steps.remove("lines", "distinct", "members", "links")
    return found


def _cut(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``row`` (all columns of ``docs``), ``cut`` (its text without repeated lines), ``lines`` and ``removed``."""
    gone = repeated_lines(docs, doc_id, text).select(F.col("doc_id").alias("id"), "positions")
    packed = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), F.col(doc_id).alias("key"))
    lines = F.split(F.col("row")[text], "\n")
    kept = F.filter(lines, lambda x, i: ~F.array_contains("positions", i))
    return packed.join(gone.hint("merge"), F.col("key").eqNullSafe(F.col("id")), "left").select(
        "row",
        F.when(F.col("positions").isNull(), F.col("row")[text]).otherwise(F.array_join(kept, "\n")).alias("cut"),
        F.coalesce(F.size(lines), F.lit(0)).alias("lines"),
        F.coalesce(F.size("positions"), F.lit(0)).alias("removed"),
    )


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and what was done in ``edits``.

    ``edits`` is a struct of the number of ``lines`` and of ``removed`` ones; it replaces a
    column of that name. Null texts stay null, and rows keep all other columns.
    """
    columns = [F.col("cut").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != "edits"]
    return _cut(docs, doc_id, text).select(*columns, F.struct("lines", "removed").alias("edits"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, columns unchanged, without repeated lines.

    A document of which no word is left says nothing that others do not, and goes.
    """
    words = F.coalesce(F.col("cut").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = _cut(docs, doc_id, text).where(words | (F.col("removed") == 0))
    return kept.select(*[F.col("cut").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
