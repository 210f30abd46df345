"""Pooled-text token counts against tokenizing each class's joined text."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from termfit.functions.segment import Lexicon, Segmenter
from termfit.operators import pooled
from termfit.operators.pooled import pooled_counts

FREQS = {"数据": 50, "分析": 50, "数据分析": 40, "开发": 30, "工程": 20}

# Made-up fragments that fuse across row boundaries: Han runs, words, '+' and
# '#', punctuation and empty texts.
PIECES = ["数据", "分析", "开发", "工程", "师", "Java", "+", "#", "C", "js", "，", " ", "3", "", "a+b", "！"]


def brute(rows):
    seg = Segmenter(FREQS)
    by_label = {}
    for label, pid, text in sorted(rows, key=lambda r: (r[0], r[1])):
        by_label.setdefault(label, []).append(text)
    out = Counter()
    for label, texts in by_label.items():
        for t in seg.tokens("".join(texts)):
            out[(label, t)] += 1
    return out


@pytest.mark.parametrize("seed,parts", [(1, 1), (2, 3), (3, 17)])
def test_pooled_counts_match_joined_text(spark, seed, parts):
    rng = random.Random(seed)
    rows = []
    for i in range(240):
        label = rng.choice(["hot", "hot", "hot", "a", "b"])
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(0, 5)))
        rows.append((label, 1000 + i, text))
    rows += [rows[5], rows[5], rows[17]]  # copies sit next to each other
    df = spark.createDataFrame(rows, "label string, posting_id long, text string").repartition(parts)
    got = {(r["label"], r["term"]): r["tf"] for r in pooled_counts(df, Lexicon(spark, FREQS), "posting_id").collect()}
    assert got == dict(brute(rows))


def test_many_copies_count_like_repeated_text(spark):
    # Made-up rows: each text repeated as copies, some fusing across copies.
    rows = [("x", 1, "数据，分析"), ("x", 2, "ab，数据"), ("x", 3, "数据分析"), ("y", 4, "+c，d")]
    copies = {1: 3, 2: 4, 3: 2, 4: 5}
    expanded = [r for r in rows for _ in range(copies[r[1]])]
    df = spark.createDataFrame(expanded, "label string, posting_id long, text string")
    got = {(r["label"], r["term"]): r["tf"] for r in pooled_counts(df, Lexicon(spark, FREQS), "posting_id").collect()}
    assert got == dict(brute(expanded))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pooled_counts_on_real_postings(spark, data_root, folder):
    from termfit.plans.common import cleaned_postings, load_lexicon

    tables = f"{data_root}/{folder}"
    lex = load_lexicon(spark, tables)
    rows = cleaned_postings(spark, tables)
    got = {(r["label"], r["term"]): r["tf"] for r in pooled_counts(rows, lex, "posting_id").collect()}
    seg = Segmenter(lex.freqs)
    by_label = {}
    for r in sorted(rows.collect(), key=lambda r: (r["label"].encode(), r["posting_id"])):
        by_label.setdefault(r["label"], []).append(r["text"])
    want = Counter()
    for label, texts in by_label.items():
        for t in seg.tokens("".join(texts)):
            want[(label, t)] += 1
    assert got == dict(want)


def test_counts_are_handed_on_before_a_partition_ends(spark, monkeypatch):
    # Made-up rows of one partition, with more different words than a task may hold.
    monkeypatch.setattr(pooled, "MOST_COUNTS", 50)
    monkeypatch.setattr(pooled, "RUNS_AT_ONCE", 100)
    rows = [(f"t{i // 100}", i, f"，w{i}x 数据分析，") for i in range(400)]
    df = spark.createDataFrame(rows, "label string, posting_id long, text string")
    got = {(r["label"], r["term"]): r["tf"] for r in pooled_counts(df, Lexicon(spark, FREQS), "posting_id").collect()}
    assert got == dict(brute(rows))

    held = []
    seg = Segmenter(FREQS)
    scan = pooled._Scanner(lambda runs: pa.array([seg.tokens(r) for r in runs.to_pylist()], pa.list_(pa.string())))
    for label, _, text in rows:
        scan.add(label, 0, text, 1)
        held.append(len(scan.counts))
        if len(scan.counts) >= pooled.MOST_COUNTS:
            assert len(scan.take_counts()) == held[-1]
    assert max(held) < 100 and sum(map(len, (run for _, _, run in scan.waiting))) < 100
