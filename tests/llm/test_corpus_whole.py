"""Whitening, ranked search and sharding, against plain computations on small tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from termfit.llm import lexical_search, sharding, whitening

VECTORS = "vec_id long, embedding array<double>, n int, white string"
DOCS = "doc_id long, text string, slot string, shard int, file int, rank int"


def plain_ranking(texts: list, items: list, k: int) -> set:
    """Every item's best texts, scored one by one."""
    terms = lambda t: [w.lower() for w in re.findall("[0-9A-Za-zé語]+", t or "")]
    counts = [(i, Counter(terms(t))) for i, t in texts if terms(t)]
    n, words = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // words
            weigh = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
            total = sum(weigh(w) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(terms(text)) if c[w])
            if total and i is not None:
                scores.append((-total, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("block", [5_000_000, 40])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
    rng = random.Random(1)
    word = lambda: rng.choice(["Été", "語", "x1", "A", "b-c", "of", *(f"w{int(rng.paretovariate(0.7))}" for _ in range(6))]).replace("É", "é")
    texts = [(i, " ".join(word() for _ in range(rng.randint(0, 30)))) for i in range(300)]
    texts += [(1000 + i, "of w1 w2") for i in range(40)] + [(2000, None), (2001, ""), (2002, "-- !"), (None, "of w1")]
    items = [(1, "Of W1, w2; w3"), (2, None), (3, "nowhere"), (4, texts[5][1]), (None, "w7 語 été")]
    docs = spark.createDataFrame([(i, t, "s", 1, 1, 1) for i, t in texts], DOCS)
    found = lexical_search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert {tuple(r) for r in found.collect()} == plain_ranking(texts, items, 10)
    assert lexical_search.rank_documents(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_search_stops_early_and_keeps_ties():
    rng = np.random.default_rng(0)
    impacts = np.sort(rng.integers(1, 10**6, 100_000))[::-1].copy()
    lists = [lexical_search.ImpactList.of(np.arange(100_000), impacts) for _ in range(3)]
    assert len(lexical_search.best_positions(lists, 10)[0]) < 1000
    equal = [lexical_search.ImpactList.of(np.arange(500), np.full(500, 7))]
    assert len(lexical_search.best_positions(equal, 10)[0]) == 500


def test_whitened_components(spark):
    rng = np.random.default_rng(3)
    v = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))
    odd = [None, [], [1.0] * 4, [math.nan] * 5, [None] * 5, [math.inf] * 5]
    rows = [(i, x.tolist(), 0, "w") for i, x in enumerate(v)] + [(900 + i, x, 0, "w") for i, x in enumerate(odd)]
    rows.append(rows[0])
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect()
    x = np.floor(np.vstack([v, v[:1]]) * 1024) + 100_000
    assert len(found) == 301 * 5 and {r.n for r in found} == {301}
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / 301)
    want = np.abs(centred @ axes / np.sqrt(values))[:, ::-1]
    sums = [int(s) for s in x.sum(0)]
    for r in found:
        assert abs(r.whitened) == pytest.approx(want[r.vec_id, r.component - 1], abs=1e-9)
        assert r.deviation == sum((301 * int(c) - s) ** 2 for c, s in zip(x[r.vec_id], sums))
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum()) and r.identity_error < 1e-9


def test_whitening_leaves_out_components_without_variance(spark):
    rows = [(i, [float(i), 2.0 * i, 5.0], 0, "w") for i in range(4)]
    assert {r.component for r in whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect()} == {1}
    assert whitening.whiten(spark.createDataFrame(rows[:1] * 3, VECTORS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0


def test_covariance_of_large_numbers_is_exact():
    x = np.array([[3 * 2**40, 1], [5, 2**39], [7, 11]])
    want = [sum(int(a) ** 2 for a in x[:, 0]), sum(int(a) ** 2 for a in x[:, 1]), sum(int(a + b) ** 2 for a, b in x)]
    assert whitening.squares(x).tolist() == want
    model = whitening.Whitener(3, np.array([2**40, 0]), np.array([1, 2]), np.eye(2), np.ones(2))
    far, _ = model.apply(x[2:])
    assert far == [None]
    assert Fraction(want[0]) > 2**63


def test_shards_are_even_and_numbered(spark, monkeypatch):
    rng = random.Random(2)
    texts = [(i, "é" * rng.randint(0, 200), "s", 1, 1, 1) for i in range(3000)]
    texts += [(None, "same", "s", 1, 1, 1)] * 20 + [(5000, None, "s", 1, 1, 1), (5000, "", "s", 1, 1, 1)]
    monkeypatch.setattr(sharding, "FILE_BYTES", 2000)
    docs = spark.createDataFrame(texts, DOCS)
    rows = sharding.shard_documents(docs, 4).collect()
    assert Counter(tuple(r.doc) for r in rows) == Counter(texts)
    load, places = Counter(), {}
    for r in rows:
        load[r.shard] += len((r.doc.text or "").encode()) + 1
        places.setdefault(r.shard, []).append(r.number)
    assert max(load.values()) <= 1.01 * min(load.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert len({r.shard for r in rows if r.doc.doc_id == 5000}) == 1
    assert sharding.shard_documents(docs.limit(0), 4).count() == 0


def test_a_new_map_moves_little(spark, scratch):
    sizes = np.random.default_rng(4).integers(0, 10_000, sharding.SLOTS)
    first = sharding.deal(sizes, 16)
    sharding.save_map(spark, first, scratch, 1)
    grown = sharding.deal(sizes, 17, first)
    sharding.save_map(spark, grown, scratch, 2)
    assert (sharding.load_map(spark, scratch) == grown).all() and (sharding.load_map(spark, scratch, 1) == first).all()
    assert set(grown[grown != first]) == {16}
    load = np.bincount(grown, sizes)
    assert load.max() <= 1.01 * load.min()
    fewer = sharding.deal(sizes, 15, first)
    assert (fewer[first < 15] == first[first < 15]).all() and fewer.max() == 14
