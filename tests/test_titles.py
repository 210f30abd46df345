"""Keeping title keywords up to date, categories for new titles and the choice of a penalty."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from termfit.plans import postings
from termfit.plans.common import load_lexicon, tokenized_postings


def test_refreshed_keywords_equal_mining_all_postings(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    ranked = lambda df: {(r.label, i, t) for r in df.collect() for i, t in enumerate(r.keywords, 1)}
    want = ranked(postings.build_title_keywords(spark, tables, f"{scratch}/all"))
    for cutoff in ("2022-06-01 00:00:00 UTC", "2024-09-01 00:00:00 UTC"):
        moved = postings.refresh_title_keywords(spark, tables, cutoff).collect()
        assert {(r.label, r.new_rank, r.term) for r in moved if r.new_rank} == want
        assert len({(r.label, r.term) for r in moved}) == len(moved)
    # Nothing is newer than all postings, so their saved keywords stay as they are.
    same = postings.refresh_title_keywords(spark, tables, "2100-01-01 00:00:00 UTC", saved=f"{scratch}/all").collect()
    assert all(r.old_rank == r.new_rank for r in same) and len(same) == len(want)


def test_suggested_categories_equal_plain_cosines(spark, data_root):
    tables = f"{data_root}/odd"
    category = {r.title: r.category for r in spark.read.parquet(f"{tables}/title_categories.parquet").collect()}
    counts, n = defaultdict(Counter), Counter()
    for r in tokenized_postings(spark, tables, load_lexicon(spark, tables)).collect():
        name = (0, category[r.label] is None, category[r.label] or "") if r.label in category else (1, False, r.label)
        counts[name].update(r.tokens)
        n[name] += 1
    classes = {c: v for c, v in counts.items() if c[0] == 0 and v}
    df, total = Counter(t for v in classes.values() for t in v), sum(classes.values(), Counter())
    vocabulary = sorted(df, key=lambda t: (-total[t], t))[:400]
    idf = {t: math.log((len(classes) + 1) / (df[t] + 1)) for t in vocabulary}
    vector = {c: np.array([v[t] * idf[t] for t in vocabulary]) for c, v in counts.items()}
    cosine = lambda a, b: float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b))) if a.any() and b.any() else 0.0
    rows = postings.suggest_title_categories(spark, tables).collect()
    assert {r.label: r.n for r in rows} == {c[2]: k for c, k in n.items() if c[0]}
    for r in rows:
        near = {c: cosine(vector[1, False, r.label], vector[c]) for c in classes}
        best = min(near, key=lambda c: (-round(near[c], 9), c))
        assert r.similarity == pytest.approx(near[best], abs=1e-9)
        assert r.category == (best[2] if near[best] and not best[1] else None)
