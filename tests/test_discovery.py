"""Words learned from text, and common titles within rare ones, against plain Python."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pytest
import regex

from termfit.operators.titles import back_off
from termfit.operators.words import learn_words
from termfit.plans.common import cleaned_postings


def plain_words(rows, min_texts, least):
    freq, held, before, after = Counter(), defaultdict(set), defaultdict(Counter), defaultdict(Counter)
    for key, text in rows:
        for run in regex.findall(r"\p{Han}+", text or ""):
            for i in range(len(run)):
                for j in range(i + 1, min(i + 4, len(run)) + 1):
                    w = run[i:j]
                    freq[w] += 1
                    held[w].add(key)
                    before[w].update(run[i - 1 : i] if i else ())
                    after[w].update(run[j : j + 1])
    n = sum(f for w, f in freq.items() if len(w) == 1)
    entropy = lambda c: -sum(f / c.total() * math.log(f / c.total()) for f in c.values())
    found = {}
    for w, f in freq.items():
        if len(w) > 1 and len(held[w]) >= min_texts:
            cohesion = min(math.log(f * n / (freq[w[:k]] * freq[w[k:]])) for k in range(1, len(w)))
            freedom = min(entropy(before[w]), entropy(after[w]))
            if cohesion >= least and freedom >= least:
                found[w] = (f, pytest.approx(cohesion, abs=1e-9), pytest.approx(freedom, abs=1e-9))
    return found


def test_learned_words_equal_counting_every_string(spark, sf001):
    rows = cleaned_postings(spark, sf001).select("posting_id", "text")
    texts = [tuple(r) for r in rows.collect()]
    for least in (3.0, 1.5):
        got = {r.word: (r.freq, r.cohesion, r.freedom) for r in learn_words(rows, min_cohesion=least, min_freedom=least).collect()}
        assert got and got == plain_words(texts, 10, least)


def test_words_of_odd_texts(spark):
    # Made-up texts: copies, null, no Han characters, characters outside the basic plane.
    texts = [(1, "𠀀𠀁，甲乙丙"), (1, "𠀀𠀁，甲乙丙"), (2, "丁𠀀𠀁戊"), (3, "己𠀀𠀁庚甲乙"), (4, None), (5, ""), (6, "abc"), (7, "甲" * 5000)]
    rows = spark.createDataFrame(texts, "posting_id long, text string")
    got = {r.word: (r.freq, r.cohesion, r.freedom) for r in learn_words(rows, min_texts=2, min_cohesion=0.1, min_freedom=0.1).collect()}
    assert got == plain_words(texts, 2, 0.1) and got["𠀀𠀁"][0] == 4
    assert learn_words(rows.limit(0)).count() == 0


def plain_bases(labels, more_than):
    form = lambda s: "".join(unicodedata.normalize("NFKC", s or "").lower().split())
    n = Counter(labels)
    forms = Counter(form(s) for s in labels)
    family = {f: sum(k for g, k in forms.items() if f in g) for f in forms if f}
    family = {f: k for f, k in family.items() if k > more_than}
    base = {s: min((f for f in family if f in form(s)), key=lambda f: (-len(f), -family[f], f), default=None) for s in n}
    return {(s, n[s], base[s], family.get(base[s])) for s in n}


def test_bases_equal_comparing_all_titles(spark, sf001):
    rows = cleaned_postings(spark, sf001).select("label")
    labels = [r.label for r in rows.collect()]
    for more_than in (100, 3):
        got = [tuple(r) for r in back_off(rows, more_than).collect()]
        assert len(got) == len(set(labels)) and set(got) == plain_bases(labels, more_than)


def test_bases_of_odd_titles(spark):
    # Made-up titles: widths, cases and spaces that differ, ties, blanks, a very long one.
    labels = ["ＱＡ", "qa", " Q A　", "senior qa", "qa lead", "ab", "cd", "abcd", "cdab", "", " ", None, "x" * 3000 + "qa", "𠀀𠀁", "甲𠀀𠀁"]
    rows = spark.createDataFrame([(s,) for s in labels], "label string")
    for more_than in (0, 1, 2):
        assert {tuple(r) for r in back_off(rows, more_than).collect()} == plain_bases(labels, more_than)
    assert back_off(rows.limit(0)).count() == 0
