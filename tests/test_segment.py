"""Lexicon segmentation: most probable split, tie rules, stretches and the Spark UDF."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termfit.functions.segment import Lexicon, Segmenter, WordTable, _portions
from termfit.functions.text import filter_tokens
from termfit.operators.score import score_one
from termfit.plans.common import resume_text_tokens, standard_tokens
from termfit.sources.roles import RoleModel


def test_prefers_the_more_probable_split():
    seg = Segmenter({"数据": 50, "分析": 50, "数据分析": 40})
    assert seg.tokens("数据分析师") == ["数据分析", "师"]


def test_falls_back_to_shorter_words_and_characters():
    seg = Segmenter({"数据": 50, "分析": 50})
    assert seg.tokens("数据分析师") == ["数据", "分析", "师"]


def test_mixed_text_keeps_order_and_word_tokens():
    seg = Segmenter({"开发": 10, "工程师": 10})
    text = "Java开发工程师，3年以上C++/Node.js经验"
    assert seg.tokens(text) == ["Java", "开发", "工程师", "3", "年", "以", "上", "C++", "Node", "js", "经", "验"]


def test_empty_and_symbol_only_text():
    seg = Segmenter({"数据": 5})
    assert seg.tokens("") == []
    assert seg.tokens("，。!!") == []


def test_ties_prefer_fewer_pieces_then_longer_first_piece():
    # ab+c and a+bc score the same and have the same piece count: the longer
    # first piece wins.
    seg = Segmenter({"甲乙": 10, "乙丙": 10, "甲": 10, "丙": 10})
    assert seg.split_run("甲乙丙") == ["甲乙", "丙"]


def _brute_force(seg: Segmenter, run: str) -> list[str]:
    """Best split by enumerating every cut set, with the documented tie rules."""
    best = None
    n = len(run)
    for mask in range(1 << (n - 1)):
        cuts = [0] + [i + 1 for i in range(n - 1) if mask >> i & 1] + [n]
        pieces = [run[a:b] for a, b in zip(cuts, cuts[1:])]
        score = 0.0
        ok = True
        for p in pieces:
            if len(p) == 1:
                f = seg.freqs.get(p, 1)
            elif p in seg.freqs:
                f = seg.freqs[p]
            else:
                ok = False
                break
            score += math.log(f / seg.total)
        if not ok:
            continue
        key = (round(score, 9), -len(pieces), [len(p) for p in pieces])
        if best is None or key > best[0]:
            best = (key, pieces)
    return best[1]


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="甲乙丙丁", min_size=1, max_size=9))
def test_matches_brute_force_and_concatenates_back(run):
    lexicon = {"".join(w): f for w, f in zip(
        itertools.chain(itertools.product("甲乙", repeat=2), itertools.product("丙丁", repeat=3)),
        itertools.cycle([7, 3, 11, 5, 2]),
    )}
    lexicon["丁"] = 4
    seg = Segmenter(lexicon)
    pieces = seg.split_run(run)
    assert "".join(pieces) == run
    assert pieces == _brute_force(seg, run)


def test_spark_udf_equals_python(spark):
    freqs = {"数据": 50, "分析": 50, "数据分析": 40, "Java": 9}
    lex = Lexicon(spark, freqs)
    texts = ["数据分析师", None, "", "Java开发，数据分析", "😀ab数据"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r["t"] for r in df.select(lex.segment("text").alias("t")).collect()]
    seg = Segmenter(freqs)
    assert got == [None if t is None else seg.tokens(t) for t in texts]


@settings(max_examples=100, deadline=None)
@given(
    st.dictionaries(st.text(alphabet="甲乙丙𠀀", min_size=1, max_size=4), st.integers(0, 9), max_size=25),
    st.lists(st.none() | st.text(alphabet="甲乙丙𠀀a+#3é😀 ，\n", max_size=90), max_size=6),
)
def test_many_texts_at_once_split_as_one_by_one(freqs, texts):
    seg, table = Segmenter(freqs), WordTable(freqs)
    table.unpack()
    got = table.tokens(pa.array(texts, pa.string()), seg.split_run)
    assert got.to_pylist() == [None if t is None else seg.tokens(t) for t in texts]


def test_standard_tokens_are_filtered_while_the_text_is_split(spark):
    lex = Lexicon(spark, {"数据": 50, "分析": 50})
    texts = ["数据3年C++ a+ +b xa0，Java分析9", None, "", "#7 8", "数据"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    tokens = standard_tokens(lex, "text")
    plan = df.select(tokens)._jdf.queryExecution().executedPlan().toString()
    assert "RLIKE" not in plan.upper()  # a test of every single token takes longer than splitting
    rows = df.select(tokens.alias("fast"), filter_tokens(lex.segment("text")).alias("slow")).collect()
    assert [r["fast"] for r in rows] == [["数据", "年", "b", "Java", "分析"], None, [], [], ["数据"]]
    assert [r["fast"] for r in rows] == [r["slow"] for r in rows]


def test_long_stretches_of_overlapping_words():
    freqs = {"甲乙": 3, "乙甲": 4, "甲": 9}
    seg, table = Segmenter(freqs), WordTable(freqs)
    table.unpack()
    text = "甲乙" * 500 + "，" + "乙甲" * 20
    assert table.tokens(pa.array([text]), seg.split_run).to_pylist() == [seg.tokens(text)]


def test_long_texts_are_held_a_few_at_a_time():
    texts = pa.array(["甲" * 20_000, None, "", "乙" * 200_000, "丙"] * 4)
    parts = list(_portions(texts))
    assert pa.concat_arrays(parts).equals(texts)
    assert [len(p) for p in parts] == [3, 5, 5, 5, 2]


def test_counted_words_are_the_tokens(spark):
    lex = Lexicon(spark, {"数据": 50, "分析": 30, "产品": 40})
    texts = ["数据分析数据 SQL", "", None, "3年产品产品产品", "SQL"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = rows.select("id", lex.segment("text", without="3").alias("tokens"), lex.count("text", without="3").alias("words")).orderBy("id").collect()
    assert [r["tokens"] is None for r in got] == [r["words"] is None for r in got] == [t is None for t in texts]
    for r in got:
        counts = {w["term"]: w["n"] for w in r["words"] or []}
        assert counts == Counter(r["tokens"] or []) and len(counts) == len(r["words"] or [])


def test_filter_on_scores_splits_texts_once(spark):
    model = RoleModel(1, "产品", None, None, ("数据", "产品"), tuple([1.0, 0.5] + [0.0] * 18), -0.7)
    texts = spark.createDataFrame([(1, "数据分析"), (2, "产品"), (3, None)], "resume_id long, text string")
    rows = texts.withColumn("tokens", resume_text_tokens(Lexicon(spark, {"数据": 50, "分析": 30, "产品": 40})))
    accepted = score_one(rows, model).where("prediction = 1").select("resume_id", "margin")
    assert accepted._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [(r["resume_id"], round(r["margin"], 9)) for r in accepted.collect()] == [(1, 0.3)]


@pytest.mark.parametrize("seed", range(8))
def test_single_words_and_overlapping_ones_split_as_one_by_one(seed):
    # Made-up words over few characters: some stand alone, some overlap, and many scores are equal.
    rng = random.Random(seed)
    chars = "甲乙丙丁戊"[: rng.randint(2, 5)]
    draw = lambda n, more="": "".join(rng.choice(chars + more) for _ in range(n))
    freqs = {draw(rng.choice((1, 1, 2, 2, 3, 4, 7))): rng.choice((0, 1, 1, 2, 4, 100)) for _ in range(12)}
    texts = [draw(rng.choice((0, 1, 5, 30, 200)), "，a+1𠀀") for _ in range(60)] + [None]
    seg, table = Segmenter(freqs), WordTable(freqs)
    table.unpack()
    got = table.tokens(pa.array(texts), seg.split_run).to_pylist()
    assert got == [None if t is None else seg.tokens(t) for t in texts]
