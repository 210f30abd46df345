"""Cleaning, tokenizing, filtering, keyword literals and the reproducible hash."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from termfit.functions.text import clean_text, filter_tokens, parse_keyword_list, tokenize, unit_hash


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_clean_text_drops_first_code_point_and_quotes(spark):
    rows = [("['a \"b\" 'c'",), ("",), (" ",), ("😀ab",), (None,), ("x“curly”",)]
    df = spark.createDataFrame(rows, "v string").select(clean_text("v").alias("out"))
    assert [r["out"] for r in df.collect()] == ["a b c", "", "", "ab", None, "“curly”"]


def test_clean_text_can_keep_text_whole(spark):
    assert _one(spark, clean_text("v", drop_leading=0), "'ab'") == "ab"


def test_tokenize_keeps_case_order_and_plus_hash(spark):
    text = "The the C++ C# x+y #z éclair 3years"
    assert _one(spark, tokenize("v"), text) == ["The", "the", "C++", "C#", "x+y", "z", "éclair", "3years"]


def test_tokenize_of_punctuation_only_is_empty(spark):
    assert _one(spark, tokenize("v"), "!!! ... --") == []


def test_filter_tokens_drops_whole_tokens(spark):
    tokens = ["C++", "3年", "xa0", " ", "", "~", "？", "Java", "Node.js", "=", "a b", "tab\tx", "“q”"]
    out = _one(spark, filter_tokens("v"), tokens, "v array<string>")
    assert out == ["~", "？", "Java", "=", "a b", "tab\tx"]


def test_filter_tokens_is_idempotent_and_keeps_null(spark):
    tokens = ["a", "b1", "c"]
    once = _one(spark, filter_tokens("v"), tokens, "v array<string>")
    assert _one(spark, filter_tokens("v"), once, "v array<string>") == once
    assert _one(spark, filter_tokens("v"), None, "v array<string>") is None


def test_parse_keyword_list(spark):
    cases = {
        "'产品' , '需求' , 'Web pack'": ["产品", "需求", "Webpack"],
        "'a','b',,": ["a", "b"],
        "'a',,'b'": ["a", "", "b"],
        "": [],
        None: None,
    }
    for literal, expected in cases.items():
        assert _one(spark, parse_keyword_list("v"), literal) == expected


def test_unit_hash_matches_md5_prefix(spark):
    ids = [0, 1, 123, 6100000000014593, -5]
    df = spark.createDataFrame([(i,) for i in ids], "id long").select("id", unit_hash("neg", "id").alias("h"))
    for row in df.collect():
        want = int(hashlib.md5(f"neg:{row['id']}".encode()).hexdigest()[:8], 16)
        assert row["h"] == want


CHARS = st.sampled_from(list("ab Z9,'\" +#.-数据？~\t😀é，（）"))
TEXTS = st.lists(st.text(CHARS, max_size=12), min_size=1, max_size=40)


def py_keywords(literal):
    squeezed = literal.replace("'", "").replace(" ", "").rstrip(",")
    return [] if squeezed == "" else squeezed.split(",")


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_text_laws_on_random_strings(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string").select(
        "v",
        clean_text("v").alias("clean"),
        parse_keyword_list("v").alias("kw"),
        filter_tokens(tokenize("v")).alias("once"),
    ).select("*", filter_tokens("once").alias("twice"))
    for r in df.collect():
        v = r["v"]
        assert r["clean"] == v[1:].replace('"', "").replace("'", "")
        if v:
            assert len(r["clean"]) <= len(v) - 1
        assert r["kw"] == py_keywords(v)
        assert r["twice"] == r["once"]
