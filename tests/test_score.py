"""Scoring with keyword-presence models, checked against plain Python."""

from __future__ import annotations

import math

from termfit.operators.score import keyword_hit_lists, match_bank, score_bank, score_one
from termfit.sources.roles import RoleModel

W = [0.5, -0.25, 1.0] + [0.0] * 17
MODELS = [
    RoleModel(1, "alpha", 0, None, ("a", "b", "c"), tuple(W), -0.75),
    RoleModel(2, "beta", 1, None, ("c", "9x", ""), tuple([2.0] * 20), -1.0),
    RoleModel(3, "gamma", None, None, ("a",), tuple([0.75] + [0.0] * 19), -0.75),
]
ROWS = [(1, ["a", "b"]), (2, ["c"]), (2, ["c"]), (3, []), (4, None), (5, ["a"])]


def margin(model, tokens):
    bits = [int(i < len(model.keywords) and model.keywords[i] != "" and model.keywords[i] in (tokens or [])) for i in range(20)]
    return model.intercept + sum(w * b for w, b in zip(model.weights, bits)), bits


def test_score_one_matches_python(spark):
    df = spark.createDataFrame(ROWS, "resume_id long, tokens array<string>")
    for model in MODELS:
        got = score_one(df, model).collect()
        assert len(got) == len(ROWS)
        for (rid, toks), r in zip(ROWS, got):
            m, bits = margin(model, toks)
            assert r["features"] == bits
            assert abs(r["margin"] - m) < 1e-12
            assert abs(r["probability"] - 1 / (1 + math.exp(-m))) < 1e-12
            assert r["prediction"] == int(m > 0)


def test_margin_of_exactly_zero_predicts_zero(spark):
    df = spark.createDataFrame([(1, ["a"])], "resume_id long, tokens array<string>")
    r = score_one(df, MODELS[2]).first()
    assert r["margin"] == 0.0 and r["probability"] == 0.5 and r["prediction"] == 0


def test_bank_rows_and_categories(spark):
    df = spark.createDataFrame(ROWS, "resume_id long, tokens array<string>")
    rows = score_bank(df, MODELS).collect()
    assert len(rows) == len(ROWS) * len(MODELS)
    cats = match_bank(df, MODELS).collect()
    for (rid, toks), r in zip(ROWS, cats):
        assert r["categories"] == [m.name for m in MODELS if margin(m, toks)[0] > 0]
    assert [r["categories"] for r in cats if r["resume_id"] == 3] == [[]]


def test_hit_lists_agree_with_bits(spark):
    df = spark.createDataFrame(ROWS, "resume_id long, tokens array<string>")
    for r in keyword_hit_lists(df, MODELS).collect():
        model = [m for m in MODELS if m.role_id == r["role_id"]][0]
        toks = dict(ROWS)[r["resume_id"]]
        assert r["n_hits"] == sum(margin(model, toks)[1])
        assert r["hits"] == [w for w in model.keywords if w and w in (toks or [])]


def test_large_bank_matches_python(spark):
    models = [
        RoleModel(i, f"m{i}", i, None, ("a", f"k{i % 7}", "c"), (0.5, -0.1 * (i % 9), 0.3) + (0.0,) * 17, 0.2 - 0.001 * i)
        for i in range(1001)
    ]
    df = spark.createDataFrame([*ROWS, (6, ["k3", "a", "c"])], "resume_id long, tokens array<string>")
    for r, (_, tokens) in zip(match_bank(df, models).collect(), [*ROWS, (6, ["k3", "a", "c"])]):
        assert r["categories"] == [m.name for m in models if margin(m, tokens)[0] > 0]
