"""Saving, reloading and re-scoring role models."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from termfit.operators.score import score_bank
from termfit.sources import models as store
from termfit.sources.roles import RoleModel, load_bank

MODELS = [
    RoleModel(7, "名'x", 0, None, ("a", "b"), tuple([1.0, -2.0] + [0.0] * 18), -0.5),
    RoleModel(8, "y", None, None, (), tuple([0.0] * 20), 0.25),
]


def test_round_trip_and_same_scores(spark, scratch):
    store.save_models(spark, MODELS, f"{scratch}/m", {"tokenizer": "test"})
    back = store.load_models(spark, f"{scratch}/m/manifest")
    assert [(m.role_id, m.name, m.list_order, m.keywords, m.weights, m.intercept) for m in back] == [
        (m.role_id, m.name, m.list_order, m.keywords, m.weights, m.intercept) for m in MODELS
    ]
    assert "'" not in "".join(m.model_dir for m in back)
    assert store.settings_of(spark, back[0].model_dir) == {"tokenizer": "test"}
    df = spark.createDataFrame([(1, ["a"]), (2, ["b", "a"]), (3, None)], "resume_id long, tokens array<string>")
    assert sorted(score_bank(df, back).collect()) == sorted(score_bank(df, MODELS).collect())


def test_existing_path_needs_overwrite(spark, scratch):
    store.save_models(spark, MODELS, f"{scratch}/m", {})
    with pytest.raises(AnalysisException):
        store.save_models(spark, MODELS, f"{scratch}/m", {})
    store.save_models(spark, MODELS, f"{scratch}/m", {}, overwrite=True)


def test_listed_model_missing_fails_clearly(spark, scratch):
    store.save_models(spark, MODELS, f"{scratch}/m", {})
    manifest = spark.read.parquet(f"{scratch}/m/manifest").collect()
    rows = [(r["role_id"], r["name"], r["list_order"], r["path"]) for r in manifest]
    rows.append((9, "ghost", 2, f"{scratch}/m/models/role_id=9"))
    spark.createDataFrame(rows, "role_id int, name string, list_order int, path string").write.parquet(f"{scratch}/bad")
    with pytest.raises(FileNotFoundError):
        store.load_models(spark, f"{scratch}/bad")


def test_bank_requires_weights(spark):
    roles = spark.createDataFrame(
        [(1, "r", 0, "d", "'a'", 0.0), (2, "s", 1, "e", "'b'", 0.0)],
        "role_id int, role_name string, list_order int, model_dir string, keyword_literal string, intercept double",
    )
    weights = spark.createDataFrame([(1, 0, 1.0), (1, 0, 1.0)], "role_id int, slot int, weight double")
    with pytest.raises(ValueError, match="no weights"):
        load_bank(roles, weights)
    bank = load_bank(roles.where("role_id = 1"), weights)
    assert bank[0].weights == tuple([1.0] + [0.0] * 19)


def test_model_bank_is_in_list_order_and_complete(spark, sf0001, scratch):
    import os

    from termfit.plans.scoring import load_model_bank

    rows = load_model_bank(spark, sf0001).collect()
    assert [r["list_order"] for r in rows] == list(range(9))
    os.symlink(f"{sf0001}/roles.parquet", f"{scratch}/roles.parquet")
    weights = spark.read.parquet(f"{sf0001}/role_weights.parquet")
    weights.where("not (role_id = 104 and slot = 3)").write.parquet(f"{scratch}/role_weights.parquet")
    with pytest.raises(Exception, match="missing or incomplete"):
        load_model_bank(spark, scratch).select("role_name").count()
