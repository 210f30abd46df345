"""Saving and loading keyword-presence models.

A saved model is one Parquet table in its own folder: one row per keyword
slot ``(slot, term, weight)`` plus a row with slot -1 holding the intercept,
and on every row the model's id, name, list position and the JSON settings of
the tokenizer it expects.  Saving never replaces an existing folder unless
``overwrite`` is set.  A manifest table maps model names to their folders, so
paths never have to be derived from names (which may hold quotes).
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termfit.layout import broadcast_if_small, write_table
from termfit.sources.roles import RoleModel

MODEL_SCHEMA = (
    "role_id int, name string, list_order int, slot int, term string, weight double, settings string"
)


TABLE_SCHEMA = (
    "role_id int, name string, list_order int, keywords array<string>, weights array<double>, intercept double"
)


def slot_rows(models: DataFrame, *keep: str | Column) -> DataFrame:
    """``keep`` and ``slot, term, weight``: a model's slots from 0, and its intercept at slot -1."""
    intercept = F.struct(F.lit(-1).alias("slot"), F.lit(None).cast("string").alias("term"), F.col("intercept").alias("weight"))
    slots = F.transform("weights", lambda w, i: F.struct(i.alias("slot"), F.get("keywords", i).alias("term"), w.alias("weight")))
    return models.select(*keep, F.inline(F.concat(F.array(intercept), slots)))


def save_model_table(models: DataFrame, root: str, settings: dict, overwrite: bool = False) -> DataFrame:
    """Save a table of models (``TABLE_SCHEMA``), each in its own folder, and write a manifest.

    The folders are ``root/models/role_id=<id>``; their names never come from model names.
    Returns the manifest ``(role_id, name, list_order, path)``.
    """
    meta = F.lit(json.dumps(settings, ensure_ascii=False, sort_keys=True)).alias("settings")
    rows = slot_rows(models, "role_id", "name", "list_order", meta)
    rows.repartition("role_id").write.partitionBy("role_id").mode("overwrite" if overwrite else "errorifexists").parquet(f"{root}/models")
    path = F.concat(F.lit(f"{root}/models/role_id="), F.col("role_id")).alias("path")
    return write_table(models.select("role_id", "name", "list_order", path).coalesce(1), f"{root}/manifest", overwrite)


def save_models(
    spark: SparkSession,
    models: list[RoleModel],
    root: str,
    settings: dict,
    overwrite: bool = False,
) -> DataFrame:
    """Save a few models, see :func:`save_model_table`."""
    rows = [(m.role_id, m.name, m.list_order, list(m.keywords), list(map(float, m.weights)), float(m.intercept)) for m in models]
    return save_model_table(spark.createDataFrame(rows, TABLE_SCHEMA), root, settings, overwrite)


def _model_from_rows(rows, path: str) -> RoleModel:
    rows = sorted(rows, key=lambda r: r["slot"])
    head = rows[0]
    slots = [r for r in rows if r["slot"] >= 0]
    intercepts = [r["weight"] for r in rows if r["slot"] == -1]
    if len(intercepts) != 1:
        raise ValueError(f"saved model at {path} has no single intercept row")
    keywords = [r["term"] for r in slots]
    while keywords and keywords[-1] is None:
        keywords.pop()
    return RoleModel(
        role_id=head["role_id"],
        name=head["name"],
        list_order=head["list_order"],
        model_dir=path,
        keywords=tuple(k if k is not None else "" for k in keywords),
        weights=tuple(r["weight"] for r in slots),
        intercept=intercepts[0],
    )


def read_model_table(spark: SparkSession, manifest_path: str) -> DataFrame:
    """``role_id, name, slot, term, weight`` of every model that a manifest lists.

    A listed model whose folder is missing is an error that names it.
    """
    entries = spark.read.parquet(manifest_path)
    folders = [r[0] for r in entries.select(F.regexp_replace("path", "/[^/]*$", "")).distinct().collect()]
    schema = f"{MODEL_SCHEMA.replace('role_id int, ', '')}, role_id int"
    tables = [
        spark.read.schema(schema).parquet(f).withColumn("path", F.concat(F.lit(f"{f}/role_id="), F.col("role_id")))
        for f in folders
    ]
    if not tables:
        return spark.createDataFrame([], MODEL_SCHEMA).select("role_id", "name", "slot", "term", "weight")
    rows = reduce(DataFrame.unionByName, tables)
    absent = entries.join(rows.where("slot = -1"), "path", "left_anti").first()
    if absent:
        raise FileNotFoundError(f"model {absent['name']!r} listed at {absent['path']} is missing")
    return rows.join(broadcast_if_small(entries.select("path")), "path").select("role_id", "name", "slot", "term", "weight")


def load_models(spark: SparkSession, manifest_path: str) -> list[RoleModel]:
    """Load every model named in a manifest, in list order, with one read.

    A manifest entry whose folder is missing or holds no model is an error
    that names the model.
    """
    entries = spark.read.parquet(manifest_path).orderBy(
        F.col("list_order").asc_nulls_last(), "role_id"
    ).collect()
    if not entries:
        return []
    paths = [e["path"] for e in entries]
    base = paths[0].rsplit("/", 1)[0]
    try:
        rows = spark.read.option("basePath", base).parquet(*paths).collect()
    except Exception as err:
        raise FileNotFoundError(f"a model listed in {manifest_path} cannot be read: {err}") from err
    by_id: dict[int, list] = {}
    for r in rows:
        by_id.setdefault(r["role_id"], []).append(r)
    models = []
    for e in entries:
        if e["role_id"] not in by_id:
            raise FileNotFoundError(f"model {e['name']!r} listed at {e['path']} is missing")
        models.append(_model_from_rows(by_id[e["role_id"]], e["path"]))
    return models


def settings_of(spark: SparkSession, path: str) -> dict:
    """The tokenizer settings stored with a saved model."""
    row = spark.read.parquet(path).select("settings").first()
    return json.loads(row["settings"])
