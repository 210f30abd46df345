"""Scoring text with linear keyword-presence models.

The models of a bank travel in the query itself: the keyword hits of a row are
found with one hash-based ``array_intersect`` against all keywords of the bank,
and each presence bit is a lookup in that short hit list.  Scoring is then a
single projection: no join, no shuffle and no Python.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termfit.sources.roles import SLOTS, RoleModel


def _lit_array(words) -> Column:
    return F.from_json(F.lit(json.dumps(list(words))), "array<string>")


def keyword_hits(tokens: str | Column, models: list[RoleModel]) -> Column:
    """The distinct tokens that are a keyword of some model in the bank."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    words = sorted({w for m in models for w in m.keywords if w})
    return F.array_intersect(F.coalesce(t, F.array().cast("array<string>")), _lit_array(words))


def presence_bits(hits: str | Column, keywords, k: int = SLOTS) -> list[Column]:
    """``k`` integer bits: 1 when keyword ``i`` is among ``hits``.

    Slots beyond the keyword list, and empty keywords, are 0.
    """
    h = F.col(hits) if isinstance(hits, str) else hits
    bits = []
    for i in range(k):
        if i < len(keywords) and keywords[i]:
            bits.append(F.array_contains(h, F.lit(keywords[i])).cast("int"))
        else:
            bits.append(F.lit(0))
    return bits


def margin_of(bits: list[Column], model: RoleModel) -> Column:
    """``intercept + sum(weight_i * bit_i)``, added in slot order."""
    m = F.lit(model.intercept)
    for bit, w in zip(bits, model.weights):
        m = m + F.lit(w) * bit
    return m


def probability_of(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def prediction_of(margin: Column) -> Column:
    """1 when the margin is strictly positive; a margin of 0 predicts 0."""
    return (margin > 0).cast("int")


def score_one(df: DataFrame, model: RoleModel, tokens: str = "tokens", keep=("resume_id",)) -> DataFrame:
    """``keep + (features, margin, probability, prediction)`` for one model."""
    hits = df.select(*keep, keyword_hits(tokens, [model]).alias("_hits"))
    bits = presence_bits("_hits", model.keywords)
    scored = hits.select(*keep, F.array(*bits).alias("features"))
    # Named once, the features are not computed for every slot again where Spark filters by the margin.
    weights = [*model.weights, *[0.0] * SLOTS][:SLOTS]
    parts = F.zip_with("features", F.array(*[F.lit(float(w)) for w in weights]), lambda bit, weight: weight * bit)
    margin = F.aggregate(parts, F.lit(float(model.intercept)), lambda total, part: total + part)
    return scored.select(
        *keep,
        "features",
        margin.alias("margin"),
    ).select(
        *keep,
        "features",
        "margin",
        probability_of(F.col("margin")).alias("probability"),
        prediction_of(F.col("margin")).alias("prediction"),
    )


def bank_margins(hits: str | Column, models: list[RoleModel]) -> list[Column]:
    """The margin of every model, in bank order."""
    return [margin_of(presence_bits(hits, m.keywords), m) for m in models]


def score_bank(df: DataFrame, models: list[RoleModel], tokens: str = "tokens", keep=("resume_id",)) -> DataFrame:
    """One row per input row and model: ``keep + (role_id, margin, probability, prediction)``."""
    hits = df.select(*keep, keyword_hits(tokens, models).alias("_hits"))
    entries = [
        F.struct(F.lit(m.role_id).alias("role_id"), mg.alias("margin"))
        for m, mg in zip(models, bank_margins("_hits", models))
    ]
    return hits.select(*keep, F.inline(F.array(*entries))).select(
        *keep,
        "role_id",
        "margin",
        probability_of(F.col("margin")).alias("probability"),
        prediction_of(F.col("margin")).alias("prediction"),
    )


def _bank_column(models: list[RoleModel]) -> Column:
    """The models as one constant, whose size in the plan does not grow with their number."""
    rows = [{"name": m.name, "keywords": m.keywords, "weights": m.weights, "intercept": m.intercept} for m in models]
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<name:string,keywords:array<string>,weights:array<double>,intercept:double>>")


def match_bank(df: DataFrame, models: list[RoleModel], tokens: str = "tokens", keep=("resume_id",)) -> DataFrame:
    """``keep + categories``: names of every model predicting 1, in bank order.

    The decisions are independent (not an argmax): any number may match, and
    a row matching none keeps an empty array.  Weights are added in slot order.
    """

    bank = _bank_column(models)

    def accepted(hits: Column) -> Column:
        weight_of = lambda word, weight: F.when(F.array_contains(hits, word), weight).otherwise(0.0)

        def accepts(model: Column) -> Column:
            found = F.zip_with(model["keywords"], model["weights"], weight_of)
            return F.aggregate(found, model["intercept"], lambda margin, weight: margin + weight) > 0

        return F.transform(F.filter(bank, accepts), lambda m: m["name"])

    # As the element of an array the hits are found once for a row, not once for a keyword.
    names = F.get(F.transform(F.array(keyword_hits(tokens, models)), accepted), F.lit(0))
    return df.select(*keep, names.alias("categories"))


def keyword_hit_lists(df: DataFrame, models: list[RoleModel], tokens: str = "tokens", keep=("resume_id",)) -> DataFrame:
    """One row per input row and model: the model's keywords found, in slot order."""
    hits = df.select(*keep, keyword_hits(tokens, models).alias("_hits"))
    entries = [
        F.struct(
            F.lit(m.role_id).alias("role_id"),
            F.array_distinct(
                F.filter(_lit_array([w for w in m.keywords if w]), lambda w: F.array_contains(F.col("_hits"), w))
            ).alias("hits"),
        )
        for m in models
    ]
    return hits.select(*keep, F.inline(F.array(*entries))).select(
        *keep, "role_id", "hits", F.size("hits").alias("n_hits")
    )
