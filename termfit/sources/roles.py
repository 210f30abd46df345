"""Served role models: keyword literals, slot weights and intercepts.

A role model is a linear model over keyword-presence bits: bit ``i`` is 1
when the role's keyword ``i`` occurs among a text's tokens, and the margin is
``intercept + sum(weight_i * bit_i)``.  The ``roles`` table holds each model's
name, list position, storage path, keyword literal and intercept, and
``role_weights`` its weight per slot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termfit.functions.text import parse_keyword_list

# Keyword slots per model.
SLOTS = 20


@dataclass(frozen=True)
class RoleModel:
    """One linear keyword-presence model."""

    role_id: int
    name: str
    list_order: int | None
    model_dir: str | None
    keywords: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float


def role_keywords(roles: DataFrame) -> DataFrame:
    """``(role_id, slot, keyword)``: each role's parsed keyword list."""
    return roles.select(
        "role_id", F.posexplode(parse_keyword_list("keyword_literal")).alias("slot", "keyword")
    ).select("role_id", F.col("slot").cast("int").alias("slot"), "keyword")


def role_weight_table(weights: DataFrame) -> DataFrame:
    """``(role_id, slot, weight)`` with repeated rows removed."""
    return weights.select("role_id", "slot", "weight").dropDuplicates(["role_id", "slot"])


def model_table(roles: DataFrame, weights: DataFrame, slots: int = SLOTS) -> DataFrame:
    """One row per role with its keywords and the ``slots`` weights in slot order.

    ``(role_id, role_name, list_order, model_dir, keywords, weights,
    intercept, n_weights)``; a slot without a weight row gets 0 and
    ``n_weights`` counts the slots that had one.
    """
    w = role_weight_table(weights).groupBy("role_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "weight"))).alias("_w"),
        F.count(F.lit(1)).alias("n_weights"),
    )
    ordered = F.transform(
        F.sequence(F.lit(0), F.lit(slots - 1)),
        lambda i: F.coalesce(F.element_at(F.col("_w"), i), F.lit(0.0)),
    )
    return roles.join(w, "role_id", "left").select(
        "role_id",
        "role_name",
        "list_order",
        "model_dir",
        parse_keyword_list("keyword_literal").alias("keywords"),
        F.when(F.col("_w").isNull(), F.lit(None)).otherwise(ordered).alias("weights"),
        "intercept",
        F.coalesce("n_weights", F.lit(0)).alias("n_weights"),
    )


def load_bank(
    roles: DataFrame,
    weights: DataFrame,
    slots: int = SLOTS,
) -> list[RoleModel]:
    """The model bank, read once per run; a model takes about 1 KB.

    Models are returned in list order (models without one last, by id).  A
    model with no weights at all is an error.
    """
    rows = model_table(roles, weights, slots).collect()
    missing = [r["role_id"] for r in rows if r["weights"] is None]
    if missing:
        raise ValueError(f"no weights stored for models {sorted(missing)}")
    models = [
        RoleModel(
            role_id=r["role_id"],
            name=r["role_name"],
            list_order=r["list_order"],
            model_dir=r["model_dir"],
            keywords=tuple(r["keywords"] or ()),
            weights=tuple(float(x) for x in r["weights"]),
            intercept=float(r["intercept"]),
        )
        for r in rows
    ]
    return sorted(models, key=lambda m: (m.list_order is None, m.list_order or 0, m.role_id))
