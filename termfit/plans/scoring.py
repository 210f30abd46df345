"""Jobs that score text with the served role models.

The served bank holds one single-role model (the product-manager role) and
nine category models with a list position.  Models are read once per run from
``roles`` and ``role_weights``, or from the manifest of a training job, and
travel in the query, so scoring is one projection over the text table.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termfit.layout import read_table, run_dir
from termfit.operators import score
from termfit.operators.sampling import flag_target, split_of
from termfit.plans.common import (
    ROLE_ID,
    TARGET_TITLE,
    cleaned_postings,
    counted_postings,
    different_tokens,
    load_lexicon,
    resume_tokens,
    standard_tokens,
    tokenized_postings,
)
from termfit.plans.postings import categorize
from termfit.sources import models as store
from termfit.sources.roles import (
    SLOTS,
    RoleModel,
    load_bank,
    model_table,
    role_keywords,
    role_weight_table,
)


def served_bank(spark: SparkSession, data_dir: str) -> list[RoleModel]:
    """Every served model, in list order, the single role last."""
    return load_bank(read_table(spark, data_dir, "roles"), read_table(spark, data_dir, "role_weights"))


def single_role(spark: SparkSession, data_dir: str, manifest: str | None = None, role_id: int = ROLE_ID) -> RoleModel:
    """One model: a saved one when a ``manifest`` is given, else a served one, read alone."""
    if manifest:
        found = [m for m in store.load_models(spark, manifest) if m.role_id == role_id]
    else:
        role = read_table(spark, data_dir, "roles").where(F.col("role_id") == role_id)
        found = load_bank(role, read_table(spark, data_dir, "role_weights"))
    if not found:
        raise ValueError(f"role {role_id} is not in the model bank")
    return found[0]


def category_models(spark: SparkSession, data_dir: str, manifest: str | None = None) -> list[RoleModel]:
    """The models with a list position, in list order: those saved under ``manifest``, else the served ones."""
    if manifest:
        return category_bank(store.load_models(spark, manifest))
    listed = read_table(spark, data_dir, "roles").where(F.col("list_order").isNotNull())
    return load_bank(listed, read_table(spark, data_dir, "role_weights"))


def category_bank(bank: list[RoleModel]) -> list[RoleModel]:
    """The models that have a list position, in list order."""
    return [m for m in bank if m.list_order is not None]


# --- model tables -------------------------------------------------------------


def parse_keyword_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each role's served keywords, one row per slot: ``(role_id, slot, keyword)``."""
    return role_keywords(read_table(spark, data_dir, "roles"))


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each role model's weight per keyword slot, with its intercept."""
    roles = read_table(spark, data_dir, "roles")
    weights = role_weight_table(read_table(spark, data_dir, "role_weights"))
    terms = role_keywords(roles).withColumnRenamed("keyword", "term")
    return (
        weights.join(roles.select("role_id", "role_name", "intercept"), "role_id")
        .join(terms, ["role_id", "slot"], "left")
        .select("role_id", "role_name", "slot", "term", "weight", "intercept")
    )


def load_model_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine category models named in the manifest, in list order.

    ``(list_order, role_name, model_dir, keywords, weights, intercept)``.  A
    listed model without all of its weights fails the job with its name.
    """
    table = model_table(read_table(spark, data_dir, "roles"), read_table(spark, data_dir, "role_weights"))
    # A filter is evaluated whatever columns are read afterwards.
    missing = F.raise_error(F.concat(F.lit("model missing or incomplete for listed category "), F.col("role_name")))
    complete = F.when(F.col("n_weights") < SLOTS, missing.cast("boolean")).otherwise(F.lit(True))
    return (
        table.where(F.col("list_order").isNotNull())
        .where(complete)
        .select("list_order", "role_name", "model_dir", "keywords", "weights", "intercept")
        .orderBy("list_order", "role_name")
    )


# --- résumés ------------------------------------------------------------------


def score_role_fit(spark: SparkSession, data_dir: str, manifest: str | None = None, role_id: int = ROLE_ID) -> DataFrame:
    """Every résumé scored against one role: bits, margin, probability, fit decision.

    With the ``manifest`` of models that a training job saved, ``role_id`` is one of them.
    """
    model = single_role(spark, data_dir, manifest, role_id)
    rows = resume_tokens(spark, data_dir, load_lexicon(spark, data_dir))
    return score.score_one(rows, model)


def accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The résumés the single-role model accepts: ``(resume_id, margin)``."""
    return score_role_fit(spark, data_dir).where(F.col("prediction") == 1).select("resume_id", "margin")


def fixed_keyword_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every résumé's 20 presence values against the single role's keywords."""
    scored = score_role_fit(spark, data_dir)
    return scored.select("resume_id", F.col("features").cast("array<double>").alias("features"))


def to_dense_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The presence values as dense ML vectors, shown read back as arrays."""
    vectors = fixed_keyword_presence(spark, data_dir).select(
        "resume_id", array_to_vector("features").alias("vector")
    )
    return vectors.select("resume_id", vector_to_array("vector").alias("values"))


def match_categories(spark: SparkSession, data_dir: str, manifest: str | None = None) -> DataFrame:
    """Every category each résumé fits, in list order: ``(resume_id, categories)``.

    With the ``manifest`` of models that a training job saved, those are the categories.
    """
    bank = category_models(spark, data_dir, manifest)
    return score.match_bank(resume_tokens(spark, data_dir, load_lexicon(spark, data_dir)), bank)


def role_keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every résumé and role, the role's keywords the résumé contains."""
    bank = served_bank(spark, data_dir)
    rows = resume_tokens(spark, data_dir, load_lexicon(spark, data_dir))
    return score.keyword_hit_lists(rows, bank)


def save_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every role model with its keywords, reload them and score every résumé.

    ``(resume_id, role_id, margin, prediction)`` from the reloaded models.
    """
    lex = load_lexicon(spark, data_dir)
    root = run_dir(spark, "role-models")
    store.save_models(spark, served_bank(spark, data_dir), root, lex.settings())
    reloaded = store.load_models(spark, f"{root}/manifest")
    rows = resume_tokens(spark, data_dir, lex)
    return score.score_bank(rows, reloaded).select("resume_id", "role_id", "margin", "prediction")


def texts_frame(spark: SparkSession, texts: list[str]) -> DataFrame:
    """A few request texts as ``(resume_id, text)`` rows, numbered from 0."""
    return spark.createDataFrame(list(enumerate(texts)), "resume_id long, text string")


def match_texts(spark: SparkSession, data_dir: str, texts: list[str]) -> DataFrame:
    """Categories of a handful of texts (for example one request), in list order."""
    lex = load_lexicon(spark, data_dir)
    rows = texts_frame(spark, texts).withColumn("tokens", standard_tokens(lex, F.coalesce("text", F.lit(""))))
    return score.match_bank(rows, category_models(spark, data_dir))


def role_fit_texts(spark: SparkSession, data_dir: str, texts: list[str]) -> DataFrame:
    """The single-role decision for a handful of texts, as :func:`score_role_fit` gives it."""
    lex = load_lexicon(spark, data_dir)
    rows = texts_frame(spark, texts).withColumn("tokens", standard_tokens(lex, F.coalesce("text", F.lit(""))))
    return score.score_one(rows, single_role(spark, data_dir))


# --- postings -----------------------------------------------------------------


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned posting scored by every served model."""
    bank = served_bank(spark, data_dir)
    rows = tokenized_postings(spark, data_dir, load_lexicon(spark, data_dir))
    return score.score_bank(rows, bank, keep=("posting_id",))


def _test_postings_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    model = single_role(spark, data_dir)
    rows = cleaned_postings(spark, data_dir).where(split_of("posting_id") == "test")
    rows = rows.withColumn("tokens", different_tokens(load_lexicon(spark, data_dir), "text"))
    rows = rows.withColumn("flag", flag_target("label", TARGET_TITLE))
    return score.score_one(rows, model, keep=("posting_id", "label", "flag"))


def evaluate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrong and total predictions of the single-role model on test postings."""
    scored = _test_postings_scored(spark, data_dir)
    return scored.agg(
        F.count_if(F.col("prediction") != F.col("flag")).alias("errors"),
        F.count(F.lit(1)).alias("total"),
    )


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test postings the single-role model gets wrong, for error review."""
    scored = _test_postings_scored(spark, data_dir)
    return scored.where(F.col("prediction") != F.col("flag")).select("posting_id", "label", "flag", "prediction")


def evaluate_model_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors, hits and false alarms of each category model on test postings.

    One pass over the test rows computes all nine decisions and one global
    aggregate counts them; the result has one row per category.
    """
    bank = category_models(spark, data_dir)
    rows = counted_postings(spark, data_dir, load_lexicon(spark, data_dir)).withColumn("tokens", F.col("words.term"))
    rows = categorize(rows, read_table(spark, data_dir, "title_categories"))
    rows = rows.where(split_of("posting_id") == "test")
    hits = rows.select("category", score.keyword_hits("tokens", bank).alias("_hits"))
    margins = score.bank_margins("_hits", bank)
    aggs = []
    for i, (m, mg) in enumerate(zip(bank, margins)):
        flag = F.coalesce(F.col("category") == F.lit(m.name), F.lit(False))
        pred = mg > 0
        aggs += [
            F.count_if(flag != pred).alias(f"e{i}"),
            F.count_if(flag & pred).alias(f"t{i}"),
            F.count_if(~flag & pred).alias(f"f{i}"),
        ]
    counts = hits.agg(F.count(F.lit(1)).alias("total"), *aggs)
    entries = [
        F.struct(
            F.lit(m.name).alias("role_name"),
            F.col("total"),
            F.col(f"e{i}").alias("errors"),
            F.col(f"t{i}").alias("true_pos"),
            F.col(f"f{i}").alias("false_pos"),
        )
        for i, m in enumerate(bank)
    ]
    return counts.select(F.inline(F.array(*entries)))
