"""Training jobs: one-vs-rest example sets, per-class models and hold-out checks.

The job-title jobs mine keyword profiles per title, encode postings as
keyword-presence bits, draw balanced reproducible negatives for each target
title and fit one elastic-net logistic model per target.  The corpus jobs do
the same with languages or a quality label of the shared documents, and the
category job trains token-to-prediction pipelines for the nine categories.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termfit.functions.segment import Lexicon
from termfit.functions.text import unit_hash
from termfit.layout import exists, number_rows, read_table, run_dir, spread, write_table
from termfit.operators import features as feat
from termfit.operators import keywords as kw
from termfit.operators import train
from termfit.operators.sampling import expand_copies, split_of, take_in_hash_order, uniform_count
from termfit.plans.common import TARGET_TITLE, cleaned_postings, counted_postings, load_lexicon, standard_tokens, tokenized_postings
from termfit.plans.postings import categorize
from termfit.sources import models as store
from termfit.sources.documents import tokenized

# Rows a title needs, strictly more than, to get a classifier.
MIN_SUPPORT = 100


# --- shared inputs ----------------------------------------------------------------


def _tokenized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(posting_id, label, words, tokens)`` of cleaned postings, split once.

    See :func:`write_words`.
    """
    return write_words(counted_postings(spark, data_dir, load_lexicon(spark, data_dir)).select("posting_id", "label", "words"))


def write_words(rows: DataFrame) -> DataFrame:
    """Write counted rows to the shared folder, and add ``tokens``: the different ones of each row.

    Parquet keeps a repeated word as a small number, and later steps read only the columns they use.
    """
    written = write_table(rows, run_dir(rows.sparkSession, "words"))
    return written.withColumn("tokens", F.col("words.term"))


def _profiles(rows: DataFrame, label: str = "label", vocab_size=kw.VOCAB_SIZE, min_df=kw.MIN_DF, k=kw.TOP_K) -> DataFrame:
    """``(label, keywords, scores)`` keyword profiles of the classes in ``rows``.

    Checkpointed: the profiles (at most ``k`` words per class) are read by the
    eligibility count, the target lookup and the example join.
    """
    counts = kw.class_word_counts(rows, label) if "words" in rows.columns else kw.class_term_counts(rows, label)
    mined = kw.mine_keywords(counts=counts.checkpoint(), vocab_size=vocab_size, min_df=min_df, k=k)
    return kw.collect_keywords(mined.ranked, label).checkpoint()


def _eligible(rows: DataFrame, profiles: DataFrame, min_support: int, label: str = "label") -> DataFrame:
    """``target``: the classes with a profile and strictly more than ``min_support`` rows."""
    attached = rows.select(label).join(profiles.select(label), label)
    return feat.eligible_classes(attached, min_support, label).select(F.col(label).alias("target")).checkpoint()


def _keywords_of(profiles: DataFrame, target: str) -> list[str]:
    """The keywords of one class, none if it has no profile."""
    found = profiles.where(F.col("label") == target).select("keywords").first()
    return list(found["keywords"]) if found else []


# --- postings: features -----------------------------------------------------------


def attach_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting with its own title's keyword profile: ``(posting_id, label, keywords)``."""
    rows = _tokenized_rows(spark, data_dir)
    return feat.attach_keywords(rows, _profiles(rows)).select("posting_id", "label", "keywords")


def keyword_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting's 20 presence bits against its own title's keywords."""
    rows = _tokenized_rows(spark, data_dir)
    return feat.keyword_presence(rows, _profiles(rows), "posting_id")


def target_keyword_presence(spark: SparkSession, data_dir: str, target: str = TARGET_TITLE) -> DataFrame:
    """Every posting's 20 presence bits against one target title's keywords."""
    rows = _tokenized_rows(spark, data_dir)
    keywords = _keywords_of(_profiles(rows), target)
    return rows.select(
        "posting_id", "label", feat.presence("tokens", feat.literal_keywords(keywords)).alias("features")
    )


def eligible_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles with a keyword profile and more than 100 postings: ``(label, n)``."""
    rows = _tokenized_rows(spark, data_dir)
    attached = rows.select("label").join(_profiles(rows).select("label"), "label")
    return feat.eligible_classes(attached, MIN_SUPPORT)


# --- postings: sampling -------------------------------------------------------------


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 70/30 split of cleaned postings by posting-id hash: ``(posting_id, split)``."""
    return cleaned_postings(spark, data_dir).select("posting_id", split_of("posting_id").alias("split"))


def _negatives(spark: SparkSession, data_dir: str, target: str, uniform: bool) -> DataFrame:
    rows = cleaned_postings(spark, data_dir).select("posting_id", "label")
    keys = rows.groupBy("posting_id", "label").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    n = keys.where(F.col("label") == target).agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    need = uniform_count(target, n) if uniform else n
    targets = spark.createDataFrame([(target, need)], "target string, need long")
    chosen = take_in_hash_order(keys, targets, "posting_id")
    return expand_copies(chosen.select("posting_id", "label", "take"))


def sample_negatives(spark: SparkSession, data_dir: str, target: str = TARGET_TITLE) -> DataFrame:
    """As many non-target postings as the target has, in reproducible hash order."""
    return _negatives(spark, data_dir, target, uniform=False)


def sample_negatives_uniform(spark: SparkSession, data_dir: str, target: str = TARGET_TITLE) -> DataFrame:
    """Non-target postings of a reproducible random count between 1 and the positive count."""
    return _negatives(spark, data_dir, target, uniform=True)


def union_examples(spark: SparkSession, data_dir: str, target: str = TARGET_TITLE) -> DataFrame:
    """The target's positives and its sampled negatives: ``(posting_id, flag, features)``."""
    rows = _tokenized_rows(spark, data_dir)
    examples = feat.one_vs_rest_examples(rows, _profiles(rows), [target], "posting_id")
    return examples.select("posting_id", "flag", "features")


def build_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest example sets of every eligible title at once.

    ``(target, posting_id, flag, features, split)``: positives, balanced
    negatives, bits against the target's keywords and the id's split.
    """
    rows = _tokenized_rows(spark, data_dir)
    profiles = _profiles(rows)
    targets = _eligible(rows, profiles, MIN_SUPPORT)
    return feat.one_vs_rest_examples(rows, profiles, targets, "posting_id")


# --- fitting ---------------------------------------------------------------------------


def _fit_all(spark: SparkSession, examples: DataFrame, profiles: DataFrame, name: str, expected: list[str] | None = None) -> DataFrame:
    """Fit a model for every target of ``examples``, which come with ``take`` (not expanded).

    Returns ``(target, keywords)`` and the columns of ``train.FIT_SCHEMA``.  Targets of which
    the training rows have a single flag value, or in ``expected`` but without any, are an error.
    """
    folder = run_dir(spark, name)
    patterns = write_table(train.count_patterns(examples, "split"), f"{folder}/patterns")
    train.check_two_classes(patterns.where(F.col("split") == "train"), expected=expected)
    models = write_table(train.fit_targets(patterns), f"{folder}/models")
    return models.join(profiles.select(F.col("label").alias("target"), "keywords"), "target", "left")


def _target_examples(spark: SparkSession, data_dir: str, target: str) -> tuple[DataFrame, DataFrame]:
    """The examples of one title, not expanded, and the profiles of all."""
    rows = _tokenized_rows(spark, data_dir)
    profiles = _profiles(rows)
    return feat.one_vs_rest_examples(rows, profiles, [target], "posting_id", expand=False), profiles


def fit_classifier(spark: SparkSession, data_dir: str, target: str = TARGET_TITLE) -> DataFrame:
    """One elastic-net logistic model for the target title: ``(slot, term, weight)``.

    Slot -1 holds the intercept.
    """
    examples, profiles = _target_examples(spark, data_dir, target)
    return store.slot_rows(_fit_all(spark, examples, profiles, "classifier", [target]))


def tune_role_model(
    spark: SparkSession,
    data_dir: str,
    target: str = TARGET_TITLE,
    regs: tuple[float, ...] = (0.01, 0.1, 0.3),
    mixes: tuple[float, ...] = (0.0, 0.01, 0.5),
    folds: int = 3,
) -> DataFrame:
    """The title's model under every penalty, by cross-validation on its training examples.

    ``(reg, mix, log_loss, chosen)`` for each strength and L1 share of the penalty.  A posting's
    fold comes from a hash of its id, so its copies are always held out together.
    """
    examples, _ = _target_examples(spark, data_dir, target)
    fold = (unit_hash("fold", "posting_id") % folds).cast("int").alias("fold")
    patterns = train.count_patterns(examples.where(F.col("split") == "train"), fold)
    patterns = write_table(patterns, run_dir(spark, "tuning"))
    train.check_two_classes(patterns, expected=[target])
    return train.cross_validate(patterns, list(regs), list(mixes))


def _fit_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _tokenized_rows(spark, data_dir)
    profiles = _profiles(rows)
    targets = _eligible(rows, profiles, MIN_SUPPORT)
    examples = feat.one_vs_rest_examples(rows, profiles, targets, "posting_id", expand=False)
    return _fit_all(spark, examples, profiles, "per-class")


def fit_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per eligible title: ``(target, slot, term, weight)``, slot -1 the intercept."""
    return store.slot_rows(_fit_per_title(spark, data_dir), "target")


def objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training objective at every solver iteration of each title's model."""
    return _fit_per_title(spark, data_dir).select("target", F.posexplode("objective").alias("iteration", "objective"))


def train_titles(
    rows: DataFrame, root: str, settings: dict, overwrite: bool = False, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Train and save one model for every title with enough of ``rows`` (``posting_id, label, tokens``).

    Rows may come with counted ``words`` as well, see :func:`write_words`.

    Keywords are mined on training-split rows only, so test rows do not leak into the features.
    Every model is saved with its keywords in slot order under its own folder of ``root``, listed
    in the manifest ``root/manifest`` together with the tokenizer ``settings``.  Returns the
    fitted models, see :func:`_fit_all`.
    """
    spark = rows.sparkSession
    if not overwrite and exists(spark, f"{root}/models"):
        raise FileExistsError(f"{root} already holds models")
    profiles = _profiles(rows.where(split_of("posting_id") == "train"))
    targets = _eligible(rows, profiles, min_support)
    examples = feat.one_vs_rest_examples(rows, profiles, targets, "posting_id", expand=False)
    models = number_rows(_fit_all(spark, examples, profiles, "role-classifiers"), "role_id", [F.col("target")])
    table = models.select("role_id", F.col("target").alias("name"), F.col("role_id").alias("list_order"), "keywords", "weights", "intercept")
    store.save_model_table(table, root, dict(settings, drop_leading=1, k=feat.K), overwrite)
    return models


def train_role_classifiers(
    spark: SparkSession, data_dir: str, model_root: str | None = None, overwrite: bool = False
) -> DataFrame:
    """From raw postings to one saved model per eligible title, with hold-out errors.

    See :func:`train_titles`; models go to ``model_root``, a fresh folder under the shared
    folder by default, and an existing model folder is refused unless ``overwrite`` is set.
    ``(label, n_train, n_test, errors, accuracy)``.
    """
    lex = load_lexicon(spark, data_dir)
    rows = write_words(counted_postings(spark, data_dir, lex).select("posting_id", "label", "words"))
    models = train_titles(rows, model_root or run_dir(spark, "role-models"), lex.settings(), overwrite)
    accuracy = F.lit(1.0) - F.try_divide(F.col("errors"), F.col("n_test"))
    return models.select(F.col("target").alias("label"), "n_train", "n_test", "errors", accuracy.alias("accuracy"))


# --- corpus ------------------------------------------------------------------------------


def fit_lang_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyword-presence model per language with more than 10 documents.

    ``(lang, n_train, n_test, errors)`` on each language's hold-out examples.
    """
    docs = read_table(spark, data_dir, "documents").where(F.col("lang").isNotNull())
    docs = tokenized(docs.select("doc_id", F.col("lang").alias("label"), "text"))
    docs = docs.select("doc_id", "label", "tokens").checkpoint()
    profiles = _profiles(docs, vocab_size=400, min_df=1, k=20)
    targets = _eligible(docs, profiles, 10)
    examples = feat.one_vs_rest_examples(docs, profiles, targets, "doc_id", expand=False)
    models = _fit_all(spark, examples, profiles, "lang-classifiers")
    return models.select(F.col("target").alias("lang"), "n_train", "n_test", "errors")


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyword-presence model predicting the binary quality label of documents.

    ``(n_train, n_test, errors)`` on the hold-out examples.
    """
    labels = read_table(spark, data_dir, "labels").where(F.col("quality").isNotNull())
    labels = labels.select("doc_id", F.col("quality").cast("string").alias("label"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id")
    docs = tokenized(docs).select("doc_id", "label", "tokens").checkpoint()
    profiles = _profiles(docs, vocab_size=400, min_df=1, k=20)
    examples = feat.one_vs_rest_examples(docs, profiles, ["1"], "doc_id", expand=False)
    models = _fit_all(spark, examples, profiles, "quality-classifier", ["1"])
    return models.select("n_train", "n_test", "errors")


# --- categories ------------------------------------------------------------------------


def _token_lists(spark: SparkSession, data_dir: str, lexicon: Lexicon) -> DataFrame:
    """``(posting_id, label, tokens)`` of cleaned postings, written once with all tokens in order."""
    rows = tokenized_postings(spark, data_dir, lexicon).select("posting_id", "label", "tokens")
    return write_table(rows, run_dir(spark, "tokens"))


# Category pipeline settings: vocabulary size and minimum document frequency
# of the count stage, and the classifier's regularization and iterations.
CATEGORY_VOCAB = 4096
CATEGORY_MIN_DF = 2.0
CATEGORY_REG = 0.001
CATEGORY_ITER = 100


def train_category_pipelines(
    spark: SparkSession, data_dir: str, root: str, overwrite: bool = False, rows: DataFrame | None = None
) -> tuple[str, DataFrame]:
    """Train, save and test nine token-to-prediction category pipelines under ``root``.

    The categories and their order are those that ``roles`` lists. Postings get theirs from
    the curated title map (exact title); each category's model is a count-vectorizer, IDF and logistic-regression
    pipeline fitted on training rows only.  The count and IDF stages are
    fitted once and shared; each pipeline is saved with its tokenizer
    settings under a folder named by list position, and a manifest maps
    categories to folders.  Returns the manifest path and the hold-out
    report ``(category, n_train, n_test, errors)``.  ``rows`` are the postings as
    :func:`_token_lists` gives them, if they have been split already.
    """
    lex = load_lexicon(spark, data_dir)
    rows = _token_lists(spark, data_dir, lex) if rows is None else rows
    rows = categorize(rows, read_table(spark, data_dir, "title_categories"))
    rows = rows.withColumn("split", split_of("posting_id"))
    listed = read_table(spark, data_dir, "roles").where(F.col("list_order").isNotNull())
    categories, places = zip(*listed.select("role_name", "list_order").orderBy("list_order", "role_name").collect())
    flags = [F.coalesce(F.col("category") == F.lit(c), F.lit(False)).cast("double").alias(f"flag_{i}") for i, c in enumerate(categories)]
    labelled = rows.select("posting_id", "tokens", "split", *flags)
    training = labelled.where(F.col("split") == "train")
    cv = CountVectorizer(inputCol="tokens", outputCol="tf", vocabSize=CATEGORY_VOCAB, minDF=CATEGORY_MIN_DF).fit(training)
    idf = IDF(inputCol="tf", outputCol="tfidf").fit(cv.transform(training))
    vectors = idf.transform(cv.transform(training)).select("tfidf", *[f"flag_{i}" for i in range(len(categories))]).checkpoint()

    settings = json.dumps(dict(lex.settings(), drop_leading=1, input="tokens"), ensure_ascii=False)

    def fit_and_save(i: int):
        lr_model = LogisticRegression(
            featuresCol="tfidf",
            labelCol=f"flag_{i}",
            predictionCol=f"pred_{i}",
            rawPredictionCol=f"raw_{i}",
            probabilityCol=f"prob_{i}",
            maxIter=CATEGORY_ITER,
            regParam=CATEGORY_REG,
            elasticNetParam=0.0,
        ).fit(vectors)
        path = f"{root}/category-{i:02d}"
        writer = PipelineModel(stages=[cv, idf, lr_model]).write()
        if overwrite:
            writer = writer.overwrite()
        writer.save(f"{path}/pipeline")
        spark.createDataFrame([(categories[i], settings)], "category string, settings string").coalesce(1).write.mode(
            "overwrite" if overwrite else "errorifexists"
        ).json(f"{path}/tokenizer")
        return lr_model, (categories[i], places[i], path)

    with ThreadPoolExecutor(max_workers=min(8, max(1, len(categories)))) as pool:
        done = list(pool.map(fit_and_save, range(len(categories))))
    fitted = [m for m, _ in done]
    write_table(
        spark.createDataFrame([e for _, e in done], "category string, list_order int, model_path string").coalesce(1),
        f"{root}/manifest",
        overwrite,
    )

    scored = idf.transform(cv.transform(labelled))
    for m in fitted:
        scored = m.transform(scored)
    aggs = [F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test")]
    for i in range(len(categories)):
        aggs.append(F.count_if((F.col("split") == "test") & (F.col(f"pred_{i}") != F.col(f"flag_{i}"))).alias(f"e{i}"))
    totals = scored.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("category"), F.col("n_train"), F.col("n_test"), F.col(f"e{i}").alias("errors"))
        for i, c in enumerate(categories)
    ]
    return f"{root}/manifest", totals.select(F.inline(F.array(*entries)))


def fit_category_models(
    spark: SparkSession, data_dir: str, model_root: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Train, save and test the nine category pipelines: ``(category, n_train, n_test, errors)``.

    See :func:`train_category_pipelines`; models go to ``model_root``, a
    fresh folder under the shared folder by default.
    """
    root = model_root or run_dir(spark, "category-models")
    _, report = train_category_pipelines(spark, data_dir, root, overwrite)
    return report


def load_category_pipelines(spark: SparkSession, manifest_path: str) -> list[tuple[str, PipelineModel]]:
    """The saved category pipelines in list order, looked up through the manifest.

    A listed pipeline that cannot be read fails with its category name.
    """
    entries = spark.read.parquet(manifest_path).orderBy("list_order").collect()
    out = []
    for e in entries:
        try:
            out.append((e["category"], PipelineModel.load(f"{e['model_path']}/pipeline")))
        except Exception as err:
            raise FileNotFoundError(f"category model {e['category']!r} at {e['model_path']} cannot be read") from err
    return out


def score_pipelines(rows: DataFrame, pipelines: list[tuple[str, PipelineModel]]) -> DataFrame:
    """``rows`` with the columns that every pipeline's classifier adds.

    The count and IDF stages run again only for a pipeline that does not share them with the
    one before it.
    """
    last = None
    for _, pipeline in pipelines:
        cv, idf, classifier = pipeline.stages
        shared = (cv.vocabulary, idf.idf.toArray().tolist())
        if shared != last:
            rows, last = idf.transform(cv.transform(rows.drop("tf", "tfidf"))), shared
        rows = classifier.transform(rows)
    return rows


def match_categories_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every résumé's categories under the trained pipelines, in list order.

    Trains and saves the nine category pipelines, loads them back through
    the manifest and scores all résumés in one pass: the shared count and
    IDF stages run once, then each category's classifier adds its own
    prediction column.  ``(resume_id, categories)``; a résumé fitting none
    keeps an empty array.
    """
    manifest, _ = train_category_pipelines(spark, data_dir, run_dir(spark, "category-models"))
    pipelines = load_category_pipelines(spark, manifest)
    tokens = standard_tokens(load_lexicon(spark, data_dir), F.coalesce("text", F.lit("")))
    rows = spread(read_table(spark, data_dir, "resumes")).select("resume_id", tokens.alias("tokens"))
    if not pipelines:
        return rows.select("resume_id", F.array().cast("array<string>").alias("categories"))
    scored, names = score_pipelines(rows, pipelines), []
    for name, pipeline in pipelines:
        clf = pipeline.stages[-1]
        names.append(F.when(F.col(clf.getPredictionCol()) == 1.0, F.lit(name)))
    return scored.select("resume_id", F.filter(F.array(*names), lambda x: x.isNotNull()).alias("categories"))


def title_keywords_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword profiles that role training mines: training-split postings only.

    ``(label, keywords, scores)`` at the default parameters (400 terms,
    minimum class frequency 10, 20 keywords), so the features of
    :func:`train_role_classifiers` can be inspected on their own.
    """
    rows = _tokenized_rows(spark, data_dir)
    return _profiles(rows.where(split_of("posting_id") == "train"))


def category_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and decision of every cleaned posting under each trained category pipeline.

    Trains and saves the nine pipelines, loads them through the manifest and
    scores all postings in one pass: ``(posting_id, category, probability,
    prediction)``, one row per posting row and category, for threshold review.
    """
    rows = _token_lists(spark, data_dir, load_lexicon(spark, data_dir))
    manifest, _ = train_category_pipelines(spark, data_dir, run_dir(spark, "category-models"), rows=rows)
    pipelines = load_category_pipelines(spark, manifest)
    if not pipelines:
        return rows.select("posting_id").limit(0).select(
            "posting_id",
            F.lit(None).cast("string").alias("category"),
            F.lit(None).cast("double").alias("probability"),
            F.lit(None).cast("int").alias("prediction"),
        )
    scored, entries = score_pipelines(rows, pipelines), []
    for name, pipeline in pipelines:
        clf = pipeline.stages[-1]
        entries.append(
            F.struct(
                F.lit(name).alias("category"),
                vector_to_array(F.col(clf.getProbabilityCol()))[1].alias("probability"),
                F.col(clf.getPredictionCol()).cast("int").alias("prediction"),
            )
        )
    return scored.select("posting_id", F.inline(F.array(*entries)))
