"""Whole jobs on the sf0.001, sf0.01 and odd tables, checked by their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from termfit.functions.segment import Segmenter
from termfit.plans import postings, scoring, training
from termfit.plans.common import load_lexicon
from termfit.sources.roles import load_bank

BLACK = set("!\"#$%&'()*+,-./:;<>?@[\\]^_{|}0123456789“”、。【】！（），．：；")


def python_tokens(seg, text):
    return [t for t in seg.tokens(text) if not (set(t) & BLACK) and t not in ("", " ", "xa0")]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(request, data_root) -> str:
    """The smallest tables, and the odd copy with nulls and repeated keys."""
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def seg(spark, small):
    return Segmenter(load_lexicon(spark, small).freqs)


def test_segment_job_equals_python(spark, small, seg):
    got = {r["posting_id"]: r["tokens"] for r in postings.segment_with_lexicon(spark, small).collect()}
    raw = spark.read.parquet(f"{small}/postings.parquet").select("posting_id", "description").collect()
    for r in raw:
        want = None if r["description"] is None else seg.tokens(r["description"])
        assert got[r["posting_id"]] == want


def test_score_role_fit_equals_python(spark, small, seg):
    bank = load_bank(spark.read.parquet(f"{small}/roles.parquet"), spark.read.parquet(f"{small}/role_weights.parquet"))
    model = [m for m in bank if m.role_id == 101][0]
    texts = spark.read.parquet(f"{small}/resumes.parquet").select("resume_id", "text").collect()
    got = scoring.score_role_fit(spark, small).collect()
    assert len(got) == len(texts)
    by_id = {}
    for r in texts:
        toks = set(python_tokens(seg, r["text"] or ""))
        bits = [int(i < len(model.keywords) and model.keywords[i] in toks) for i in range(20)]
        by_id[r["resume_id"]] = (bits, model.intercept + sum(w * b for w, b in zip(model.weights, bits)))
    for r in got:
        bits, margin = by_id[r["resume_id"]]
        assert r["features"] == bits
        assert r["margin"] == pytest.approx(margin, abs=1e-12)
        assert r["prediction"] == int(margin > 0)
        assert (r["probability"] > 0.5) == (r["prediction"] == 1)


def test_match_categories_keeps_every_row_in_list_order(spark, sf0001):
    got = scoring.match_categories(spark, sf0001)
    assert got.count() == spark.read.parquet(f"{sf0001}/resumes.parquet").count()
    order = [r["role_name"] for r in scoring.load_model_bank(spark, sf0001).orderBy("list_order").collect()]
    for r in got.collect():
        assert r["categories"] == [c for c in order if c in r["categories"]]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def mid(request, data_root) -> str:
    """The sf0.01 tables, and the odd copy with nulls and repeated keys."""
    return f"{data_root}/{request.param}"


def test_keyword_tables_are_consistent(spark, mid):
    vocab = {r["term"]: r["total"] for r in postings.fit_vocabulary(spark, mid).collect()}
    counts = postings.term_counts(spark, mid).groupBy("term").agg(F.sum("tf").alias("t")).collect()
    assert {r["term"]: r["t"] for r in counts} == vocab
    idf = postings.fit_idf(spark, mid).collect()
    m = postings.drop_empty_tokens(spark, mid).count()
    for r in idf:
        assert r["m"] == m and r["idf"] == pytest.approx(math.log((m + 1) / (r["df"] + 1)))
    profiles = postings.collect_keywords(spark, mid).collect()
    assert all(0 < len(r["keywords"]) <= 20 for r in profiles)


def test_negatives_are_balanced_and_never_the_target(spark, mid):
    neg = training.sample_negatives(spark, mid)
    assert neg.where(F.col("label") == "产品经理").count() == 0
    n = postings.label_one_vs_rest(spark, mid).where("flag = 1").count()
    assert neg.count() == n
    uniform = {r["posting_id"] for r in training.sample_negatives_uniform(spark, mid).collect()}
    assert 1 <= len(uniform) <= n and uniform <= {r["posting_id"] for r in neg.collect()}


def test_examples_laws(spark, mid):
    ex = training.build_training_examples(spark, mid)
    assert ex.where("flag = 0 and target = '产品经理'").join(
        postings.label_one_vs_rest(spark, mid).where("flag = 1").select("posting_id"), "posting_id"
    ).count() == 0
    splits = ex.groupBy("posting_id").agg(F.count_distinct("split").alias("n")).where("n > 1")
    assert splits.count() == 0


def test_lang_models_beat_the_majority_rule(spark, sf001):
    for r in training.fit_lang_classifiers(spark, sf001).collect():
        assert r["n_train"] > 0 and r["n_test"] > 0
        assert r["errors"] <= r["n_test"] / 2


def test_evaluate_model_bank_laws(spark, sf0001):
    rows = scoring.evaluate_model_bank(spark, sf0001).collect()
    assert len(rows) == 9 and len({r["total"] for r in rows}) == 1


def test_trained_category_pipelines_score_every_resume(spark, sf001):
    got = training.match_categories_trained(spark, sf001)
    names = [r["role_name"] for r in spark.read.parquet(f"{sf001}/roles.parquet").where("list_order is not null").orderBy("list_order").collect()]
    rows = got.collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/resumes.parquet").count()
    for r in rows:
        assert r["categories"] == [c for c in names if c in r["categories"]]
    assert any(r["categories"] for r in rows)


def test_request_texts_score_like_the_table(spark, sf0001):
    resumes = spark.read.parquet(f"{sf0001}/resumes.parquet").orderBy("resume_id").limit(5).collect()
    texts = [r["text"] for r in resumes]
    one = scoring.role_fit_texts(spark, sf0001, texts).orderBy("resume_id").collect()
    table = {r["resume_id"]: r for r in scoring.score_role_fit(spark, sf0001).collect()}
    for got, src in zip(one, resumes):
        assert got["margin"] == table[src["resume_id"]]["margin"]
    cats = scoring.match_texts(spark, sf0001, texts).orderBy("resume_id").collect()
    by_id = {r["resume_id"]: r["categories"] for r in scoring.match_categories(spark, sf0001).collect()}
    assert [r["categories"] for r in cats] == [by_id[r["resume_id"]] for r in resumes]


def test_saved_models_score_tables_and_streams(spark, sf001, scratch):
    from termfit.streaming.scoring import role_fit_stream, score_stream

    report = training.train_role_classifiers(spark, sf001, f"{scratch}/models").collect()
    manifest = f"{scratch}/models/manifest"
    bank = scoring.store.load_models(spark, manifest)
    assert [m.name for m in bank] == sorted(r["label"] for r in report)
    rows = lambda df: sorted(map(repr, df.collect()))
    matched = scoring.match_categories(spark, sf001, manifest)
    assert rows(matched) == rows(score_stream(spark, sf001, manifest=manifest))
    for m in bank[:2]:
        fit = scoring.score_role_fit(spark, sf001, manifest, m.role_id)
        accepted = {r["resume_id"] for r in fit.where("prediction = 1").collect()}
        assert accepted == {r["resume_id"] for r in matched.collect() if m.name in r["categories"]}
    assert rows(fit) == rows(role_fit_stream(spark, sf001, manifest=manifest, role_id=m.role_id))


def test_hold_out_errors_do_not_exceed_the_majority_rule(spark, sf001):
    from termfit.sources.documents import tokenized

    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null")
    docs = tokenized(docs.select("doc_id", F.col("lang").alias("label"), "text")).select("doc_id", "label", "tokens")
    profiles = training._profiles(docs, vocab_size=400, min_df=1, k=20)
    targets = training._eligible(docs, profiles, 10)
    examples = training.feat.one_vs_rest_examples(docs, profiles, targets, "doc_id", expand=False)
    rows = training._fit_all(spark, examples, profiles, "test-holdout").collect()
    assert len(rows) == targets.count() == 4
    for r in rows:
        assert r["errors"] <= min(r["test_pos"], r["n_test"] - r["test_pos"])

    postings_rows = training._tokenized_rows(spark, sf001)
    p_profiles = training._profiles(postings_rows)
    p_targets = training._eligible(postings_rows, p_profiles, training.MIN_SUPPORT)
    p_examples = training.feat.one_vs_rest_examples(postings_rows, p_profiles, p_targets, "posting_id", expand=False)
    for r in training._fit_all(spark, p_examples, p_profiles, "test-holdout").collect():
        assert r["errors"] <= min(r["test_pos"], r["n_test"] - r["test_pos"])


def test_category_scores_and_training_profiles(spark, sf0001):
    scores = training.category_model_scores(spark, sf0001).collect()
    n = postings.label_one_vs_rest(spark, sf0001).count()
    assert len(scores) == 9 * n
    assert all((r["probability"] > 0.5) == (r["prediction"] == 1) for r in scores)
    profiles = training.title_keywords_train_only(spark, sf0001).collect()
    assert all(len(r["keywords"]) == len(r["scores"]) <= 20 for r in profiles)
