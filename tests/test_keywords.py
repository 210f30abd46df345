"""Class-level TF-IDF keyword mining on a hand-checked fixture and against MLlib."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql import functions as F

from termfit.functions.text import clean_text, filter_tokens, tokenize
from termfit.operators import keywords as kw
from termfit.sources.postings import index_labels

# Made-up postings: one repeated word, quotes, a digit token, a frequent term
# below min_df, punctuation, a null in an unused column, a class with no
# tokens and a class with no vocabulary terms.
FIXTURE = [
    (1, "pm", "bachelor", "['product user plan product team"),
    (2, "pm", "master", "['user research \"product\" team"),
    (3, "pm", "bachelor", "['plan 3years user team"),
    (4, "dev", "bachelor", "['code test code team"),
    (5, "dev", "bachelor", "['C++ code product team"),
    (6, "qa", "college", "['test plan test team"),
    (7, "qa", None, "['test test test"),
    (8, "ops", "college", "['2024 !!!"),
    (9, "hr", "college", "['hiring"),
]


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.createDataFrame(FIXTURE, "doc_id int, label string, education string, text string")
    df = df.dropna(how="any")
    return df.withColumn("tokens", filter_tokens(tokenize(clean_text("text", 1))))


@pytest.fixture(scope="module")
def mined(rows):
    return kw.mine_keywords(rows, vocab_size=4, min_df=2, k=3)


def test_label_ids(rows):
    ids = {r["label"]: r["label_id"] for r in index_labels(rows).collect()}
    assert ids == {"pm": 0, "dev": 1, "hr": 2, "ops": 3, "qa": 4}


def test_vocabulary_and_idf(mined):
    vocab = [(r["term_id"], r["term"], r["total"], r["df"]) for r in mined.vocabulary.orderBy("term_id").collect()]
    assert vocab == [(0, "team", 6, 3), (1, "product", 4, 2), (2, "plan", 3, 2), (3, "test", 3, 2)]
    idf = {r["term"]: (r["m"], r["idf"]) for r in mined.idf.collect()}
    assert all(m == 4 for m, _ in idf.values())
    assert idf["team"][1] == pytest.approx(math.log(5 / 4))
    assert idf["product"][1] == pytest.approx(math.log(5 / 3))


def test_ranked_keywords(mined):
    got = {(r["label"], r["rank"]): (r["term"], round(r["score"], 6)) for r in mined.ranked.collect()}
    assert got == {
        ("pm", 1): ("product", 1.532477),
        ("pm", 2): ("plan", 1.021651),
        ("pm", 3): ("team", 0.669431),
        ("dev", 1): ("product", 0.510826),
        ("dev", 2): ("test", 0.510826),
        ("dev", 3): ("team", 0.446287),
        ("qa", 1): ("test", 1.021651),
        ("qa", 2): ("plan", 0.510826),
        ("qa", 3): ("team", 0.223144),
    }


def test_weight_maps_keep_classes_without_terms(mined):
    maps = kw.term_weight_map(mined.weights, kw.class_token_totals(mined.counts))
    got = {r["label"]: r["weights"] for r in maps.collect()}
    assert set(got) == {"pm", "dev", "qa", "hr"}
    assert got["hr"] == {}
    assert kw.explode_term_weights(maps).count() == mined.weights.count()


def test_min_df_above_class_count_gives_nothing(rows):
    assert kw.fit_vocabulary(kw.class_term_counts(rows), 400, 5).count() == 0


def test_term_in_every_class_scores_zero_and_stays(spark):
    df = spark.createDataFrame([("a", ["x", "y"]), ("b", ["x"]), ("c", ["x", "z"])], "label string, tokens array<string>")
    mined = kw.mine_keywords(df, vocab_size=10, min_df=1, k=5)
    zero = mined.weights.where("term = 'x'").collect()
    assert len(zero) == 3 and all(r["score"] == 0.0 for r in zero)
    assert mined.ranked.where("term = 'x'").count() == 3


def test_matches_mllib_count_vectorizer_and_idf(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select(F.col("lang").alias("label"), "text")
    docs = docs.withColumn("tokens", filter_tokens(tokenize("text")))
    mined = kw.mine_keywords(docs, vocab_size=50, min_df=2, k=20)
    pooled = kw.class_term_counts(docs).groupBy("label").agg(
        F.flatten(F.collect_list(F.array_repeat("term", F.col("tf").cast("int")))).alias("words")
    )
    cv = CountVectorizer(inputCol="words", outputCol="raw", vocabSize=50, minDF=2).fit(pooled)
    idf = IDF(inputCol="raw", outputCol="w").fit(cv.transform(pooled))
    vocab = {r["term"]: r["total"] for r in mined.vocabulary.collect()}
    cut = min(vocab.values())
    assert {t for t, n in vocab.items() if n > cut} <= set(cv.vocabulary)
    ml_idf = dict(zip(cv.vocabulary, idf.idf.toArray()))
    ours = {r["term"]: r["idf"] for r in mined.idf.collect()}
    for term, value in ml_idf.items():
        if term in ours:
            assert ours[term] == pytest.approx(value, rel=1e-12)
    weights = idf.transform(cv.transform(pooled)).collect()
    ours_w = {(r["label"], r["term"]): r["score"] for r in mined.weights.collect()}
    for r in weights:
        for i, v in zip(r["w"].indices, r["w"].values):
            if cv.vocabulary[i] in ours:
                assert ours_w[(r["label"], cv.vocabulary[i])] == pytest.approx(v, rel=1e-12)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select(F.col("lang").alias("label"), "text")
    docs = docs.withColumn("tokens", filter_tokens(tokenize("text")))
    a = kw.mine_keywords(docs.repartition(1), vocab_size=400, min_df=1, k=20).ranked.collect()
    b = kw.mine_keywords(docs.repartition(13), vocab_size=400, min_df=1, k=20).ranked.collect()
    assert sorted(a) == sorted(b)
