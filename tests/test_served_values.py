"""What the served single-role model returns, against values worked out in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from termfit.plans import postings, scoring
from termfit.plans.common import TARGET_TITLE, cleaned_postings, load_lexicon, tokenized_postings


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def model(spark, tables):
    """Keywords, weights and intercept of role 101."""
    role = spark.read.parquet(f"{tables}/roles.parquet").where("role_id = 101").first()
    keywords = role.keyword_literal.replace("'", "").replace(" ", "").split(",")
    weights = {r.slot: r.weight for r in spark.read.parquet(f"{tables}/role_weights.parquet").where("role_id = 101").collect()}
    return keywords, weights, role.intercept


def bits_and_margin(model, tokens) -> tuple[list[int], float]:
    keywords, weights, margin = model
    bits = [int(i < len(keywords) and keywords[i] in tokens) for i in range(20)]
    for i, bit in enumerate(bits):
        margin += weights[i] * bit
    return bits, margin


def test_presence_vectors_and_accepted_resumes(spark, tables, model):
    lexicon = load_lexicon(spark, tables)
    resumes = scoring.resume_tokens(spark, tables, lexicon).select("resume_id", "tokens").collect()
    want = [(r.resume_id, *bits_and_margin(model, r.tokens)) for r in resumes]
    got = sorted((r.resume_id, r.features) for r in scoring.fixed_keyword_presence(spark, tables).collect())
    assert got == sorted((i, [float(b) for b in bits]) for i, bits, _ in want)
    assert sorted((r.resume_id, r["values"]) for r in scoring.to_dense_vector(spark, tables).collect()) == got
    accepted = sorted(tuple(r) for r in scoring.accepted_rows(spark, tables).collect())
    assert accepted == sorted((i, m) for i, _, m in want if m > 0) and accepted


def test_errors_on_test_postings(spark, tables, model):
    rows = tokenized_postings(spark, tables, load_lexicon(spark, tables)).select("posting_id", "label", "tokens").collect()
    held_out = lambda i: int(hashlib.md5(f"split:{i}".encode()).hexdigest()[:8], 16) >= 0.7 * 2**32
    scored = [(r.posting_id, r.label, int(r.label == TARGET_TITLE), int(bits_and_margin(model, r.tokens)[1] > 0)) for r in rows if held_out(r.posting_id)]
    wrong = [r for r in scored if r[2] != r[3]]
    assert tuple(scoring.evaluate_errors(spark, tables).first()) == (len(wrong), len(scored))
    assert sorted(tuple(r) for r in scoring.misclassified_rows(spark, tables).collect()) == sorted(wrong) and wrong


def test_preview_is_the_start_of_all_weights(spark, tables):
    every = sorted(tuple(r) for r in postings.tfidf_weights(spark, tables).select("label", "term", "score").collect())
    assert [tuple(r) for r in postings.preview_weights(spark, tables).collect()] == every[:10]
    assert cleaned_postings(spark, tables).count() >= len({r[0] for r in every})
