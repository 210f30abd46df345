"""Physical plans: scoring never shuffles, Python runs only in the segmenter."""

from __future__ import annotations

from pyspark.sql import functions as F

from termfit.functions.segment import Lexicon
from termfit.functions.text import filter_tokens, tokenize
from termfit.operators import keywords as kw
from termfit.operators.score import match_bank, score_bank
from termfit.plans.common import standard_tokens
from termfit.sources.roles import RoleModel

BANK = [RoleModel(i, f"c{i}", i, None, ("数据", "Java"), tuple([1.0, 0.5] + [0.0] * 18), -0.7) for i in range(9)]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_one_projection(spark):
    lex = Lexicon(spark, {"数据": 5})
    rows = spark.range(0, 1000, numPartitions=8).select(
        F.col("id").alias("resume_id"), F.concat(F.lit("数据Java "), F.col("id").cast("string")).alias("text")
    )
    rows = rows.withColumn("tokens", standard_tokens(lex, "text"))
    for df in (match_bank(rows, BANK), score_bank(rows, BANK)):
        plan = plan_of(df)
        assert "Exchange" not in plan
        assert plan.count("ArrowEvalPython") == 1
        assert "BatchEvalPython" not in plan


def test_corpus_keyword_mining_runs_without_python(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select(F.col("lang").alias("label"), "text")
    docs = docs.withColumn("tokens", filter_tokens(tokenize("text")))
    counts = kw.class_term_counts(docs)
    plan = plan_of(counts)
    assert "EvalPython" not in plan
    assert "HashAggregate" in plan and "partial_count" in plan
    ranked = kw.mine_keywords(docs, vocab_size=400, min_df=1, k=20).ranked
    text = plan_of(ranked)
    assert "EvalPython" not in text
    assert "WindowGroupLimit" in text or "Window" in text
