"""Parsing raw lexicon lines into (word, freq)."""

from __future__ import annotations

from termfit.sources.lexicon import read_lexicon


def test_read_lexicon_skips_bad_lines_and_keeps_largest(spark):
    # Made-up lexicon lines covering every malformed shape.
    lines = [
        "需求分析 \t 5120",
        "需求分析 \t 7000",
        "Java \t 30",
        "java \t 31",
        "",
        "# comment line",
        "需求评审 \t ",
        "产品路线 \t 十二",
        "  分布式缓存 \t 88  ",
        "接口文档\t120",
        "数据治理 \t -5",
        "技术 选型 \t 77",
        " \t 9",
        "零开头 \t 0000000000000000000042",
        "太大 \t 99999999999999999999",
        "小数 \t 1.5",
    ]
    df = spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no int, line string")
    got = {r["word"]: r["freq"] for r in read_lexicon(df).collect()}
    assert got == {
        "需求分析": 7000,
        "Java": 30,
        "java": 31,
        "分布式缓存": 88,
        "接口文档": 120,
        "技术 选型": 77,
        "零开头": 42,
    }


def test_read_lexicon_on_table(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/lexicon_lines.parquet")
    words = read_lexicon(lines)
    assert words.count() == words.select("word").distinct().count()
    assert words.where("freq < 0 or word = ''").count() == 0
