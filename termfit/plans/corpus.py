"""Jobs over a spaced-script document corpus (``documents``).

Each job takes the session and the folder that holds the tables, reads the
tables it needs and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termfit.functions.text import tokenize
from termfit.layout import read_table, spread
from termfit.operators.keywords import mine_keywords
from termfit.sources.documents import tokenized


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of every document, case and order kept: ``(doc_id, tokens)``."""
    docs = spread(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", tokenize("text").alias("tokens"))


def language_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 words that best characterize each language of the corpus.

    Class-level TF-IDF with one class per language, a 400-term vocabulary and
    no minimum class frequency: ``(lang, rank, term, score)``.  Documents
    without a language belong to no class and are left out.
    """
    docs = read_table(spark, data_dir, "documents").where(F.col("lang").isNotNull())
    docs = tokenized(docs.select("lang", "text"))
    mined = mine_keywords(docs, label="lang", vocab_size=400, min_df=1, k=20)
    return mined.ranked.withColumnRenamed("label", "lang")


def keyword_profiles_lang_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword mining at the default parameters with one class per language and source.

    400 terms, minimum class frequency 10, 20 keywords per class:
    ``(label, rank, term, score)`` with label ``lang/source``.
    """
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select(F.concat("lang", F.lit("/"), "source").alias("label"), "text").where(F.col("label").isNotNull())
    docs = tokenized(docs)
    return mine_keywords(docs, label="label", vocab_size=400, min_df=10, k=20).ranked
