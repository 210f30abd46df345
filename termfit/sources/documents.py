"""Spaced-script corpora such as the shared multilingual documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termfit.functions.text import filter_tokens, tokenize
from termfit.layout import spread


def tokenized(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``tokens``: the filtered word tokens of ``text``."""
    return spread(docs).withColumn("tokens", filter_tokens(tokenize(text)))
