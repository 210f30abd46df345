"""Inputs shared by the posting and résumé jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termfit.functions.segment import Lexicon
from termfit.functions.text import BLACKLIST_ASCII, BLACKLIST_WIDE, clean_text
from termfit.layout import read_table, spread
from termfit.sources.lexicon import read_lexicon
from termfit.sources.postings import WORKING_NAMES, drop_incomplete, normalize_columns

# The single served role and the title its training targets.
ROLE_ID = 101
TARGET_TITLE = "产品经理"


def load_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """The segmentation lexicon, parsed from ``lexicon_lines`` and broadcast."""
    return Lexicon.from_table(read_lexicon(read_table(spark, data_dir, "lexicon_lines")))


def standard_tokens(lexicon: Lexicon, text: str | Column) -> Column:
    """The tokens of lexicon segmentation that pass :func:`termfit.functions.text.filter_tokens`.

    Segmentation gives no blank tokens, and ``xa0`` holds a digit, so the characters decide.
    They are looked up while the text is split, which is much cheaper than a test of each token.
    """
    return lexicon.segment(text, without=BLACKLIST_ASCII + BLACKLIST_WIDE)


def different_tokens(lexicon: Lexicon, text: str | Column) -> Column:
    """Each of the standard tokens once, which is all that scoring by presence needs.

    Filter rows before this: later filters do not keep a text from being split.
    """
    return lexicon.count(text, without=BLACKLIST_ASCII + BLACKLIST_WIDE, once=True)["term"]


def cleaned_postings(spark: SparkSession, data_dir: str, drop_leading: int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """Complete postings with working names and cleaned text, without label ids.

    ``(posting_id, label, education, text)`` and the raw columns in ``keep``; the input is
    spread over the cores before anything else so that tokenizing runs in parallel.
    """
    raw = spread(read_table(spark, data_dir, "postings"))
    rows = normalize_columns(drop_incomplete(raw), WORKING_NAMES | {c: c for c in keep})
    return rows.withColumn("text", clean_text("text", drop_leading))


def tokenized_postings(spark: SparkSession, data_dir: str, lexicon: Lexicon, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned postings with their standard ``tokens``."""
    rows = cleaned_postings(spark, data_dir, keep=keep)
    return rows.withColumn("tokens", standard_tokens(lexicon, "text"))


def counted_postings(spark: SparkSession, data_dir: str, lexicon: Lexicon, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned postings with ``words``: their different standard tokens, and how often each occurs.

    This is all that keyword mining and presence bits need, and a fraction of the tokens.
    """
    rows = cleaned_postings(spark, data_dir, keep=keep)
    return rows.withColumn("words", lexicon.count("text", without=BLACKLIST_ASCII + BLACKLIST_WIDE))


def resume_text_tokens(lexicon: Lexicon) -> Column:
    """The different standard tokens of a résumé's ``text``; null text counts as ''."""
    return different_tokens(lexicon, F.coalesce("text", F.lit("")))


def resume_tokens(spark: SparkSession, data_dir: str, lexicon: Lexicon) -> DataFrame:
    """Résumés with the different standard ``tokens`` of their text."""
    resumes = spread(read_table(spark, data_dir, "resumes"))
    return resumes.withColumn("tokens", resume_text_tokens(lexicon))
