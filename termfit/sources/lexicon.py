"""Reading the segmentation lexicon from its raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_lexicon(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``word <space tab space> frequency`` lines into ``(word, freq)``.

    A line is split at its first tab.  The word is the left part without
    leading and trailing spaces (inner spaces and case are kept); the
    frequency is the trimmed right part read as a non-negative whole number.
    Lines without a tab, with an empty word or with a bad frequency (or one
    beyond a 64-bit number) are skipped.  A word listed more than once keeps its largest frequency.
    """
    line = F.col(line_col)
    tab = F.instr(line, "\t")
    left = F.substring(line, F.lit(1), tab - 1)
    right = F.substring(line, tab + 1, F.lit(1 << 30))
    word = F.trim(left, F.lit(" "))
    freq_text = F.regexp_replace(right, r"^\s+|\s+$", "")
    return (
        lines.where(tab > 0)
        .select(word.alias("word"), freq_text.alias("freq_text"))
        .where((F.col("word") != "") & F.col("freq_text").rlike(r"^[0-9]+$"))
        .select("word", F.col("freq_text").try_cast("bigint").alias("freq"))
        .where(F.col("freq").isNotNull())
        .groupBy("word")
        .agg(F.max("freq").alias("freq"))
    )
