"""Finding the words of unspaced text, from how its characters occur together.

A string is a word if its characters stick together and its surroundings vary:

    cohesion = the smallest ln(freq * N / (freq(a) * freq(b))) over its splits into a and b
    freedom  = the smaller entropy of the characters directly before and directly after it

``freq`` counts occurrences, overlapping ones too, in maximal runs of Han characters, and N
is the number of characters in all runs.  One count of strings of up to ``longest + 1``
characters holds all of it: what follows a word is seen in the strings one character longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termfit.layout import broadcast_if_small


def _strings(text: str, shortest: int, longest: int) -> F.Column:
    """At every Han character of ``text``, the string of up to ``longest`` characters that starts there."""
    return F.regexp_extract_all(text, F.lit(rf"(?=(\p{{IsHan}}{{{shortest},{longest}}}))"), 1)


def string_counts(texts: DataFrame, longest: int) -> DataFrame:
    """``(string, freq)`` of all Han strings of up to ``longest`` characters in ``(text, copies)``.

    Only the longest string at each place is counted in the texts. Shorter ones are the
    beginnings of these, and are summed from the distinct ones.
    """
    starts = texts.select(F.explode(_strings("text", 1, longest)).alias("start"), "copies")
    starts = starts.groupBy("start").agg(F.sum("copies").alias("freq"))
    lengths = F.sequence(F.lit(1), F.char_length("start"))
    strings = starts.select(F.explode(F.transform(lengths, lambda k: F.substring("start", F.lit(1), k))).alias("string"), "freq")
    return strings.groupBy("string").agg(F.sum("freq").alias("freq"))


def _entropy(counts: DataFrame, word: F.Column, name: str) -> DataFrame:
    """Entropy of the counts of the strings that extend each ``word`` by one character."""
    f = F.col("freq").cast("double")
    spread = F.log(F.sum(f)) - F.sum(f * F.log(f)) / F.sum(f)
    return counts.groupBy(word.alias("word")).agg(spread.alias(name))


def learn_words(
    rows: DataFrame,
    id_col: str = "posting_id",
    longest: int = 4,
    min_texts: int = 10,
    min_cohesion: float = 3.0,
    min_freedom: float = 3.0,
) -> DataFrame:
    """``(word, freq, cohesion, freedom)`` for the words of 2 to ``longest`` characters in ``text``.

    A word occurs in at least ``min_texts`` texts with different ids. Rows that are equal in id
    and text are copies: each counts toward ``freq``, all of them are one text. Null texts and
    texts without Han characters add nothing; an empty table gives no words.
    """
    texts = rows.where(F.col("text").isNotNull()).groupBy(F.col(id_col).alias("id"), "text").agg(F.count(F.lit(1)).alias("copies"))
    counts = string_counts(texts, longest + 1).checkpoint()
    size = F.char_length("string")
    characters = counts.where(size == 1).select(F.sum("freq")).scalar()

    found = counts.where((size >= 2) & (size <= longest) & (F.col("freq") >= min_texts)).withColumnRenamed("string", "word")
    cuts = F.explode(F.sequence(F.lit(1), F.char_length("word") - 1))
    parts = found.select("word", "freq", cuts.alias("cut")).select(
        "word", "freq", F.substring("word", F.lit(1), F.col("cut")).alias("a"), F.substring("word", F.col("cut") + 1, F.lit(longest)).alias("b")
    )
    # A part is at least as frequent as the word, so rare strings need not be joined.
    frequent = counts.where((size < longest) & (F.col("freq") >= min_texts))
    for part in ("a", "b"):
        parts = parts.join(frequent.select(F.col("string").alias(part), F.col("freq").alias(f"freq_{part}")), part)
    ratio = F.col("freq").cast("double") * characters / (F.col("freq_a").cast("double") * F.col("freq_b"))
    words = parts.groupBy("word", "freq").agg(F.min(F.log(ratio)).alias("cohesion")).where(F.col("cohesion") >= min_cohesion)

    longer = counts.where(size >= 3)
    before = _entropy(longer, F.substring("string", 2, longest), "before")
    after = _entropy(longer, F.substring("string", F.lit(1), size - 1), "after")
    words = words.join(before, "word", "left").join(after, "word", "left")
    freedom = F.least(F.coalesce("before", F.lit(0.0)), F.coalesce("after", F.lit(0.0)))
    words = words.select("word", "freq", "cohesion", freedom.alias("freedom")).where(F.col("freedom") >= min_freedom).checkpoint()

    # Only now are texts counted, for the few strings that are left.
    each = F.array_distinct(F.concat(*(_strings("text", k, k) for k in range(2, longest + 1))))
    held = texts.select("id", F.explode(each).alias("word")).join(broadcast_if_small(words.select("word"), 1_000_000), "word", "left_semi")
    common = held.groupBy("word").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= min_texts)
    return words.join(common, "word", "left_semi")
