"""Class-level TF-IDF keyword mining.

A *class* (a job title, a language, a category) is one TF-IDF document: its
term counts are the sums over all of its rows.  With ``m`` the number of
classes holding at least one token and ``df(t)`` the number of classes
containing ``t``:

    vocabulary = among terms with df >= min_df, the vocab_size largest by total
                 count, ties by term in code-point order
    idf(t)     = ln((m + 1) / (df(t) + 1))
    score(c,t) = count(c, t) * idf(t)

Each class keeps its ``k`` best vocabulary terms, ranked by score rounded to
nine decimals (descending) and then by term.

Everything is a DataFrame of long rows.  The only shuffles are the
``(label, term)`` count, which combines map-side before it shuffles, the
per-term statistics and the per-label ranking, whose groups hold at most
``vocab_size`` rows each.  The vocabulary is bounded by ``vocab_size`` and is
broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Default keyword-mining parameters: vocabulary size, minimum class frequency
# and keywords kept per class.
VOCAB_SIZE = 400
MIN_DF = 10
TOP_K = 20

# Largest vocabulary that is broadcast to the count join.
MAX_BROADCAST_VOCAB = 2_000_000


def class_term_counts(rows: DataFrame, label: str = "label", tokens: str = "tokens") -> DataFrame:
    """``(label, term, tf)``: occurrences of every term in every class.

    ``explode_outer`` plus a null filter keeps the optimizer from inferring a
    ``size(tokens) > 0`` filter and pushing the tokenizer below a repartition.
    """
    return (
        rows.select(F.col(label).alias("label"), F.explode_outer(tokens).alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("label", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def class_word_counts(rows: DataFrame, label: str = "label", words: str = "words") -> DataFrame:
    """:func:`class_term_counts` of rows that hold every token once, with its number: ``term, n``."""
    found = rows.select(F.col(label).alias("label"), F.explode_outer(words).alias("word")).where("word is not null")
    return found.groupBy("label", F.col("word.term").alias("term")).agg(F.sum("word.n").alias("tf"))


def class_token_totals(counts: DataFrame) -> DataFrame:
    """``(label, n_tokens)`` for classes with at least one token."""
    return counts.groupBy("label").agg(F.sum("tf").alias("n_tokens"))


def fit_vocabulary(counts: DataFrame, vocab_size: int = VOCAB_SIZE, min_df: int = MIN_DF) -> DataFrame:
    """``(term_id, term, total, df)``: the vocabulary in rank order.

    No rows when no term reaches ``min_df``.
    """
    order = [F.col("total").desc(), F.col("term")]
    top = (
        counts.groupBy("term")
        .agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
        .where(F.col("df") >= min_df)
        .orderBy(*order)
        .limit(vocab_size)
    )
    # At most vocab_size rows reach this window.
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_id"),
        "term",
        "total",
        "df",
    )


def class_count(counts: DataFrame) -> F.Column:
    """``m``, the number of classes with at least one token, as a scalar."""
    return counts.select(F.count_distinct("label")).scalar()


def fit_idf(vocabulary: DataFrame, counts: DataFrame) -> DataFrame:
    """``(term, df, m, idf)`` for every vocabulary term."""
    m = class_count(counts)
    return vocabulary.select(
        "term",
        "df",
        m.alias("m"),
        F.log((m + F.lit(1)) / (F.col("df") + F.lit(1))).alias("idf"),
    )


def vocabulary_term_counts(counts: DataFrame, vocabulary: DataFrame, vocab_size: int) -> DataFrame:
    """``(label, term, tf)`` restricted to vocabulary terms."""
    vocab = vocabulary.select("term")
    if vocab_size <= MAX_BROADCAST_VOCAB:
        vocab = F.broadcast(vocab)
    return counts.join(vocab, "term").select("label", "term", "tf")


def tfidf_weights(counts: DataFrame, idf: DataFrame, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """``(label, term, tf, score)`` with ``score = tf * idf``, unnormalized."""
    table = idf.select("term", "idf")
    if vocab_size <= MAX_BROADCAST_VOCAB:
        table = F.broadcast(table)
    return counts.join(table, "term").select(
        "label", "term", "tf", (F.col("tf") * F.col("idf")).alias("score")
    )


def term_weight_map(weights: DataFrame, labels: DataFrame) -> DataFrame:
    """``(label, weights)``: each class's scores as one map from term to score.

    Every label of ``labels`` keeps a row; one without vocabulary terms gets
    an empty map.  A map holds at most ``vocab_size`` entries.
    """
    maps = weights.groupBy("label").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("term", "score")))).alias("weights")
    )
    empty = F.create_map().cast("map<string,double>")
    return labels.select("label").join(maps, "label", "left").select(
        "label", F.coalesce("weights", empty).alias("weights")
    )


def explode_term_weights(maps: DataFrame) -> DataFrame:
    """``(label, term, score)``: one row per map entry; empty maps vanish."""
    return maps.select("label", F.explode("weights").alias("term", "score"))


def top_keywords(weights: DataFrame, k: int = TOP_K, label: str = "label") -> DataFrame:
    """``(label, rank, term, score)``: each class's ``k`` best terms.

    Ranked by score rounded to nine decimals, descending, then by term; the
    window holds one class's vocabulary terms, at most ``vocab_size`` rows,
    and Spark plans it as a per-group limit.
    """
    order = Window.partitionBy(label).orderBy(F.round("score", 9).desc(), F.col("term"))
    return (
        weights.select(label, "term", "score", F.row_number().over(order).alias("rank"))
        .where(F.col("rank") <= k)
        .select(label, F.col("rank").cast("int").alias("rank"), "term", "score")
    )


def collect_keywords(ranked: DataFrame, label: str = "label") -> DataFrame:
    """``(label, keywords, scores)``: ranked terms gathered in rank order."""
    entries = F.array_sort(F.collect_list(F.struct("rank", "term", "score")))
    return ranked.groupBy(label).agg(entries.alias("_e")).select(
        label,
        F.transform("_e", lambda e: e["term"]).alias("keywords"),
        F.transform("_e", lambda e: e["score"]).alias("scores"),
    )


def preview_weights(exploded: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` term-weight rows by label, then term."""
    return exploded.orderBy("label", "term").limit(n)


@dataclass
class KeywordModel:
    """The tables of one keyword-mining run, all lazy DataFrames."""

    counts: DataFrame  # label, term, tf (all terms)
    vocabulary: DataFrame  # term_id, term, total, df
    idf: DataFrame  # term, df, m, idf
    weights: DataFrame  # label, term, tf, score
    ranked: DataFrame  # label, rank, term, score


def mine_keywords(
    rows: DataFrame | None = None,
    label: str = "label",
    tokens: str = "tokens",
    vocab_size: int = VOCAB_SIZE,
    min_df: int = MIN_DF,
    k: int = TOP_K,
    counts: DataFrame | None = None,
) -> KeywordModel:
    """Run the whole chain from tokenized rows, or from ``counts``, to ranked keywords.

    The class-term counts feed the vocabulary, ``m`` and the weights, so they
    are checkpointed once to the shared checkpoint folder (cutting the
    tokenizer out of the lineage) unless ``counts`` is passed in.
    """
    if counts is None:
        counts = class_term_counts(rows, label, tokens).checkpoint()
    vocabulary = fit_vocabulary(counts, vocab_size, min_df)
    idf = fit_idf(vocabulary, counts)
    weights = tfidf_weights(counts, idf, vocab_size)
    ranked = top_keywords(weights, k)
    return KeywordModel(counts, vocabulary, idf, weights, ranked)
