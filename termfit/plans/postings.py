"""Jobs that ingest job postings and mine each title's keywords.

A job title is a class; its postings together form one TF-IDF document.
Each job takes the session and the folder holding the tables and returns a
lazy DataFrame (jobs that must leave files behind write them under the
folder named by ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termfit.layout import read_table, run_dir, spread, write_table
from termfit.functions.text import clean_text as clean
from termfit.functions.text import keep_token
from termfit.operators import keywords as kw
from termfit.operators.pooled import pooled_counts
from termfit.plans.common import (
    TARGET_TITLE,
    cleaned_postings,
    counted_postings,
    load_lexicon,
    standard_tokens,
)
from termfit.sources import postings as src
from termfit.sources.lexicon import read_lexicon


# --- reading and cleaning -------------------------------------------------


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings without a null in any of their nine columns, unchanged."""
    return src.drop_incomplete(read_table(spark, data_dir, "postings"))


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete postings renamed to ``(posting_id, label, education, text)``."""
    return src.normalize_columns(drop_incomplete(spark, data_dir))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting's description without its list debris: ``(posting_id, text)``."""
    postings = read_table(spark, data_dir, "postings")
    return postings.select("posting_id", clean("description", 1).alias("text"))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job titles numbered from 0 by descending posting count: ``(label, label_id, n)``."""
    return src.index_labels(normalize_columns(spark, data_dir))


def ingest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned posting table every training job starts from.

    Drops incomplete rows, cleans descriptions and numbers the titles, then
    writes ``(posting_id, label, label_id, education, text)`` as Parquet under
    the shared folder and returns the written table.
    """
    table = src.ingest(spread(read_table(spark, data_dir, "postings")))
    return write_table(table, f"{run_dir(spark, 'postings')}/cleaned")


def ingest_postings_csv(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """The cleaned posting table from exported CSV files, in the form of :func:`ingest_postings`.

    The files are the rows of ``postings_csv``, or those found at ``csv_path``.
    """
    if csv_path:
        raw = src.read_postings_csv(spark, csv_path)
    else:
        raw = src.parse_csv(spread(read_table(spark, data_dir, "postings_csv")), "content", src.CSV_NAMES)
    raw = raw.withColumn("posting_id", F.col("posting_id").cast("long"))
    kept = {old: new for old, new in src.CSV_NAMES.items() if new}
    return write_table(src.ingest(raw, names=kept, columns=src.CSV_NAMES), f"{run_dir(spark, 'postings')}/cleaned")


def read_lexicon_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segmentation lexicon as ``(word, freq)``, one row per word."""
    return read_lexicon(read_table(spark, data_dir, "lexicon_lines"))


def label_one_vs_rest(spark: SparkSession, data_dir: str, target: str = TARGET_TITLE) -> DataFrame:
    """Flag the target title's postings 1 and all others 0: ``(posting_id, label, flag)``."""
    rows = cleaned_postings(spark, data_dir)
    return rows.select("posting_id", "label", (F.col("label") == target).cast("int").alias("flag"))


def label_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned posting with its job category from the curated title map.

    The map is matched on the exact title; unmatched titles get null.
    """
    rows = cleaned_postings(spark, data_dir)
    return categorize(rows, read_table(spark, data_dir, "title_categories")).select(
        "posting_id", "label", "category"
    )


def categorize(rows: DataFrame, title_categories: DataFrame) -> DataFrame:
    """Add ``category`` by exact match of ``label`` to the map's ``title``."""
    cats = title_categories.select(F.col("title").alias("label"), "category")
    return rows.join(cats, "label", "left")


# --- tokens ----------------------------------------------------------------


def segment_with_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw descriptions segmented with the lexicon: ``(posting_id, tokens)``."""
    lex = load_lexicon(spark, data_dir)
    postings = spread(read_table(spark, data_dir, "postings"))
    return postings.select("posting_id", lex.segment("description").alias("tokens"))


def filter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmented raw descriptions after the token filter: ``(posting_id, tokens)``."""
    lex = load_lexicon(spark, data_dir)
    postings = spread(read_table(spark, data_dir, "postings"))
    return postings.select("posting_id", standard_tokens(lex, "description").alias("tokens"))


# --- keyword mining ---------------------------------------------------------


def title_keywords(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = kw.VOCAB_SIZE,
    min_df: int = kw.MIN_DF,
    k: int = kw.TOP_K,
) -> kw.KeywordModel:
    """Keyword mining with one class per job title."""
    counts = kw.class_word_counts(counted_postings(spark, data_dir, load_lexicon(spark, data_dir)))
    return kw.mine_keywords(counts=counts.checkpoint(), vocab_size=vocab_size, min_df=min_df, k=k)


def drop_empty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose postings hold at least one token: ``(label, n_tokens)``."""
    return kw.class_token_totals(title_keywords(spark, data_dir).counts)


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 400 most frequent terms among those in at least 10 titles."""
    return title_keywords(spark, data_dir).vocabulary


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each vocabulary term in each title: ``(label, term, tf)``."""
    mined = title_keywords(spark, data_dir)
    return kw.vocabulary_term_counts(mined.counts, mined.vocabulary, kw.VOCAB_SIZE)


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed IDF of every vocabulary term, titles as documents."""
    return title_keywords(spark, data_dir).idf


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's vocabulary counts weighted by IDF: ``(label, term, tf, score)``."""
    return title_keywords(spark, data_dir).weights


def term_weight_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's TF-IDF weights as one map; titles with tokens but no terms get ``{}``."""
    mined = title_keywords(spark, data_dir)
    return kw.term_weight_map(mined.weights, kw.class_token_totals(mined.counts))


def explode_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight maps back as ``(label, term, score)`` rows."""
    return kw.explode_term_weights(term_weight_map(spark, data_dir))


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's 20 best terms: ``(label, rank, term, score)``."""
    return title_keywords(spark, data_dir).ranked


def preview_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten ``(label, term, score)`` rows in label, term order."""
    return kw.preview_weights(explode_term_weights(spark, data_dir), 10)


def collect_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's keyword profile, terms in rank order: ``(label, keywords)``."""
    return kw.collect_keywords(title_keywords(spark, data_dir).ranked).select("label", "keywords")


def build_title_keywords(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Mine and save every title's keyword profile: ``(label, keywords, scores)``.

    See :func:`save_title_keywords`; ``root`` is by default a fresh folder under the shared one.
    """
    lex = load_lexicon(spark, data_dir)
    counts = kw.class_word_counts(counted_postings(spark, data_dir, lex))
    return save_title_keywords(counts, root or run_dir(spark, "title-keywords"), lex.settings())


def save_title_keywords(counts: DataFrame, root: str, settings: dict) -> DataFrame:
    """Save term counts of titles, the keyword profiles they give, and the tokenizer ``settings``.

    They go to ``counts``, ``profiles`` and ``tokenizer`` under ``root``. The profiles are
    returned. From the counts, later postings can be added without reading earlier ones again.
    """
    spark = counts.sparkSession
    meta = dict(settings, drop_leading=1, vocab_size=kw.VOCAB_SIZE, min_df=kw.MIN_DF, k=kw.TOP_K)
    spark.createDataFrame([(json.dumps(meta, ensure_ascii=False),)], "settings string").write.json(f"{root}/tokenizer")
    counts = write_table(counts, f"{root}/counts")
    return write_table(kw.collect_keywords(kw.mine_keywords(counts=counts).ranked), f"{root}/profiles")


def refresh_title_keywords(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2023-07-01 00:00:00 UTC",
    saved: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Bring saved title keywords up to date with the postings crawled since ``cutoff``.

    ``saved`` is the folder of an earlier run of this job or of :func:`build_title_keywords`
    over all postings before the cutoff; without one these are counted first. Counts of the new
    postings are added to the saved ones, and everything is saved anew under ``root``. Returns
    ``(label, term, old_rank, new_rank)`` for each term of a title's old or new profile.
    """
    lex = load_lexicon(spark, data_dir)
    rows = counted_postings(spark, data_dir, lex, keep=("crawled_at",))
    is_new = F.col("crawled_at") >= F.lit(cutoff).cast("timestamp")
    if saved is None:
        saved = run_dir(spark, "title-keywords")
        save_title_keywords(kw.class_word_counts(rows.where(~is_new)), saved, lex.settings())
    root = root or run_dir(spark, "title-keywords")
    counts = spark.read.parquet(f"{saved}/counts").unionByName(kw.class_word_counts(rows.where(is_new)))
    save_title_keywords(counts.groupBy("label", "term").agg(F.sum("tf").alias("tf")), root, lex.settings())

    def ranks(folder: str, name: str) -> DataFrame:
        profiles = spark.read.parquet(f"{folder}/profiles")
        places = profiles.select("label", F.posexplode("keywords").alias("place", "term"))
        return places.select("label", "term", (F.col("place") + 1).alias(name))

    return ranks(saved, "old_rank").join(ranks(root, "new_rank"), ["label", "term"], "full")


def suggest_title_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """A category for every title that the curated map lacks: ``(label, n, category, similarity)``.

    The TF-IDF vector of a title's postings is compared with that of every category, and with
    that of all titles that are mapped to none; the category is null where this one is nearest
    or nothing is alike. Similarity is the cosine. Of categories equally near, to nine
    decimals, the first by name is taken, and none only as the last.
    """
    rows = counted_postings(spark, data_dir, load_lexicon(spark, data_dir))
    mapped = read_table(spark, data_dir, "title_categories").select(F.col("title").alias("label"), "category", F.lit(True).alias("mapped"))
    rows = rows.join(mapped, "label", "left").withColumn("mapped", F.col("mapped").isNotNull())
    # A class is named by whether it is a title, whether it is the one for none, and its name.
    name = F.when(F.col("mapped"), F.col("category")).otherwise(F.col("label"))
    group = F.struct((~F.col("mapped")).alias("title"), name.isNull().alias("none"), F.coalesce(name, F.lit("")).alias("name"))
    counts = kw.class_word_counts(rows.withColumn("group", group), "group").checkpoint()
    mined = kw.mine_keywords(counts=counts.where("not label.title"), vocab_size=400, min_df=1)
    vectors = kw.tfidf_weights(counts, mined.idf, 400).where("score > 0").select("label", "term", "score").checkpoint()
    lengths = vectors.groupBy("label").agg(F.sqrt(F.sum(F.col("score") ** 2)).alias("length"))
    vectors = vectors.join(lengths, "label").select("label", "term", (F.col("score") / F.col("length")).alias("part"))

    classes = vectors.where("not label.title").select(F.col("label").alias("class"), "term", F.col("part").alias("share"))
    alike = vectors.where("label.title").join(classes, "term").groupBy("label", "class").agg(F.sum(F.col("part") * F.col("share")).alias("similarity"))
    order = F.struct(-F.round("similarity", 9), "class")
    nearest = alike.groupBy(F.col("label.name").alias("label")).agg(
        F.min_by(F.when(~F.col("class.none"), F.col("class.name")), order).alias("category"),
        F.least(F.max("similarity"), F.lit(1.0)).alias("similarity"),
    )
    titles = rows.where("not mapped").groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return titles.join(nearest, "label", "left").select("label", "n", "category", F.coalesce("similarity", F.lit(0.0)).alias("similarity"))


def category_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best words of each job category: ``(category, rank, term, score)``.

    Postings are pooled by category instead of title, with a 400-term
    vocabulary and no minimum class frequency.
    """
    lex = load_lexicon(spark, data_dir)
    rows = categorize(counted_postings(spark, data_dir, lex), read_table(spark, data_dir, "title_categories"))
    rows = rows.where(F.col("category").isNotNull())
    counts = kw.class_word_counts(rows, "category").checkpoint()
    mined = kw.mine_keywords(counts=counts, vocab_size=400, min_df=1, k=20)
    return mined.ranked.withColumnRenamed("label", "category")


def pooled_text_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword mining over each title's pooled text tokenized as one string.

    Words and Han runs at posting boundaries may fuse, as when the texts are
    concatenated before segmenting; counts come from
    :func:`termfit.operators.pooled.pooled_counts`, which never builds a
    title's whole text.  ``(label, rank, term, score)`` at the default
    parameters (400 terms, minimum class frequency 10, 20 keywords).
    """
    lex = load_lexicon(spark, data_dir)
    rows = cleaned_postings(spark, data_dir)
    counts = pooled_counts(rows, lex, "posting_id")
    counts = counts.where(keep_token(F.col("term")))
    return kw.mine_keywords(rows, counts=counts.checkpoint()).ranked
