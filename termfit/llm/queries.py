"""Corpus jobs with production settings: each reads a whole table and returns its result.

Tokenizer files are found in the folder ``tokenizers``, by default the one named by the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from termfit.layout import read_table
from termfit.llm import (
    hidden_markov,
    lexical_search,
    line_dedup,
    ngram_join,
    pieces,
    quality_rules,
    secret_scan,
    sharding,
    source_mixing,
    token_counts,
    toxicity,
    whitening,
)


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json", tokenizers))


def scan_secrets(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Credentials in every document: counts, a hash over the pattern spans, all spans."""
    docs = read_table(spark, data_dir, "documents")
    return secret_scan.secret_digest(secret_scan.find_secrets(docs, _tokenizer("byte_bpe_50k.json", tokenizers)))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is toxic, learnt from the labelled ones."""
    return toxicity.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with weighted sources takes from every document."""
    return source_mixing.mix_sizes(read_table(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality_rules.judge_documents(read_table(spark, data_dir, "documents"))


def encode_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    docs = read_table(spark, data_dir, "documents")
    return pieces.encode_documents(docs, _tokenizer("piece_bpe_32k.model", tokenizers))


def join_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document is in, and its number of links."""
    return ngram_join.similar_documents(read_table(spark, data_dir, "documents"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; one in seven is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    return hidden_markov.score_texts(docs, toxicity.held_out(F.col("doc_id"), 7, 2))


def cut_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that occur earlier in the corpus."""
    cut = line_dedup.without_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "text", F.col("edits.lines").alias("n_lines"), F.col("edits.removed").alias("n_removed"))


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every vector."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def rank_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match the wording of every benchmark item."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document lies after writing the corpus into 16 shards of equal bytes."""
    written = sharding.shard_documents(read_table(spark, data_dir, "documents"))
    text = F.col("doc.text")
    return written.select(
        "doc.doc_id",
        sharding.text_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("number").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
