"""Scoring arriving résumés while their models are retrained.

Every trained model set is released from some time on, and a register lists all sets. A running
stream reads the register before each batch, so it takes up a new set without a restart. A
résumé is scored by the latest set released when it was received, whenever the batch runs.

A batch is written to a folder of its own and counts once the folder is complete. A batch that
is repeated after a stop finds its complete folder and is skipped, so no row is lost or doubled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termfit.functions.segment import Lexicon
from termfit.layout import complete_folders, exists, run_dir, write_table
from termfit.operators.match import ModelIndex
from termfit.plans.common import counted_postings, load_lexicon, resume_text_tokens
from termfit.plans.training import train_titles, write_words
from termfit.sources.models import read_model_table
from termfit.streaming.scoring import read_resume_stream, resume_table_stream

RESUME_SCHEMA = "resume_id bigint, text string, received_at timestamp"
RESULT_SCHEMA = "resume_id bigint, released timestamp, titles array<string>"


def release_models(spark: SparkSession, register: str, released: str, manifest: str) -> None:
    """Add the model set of ``manifest`` to the register, for résumés from ``released`` on."""
    row = spark.createDataFrame([(manifest,)], "manifest string")
    row.withColumn("released", F.lit(released).cast("timestamp")).coalesce(1).write.mode("append").parquet(register)


def batch_scorer(register: str, output_dir: str, lexicon: Lexicon) -> Callable[[DataFrame, int], None]:
    """The function that scores one batch; every model set is loaded once."""
    loaded: dict[str, ModelIndex] = {}

    def score(batch: DataFrame, number: int) -> None:
        spark, folder = batch.sparkSession, f"{output_dir}/batch={number}"
        if complete_folders(spark, f"{folder}/*"):
            return
        sets = spark.read.parquet(register).orderBy("released").collect() if exists(spark, register) else []
        starts = [F.lit(s["released"]) for s in sets]
        since = lambda i: F.col("received_at") >= starts[i] if i < len(sets) else F.lit(False)
        none = F.array().cast("array<string>")
        parts = [batch.where(~since(0)).select("resume_id", F.lit(None).cast("timestamp").alias("released"), none.alias("titles"))]
        for i, entry in enumerate(sets):
            manifest = entry["manifest"]
            if manifest not in loaded:
                loaded[manifest] = ModelIndex(read_model_table(spark, manifest))
            titles = F.array_sort(F.transform(loaded[manifest].matches("tokens"), lambda m: m["label"]))
            rows = batch.where(since(i) & ~since(i + 1)).withColumn("tokens", resume_text_tokens(lexicon))
            parts.append(rows.select("resume_id", starts[i].alias("released"), titles.alias("titles")))
        write_table(reduce(DataFrame.unionByName, parts), f"{folder}/{uuid.uuid4().hex[:12]}")

    return score


def read_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """All rows of complete batches: ``(resume_id, released, titles)``."""
    folders = complete_folders(spark, f"{output_dir}/batch=*/*")
    return spark.read.schema(RESULT_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], RESULT_SCHEMA)


def score_with_releases(
    spark: SparkSession,
    data_dir: str,
    register: str,
    output_dir: str,
    checkpoint_dir: str,
    source_dir: str | None = None,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Recommend titles to arriving résumés with the model sets in ``register``.

    Résumé files are read from ``source_dir``, by default the résumé table of ``data_dir``. With
    ``available_now`` the stream processes what has arrived, stops and returns all results so
    far; otherwise it keeps running and the ``StreamingQuery`` is returned. Reusing both
    ``output_dir`` and ``checkpoint_dir`` resumes a stopped stream.
    """
    if source_dir is None:
        source = resume_table_stream(spark, data_dir, RESUME_SCHEMA)
    else:
        source = read_resume_stream(spark, source_dir, RESUME_SCHEMA, file_glob, max_files_per_trigger)
    writer = source.writeStream.option("checkpointLocation", checkpoint_dir)
    writer = writer.foreachBatch(batch_scorer(register, output_dir, load_lexicon(spark, data_dir)))
    if not available_now:
        return writer.trigger(processingTime="10 seconds").start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_scores(spark, output_dir)


def retrain_while_scoring(
    spark: SparkSession,
    data_dir: str,
    releases: tuple[str, ...] = ("2023-01-01 00:00:00 UTC", "2024-01-01 00:00:00 UTC"),
) -> DataFrame:
    """Every résumé's titles under the models that were current when it was received.

    Each release has one model for every title with enough postings crawled before it. The
    postings are segmented once for all of them. ``(resume_id, released, titles)``; résumés
    received before the first release have no titles.
    """
    root, lexicon = run_dir(spark, "releases"), load_lexicon(spark, data_dir)
    rows = counted_postings(spark, data_dir, lexicon, keep=("crawled_at",))
    rows = write_words(rows.select("posting_id", "label", "words", "crawled_at"))
    for number, released in enumerate(releases):
        known = rows.where(F.col("crawled_at") < F.lit(released).cast("timestamp")).drop("crawled_at")
        train_titles(known, f"{root}/models-{number}", lexicon.settings())
        release_models(spark, f"{root}/register", released, f"{root}/models-{number}/manifest")
    return score_with_releases(spark, data_dir, f"{root}/register", f"{root}/out", f"{root}/checkpoint")
