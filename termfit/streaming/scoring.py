"""Scoring résumés continuously as they arrive.

Scoring is stateless: each row's result depends only on its own text and
the models, which are loaded once when the stream starts.  Late, out-of-order
and repeated rows are scored like any other, with no watermark and no state.
Results are appended to a Parquet folder by Spark's file sink, whose commit
log together with the checkpoint makes a stopped and restarted stream write
every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termfit.functions.segment import Lexicon
from termfit.layout import exists, run_dir
from termfit.operators import score
from termfit.operators.match import ModelIndex
from termfit.plans.common import ROLE_ID, load_lexicon, resume_text_tokens
from termfit.plans.scoring import category_models, single_role
from termfit.plans.training import train_role_classifiers
from termfit.sources.models import read_model_table
from termfit.sources.roles import RoleModel


#: What scoring reads of a résumé; files may hold more columns.
RESUME_SCHEMA = "resume_id bigint, text string"


def resume_table_stream(spark: SparkSession, data_dir: str, schema: str = RESUME_SCHEMA) -> DataFrame:
    """The résumé table of ``data_dir`` as a stream, be it one file or a folder of parts.

    The path is written as a pattern because only those may name a single file.
    """
    return spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/resume[s].parquet")


def read_resume_stream(
    spark: SparkSession,
    source_dir: str,
    schema,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Résumé files arriving in ``source_dir`` as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _tokens(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    return df.withColumn("tokens", resume_text_tokens(lexicon))


def category_results(df: DataFrame, lexicon: Lexicon, bank: list[RoleModel]) -> DataFrame:
    """``(resume_id, categories)``: the batch transform, applied to each micro-batch."""
    return score.match_bank(_tokens(df, lexicon), bank)


def role_results(df: DataFrame, lexicon: Lexicon, model: RoleModel) -> DataFrame:
    """``(resume_id, features, margin, probability, prediction)`` for one role."""
    return score.score_one(_tokens(df, lexicon), model)


def title_results(df: DataFrame, lexicon: Lexicon, index: ModelIndex) -> DataFrame:
    """``(resume_id, label, probability)``: one row for every title whose model accepts a résumé."""
    found = _tokens(df, lexicon).select("resume_id", F.explode(index.matches("tokens")).alias("match"))
    return found.select("resume_id", "match.label", score.probability_of(F.col("match.margin")).alias("probability"))


def start(results: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream's results to ``output_dir``, tracking progress in ``checkpoint_dir``.

    ``available_now`` processes whatever has arrived and stops; otherwise the
    query keeps running and picks up new files as they land.
    """
    writer = (
        results.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output_dir)


def _run(
    spark: SparkSession,
    data_dir: str,
    name: str,
    build,
    source_dir: str | None,
    file_glob: str,
    output_dir: str | None,
    checkpoint_dir: str | None,
    available_now: bool,
    max_files_per_trigger: int | None,
):
    lexicon = load_lexicon(spark, data_dir)
    if source_dir is None:
        source = resume_table_stream(spark, data_dir)
    else:
        source = read_resume_stream(spark, source_dir, RESUME_SCHEMA, file_glob, max_files_per_trigger)
    results = build(source, lexicon)
    root = run_dir(spark, name)
    out = output_dir or f"{root}/out"
    query = start(results, out, checkpoint_dir or f"{root}/checkpoint", available_now)
    if not available_now:
        return query
    query.awaitTermination()
    if not exists(spark, out):  # nothing has arrived yet
        return spark.createDataFrame([], results.schema)
    return spark.read.schema(results.schema).parquet(out)


def score_stream(
    spark: SparkSession,
    data_dir: str,
    source_dir: str | None = None,
    file_glob: str = "*.parquet",
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    manifest: str | None = None,
):
    """Score arriving résumé files with the nine category models.

    Models and lexicon come from ``data_dir``, or the models from the
    ``manifest`` of a training job, and are fixed for the run;
    résumé files are read from ``source_dir`` (by default the résumé table in
    ``data_dir``).  With ``available_now`` the stream processes what has
    arrived, stops and returns the appended results ``(resume_id,
    categories)``; otherwise it keeps running and the ``StreamingQuery`` is
    returned.  Reusing ``checkpoint_dir`` and ``output_dir`` resumes a stopped
    stream without losing or repeating rows.
    """
    return _run(
        spark, data_dir, "category-stream",
        lambda src, lex: category_results(src, lex, category_models(spark, data_dir, manifest)),
        source_dir, file_glob, output_dir, checkpoint_dir, available_now, max_files_per_trigger,
    )


def role_fit_stream(
    spark: SparkSession,
    data_dir: str,
    source_dir: str | None = None,
    file_glob: str = "*.parquet",
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    manifest: str | None = None,
    role_id: int = ROLE_ID,
):
    """Score arriving résumé files with the single role model, like :func:`score_stream`.

    Results are ``(resume_id, features, margin, probability, prediction)``.
    """
    return _run(
        spark, data_dir, "role-stream",
        lambda src, lex: role_results(src, lex, single_role(spark, data_dir, manifest, role_id)),
        source_dir, file_glob, output_dir, checkpoint_dir, available_now, max_files_per_trigger,
    )


def recommend_titles(
    spark: SparkSession,
    data_dir: str,
    source_dir: str | None = None,
    file_glob: str = "*.parquet",
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    manifest: str | None = None,
):
    """Recommend job titles to arriving résumés, like :func:`score_stream`.

    The models are those of ``manifest``; without one, a model is first trained and saved for
    every title that has enough postings. Results are ``(resume_id, label, probability)``, any
    number of rows for a résumé.
    """
    if manifest is None:
        root = run_dir(spark, "role-models")
        train_role_classifiers(spark, data_dir, root)
        manifest = f"{root}/manifest"
    index = ModelIndex(read_model_table(spark, manifest))
    return _run(
        spark, data_dir, "title-stream", lambda src, lex: title_results(src, lex, index),
        source_dir, file_glob, output_dir, checkpoint_dir, available_now, max_files_per_trigger,
    )
