"""Streaming scoring equals batch scoring and survives a stop and restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termfit.functions.segment import Lexicon
from termfit.operators.score import match_bank
from termfit.plans.common import standard_tokens
from termfit.sources.roles import RoleModel
from termfit.streaming.scoring import category_results, read_resume_stream, start

BANK = [
    RoleModel(1, "数据", 0, None, ("数据", "分析"), tuple([1.0, 1.0] + [0.0] * 18), -0.5),
    RoleModel(2, "开发", 1, None, ("Java",), tuple([2.0] + [0.0] * 19), -1.0),
]
FREQS = {"数据": 50, "分析": 50, "开发": 30}

# Made-up résumé texts, with a null, an empty text and a repeated row.
TEXTS = ["数据分析师", None, "", "Java开发", "Java开发", "数据，Java", "无关内容"]


def _arrive(folder, name, rows):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    table = pa.table({"resume_id": pa.array([r[0] for r in rows], pa.int64()), "text": pa.array([r[1] for r in rows], pa.string())})
    pq.write_table(table, f"{folder}/{name}.parquet")


def test_stream_equals_batch_and_restarts_without_loss(spark, scratch):
    lex = Lexicon(spark, FREQS)
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    src = f"{scratch}/in"
    _arrive(src, "a", rows[:2])
    _arrive(src, "b", rows[2:4])
    schema = spark.createDataFrame(rows, "resume_id long, text string").schema

    def run():
        stream = read_resume_stream(spark, src, schema, max_files_per_trigger=1)
        q = start(category_results(stream, lex, BANK), f"{scratch}/out", f"{scratch}/ck")
        q.awaitTermination()
        return spark.read.parquet(f"{scratch}/out")

    assert run().count() == 4
    _arrive(src, "c", rows[4:])
    run()
    got = run()
    batch = spark.createDataFrame(rows, "resume_id long, text string")
    batch = match_bank(batch.withColumn("tokens", standard_tokens(lex, F.coalesce("text", F.lit("")))), BANK)
    assert sorted(got.collect()) == sorted(batch.collect())
    assert [r["categories"] for r in got.where("resume_id in (1, 2)").collect()] == [[], []]


def test_role_stream_job_resumes_from_its_checkpoint(spark, sf0001, scratch):
    from termfit.plans.scoring import score_role_fit
    from termfit.streaming.scoring import role_fit_stream

    src = f"{scratch}/arrivals"
    resumes = spark.read.parquet(f"{sf0001}/resumes.parquet").select("resume_id", "text").collect()
    half = len(resumes) // 2
    _arrive(src, "first", [(r["resume_id"], r["text"]) for r in resumes[:half]])
    kwargs = dict(source_dir=src, file_glob="*.parquet", output_dir=f"{scratch}/out", checkpoint_dir=f"{scratch}/ck")
    assert role_fit_stream(spark, sf0001, **kwargs).count() == half
    _arrive(src, "second", [(r["resume_id"], r["text"]) for r in resumes[half:]])
    got = role_fit_stream(spark, sf0001, **kwargs)
    want = score_role_fit(spark, sf0001)
    cols = ["resume_id", "features", "margin", "prediction"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_the_table_as_a_file_or_a_folder(spark, sf0001, scratch, parts):
    import os

    from termfit.plans.scoring import match_categories
    from termfit.streaming.scoring import score_stream

    for name in os.listdir(sf0001):
        if name != "resumes.parquet":
            os.symlink(f"{sf0001}/{name}", f"{scratch}/{name}")
    if parts == 1:
        os.symlink(f"{sf0001}/resumes.parquet", f"{scratch}/resumes.parquet")
    else:
        spark.read.parquet(f"{sf0001}/resumes.parquet").repartition(parts).write.parquet(f"{scratch}/resumes.parquet")
    want = match_categories(spark, sf0001).collect()
    assert len(want) and sorted(score_stream(spark, scratch).collect()) == sorted(want)


def test_stream_over_an_empty_folder_gives_no_rows(spark, sf0001, scratch):
    from termfit.streaming.scoring import role_fit_stream

    assert role_fit_stream(spark, sf0001, source_dir=scratch).count() == 0
