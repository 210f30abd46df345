"""Matching résumés with saved title models, in tables and in streams."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from termfit.operators.match import ModelIndex
from termfit.plans.common import load_lexicon, resume_tokens
from termfit.sources import models as store
from termfit.sources.roles import RoleModel
from termfit.streaming import releases
from termfit.streaming.scoring import recommend_titles

ROWS = [(1, ["a", "b", "a"]), (2, ["k3", "a", "c"]), (2, ["k3", "a", "c"]), (3, []), (4, None), (5, ["zz"])]


def bank(n: int) -> list[RoleModel]:
    return [
        RoleModel(i, f"m{i}", i, None, ("a", f"k{i % 7}", "", "c", "a"), (0.5, -0.1 * (i % 9), 9.0, 0.3, -0.2) + (0.0,) * 15, 0.2 - 0.001 * i)
        for i in range(n)
    ]


def accepted(models: list[RoleModel], rows: list[tuple]) -> list[tuple]:
    """``id, name, margin`` of every model that accepts a row, worked out slot by slot."""
    found = []
    for number, tokens in rows:
        for m in models:
            margin = m.intercept
            for keyword, weight in zip(m.keywords, m.weights):
                margin += weight if keyword and keyword in (tokens or []) else 0.0
            if margin > 0:
                found.append((number, m.name, margin))
    return sorted(found)


@pytest.mark.parametrize("block", [200_000, 100])
def test_index_matches_like_scoring_every_model(spark, scratch, block):
    store.save_models(spark, bank(400), scratch, {})
    df = spark.createDataFrame(ROWS, "resume_id long, tokens array<string>")
    index = ModelIndex(store.read_model_table(spark, f"{scratch}/manifest"), block)
    got = df.select("resume_id", F.explode(index.matches("tokens"))).select("resume_id", "col.*").collect()
    assert sorted(map(tuple, got)) == accepted(bank(400), ROWS)
    assert len({r.resume_id for r in got}) == 5


def test_no_models_match_nothing(spark, scratch):
    store.save_models(spark, [], scratch, {})
    index = ModelIndex(store.read_model_table(spark, f"{scratch}/manifest"))
    assert spark.createDataFrame(ROWS, "resume_id long, tokens array<string>").select(F.explode(index.matches("tokens"))).count() == 0


def test_recommended_titles_are_those_of_the_saved_models(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    words = [r.word for r in spark.read.parquet(f"{tables}/resumes.parquet").select(F.explode(F.split("text", r"\s+")).alias("word")).distinct().limit(60).collect()]
    rng = random.Random(5)
    models = [RoleModel(i, f"t'{i}", i, None, tuple(rng.sample(words, 5)), tuple(rng.uniform(-1, 1) for _ in range(20)), rng.uniform(-1, 0.3)) for i in range(30)]
    store.save_models(spark, models, scratch, {})
    got = recommend_titles(spark, tables, manifest=f"{scratch}/manifest").collect()
    rows = resume_tokens(spark, tables, load_lexicon(spark, tables)).select("resume_id", "tokens").collect()
    want = accepted(models, [tuple(r) for r in rows])
    assert sorted((r.resume_id, r.label) for r in got) == [w[:2] for w in want] and got
    assert sorted(r.probability for r in got) == pytest.approx(sorted(1 / (1 + math.exp(-w[2])) for w in want))


def test_a_stream_takes_up_new_models_and_repeats_nothing(spark, sf0001, scratch):
    """Made-up résumés: each holds the keyword of every model set."""
    day = lambda n: dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)
    arrive = lambda name, rows: spark.createDataFrame(rows, releases.RESUME_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    for name in ("first", "second"):
        store.save_models(spark, [RoleModel(1, name, 0, None, ("word",), (1.0,) + (0.0,) * 19, -0.5)], f"{scratch}/{name}", {})
    run = lambda: releases.score_with_releases(
        spark, sf0001, f"{scratch}/register", f"{scratch}/out", f"{scratch}/checkpoint", f"{scratch}/in", max_files_per_trigger=1
    )
    release = lambda when, name: releases.release_models(spark, f"{scratch}/register", when, f"{scratch}/{name}/manifest")
    rows = lambda df: sorted((r.resume_id, r.titles) for r in df.collect())

    arrive("a", [(1, "word", day(1)), (2, "word", day(5)), (2, "word", day(5)), (3, None, day(5))])
    release("2024-01-03 00:00:00 UTC", "first")
    before = [(1, []), (2, ["first"]), (2, ["first"]), (3, [])]
    assert rows(run()) == before
    release("2024-01-10 00:00:00 UTC", "second")
    arrive("b", [(4, "word", day(9)), (5, "word", day(10)), (6, "other", day(11))])
    after = before + [(4, ["first"]), (5, ["second"]), (6, [])]
    assert rows(run()) == after and rows(run()) == after


def test_a_batch_that_is_scored_again_is_skipped(spark, sf0001, scratch):
    batch = spark.createDataFrame([(1, "word", dt.datetime(2024, 1, 1))], releases.RESUME_SCHEMA)
    score = releases.batch_scorer(f"{scratch}/register", f"{scratch}/out", load_lexicon(spark, sf0001))
    for number in (0, 0, 1):
        score(batch, number)
    assert releases.read_scores(spark, f"{scratch}/out").count() == 2


def test_matches_are_handed_on_in_parts(spark, monkeypatch):
    import pandas as pd

    from termfit.operators import match

    monkeypatch.setattr(match, "AT_ONCE", 3)
    models = pd.DataFrame(
        [(i, f"m{i}", slot, term, w) for i in range(2) for slot, term, w in ((-1, None, -0.5), (0, "a", 1.0))],
        columns=["role_id", "name", "slot", "term", "weight"],
    )
    index = ModelIndex(spark.createDataFrame(models, "role_id long, name string, slot int, term string, weight double"))
    rows = spark.createDataFrame([(i, ["a"] if i % 3 else None) for i in range(20)], "id int, tokens array<string>").coalesce(1)
    got = {r["id"]: [m["label"] for m in r["found"]] for r in rows.select("id", index.matches("tokens").alias("found")).collect()}
    assert got == {i: ["m0", "m1"] if i % 3 else [] for i in range(20)}
