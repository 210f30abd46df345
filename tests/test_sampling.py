"""Hash-ordered negatives, splits and one-vs-rest examples against brute force."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from termfit.operators import sampling
from termfit.operators.sampling import split_of, take_in_hash_order, uniform_count


def h(salt: str, x) -> int:
    return int(hashlib.md5(f"{salt}:{x}".encode()).hexdigest()[:8], 16)


def brute_take(keys, target, need):
    rows = sorted((h("neg", i), i, lab, c) for i, lab, c in keys if lab != target)
    out = []
    for _, i, lab, c in rows:
        for _ in range(c):
            if len(out) < need:
                out.append(i)
    return sorted(out)


def _keys(seed=7, n=300):
    rng = random.Random(seed)
    labels = ["hot"] * 5 + ["a", "b", "c", "d"]
    # Ids are sparse; some ids repeat (copies), and one class holds most rows.
    return [(rng.randrange(10**15, 10**16), rng.choice(labels), 1 + (rng.random() < 0.1) * rng.randrange(1, 4)) for _ in range(n)]


@pytest.mark.parametrize("step_bits, slice_bits", [(0, 29), (2, 16), (5, 26)])
def test_take_in_hash_order_matches_brute_force(spark, monkeypatch, step_bits, slice_bits):
    monkeypatch.setattr(sampling, "STEP_BITS", step_bits)
    monkeypatch.setattr(sampling, "SLICE_BITS", slice_bits)
    keys = {k[0]: k for k in _keys()}.values()
    df = spark.createDataFrame(list(keys), "id long, label string, copies long")
    needs = {"hot": 120, "a": 7, "b": 0, "c": 10_000}
    targets = spark.createDataFrame(list(needs.items()), "target string, need long")
    got = take_in_hash_order(df, targets, "id").collect()
    for target, need in needs.items():
        ids = sorted(i for r in got if r["target"] == target for i in [r["id"]] * r["take"])
        assert ids == brute_take(keys, target, need), target
        assert all(r["label"] != r["target"] for r in got)


def test_buckets_follow_the_hash_order_and_stay_few(spark):
    hashes = sorted({0, 1, 2, 2**32 - 1, *(2**i + d for i in range(2, 32) for d in (-1, 0, 1)), *(random.Random(1).choices(range(2**32), k=500))})
    df = spark.createDataFrame([(x,) for x in hashes], "h long").select("h", sampling.hash_bucket(F.col("h")).alias("b"))
    found = [r.b for r in sorted(df.collect())]
    assert found == sorted(found) and found[0] == 0 and found[-1] == (33 - sampling.STEP_BITS) * 2**sampling.STEP_BITS - 1


def test_many_small_targets_rank_few_rows(spark):
    labels = F.concat(F.lit("t"), (F.col("id") % 300).cast("string"))
    keys = spark.range(30_000).select("id", labels.alias("label"), F.lit(1).alias("copies"))
    keys = keys.withColumn("_b", sampling.hash_bucket(sampling.unit_hash("neg", "id")))
    targets = keys.groupBy(F.col("label").alias("target")).agg(F.count("*").alias("need"))
    cells = sampling.needed_buckets(keys, targets)
    taken, ranked = cells.agg(F.sum(F.coalesce("_left", "_others")), F.sum(F.when(F.col("_left").isNotNull(), F.col("_others")))).first()
    assert taken == 30_000 and (ranked or 0) <= taken / 8
    assert take_in_hash_order(keys.drop("_b"), targets.where("false"), "id").count() == 0


def test_split_is_reproducible_and_about_seventy_percent(spark):
    df = spark.range(0, 20000).select(F.col("id").alias("posting_id"))
    a = df.select("posting_id", split_of("posting_id").alias("s"))
    b = df.repartition(7).select("posting_id", split_of("posting_id").alias("s"))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("s = 'train'").count() / 20000
    assert 0.68 < share < 0.72
    for r in a.limit(50).collect():
        assert (r["s"] == "train") == (h("split", r["posting_id"]) < 0.7 * 2**32)


def test_uniform_count_is_between_one_and_n():
    for n in [1, 5, 143, 10_000]:
        c = uniform_count("产品经理", n)
        assert 1 <= c <= n
    assert uniform_count("x", 0) == 1


def test_expand_copies_splits_hot_rows(spark):
    from termfit.operators.sampling import expand_copies

    df = spark.createDataFrame([(1, 3), (2, 25), (3, 1)], "id long, take long")
    got = expand_copies(df, chunk=4).groupBy("id").count().collect()
    assert {r["id"]: r["count"] for r in got} == {1: 3, 2: 25, 3: 1}
