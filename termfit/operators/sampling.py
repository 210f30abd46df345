"""Reproducible one-vs-rest labelling, splitting and negative sampling.

All randomness comes from :func:`termfit.functions.text.unit_hash` of a salt
and the row id, so every result is the same under any partitioning and on a
rerun.  Rows that share an id are copies of one another.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termfit.functions.text import unit_hash
from termfit.layout import run_dir, write_table

# Salts of the hash orders used for negatives, their count and the split.
NEG_SALT = "neg"
SIZE_SALT = "size"
SPLIT_SALT = "split"

TRAIN_FRACTION = 0.7

# Leading bits, after the first 1, that tell the buckets of a hash apart.
STEP_BITS = 5

# Trailing bits of a hash that are the same slice: 1/65536 of all rows are in each.
SLICE_BITS = 16


def split_of(id_col: str | Column, train_fraction: float = TRAIN_FRACTION, salt: str = SPLIT_SALT) -> Column:
    """'train' when the id's hash falls below ``train_fraction`` of 2**32, else 'test'."""
    return F.when(unit_hash(salt, id_col) < F.lit(train_fraction * 2.0**32), "train").otherwise("test")


def flag_target(label: str | Column, target: str) -> Column:
    """1 for rows of the target class (exact match), 0 for all others."""
    c = F.col(label) if isinstance(label, str) else label
    return (c == F.lit(target)).cast("int")


def uniform_count(target: str, n: int, salt: str = SIZE_SALT) -> int:
    """``floor(U * n) + 1`` with ``U = h(salt, target) / 2**32`` (the same hash as :func:`unit_hash`)."""
    u = int(hashlib.md5(f"{salt}:{target}".encode("utf-8")).hexdigest()[:8], 16) / 2.0**32
    return int(math.floor(u * n)) + 1


def hash_bucket(h: Column) -> Column:
    """A bucket for each 32-bit hash, in hash order, as wide as 1/32 to 1/64 of the hashes before it.

    Buckets are told apart by the position of the first 1 and the ``STEP_BITS`` bits after
    it, so there are fewer than a thousand, fine for small hashes and coarse for large ones.
    """
    dropped = F.greatest(F.length(F.bin(h)) - F.lit(STEP_BITS + 1), F.lit(0))
    return (dropped * 2**STEP_BITS + F.call_function("shiftright", h, dropped)).cast("int")


def needed_buckets(keys: DataFrame, targets: DataFrame, label: str = "label") -> DataFrame:
    """``target, _b, _others, _left``: the buckets from which each target takes rows.

    ``_others`` counts the rows of other classes there. ``_left`` is null where all of them
    are taken, else how many are; a target has at most one such bucket.
    """
    counts = keys.groupBy(label, "_b").agg(F.sum("copies").alias("_c"))
    total = counts.groupBy("_b").agg(F.sum("_c").alias("_all"))
    own = counts.select(F.col(label).alias("target"), "_b", F.col("_c").alias("_own"))
    before = Window.partitionBy("target").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    others = F.col("_all") - F.coalesce("_own", F.lit(0))
    last = (33 - STEP_BITS) * 2**STEP_BITS - 1
    return (
        targets.select("target", "need", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("_b"))
        .join(F.broadcast(total), "_b")
        .join(own, ["target", "_b"], "left")
        .select("target", "_b", "need", others.alias("_others"))
        .withColumn("_room", F.col("need") - F.coalesce(F.sum("_others").over(before), F.lit(0)))
        .where("_others > 0 and _room > 0")
        .select("target", "_b", "_others", F.when(F.col("_others") > F.col("_room"), F.col("_room")).alias("_left"))
    )


def take_in_hash_order(keys: DataFrame, targets: DataFrame, id_col: str, label: str = "label", salt: str = NEG_SALT) -> DataFrame:
    """For every target, the first ``need`` rows of other classes in hash order.

    ``keys`` has one row per distinct id with its ``label`` and ``copies``
    (how many identical rows share the id), plus any payload columns.
    ``targets`` has ``(target, need)``.  Rows are ordered by
    ``h(salt, id)``, then id; copies of an id are adjacent.  The result is
    ``(target, <keys columns>, take)`` where ``take`` is how many copies of the
    id are chosen for the target.  Rows without a label belong to no class and
    are never taken.

    Rows are counted by bucket of their hash (see :func:`hash_bucket`).  A
    target takes whole buckets as long as they fit. The one that does not fit is
    counted again by finer slices of the hash, and rows are ranked within a slice only.
    """
    h = unit_hash(salt, id_col)
    k = keys.where(F.col(label).isNotNull()).withColumn("_h", h).withColumn("_b", hash_bucket(F.col("_h")))
    cells = write_table(needed_buckets(k, targets, label), run_dir(keys.sparkSession, "buckets"))
    last = cells.agg(F.max("_b")).first()[0]
    # Rows beyond the last bucket that any target needs are not even shuffled.
    met = k.where(F.col("_b") <= F.lit(last)).join(cells, "_b").where(F.col(label) != F.col("target"))
    taken_whole = met.where("_left is null").select("target", *keys.columns, F.col("copies").alias("take"))
    edge = met.where("_left is not null").withColumn("_slice", F.call_function("shiftright", F.col("_h"), F.lit(SLICE_BITS)))
    slices = edge.groupBy("target", "_slice").agg(F.sum("copies").alias("_size"))
    earlier = Window.partitionBy("target").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("target", "_slice", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    ranked = Window.partitionBy("target", "_slice").orderBy("_h", id_col).rowsBetween(Window.unboundedPreceding, -1)
    taken_edge = (
        edge.join(starts, ["target", "_slice"])
        .where("_start < _left")
        .withColumn("_prev", F.col("_start") + F.coalesce(F.sum("copies").over(ranked), F.lit(0)))
        .withColumn("take", F.least(F.col("copies"), F.col("_left") - F.col("_prev")))
        .where(F.col("take") > 0)
        .select("target", *keys.columns, "take")
    )
    return taken_whole.unionByName(taken_edge)


# Copies of one row generated by one task; rows with more are split into
# chunks of this size that are spread over the cluster before expanding.
COPY_CHUNK = 100_000


def expand_copies(df: DataFrame, count: str = "take", chunk: int = COPY_CHUNK) -> DataFrame:
    """Repeat each row ``count`` times (restoring copies), dropping the column.

    A row with more than ``chunk`` copies (one posting repeated a billion
    times, say) is first cut into chunk rows, which alone are redistributed,
    so no single task generates all of its copies.  The rows are written to the
    shared folder first, since both kinds are read from them.
    """
    df = write_table(df, run_dir(df.sparkSession, "copies"))
    c = F.col(count)
    cold = df.where(c <= chunk)
    hot = (
        df.where(c > chunk)
        .withColumn("_part", F.explode(F.sequence(F.lit(0), F.floor((c - 1) / chunk).cast("int"))))
        .withColumn(count, F.least(F.lit(chunk), c - F.col("_part") * chunk))
        .repartition(F.col("_part"))
        .drop("_part")
    )
    both = cold.unionByName(hot)
    return both.withColumn("_rep", F.explode(F.sequence(F.lit(1), F.col(count)))).drop("_rep", count)
