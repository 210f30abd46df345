"""Mixing sources to target weights by hash thresholds, without sorting.

Every document has a fixed pseudo-random position between 0 and 1, a hash of its id. A
source that is to give half of its words gives the documents below a threshold. The
threshold is found from histograms: words summed by source and hash bucket show in which
bucket the budget is used up, and only that bucket is split further. Sources that are to
give more than they hold are taken whole as often as fits, and a threshold picks the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from termfit.layout import run_dir, write_table
from termfit.llm.columns import words

#: Bits of the hash that each histogram resolves, and how many are nested.
BUCKET_BITS, LEVELS = 12, 3


def _position(key: Column, level: int) -> Column:
    """The leading bits of ``key``'s hash that histograms up to ``level`` resolve."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - BUCKET_BITS * level)


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3
) -> DataFrame:
    """Share all words among the sources by weight, none above ``most`` times its size.

    ``sizes`` has ``source`` and ``size``. Sources take the weights in turn, by code
    point with null last. With every source at ``min(most * size, level * weight)``, what
    a full source cannot take is shared among the others; ``level`` is the highest value
    got by filling the sources in the order in which they become full. The two windows
    see one row for each source.
    """
    w = F.element_at(
        F.array(*map(F.lit, weights)),
        (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1,
    )
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", w)
    by_full = Window.orderBy(most * F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_full.rowsBetween(Window.unboundedPreceding, -1)
    after = by_full.rowsBetween(0, Window.unboundedFollowing)
    everything = by_full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum(most * F.col("source_size")).over(before), F.lit(0)
    )
    return (
        per.withColumn("level", left / F.sum("weight").over(after))
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source",
            "source_size",
            F.least(
                (most * F.col("source_size")).cast("double"), F.col("level") * F.col("weight")
            ).alias("target"),
        )
    )


def mixing_plan(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How often each source is taken whole, and below which position once more.

    ``sized`` has ``key``, ``source`` and ``size``. Returns one row for each source:
    ``source, source_size, target, rounds, below``.
    """
    spark, folder = sized.sparkSession, run_dir(sized.sparkSession, "mix")
    size = F.greatest(F.col("source_size"), F.lit(1))
    plan = source_targets(sized, weights, most).select(
        "*",
        F.floor(F.col("target") / size).alias("rounds"),
        (F.col("target") - F.floor(F.col("target") / size) * size).alias("budget"),
        F.lit(0).cast("long").alias("below"),
    )
    for level in range(1, LEVELS + 1):
        # Written, so that Spark knows the plan's size when it chooses how to join it.
        plan = write_table(plan, f"{folder}/plan-{level}")
        here = plan.select(F.col("source").alias("of"), F.col("below").alias("bucket_of"))
        bucket = _position(F.col("key"), level)
        inside = sized.join(
            here,
            F.col("source").eqNullSafe(F.col("of"))
            & (F.shiftrightunsigned(bucket, BUCKET_BITS) == F.col("bucket_of")),
        )
        histogram = inside.groupBy("of", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        up_to = Window.partitionBy("of").orderBy("bucket")
        edges = (
            histogram.withColumn("through", F.sum("words").over(up_to))
            .join(
                plan.select(F.col("source").alias("for"), "budget"),
                F.col("of").eqNullSafe(F.col("for")),
            )
            .where(F.col("through") > F.col("budget"))
            .groupBy("of")
            .agg(F.min(F.struct("bucket", "through", "words")).alias("edge"))
        )
        spent = F.col("edge.through") - F.col("edge.words")
        left = F.col("budget") - spent
        # The last bucket is taken if that comes closer to the budget than leaving it.
        last = (F.col("edge.words") - left < left) if level == LEVELS else F.lit(False)
        plan = plan.join(edges, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source",
            "source_size",
            "target",
            "rounds",
            F.coalesce(left, F.col("budget")).alias("budget"),
            F.coalesce(F.col("edge.bucket") + last.cast("long"), F.shiftleft("below", BUCKET_BITS)).alias("below"),
        )
    return write_table(plan.drop("budget"), f"{folder}/plan")


def _times(key: Column) -> Column:
    return F.col("rounds") + (_position(key, LEVELS) < F.col("below")).cast("long")


def mix_sizes(
    docs: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each row of ``docs``.

    ``size`` counts words (null: 0), ``taken`` the words that the mix takes from the row,
    repeats counted. Null is a source of its own. Rows with equal ids are taken alike, and
    reruns agree because positions depend only on ids.
    """
    slim = docs.select(
        F.col(doc_id).alias("key"),
        F.col(source).alias("source"),
        F.size(words(F.col(text))).cast("long").alias("size"),
    )
    sized = write_table(slim, run_dir(docs.sparkSession, "mix-sizes"))
    plan = mixing_plan(sized, weights, most).withColumnRenamed("source", "of")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("key").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * _times(F.col("key"))).alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it."""
    slim = docs.select(
        F.col(doc_id).alias("key"),
        F.col(source).alias("source"),
        F.size(words(F.col(text))).cast("long").alias("size"),
    )
    sized = write_table(slim, run_dir(docs.sparkSession, "mix-sizes"))
    plan = mixing_plan(sized, weights, most).withColumnRenamed("source", "of")
    packed = docs.select(
        F.struct(*[F.col(c) for c in docs.columns]).alias("row"),
        F.col(doc_id).alias("key"),
        F.col(source).alias("source"),
    )
    times = F.array_repeat(F.lit(0), _times(F.col("key")).cast("int"))
    return (
        packed.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .select("row", F.explode(times))
        .select("row.*")
    )
