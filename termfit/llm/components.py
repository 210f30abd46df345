"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from termfit.layout import Steps


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``).

    The component is its smallest node. Rounds alternate between linking each node's
    larger neighbours, then its smaller ones, to the smallest of them, until every node
    hangs on its component's smallest; the number of rounds grows slowly with the longest
    path. Minima are aggregated before each shuffle, so a node may have any number of
    neighbours, and each round is written to the shared folder, where it replaces the one before.
    """
    steps = Steps(edges.sparkSession, "components")

    def ordered(df: DataFrame) -> DataFrame:
        high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        return df.where(F.col("a") != F.col("b")).select(high, low).distinct()

    def relink(df: DataFrame) -> DataFrame:
        """From ``a, b``: each ``b`` to the smallest of ``a`` and all its neighbours."""
        smallest = df.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("m"))
        smallest = smallest.select("hub", F.least("hub", "m").alias("m"))
        return df.join(smallest, F.col("a") == F.col("hub"))

    def state(df: DataFrame) -> tuple:
        mark = F.xxhash64("a", "b").cast("decimal(38,0)")
        return tuple(df.agg(F.count("*"), F.sum(mark)).first())

    now = steps.write(ordered(edges), "0")
    mark, turn = state(now), 0
    while mark[0]:
        turn += 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = ordered(relink(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")))
        small = relink(large)
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(small.select("a", F.col("m").alias("b")))
        now = steps.write(ordered(small), f"{turn}")
        steps.remove(f"{turn - 1}")
        last, mark = mark, state(now)
        if mark == last:
            break
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
