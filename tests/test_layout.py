"""What written tables leave behind on disk."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from termfit.layout import Steps, exists, write_table

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shuffle_files(spark) -> set[Path]:
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {path for folder in manager.localDirsString() for path in Path(folder).rglob("shuffle_*.data")}


def test_a_written_table_leaves_no_shuffle_files(spark, scratch):
    before, setting = _shuffle_files(spark), spark.conf.get(CLEANUP, None)
    table = write_table(spark.range(1000).repartition(7, F.col("id")), f"{scratch}/table")
    assert not _shuffle_files(spark) - before
    assert table.count() == 1000
    assert spark.conf.get(CLEANUP, None) == setting


def test_steps_remove_only_their_own_tables(spark, scratch):
    kept = write_table(spark.range(3), f"{scratch}/kept")
    steps = Steps(spark, "test")
    steps.write(spark.range(5), "first")
    second = steps.write(spark.range(7), "second")
    steps.remove("first", f"{scratch}/kept", "absent")
    assert not exists(spark, f"{steps._folder}/first")
    assert (second.count(), kept.count()) == (7, 3)
