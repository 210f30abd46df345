"""Where jobs read and write, and how inputs are spread over the cluster."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Largest table, in rows, that a join sends whole to every task.
MAX_BROADCAST_ROWS = 100_000

# Spark's setting for removing the shuffle files of a query when it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, models and stream state under it, so that every
    executor sees them and they survive the loss of any one machine.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/termfit-{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only when it has fewer partitions than cores.

    A large input already has many splits and is left alone (no shuffle); a
    small file with a single row group would otherwise run on one core.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever storage it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose writing has ended, by Spark's own mark for that."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(str(f.getPath().getParent()) for f in found or [])


def broadcast_if_small(df: DataFrame, most: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``most`` rows, else as it is."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def number_rows(df: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """Add the int column ``name``: each row's place in ``order``, from 0.

    The rows are sorted into ranges, written to the shared folder, and numbered within each
    range from where the one before it ends, so no task sees all of them.
    """
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranges = write_table(ranges, run_dir(df.sparkSession, "ranges"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    numbered = ranges.join(F.broadcast(starts), "_range")
    return numbered.withColumn(name, (F.col("_start") + place - 1).cast("int")).drop("_range", "_start")


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made in this block leave no shuffle files once they have ended."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def write_table(df: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    An existing path is an error unless ``overwrite`` is set. What was shuffled for the table
    leaves the disks at once; otherwise it stays until Spark's driver happens to collect garbage.
    """
    with _shuffles_removed(df.sparkSession):
        df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class Steps:
    """Tables that one run writes for its own later steps, in a fresh folder.

    Only tables written through the same object can be removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder, self._written = spark, run_dir(spark, name), set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        table = write_table(df, f"{self._folder}/{name}")
        self._written.add(name)
        return table

    def remove(self, *names: str) -> None:
        """Remove tables that no later step reads."""
        for name in self._written.intersection(names):
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(name)
