"""Helpers for functions that run in Python workers on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

#: Entries a lookup may hold before it starts afresh; about 100 MB of short strings.
REMEMBERED = 500_000


class Shared:
    """A broadcast ``value`` whose class executors need not have installed.

    A broadcast names the classes of what it holds, so the value is packed together with its
    class first. Each task unpacks it once.
    """

    def __init__(self, spark: SparkSession, value: object):
        self.packed, self.unpacked = spark.sparkContext.broadcast(cloudpickle.dumps(value)), None

    @property
    def value(self):
        if self.unpacked is None:
            self.unpacked = cloudpickle.loads(self.packed.value)
        return self.unpacked


class Remembered(dict):
    """Results of ``compute`` by argument, computed at the first lookup.

    When full it forgets everything, which costs time but never changes a result.
    """

    def __init__(self, compute: Callable, most: int = REMEMBERED):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what one step builds up."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
