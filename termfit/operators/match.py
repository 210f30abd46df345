"""Matching texts with thousands of saved keyword-presence models.

An index leads from every keyword to the models that use it, so a text is compared only with
models of which it holds a keyword, and with those that accept a text without any. The index
is cut into blocks of models, each a few flat arrays that are broadcast.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Models in one block of the index: about 100 MB.
BLOCK = 200_000

# Matches that a task holds before it hands them on.
AT_ONCE = 100_000

MATCHES = "array<struct<label:string,margin:double>>"


@dataclass
class Block:
    """``models, slots, weights`` hold one entry for each use of a keyword, word after word.

    ``starts`` leads from a word's number to its first entry.
    """

    names: list[str]
    intercepts: np.ndarray
    words: dict[str, int]
    starts: np.ndarray
    models: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, rows: pd.DataFrame) -> Block:
        """From rows ``role_id, name, slot, term, weight``; slot -1 holds the intercept."""
        heads = rows[rows["slot"] < 0].sort_values("role_id")
        used = rows[(rows["slot"] >= 0) & rows["term"].notna() & (rows["term"] != "")].sort_values("term")
        words, starts = np.unique(used["term"].to_numpy(dtype=str), return_index=True)
        return cls(
            heads["name"].tolist(),
            heads["weight"].to_numpy(dtype=float),
            {str(w): i for i, w in enumerate(words)},
            np.append(starts, len(used)),
            np.searchsorted(heads["role_id"].to_numpy(), used["role_id"].to_numpy()),
            used["slot"].to_numpy(),
            used["weight"].to_numpy(dtype=float),
        )

    def matches(self, tokens: set[str]) -> tuple[np.ndarray, np.ndarray]:
        """Place and margin of every model whose margin for the text is above 0.

        Weights are added in slot order.
        """
        hits = [self.words[t] for t in tokens if t in self.words]
        entries = np.concatenate([np.empty(0, np.int64), *(np.arange(self.starts[h], self.starts[h + 1]) for h in hits)])
        entries = entries[np.argsort(self.slots[entries], kind="stable")]
        met, place = np.unique(np.append(self.models[entries], np.flatnonzero(self.intercepts > 0)), return_inverse=True)
        margins = self.intercepts[met]
        np.add.at(margins, place[: len(entries)], self.weights[entries])
        return met[margins > 0], margins[margins > 0]


class ModelIndex:
    """Any number of models, ready to match token columns.

    ``models`` has the rows ``role_id, name, slot, term, weight`` of a saved bank, such as
    :func:`termfit.sources.models.read_model_table` reads. The driver holds one block at a time.
    """

    def __init__(self, models: DataFrame, block: int = BLOCK):
        spark, self.blocks = models.sparkSession, []
        part = F.floor(F.col("role_id") / block)
        for number in sorted(r[0] for r in models.select(part).distinct().collect()):
            rows = models.where(part == number).toPandas()
            self.blocks.append(spark.sparkContext.broadcast(cloudpickle.dumps(Block.of(rows))))

    def matches(self, tokens: str | Column) -> Column:
        """``array<struct<label, margin>>``: the models that accept the row, by id."""
        found = [self._block_matches(b)(tokens) for b in self.blocks]
        return F.concat(*found) if found else F.array().cast(MATCHES)

    @staticmethod
    def _block_matches(shared):
        @arrow_udf(MATCHES)
        def matches(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            block = cloudpickle.loads(shared.value)
            names = pa.array(block.names, pa.string())
            for part in parts:
                found, size = [], 0
                for tokens in part:
                    found.append(block.matches(set(tokens.as_py() or ())))
                    size += len(found[-1][0])
                    if size >= AT_ONCE:
                        yield _match_lists(names, found)
                        found, size = [], 0
                if found or not len(part):
                    yield _match_lists(names, found)

        return matches.asNondeterministic()  # else Spark also looks for matches to filter rows without any


def _match_lists(names: pa.Array, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.ListArray:
    """One row of ``MATCHES`` for each result of :meth:`Block.matches`."""
    models = np.concatenate([np.empty(0, np.int64), *(m for m, _ in found)])
    margins = np.concatenate([np.empty(0), *(m for _, m in found)])
    edges = np.cumsum([0, *(len(m) for m, _ in found)]).astype(np.int32)
    entries = pa.StructArray.from_arrays([names.take(pa.array(models)), pa.array(margins)], ["label", "margin"])
    return pa.ListArray.from_arrays(pa.array(edges), entries)


# Executors need not have this package installed: blocks travel with their class.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
