"""Scoring toxicity with a factorization machine over hashed terms.

A linear model adds up what each term says on its own. A factorization machine also gives
every term a short vector, and the product of two terms' vectors says what the pair means
when both occur, such as an insult together with the mention of a group. All pairs of a
text are summed in linear time.
"""

from __future__ import annotations

import string
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from termfit.llm.batches import Remembered, Shared, slices

#: Labelled texts the model is fitted on at most, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
#: Terms in this share of the training texts are kept even if they say nothing alone,
#: because they may do so in a pair.
COMMON = 0.05
PREFIXES = (4, 5)


def word_terms(word: str) -> tuple[int, ...]:
    """Hashes of a lower-case word and of its beginnings, which inflected forms share."""
    word = word.strip(string.punctuation)
    if not word:
        return ()
    starts = {f"{word[:n]}*" for n in PREFIXES if len(word) >= n}
    return tuple(zlib.crc32(t.encode("utf-8")) for t in (word, *sorted(starts)))


def text_terms(known: Remembered):
    """A function from a text to its distinct term numbers, given those of each word."""

    def terms(text: str) -> np.ndarray:
        return np.unique(np.frombuffer(b"".join(map(known.__getitem__, set(text.lower().split()))), np.uint32))

    return terms


def telling(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The terms of ``texts`` worth a weight: common ones, and those tied to the label.

    A term is tied to the label if its likelihood ratio beats what the best of as many unrelated
    terms would reach by chance. Without this test rare words let a model learn its
    training texts by heart.
    """
    terms, n = np.unique(np.concatenate(texts), return_counts=True)
    of_one, count = np.unique(np.concatenate([t for t, y in zip(texts, labels) if y]), return_counts=True)
    p, share = np.zeros(len(terms)), labels.mean()
    p[np.searchsorted(terms, of_one)] = count
    part = lambda k, q: k * np.log(np.maximum(k, 1e-300) / (n * q))
    ratio = 2 * (part(p, share) + part(n - p, 1 - share))
    return terms[(ratio > 2 * np.log(max(len(terms), 2))) | (n >= COMMON * len(labels))]


@dataclass
class FactorizationMachine:
    """``keys`` are the hashes of the known terms, sorted; the other arrays follow them."""

    keys: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margins(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log odds of texts whose term columns lie in ``terms`` from ``starts`` on."""
        ends = np.append(starts[1:], len(terms))
        out = np.full(len(starts), self.bias)
        full = ends > starts
        if full.any():
            v, at = self.factors[terms], starts[full]
            sums = np.add.reduceat(v, at)
            pairs = 0.5 * (sums**2 - np.add.reduceat(v**2, at)).sum(1)
            out[full] += np.add.reduceat(self.linear[terms], at) + pairs
        return out

    @classmethod
    def fit(
        cls,
        texts: list[np.ndarray],
        labels: np.ndarray,
        size: int = 4,
        epochs: int = 20,
        rate: float = 0.1,
        ridge: float = 1e-4,
        seed: int = 7,
    ) -> FactorizationMachine:
        """Fit by mini-batches with a step size for each term (AdaGrad).

        With one class or no rows the model gives the smoothed share of label 1.
        """
        mixed = len(labels) and labels.min() != labels.max()
        keys = np.empty(0, np.uint32)
        if mixed:
            keys = telling(texts, labels)
        positive = (labels.sum() + 0.5) / (len(labels) + 1)
        rng = np.random.default_rng(seed)
        model = cls(
            keys, float(np.log(positive / (1 - positive))), np.zeros(len(keys)),
            rng.normal(0, 0.01, (len(keys), size)),
        )
        if not len(keys):
            return model
        columns = [np.searchsorted(keys, t[np.isin(t, keys, assume_unique=True)]) for t in texts]
        seen_w, seen_v = np.full(len(keys), 1e-6), np.full((len(keys), size), 1e-6)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for part in np.array_split(order, max(1, len(order) // 128)):
                sizes = np.array([len(columns[i]) for i in part])
                terms = np.concatenate([columns[i] for i in part])
                if not len(terms):
                    continue
                starts = np.cumsum(sizes) - sizes
                chance = 1 / (1 + np.exp(-np.clip(model.margins(terms, starts), -30, 30)))
                error = np.repeat(chance - labels[part], sizes)
                v = model.factors[terms]
                sums = np.zeros((len(part), size))
                sums[sizes > 0] = np.add.reduceat(v, starts[sizes > 0])
                at, place = np.unique(terms, return_inverse=True)
                step = np.bincount(place, error) + ridge * model.linear[at]
                seen_w[at] += step**2
                model.linear[at] -= rate * step / np.sqrt(seen_w[at])
                pull = error[:, None] * (np.repeat(sums, sizes, axis=0) - v)
                for k in range(size):
                    step = np.bincount(place, pull[:, k]) + ridge * model.factors[at, k]
                    seen_v[at, k] += step**2
                    model.factors[at, k] -= 0.2 * rate * step / np.sqrt(seen_v[at, k])
        return model


def _word_bytes(word: str) -> bytes:
    return array("I", word_terms(word)).tobytes()


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows: int = TRAINING_ROWS,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> FactorizationMachine:
    """Fit on at most ``rows`` of the labelled texts (those first by a hash of the id).

    Rows without a label or a text are left out. The sample's ids are broadcast and its
    term hashes come to the driver; both are bounded by ``rows``.
    """
    chosen = (
        labels.where(F.col(label).isNotNull())
        .select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(rows)
    )
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).dropna().join(F.broadcast(chosen), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = text_terms(Remembered(_word_bytes))
        for part in slices(batches):
            found = [terms(t).tobytes() for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(found, pa.binary())], names=["id", "label", "terms"])

    kind = sample.schema["id"].dataType.simpleString()
    table = sample.select("id", "text", "label").mapInArrow(run, f"id {kind}, label double, terms binary").toArrow()
    table = table.sort_by([("id", "ascending"), ("label", "ascending")])  # so that reruns agree
    texts = [np.frombuffer(t, np.uint32) for t in table["terms"].to_pylist()]
    return FactorizationMachine.fit(texts, table["label"].to_numpy())


def toxicity_score(model: FactorizationMachine, text: Column, docs: DataFrame) -> Column:
    """The model's probability that ``text`` is toxic (null: as an empty text)."""
    shared = Shared(docs.sparkSession, model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fm = shared.value
        column = {int(k): i for i, k in enumerate(fm.keys)}
        # Only terms that the model knows take part, as numbers of their columns.
        known = Remembered(lambda w: array("I", [column[t] for t in word_terms(w) if t in column]).tobytes())
        terms = text_terms(known)
        for part in texts:
            found = [terms(t) for t in part]
            sizes = np.array([len(f) for f in found], dtype=np.int64)
            flat = np.concatenate([np.empty(0, np.uint32), *found])
            out = np.empty(len(found))
            starts = np.cumsum(sizes) - sizes
            for a in range(0, len(found), 200):  # bounds the gathered factors
                b = min(a + 200, len(found))
                end = starts[b] if b < len(found) else len(flat)
                out[a:b] = fm.margins(flat[starts[a] : end], starts[a:b] - starts[a])
            yield pd.Series(1 / (1 + np.exp(-np.clip(out, -500, 500))))

    return score(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column, parts: int = 5, part: int = 0) -> Column:
    """Whether a document is kept from training, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def score_documents(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic"
) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row, from a model that learnt only
    from labels of documents that are not held out."""
    model = train_toxicity(docs, labels.where(~held_out(F.col(doc_id))), doc_id=doc_id, text=text, label=label)
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        held_out(F.col(doc_id)).alias("held_out"),
        toxicity_score(model, F.col(text), docs).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
