"""Scoring texts with a hidden Markov language model.

Hidden states follow one another and emit word classes. Frequent words are classes of
their own; rarer words share a class with those that end alike, and within it a word's
probability comes from its count. Baum-Welch training sums expected counts over all
partitions. The scaled forward recursion then gives the exact probability of a text.

Word counts cover every training text. The most frequent words, a fixed number, are
broadcast; occurrences of all others are joined to their counts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from termfit.layout import run_dir, write_table
from termfit.llm.batches import REMEMBERED, Remembered, Shared, slices

STATES = 8
#: Words that are broadcast with their counts, and how many of them are their own class.
COMMON_WORDS, OWN_CLASS = 200_000, 10_000
ENDINGS = 1024
#: Every text ends with this token; no word contains a space.
END = b" "
#: Training passes, each over all training texts.
PASSES = 12
SEGMENT = 128


def tokens(text: str) -> list[bytes]:
    """Words with A to Z in lower case, then the end. Bytes split at ASCII white space only."""
    return [*text.encode("utf-8").lower().split(), END]


def ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def count_words(texts: DataFrame) -> DataFrame:
    """``word, ending, count`` over the column ``text``, summed in each task beforehand."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> Iterator[pa.RecordBatch]:
            words = list(counts)
            for a in range(0, len(words), 50_000):
                part = words[a : a + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.binary()), pa.array(map(ending, part), pa.int32()), pa.array([counts[w] for w in part], pa.int64())],
                    names=["word", "ending", "count"],
                )
            counts.clear()

        for part in slices(batches):
            for text in part.column(0).to_pylist():
                counts.update(tokens(text))
            if len(counts) > REMEMBERED:
                yield from flush()
        yield from flush()

    partial = texts.select("text").mapInArrow(run, "word binary, ending int, count long")
    return partial.groupBy("word", "ending").agg(F.sum("count").alias("count"))


@dataclass
class Lexicon:
    """The end and the most frequent words, their counts, and the sizes of shared classes."""

    words: list[bytes]
    log_counts: np.ndarray
    classes: np.ndarray
    log_sizes: np.ndarray
    total: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame) -> Lexicon:
        """``counts`` is the table of :func:`count_words`; at most ``COMMON_WORDS`` rows
        and one sum for each ending come to the driver."""
        order = [(F.col("word") == F.lit(END)).desc(), F.desc("count"), F.col("word")]
        top = counts.orderBy(*order).select("word", "count").limit(COMMON_WORDS).toArrow()
        words, n = top["word"].to_pylist(), top["count"].to_numpy().astype(float)
        sums = counts.groupBy("ending").agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect()
        size = np.zeros(ENDINGS)
        for row in sums:
            size[row.ending] = row.n + row.v
        for w, c in zip(words[:OWN_CLASS], n):
            size[ending(w)] -= c + 1
        classes = [i if i < OWN_CLASS else OWN_CLASS + ending(w) for i, w in enumerate(words)]
        classes = np.array(classes, dtype=np.int32)
        return cls(words, np.log10(n + 1), classes, np.log10(size + 1), int(sum(r.n for r in sums)), int(sum(r.v for r in sums)))


def encode(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Each row's classes as 16-bit numbers, sums over its common words, and the others.

    Input ``row, text`` and further columns; ``text`` is replaced by ``classes`` (binary),
    ``n_tokens``, ``n_common``, ``common`` (log10 of count + 1 over common words), ``own``
    (the part of it from words that are their own class), ``shared`` (log10 sizes of shared
    classes) and ``rare`` (the other words with how often each occurs).
    """
    lexicon = Shared(docs.sparkSession, lexicon)
    names = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lex = lexicon.value
        number = {w: i for i, w in enumerate(lex.words)}
        known = Remembered(lambda w: number[w] if w in number else -1 - ending(w))
        owns = min(OWN_CLASS, len(lex.words))
        for part in slices(batches):
            out: list[tuple] = []
            for text in part.column("text").to_pylist():
                words = tokens(text)
                at = np.fromiter(map(known.__getitem__, words), np.int32, len(words))
                common = at >= 0
                classes = np.where(common, lex.classes[np.maximum(at, 0)] if len(lex.words) else 0, OWN_CLASS - 1 - at)
                logs = lex.log_counts[at[common]]
                rare = Counter(words[i] for i in np.flatnonzero(~common))
                wide = classes[classes >= OWN_CLASS] - OWN_CLASS
                out.append((
                    classes.astype(np.uint16).tobytes(), len(words), len(logs), logs.sum(),
                    logs[at[common] < owns].sum(), lex.log_sizes[wide].sum(), list(rare.items()),
                ))
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.map_(pa.binary(), pa.int64())]
            made = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in names), *made],
                names=[*names, "classes", "n_tokens", "n_common", "common", "own", "shared", "rare"],
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(
        run, f"{kept}, classes binary, n_tokens long, n_common long, common double, own double, shared double, rare map<binary,bigint>"
    )


@dataclass
class HiddenMarkov:
    """``moves[i, j]`` from state i to j, ``emits[c, i]`` class c from state i.

    Class 0 is the end of a text.
    """

    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def start(cls, classes: int, seed: int = 11) -> HiddenMarkov:
        rng = np.random.default_rng(seed)
        emits = rng.uniform(0.5, 1.5, (classes, STATES))
        moves = np.full((STATES, STATES), 0.2 / STATES) + 0.8 * np.eye(STATES)
        return cls(moves, emits / emits.sum(0))

    def first(self) -> np.ndarray:
        """State probabilities for the first word, which follows the end of another text."""
        after = self.emits[0] @ self.moves
        return after / after.sum()

    def expected(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected moves and emissions for rows of equally long segments."""
        rows, length = classes.shape
        forward, scale = np.empty((length, rows, STATES)), np.empty((length, rows, 1))
        emitted = self.emits[classes.T]
        state = np.broadcast_to(self.first(), (rows, STATES))
        for t in range(length):
            state = (state @ self.moves if t else state) * emitted[t]
            scale[t] = state.sum(1, keepdims=True)
            state = forward[t] = state / scale[t]
        moves, later = np.zeros((STATES, STATES)), np.ones((rows, STATES))
        for t in range(length - 1, 0, -1):
            here = emitted[t] * later / scale[t]
            moves += forward[t - 1].T @ here
            forward[t] *= later
            later = here @ self.moves.T
        forward[0] *= later
        flat, weights = classes.T.ravel(), forward.reshape(-1, STATES)
        emits = np.stack([np.bincount(flat, weights[:, k], len(self.emits)) for k in range(STATES)], axis=1)
        return moves * self.moves, emits

    def improved(self, encoded: DataFrame) -> HiddenMarkov:
        """One Baum-Welch pass over the column ``classes``.

        Every task sums its expected counts; one row for each class and state remains.
        """
        shared = Shared(encoded.sparkSession, self)
        columns = [f"s{k}" for k in range(STATES)]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hmm = shared.value
            sums = np.zeros((len(hmm.emits) + STATES, STATES))

            def add(segments: np.ndarray) -> None:
                if segments.size:
                    moves, emits = hmm.expected(segments)
                    sums[:STATES] += moves
                    sums[STATES:] += emits

            for part in slices(batches, 2000):
                # Texts follow one another, each closed by its end token.
                stream = np.frombuffer(b"".join(part.column(0).to_pylist()), np.uint16)
                whole = len(stream) // SEGMENT * SEGMENT
                for a in range(0, whole, 2000 * SEGMENT):
                    add(stream[a : min(a + 2000 * SEGMENT, whole)].reshape(-1, SEGMENT))
                add(stream[whole:][None])
            at = np.flatnonzero(sums.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(sums[at, k]) for k in range(STATES))], names=["row", *columns])

        made = encoded.select("classes").mapInArrow(run, "row long, " + ", ".join(f"{c} double" for c in columns))
        table = made.groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
        sums = np.zeros((len(self.emits) + STATES, STATES))
        sums[table["row"].to_numpy(dtype=int)] = table[columns].to_numpy(dtype=float)
        moves, emits = sums[:STATES] + 0.1, sums[STATES:]
        # A state can emit any class: it holds back some mass, shared as all states emit.
        emits = emits + 5.0 * (emits.sum(1, keepdims=True) + 0.5) / (emits.sum() + 0.5 * len(emits))
        return HiddenMarkov(moves / moves.sum(1, keepdims=True), emits / emits.sum(0))

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """The exact log10 probability of each class sequence, by the forward recursion."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([np.empty(0, np.uint16), *(texts[i] for i in order)])
        starts, out = np.cumsum(sizes) - sizes, np.zeros(len(texts))
        state = np.broadcast_to(self.first(), (len(texts), STATES))
        longer = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
        for t, n in enumerate(longer):  # the first n texts have a token here
            state = (state[:n] @ self.moves if t else state[:n]) * self.emits[flat[starts[:n] + t]]
            total = state.sum(1)
            out[:n] += np.log10(total)
            state = state / total[:, None]
        result = np.empty(len(texts))
        result[order] = out
        return result


def train(encoded: DataFrame, lexicon: Lexicon) -> HiddenMarkov:
    """Baum-Welch on all encoded training texts."""
    hmm = HiddenMarkov.start(OWN_CLASS + ENDINGS)
    for _ in range(PASSES):
        hmm = hmm.improved(encoded)
    return hmm


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row of ``docs`` by a model that learns from those not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. A null
    text is empty: its only token is the end. ``base_score`` is the log10 probability under
    add-one word counts, ``score`` that under the hidden Markov model.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "markov")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    counts = write_table(count_words(rows.where(~F.col("held_out"))), f"{folder}/counts")
    lexicon = Lexicon.of(counts)
    encoded = write_table(encode(rows, lexicon), f"{folder}/encoded")
    hmm = Shared(spark, train(encoded.where(~F.col("held_out")), lexicon))

    @F.pandas_udf("double")
    def sequence(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(hmm.value.log10([np.frombuffer(b, np.uint16) for b in part]))

    rare = encoded.select("row", F.explode("rare").alias("word", "times")).join(counts, "word")
    sums = rare.groupBy("row").agg(
        F.sum("times").alias("n"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("logs")
    )
    rare_logs = F.coalesce("logs", F.lit(0.0))
    smoothing = float(np.log10(lexicon.total + lexicon.distinct + 1))
    return (
        encoded.select("row", "doc_id", "held_out", "n_tokens", "n_common", "common", "own", "shared", sequence("classes").alias("states"))
        .join(sums, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_common") + F.coalesce("n", F.lit(0))).alias("n_known"),
            F.lit(lexicon.total).cast("long").alias("train_tokens"),
            (F.col("common") + rare_logs - F.col("n_tokens") * smoothing).alias("base_score"),
            (F.col("states") + F.col("common") - F.col("own") + rare_logs - F.col("shared")).alias("score"),
        )
    )
