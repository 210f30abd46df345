"""Finding credentials in texts: fixed patterns plus values that are hard to guess.

Patterns catch keys by their form. What follows a word such as "password" may have any
form, so its guess cost decides: the fewest guesses of an attacker who knows words,
dates, repeats and keyboard walks and tries all combinations of the rest. The cheapest
way to split the value into such parts is found by dynamic programming.
"""

from __future__ import annotations

from bisect import bisect
from operator import itemgetter
import json
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from termfit.llm.batches import Shared, slices

#: Kinds whose spans depend on the pattern alone, in the order of equal starts.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "password")

ASSIGN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A word that announces a credential, then a value of any characters. The word may be part
#: of a name like DB_PASSWORD or secret_key_base.
CONTEXT = re.compile(
    r"""(?ai)(?<![a-z0-9])(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|(?:api|access|private|secret)[_-]?key|credentials?)"""
    r"""(?:(?:[_-][a-z0-9]{1,30}){0,5}["']?\x20*(?:=>|:=|[:=])\x20*|["']?\x20+is\x20+)(?:"([^"\s]+)"|'([^'\s]+)'|([^\s"',;]+))"""
)

ROWS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890")
WALKS = {pair for row in ROWS for r in (row, row[::-1]) for pair in zip(r, r[1:])}
DATE = re.compile(r"(?a)(?:19|20)\d\d(?:([-/.]?)\d\d\1\d\d)?|\d\d?([-/.])\d\d?\2(?:\d\d){1,2}")
LOOKALIKES = str.maketrans("@431!05$7", "aaeiiosst")


@dataclass
class GuessCost:
    """Guess counts, as powers of ten, under a list of words by falling frequency."""

    ranks: dict[str, int]
    longest: int = field(init=False)

    def __post_init__(self):
        self.longest = max(map(len, self.ranks), default=0)

    @classmethod
    def load(cls, vocabulary: str) -> GuessCost:
        """Words of three or more letters in a byte-level BPE file, in merge order.

        Merges are learnt by falling frequency, so their order ranks the words.
        """
        with open(vocabulary, encoding="utf-8") as f:
            model = json.load(f)["model"]
        ranks: dict[str, int] = {}
        for token, _ in sorted(model["vocab"].items(), key=lambda x: x[1]):
            word = token[1:].lower()
            if token[0] == "Ġ" and len(word) > 2 and word.isascii() and word.isalpha():
                ranks.setdefault(word, len(ranks) + 1)
        return cls(ranks)

    def __call__(self, value: str) -> float:
        """The cheapest split of ``value`` into parts, as log10 of the guesses."""
        low, n = value.lower(), len(value)
        plain = low.translate(LOOKALIKES)
        best = [0.0] + [math.inf] * n

        def offer(start: int, end: int, cost: float) -> None:
            if best[start] + cost < best[end]:
                best[end] = best[start] + cost

        # Where repeats and keyboard walks that reach the current character may begin.
        repeats: list[int] = []
        walks: list[int] = []
        for i in range(n + 1):
            for start in repeats + walks:
                if i - start > 2:
                    offer(start, i, math.log10(40 * (i - start)))
            if i == n:
                break
            c = value[i]
            for starts, goes_on in (repeats, low[i - 1] == low[i]), (walks, (low[i - 1], low[i]) in WALKS):
                if not goes_on:
                    starts.clear()
                # A start that an earlier one reaches as cheaply gives no better split, so few remain.
                if all(best[i] < best[start] + math.log10(40 * (i - start)) for start in starts):
                    starts.append(i)
            offer(i, i + 1, math.log10(10 if c.isdigit() else 26 if c.isalpha() else 33))
            for j in range(i + 3, min(n, i + self.longest) + 1):
                for text, extra in ((low[i:j], 0.0), (plain[i:j], 1.0)):
                    if rank := self.ranks.get(text):
                        changed = value[i:j] != low[i:j]
                        offer(i, j, math.log10(rank + 1) + extra + 0.3 * changed)
            if m := DATE.match(value, i):
                offer(i, m.end(), 2.0 if m.end() - i == 4 else 4.5)
        return best[n]


def scan(text: str, cost: GuessCost, threshold: float) -> list[tuple[int, int, int, float | None]]:
    """Spans of ``text`` as (start, kind number, end, guess cost), in order."""
    found: list[tuple[int, int, int, float | None]] = []
    for m in ASSIGN.finditer(text):
        if len(m[1]) >= 6:
            found.append((m.start(), 0, m.end(), cost(m[1])))
    found += [(m.start(), 1, m.end(), None) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end(), None) for m in HEX.finditer(text)]
    # Spans of one kind never overlap, so only the last to start before a value can hold it.
    known = [[(s, e) for s, k, e, _ in found if k == kind] for kind in range(3)]
    for m in CONTEXT.finditer(text):
        start, end = m.span(m.lastindex)
        before = (spans[i - 1] for spans in known if (i := bisect(spans, start, key=itemgetter(0))))
        if any(end <= e for _, e in before):
            continue
        if (guesses := cost(m[m.lastindex])) >= threshold:
            found.append((start, 3, end, guesses))
    return sorted(found, key=lambda x: x[:3])


def find_secrets(
    docs: DataFrame,
    vocabulary: str,
    threshold: float = 8.0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``doc_id, secrets`` for each row: the spans found in the whole text (null: none).

    A secret has its ``kind``, ``start`` and ``stop`` in code points (stop exclusive) and,
    for values in a credential context, ``guesses`` as a power of ten. Such values outside
    the fixed patterns count from ``threshold``. ``vocabulary`` is the path of a byte-level
    BPE file on the driver whose word list, of fixed size, is broadcast.
    """
    cost = Shared(docs.sparkSession, GuessCost.load(vocabulary))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("guesses", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            spans = [
                [{"kind": KINDS[k], "start": s, "stop": e, "guesses": g} for s, k, e, g in scan(t, cost.value, threshold)]
                for t in part.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, pa.list_(span))], names=["doc_id", "secrets"])

    slim = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(
        run, f"doc_id {kind}, secrets array<struct<kind:string,start:bigint,stop:bigint,guesses:double>>"
    )


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts of each fixed pattern, a hash over their spans, and all spans as text."""
    kind = lambda *names: F.filter("secrets", lambda s: s["kind"].isin(*names))
    count = lambda name: F.size(kind(name)).cast("long").alias(f"n_{name}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    return found.select(
        "doc_id",
        *map(count, PATTERN_KINDS),
        F.sha2(joined(kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
