"""Counting the tokens of a byte-level BPE tokenizer without tokenizing most words.

A text is first cut into pre-tokens (words with their leading space, numbers,
punctuation), which are encoded independently. Most of them are single tokens. Which
vocabulary strings the merge rules turn into one token is worked out beforehand, so
such a pre-token counts 1 after one lookup, and only the rest is merged.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.sql import DataFrame, functions as F

from termfit.llm.batches import Remembered, Shared

#: The split pattern of byte-level BPE; its white space is Unicode's, without the
#: separators 1C to 1F.
SPACE = r"\t-\r \x85\xa0  -     　"
PRETOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Pre-tokens above this many bytes are merged with a heap.
SHORT = 64
#: Texts above this many characters are cut lazily, so that their pre-tokens never
#: exist all at once.
LONG_TEXT = 1_000_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class MergeRules:
    """Merge rules by pair of byte strings, and the texts known to be one token."""

    ranks: dict[tuple[bytes, bytes], int]
    specials: list[str]
    whole: frozenset[str] = frozenset()

    @classmethod
    def load(cls, path: str) -> MergeRules:
        """Read a tokenizer file and prove which of its strings encode as one token."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")
        letters = _byte_letters()
        as_bytes = lambda s: bytes(letters[c] for c in s)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        rules = cls(
            {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)},
            [t["content"] for t in spec["added_tokens"]],
        )
        special = set(rules.specials)
        whole = set()
        for token in spec["model"]["vocab"]:
            if token in special:
                continue
            raw = as_bytes(token)
            try:
                text = raw.decode("utf-8")
            except UnicodeDecodeError:  # part of a character is never a pre-token
                continue
            if len(rules.merge(raw)) == 1:
                whole.add(text)
        rules.whole = frozenset(whole)
        return rules

    def merge(self, raw: bytes) -> list[bytes]:
        """The tokens of one pre-token: the first rule that applies, leftmost, goes first."""
        if len(raw) > SHORT:
            return self._merge_long(raw)
        rank, none = self.ranks.get, len(self.ranks)
        parts = [raw[i : i + 1] for i in range(len(raw))]
        # The rank of each part with its right neighbour; a merge changes two of them.
        found = [rank(pair, none) for pair in zip(parts, parts[1:])] + [none]
        while (best := min(found)) < none:
            i = found.index(best)
            parts[i] += parts.pop(i + 1)
            del found[i]
            found[i] = rank((parts[i], parts[i + 1]), none) if i + 1 < len(parts) else none
            if i:
                found[i - 1] = rank((parts[i - 1], parts[i]), none)
        return parts

    def _merge_long(self, raw: bytes) -> list[bytes]:
        """The same with a heap of possible merges, for n log n steps."""
        n = len(raw)
        parts: list[bytes | None] = [raw[i : i + 1] for i in range(n)]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, bytes, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n:
                pair = (parts[i], parts[after[i]])
                if (rank := self.ranks.get(pair)) is not None:
                    heapq.heappush(heap, (rank, i, *pair))

        for i in range(n - 1):
            offer(i)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue  # one side has been merged meanwhile
            parts[i], parts[j] = left + right, None
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p is not None]

    def counter(self):
        """A function from a text to its number of tokens."""
        whole, merge = self.whole, self.merge
        count = Remembered(lambda p: 1 if p in whole else len(merge(p.encode("utf-8"))))
        special = regex.compile("|".join(map(regex.escape, self.specials))) if self.specials else None

        def plain(text: str) -> int:
            if len(text) > LONG_TEXT:
                return sum(count[m[0]] for m in PRETOKEN.finditer(text))
            return sum(map(count.__getitem__, PRETOKEN.findall(text)))

        def tokens(text: str) -> int:
            if special is None or not special.search(text):
                return plain(text)
            parts = special.split(text)
            return sum(map(plain, parts)) + len(parts) - 1

        return tokens


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    limit: int = 512,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE file on the driver; its rules are
    broadcast (a vocabulary has a fixed size). Special strings inside a text count as
    their one token, null counts as empty, and no begin or end tokens are added.
    """
    rules = Shared(docs.sparkSession, MergeRules.load(tokenizer))

    @F.pandas_udf("long")
    def n_tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = rules.value.counter()
        for part in texts:
            yield pd.Series([count(t) for t in part], dtype="int64")

    return (
        docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), n_tokens("text").alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
