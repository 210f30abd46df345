"""SentencePiece encoding by the best-scoring split, and exact decoding.

Pieces sit in a double-array trie, which finds all pieces that start at a character in
one walk. A Viterbi pass keeps the best total log score up to every character.
Characters without a piece become byte pieces. Texts are first cut where no piece can lie
across, mostly before white space, and chunks that repeat are looked up.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from termfit.llm.batches import Remembered, Shared, slices

SPACE = "▁"  # stands for a space in pieces
#: How much less an unknown character scores than the worst piece.
UNKNOWN_PENALTY = 10.0


class DoubleArray:
    """A trie in two arrays: the child of ``s`` by code ``c`` is ``base[s] + c`` if
    ``check`` there names ``s``."""

    def __init__(self, words: list[str]):
        self.codes = {c: i + 1 for i, c in enumerate(sorted({c for w in words for c in w}))}
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for number, word in enumerate(words):
            node = 0
            for c in word:
                code = self.codes[c]
                if code not in children[node]:
                    children[node][code] = len(children)
                    children.append({})
                node = children[node][code]
            ends[node] = number
        room = 2 * (len(children) + len(self.codes)) + 2
        self.base, self.check, self.word = [0] * room, [-1] * room, [-1] * room
        self.check[0], waiting = 0, [(0, 0)]
        # Where the search for a place starts, by number of children: cells before it
        # were full or did not fit a node of that many.
        since: dict[int, int] = {}
        for node, at in waiting:  # grows as children are placed
            self.word[at] = ends.get(node, -1)
            codes = sorted(children[node])
            if not codes:
                continue  # base 0: no cell in reach names this node
            base = since.get(len(codes), 1)
            while any(self._taken(base + c) for c in codes):
                base += 1
            self.base[at] = since[len(codes)] = base
            for c in codes:
                self.check[self.base[at] + c] = at
                waiting.append((children[node][c], self.base[at] + c))
        self._taken(max(self.base) + len(self.codes))  # so that lookups stay inside

    def _taken(self, at: int) -> bool:
        if at >= len(self.check):
            grow = at + 1 - len(self.check)
            self.base += [0] * grow
            self.check += [-1] * grow
            self.word += [-1] * grow
        return self.check[at] >= 0


def chunk_pattern(pieces: list[str]) -> str:
    """A pattern that cuts texts only where no piece can lie across the cut.

    An opener is a character that pieces hold only at their start or after another
    opener: the space marker, and for most models the full stop or the line feed. Every
    run of openers therefore begins a new chunk.
    """
    pairs = {(a, b) for p in pieces for a, b in zip(p, p[1:])}
    openers = set(SPACE + "\n.,;:!?")
    while late := {b for a, b in pairs if b in openers and a not in openers}:
        openers -= late
    if not openers:
        return r"(?s:.+)"
    chars = re.escape("".join(sorted(openers)))
    return f"[{chars}]*[^{chars}]+|[{chars}]+"


@dataclass
class PieceModel:
    """Pieces with log scores; ``ids`` and ``scores`` follow the trie's word numbers."""

    trie: DoubleArray
    ids: list[int]
    scores: list[float]
    byte_ids: list[int]
    raw: list[bytes]
    prefix: bool
    chunk: str
    unknown: float

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece file that has byte pieces and leaves texts as they are.

        A unigram model's scores are log probabilities already. A merge model only ranks
        its pieces, so their log probabilities are taken from Zipf's law: the piece of
        rank r has a share proportional to 1 / r.
        """
        from sentencepiece import sentencepiece_model_pb2 as pb

        model = pb.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        norm, kind = model.normalizer_spec, pb.ModelProto.SentencePiece
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.escape_whitespaces:
            raise ValueError(f"{path} changes texts before encoding, which is not supported")
        normal = [(i, p.piece, p.score) for i, p in enumerate(model.pieces) if p.type == kind.NORMAL]
        by_byte = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kind.BYTE}
        if len(by_byte) != 256:
            raise ValueError(f"{path} has no byte pieces")
        if model.trainer_spec.model_type == pb.TrainerSpec.UNIGRAM:
            scores = [s for _, _, s in normal]
        else:
            total = math.log(sum(1 / r for r in range(1, len(normal) + 1)))
            order = sorted(range(len(normal)), key=lambda k: -normal[k][2])
            scores = [0.0] * len(normal)
            for rank, k in enumerate(order, 1):
                scores[k] = -math.log(rank) - total
        raw = [b""] * len(model.pieces)
        for i, piece, _ in normal:
            raw[i] = piece.replace(SPACE, " ").encode("utf-8")
        for b, i in by_byte.items():
            raw[i] = bytes([b])
        texts = [p for _, p, _ in normal]
        return cls(
            DoubleArray(texts), [i for i, _, _ in normal], scores,
            [by_byte[b] for b in range(256)], raw, norm.add_dummy_prefix, chunk_pattern(texts),
            min(scores) - UNKNOWN_PENALTY,
        )

    def split(self, chunk: str) -> list[int]:
        """Piece ids of the best-scoring split of ``chunk``; the first found wins ties."""
        trie, scores, n = self.trie, self.scores, len(chunk)
        base, check, word, codes = trie.base, trie.check, trie.word, trie.codes
        unknown = self.unknown
        text = [codes.get(c, 0) for c in chunk]  # no child lies at code 0
        best, start, piece = [0.0] + [-math.inf] * n, [0] * (n + 1), [-1] * (n + 1)
        for i in range(n):
            so_far, state, alone = best[i], 0, False
            for j in range(i, n):
                child = base[state] + text[j]
                if check[child] != state:
                    break
                state = child
                if (w := word[state]) >= 0:
                    alone |= j == i
                    if (total := so_far + scores[w]) > best[j + 1]:
                        best[j + 1], start[j + 1], piece[j + 1] = total, i, w
            if not alone and so_far + unknown > best[i + 1]:
                best[i + 1], start[i + 1], piece[i + 1] = so_far + unknown, i, -1
        out: list[int] = []
        while n:
            if piece[n] >= 0:
                out.append(self.ids[piece[n]])
            else:
                out += [self.byte_ids[b] for b in reversed(chunk[start[n] : n].encode("utf-8"))]
            n = start[n]
        return out[::-1]

    def encoder(self):
        """A function from a text to the array of its piece ids."""
        known = Remembered(lambda c: array("i", self.split(c)).tobytes())
        chunks = re.compile(self.chunk)

        def encode(text: str) -> np.ndarray:
            marked = text.replace(" ", SPACE)
            if self.prefix and marked:
                marked = SPACE + marked
            return np.frombuffer(b"".join(map(known.__getitem__, chunks.findall(marked))), np.int32)

        return encode

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for; broken byte runs give replacement characters."""
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def encode_documents(
    docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_pieces, pieces, restored`` for each row of ``docs``.

    ``pieces`` holds the ids for the whole text (null and empty texts: none), and
    ``restored`` tells whether decoding them gives the text back, which fails only for
    texts that contain the space marker itself.
    """
    shared = Shared(docs.sparkSession, PieceModel.load(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encoder()
        for part in slices(batches):
            texts = part.column(1).to_pylist()
            ids = [encode(t) for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = np.concatenate([np.empty(0, np.int32), *ids])
            same = [shared.value.decode(i.tolist()) == t for i, t in zip(ids, texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(np.diff(ends).astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                    pa.array(same, pa.bool_()),
                ],
                names=["doc_id", "n_pieces", "pieces", "restored"],
            )

    slim = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(run, f"doc_id {kind}, n_pieces long, pieces array<int>, restored boolean")


def decode_pieces(encoded: DataFrame, model: str, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """``encoded`` with the column ``text`` decoded from the ids in ``pieces`` (null: null)."""
    shared = Shared(encoded.sparkSession, PieceModel.load(model))

    @F.udf("string", useArrow=True)
    def decode(ids):
        return None if ids is None else shared.value.decode(list(ids))

    return encoded.withColumn(text, decode(pieces))
