"""Lexicon-driven word segmentation for unspaced Chinese text.

Text is cut into maximal runs of Han characters and the stretches between
them.  A stretch yields the ordinary word tokens of :mod:`termfit.functions.text`;
a Han run is split into lexicon words and single characters so that the sum of
``ln(f / F)`` over the pieces is largest, where ``f`` is a piece's lexicon
frequency (1 for a character the lexicon lacks) and ``F`` is the sum of all
frequencies.  Ties go to fewer pieces, then to the longer first piece.

Spark has no operator for this, so it runs in an Arrow UDF that splits many
texts at a time: all their words are looked up and all their runs are split
together, and tokens are cut straight from the texts' bytes.  The lexicon is a
bounded side table: it is collected once, checked against a size limit, and
shipped to executors as a broadcast variable.
"""

from __future__ import annotations

import math
import sys
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

# Han runs, or word tokens made of non-Han letters, digits, '+' and '#'.
_PIECES = regex.compile(
    r"(?V1)(\p{Han}+)|([[\p{L}\p{N}]--\p{Han}][[\p{L}\p{N}+#]--\p{Han}]*)"
)
_HAN_WORD = regex.compile(r"\p{Han}+")

# Largest lexicon accepted for broadcasting, in words and in characters.
MAX_LEXICON_WORDS = 5_000_000
MAX_LEXICON_CHARS = 100_000_000

# Relative tolerance under which two split scores count as tied.
_TIE = 1e-12

# Kinds of characters: Han, letters and digits that can begin a word, and marks that only continue one.
_HAN, _LETTER, _MARK = 1, 2, 3
_CODES = 0x110000
# Bytes of text that are split at once, and the longest stretch of overlapping words split that way.
_AT_ONCE, _LONG = 1 << 17, 64


@dataclass
class Segmenter:
    """Most-probable-split segmenter over a word-frequency lexicon."""

    freqs: dict[str, int]
    total: int = field(init=False)
    _table: dict = field(init=False, repr=False)
    _max_len: int = field(init=False, repr=False)
    _unknown: float = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.total = sum(self.freqs.values())
        # One table for the inner loop: text -> (log probability or None, is a
        # proper prefix of a longer word).
        self._table: dict[str, tuple[float | None, bool]] = {}
        self._max_len = 1
        if self.total <= 0:
            self._unknown = 0.0
            return
        self._unknown = math.log(1.0 / self.total)
        for word, freq in self.freqs.items():
            if freq <= 0 or not _HAN_WORD.fullmatch(word):
                continue
            lp = math.log(freq / self.total)
            self._table[word] = (lp, self._table.get(word, (None, False))[1])
            self._max_len = max(self._max_len, len(word))
            for end in range(2, len(word)):
                prefix = word[:end]
                self._table[prefix] = (self._table.get(prefix, (None, False))[0], True)

    def split_run(self, run: str) -> list[str]:
        """Best split of one Han run; the pieces concatenate back to ``run``.

        A backward dynamic program: for each start position keep the best
        split of the rest of the run by (score, fewer pieces, longer first
        piece), trying every lexicon word that starts there.
        """
        n = len(run)
        if n == 1 or self.total <= 0:
            return list(run)
        get, unknown, max_len = self._table.get, self._unknown, self._max_len
        score = [0.0] * (n + 1)
        pieces = [0] * (n + 1)
        step = [1] * (n + 1)
        for i in range(n - 1, -1, -1):
            single = get(run[i])
            lp1 = single[0] if single is not None and single[0] is not None else unknown
            best_s = lp1 + score[i + 1]
            best_p = pieces[i + 1] + 1
            best_l = 1
            tol = _TIE * (1.0 - best_s if best_s < 0 else 1.0)
            stop = i + max_len
            if stop > n:
                stop = n
            j = i + 2
            while j <= stop:
                entry = get(run[i:j])
                if entry is None:
                    break
                lp = entry[0]
                if lp is not None:
                    s = lp + score[j]
                    if s > best_s + tol:
                        best_s, best_p, best_l = s, pieces[j] + 1, j - i
                    elif s >= best_s - tol:
                        p = pieces[j] + 1
                        if p < best_p or (p == best_p and j - i > best_l):
                            best_s, best_p, best_l = s, p, j - i
                if not entry[1]:
                    break
                j += 1
            score[i] = best_s
            pieces[i] = best_p
            step[i] = best_l
        out = []
        i = 0
        while i < n:
            k = step[i]
            out.append(run[i : i + k])
            i += k
        return out

    def tokens(self, text: str) -> list[str]:
        """All tokens of ``text`` in order: split Han runs and word tokens."""
        out: list[str] = []
        for m in _PIECES.finditer(text):
            run = m.group(1)
            if run is not None:
                out.extend(self.split_run(run))
            else:
                out.append(m.group(2))
        return out


def _character_kinds() -> list[tuple[int, int, int]]:
    """``start, end, kind`` for stretches of code points of one kind, from the patterns above."""
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else " " for c in range(_CODES))
    found = [(m.start(), m.end(), _HAN) for m in _HAN_WORD.finditer(every)]
    found += [(m.start(), m.end(), _LETTER) for m in regex.finditer(r"(?V1)[[\p{L}\p{N}]--\p{Han}]+", every)]
    return found + [(ord(c), ord(c) + 1, _MARK) for c in "+#"]


class WordTable:
    """A lexicon as sorted arrays, which find the words at many places of a text at once.

    Level ``d`` holds every beginning of ``d`` characters of a longer or equal word, as the
    number of the beginning one shorter and the character that follows, with the word's log
    probability (NaN if it is only a beginning).
    """

    def __init__(self, freqs: dict[str, int]):
        self.total = sum(freqs.values())
        self.kinds = _character_kinds()
        words = [w for w, f in freqs.items() if f > 0 and _HAN_WORD.fullmatch(w)] if self.total > 0 else []
        words.sort(key=len)
        log = np.array([math.log(freqs[w] / self.total) for w in words])
        sizes = np.array([len(w) for w in words], np.int64)
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        begin = np.cumsum(sizes) - sizes
        ones = sizes == 1
        self.single = chars[begin[ones]], log[ones]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        begin, sizes, log = begin[~ones], sizes[~ones], log[~ones]
        at = chars[begin]
        for depth in range(2, int(sizes.max(initial=1)) + 1):
            long = sizes >= depth
            begin, sizes, log, at = begin[long], sizes[long], log[long], at[long]
            keys, at = np.unique(at << 21 | chars[begin + depth - 1], return_inverse=True)
            value = np.full(len(keys), np.nan)
            value[at[sizes == depth]] = log[sizes == depth]
            self.levels.append((keys, value))

    def unpack(self) -> None:
        """Lay out what is looked up for every character."""
        self.kind = np.zeros(_CODES, np.uint8)
        for start, end, kind in self.kinds:
            self.kind[start:end] = kind
        self.alone = np.full(_CODES, math.log(1.0 / self.total) if self.total > 0 else 0.0)
        self.alone[self.single[0]] = self.single[1]
        self.begins = np.zeros(_CODES, bool)
        if self.levels:
            self.begins[self.levels[0][0] >> 21] = True

    def words_in(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, length and log probability of every lexicon word of two or more characters, shortest first."""
        padded = np.append(codes, np.zeros(len(self.levels) + 1, codes.dtype))
        place = np.flatnonzero(self.begins[codes])
        at, found = codes[place].astype(np.int64), [(place[:0], place[:0], np.empty(0))]
        for size, (keys, value) in enumerate(self.levels, 2):
            key = at << 21 | padded[place + size - 1]
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            same = keys[at] == key
            place, at = place[same], at[same]
            log = value[at]
            whole = ~np.isnan(log)
            found.append((place[whole], np.full(int(whole.sum()), size), log[whole]))
        return tuple(np.concatenate(c) for c in zip(*found))

    def piece_starts(self, codes: np.ndarray, han: np.ndarray, split_run: Callable[[str], list[str]]) -> np.ndarray:
        """Where the pieces of the Han runs begin, as a mask over ``codes``.

        ``han`` marks the Han characters. A run falls apart wherever no word lies across. Of the
        stretches left, those that are one word and hold no other need a single comparison. The
        others are split together, from their last characters backwards. All this is by the rules
        of :meth:`Segmenter.split_run`, to which very long stretches are left.
        """
        place, size, log = self.words_in(codes)
        starts = han.copy()
        for inner in range(1, int(size.max(initial=1))):
            starts[place[np.searchsorted(size, inner, side="right") :] + inner] = False
        begin = np.flatnonzero(starts)
        of = np.cumsum(starts, dtype=np.int32)[place] - 1
        held = np.bincount(of, minlength=len(begin))

        lone = held[of] == 1
        word, sizes, value = place[lone], size[lone], log[lone]
        for n in np.unique(sizes).tolist():
            a, b = np.searchsorted(sizes, [n, n + 1])
            here, single = word[a:b], np.zeros(b - a)
            for inner in range(n - 1, -1, -1):
                single = self.alone[codes[here + inner]] + single
            apart = here[value[a:b] < single - _TIE * (1.0 - np.minimum(single, 0.0))]
            for inner in range(1, n):
                starts[apart + inner] = True

        # The number of a stretch among those with several words, which end where their last word does.
        several = held > 1
        number = np.cumsum(several) - 1
        begin, some = begin[several], several[of]
        place, size, log, of = place[some], size[some], log[some], number[of[some]]
        length = np.zeros(len(begin), np.int64)
        np.maximum.at(length, of, place + size - begin[of])
        long = length > _LONG
        if long.any():
            for a, n in zip(begin[long].tolist(), length[long].tolist()):
                pieces = split_run(codes[a : a + n].tobytes().decode("utf-32-le"))
                starts[a + np.cumsum([0, *map(len, pieces[:-1])])] = True
            number, some = np.cumsum(~long) - 1, ~long[of]
            begin, length = begin[~long], length[~long]
            place, size, log, of = place[some], size[some], log[some], number[of[some]]
        if not len(begin):
            return starts

        # Each stretch has a slot for every character and one for its end. Small numbers sort fastest.
        slot = np.cumsum(length + 1) - (length + 1)
        owner = np.repeat(np.arange(len(begin)), length)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length)
        left = (length[owner] - inner).astype(np.int16)
        order = np.argsort(left, kind="stable")
        slots, alone = (slot[owner] + inner)[order], self.alone[codes[begin[owner] + inner]][order]
        edges = np.append(0, np.cumsum(np.bincount(left)[1:]))

        turn = ((begin[of] + length[of] - place) * (_LONG + 1) + size).astype(np.int16)
        order = np.argsort(turn, kind="stable")
        turn, size, log, word = turn[order], size[order], log[order], (slot[of] + place - begin[of])[order]
        cuts = np.append(np.flatnonzero(np.append(True, turn[1:] != turn[:-1])), len(turn))

        score, step = np.zeros(int(slot[-1] + length[-1] + 1)), np.ones(int(slot[-1] + length[-1] + 1), np.int64)
        pieces, tie, group = np.zeros(len(score), np.int64), np.zeros(len(score)), 0
        for rest, (a, b) in enumerate(zip(edges, edges[1:]), 1):
            here = slots[a:b]
            score[here] = alone[a:b] + score[here + 1]
            pieces[here] = pieces[here + 1] + 1
            tie[here] = _TIE * (1.0 - np.minimum(score[here], 0.0))
            while group < len(cuts) - 1 and turn[cuts[group]] // (_LONG + 1) == rest:
                a, b = cuts[group], cuts[group + 1]
                group += 1
                here, n = word[a:b], int(size[a])
                new, count = log[a:b] + score[here + n], pieces[here + n] + 1
                fewer = (count < pieces[here]) | ((count == pieces[here]) & (n > step[here]))
                better = (new > score[here] + tie[here]) | ((new >= score[here] - tie[here]) & fewer)
                here = here[better]
                score[here], pieces[here], step[here] = new[better], count[better], n
        at, end, shift = slot, slot + length, begin - slot
        while len(at):
            starts[at + shift] = True
            at = at + step[at]
            more = at < end
            at, end, shift = at[more], end[more], shift[more]
        return starts

    def tokens(self, texts: pa.Array, split_run: Callable[[str], list[str]], without: str = "") -> pa.Array:
        """The tokens of each text, as :meth:`Segmenter.tokens` gives them; null for null.

        Tokens that hold a character of ``without`` are left out.
        """
        parts = ["" if t is None else t for t in texts.to_pylist()]
        whole = "\n".join([*parts, ""])
        codes = np.frombuffer(whole.encode("utf-32-le"), np.int32)
        kind = self.kind[codes]
        covered = kind == _HAN
        starts = self.piece_starts(codes, covered, split_run)

        # A word begins at the first letter of a run of letters and marks.
        place = np.flatnonzero(kind >= _LETTER)
        run = np.cumsum(np.diff(place, prepend=-2) != 1)
        letters = np.flatnonzero(kind[place] == _LETTER)
        begins = letters[np.diff(run[letters], prepend=0) != 0]
        starts[place[begins]] = True
        lead = np.full(int(run[-1]) + 1 if len(run) else 1, len(place))
        lead[run[begins]] = begins
        covered[place[np.arange(len(place)) >= lead[run]]] = True
        unwanted = np.zeros(_CODES, bool)
        unwanted[[ord(c) for c in without]] = True
        unwanted = np.flatnonzero(covered & unwanted[codes])
        if len(unwanted):
            token = np.cumsum(starts, dtype=np.int32)
            kept = np.ones(int(token[-1]) + 1, bool)
            kept[token[unwanted]] = False
            kept = kept[token]
            covered &= kept
            starts &= kept

        data = np.frombuffer(whole.encode(), np.uint8)
        width = np.diff(np.flatnonzero(data & 0xC0 != 0x80), append=len(data))
        first = np.flatnonzero(starts)
        ends = np.append(0, np.cumsum(width * covered))
        offsets = np.append(ends[first], ends[-1]).astype(np.int32)
        data = data[np.repeat(covered, width)]
        values = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data))
        lines = np.cumsum([0, *(len(t) + 1 for t in parts)])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(first, lines).astype(np.int32)), values, mask=texts.is_null())


def distinct(tokens: pa.ListArray) -> pa.ListArray:
    """Each row's different tokens, and how often it holds each: ``term, n``."""
    coded = tokens.values.dictionary_encode()
    kinds = max(len(coded.dictionary), 1)
    owner = np.repeat(np.arange(len(tokens)), np.diff(tokens.offsets.to_numpy()))
    keys, n = np.unique(owner * kinds + coded.indices.to_numpy(), return_counts=True)
    words = pa.StructArray.from_arrays([coded.dictionary.take(pa.array(keys % kinds)), pa.array(n.astype(np.int32))], ["term", "n"])
    edges = np.searchsorted(keys, np.arange(len(tokens) + 1) * kinds).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(edges), words, mask=tokens.is_null())


def _portions(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``_AT_ONCE`` bytes, so that long texts are held a few at a time."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    portion = np.cumsum(sizes) // _AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield texts.slice(a, b - a)


# Executors need not have this package installed: the segmenter travels with
# the UDF that uses it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORKER_CACHE: dict[str, Segmenter] = {}


def _worker_segmenter(key: str, bc) -> Segmenter:
    """The segmenter for broadcast ``key``.

    When the package is installed on the executors its module-level cache
    lives as long as the Python worker, so the segmenter is built once per
    worker; otherwise this by-value copy of the module caches it per task.
    """
    cache = _WORKER_CACHE
    try:
        import termfit.functions.segment as installed

        cache = installed._WORKER_CACHE
    except ImportError:
        pass
    seg = cache.get(key)
    if seg is None:
        seg = Segmenter(bc.value)
        cache.clear()
        cache[key] = seg
    return seg


def worker_splitter(key: str, bc, words) -> Callable[..., pa.ListArray]:
    """:meth:`WordTable.tokens` of the lexicon broadcast as ``bc`` and ``words``, as a function of texts."""
    table = cloudpickle.loads(words.value)
    table.unpack()
    # Few texts need the segmenter itself, so it is only made for those.
    split_run = lambda run: _worker_segmenter(key, bc).split_run(run)
    return lambda texts, without="": table.tokens(texts, split_run, without)


class Lexicon:
    """A word-frequency lexicon shipped to executors for segmentation.

    Built from a ``(word, freq)`` table such as the output of
    :func:`termfit.sources.lexicon.read_lexicon`; the table must have one row
    per word.  At most ``max_words + 1`` rows are ever collected, so the size
    check itself is bounded.
    """

    def __init__(self, spark: SparkSession, freqs: dict[str, int]):
        self.freqs = freqs
        self.total = sum(freqs.values())
        self._bc = spark.sparkContext.broadcast(freqs)
        self._words = spark.sparkContext.broadcast(cloudpickle.dumps(WordTable(freqs)))
        self._key = uuid.uuid4().hex

    @classmethod
    def from_table(
        cls,
        words: DataFrame,
        max_words: int = MAX_LEXICON_WORDS,
        max_chars: int = MAX_LEXICON_CHARS,
    ) -> "Lexicon":
        rows = words.select("word", "freq").limit(max_words + 1).collect()
        chars = sum(len(r["word"]) for r in rows)
        if len(rows) > max_words or chars > max_chars:
            raise ValueError(
                f"lexicon exceeds the broadcast limit ({max_words} words, {max_chars} characters)"
            )
        freqs = {r["word"]: int(r["freq"]) for r in rows}
        return cls(words.sparkSession, freqs)

    def settings(self) -> dict:
        """What a saved model records about the tokenizer it was trained with."""
        return {
            "tokenizer": "lexicon-segmentation",
            "lexicon_words": len(self.freqs),
            "lexicon_total": self.total,
        }

    def segment(self, text: str | Column, without: str = "") -> Column:
        """Column of segmented tokens; null text gives null, '' gives [].

        Tokens that hold a character of ``without`` are left out.
        """
        return self._split(text, without, ArrayType(StringType()), lambda tokens: tokens)

    def count(self, text: str | Column, without: str = "", once: bool = False) -> Column:
        """The different tokens of :meth:`segment` with their number: ``array<struct<term, n>>``.

        A later filter on what the tokens give would make Spark split each text twice, for the
        filter and for the result. With ``once`` it does not, but then no later filter is applied
        before the split either.
        """
        return self._split(text, without, "array<struct<term:string,n:int>>", distinct, once)

    def _split(self, text: str | Column, without: str, kind, result: Callable[[pa.ListArray], pa.ListArray], once: bool = False) -> Column:
        bc, key, words = self._bc, self._key, self._words

        @arrow_udf(kind)
        def segment_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            split = worker_splitter(key, bc, words)
            for batch in batches:
                if not len(batch):
                    yield result(split(batch, without))
                for texts in _portions(batch):
                    yield result(split(texts, without))

        c = F.col(text) if isinstance(text, str) else text
        return (segment_texts.asNondeterministic() if once else segment_texts)(c)
