"""Quality rules applied as a short-circuit cascade.

Each rule is a boolean expression that rejects a document. The cascade measures every
rule on a small sample, orders the rules by how many documents they reject for their
cost, and evaluates them in that order until one rejects. The order decides only how
much work is done: a document is kept exactly if no rule rejects it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from termfit.llm.columns import let, words

#: Rows on which costs and rejections are measured; they visit Spark's driver.
SAMPLE_ROWS = 1000
#: Longer texts are not measured.
SAMPLE_BYTES = 20_000


@dataclass(frozen=True)
class Rule:
    """Rejects the documents for which ``rejects`` is true; null counts as false."""

    name: str
    rejects: Column
    seconds: float = 0.0
    rejected: float = 0.0


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words lie in windows of ``width`` words that the text holds twice or more.

    Windows are compared by a 64-bit hash. Sorting (hash, position) pairs puts equal
    windows side by side, so the work grows as n log n for texts of any length.
    """

    def windows(ws: Column) -> Column:
        at = lambda i, k: F.get(ws, i + F.lit(k))
        full = F.slice(ws, F.lit(1), F.greatest(F.size(ws) - (width - 1), F.lit(0)))
        return F.transform(
            full,
            lambda w, i: F.struct(
                F.xxhash64(w, *[at(i, k) for k in range(1, width)]).alias("h"), i.alias("i")
            ),
        )

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts,
            lambda p, k: F.least(
                F.lit(width), F.coalesce(F.get(starts, k + 1) - p, F.lit(width))
            ),
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    def repeats(pairs: Column) -> Column:
        twin = lambda x, k: F.coalesce(F.get(pairs, k)["h"] == x["h"], F.lit(False))
        again = F.filter(pairs, lambda x, k: twin(x, k + 1) | ((k > 0) & twin(x, F.greatest(k - 1, F.lit(0)))))
        return let(F.sort_array(F.transform(again, lambda x: x["i"])), covered)

    def count(ws: Column) -> Column:
        return let(
            windows(ws),
            lambda pairs: F.when(
                F.size(F.array_distinct(F.transform(pairs, lambda x: x["h"]))) == F.size(pairs),
                F.lit(0).cast("long"),
            ).otherwise(let(F.sort_array(pairs), repeats)),
        )

    return let(tokens, count)


def measures(text: Column, tokens: Column | None = None) -> dict[str, Column]:
    """What the rules look at, as expressions of a text (null: empty).

    ``tokens`` may name a column that already holds the text's words.
    """
    text = F.coalesce(text, F.lit(""))
    tokens = words(text) if tokens is None else tokens
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    long = lambda c: c.cast("long")
    return {
        "n_words": long(F.size(tokens)),
        "word_chars": long(F.length(F.array_join(tokens, ""))),
        "n_symbols": long(F.regexp_count(text, F.lit("[#*$%&|<>]"))),
        "n_lines": long(F.size(lines)),
        "n_dup_lines": long(let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))),
        "n_repeat_words": repeated_window_words(tokens),
        "n_exclaims": long(F.regexp_count(text, F.lit("!"))),
    }


def standard_rules(m: dict[str, Column]) -> list[Rule]:
    """Rules for running prose in any spaced script.

    Rejected are texts that are too short, repeat themselves, consist of symbols or
    shouting, or whose words are implausibly short or long on average.
    """
    return [
        Rule("too_short", m["n_words"] < 50),
        Rule("repetitive", 100 * m["n_repeat_words"] > 50 * m["n_words"]),
        Rule("symbols", 10 * m["n_symbols"] > m["n_words"]),
        Rule("shouting", 4 * m["n_exclaims"] > m["n_words"]),
        Rule("same_lines", 2 * m["n_dup_lines"] > m["n_lines"]),
        Rule("word_length", ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"])),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by falling rejections per second, measured on ``sample_rows`` rows.

    Rows with a text over ``SAMPLE_BYTES`` are left out of the sample, which the driver
    holds. The order changes the cost of the verdicts, never the verdicts.
    """
    short = F.coalesce(F.octet_length(text), F.lit(0)) <= SAMPLE_BYTES
    # take() reads only as many partitions as it needs.
    rows = docs.where(short).take(sample_rows)
    sample = docs.sparkSession.createDataFrame(rows, docs.schema)

    def timed(rejects: Column) -> tuple[float, int]:
        best, hits = float("inf"), 0
        for _ in range(2):  # the first run also compiles the expression
            began = time.perf_counter()
            hits = sample.agg(F.count_if(rejects)).first()[0]
            best = min(best, time.perf_counter() - began)
        return best, hits

    idle, _ = timed(F.lit(False))
    measured = []
    for rule in rules:
        took, hits = timed(rule.rejects)
        measured.append(replace(rule, seconds=max(took - idle, 1e-3), rejected=hits / max(len(rows), 1)))
    return sorted(measured, key=lambda r: r.rejected / r.seconds, reverse=True)


def rejected_by(rules: list[Rule]) -> Column:
    """The first rule, in the given order, that rejects a row; null if none does."""
    if not rules:
        return F.lit(None).cast("string")
    first, *rest = rules
    return reduce(lambda c, r: c.when(r.rejects, r.name), rest, F.when(first.rejects, first.name))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs``, columns unchanged, that pass every standard rule.

    Null and empty texts are too short and go. Equal rows get equal decisions.
    """
    rules = order_rules(docs.select(text), standard_rules(measures(F.col(text))), text)
    return docs.where(rejected_by(rules).isNull())


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its measures and whether the rules keep it.

    ``base_failed`` is true for texts under 50 words or with more than half of their
    words in repeated three-word windows; ``kept`` is the verdict of all rules.
    """
    wanted = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    slim = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), words(F.col(text)).alias("tokens")
    )
    exprs = measures(F.col("text"), F.col("tokens"))
    measured = slim.select("doc_id", "text", *[exprs[k].alias(k) for k in wanted])
    known = measures(F.col("text")) | {k: F.col(k) for k in wanted}
    rules = order_rules(measured, standard_rules(known))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id", *wanted, base.alias("base_failed"), rejected_by(rules).isNull().alias("kept")
    )
