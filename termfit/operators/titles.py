"""Finding a common title within a rare one, such as 产品经理 in 高级产品经理（急聘）."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from termfit.layout import broadcast_if_small

# Executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def plain_form(label: str | Column) -> Column:
    """The label in Unicode form NFKC, lower-cased and without white space; null stays null."""

    @pandas_udf("string")
    def simplify(labels: pd.Series) -> pd.Series:
        return labels.map(lambda s: None if s is None else "".join(unicodedata.normalize("NFKC", s).lower().split()))

    return simplify(label)


def _parts(forms: DataFrame, lengths: Column) -> DataFrame:
    """``(form, n, part)``: each form with its distinct substrings of the given lengths."""
    sized = forms.select("form", "n", F.explode(lengths).alias("length")).where(F.col("length") <= F.char_length("form"))
    starts = F.sequence(F.lit(1), F.char_length("form") - F.col("length") + 1)
    parts = F.array_distinct(F.transform(starts, lambda i: F.substring("form", i, F.col("length"))))
    return sized.select("form", "n", F.explode(parts).alias("part"))


def back_off(rows: DataFrame, more_than: int = 100) -> DataFrame:
    """The most specific common title within each label: ``(label, n, base, family_n)``.

    Labels are compared by their :func:`plain_form`. A form's family is all rows whose form
    contains it. The base is the longest form within the label's own that is itself a label
    and has a family of more than ``more_than`` rows; equally long ones go by the larger
    family, then by code point. Blank and null labels, and those without such a form, have null
    in ``base`` and ``family_n``. An empty table gives no rows.
    """
    labels = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    labels = labels.withColumn("form", plain_form("label")).checkpoint()
    forms = labels.where("form != ''").groupBy("form").agg(F.sum("n").alias("n")).checkpoint()

    # No form has a larger family than there are rows with forms of its length or more. This
    # rules out the lengths of rare, very long labels, whose substrings would be many.
    sizes = forms.groupBy(F.char_length("form").alias("length")).agg(F.sum("n").alias("n"))
    longest_first = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, 0)
    common = sizes.withColumn("rows", F.sum("n").over(longest_first)).where(F.col("rows") > more_than)
    lengths = common.select(F.collect_list("length")).scalar()

    parts = _parts(forms, lengths)
    families = parts.groupBy("part").agg(F.sum("n").alias("family_n")).where(F.col("family_n") > more_than)
    bases = families.join(forms.select(F.col("form").alias("part")), "part", "left_semi").checkpoint()
    best = F.min(F.struct(-F.char_length("part"), -F.col("family_n"), "part", "family_n")).alias("best")
    found = parts.join(broadcast_if_small(bases), "part").groupBy("form").agg(best)
    return labels.join(found, "form", "left").select("label", "n", F.col("best.part").alias("base"), F.col("best.family_n").alias("family_n"))
