"""Raw job postings: reading, completeness, renaming, cleaning and label ids."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termfit.functions.text import clean_text
from termfit.layout import number_rows

# Columns of a raw posting, in order.
POSTING_COLUMNS = (
    "posting_id",
    "title",
    "exp_edu",
    "description",
    "company",
    "city",
    "salary",
    "posted_at",
    "crawled_at",
)

# Raw column name -> working column name.
WORKING_NAMES = {
    "posting_id": "posting_id",
    "title": "label",
    "exp_edu": "education",
    "description": "text",
}

# Columns of exported CSV files, in order, with the working names of those that are kept.
CSV_NAMES = {
    "posting_id": "posting_id",
    "岗位名": "label",
    "经验与学历": "education",
    "工作描述": "text",
    "公司": None,
    "城市": None,
}


def parse_csv(files: DataFrame, content: str, columns: Iterable[str]) -> DataFrame:
    """The named ``columns`` of whole CSV files, one file in each row's ``content``.

    A file's first record names its columns. Commas separate fields and line feeds end records;
    a field in double quotes may hold both, and a doubled quote stands for one. An empty field
    is null, one written as ``""`` is an empty string. Fields that a record lacks are null,
    and surplus ones are ignored. An empty line is no record.

    Cut at its quotes, a file alternates between text outside and inside of them. Only outside
    do commas and line feeds separate. They are marked there with codes that begin with a quote,
    which no cut piece contains, so each file is read in one go whatever its texts hold.
    """
    comma, feed, quote = '"c', '"f', '"q'
    mark = lambda piece, i: F.when(
        i % 2 == 0, F.replace(F.replace(piece, F.lit(","), F.lit(comma)), F.lit("\n"), F.lit(feed))
    ).otherwise(piece)
    marked = F.array_join(F.transform(F.split(content, '"'), mark), quote)

    def value(field: Column) -> Column:
        inner = F.regexp_replace(field, f"^{quote}|{quote}$", "")
        return F.when(field != "", F.replace(inner, F.lit(quote + quote), F.lit('"')))

    # Each record takes along the header only. Read beside the explode, Spark would find the
    # header later, from a copy of the whole file in every record.
    whole = files.select(F.split(marked, feed).alias("_records"))
    header = F.transform(F.split(F.get("_records", F.lit(0)), comma), value)
    rest = F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0)))
    headed = lambda h: F.transform(rest, lambda r: F.struct(h.alias("_header"), r.alias("_record")))
    records = whole.select(F.inline(F.flatten(F.transform(F.array(header), headed))))
    fields = records.where("_record != ''").select("_header", F.split("_record", comma).alias("_fields"))
    place = lambda name: F.array_position("_header", name).cast("int") - 1
    return fields.select(*[value(F.get("_fields", place(c))).alias(c) for c in columns])


def read_postings_csv(spark: SparkSession, path: str, columns: Iterable[str] = tuple(CSV_NAMES)) -> DataFrame:
    """Raw postings from CSV files with a header, see :func:`parse_csv`; every column a string."""
    return parse_csv(spark.read.text(path, wholetext=True), "value", columns)


def drop_incomplete(raw: DataFrame, columns: Iterable[str] = POSTING_COLUMNS) -> DataFrame:
    """Drop every row with a null in any of ``columns``, used later or not.

    Empty and blank strings are values, not nulls; repeated rows stay.
    """
    return raw.dropna(how="any", subset=list(columns))


def normalize_columns(df: DataFrame, mapping: dict[str, str] = WORKING_NAMES) -> DataFrame:
    """Rename raw columns to working names and keep only those columns."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def index_labels(df: DataFrame, label: str = "label") -> DataFrame:
    """Number labels from 0 by descending row count, ties in code-point order.

    Returns ``(label, label_id, n)``.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return number_rows(counts, "label_id", [F.col("n").desc(), F.col(label)]).select(label, "label_id", "n")


def ingest(
    raw: DataFrame,
    drop_leading: int = 1,
    names: dict[str, str] = WORKING_NAMES,
    columns: Iterable[str] = POSTING_COLUMNS,
) -> DataFrame:
    """Cleaned postings: ``(posting_id, label, label_id, education, text)``.

    Rows with any null are dropped, titles become labels as given, the
    description loses its first ``drop_leading`` characters and every straight
    quote, and labels are numbered by :func:`index_labels`. ``columns`` are those that must
    have a value, and ``names`` gives the working names of those that are kept.
    """
    rows = normalize_columns(drop_incomplete(raw, columns), names)
    ids = index_labels(rows).select("label", "label_id")
    return rows.join(ids, "label").select(
        "posting_id",
        "label",
        "label_id",
        "education",
        clean_text("text", drop_leading).alias("text"),
    )
