"""Reading postings from CSV files and dropping incomplete rows."""

from __future__ import annotations

import random

from termfit.plans.postings import ingest_postings_csv
from termfit.sources.postings import CSV_NAMES, drop_incomplete, parse_csv, read_postings_csv


def plain_records(content: str) -> list[list]:
    """The records of a CSV file, read character by character."""
    records, fields, field, quoted, was_quoted = [], [], "", False, False
    for c in content + ("" if content.endswith("\n") else "\n"):
        if quoted and c == '"':
            quoted = False
        elif quoted or c not in ',\n"':
            field += c
        elif c == '"':
            field += '"' if was_quoted else ""
            quoted = was_quoted = True
        else:
            fields.append(field if field or was_quoted else None)
            field, was_quoted = "", False
            if c == "\n":
                records.append(fields)
                fields = []
    return records


def test_quoted_multiline_field_is_one_row(spark, scratch):
    # Made-up postings file with a quoted field holding a line break and "".
    path = f"{scratch}/postings.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('title,exp_edu,description\n')
        f.write('产品经理,本科,"[\'负责\nproduct ""plan""\']"\n')
        f.write('测试,大专,"[\'test\']"\n')
    rows = read_postings_csv(spark, path, ["title", "exp_edu", "description"]).collect()
    assert len(rows) == 2
    assert rows[0]["description"] == "['负责\nproduct \"plan\"']"


def test_empty_fields_are_null_but_quoted_and_blank_ones_are_values(spark, scratch):
    path = f"{scratch}/p.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('title,exp_edu,description\n')
        f.write('a,,x\n')
        f.write('b,"",x\n')
        f.write('c," ",x\n')
    df = read_postings_csv(spark, path, ["title", "exp_edu", "description"])
    kept = drop_incomplete(df, ("title", "exp_edu", "description")).collect()
    assert [r["title"] for r in kept] == ["b", "c"]


def test_records_of_any_text_equal_reading_by_character(spark):
    rng = random.Random(1)
    value = lambda: "".join(rng.choices('a,\n"q c\x1f\\f', k=rng.randint(0, 9)))
    quote = lambda v: '"' + v.replace('"', '""') + '"' if rng.random() < 0.3 or set(v) & set(',\n"') else v
    files = []
    for _ in range(40):
        lines = [",".join(quote(value()) for _ in range(rng.choice([2, 3, 3, 3, 4]))) for _ in range(rng.randint(0, 9))]
        files.append("\n".join(["x,y,z", *lines]) + rng.choice(["", "\n"]))
    want = [tuple((r + [None] * 3)[:3]) for f in files for r in plain_records(f)[1:]]
    got = parse_csv(spark.createDataFrame([(f,) for f in files], "content string"), "content", ["x", "y", "z"]).collect()
    key = lambda r: [(v is None, v or "") for v in r]
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_how_records_are_spread_over_files_does_not_matter(spark, scratch):
    header = ",".join(CSV_NAMES)
    records = [f'{i},"t{i % 3}, ""x""",本科,"[\'a\nb{i}\']",c,d' for i in range(30)]
    found = []
    for size in (30, 7, 1):
        for i in range(0, 30, size):
            with open(f"{scratch}/{size}-{i}.csv", "w", encoding="utf-8") as f:
                f.write("\n".join([header, *records[i : i + size]]))
        found.append(sorted(map(tuple, ingest_postings_csv(spark, "", f"{scratch}/{size}-*.csv").collect())))
    assert found[0] == found[1] == found[2] and len(found[0]) == 30
    assert found[0][4] == (4, 't1, "x"', 1, "本科", "a\nb4]")


def test_records_do_not_carry_their_whole_file(spark):
    rows = parse_csv(spark.createDataFrame([("x,y\n1,2\n",)], "content string"), "content", ["x", "y"])
    plan, held = rows._jdf.queryExecution().optimizedPlan(), []
    while plan.children().size():
        if plan.nodeName() == "Generate":
            held.append(plan.output().mkString(" "))
        plan = plan.children().head()
    assert held and not any("_records" in names or "content" in names for names in held)
