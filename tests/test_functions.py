"""Column functions on small hand-built rows, including odd values."""

from __future__ import annotations


from tessera.functions.grades import compact_grades, grade_label
from tessera.functions.numeric import to_number
from tessera.functions.text import format_code, normalize_text, tract_key


def test_to_number_forms(spark):
    rows = [(" 12.5 ",), ("1,234",), ("*",), ("",), (" ",), ("N/A",), (None,), ("12d",), ("-3",)]
    df = spark.createDataFrame(rows, "raw string")
    got = df.select(to_number("raw").alias("a"), to_number("raw", thousands=True).alias("b")).collect()
    assert [r["a"] for r in got] == [12.5, None, None, None, None, None, None, None, -3.0]
    assert [r["b"] for r in got] == [12.5, 1234.0, None, None, None, None, None, None, -3.0]


def test_format_code(spark):
    rows = [("150162990250003",), ("15-016-2990-25-0003",), (" 150162990250003 ",), ("1234",), (None,)]
    df = spark.createDataFrame(rows, "raw string")
    got = [r[0] for r in df.select(format_code("raw")).collect()]
    assert got[0] == "15-016-2990-25-0003"
    assert got[1] == "15-016-2990-25-0003"
    assert got[2] == "15-016-2990-25-0003"
    assert got[3] == "1234"
    assert got[4] is None


def test_tract_key(spark):
    df = spark.createDataFrame([(" 17031010100.0 ",), ("17031010100",), (None,)], "raw string")
    assert [r[0] for r in df.select(tract_key("raw")).collect()] == ["17031010100", "17031010100", None]
    num = spark.createDataFrame([(17031010100.0,)], "raw double")
    assert num.select(tract_key("raw", numeric=True)).first()[0] == "17031010100"


def test_normalize_text_strips_tabs(spark):
    df = spark.createDataFrame([("\t Lakeland  High \n",)], "s string")
    assert df.select(normalize_text("s", "lower")).first()[0] == "lakeland  high"


def test_compact_and_label_grades(spark):
    rows = [("9 10 11 12",), ("PK K 1 2 3",), ("X",), (None,), ("9",)]
    df = spark.createDataFrame(rows, "g string")
    compact = [r[0] for r in df.select(compact_grades("g")).collect()]
    assert compact[0] == "9 - 12"
    assert compact[3] is None
    labels = spark.createDataFrame([("9 - 12",), ("9",), (None,)], "g string") \
        .select(grade_label("g")).collect()
    assert labels[0][0] == "Grade 9 - 12"
    assert labels[1][0] == "Grade 9"
    assert labels[2][0] is None
