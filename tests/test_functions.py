"""Scalar functions: age text to integer, age band, weekday of a text date."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dosewise.functions import age_band, parse_age, weekday_name, weekday_number


@pytest.mark.parametrize("text,age,band", [
    ("-1", -1, "Crianças (0-11)"), ("0", 0, "Crianças (0-11)"), ("11", 11, "Crianças (0-11)"),
    ("12", 12, "Adolescentes (12-17)"), ("12.0", 12, "Adolescentes (12-17)"), ("17", 17, "Adolescentes (12-17)"),
    ("18", 18, "Adultos (18-59)"), ("59", 59, "Adultos (18-59)"),
    ("60", 60, "Idosos (60+)"), ("130", 130, "Idosos (60+)"), ("007", 7, "Crianças (0-11)"),
    (" 34 ", 34, "Adultos (18-59)"), ("\t34.0\n", 34, "Adultos (18-59)"),
    (None, None, "Não Informado"), ("17.5", None, "Não Informado"), ("abc", None, "Não Informado"),
    ("", None, "Não Informado"), ("11.5", None, "Não Informado"), ("99999999999", None, "Não Informado"),
])
def test_age(spark, text, age, band):
    df = spark.createDataFrame([(text,)], "t string").select(parse_age("t").alias("a"))
    row = df.select("a", age_band("a").alias("b")).first()
    assert (row.a, row.b) == (age, band)


@pytest.mark.parametrize("text,number,name", [
    ("2025-01-05", "0", "Domingo"),
    ("2025-01-05 23:30:00", "0", "Domingo"),
    ("2025-01-05T10:00:00Z", "0", "Domingo"),
    ("2025-01-05T23:30:00-03:00", "1", "Segunda"),
    ("2025-01-05T23:30-03:00", "1", "Segunda"),
    ("2025-01-06T01:00:00+03:00", "0", "Domingo"),
    ("2025-01-05T23:59:59.999", "0", "Domingo"),
    ("2025-01-11", "6", "Sábado"),
    ("1969-12-31", "3", "Quarta"),
    (None, None, None), ("05/01/2025", None, None), ("2025-1-5", None, None),
    ("2025-01-05 23:30:00-03", None, None), ("2025-02-30", None, None), ("2025", None, None),
    ("sem data", None, None), ("", None, None), ("0000-00-00", None, None), ("2025-01-05 24:00", None, None),
    (" 2025-01-05", None, None), ("2025-01-05 ", None, None),
])
def test_weekday(spark, text, number, name):
    row = spark.createDataFrame([(text,)], "d string").select(
        weekday_number("d").alias("n"), weekday_name("d").alias("w")).first()
    assert (row.n, row.w) == (number, name)


def test_weekday_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2025-01-05 23:30:00",), ("2025-01-05T23:30:00-03:00",)], "d string")
    before = [r[0] for r in df.select(weekday_number("d")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        after = [r[0] for r in df.select(weekday_number("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == ["0", "1"]


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("2025-01-05", "12")], "d string, a string")
    plan = df.select(weekday_name("d"), age_band(parse_age("a"))).select(F.lit(1))._jdf.queryExecution().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_garbage_text_never_raises(spark):
    # Made-up junk values of the kind dirty feeds carry.
    junk = ["não informado em 2025", "2025-01-05Tab:cd:efZ", "9" * 40, "2025-13-45 99:99", "--", "1e400", "NaN"]
    df = spark.createDataFrame([(j,) for j in junk], "t string")
    rows = df.select(weekday_number("t").alias("w"), parse_age("t").alias("a")).collect()
    assert all(r.w is None for r in rows) and all(r.a is None for r in rows)
