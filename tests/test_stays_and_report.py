"""Stay classes, warm check-in matching, most popular class, and the report against its SQL.

Bookings and readings built here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from compare import diff, duck_rows, duckdb_on, spark_rows
from builders import bookings, topic
from pyspark.sql import functions as F

from staylens.functions.dates import batch_timestamp, lenient_date
from staylens.functions.stays import most_popular, stay_nights, stay_type
from staylens.plans import report as report_jobs
from staylens.plans.duckdb_sql import hotel_stay_report_sql

STAY_CASES = [
    ("2016-01-10", "2016-01-07", -3, 1),
    ("2016-01-10", "2016-01-10", 0, 1),
    ("2016-01-10", "2016-01-11", 1, 1),
    ("2016-01-10", "2016-01-12", 2, 2),
    ("2016-01-10", "2016-01-17", 7, 2),
    ("2016-01-10", "2016-01-18", 8, 3),
    ("2016-01-10", "2016-01-24", 14, 3),
    ("2016-01-10", "2016-01-25", 15, 4),
    ("2016-01-10", "2016-02-09", 30, 4),
    ("2016-01-10", "2016-02-10", 31, 0),
    ("2016-01-10", None, None, 0),
    ("2016-01-10", "n/a", None, 0),
    ("2016-01-10", "2016/01/12", None, 0),
    ("2016-01-10", "2016-1-12", 2, 2),
    ("2016-01-10", "2016-01-12 23:00", 2, 2),
    ("2016-01-10", "2016-01-32", 22, 4),
    ("2016-02-28", "2016-03-01", 2, 2),
    ("2016-02-28", "2016-02-30", 2, 2),
    ("2016-03-26", "2016-03-28", 2, 2),
    (" 2016-01-10", "2016-01-12", 2, 2),
    ("0000-01-10", "2016-01-12", None, 0),
    ("2016-01-123", "2016-01-12", None, 0),
]


def test_stay_nights_and_classes(spark):
    df = spark.createDataFrame([(c[0], c[1]) for c in STAY_CASES], "ci string, co string")
    got = df.select(stay_nights("ci", "co").alias("n"), stay_type(stay_nights("ci", "co")).alias("t")).collect()
    assert [(r["n"], r["t"]) for r in got] == [(c[2], c[3]) for c in STAY_CASES]


def test_lenient_dates_roll_forward(spark):
    df = spark.createDataFrame([("2016-02-30",), ("2016-01-32",), ("2016-1-5",), ("2016-13-01",), ("2016-00-10",)], "d string")
    got = [r[0] for r in df.select(lenient_date("d")).collect()]
    assert got == [
        dt.date(2016, 3, 1), dt.date(2016, 2, 1), dt.date(2016, 1, 5), dt.date(2017, 1, 1), dt.date(2015, 12, 10)
    ]


def test_days_of_ten_characters(spark):
    days = {
        "2016-02-29": "2016-02-29",
        "2016-02-30": "2016-03-01",
        "2016-01-5 ": "2016-01-05",
        " 2016-1-05": "2016-01-05",
        "0001-01-01": "0001-01-01",
        "0000-01-01": None,
        "+2016-1-05": None,
        "12016-1-05": None,
        "2016-01   ": None,
    }
    df = spark.createDataFrame([(d,) for d in days], "d string")
    got = df.select("d", lenient_date("d").cast("string")).collect()
    assert dict(map(tuple, got)) == days


@pytest.mark.parametrize(
    "counts, winner",
    [
        ((1, 1, 1, 1, 1), "SHORT_STAY"),
        ((0, 2, 2, 0, 0), "ERRONEOUS_DATA"),
        ((0, 0, 2, 2, 2), "STANDARD_STAY"),
        ((0, 0, 0, 3, 3), "STANDARD_EXTENDED_STAY"),
        ((0, 0, 0, 0, 1), "LONG_STAY"),
    ],
)
def test_most_popular_tie_order(spark, counts, winner):
    cols = ["short_stay_cnt", "erroneous_stay_cnt", "stand_stay_cnt", "stand_extended_stay_cnt", "long_stay_cnt"]
    df = spark.createDataFrame([counts], ", ".join(f"{c} long" for c in cols))
    assert df.select(most_popular()).first()[0] == winner


def test_batch_timestamp_trims_zeros(spark):
    df = spark.range(1)
    got = [
        df.select(batch_timestamp(t)).first()[0]
        for t in ["2024-02-01 00:00:00", "2024-02-01 10:11:12.120", "2024-02-01 10:11:12.123", "2024-02-01 10:11:12.5"]
    ]
    assert got == ["2024-02-01 00:00:00.0", "2024-02-01 10:11:12.12", "2024-02-01 10:11:12.123", "2024-02-01 10:11:12.5"]
    now = spark.range(50).repartition(5).select(batch_timestamp().alias("t")).distinct().count()
    assert now == 1


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = report_jobs.hotel_stay_report(spark, folder, 2016, "2024-02-01 00:00:00")
    sql = hotel_stay_report_sql("2024-02-01 00:00:00.0", 2016)
    a, b = spark_rows(got), duck_rows(duckdb_on(folder), sql, got.columns)
    assert a == b, diff(a, b)


def test_report_plan_is_jvm_only_and_prunes(spark, data_root):
    rep = report_jobs.hotel_stay_report(spark, f"{data_root}/sf0.001", 2016, "2024-02-01 00:00:00")
    plan = rep._sc._jvm.PythonSQLUtils.explainString(rep._jdf.queryExecution(), "formatted")
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "EqualTo(year,2016)" in plan
    # Column pruning: the booking scan reads only the columns the report needs.
    assert "date_time" not in plan and "user_id" not in plan


def test_all_years_equal_single_years(spark, data_root):
    folder = f"{data_root}/sf0.01"
    t = "2024-02-01 00:00:00"
    all_years = report_jobs.hotel_stay_report_all_years(spark, folder, t)
    for year in [r[0] for r in all_years.select("year").distinct().collect()]:
        one = report_jobs.hotel_stay_report(spark, folder, year, t)
        assert spark_rows(all_years.where(F.col("year") == year).drop("year")) == spark_rows(one)


def test_filters_never_repeat_the_parse(spark, data_root):
    rep = report_jobs.hotel_stay_report(spark, f"{data_root}/sf0.001", 2016, "2024-02-01 00:00:00")
    plan = rep._sc._jvm.PythonSQLUtils.explainString(rep._jdf.queryExecution(), "formatted")
    conditions = [line for line in plan.splitlines() if line.startswith("Condition")]
    assert conditions
    for line in conditions:
        assert "split(" not in line and "RLIKE" not in line and "regexp_extract" not in line, line
