"""Awkward inputs at the edges: quoting in CSV files, headers, stopped merges, empty topics, run times."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from staylens.functions.dates import batch_timestamp
from staylens.operators import latest
from staylens.plans import report
from staylens.sources.bookings import scan_delimited, scan_year_slice
from staylens.sources.sinks import read_report_csv, write_report_csv

TEXTS = ["a;b", 'say "x"', "two\nlines", "back\rhome", "ü"]


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path))
    with open(path, "w", newline="") as out:
        out.write(text)


def test_report_texts_come_back(spark, workdir):
    write_report_csv(spark.createDataFrame([(t,) for t in TEXTS], "name string"), f"{workdir}/out")
    assert sorted(r["name"] for r in read_report_csv(spark, f"{workdir}/out").collect()) == sorted(TEXTS)


def test_quoted_values_of_booking_files(spark, workdir):
    _write(f"{workdir}/in/a.csv", 'id;name\n1;"two\nlines"\n2;"a ""b"" c"\n')
    assert sorted(map(tuple, scan_delimited(spark, f"{workdir}/in").collect())) == [("1", "two\nlines"), ("2", 'a "b" c')]


def test_each_year_keeps_its_own_header(spark, workdir):
    _write(f"{workdir}/year=2015/a.csv", "id;hotel_id\n1;5\n")
    _write(f"{workdir}/year=2016/a.csv", "hotel_id;id\n7;2\n")
    assert scan_year_slice(spark, workdir, 2015).collect()[0].asDict() == {"id": "1", "hotel_id": "5"}
    assert scan_year_slice(spark, workdir, 2016).collect()[0].asDict() == {"id": "2", "hotel_id": "7"}


def test_empty_topic_counts_zero(spark):
    keyed = spark.createDataFrame([], "hotel_id long, messages long")
    assert tuple(latest.keyed_counts(keyed, "hotel_id").first()) == (0, 0, 0)


def test_zoned_run_time(spark):
    noon = dt.datetime(2016, 1, 1, 12, tzinfo=dt.timezone(dt.timedelta(hours=-1)))
    assert spark.range(1).select(batch_timestamp(noon)).first()[0] == "2016-01-01 13:00:00.0"


def test_report_as_of_is_repeatable(spark, data_root):
    folder = f"{data_root}/sf0.001"
    first, second = (sorted(report.hotel_stay_report_as_of(spark, folder).collect()) for _ in range(2))
    assert first == second and len({row["timestamp"] for row in first}) == 1
    given = report.hotel_stay_report_as_of(spark, folder, run_time=dt.datetime(2016, 5, 1, 2, 3, 4, 120456))
    assert given.first()["timestamp"] == "2016-05-01 02:03:04.12"
