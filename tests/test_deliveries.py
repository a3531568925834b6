"""Deliveries of booking files, the rebuilt booking store and report revisions, on rows made up here."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from builders import bookings, topic
from pyspark.sql import functions as F

from staylens.operators import stays
from staylens.plans import deliveries
from staylens.plans.report import hotel_stay_report
from staylens.plans.run import ReportRun, run_report
from staylens.sources.bookings import BOOKING_COLUMNS
from staylens.sources.tables import read_bookings
from staylens.sources.topics import TopicSource

HEADER = ";".join(BOOKING_COLUMNS)


def _record(id_: str, last: str = "9") -> str:
    return ";".join([id_, *["v"] * 18, last])


def test_malformed_records_are_set_aside_with_their_text(spark, workdir):
    os.makedirs(f"{workdir}/in")
    quoted = _record("2").replace("v;v", '"a;\n""b"" ";v', 1)
    well = [_record("1"), quoted, _record("", ""), _record(" 4 ")]
    bad = {_record("5") + ";x": 21, quoted + ';"y;\r\nz"': 21, "6;v": 2, _record("7")[:-2]: 19, "8": 1}
    for name, lines in (("a.csv", [*well, *bad]), ("b.csv", well[:1]), ("c.txt", ["no"])):
        with open(f"{workdir}/in/{name}", "w", newline="") as out:
            out.write("\n".join([HEADER, *lines]) + "\n")
    for _ in range(2):  # the same delivery again replaces itself
        counts = deliveries.load_booking_files(spark, f"{workdir}/in", f"{workdir}/good", f"{workdir}/bad", "d1")
        assert counts == {"accepted": 5, "set_aside": 5}
    got = spark.read.parquet(f"{workdir}/bad").collect()
    assert {r["record"]: r["fields"] for r in got} == bad and all(r["file"].endswith("a.csv") for r in got)
    kept = spark.read.parquet(f"{workdir}/good")
    assert Counter(r["id"] for r in kept.collect()) == Counter({"1": 2, "2": 1, None: 1, " 4 ": 1})
    assert kept.where("id = 2").first()["date_time"] == 'a;\n"b" '


def test_report_run_rejects_and_quarantines_malformed_records(spark, workdir):
    os.makedirs(f"{workdir}/in/year=2016")
    booked = ["1", *["0"] * 11, "2016-01-01", "2016-01-03", *["0"] * 5, "7"]
    with open(f"{workdir}/in/year=2016/a.csv", "w") as out:
        out.write("\n".join([HEADER, ";".join(booked), ";".join(booked) + ";surplus"]) + "\n")
    topic(spark, [(0, 1, "id\n7,n,c,t,a,1,2,u\n")]).write.parquet(f"{workdir}/hotels")
    topic(spark, [(0, 1, "7,2016-01-01,5")]).write.parquet(f"{workdir}/weather")
    run = ReportRun(
        f"{workdir}/in", TopicSource(path=f"{workdir}/hotels"), TopicSource(path=f"{workdir}/weather"),
        f"{workdir}/out", quarantine_output=f"{workdir}/quarantine", multiline=False,
    )
    stats = run_report(spark, run)
    assert (stats["booking_rows"], stats["bookings_rejected"], stats["marked_stays"]) == (2, 1, 1)
    (row,) = spark.read.parquet(f"{workdir}/quarantine").collect()
    assert row["record"].endswith(";surplus") and row["reason"] == "more or fewer fields than the header"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refiled_bookings_equal_plain_deduplication(spark, data_root, scale):
    rows = read_bookings(spark, f"{data_root}/{scale}").select(*BOOKING_COLUMNS, "year")
    year_of = {r[0]: r[1] for r in stays.stay_length(rows).select("srch_ci").distinct().select(
        "srch_ci", F.year(deliveries.lenient_date("srch_ci"))).collect()}
    expected: dict[tuple, int] = {}
    for row in map(tuple, rows.collect()):
        expected[row[:-1]] = min(row[-1], expected.get(row[:-1], row[-1]))
    expected = {k: year_of.get(k[12]) or year for k, year in expected.items()}
    got = [tuple(r) for r in deliveries.refile_bookings(spark, f"{data_root}/{scale}").collect()]
    assert len(got) == len(expected) and {r[:-1]: r[-1] for r in got} == expected


def test_refiling_keeps_texts_exact_and_changes_nothing_twice(spark, workdir):
    made = bookings(spark, [
        {"id": "1", "srch_ci": "2016-12-32", "year": 2016}, {"id": "1", "srch_ci": "2016-12-32", "year": 2015},
        {"id": "2", "site_name": "", "year": 2017}, {"id": "2", "site_name": None, "year": 2018}, {"id": "2", "year": 2016},
        {"id": "3", "channel": ' a;"b"\r\nc ', "srch_ci": "n/a", "year": 2015},
    ])
    once = deliveries.refiled(made)
    deliveries.write_booking_store(once, f"{workdir}/store")
    back = deliveries.read_booking_store(spark, f"{workdir}/store")
    rows = Counter(map(tuple, once.collect()))
    assert Counter(map(tuple, back.collect())) == rows == Counter(map(tuple, deliveries.refiled(back).collect()))
    assert sorted((r[0], r[2], r[-1]) for r in rows if r[0] != "2") == [("1", None, 2017), ("3", None, 2015)]
    assert {(r[2], r[-1]) for r in rows if r[0] == "2"} == {("", 2017), (None, 2016)}
