"""CSV folders in and out, year-folder pruning, and the end-to-end report run with strict mode.

Bookings, hotels and readings built here are made up for the test, some deliberately malformed.
"""

from __future__ import annotations

import os

import pytest
from compare import spark_rows
from builders import bookings, topic
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from staylens.plans import report as report_jobs
from staylens.plans.run import ReportRun, StrictModeError, run_all_years, run_report
from staylens.sources.bookings import BOOKING_COLUMNS, scan_delimited, scan_year_slice
from staylens.sources.sinks import read_report_csv, write_report_csv
from staylens.sources.topics import TopicSource


def _write_booking_csv(df, path):
    df.write.options(sep=";", header="true", escape='"', ignoreLeadingWhiteSpace="false",
                     ignoreTrailingWhiteSpace="false").partitionBy("year").csv(path)


def test_csv_round_trip_keeps_text(spark, workdir):
    rows = [
        {"id": "1", "srch_ci": " 2016-01-05", "srch_co": "2016-1-7 ", "hotel_id": "5"},
        {"id": "2", "srch_ci": "a;b", "srch_co": 'say "hi"', "hotel_id": None},
        {"id": "2", "srch_ci": "a;b", "srch_co": 'say "hi"', "hotel_id": None},
    ]
    df = bookings(spark, rows)
    path = f"{workdir}/bookings"
    _write_booking_csv(df, path)
    back = scan_delimited(spark, path)
    assert back.columns == [*BOOKING_COLUMNS, "year"]
    assert spark_rows(back) == spark_rows(df)


def test_year_slice_reads_one_folder(spark, workdir):
    df = bookings(spark, [{"id": "1", "year": 2015}, {"id": "2", "year": 2016}, {"id": "3", "year": 2016}])
    path = f"{workdir}/bookings"
    _write_booking_csv(df, path)
    with open(f"{path}/year=2016/notes.txt", "w") as fh:
        fh.write("not;a;booking\n")
    sliced = scan_year_slice(spark, path, 2016)
    assert sliced.columns == BOOKING_COLUMNS
    assert sorted(r["id"] for r in sliced.collect()) == ["2", "3"]
    plan = sliced._sc._jvm.PythonSQLUtils.explainString(sliced._jdf.queryExecution(), "formatted")
    assert "year=2016" in plan and "year=2015" not in plan


def test_report_csv_fails_if_folder_exists_and_round_trips(spark, workdir):
    df = spark.createDataFrame([("t", 1, 'Inn; "The"', 3)], "timestamp string, hotel_id long, hotel_name string, all_cnt long")
    out = f"{workdir}/report"
    write_report_csv(df, out)
    with pytest.raises(AnalysisException):
        write_report_csv(df, out)
    back = read_report_csv(spark, out).collect()
    assert [tuple(r) for r in back] == [("t", "1", 'Inn; "The"', "3")]
    assert all(open(f"{out}/{f}").readline().startswith("timestamp;") for f in os.listdir(out) if f.endswith(".csv"))


def _inputs(spark, workdir, bad_weather=False, unknown_hotel=False):
    b = bookings(
        spark,
        [
            {"id": "1", "hotel_id": "1", "srch_ci": "2016-01-10", "srch_co": "2016-01-12"},
            {"id": "2", "hotel_id": "2" if unknown_hotel else "1", "srch_ci": "2016-01-10", "srch_co": "2016-01-11"},
            {"id": "3", "hotel_id": "1", "srch_ci": "2017-01-10", "srch_co": "2017-01-11", "year": 2017},
        ],
    )
    root = f"{workdir}/bookings"
    _write_booking_csv(b, root)
    hotels = topic(spark, [(0, 1, "h\n1,Inn,PL,Minsk,Main St,1.5,2.5,u1\n"), (0, 2, "h\n2,Lodge,PL,Minsk,a,1,2,u2\n")])
    if unknown_hotel:
        hotels = hotels.where("offset = 1")
    weather_rows = [(0, 1, "1,2016-01-10,3.5"), (0, 2, "2,2016-01-10,1.0"), (0, 3, "1,2017-01-10,1.0")]
    if bad_weather:
        weather_rows.append((0, 4, "hotel_id,wthr_date,avg_tmp"))
    weather = topic(spark, weather_rows)
    hotels.write.parquet(f"{workdir}/hotels")
    weather.write.parquet(f"{workdir}/weather")
    return root, TopicSource(path=f"{workdir}/hotels"), TopicSource(path=f"{workdir}/weather")


def test_run_writes_report_and_counts(spark, workdir):
    root, hotels, weather = _inputs(spark, workdir)
    run = ReportRun(root, hotels, weather, f"{workdir}/out", run_time="2024-02-01 00:00:00",
                    marked_stays_output=f"{workdir}/marked", quarantine_output=f"{workdir}/quarantine")
    stats = run_report(spark, run)
    rows = read_report_csv(spark, f"{workdir}/out").collect()
    assert [tuple(r) for r in rows] == [
        ("2024-02-01 00:00:00.0", "1", "Inn", "2", "0", "1", "0", "1", "0", "0", "SHORT_STAY")
    ]
    assert stats["booking_rows"] == 2 and stats["marked_stays"] == 2 and stats["report_hotels"] == 1
    assert stats["hotels"] == 2 and stats["weather_hotel_days"] == 3
    assert spark.read.parquet(f"{workdir}/marked").count() == 2
    with pytest.raises(AnalysisException):
        run_report(spark, run)


def test_strict_run_fails_before_writing(spark, workdir):
    root, hotels, weather = _inputs(spark, workdir, bad_weather=True)
    out = f"{workdir}/out"
    with pytest.raises(StrictModeError, match="weather_topic"):
        run_report(spark, ReportRun(root, hotels, weather, out, strict=True))
    assert not os.path.exists(out)
    stats = run_report(spark, ReportRun(root, hotels, weather, out))
    assert stats["weather_messages_rejected"] == 1


def test_strict_run_fails_on_unnamed_hotel(spark, workdir):
    root, hotels, weather = _inputs(spark, workdir, unknown_hotel=True)
    out = f"{workdir}/out"
    with pytest.raises(StrictModeError, match="missing"):
        run_report(spark, ReportRun(root, hotels, weather, out, strict=True))
    assert not os.path.exists(out)


def test_all_years_writes_one_folder_per_year_and_reruns(spark, workdir):
    root, hotels, weather = _inputs(spark, workdir)
    out = f"{workdir}/all"
    run_all_years(spark, root, hotels, weather, out, run_time="2024-02-01 00:00:00")
    assert sorted(d for d in os.listdir(out) if d.startswith("year=")) == ["year=2016", "year=2017"]
    first = spark_rows(read_report_csv(spark, out))
    run_all_years(spark, root, hotels, weather, out, run_time="2024-02-01 00:00:00")
    assert spark_rows(read_report_csv(spark, out)) == first
    y2017 = read_report_csv(spark, f"{out}/year=2017").collect()
    assert [(r["hotel_id"], r["all_cnt"], r["most_popular"]) for r in y2017] == [("1", "1", "SHORT_STAY")]


def test_hotel_weather_written_by_country(spark, data_root, workdir):
    from staylens.plans import dimensions

    df = dimensions.hotel_weather_join(spark, f"{data_root}/sf0.001")
    dimensions.write_hotel_weather(df, f"{workdir}/hw")
    back = spark.read.parquet(f"{workdir}/hw")
    assert back.count() == df.count()
    assert back.where(F.col("country").isNull()).count() == df.where(F.col("country").isNull()).count()


def test_preview_is_first_twenty_hotels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    t = "2024-02-01 00:00:00"
    got = [r["hotel_id"] for r in report_jobs.preview(spark, folder, run_time=t).collect()]
    all_ids = sorted(r["hotel_id"] for r in report_jobs.hotel_stay_report(spark, folder, run_time=t).collect())
    assert got == all_ids[:20]


def test_run_on_real_tables_matches_lazy_jobs(spark, data_root, workdir):
    from staylens.plans import monitoring
    from staylens.sources.tables import read_bookings, topic_dump

    folder = f"{data_root}/odd"
    root = f"{workdir}/bookings"
    _write_booking_csv(read_bookings(spark, folder), root)
    t = "2024-02-01 00:00:00"
    run = ReportRun(root, topic_dump(folder, "hotel_topic"), topic_dump(folder, "weather_topic"),
                    f"{workdir}/out", run_time=t)
    stats = run_report(spark, run)
    lazy = {r["metric"]: r["value"] for r in monitoring.load_stats(spark, folder).collect()}
    assert stats == lazy
    written = read_report_csv(spark, f"{workdir}/out")
    expected = report_jobs.hotel_stay_report(spark, folder, 2016, t)
    # The report file holds each value as text without surrounding spaces; empty text reads as null.
    as_text = expected.select(
        *[F.nullif(F.trim(F.col(c).cast("string")), F.lit("")).alias(c) for c in expected.columns]
    )
    assert spark_rows(written) == spark_rows(as_text)


def test_command_line_run(spark, workdir, capsys):
    from staylens.plans.run import main

    root, hotels, weather = _inputs(spark, workdir)
    out = f"{workdir}/cli"
    main(["--bookings", root, "--hotels-dump", hotels.path, "--weather-dump", weather.path,
          "--output", out, "--year", "2016", "--run-time", "2024-02-01 10:11:12.5",
          "--marked-stays-output", f"{workdir}/marked"])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert printed["report_hotels"] == "1"
    rows = read_report_csv(spark, out).collect()
    assert [(r["timestamp"], r["hotel_id"]) for r in rows] == [("2024-02-01 10:11:12.5", "1")]
    assert spark.read.parquet(f"{workdir}/marked").count() == 2


def test_topic_source_needs_exactly_one_kind():
    with pytest.raises(ValueError):
        TopicSource(topic="hotels")
    with pytest.raises(ValueError):
        TopicSource(topic="hotels", servers="broker:9092", path="/some/dump")
    with pytest.raises(ValueError):
        TopicSource(servers="broker:9092")
    assert TopicSource(topic="hotels", servers="broker:9092").options == {}


def test_kafka_read_has_topic_columns_or_names_the_missing_connector(spark):
    from staylens.sources.topics import TOPIC_COLUMNS, scan_topic

    # Declaring the read connects to nothing; without the Kafka connector it fails at once.
    try:
        df = scan_topic(spark, TopicSource(topic="hotels", servers="localhost:1"))
    except Exception as exc:
        assert "kafka" in str(exc).lower()
    else:
        assert df.columns == TOPIC_COLUMNS
