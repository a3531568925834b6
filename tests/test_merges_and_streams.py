"""Batch merges and streaming jobs: same tables as the batch builders, idempotent, restartable.

Messages and bookings built here are made up for the test, some deliberately malformed.
"""

from __future__ import annotations

from compare import spark_rows
from builders import bookings, topic
from pyspark.sql import functions as F
from staylens.operators.quality import utc_date
from staylens.sources.topics import TopicSource, stream_topic
from staylens.streaming import jobs

HOTEL_ROWS = [
    (0, 1, "h\n1,Inn,PL,Minsk,Main St,1,2,u1\n", "2016-01-01 00:00:00"),
    (0, 2, "h\n2,Lodge,PL,Minsk,a, b,1,2,u2\n", "2016-02-01 00:00:00"),
    (1, 1, "h\n1,Inn v2,PL,Minsk,Main St,1,2,u1\n", "2015-01-01 00:00:00"),
    (0, 3, "h\nbroken\n", "2016-08-01 00:00:00"),
    (0, 4, "h\n2,Lodge v2,PL,Minsk,a,1,2,u2\n", "2016-09-01 00:00:00"),
    (0, 5, "h\n3,Hostel,CZ,Brno,b,1,2,u3\n", "2016-10-01 00:00:00"),
]


def _write_files(spark, rows, folder, name):
    topic(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def test_weather_arrivals_match_batch_counts(spark, data_root, workdir):
    from staylens.operators import records
    from staylens.sources.tables import read_weather_topic

    messages = read_weather_topic(spark, f"{data_root}/sf0.001")
    files = f"{workdir}/files"
    messages.repartitionByRange(3, "offset").write.parquet(files)
    stream = stream_topic(spark, TopicSource(path=files), max_per_trigger=1)
    jobs.run_to_end(jobs.weather_arrivals(stream, f"{workdir}/table", f"{workdir}/ckpt"))
    got = jobs.read_arrivals_table(spark, f"{workdir}/table")
    parsed = records.parse_weather(messages, keep=["timestamp"]).withColumn("arrival_day", utc_date("timestamp"))
    batch = parsed.groupBy("arrival_day").agg(F.count(F.lit(1)).alias("messages"), F.count_if("rejected").alias("rejected"))
    assert spark_rows(got, ["arrival_day", "messages", "rejected"]) == spark_rows(batch)
    assert got.agg(F.sum("messages")).first()[0] == messages.count()
    from compare import duck_rows, duckdb_on

    from staylens.plans.duckdb_sql import WEATHER_ARRIVALS_PER_DAY_SQL

    sql = duck_rows(duckdb_on(f"{data_root}/sf0.001"), WEATHER_ARRIVALS_PER_DAY_SQL, got.columns)
    assert spark_rows(got) == sql


def _booking_rows(i0, n):
    out = []
    for i in range(i0, i0 + n):
        out.append({"id": str(i), "hotel_id": str(1 + i % 3), "srch_ci": "2016-01-10",
                    "srch_co": f"2016-01-{10 + i % 20:02d}", "srch_children_cnt": str(i % 2)})
    out.append({"id": "bad", "hotel_id": None})
    return out


def test_version_history_does_not_depend_on_segment_size(spark, data_root):
    from staylens.operators import history
    from staylens.sources.tables import read_hotel_topic

    messages = read_hotel_topic(spark, f"{data_root}/odd")
    whole = history.version_history(messages)
    for size in (1, 7, 100):
        assert spark_rows(history.version_history(messages, segment_offsets=size)) == spark_rows(whole)
        assert spark_rows(history.attribute_changes(messages, segment_offsets=size)) == spark_rows(
            history.attribute_changes(messages)
        )
