"""Structured Streaming jobs that keep the tables and the report current as data arrives.

Every job records its progress in a checkpoint folder, so a stopped job restarts where it left off.
Sinks are idempotent or exactly-once:

* table upserts (hotel table, daily weather table, report, arrival counts) run in ``foreachBatch``
  and keep a maximum per key, so re-running a micro-batch after a failure changes nothing;
* quarantine rows of a micro-batch are written under the batch id, replacing a previous attempt;
* appended marked stays go through the file sink, whose commit log makes each batch appear once.

Sources are any streaming DataFrames with the topic-source columns (see
:func:`staylens.sources.topics.stream_topic`) or a folder that booking CSV files arrive in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.dates import batch_timestamp, lenient_date
from staylens.functions.stays import is_warm
from staylens.operators import quality, records, report, stays
from staylens.operators.quality import utc_date
from staylens.plans import merges
from staylens.plans.upsert import hash_bucket, read_latest_table, upsert_latest
from staylens.sources.bookings import BOOKING_COLUMNS, csv_read_options
from staylens.sources.sinks import shared_checkpoint_dir

BOOKING_SCHEMA = ", ".join(f"{c} string" for c in BOOKING_COLUMNS)
REPORT_BUCKETS = 64
LATE_ALLOWANCE_DAYS = 2
ON_TIME_DAYS = 7


# Process what is available, then stop; pass e.g. {"processingTime": "1 minute"} to run on.
AVAILABLE_NOW = {"availableNow": True}


def _start(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def pin_fixed_table(df: DataFrame, keys: list[str]) -> DataFrame:
    """Materialise a table that stays fixed for a streaming run, hash-partitioned on ``keys``.

    Without this, every micro-batch would recompute the table from its sources and shuffle it
    for the join. The table is computed once and checkpointed to the shared checkpoint folder;
    a checkpointed DataFrame keeps its hash partitioning, so each micro-batch's join shuffles
    only the micro-batch's own rows.
    """
    shared_checkpoint_dir(df.sparkSession)
    return df.repartition(*[F.col(k) for k in keys]).checkpoint(eager=True)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed everything, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def hotel_dimension(
    messages: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of hotel messages into the hotel table by hotel_id."""

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        merges.merge_hotel_messages(batch.sparkSession, batch, table_path, quarantine_path, epoch)
        batch.unpersist()

    return _start(messages, checkpoint, handle, trigger=trigger)


def weather_daily(
    messages: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of weather messages into the daily weather table.

    No reading is dropped for arriving late: a correction of any past day replaces the stored
    reading when its (partition, offset) is higher.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        merges.merge_weather_messages(batch.sparkSession, batch, table_path, quarantine_path, epoch)

    return _start(messages, checkpoint, handle, trigger=trigger)


def booking_file_stream(
    spark: SparkSession, bookings_root: str, year: int, max_files: int | None = None
) -> DataFrame:
    """New CSV files of the ``year=<year>`` folder as a stream of raw booking rows with ``year``.

    The file source remembers the files it has read in its checkpoint, so each file is read once.
    """
    reader = spark.readStream.schema(BOOKING_SCHEMA).options(**csv_read_options())
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{bookings_root.rstrip('/')}/year={int(year)}/*.csv"
    return reader.csv(path).withColumn("year", F.lit(int(year)))


def marked_stays(
    raw_bookings: DataFrame,
    weather: DataFrame,
    output_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append the marked stays of arriving booking rows, and quarantine their rejected rows.

    ``weather`` is the daily weather table, fixed for the run and pinned once; each arriving row
    is joined to it as a stream-static join. Both outputs use the exactly-once file sink.
    """
    fixed = pin_fixed_table(weather, ["hotel_id", "wthr_date"])
    marked = stays.mark_stays(stays.typed_bookings(raw_bookings), fixed)
    q_marked = (
        marked.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", f"{checkpoint}/marked")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    q_rejected = (
        quality.rejected_bookings(raw_bookings)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    return q_marked, q_rejected


def stay_report(
    raw_bookings: DataFrame,
    weather: DataFrame,
    hotels: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the per-hotel stay report current as booking rows arrive.

    Marked stays are counted per hotel by a stateful aggregation whose state lives in the
    checkpoint; in update mode each micro-batch emits the hotels whose counts changed, with their
    full counts, which are upserted into the report table with the batch's time stamp.
    """
    fixed = pin_fixed_table(weather, ["hotel_id", "wthr_date"])
    marked = stays.mark_stays(stays.typed_bookings(raw_bookings), fixed)
    counts = report.counts_from_marked_stays(marked)
    names = pin_fixed_table(hotels.select("hotel_id", F.col("name").alias("hotel_name")), ["hotel_id"])

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = (
            report.with_most_popular(batch)
            .join(names, "hotel_id", "left")
            .select(
                batch_timestamp().alias("timestamp"),
                "hotel_id",
                "hotel_name",
                *report.COUNT_COLUMNS,
                "most_popular",
                F.lit(epoch).cast("bigint").alias("epoch"),
            )
        )
        upsert_latest(
            batch.sparkSession,
            table_path,
            rows,
            keys=["hotel_id"],
            values=["timestamp", "hotel_name", *report.COUNT_COLUMNS, "most_popular"],
            order=["epoch"],
            bucket=hash_bucket(["hotel_id"], REPORT_BUCKETS),
        )

    return _start(counts, checkpoint, handle, output_mode="update", trigger=trigger)


def read_report_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed report table in report column order."""
    return read_latest_table(spark, table_path, report.REPORT_COLUMNS)


def weather_arrivals(
    messages: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Count weather messages per UTC arrival day, with rejected and late ones.

    A message is late when its day, read leniently, lies more than two days before its arrival
    day. The per-day counts are state in the checkpoint; there is no watermark, so no message is
    dropped however late it arrives.
    """
    parsed = records.parse_weather(messages, keep=["timestamp"])
    day = utc_date("timestamp")
    late = (~F.col("rejected")) & (F.datediff(day, lenient_date("wthr_date")) > LATE_ALLOWANCE_DAYS)
    counts = parsed.groupBy(day.alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("rejected").alias("rejected"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        upsert_latest(
            batch.sparkSession,
            table_path,
            batch.withColumn("epoch", F.lit(epoch).cast("bigint")),
            keys=["arrival_day"],
            values=["messages", "rejected", "late"],
            order=["epoch"],
            bucket=F.date_format("arrival_day", "yyyy"),
        )

    return _start(counts, checkpoint, handle, output_mode="update", trigger=trigger)


def read_arrivals_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The arrival-day counts."""
    return read_latest_table(spark, table_path, ["arrival_day", "messages", "rejected", "late"])


def on_time_weather(
    messages: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    allowance_days: int = ON_TIME_DAYS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep a daily weather table of readings that arrived within ``allowance_days`` of their day.

    A reading whose message arrived more than the allowance after the end of its day is ignored,
    whatever the micro-batch it arrives in; the rest are merged as in the daily weather table.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        merges.merge_weather_messages(
            batch.sparkSession, batch, table_path, quarantine_path, epoch, allowance_days=allowance_days
        )

    return _start(messages, checkpoint, handle, trigger=trigger)


def weekly_warm_days(weather: DataFrame) -> DataFrame:
    """Warm hotel-days per ISO week (Monday start) of a daily weather table."""
    # The day is worked out once per row, not again in the filter.
    dated = records.evaluate_once(weather, [lenient_date("wthr_date").alias("day"), F.col("avg_tmp").alias("avg_tmp")])
    return (
        dated.where(F.col("day").isNotNull())
        .groupBy(F.trunc("day", "week").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("hotel_days"),
            F.count_if(is_warm("avg_tmp")).alias("warm_hotel_days"),
        )
    )
