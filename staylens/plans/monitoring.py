"""Jobs that monitor inputs and runs: quarantine, run counts, audits and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.stays import is_warm
from staylens.operators import history, latest, quality, records, report, stays
from staylens.plans.parsing import year_bookings
from staylens.plans.report import DEFAULT_YEAR
from staylens.sources.bookings import BOOKING_COLUMNS
from staylens.sources.tables import (
    BOOKINGS,
    HOTEL_TOPIC,
    WEATHER_TOPIC,
    read_bookings,
    read_hotel_topic,
    read_weather_topic,
)


def quarantine(bookings: DataFrame, hotel_messages: DataFrame, weather_messages: DataFrame) -> DataFrame:
    """Every input row its parser rejects, with its source, position, text and reason."""
    return (
        quality.rejected_messages(hotel_messages, HOTEL_TOPIC, quality.hotel_reject_reason())
        .unionByName(
            quality.rejected_messages(
                weather_messages, WEATHER_TOPIC, quality.weather_reject_reason()
            )
        )
        .unionByName(quality.rejected_bookings(bookings, BOOKINGS))
    )


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of all three inputs (bookings of every year)."""
    return quarantine(
        read_bookings(spark, folder), read_hotel_topic(spark, folder), read_weather_topic(spark, folder)
    )


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected input rows counted per source table and reason, to watch input quality over time.

    The reasons are few and fixed, so the map-side partial aggregate leaves a handful of rows per
    task to shuffle however many rows are rejected.
    """
    return (
        rejected_records(spark, folder)
        .groupBy("source", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def keyed_inputs(
    year_rows: DataFrame, hotel_messages: DataFrame, weather_messages: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three inputs of a report run as compact per-key aggregates, rejected rows counted.

    Booking rows of the year become counts per (hotel_id, check-in text); hotel messages one row
    per hotel id and weather messages one row per hotel-day, each with its message count and
    latest message. The run counts and the report can both be derived from them.
    """
    day_counts = report.booking_day_counts(records.cast_bookings(year_rows))
    hotel_keyed = latest.keyed_messages(records.parse_hotels(hotel_messages), ["hotel_id"], ["name"])
    weather_keyed = latest.keyed_messages(
        records.parse_weather(weather_messages), ["hotel_id", "wthr_date"], ["avg_tmp"]
    )
    return day_counts, hotel_keyed, weather_keyed


def keyed_run_counts(
    day_counts: DataFrame, hotel_keyed: DataFrame, weather_keyed: DataFrame, counts: DataFrame
) -> DataFrame:
    """The run counts as (metric, value) rows, from the per-key aggregates and the report counts."""
    bookings = day_counts.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("booking_rows"),
        F.coalesce(F.sum("rejected_rows"), F.lit(0)).cast("bigint").alias("bookings_rejected"),
    )
    hotels = latest.keyed_counts(hotel_keyed, "hotel_id").select(
        F.col("messages").alias("hotel_messages"),
        F.col("rejected").alias("hotel_messages_rejected"),
        F.col("keys").alias("hotels"),
    )
    weather = latest.keyed_counts(weather_keyed, "hotel_id").select(
        F.col("messages").alias("weather_messages"),
        F.col("rejected").alias("weather_messages_rejected"),
        F.col("keys").alias("weather_hotel_days"),
    )
    weather_hotels = weather_keyed.agg(F.count_distinct("hotel_id").alias("weather_hotels"))
    stays_done = counts.agg(
        F.coalesce(F.sum("all_cnt"), F.lit(0)).alias("marked_stays"),
        F.count(F.lit(1)).alias("report_hotels"),
    )
    parts = [
        (bookings, ["booking_rows", "bookings_rejected"]),
        (hotels, ["hotel_messages", "hotel_messages_rejected", "hotels"]),
        (weather, ["weather_messages", "weather_messages_rejected", "weather_hotel_days"]),
        (weather_hotels, ["weather_hotels"]),
        (stays_done, ["marked_stays", "report_hotels"]),
    ]
    out = None
    for df, metrics in parts:
        rows = quality.metric_rows(df, metrics)
        out = rows if out is None else out.unionByName(rows)
    return out


def run_counts(
    year_rows: DataFrame, hotel_messages: DataFrame, weather_messages: DataFrame
) -> DataFrame:
    """Row counts of every input and stage of a report run, as (metric, value) rows.

    Each input is read once. Bookings and readings are stacked and grouped by hotel and day text, which
    matches them without a join; sums per hotel and then over all hotels give every count.
    """
    bookings = records.cast_bookings(year_rows)
    ok = ~F.col("rejected")
    no, one = F.lit(0), F.lit(1)
    booked = bookings.select(
        "hotel_id", F.col("srch_ci").alias("day"), one.alias("booking_rows"), (~ok).cast("int").alias("bookings_rejected"),
        ok.cast("int").alias("stays"), no.alias("weather_messages"), no.alias("weather_messages_rejected"),
        F.lit(None).cast("struct<partition:int,offset:bigint,avg_tmp:double>").alias("reading"),
    )
    read = records.parse_weather(weather_messages).select(
        "hotel_id", F.col("wthr_date").alias("day"), no.alias("booking_rows"), no.alias("bookings_rejected"),
        no.alias("stays"), one.alias("weather_messages"), (~ok).cast("int").alias("weather_messages_rejected"),
        F.when(ok, F.struct("partition", "offset", "avg_tmp")).alias("reading"),
    )
    counted = ["booking_rows", "bookings_rejected", "weather_messages", "weather_messages_rejected"]
    added = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted]
    days = booked.unionByName(read).groupBy("hotel_id", "day").agg(
        *added, F.sum("stays").alias("stays"), F.max("reading").alias("reading")
    )
    warm = is_warm("reading.avg_tmp")
    hotels = days.groupBy("hotel_id").agg(
        *added, F.count("reading").alias("weather_hotel_days"), F.sum(F.when(warm, F.col("stays")).otherwise(0)).alias("marked_stays")
    )
    matched = hotels.agg(
        *added,
        F.count_if(F.col("weather_hotel_days") > 0).alias("weather_hotels"),
        F.count_if(F.col("marked_stays") > 0).alias("report_hotels"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("weather_hotel_days", "marked_stays")],
    )
    hotel_keyed = latest.keyed_messages(records.parse_hotels(hotel_messages), ["hotel_id"], [])
    known = latest.keyed_counts(hotel_keyed, "hotel_id").toDF("hotel_messages", "hotel_messages_rejected", "hotels")
    return quality.metric_rows(matched, matched.columns).unionByName(quality.metric_rows(known, known.columns))


def load_stats(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The eleven run counts of a report run for ``year``."""
    return run_counts(
        year_bookings(spark, folder, year),
        read_hotel_topic(spark, folder),
        read_weather_topic(spark, folder),
    )


def duplicate_booking_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Booking ids on more than one row; variants 1 means exact repeats, more means a reused id."""
    bookings = read_bookings(spark, folder)
    columns = [*BOOKING_COLUMNS, "year"]
    return quality.duplicate_ids(bookings, columns)


def booking_date_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How check-in and check-out texts are written, counted per field and form."""
    return quality.date_forms(read_bookings(spark, folder))


def unknown_hotel_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Booked hotels missing from the hotel table, with their booking count and years."""
    typed = stays.typed_bookings(read_bookings(spark, folder))
    known = latest.latest_hotels(read_hotel_topic(spark, folder), columns=())
    return quality.unknown_hotels(typed, known)


def weather_match_audit(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per hotel: bookings of the year, those matched to a check-in reading, and those warm."""
    typed = stays.typed_bookings(year_bookings(spark, folder, year))
    return quality.match_audit(typed, latest.latest_weather(read_weather_topic(spark, folder)))


def weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel: days of weather, warm days and the span they cover."""
    return quality.coverage(latest.latest_weather(read_weather_topic(spark, folder)))


def weather_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that arrived more than two days after the day they describe."""
    parsed = records.accepted(
        records.parse_weather(read_weather_topic(spark, folder), keep=["timestamp"])
    )
    return quality.late_readings(parsed)


def weather_reading_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel-days with differing readings and whether the correction changed the warm test."""
    return quality.reading_conflicts(
        records.accepted(records.parse_weather(read_weather_topic(spark, folder)))
    )


def hotel_partition_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Hotels whose messages lie in more than one topic partition."""
    return quality.partition_conflicts(
        records.accepted(records.parse_hotels(read_hotel_topic(spark, folder)))
    )


def hotel_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every hotel with its validity span."""
    return history.version_history(read_hotel_topic(spark, folder))


def hotel_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """For every new version of a hotel, the attributes that changed."""
    return history.attribute_changes(read_hotel_topic(spark, folder))


def approx_distinct_guests(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel: bookings and an estimate of distinct searchers (within 5%)."""
    typed = records.accepted(records.cast_bookings(read_bookings(spark, folder), keep=["user_id"]))
    return quality.distinct_guests(typed)


def approx_stay_nights_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel: stays with readable nights, and estimated median and 90th percentile nights."""
    return quality.nights_quantiles(stays.typed_bookings(read_bookings(spark, folder)))
