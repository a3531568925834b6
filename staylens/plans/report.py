"""Jobs around the hotel stay report: marked stays, per-hotel counts, the report and its roll-ups.

Every job here reads a folder of input tables. ``year`` selects the booking folder (2016 unless
given); ``run_time`` is the report's time stamp, the current time unless given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.dates import batch_timestamp, lenient_date
from staylens.functions.stays import STAY_LABELS, stay_label
from staylens.operators import latest, report, stays
from staylens.plans.parsing import year_bookings
from staylens.sources.tables import read_bookings, read_hotel_topic, read_weather_topic

DEFAULT_YEAR = 2016
RunTime = dt.datetime | str | None


def _typed_year(spark: SparkSession, folder: str, year: int) -> DataFrame:
    return stays.typed_bookings(year_bookings(spark, folder, year))


def _weather(spark: SparkSession, folder: str) -> DataFrame:
    return latest.latest_weather(read_weather_topic(spark, folder))


def _hotels(spark: SparkSession, folder: str, columns: tuple[str, ...] = ("name",)) -> DataFrame:
    return latest.latest_hotels(read_hotel_topic(spark, folder), columns=columns)


def join_checkin_weather(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Typed bookings of a year with the latest reading of their hotel on their exact check-in text."""
    return stays.join_checkin_weather(_typed_year(spark, folder, year), latest.splittable(_weather(spark, folder)))


def mark_stays(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The marked stays of a year: bookings whose check-in day was warm, with temperature and class."""
    return stays.mark_stays(_typed_year(spark, folder, year), latest.splittable(_weather(spark, folder)))


def join_hotel_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed booking with its hotel's current name; unknown hotels keep a null name."""
    typed = stays.typed_bookings(read_bookings(spark, folder)).select("id", "hotel_id")
    return report.join_hotel_name(typed, latest.splittable(_hotels(spark, folder)))


def stay_counts(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per hotel with marked stays in the year: all, with children and per class."""
    return report.hotel_stay_counts(_typed_year(spark, folder, year), _weather(spark, folder))


def distinct_hotels(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The hotels with at least one marked stay in the year."""
    return stay_counts(spark, folder, year).select("hotel_id")


def count_stays(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per hotel: its marked stays and those booked with children."""
    return stay_counts(spark, folder, year).select("hotel_id", "all_cnt", "child_cnt")


def count_stay_types(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per hotel: its marked stays in each of the five classes."""
    return stay_counts(spark, folder, year).select("hotel_id", *report.COUNT_COLUMNS[2:])


def most_popular_stay(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per hotel: the class with the most marked stays, ties in the fixed order."""
    return report.with_most_popular(stay_counts(spark, folder, year)).select(
        "hotel_id", "most_popular"
    )


def hotel_stay_report(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, run_time: RunTime = None
) -> DataFrame:
    """The hotel stay report of a booking year, one row per hotel with marked stays."""
    return report.stay_report(stay_counts(spark, folder, year), _hotels(spark, folder), run_time)


def hotel_stay_report_as_of(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, run_time: dt.datetime | None = None
) -> DataFrame:
    """The hotel stay report labelled with a given time, so that runs over the same inputs are equal.

    Without ``run_time`` it is the time of the latest message of either topic. It is shown in UTC,
    whatever the session's time zone, with milliseconds but without their trailing zeros.
    """
    if run_time is None:
        topics = (read_hotel_topic(spark, folder), read_weather_topic(spark, folder))
        latest = topics[0].select("timestamp").unionAll(topics[1].select("timestamp"))
        micros = latest.agg(F.unix_micros(F.max("timestamp"))).first()[0] or 0
        run_time = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    if run_time.tzinfo:
        run_time = run_time.astimezone(dt.timezone.utc)
    fraction = f"{run_time.microsecond // 1000:03d}".rstrip("0") or "0"
    label = f"{run_time:%Y-%m-%d %H:%M:%S}.{fraction}"
    return hotel_stay_report(spark, folder, year, "1970-01-01").withColumn("timestamp", F.lit(label))


def preview(
    spark: SparkSession,
    folder: str,
    year: int = DEFAULT_YEAR,
    run_time: RunTime = None,
    n: int = 20,
) -> DataFrame:
    """The report rows of the ``n`` smallest hotel ids, for a quick look at a run."""
    return hotel_stay_report(spark, folder, year, run_time).orderBy("hotel_id").limit(n)


def top_hotels_by_stays(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, k: int = 10
) -> DataFrame:
    """The ``k`` hotels with the most marked stays, ranked, ties to the smaller hotel id."""
    top = report.top_hotels(stay_counts(spark, folder, year), k)
    named = report.join_hotel_name(top, _hotels(spark, folder))
    return named.select("rank", "hotel_id", "hotel_name", "all_cnt")


def country_stay_report(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The report rolled up to hotel country; hotels missing from the hotel table form a null country."""
    countries = _hotels(spark, folder, ("country",))
    per_hotel = stay_counts(spark, folder, year).join(countries, "hotel_id", "left")
    return per_hotel.groupBy("country").agg(
        F.count(F.lit(1)).alias("hotels"),
        *[F.sum(c).cast("bigint").alias(c) for c in report.COUNT_COLUMNS],
    )


def monthly_stay_report(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The report split by check-in month (``yyyy-MM``; null when the check-in is unreadable)."""
    per_day = report.warm_checkin_counts(_typed_year(spark, folder, year), _weather(spark, folder))
    by_month = per_day.withColumn("month", F.date_format(lenient_date("srch_ci"), "yyyy-MM"))
    counts = report.sum_counts(by_month, ["hotel_id", "month"])
    named = report.join_hotel_name(report.with_most_popular(counts), _hotels(spark, folder))
    return named.select(
        "hotel_id", "month", "hotel_name", *report.COUNT_COLUMNS, "most_popular"
    )


def all_years_report(typed: DataFrame, weather: DataFrame, hotels: DataFrame, run_time: RunTime) -> DataFrame:
    """The report of every booking year at once, from typed bookings of all years."""
    counts = report.hotel_stay_counts(typed, weather, keys=["year"])
    named = report.join_hotel_name(report.with_most_popular(counts), hotels)
    return named.select(
        "year",
        batch_timestamp(run_time).alias("timestamp"),
        "hotel_id",
        "hotel_name",
        *report.COUNT_COLUMNS,
        "most_popular",
    )


def hotel_stay_report_all_years(
    spark: SparkSession, folder: str, run_time: RunTime = None
) -> DataFrame:
    """The hotel stay report for every booking year in one plan, with a ``year`` column.

    The daily weather and hotel tables are built once and shared by all years.
    """
    typed = stays.typed_bookings(read_bookings(spark, folder))
    return all_years_report(typed, _weather(spark, folder), _hotels(spark, folder), run_time)


def stay_class_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All typed bookings of each year counted by stay class, with and without children."""
    typed = stays.with_stay_type(stays.typed_bookings(read_bookings(spark, folder)))
    return (
        typed.groupBy("year", "stay_type")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.count_if(F.col("srch_children_cnt") > 0).alias("child_stays"),
        )
        .select("year", "stay_type", stay_label("stay_type").alias("label"), "stays", "child_stays")
    )


__all__ = [
    "DEFAULT_YEAR",
    "STAY_LABELS",
    "all_years_report",
    "count_stay_types",
    "count_stays",
    "country_stay_report",
    "distinct_hotels",
    "hotel_stay_report",
    "hotel_stay_report_all_years",
    "join_checkin_weather",
    "join_hotel_name",
    "mark_stays",
    "monthly_stay_report",
    "most_popular_stay",
    "preview",
    "stay_class_totals",
    "stay_counts",
    "top_hotels_by_stays",
]
