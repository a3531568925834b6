"""Jobs that decode, split, parse and type the raw inputs of a folder of tables.

Each function takes a Spark session and the folder holding ``bookings``, ``hotel_topic`` and
``weather_topic`` as parquet tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import records, stays
from staylens.sources.tables import read_bookings, read_hotel_topic, read_weather_topic


def decode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Message values of both topics as UTF-8 text, keyed by topic, partition and offset."""
    return records.decode_payload(read_hotel_topic(spark, folder)).unionByName(
        records.decode_payload(read_weather_topic(spark, folder))
    )


def extract_record_line(spark: SparkSession, folder: str) -> DataFrame:
    """The hotel line (second line) of every hotel message."""
    return records.extract_record_line(read_hotel_topic(spark, folder))


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every hotel line split into exactly eight comma-separated fields."""
    return records.split_fields(read_hotel_topic(spark, folder))


def parse_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Every hotel message parsed into a typed row, repaired where needed, rejected ones flagged."""
    return records.parse_hotels(read_hotel_topic(spark, folder))


def repair_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """The hotel lines whose coordinates must be read from the right."""
    return records.repair_hotels(read_hotel_topic(spark, folder))


def parse_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every weather message parsed into hotel, day text and temperature, rejected ones flagged."""
    return records.parse_weather(read_weather_topic(spark, folder))


def cast_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Every booking row with typed ids and child count, unreadable ones flagged."""
    return records.cast_bookings(read_bookings(spark, folder))


def stay_length(spark: SparkSession, folder: str) -> DataFrame:
    """Nights of every booking row, from its check-in and check-out texts read leniently."""
    return stays.stay_length(read_bookings(spark, folder))


def classify_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Stay class of every booking row."""
    return stays.classify_stays(read_bookings(spark, folder))


def scan_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics read whole as one batch table, every message as the topic holds it."""
    return read_hotel_topic(spark, folder).unionByName(read_weather_topic(spark, folder))


def year_bookings(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """Booking rows of one year; the filter is pushed to the parquet scan."""
    return read_bookings(spark, folder).where(F.col("year") == F.lit(int(year)))
