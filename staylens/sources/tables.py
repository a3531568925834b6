"""Input tables stored as parquet files in one folder, one ``<name>.parquet`` per table.

The folder holds the three raw inputs in the form the jobs receive them: ``bookings`` (booking rows,
all text, plus the ``year`` of their folder), and ``hotel_topic`` and ``weather_topic`` (full dumps
of the two topics with the standard topic-source columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.topics import TOPIC_COLUMNS, TOPIC_SCHEMA, TopicSource, scan_topic

BOOKINGS = "bookings"
HOTEL_TOPIC = "hotel_topic"
WEATHER_TOPIC = "weather_topic"


def table_path(folder: str, name: str) -> str:
    """Path of a table in a folder of parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one parquet table of the folder."""
    return spark.read.parquet(table_path(folder, name))


def read_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Booking rows with every column as text and an integer ``year``."""
    return read_table(spark, folder, BOOKINGS)


def topic_dump(folder: str, name: str) -> TopicSource:
    """A topic source for a dump table in the folder."""
    return TopicSource(topic=name, path=table_path(folder, name))


def read_hotel_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The whole hotel topic."""
    return scan_topic(spark, topic_dump(folder, HOTEL_TOPIC))


def read_weather_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The whole weather topic."""
    return scan_topic(spark, topic_dump(folder, WEATHER_TOPIC))


__all__ = [
    "BOOKINGS",
    "HOTEL_TOPIC",
    "TOPIC_COLUMNS",
    "TOPIC_SCHEMA",
    "WEATHER_TOPIC",
    "read_bookings",
    "read_hotel_topic",
    "read_table",
    "read_weather_topic",
    "table_path",
    "topic_dump",
]
