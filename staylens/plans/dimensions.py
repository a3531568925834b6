"""Jobs that build the hotel table and the daily weather table, and views over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.stays import is_warm
from staylens.operators import latest, stays
from staylens.sources.sinks import write_table
from staylens.sources.tables import read_hotel_topic, read_weather_topic


def latest_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """The hotel table: latest valid message of each hotel, typed."""
    return latest.latest_hotels(read_hotel_topic(spark, folder))


def latest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The daily weather table: latest valid reading of each hotel and day text."""
    return latest.latest_weather(read_weather_topic(spark, folder))


def filter_warm_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel-days whose latest temperature is above 0 and not NaN."""
    return stays.filter_warm_checkins(latest_weather(spark, folder))


def hotel_weather_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every hotel-day reading with its hotel's current attributes; unknown hotels keep the reading."""
    return hotel_weather(latest_weather(spark, folder), latest_hotels(spark, folder))


def hotel_weather(weather: DataFrame, hotels: DataFrame) -> DataFrame:
    """Join the daily weather table with the hotel table on hotel_id, keeping every reading."""
    attrs = hotels.select("hotel_id", "name", "country", "city", "longitude", "latitude", "geoHash")
    return weather.join(attrs, "hotel_id", "left").select(
        "hotel_id",
        "wthr_date",
        "avg_tmp",
        is_warm("avg_tmp").alias("warm"),
        "name",
        "country",
        "city",
        "longitude",
        "latitude",
        "geoHash",
    )


def write_hotel_weather(df: DataFrame, path: str) -> None:
    """Write the joined hotel-weather table in one folder per hotel country.

    The folders are named after a copy of the country, as a folder name cannot tell an empty text
    from a missing one, or ``007`` from 7. The files keep ``country`` as it is.
    """
    write_table(df.withColumn("country_folder", F.col("country")), path, partition_by=["country_folder"])
