"""Jobs on whole stays: split bookings, guests in house, and the weather during and before a stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import climate, intervals, latest, stays
from staylens.plans.parsing import year_bookings
from staylens.plans.report import DEFAULT_YEAR
from staylens.sources.tables import read_bookings, read_hotel_topic, read_weather_topic


def merge_split_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Single stays of each guest and hotel, from all bookings that overlap or follow each other."""
    return intervals.merged_stays(read_bookings(spark, folder))


def hotel_occupancy_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Stays, arrivals and rooms in house for every hotel and night."""
    return intervals.nightly_occupancy(read_bookings(spark, folder))


def stay_weather_trend(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The weather over every stay of a booking year: mean, warm days and change from first to last day."""
    readings = climate.readings_by_date(read_weather_topic(spark, folder))
    return climate.weather_over_stays(year_bookings(spark, folder, year), readings)


def fill_missing_weather(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Estimated temperatures for the year's booked check-in days without a reading."""
    return climate.estimated_checkin_weather(
        stays.typed_bookings(year_bookings(spark, folder, year)),
        latest.latest_weather(read_weather_topic(spark, folder)),
        latest.latest_hotels(read_hotel_topic(spark, folder), columns=["geoHash"]),
    )
