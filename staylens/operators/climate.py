"""Weather over whole stays, and estimates for check-in days without a reading.

Both jobs reduce their bookings to different hotels and days before they look up any reading, so the
work per reading does not depend on how often a day was booked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import lenient_date
from staylens.functions.stays import stay_type
from staylens.operators.intervals import dated_stays
from staylens.operators.latest import latest_per_key, splittable
from staylens.operators.records import accepted, evaluate_once, parse_weather

#: Characters of a geohash that neighbours share: at most and at least.
NEAREST_CHARS = 5
FARTHEST_CHARS = 2
#: Decimals that a mean temperature is rounded to.
MEAN_DECIMALS = 9


def _finite(value: str) -> Column:
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def readings_by_date(weather_messages: DataFrame) -> DataFrame:
    """``hotel_id, day, avg_tmp``: the latest accepted reading of each hotel and calendar date.

    Differently written texts of one date count as the same day. A latest reading that is NaN or
    infinite is missing; it does not bring back an earlier one.
    """
    parsed = accepted(parse_weather(weather_messages))
    dated = evaluate_once(parsed, [*[F.col(c).alias(c) for c in parsed.columns], lenient_date("wthr_date").alias("day")])
    latest = latest_per_key(dated.where(F.col("day").isNotNull()), ["hotel_id", "day"], ["avg_tmp"])
    return latest.where(_finite("avg_tmp"))


def weather_over_stays(bookings: DataFrame, readings: DataFrame) -> DataFrame:
    """Each stay of 1 to 30 nights with the weather from its check-in to its check-out day.

    ``days_read`` counts its days with a reading, ``warm_days`` those above 0, ``avg_tmp`` is their mean
    and ``trend`` the last day's reading minus the first day's (null when either is missing). Repeated
    bookings repeat. ``readings`` is the table of :func:`readings_by_date`.
    """
    interval = ["hotel_id", "check_in", "check_out"]
    stays = dated_stays(bookings)
    days = stays.select(*interval).distinct().select("*", F.explode(F.sequence("check_in", "check_out")).alias("day"))
    found = days.join(readings, ["hotel_id", "day"])
    on = lambda day: F.max(F.when(F.col("day") == F.col(day), F.col("avg_tmp")))
    weather = found.groupBy(*interval).agg(
        F.count("*").cast("int").alias("days_read"),
        F.count_if(F.col("avg_tmp") > 0).cast("int").alias("warm_days"),
        F.round(F.avg("avg_tmp"), MEAN_DECIMALS).alias("avg_tmp"),
        (on("check_out") - on("check_in")).alias("trend"),
    )
    # Behind a generator the join gets a shuffle of its own, in which Spark can split a frequent stay.
    weather = evaluate_once(weather, [F.col(c).alias(c) for c in weather.columns])
    none = lambda counted: F.coalesce(counted, F.lit(0)).alias(counted)
    return stays.join(splittable(weather), interval, "left").select(
        "id", "hotel_id", "srch_ci", "srch_co", stay_type(F.datediff("check_out", "check_in")).alias("stay_type"),
        none("days_read"), none("warm_days"), "avg_tmp", "trend",
    )


def estimated_checkin_weather(typed: DataFrame, weather: DataFrame, hotels: DataFrame) -> DataFrame:
    """Estimates for booked check-in days on which the hotel has no reading, from the nearest hotels.

    The nearest are those whose geohash shares the most leading characters with the hotel's, from five
    down to two, among hotels with a finite reading for the same day text. ``typed`` are accepted
    bookings, ``weather`` the daily weather table and ``hotels`` the hotel table with ``geoHash``.
    Columns: ``hotel_id, srch_ci, bookings, shared_chars, hotels, avg_tmp``, one row per gap.

    Readings are summed once per geohash prefix and day, so hotels are never joined with hotels.
    """
    readings = weather.where(_finite("avg_tmp")).select("hotel_id", F.col("wthr_date").alias("srch_ci"), "avg_tmp")
    booked = typed.where(F.col("srch_ci").isNotNull()).groupBy("hotel_id", "srch_ci").agg(F.count("*").alias("bookings"))
    gaps = booked.join(readings, ["hotel_id", "srch_ci"], "left_anti")

    places = hotels.select("hotel_id", F.substring("geoHash", 1, NEAREST_CHARS).alias("place"))
    lengths = F.explode(F.sequence(F.lit(FARTHEST_CHARS), F.lit(NEAREST_CHARS))).alias("chars")
    prefix = F.substring("place", F.lit(1), F.col("chars")).alias("prefix")
    complete = F.length("place") >= F.col("chars")
    cells = readings.join(places, "hotel_id").groupBy("place", "srch_ci")
    cells = cells.agg(F.count("*").alias("hotels"), F.sum("avg_tmp").alias("total")).select("*", lengths).where(complete)
    around = cells.select(prefix, "srch_ci", "hotels", "total").groupBy("prefix", "srch_ci")
    around = around.agg(F.sum("hotels").alias("hotels"), F.sum("total").alias("total"))

    wanted = gaps.join(places, "hotel_id").select("*", lengths).where(complete)
    wanted = wanted.select("hotel_id", "srch_ci", "chars", prefix)
    nearest = wanted.join(around, ["prefix", "srch_ci"]).groupBy("hotel_id", "srch_ci")
    nearest = nearest.agg(F.max(F.struct("chars", "hotels", "total")).alias("near"))
    mean = F.round(F.col("near.total") / F.col("near.hotels"), MEAN_DECIMALS)
    return gaps.join(nearest, ["hotel_id", "srch_ci"], "left").select(
        "hotel_id", "srch_ci", "bookings", F.col("near.chars").alias("shared_chars"),
        F.coalesce("near.hotels", F.lit(0)).alias("hotels"), mean.alias("avg_tmp"),
    )
