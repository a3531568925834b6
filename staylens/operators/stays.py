"""Stay lengths, stay classes, and bookings matched to the weather on their check-in day.

A booking is *marked* when the latest reading of its hotel on its check-in day is warm (above 0
and not NaN). Check-in and reading day match as exact text, so ``2016-1-5`` does not match
``2016-01-05``. The warm test applies to the latest reading only: a warm reading later corrected to
a cold one drops the booking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.stays import is_warm, stay_label, stay_nights, stay_type
from staylens.operators.records import accepted, cast_bookings


def stay_length(bookings: DataFrame) -> DataFrame:
    """Nights of every booking row from its check-in and check-out texts, read leniently."""
    return bookings.select(
        "id", "srch_ci", "srch_co", stay_nights("srch_ci", "srch_co").alias("nights")
    )


def with_stay_type(df: DataFrame, check_in: str = "srch_ci", check_out: str = "srch_co") -> DataFrame:
    """Add the ``stay_type`` of each row.

    The nights are a column of their own projection first: the class is a chain of comparisons
    on them, and Catalyst keeps an expensive column that is referenced several times computed
    once instead of inlining it into every comparison.
    """
    return (
        df.withColumn("_nights", stay_nights(check_in, check_out))
        .withColumn("stay_type", stay_type("_nights"))
        .drop("_nights")
    )


def classify_stays(bookings: DataFrame) -> DataFrame:
    """Stay class id and label of every booking row."""
    typed = with_stay_type(bookings.select("id", "srch_ci", "srch_co"))
    label = stay_label("stay_type").alias("label")
    return typed.select("id", "srch_ci", "srch_co", "stay_type", label)


def typed_bookings(bookings: DataFrame) -> DataFrame:
    """Non-rejected typed bookings (id, hotel_id, srch_ci, srch_co, srch_children_cnt, year)."""
    return accepted(cast_bookings(bookings))


def filter_warm_checkins(weather: DataFrame) -> DataFrame:
    """Rows of a daily weather table whose latest temperature is above 0 and not NaN."""
    return weather.where(is_warm("avg_tmp"))


def join_checkin_weather(
    typed: DataFrame, weather: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Each typed booking with its hotel's latest reading for its exact check-in text.

    Only matches are kept and there is no temperature filter. The daily weather table is unique
    on (hotel_id, wthr_date), so each booking row gives at most one row. ``extra`` names further
    booking columns to carry along.
    """
    w = weather.select("hotel_id", F.col("wthr_date").alias("srch_ci"), "avg_tmp")
    return typed.join(w, ["hotel_id", "srch_ci"], "inner").select(
        "id", "hotel_id", "srch_ci", "srch_co", "srch_children_cnt", "avg_tmp", *extra
    )


def mark_stays(typed: DataFrame, weather: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The warm-check-in stays: typed bookings matched to a warm latest reading, with their class.

    The warm filter is applied to the weather side before the join, so Spark pushes it below the
    shuffle; it still applies only to the latest reading, because ``weather`` is already the
    last-write-wins table.
    """
    warm = filter_warm_checkins(weather)
    joined = with_stay_type(join_checkin_weather(typed, warm, extra))
    return joined.select(
        "id",
        "hotel_id",
        F.col("srch_ci").alias("checkIn"),
        F.col("srch_co").alias("checkOut"),
        "avg_tmp",
        "stay_type",
        F.col("srch_children_cnt").alias("cnt_child"),
        *extra,
    )
