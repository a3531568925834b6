"""Stays as date intervals: split bookings joined into single stays, and guests in house per night.

A booking counts as a stay here when it is accepted and lasts 1 to 30 nights. Both jobs first count
equal intervals together, inside each task, so that a hotel or a guest with very many bookings moves
one row per different interval. No step holds more rows of one key than there are days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import lenient_date
from staylens.functions.stays import LONG_STAY_MAX, stay_label, stay_type
from staylens.functions.text import lenient_integer
from staylens.operators.records import accepted, cast_bookings, evaluate_once


def dated_stays(bookings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted bookings of 1 to 30 nights with their days as dates.

    Columns: those of the typed booking, ``keep``, ``check_in`` and ``check_out``.
    """
    typed = accepted(cast_bookings(bookings, keep))
    dates = [lenient_date("srch_ci").alias("check_in"), lenient_date("srch_co").alias("check_out")]
    dated = evaluate_once(typed, [*[F.col(c).alias(c) for c in typed.columns], *dates])
    return dated.where(F.datediff("check_out", "check_in").between(1, LONG_STAY_MAX))


def merged_stays(bookings: DataFrame) -> DataFrame:
    """Overlapping and back-to-back bookings of one guest at one hotel as single stays, classed anew.

    Two bookings belong together when neither checks in after the other's check-out date, and so do
    all that are linked through others. Bookings without a ``user_id`` are left out. Columns:
    ``hotel_id, user_id, check_in, check_out, bookings, nights, stay_type, label``; ``bookings`` counts
    rows, repeated ones included. An empty table gives no stays.
    """
    guest = ["hotel_id", "user_id"]
    known = dated_stays(bookings, ["user_id"]).where(F.col("user_id").isNotNull())
    # Bookings with the same check-in always belong together: each lasts at least a night.
    arrivals = known.groupBy(*guest, "check_in").agg(F.max("check_out").alias("check_out"), F.count("*").alias("bookings"))
    in_order = Window.partitionBy(*guest).orderBy("check_in")
    until_now = F.max("check_out").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = arrivals.withColumn("starts", F.coalesce(F.col("check_in") > until_now, F.lit(True)).cast("int"))
    numbered = starts.withColumn("stay", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    stays = numbered.groupBy(*guest, "stay").agg(
        F.min("check_in").alias("check_in"), F.max("check_out").alias("check_out"), F.sum("bookings").alias("bookings")
    )
    stays = stays.withColumn("nights", F.datediff("check_out", "check_in")).withColumn("stay_type", stay_type("nights"))
    return stays.select(
        *guest, "check_in", "check_out", "bookings", "nights", "stay_type", stay_label("stay_type").alias("label")
    )


def nightly_occupancy(bookings: DataFrame) -> DataFrame:
    """Stays, arrivals and rooms in house per hotel and night; nights without stays have no row.

    A stay occupies the nights from its check-in date to the one before its check-out date. Missing
    and unreadable room counts add nothing. Columns: ``hotel_id, night, stays, arrivals, rooms``.
    """
    rooms = F.coalesce(lenient_integer("srch_rm_cnt", "int"), F.lit(0))
    intervals = dated_stays(bookings, ["srch_rm_cnt"]).groupBy("hotel_id", "check_in", "check_out")
    intervals = intervals.agg(F.count("*").alias("stays"), F.sum(rooms).alias("rooms"))
    nights = F.explode(F.sequence("check_in", F.date_sub("check_out", 1))).alias("night")
    spread = intervals.select("hotel_id", "check_in", "stays", "rooms", nights)
    arriving = F.when(F.col("night") == F.col("check_in"), F.col("stays")).otherwise(0)
    return spread.groupBy("hotel_id", "night").agg(
        F.sum("stays").alias("stays"), F.sum(arriving).alias("arrivals"), F.sum("rooms").alias("rooms")
    )
