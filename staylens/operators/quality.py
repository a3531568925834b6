"""Data-quality views: rejected rows with reasons, duplicates, date forms, audits and estimates.

All of them aggregate with partial (map-side) aggregation before the shuffle, so a key that holds a
large share of the rows is combined inside each task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import date_form, lenient_date
from staylens.functions.stays import is_warm, stay_nights
from staylens.functions.text import (
    comma_tokens,
    decode_utf8,
    is_id,
    is_number,
    lenient_integer,
    second_line,
    split_exact,
)
from staylens.operators.records import HOTEL_FIELD_COUNT, WEATHER_FIELD_COUNT
from staylens.sources.bookings import MALFORMED

# Accuracy of the quantile sketch: its rank error is at most stays / accuracy, ten times inside a
# 1% rank bound, with summaries a tenth the size of Spark's default accuracy.
QUANTILE_ACCURACY = 1000


def hotel_reject_reason(value: Column | str = "value") -> Column:
    """Why a hotel message cannot be parsed, or null when it can."""
    text = decode_utf8(value)
    line = second_line(text)
    fields = split_exact(line, HOTEL_FIELD_COUNT)
    tokens = comma_tokens(line)
    in_place = is_number(F.get(fields, 5)) & is_number(F.get(fields, 6))
    from_right = is_number(F.try_element_at(tokens, F.lit(-3))) & is_number(
        F.try_element_at(tokens, F.lit(-2))
    )
    return (
        F.when(text.isNull(), F.lit("message value is null"))
        .when(line.isNull(), F.lit("message has fewer than two line feeds"))
        .when(line == F.lit(""), F.lit("hotel line is empty"))
        .when(fields.isNull(), F.lit("hotel line has fewer than eight fields"))
        .when(~is_id(F.get(fields, 0)), F.lit("hotel id is not a 64-bit integer"))
        .when(~(in_place | from_right), F.lit("longitude or latitude is not a number"))
    )


def weather_reject_reason(value: Column | str = "value") -> Column:
    """Why a weather message cannot be parsed, or null when it can."""
    text = decode_utf8(value)
    fields = split_exact(text, WEATHER_FIELD_COUNT)
    return (
        F.when(text.isNull(), F.lit("message value is null"))
        .when(fields.isNull(), F.lit("message has fewer than three fields"))
        .when(~is_id(F.get(fields, 0)), F.lit("hotel id is not a 64-bit integer"))
        .when(~is_number(F.get(fields, 2)), F.lit("temperature is not a number"))
    )


def booking_reject_reason() -> Column:
    """Why a booking row cannot be typed, or null when it can."""
    bad = [
        F.when(lenient_integer("id", "bigint").isNull(), F.lit("id")),
        F.when(lenient_integer("hotel_id", "bigint").isNull(), F.lit("hotel_id")),
        F.when(lenient_integer("srch_children_cnt", "int").isNull(), F.lit("srch_children_cnt")),
    ]
    names = F.concat_ws(", ", *bad)
    return F.when(names != F.lit(""), F.concat(F.lit("unreadable "), names))


def rejected_messages(messages: DataFrame, source: str, reason: Column) -> DataFrame:
    """Messages of one topic that their parser rejects, in quarantine form."""
    return (
        messages.select(
            F.lit(source).alias("source"),
            "partition",
            "offset",
            decode_utf8("value").alias("record"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def rejected_bookings(bookings: DataFrame, source: str = "bookings") -> DataFrame:
    """Booking rows that cannot be typed, in quarantine form; the record is the id text.

    Rows read with their malformed text keep that as the record, and it is their reason.
    """
    record, reason = F.col("id"), booking_reject_reason()
    if MALFORMED in bookings.columns:
        record = F.coalesce(MALFORMED, record)
        reason = F.when(F.col(MALFORMED).isNotNull(), F.lit("more or fewer fields than the header")).otherwise(reason)
    return (
        bookings.select(
            F.lit(source).alias("source"),
            F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("bigint").alias("offset"),
            record.alias("record"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def metric_rows(df: DataFrame, metrics: list[str]) -> DataFrame:
    """Turn a one-row table of counts into (metric, value) rows."""
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value"))
                    for m in metrics
                ]
            )
        ).alias("m")
    ).select("m.metric", "m.value")


def duplicate_ids(bookings: DataFrame, columns: list[str]) -> DataFrame:
    """Booking ids on more than one row, with their row count and number of distinct rows.

    Ids are first counted alone, which moves only the id column; only rows of repeated ids are
    then grouped by all their columns (null equal to null) to count the variants.
    """
    repeated = (
        bookings.groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
    dup_rows = bookings.join(repeated.select("id"), "id", "left_semi")
    variants = dup_rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).groupBy("id").agg(
        F.count(F.lit(1)).alias("variants")
    )
    return repeated.join(variants, "id", "inner").select("id", "rows", "variants")


def date_forms(bookings: DataFrame, fields: tuple[str, ...] = ("srch_ci", "srch_co")) -> DataFrame:
    """Rows per (field, form) of the day texts: null, canonical, lenient or unreadable."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), date_form(f).alias("form")) for f in fields])
    )
    return (
        bookings.select(pairs.alias("p"))
        .groupBy(F.col("p.field").alias("field"), F.col("p.form").alias("form"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def unknown_hotels(typed: DataFrame, hotels: DataFrame) -> DataFrame:
    """Booked hotels missing from the hotel table, with booking count and first and last year.

    Bookings are aggregated per hotel first, so the anti join handles one row per hotel.
    """
    per_hotel = typed.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return per_hotel.join(hotels.select("hotel_id"), "hotel_id", "left_anti")


def match_audit(typed: DataFrame, weather: DataFrame) -> DataFrame:
    """Per hotel: bookings, those with a check-in reading, those warm, and those unmatched."""
    per_day = typed.groupBy("hotel_id", "srch_ci").agg(F.count(F.lit(1)).alias("n"))
    w = weather.select(
        "hotel_id", F.col("wthr_date").alias("srch_ci"), is_warm("avg_tmp").alias("warm")
    )
    joined = per_day.join(w, ["hotel_id", "srch_ci"], "left")
    return (
        joined.groupBy("hotel_id")
        .agg(
            F.sum("n").alias("bookings"),
            F.sum(F.when(F.col("warm").isNotNull(), F.col("n")).otherwise(0)).alias("matched"),
            F.sum(F.when(F.col("warm"), F.col("n")).otherwise(0)).alias("warm"),
        )
        .select(
            "hotel_id",
            F.col("bookings").cast("bigint").alias("bookings"),
            F.col("matched").cast("bigint").alias("matched"),
            F.col("warm").cast("bigint").alias("warm"),
            (F.col("bookings") - F.col("matched")).cast("bigint").alias("unmatched"),
        )
    )


def coverage(weather: DataFrame) -> DataFrame:
    """Per hotel of the daily weather table: days, warm days, and first and last readable day."""
    day = lenient_date("wthr_date")
    return weather.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(is_warm("avg_tmp")).alias("warm_days"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def late_readings(parsed: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Accepted weather readings whose message arrived more than ``min_lag_days`` after their day."""
    lag = F.datediff(utc_date("timestamp"), lenient_date("wthr_date"))
    return (
        parsed.select(
            "partition", "offset", "hotel_id", "wthr_date", "timestamp", lag.alias("lag_days")
        )
        .where(F.col("lag_days") > min_lag_days)
    )


def reading_conflicts(parsed: DataFrame) -> DataFrame:
    """Hotel-days whose accepted readings differ, with first and last reading and the warm change.

    Spark orders NaN above every number and treats NaN as equal to NaN, so "not all equal" is
    ``min != max``.
    """
    grouped = parsed.groupBy("hotel_id", "wthr_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("avg_tmp").alias("_lo"),
        F.max("avg_tmp").alias("_hi"),
        F.min(F.struct("partition", "offset", "avg_tmp")).alias("_first"),
        F.max(F.struct("partition", "offset", "avg_tmp")).alias("_last"),
    )
    first, last = F.col("_first.avg_tmp"), F.col("_last.avg_tmp")
    return grouped.where(F.col("_lo") != F.col("_hi")).select(
        "hotel_id",
        "wthr_date",
        "readings",
        first.alias("first_tmp"),
        last.alias("last_tmp"),
        (is_warm(first) != is_warm(last)).alias("warm_changed"),
    )


def partition_conflicts(parsed: DataFrame) -> DataFrame:
    """Hotels whose accepted messages lie in more than one topic partition.

    The partition list is bounded by the topic's partition count, so collecting it is safe.
    """
    return (
        parsed.groupBy("hotel_id")
        .agg(
            F.sort_array(F.collect_set("partition")).alias("partitions"),
            F.count(F.lit(1)).alias("messages"),
            F.max("partition").alias("winner_partition"),
        )
        .where(F.size("partitions") > 1)
    )


def distinct_guests(typed_with_user: DataFrame, sketch_rsd: float | None = None) -> DataFrame:
    """Per hotel: exact booking count and the number of distinct ``user_id`` texts (nulls ignored).

    By default the count is exact, in two aggregations: first per (hotel, user), then per hotel.
    Both are partially aggregated before their shuffle, and the first spreads a hotel with very
    many guests over all reducers. Hotels grow with the data and each holds few bookings, so this
    moves less than a distinct-count sketch per hotel and task would (a dense sketch is kilobytes
    even for three guests). With ``sketch_rsd`` the count is instead estimated with a
    HyperLogLog++ sketch of that relative standard deviation, in one aggregation.
    """
    if sketch_rsd is not None:
        return typed_with_user.groupBy("hotel_id").agg(
            F.count(F.lit(1)).alias("bookings"),
            F.approx_count_distinct("user_id", sketch_rsd).cast("double").alias("guests"),
        )
    pairs = typed_with_user.groupBy("hotel_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("hotel_id").agg(
        F.sum("n").cast("bigint").alias("bookings"),
        F.count("user_id").cast("double").alias("guests"),
    )


def nights_quantiles(typed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per hotel: stays with readable nights, and approximate median and 90th percentile nights."""
    nights = stay_nights("srch_ci", "srch_co")
    q = F.percentile_approx(F.col("nights"), [0.5, 0.9], accuracy)
    return (
        typed.select("hotel_id", nights.alias("nights"))
        .where(F.col("nights").isNotNull())
        .groupBy("hotel_id")
        .agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
        .select(
            "hotel_id",
            "stays",
            F.get("_q", 0).cast("int").alias("p50"),
            F.get("_q", 1).cast("int").alias("p90"),
        )
    )
