"""Parse raw messages and booking rows into typed tables.

Each parser keeps one output row per input row and flags the rows it cannot read with
``rejected = true`` instead of failing, so that later steps can leave them out and a quarantine
table can keep them (see :mod:`staylens.operators.quality`).

Hotel messages carry a header line and then the hotel line
``id,name,country,city,address,longitude,latitude,geohash`` with no quoting. Addresses often hold
commas; such lines are repaired by reading the coordinates and geohash from the right.
Weather messages are ``hotel_id,day,avg_tmp``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import (
    comma_tokens,
    count_char,
    decode_utf8,
    lenient_integer,
    second_line,
    split_exact,
    to_id,
    to_number,
)

# Fields of a hotel line, in line order (longitude comes before latitude).
HOTEL_FIELD_COUNT = 8
HOTEL_COLUMNS = [
    "hotel_id",
    "name",
    "country",
    "city",
    "address",
    "longitude",
    "latitude",
    "geoHash",
]

# Fields of a weather message.
WEATHER_FIELD_COUNT = 3
WEATHER_COLUMNS = ["hotel_id", "wthr_date", "avg_tmp"]

# Booking columns the report needs, typed.
BOOKING_TYPED_COLUMNS = ["id", "hotel_id", "srch_ci", "srch_co", "srch_children_cnt", "year"]


def decode_payload(messages: DataFrame) -> DataFrame:
    """Message values as UTF-8 text, with their topic, partition and offset."""
    return messages.select("topic", "partition", "offset", decode_utf8("value").alias("text"))


def extract_record_line(messages: DataFrame) -> DataFrame:
    """The hotel line of each hotel message: the text between its first and second line feed."""
    return messages.select("partition", "offset", second_line(decode_utf8("value")).alias("line"))


def split_fields(messages: DataFrame, n: int = HOTEL_FIELD_COUNT) -> DataFrame:
    """The hotel line split at its first ``n - 1`` commas; null when it has fewer."""
    line = second_line(decode_utf8("value"))
    return messages.select("partition", "offset", split_exact(line, n).alias("fields"))


def evaluate_once(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Select ``columns``, computed exactly once per row, as a barrier to filter push-down.

    Filters later in a plan (the accepted-row filter, a join's inferred not-null keys) are
    otherwise pushed below the parsing projections down to the scan, and Catalyst substitutes
    the whole parse -- splits and regular expressions -- into each filter condition, so a row
    would be parsed several times. A filter on the output of a generator cannot move below it,
    so the parsed row is produced by ``inline`` of a one-element array.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def _hotel_columns(messages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Hotel messages with their line, fields, tokens and parse flags as columns.

    Each intermediate is its own column of a separate projection. Catalyst does not inline an
    expensive expression into a projection that references it many times, so the line is split
    once per row rather than once per output column.
    """
    lines = messages.select(
        "partition", "offset", *keep, second_line(decode_utf8("value")).alias("_line")
    )
    split = lines.select(
        "*",
        split_exact("_line", HOTEL_FIELD_COUNT).alias("_f"),
        comma_tokens("_line").alias("_t"),
    )
    f = F.col("_f")
    t = F.col("_t")
    # Every text that is a number casts to a non-null double (overflow gives an infinity), so a
    # field is a number exactly when its parsed value is not null; each is parsed once.
    values = split.select(
        "*",
        to_id(F.get(f, 0)).alias("_id"),
        to_number(F.get(f, 5)).alias("_lon_in"),
        to_number(F.get(f, 6)).alias("_lat_in"),
        to_number(F.try_element_at(t, F.lit(-3))).alias("_lon_right"),
        to_number(F.try_element_at(t, F.lit(-2))).alias("_lat_right"),
    )
    in_place = F.coalesce(F.col("_lon_in").isNotNull() & F.col("_lat_in").isNotNull(), F.lit(False))
    right_ok = F.coalesce(
        F.col("_lon_right").isNotNull() & F.col("_lat_right").isNotNull(), F.lit(False)
    )
    flags = values.select(
        "*",
        in_place.alias("_in_place"),
        right_ok.alias("_right_ok"),
        F.col("_id").isNotNull().alias("_id_ok"),
    )
    ok = F.coalesce(
        F.col("_line").isNotNull()
        & (F.col("_line") != F.lit(""))
        & f.isNotNull()
        & F.col("_id_ok")
        & (F.col("_in_place") | F.col("_right_ok")),
        F.lit(False),
    )
    return flags.withColumn("_ok", ok)


def _from_right(k: int) -> Column:
    return F.try_element_at(F.col("_t"), F.lit(-k))


def parse_hotels(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse every hotel message into a typed hotel row.

    When fields 6 and 7 are numbers they are the coordinates. Otherwise the address or the name
    held commas, and the geohash, latitude and longitude are taken as the last three tokens of the
    line; the address becomes field 5 directly followed by the fourth token from the right
    (``repaired``). A message is rejected when its line is missing or empty, has fewer than seven
    commas, its id is not a 64-bit integer, or no coordinates can be read. Rejected rows keep only
    ``partition``, ``offset``, ``rejected`` and the ``keep`` columns.
    """
    df = _hotel_columns(messages, keep)
    f, ok, in_place = F.col("_f"), F.col("_ok"), F.col("_in_place")
    values = {
        "hotel_id": F.col("_id"),
        "name": F.get(f, 1),
        "country": F.get(f, 2),
        "city": F.get(f, 3),
        "address": F.when(in_place, F.get(f, 4)).otherwise(F.concat(F.get(f, 4), _from_right(4))),
        "longitude": F.when(in_place, F.col("_lon_in")).otherwise(F.col("_lon_right")),
        "latitude": F.when(in_place, F.col("_lat_in")).otherwise(F.col("_lat_right")),
        "geoHash": F.when(in_place, F.get(f, 7)).otherwise(_from_right(1)),
    }
    return evaluate_once(
        df,
        [
            F.col("partition").alias("partition"),
            F.col("offset").alias("offset"),
            *[F.col(k).alias(k) for k in keep],
            *[F.when(ok, v).alias(k) for k, v in values.items()],
            F.when(ok, ~in_place).alias("repaired"),
            F.when(ok, count_char("_line", ",") - F.lit(HOTEL_FIELD_COUNT - 1))
            .cast("int")
            .alias("extra_commas"),
            (~ok).alias("rejected"),
        ],
    )


def repair_hotels(messages: DataFrame) -> DataFrame:
    """The hotel messages whose coordinates are not in fields 6 and 7, read from the right.

    Only lines with at least seven commas and a valid id are considered. ``ok`` is false when the
    tokens read from the right are no numbers either; longitude and latitude are then null.
    """
    df = _hotel_columns(messages, ())
    f, ok = F.col("_f"), F.col("_right_ok")
    candidate = F.coalesce(f.isNotNull() & F.col("_id_ok") & ~F.col("_in_place"), F.lit(False))
    return df.where(candidate).select(
        "partition",
        "offset",
        F.col("_id").alias("hotel_id"),
        F.get(f, 1).alias("name"),
        F.get(f, 2).alias("country"),
        F.get(f, 3).alias("city"),
        F.concat(F.get(f, 4), _from_right(4)).alias("address"),
        F.when(ok, F.col("_lon_right")).alias("longitude"),
        F.when(ok, F.col("_lat_right")).alias("latitude"),
        _from_right(1).alias("geoHash"),
        ok.alias("ok"),
    )


def parse_weather(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse every weather message into ``hotel_id``, ``wthr_date`` (text, unchanged) and ``avg_tmp``.

    A message is rejected when it is null, has fewer than two commas, its id is not a 64-bit
    integer (a space makes it invalid) or its third field, everything after the second comma, is
    not a number. A header line, a fourth field or an empty temperature therefore reject it.
    """
    split = messages.select(
        "partition",
        "offset",
        *keep,
        split_exact(decode_utf8("value"), WEATHER_FIELD_COUNT).alias("_f"),
    )
    f = F.col("_f")
    # A field is an id or a number exactly when it parses to a non-null value.
    typed = split.select(
        "*",
        to_id(F.get(f, 0)).alias("_id"),
        to_number(F.get(f, 2)).alias("_tmp"),
    )
    ok = F.coalesce(
        f.isNotNull() & F.col("_id").isNotNull() & F.col("_tmp").isNotNull(), F.lit(False)
    )
    return evaluate_once(
        typed,
        [
            F.col("partition").alias("partition"),
            F.col("offset").alias("offset"),
            *[F.col(k).alias(k) for k in keep],
            F.when(ok, F.col("_id")).alias("hotel_id"),
            F.when(ok, F.get(f, 1)).alias("wthr_date"),
            F.when(ok, F.col("_tmp")).alias("avg_tmp"),
            (~ok).alias("rejected"),
        ],
    )


def cast_bookings(bookings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type the booking columns the report needs.

    ``id`` and ``hotel_id`` become 64-bit and ``srch_children_cnt`` 32-bit integers, read
    leniently (``' 2.0 '`` gives 2). Check-in and check-out stay text. ``rejected`` is true when
    an id or the child count cannot be read; such rows keep their other values. ``keep`` names
    further raw columns to carry along.
    """
    id_ = lenient_integer("id", "bigint")
    hotel = lenient_integer("hotel_id", "bigint")
    children = lenient_integer("srch_children_cnt", "int")
    typed = bookings.select(
        id_.alias("id"),
        hotel.alias("hotel_id"),
        F.col("srch_ci"),
        F.col("srch_co"),
        children.alias("srch_children_cnt"),
        F.col("year").cast("int").alias("year"),
        *keep,
    )
    return evaluate_once(
        typed,
        [
            *[F.col(c).alias(c) for c in BOOKING_TYPED_COLUMNS],
            (F.col("id").isNull() | F.col("hotel_id").isNull() | F.col("srch_children_cnt").isNull())
            .alias("rejected"),
            *[F.col(k).alias(k) for k in keep],
        ],
    )


def accepted(df: DataFrame) -> DataFrame:
    """Rows a parser did not reject, without the flag."""
    return df.where(~F.col("rejected")).drop("rejected")
