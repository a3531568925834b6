"""Last-write-wins tables built from message logs.

A hotel is sent again whenever it changes, and a hotel-day reading can be corrected by a later
message. The table keeps, for each key, the message with the highest ``(partition, offset)``.
Message timestamps play no part: producers' clocks can disagree with arrival order.

The choice is written as ``max(struct(partition, offset, ...))`` per key. Spark plans it as a
partial aggregate before the shuffle and a final one after it, so each map task sends at most one
row per key however many versions it holds, and a hot key cannot overload one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.records import (
    HOTEL_COLUMNS,
    WEATHER_COLUMNS,
    accepted,
    evaluate_once,
    parse_hotels,
    parse_weather,
)

ORDER_COLUMNS = ["partition", "offset"]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: Sequence[str] = ORDER_COLUMNS,
    keep_order: bool = False,
) -> DataFrame:
    """One row per key: the values of its row with the highest ``order`` columns.

    ``order`` must be unique per row within a key (it is: a message's partition and offset).
    With ``keep_order`` the order columns are kept after the values.
    """
    latest = F.max(F.struct(*[F.col(c) for c in (*order, *values)])).alias("_latest")
    out = [F.col(f"_latest.{c}").alias(c) for c in values]
    if keep_order:
        out += [F.col(f"_latest.{c}").alias(c) for c in order]
    return df.groupBy(*keys).agg(latest).select(*keys, *out)


def latest_hotels(
    hotel_messages: DataFrame,
    with_position: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The hotel table: each hotel's non-rejected message with the highest (partition, offset).

    ``columns`` limits the attributes carried through the shuffle to those a job needs (the
    report needs only the name; addresses can run to thousands of characters).
    """
    parsed = accepted(parse_hotels(hotel_messages))
    values = list(columns) if columns is not None else HOTEL_COLUMNS[1:]
    return latest_per_key(parsed, ["hotel_id"], values, keep_order=with_position)


def latest_weather(weather_messages: DataFrame, with_position: bool = False) -> DataFrame:
    """The daily weather table: per (hotel, day text), the accepted reading with the highest position.

    Readings are never averaged; NaN, zero and negative values are kept.
    """
    parsed = accepted(parse_weather(weather_messages))
    return latest_per_key(
        parsed, ["hotel_id", "wthr_date"], WEATHER_COLUMNS[2:], keep_order=with_position
    )


def splittable(table: DataFrame) -> DataFrame:
    """A per-key table for a join with single bookings.

    Its aggregate would lend the join its partitioning, and Spark then cannot split a very frequent
    key over several tasks. Behind a generator the join gets a shuffle of its own, which it can split.
    """
    return evaluate_once(table, [F.col(c) for c in table.columns])


def keyed_messages(parsed: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key over all parsed messages: how many there are and the latest one.

    Rejected messages have null keys, so they all fall in one null-key group; partial aggregation
    still keeps one row per key per task, however many messages are rejected. The result holds
    everything the run counts and the last-write-wins table need, so both can be derived from
    it after the input has been read once.
    """
    latest = F.max(F.struct(*[F.col(c) for c in (*ORDER_COLUMNS, *values)])).alias("_latest")
    return parsed.groupBy(*keys).agg(F.count(F.lit(1)).alias("messages"), latest)


def latest_from_keyed(
    keyed: DataFrame, keys: Sequence[str], values: Sequence[str], keep_order: bool = False
) -> DataFrame:
    """The last-write-wins table from :func:`keyed_messages`: non-null keys and their latest values."""
    out = [F.col(f"_latest.{c}").alias(c) for c in values]
    if keep_order:
        out += [F.col(f"_latest.{c}").alias(c) for c in ORDER_COLUMNS]
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return keyed.where(present).select(*keys, *out)


def keyed_counts(keyed: DataFrame, key: str) -> DataFrame:
    """One row: all messages, rejected messages (the null-key group), and the number of keys."""
    rejected = F.col(key).isNull()
    return keyed.agg(
        F.coalesce(F.sum("messages"), F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce(F.sum(F.when(rejected, F.col("messages"))), F.lit(0)).cast("bigint").alias(
            "rejected"
        ),
        F.count_if(~rejected).alias("keys"),
    )
