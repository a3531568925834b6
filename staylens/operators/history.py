"""Slowly changing hotel table: every version of every hotel and what changed between versions.

A hotel's accepted messages, ordered by (partition, offset), are its versions 1, 2, ... The last one
is the current version and equals the hotel's row of the hotel table.

No window runs over all messages of one hotel, so a hotel that was re-sent very often cannot
end up sorted in a single task. Each hotel's messages are cut into *segments*: runs of
consecutive offsets within one topic partition (``floor(offset / segment_offsets)``), which keep
the (partition, offset) order when taken in (partition, segment) order. Versions are numbered
within a segment by a window bounded by the segment size; a small per-segment summary (message
count, first timestamp, last values) then carries the count of earlier messages, the next
segment's first timestamp and the previous segment's last values across segment boundaries.
That summary has one row per hotel and segment, so its own window per hotel stays small too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.records import HOTEL_COLUMNS, accepted, parse_hotels

# Attributes compared between versions, in the order they are reported.
TRACKED_ATTRIBUTES = ["name", "country", "city", "address", "longitude", "latitude", "geoHash"]

# Offsets per segment: bounds the rows any one window group sorts.
SEGMENT_OFFSETS = 1_000_000

_SEGMENT = ["hotel_id", "partition", "_segment"]


def _segmented(hotel_messages: DataFrame, segment_offsets: int) -> DataFrame:
    parsed = accepted(parse_hotels(hotel_messages, keep=["timestamp"]))
    return parsed.withColumn("_segment", F.floor(F.col("offset") / F.lit(segment_offsets)))


def _in_segment() -> Window:
    return Window.partitionBy(*_SEGMENT).orderBy("offset")


def _across_segments() -> Window:
    return Window.partitionBy("hotel_id").orderBy("partition", "_segment")


def _segment_summary(rows: DataFrame) -> DataFrame:
    """Per segment: its size, first timestamp and last values, with its neighbours' in the hotel."""
    summary = rows.groupBy(*_SEGMENT).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("offset", "timestamp")).getField("timestamp").alias("_first_ts"),
        F.max(F.struct("offset", *TRACKED_ATTRIBUTES)).alias("_last"),
    )
    w = _across_segments()
    return summary.select(
        *_SEGMENT,
        F.coalesce(
            F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.lead("_first_ts").over(w).alias("_next_first_ts"),
        F.lead("_n").over(w).isNotNull().alias("_has_next"),
        F.lag("_last").over(w).alias("_prev_last"),
    )


def version_history(hotel_messages: DataFrame, segment_offsets: int = SEGMENT_OFFSETS) -> DataFrame:
    """Every accepted hotel message as a version with its validity span.

    ``valid_from`` is the message timestamp and ``valid_to`` the next version's; it may be earlier
    than ``valid_from`` where producer clocks disagree with offsets.
    """
    rows = _segmented(hotel_messages, segment_offsets)
    w = _in_segment()
    local = rows.select(
        *_SEGMENT,
        "offset",
        *HOTEL_COLUMNS[1:],
        "timestamp",
        F.row_number().over(w).alias("_local"),
        F.lead("timestamp").over(w).alias("_next_ts"),
        F.lead("offset").over(w).isNotNull().alias("_next_here"),
    )
    joined = local.join(_segment_summary(rows), _SEGMENT, "inner")
    return joined.select(
        "hotel_id",
        (F.col("_before") + F.col("_local")).cast("int").alias("version"),
        "partition",
        "offset",
        *HOTEL_COLUMNS[1:],
        F.col("timestamp").alias("valid_from"),
        F.when(F.col("_next_here"), F.col("_next_ts")).otherwise(F.col("_next_first_ts")).alias(
            "valid_to"
        ),
        (~F.col("_next_here") & ~F.col("_has_next")).alias("is_current"),
    )


def attribute_changes(hotel_messages: DataFrame, segment_offsets: int = SEGMENT_OFFSETS) -> DataFrame:
    """For each version above 1, the attributes that differ from the version before.

    Texts compare exactly and numbers by value; Spark's null-safe equality treats NaN as equal to
    NaN. An empty list marks a resend without change.
    """
    rows = _segmented(hotel_messages, segment_offsets)
    w = _in_segment()
    first_here = F.col("_local") == 1
    local = rows.select(
        *_SEGMENT,
        *TRACKED_ATTRIBUTES,
        F.row_number().over(w).alias("_local"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in TRACKED_ATTRIBUTES],
    )
    joined = local.join(_segment_summary(rows), _SEGMENT, "inner")

    def previous(c: str):
        return F.when(first_here, F.col("_prev_last").getField(c)).otherwise(F.col(f"_prev_{c}"))

    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(previous(c)), F.lit(c)) for c in TRACKED_ATTRIBUTES])
    )
    version = (F.col("_before") + F.col("_local")).cast("int")
    return joined.select("hotel_id", version.alias("version"), changed.alias("changed")).where(
        F.col("version") > 1
    )
