"""Builders of small input tables for tests; the rows they are given are made up by each test."""

from __future__ import annotations

import datetime as dt

from staylens.sources.bookings import BOOKING_COLUMNS
from staylens.sources.topics import TOPIC_SCHEMA


def topic(spark, rows, name="t"):
    """A topic table from (partition, offset, value text or None[, timestamp text]) tuples."""
    out = []
    for r in rows:
        p, o, v = r[0], r[1], r[2]
        ts = dt.datetime.fromisoformat(r[3]) if len(r) > 3 else dt.datetime(2016, 1, 1) + dt.timedelta(seconds=o)
        out.append((None, None if v is None else bytearray(v.encode("utf-8")), name, p, o, ts, 0))
    return spark.createDataFrame(out, TOPIC_SCHEMA)


def bookings(spark, rows):
    """A bookings table from dicts of the columns that matter; others are filled in."""
    full = []
    for i, r in enumerate(rows):
        row = {c: None for c in BOOKING_COLUMNS}
        row.update({"id": str(i + 1), "user_id": "7", "srch_children_cnt": "0", "hotel_id": "1"})
        row.update(r)
        year = row.pop("year", 2016)
        full.append((*[row[c] for c in BOOKING_COLUMNS], year))
    schema = ", ".join(f"{c} string" for c in BOOKING_COLUMNS) + ", year int"
    return spark.createDataFrame(full, schema)
