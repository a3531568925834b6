"""Lenient day parsing and batch timestamps.

Booking and weather days arrive as free text meant to be ``yyyy-MM-dd``. They are read the way a
lenient date parser reads them: unpadded fields are accepted, anything after the day is ignored,
and an overflowing month or day rolls forward (``2016-02-30`` is 1 March).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional leading spaces or tabs, 1-4 digit year (not all zeros), '-', 1-2 digit month, '-',
# 1-2 digit day, then the end of the text or any non-digit; the day part is captured whole.
LENIENT_DATE_PATTERN = r"^[ \t]*(?!0{1,4}-)([0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2})(?:[^0-9]|$)"

# Exactly yyyy-MM-dd and nothing else.
CANONICAL_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Layout of the batch timestamp before trailing zeros of the fraction are removed.
BATCH_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(text: Column | str) -> Column:
    """The date a day text names when read leniently, or null.

    The date is 1 January of year y, plus m - 1 months, plus d - 1 days. The year must be at
    least 1. Days written ``yyyy-MM-dd``, the common case, are cast. For the others one regular
    expression captures ``y-m-d``; text that does not match gives an empty capture, which has no
    year and so no date. There is no conditional around the parts, so Spark evaluates the
    expression once per value.
    """
    c = _col(text)
    padded = (F.length(c) == 10) & (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")
    plain = F.when(padded & (c >= "0001"), c.try_cast("date"))
    parts = F.split(F.regexp_extract(F.when(plain.isNull(), c), LENIENT_DATE_PATTERN, 1), "-")
    y = F.get(parts, 0).try_cast("int")
    m = F.get(parts, 1).try_cast("int")
    d = F.get(parts, 2).try_cast("int")
    rolled = F.date_add(F.add_months(F.make_date(y, F.lit(1), F.lit(1)), m - 1), d - 1)
    return F.greatest(plain, rolled)  # at most one of them is not null


def is_canonical_date(text: Column | str) -> Column:
    """True for exactly ``yyyy-MM-dd`` naming a real calendar date; false otherwise and for null."""
    c = _col(text)
    return F.coalesce(
        c.rlike(CANONICAL_DATE_PATTERN)
        & (F.date_format(lenient_date(c), "yyyy-MM-dd") == c),
        F.lit(False),
    )


def date_form(text: Column | str) -> Column:
    """How a day text is written: ``null``, ``canonical``, ``lenient`` or ``unreadable``."""
    c = _col(text)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(is_canonical_date(c), F.lit("canonical"))
        .when(lenient_date(c).isNotNull(), F.lit("lenient"))
        .otherwise(F.lit("unreadable"))
    )


def batch_timestamp(run_time: dt.datetime | str | Column | None = None) -> Column:
    """The run time as ``yyyy-MM-dd HH:mm:ss.f`` text.

    The fraction keeps its digits but loses trailing zeros, down to one digit.

    ``None`` means the current time, evaluated once per query so that every row shows the same
    value. A ``datetime`` without time zone is taken in the session time zone; one with a zone is shown in it.
    """
    if run_time is None:
        ts = F.current_timestamp()
    elif isinstance(run_time, Column):
        ts = run_time
    elif isinstance(run_time, dt.datetime) and run_time.tzinfo:
        since = run_time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        ts = F.timestamp_micros(F.lit(since // dt.timedelta(microseconds=1)))
    elif isinstance(run_time, dt.datetime):
        ts = F.lit(run_time.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    else:
        ts = F.lit(str(run_time)).cast("timestamp")
    return F.regexp_replace(F.date_format(ts, BATCH_TIMESTAMP_FORMAT), "0{1,2}$", "")
