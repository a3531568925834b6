"""Stay length, stay classes and the most popular class.

A stay is classed by its number of nights:

=========  =========================  ==
nights     label                      id
=========  =========================  ==
below 2    SHORT_STAY                 1
2 - 7      STANDARD_STAY              2
8 - 14     STANDARD_EXTENDED_STAY     3
15 - 30    LONG_STAY                  4
above 30   ERRONEOUS_DATA             0
=========  =========================  ==

A stay whose check-in or check-out day is missing or unreadable is ``ERRONEOUS_DATA`` too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.dates import lenient_date

# Stay class ids and labels.
ERRONEOUS_DATA = 0
SHORT_STAY = 1
STANDARD_STAY = 2
STANDARD_EXTENDED_STAY = 3
LONG_STAY = 4
STAY_LABELS = {
    ERRONEOUS_DATA: "ERRONEOUS_DATA",
    SHORT_STAY: "SHORT_STAY",
    STANDARD_STAY: "STANDARD_STAY",
    STANDARD_EXTENDED_STAY: "STANDARD_EXTENDED_STAY",
    LONG_STAY: "LONG_STAY",
}

# Upper bounds, in nights, of the short, standard, extended and long classes.
SHORT_STAY_BELOW = 2
STANDARD_STAY_MAX = 7
EXTENDED_STAY_MAX = 14
LONG_STAY_MAX = 30

# Report column holding the count of each class, in report order.
CLASS_COUNT_COLUMNS = {
    SHORT_STAY: "short_stay_cnt",
    ERRONEOUS_DATA: "erroneous_stay_cnt",
    STANDARD_STAY: "stand_stay_cnt",
    STANDARD_EXTENDED_STAY: "stand_extended_stay_cnt",
    LONG_STAY: "long_stay_cnt",
}

# When classes tie for the most stays, the first of this order wins. It is not id order.
POPULARITY_TIE_ORDER = [SHORT_STAY, ERRONEOUS_DATA, STANDARD_STAY, STANDARD_EXTENDED_STAY, LONG_STAY]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stay_nights(check_in: Column | str, check_out: Column | str) -> Column:
    """Calendar days from check-in to check-out, both read leniently.

    Negative values are allowed; the result is null when either day is missing or unreadable.
    """
    return F.datediff(lenient_date(check_out), lenient_date(check_in))


def stay_type(nights: Column | str) -> Column:
    """Stay class id for a number of nights; null nights give ``ERRONEOUS_DATA``."""
    n = _col(nights)
    return (
        F.when(n.isNull(), F.lit(ERRONEOUS_DATA))
        .when(n < SHORT_STAY_BELOW, F.lit(SHORT_STAY))
        .when(n <= STANDARD_STAY_MAX, F.lit(STANDARD_STAY))
        .when(n <= EXTENDED_STAY_MAX, F.lit(STANDARD_EXTENDED_STAY))
        .when(n <= LONG_STAY_MAX, F.lit(LONG_STAY))
        .otherwise(F.lit(ERRONEOUS_DATA))
    )


def stay_label(type_id: Column | str) -> Column:
    """Label of a stay class id."""
    t = _col(type_id)
    expr = None
    for k, label in STAY_LABELS.items():
        expr = F.when(t == k, F.lit(label)) if expr is None else expr.when(t == k, F.lit(label))
    return expr


def is_warm(avg_tmp: Column | str) -> Column:
    """True when a temperature is strictly above 0 and not NaN; false for null."""
    t = _col(avg_tmp)
    return F.coalesce((t > 0) & ~F.isnan(t), F.lit(False))


def class_count_columns() -> list[str]:
    """The five class count column names in report order."""
    return list(CLASS_COUNT_COLUMNS.values())


def most_popular(counts: dict[int, Column | str] | None = None) -> Column:
    """Label of the class with the largest count.

    Ties go to the first class in :data:`POPULARITY_TIE_ORDER`.

    ``counts`` maps class id to its count column and defaults to the report's column names.
    """
    if counts is None:
        counts = dict(CLASS_COUNT_COLUMNS)
    cols = {k: _col(v) for k, v in counts.items()}
    top = F.greatest(*[cols[k] for k in POPULARITY_TIE_ORDER])
    expr = None
    for k in POPULARITY_TIE_ORDER:
        label = F.lit(STAY_LABELS[k])
        expr = F.when(cols[k] == top, label) if expr is None else expr.when(cols[k] == top, label)
    return expr
