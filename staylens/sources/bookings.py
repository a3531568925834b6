"""Booking files: ``;``-separated CSV with a header, in ``year=YYYY`` folders.

Every column is read as text. There is no type inference and no trimming; typing is the job of
:func:`staylens.operators.records.cast_bookings`, which reads numbers leniently.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a booking file, in file order.
BOOKING_COLUMNS = [
    "id",
    "date_time",
    "site_name",
    "posa_continent",
    "user_location_country",
    "user_location_region",
    "user_location_city",
    "orig_destination_distance",
    "user_id",
    "is_mobile",
    "is_package",
    "channel",
    "srch_ci",
    "srch_co",
    "srch_adults_cnt",
    "srch_children_cnt",
    "srch_rm_cnt",
    "srch_destination_id",
    "srch_destination_type_id",
    "hotel_id",
]

DEFAULT_SEPARATOR = ";"

# Column with the whole text of a record that has more or fewer fields than its file's header.
MALFORMED = "malformed_record"

# A quoted field, at the start of a record or behind a separator; quotes inside are doubled.
_QUOTED_FIELD = r'(^|{sep})"[^"]*+(?:""[^"]*+)*+"'


def csv_read_options(sep: str = DEFAULT_SEPARATOR, multiline: bool = True) -> dict[str, str]:
    """Reader options for booking files: header line, all text, nothing trimmed, empty field is null.

    A quoted value may hold the separator, line breaks and doubled quotes. Files whose headers differ
    raise an error instead of having their columns mixed up. Reading line breaks makes every file one
    task; turn ``multiline`` off for large files of producers that never quote line breaks.
    """
    return {
        "sep": sep,
        "header": "true",
        "inferSchema": "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": "true" if multiline else "false",
        "escape": '"',
        "enforceSchema": "false",
        "encoding": "UTF-8",
        "mode": "PERMISSIVE",
        "pathGlobFilter": "*.csv",
    }


def scan_delimited(
    spark: SparkSession, path: str, sep: str = DEFAULT_SEPARATOR, multiline: bool = True
) -> DataFrame:
    """Read a folder of separated files with a header; columns named and ordered as in the header.

    A ``year=YYYY`` layout below ``path`` adds an integer ``year`` column through partition discovery.
    """
    return spark.read.options(**csv_read_options(sep, multiline)).csv(path)


def scan_year_slice(
    spark: SparkSession,
    root: str,
    year: int,
    sep: str = DEFAULT_SEPARATOR,
    multiline: bool = True,
) -> DataFrame:
    """Read only the ``*.csv`` files of the ``year=<year>`` folder under ``root``.

    Other folders are not listed, so their files' headers have no say in this year's columns.
    """
    return spark.read.options(**csv_read_options(sep, multiline)).csv(f"{root.rstrip('/')}/year={int(year)}")


def scan_records(
    spark: SparkSession,
    path: str,
    sep: str = DEFAULT_SEPARATOR,
    multiline: bool = True,
    pattern: str = "*.csv",
) -> DataFrame:
    """Like :func:`scan_delimited`, with the text of each malformed record in the column ``MALFORMED``.

    The column is null for records with as many fields as the header. The other columns of a malformed
    record hold what could be read of it, so that surplus fields are not lost unnoticed. ``pattern`` names
    the files to read.
    """
    # Fields are only counted when the parser reads them all.
    options = csv_read_options(sep, multiline) | {"pathGlobFilter": pattern, "columnPruning": "false"}
    header = spark.read.options(**options, recursiveFileLookup="true").csv(path).schema
    schema = ", ".join(f"`{name}` string" for name in [*header.names, MALFORMED])
    return spark.read.schema(schema).options(**options, columnNameOfCorruptRecord=MALFORMED).csv(path)


def field_count(record: Column | str, sep: str = DEFAULT_SEPARATOR) -> Column:
    """How many fields the text of a record has; separators inside quotes do not count."""
    plain = F.regexp_replace(record, _QUOTED_FIELD.format(sep=re.escape(sep)), "$1")
    return F.size(F.split(plain, re.escape(sep), -1))


def year_slice(bookings: DataFrame, year: int) -> DataFrame:
    """Rows of one year of an already loaded booking table that carries a ``year`` column."""
    return bookings.where(F.col("year") == F.lit(int(year)))
