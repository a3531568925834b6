"""Take over deliveries of booking files, and keep the store of bookings in order.

* :func:`load_booking_files` -- well-formed records of a delivery go to a table, the others to quarantine.
* :func:`refile_bookings`    -- the store rebuilt with each booking once, under the year of its check-in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.dates import lenient_date
from staylens.plans.upsert import overwrite_batch
from staylens.sources.bookings import BOOKING_COLUMNS, DEFAULT_SEPARATOR, MALFORMED, csv_read_options, field_count, scan_records
from staylens.sources.sinks import csv_write_options, new_work_dir
from staylens.sources.tables import read_bookings

DELIVERY = "delivery"

#: Stands for a null while a store is read, so that it differs from an empty text, which is written as "".
_NO_VALUE = "\x00"


def load_booking_files(
    spark: SparkSession,
    files: str,
    bookings_table: str,
    quarantine_table: str,
    delivery: str,
    sep: str = DEFAULT_SEPARATOR,
    multiline: bool = True,
    pattern: str = "*.csv",
) -> dict[str, int]:
    """Load a folder of booking files without losing a record; returns how many were accepted and set aside.

    Records with as many fields as the header go to ``bookings_table``, all fields as text. The others go to
    ``quarantine_table`` with their whole text, their number of fields, what could be read as their id, and
    their file. Both tables are parquet, with one partition per ``delivery``; loading a delivery again
    replaces it.
    """
    records = scan_records(spark, files, sep, multiline, pattern)
    accepted = records.where(F.col(MALFORMED).isNull()).drop(MALFORMED)
    others = records.where(F.col(MALFORMED).isNotNull()).select(
        records.columns[0], field_count(MALFORMED, sep).alias("fields"), F.col(MALFORMED).alias("record"),
        F.col("_metadata.file_path").alias("file"),
    )
    counts = {}
    for name, rows, table in (("accepted", accepted, bookings_table), ("set_aside", others, quarantine_table)):
        overwrite_batch(rows, table, delivery, DELIVERY)
        stored = spark.read.schema(f"{DELIVERY} string").parquet(table)
        counts[name] = stored.where(F.col(DELIVERY) == delivery).count()
    return counts


def refiled(bookings: DataFrame) -> DataFrame:
    """Each booking once, with the year of its check-in date.

    Rows that are equal in all text columns are copies of one booking, whatever folders they lie in; null
    equals null but not an empty text. Without a readable check-in the booking keeps its year, the smallest
    among its copies. Doing this again changes nothing.
    """
    once = bookings.groupBy(*BOOKING_COLUMNS).agg(F.min("year").alias("year"))
    return once.withColumn("year", F.coalesce(F.year(lenient_date("srch_ci")), F.col("year")))


def write_booking_store(bookings: DataFrame, path: str, sep: str = DEFAULT_SEPARATOR) -> None:
    """Write bookings as separated text with a header, one ``year=YYYY`` folder per year; ``path`` must be new.

    A year with a large share of the rows is written by several tasks.
    """
    exact = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    writer = bookings.hint("rebalance", "year").write.options(**csv_write_options(sep), **exact)
    writer.partitionBy("year").csv(path)


def read_booking_store(spark: SparkSession, path: str, sep: str = DEFAULT_SEPARATOR) -> DataFrame:
    """The bookings of a store as they were written, null and empty texts told apart."""
    schema = ", ".join(f"{c} string" for c in BOOKING_COLUMNS) + ", year int"
    return spark.read.schema(schema).options(**csv_read_options(sep), nullValue=_NO_VALUE, emptyValue="").csv(path)


def refile_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the store of all bookings in a fresh folder under the checkpoint folder, and read it back."""
    store = f"{new_work_dir(spark, 'booking-store')}/bookings"
    write_booking_store(refiled(read_bookings(spark, folder)), store)
    return read_booking_store(spark, store)
