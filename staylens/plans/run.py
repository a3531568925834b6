"""The hotel stay report run: booking files and two topics in, a ``;``-separated report out.

A run reads only the ``year=Y`` booking folder, reads both topics whole, leaves rejected input
rows out (and can quarantine them), and writes the report to a new folder, failing if the folder
exists. In strict mode it fails before writing when any input row is rejected or a reported hotel
has no name.

Each input is read once, into a compact per-key aggregate that is checkpointed to the shared
checkpoint folder (``spark.checkpoint.dir``): booking counts per (hotel, check-in text), one row
per hotel and one per hotel-day, each with its rejected rows counted. The strict check, the report
and the run counts all come from these aggregates. In strict mode the report is checkpointed too,
so the missing-name check and the write use the same rows.

Command line::

    python -m staylens.plans.run --bookings ROOT --hotels-dump PATH --weather-dump PATH \
        --output DIR [--year 2016] [--strict]

or with ``--servers HOST:PORT --hotel-topic NAME --weather-topic NAME`` for live Kafka topics.
"""

from __future__ import annotations

import argparse
import datetime as dt
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import latest, report, stays
from staylens.plans import monitoring
from staylens.plans.report import DEFAULT_YEAR, all_years_report
from staylens.sources.bookings import DEFAULT_SEPARATOR, MALFORMED, scan_delimited, scan_records
from staylens.sources.sinks import csv_write_options, path_exists, shared_checkpoint_dir, write_report_csv, write_table
from staylens.sources.topics import TopicSource, scan_topic


class StrictModeError(RuntimeError):
    """A strict run found rejected input rows or reported hotels without a name."""


@dataclass
class ReportRun:
    """Parameters of one report run."""

    bookings_root: str
    hotels: TopicSource
    weather: TopicSource
    output: str
    year: int = DEFAULT_YEAR
    run_time: dt.datetime | str | None = None
    strict: bool = False
    sep: str = DEFAULT_SEPARATOR
    multiline: bool = True
    marked_stays_output: str | None = None
    quarantine_output: str | None = None
    stats: dict[str, int] = field(default_factory=dict)


def _inputs(spark: SparkSession, run: ReportRun) -> tuple[DataFrame, DataFrame, DataFrame]:
    folder = f"{run.bookings_root.rstrip('/')}/year={int(run.year)}"
    bookings = scan_records(spark, folder, run.sep, run.multiline).withColumn("year", F.lit(int(run.year)))
    # Without an id, a malformed record counts as a rejected row like any other.
    bookings = bookings.withColumn("id", F.when(F.col(MALFORMED).isNull(), F.col("id")))
    return bookings, scan_topic(spark, run.hotels), scan_topic(spark, run.weather)


def _keyed_inputs(
    spark: SparkSession, run: ReportRun
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each input read once into a compact per-key aggregate, checkpointed to the shared folder.

    The strict check, the report and the run counts are all derived from these (see
    :func:`staylens.plans.monitoring.keyed_inputs`), so no input is scanned twice and a lost
    executor is recovered from the checkpoint rather than from the sources.
    """
    keyed = monitoring.keyed_inputs(*_inputs(spark, run))
    return tuple(df.checkpoint(eager=True) for df in keyed)


def run_report(spark: SparkSession, run: ReportRun) -> dict[str, int]:
    """Run the report, write it, and return the run counts (rows per input and stage).

    Each input is read once (see :func:`_keyed_inputs`); the optional marked-stays and quarantine
    outputs hold per-row data and read the inputs again.
    """
    shared_checkpoint_dir(spark)
    for target in (run.output, run.marked_stays_output, run.quarantine_output):
        if target and path_exists(spark, target):
            raise AnalysisException(f"output folder exists: {target}")
    day_counts, hotel_keyed, weather_keyed = _keyed_inputs(spark, run)
    hotels = latest.latest_from_keyed(hotel_keyed, ["hotel_id"], ["name"])
    weather = latest.latest_from_keyed(weather_keyed, ["hotel_id", "wthr_date"], ["avg_tmp"])
    counts = report.warm_day_counts(day_counts, weather)
    stats_rows = monitoring.keyed_run_counts(day_counts, hotel_keyed, weather_keyed, counts).collect()
    run.stats = {r["metric"]: int(r["value"]) for r in stats_rows}
    out = report.stay_report(counts, hotels, run.run_time)
    if run.strict:
        sources = {
            "bookings": "bookings",
            "hotel_topic": "hotel_messages",
            "weather_topic": "weather_messages",
        }
        rejected = {
            table: run.stats[f"{metric}_rejected"]
            for table, metric in sources.items()
            if run.stats[f"{metric}_rejected"]
        }
        if rejected:
            found = ", ".join(f"{k}: {v}" for k, v in rejected.items())
            raise StrictModeError(f"rejected input rows ({found})")
        out = out.checkpoint(eager=True)
        unnamed = out.where(F.col("hotel_name").isNull()).select("hotel_id")
        missing = unnamed.count()
        if missing:
            ids = ", ".join(str(r[0]) for r in unnamed.orderBy("hotel_id").limit(5).collect())
            raise StrictModeError(f"{missing} reported hotels missing from the hotel topic, the first: {ids}")
    write_report_csv(out, run.output, run.sep)
    if run.marked_stays_output or run.quarantine_output:
        bookings, hotel_messages, weather_messages = _inputs(spark, run)
        if run.marked_stays_output:
            marked = stays.mark_stays(stays.typed_bookings(bookings), latest.splittable(weather))
            write_table(marked, run.marked_stays_output)
        if run.quarantine_output:
            write_table(
                monitoring.quarantine(bookings, hotel_messages, weather_messages),
                run.quarantine_output,
            )
    return run.stats


def run_all_years(
    spark: SparkSession,
    bookings_root: str,
    hotels: TopicSource,
    weather: TopicSource,
    output: str,
    run_time: dt.datetime | str | None = None,
    sep: str = DEFAULT_SEPARATOR,
) -> None:
    """Write the report of every booking year in one job, one ``year=YYYY`` folder per year.

    The daily weather and hotel tables are built once for all years. Years are written with
    dynamic partition overwrite: a rerun replaces exactly the year folders it writes, each one
    whole at job commit, and leaves other years alone.
    """
    typed = stays.typed_bookings(scan_delimited(spark, bookings_root, sep))
    out = all_years_report(
        typed,
        latest.latest_weather(scan_topic(spark, weather)),
        latest.latest_hotels(scan_topic(spark, hotels), columns=["name"]),
        run_time,
    )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**csv_write_options(sep))
        .partitionBy("year")
        .csv(output)
    )


def _source(args: argparse.Namespace, kind: str) -> TopicSource:
    dump = getattr(args, f"{kind}_dump")
    if dump:
        return TopicSource(topic=kind, path=dump)
    return TopicSource(topic=getattr(args, f"{kind}_topic"), servers=args.servers)


def main(argv: list[str] | None = None) -> None:
    """Command-line entry point of the report run."""
    p = argparse.ArgumentParser(description="Write the hotel stay report of one booking year.")
    p.add_argument("--bookings", required=True, help="root folder of year=YYYY booking CSV folders")
    p.add_argument("--output", required=True, help="report folder; must not exist")
    p.add_argument("--year", type=int, default=DEFAULT_YEAR)
    p.add_argument("--servers", help="Kafka bootstrap servers")
    p.add_argument("--hotel-topic", dest="hotels_topic", default="hotels")
    p.add_argument("--weather-topic", dest="weather_topic", default="weather")
    p.add_argument("--hotels-dump", dest="hotels_dump", help="parquet dump of the hotel topic")
    p.add_argument("--weather-dump", dest="weather_dump", help="parquet dump of the weather topic")
    p.add_argument("--strict", action="store_true")
    p.add_argument("--all-years", action="store_true", help="backfill every year")
    p.add_argument("--single-line-records", action="store_true", help="no booking holds a line break; splits large files")
    p.add_argument("--run-time", help="report time stamp, 'yyyy-MM-dd HH:mm:ss[.SSS]'; default now")
    p.add_argument("--marked-stays-output", help="also write the marked stays as parquet here")
    p.add_argument("--quarantine-output", help="also write the rejected input rows here")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("hotel-stay-report").getOrCreate()
    hotels, weather = _source(args, "hotels"), _source(args, "weather")
    if args.all_years:
        run_all_years(spark, args.bookings, hotels, weather, args.output, run_time=args.run_time)
        return
    run = ReportRun(
        args.bookings,
        hotels,
        weather,
        args.output,
        year=args.year,
        run_time=args.run_time,
        strict=args.strict,
        multiline=not args.single_line_records,
        marked_stays_output=args.marked_stays_output,
        quarantine_output=args.quarantine_output,
    )
    stats = run_report(spark, run)
    for k, v in stats.items():
        print(f"{k}\t{v}")


if __name__ == "__main__":
    main()
