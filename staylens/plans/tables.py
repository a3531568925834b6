"""Write the tables the jobs build: hotel table, daily weather, hotel history, marked stays, quarantine.

One call writes, under an output folder:

========================  ===========================================================
``hotels/``               latest accepted message per hotel, with its position
``weather_daily/``        latest accepted reading per hotel and day text, with its position,
                          partitioned by the month of the day
``hotel_history/``        every accepted hotel message as a version with its validity span
``hotel_weather/``        daily weather joined with the hotel's attributes, by country
``marked_stays/``         warm-check-in stays of the given booking years, by year
``quarantine/``           rejected input rows with source, position, text and reason
========================  ===========================================================

The two last-write-wins tables come from per-key aggregates that are checkpointed once, so each
topic is read once for both of them and the joined table. The history and the quarantine keep
one row per message and read the topics again.

Command line::

    python -m staylens.plans.tables --bookings ROOT --hotels-dump PATH --weather-dump PATH \
        --output DIR [--year 2016 ...]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from staylens.operators import history, latest, records, stays
from staylens.plans import merges, monitoring
from staylens.plans.dimensions import hotel_weather, write_hotel_weather
from staylens.sources.bookings import DEFAULT_SEPARATOR, scan_delimited
from staylens.sources.sinks import shared_checkpoint_dir, write_table
from staylens.sources.topics import TopicSource, scan_topic

TABLES = ["hotels", "weather_daily", "hotel_history", "hotel_weather", "marked_stays", "quarantine"]


def publish_tables(
    spark: SparkSession,
    bookings_root: str,
    hotels: TopicSource,
    weather: TopicSource,
    output: str,
    years: list[int] | None = None,
    sep: str = DEFAULT_SEPARATOR,
) -> dict[str, str]:
    """Build and write the tables; returns the path of each. Fails if a table folder exists."""
    shared_checkpoint_dir(spark)
    out = output.rstrip("/")
    hotel_messages, weather_messages = scan_topic(spark, hotels), scan_topic(spark, weather)
    hotel_keyed = latest.keyed_messages(
        records.parse_hotels(hotel_messages), ["hotel_id"], records.HOTEL_COLUMNS[1:]
    ).checkpoint(eager=True)
    weather_keyed = latest.keyed_messages(
        records.parse_weather(weather_messages), ["hotel_id", "wthr_date"], ["avg_tmp"]
    ).checkpoint(eager=True)
    hotel_table = latest.latest_from_keyed(
        hotel_keyed, ["hotel_id"], records.HOTEL_COLUMNS[1:], keep_order=True
    )
    weather_table = latest.latest_from_keyed(
        weather_keyed, ["hotel_id", "wthr_date"], ["avg_tmp"], keep_order=True
    )
    paths = {name: f"{out}/{name}" for name in TABLES}
    write_table(hotel_table, paths["hotels"])
    write_table(
        weather_table.withColumn("month", merges.weather_bucket()), paths["weather_daily"], ["month"]
    )
    write_table(history.version_history(hotel_messages), paths["hotel_history"])
    write_hotel_weather(hotel_weather(weather_table, hotel_table), paths["hotel_weather"])
    bookings = scan_delimited(spark, bookings_root, sep)
    if years:
        bookings = bookings.where(F.col("year").isin([int(y) for y in years]))
    marked = stays.mark_stays(stays.typed_bookings(bookings), latest.splittable(weather_table), extra=["year"])
    write_table(marked, paths["marked_stays"], ["year"])
    write_table(monitoring.quarantine(bookings, hotel_messages, weather_messages), paths["quarantine"])
    return paths


def main(argv: list[str] | None = None) -> None:
    """Command-line entry point."""
    p = argparse.ArgumentParser(description="Write the hotel, weather, history and stay tables.")
    p.add_argument("--bookings", required=True, help="root folder of year=YYYY booking CSV folders")
    p.add_argument("--output", required=True, help="folder to write the tables under")
    p.add_argument("--year", type=int, action="append", help="booking year to mark (repeatable)")
    p.add_argument("--servers", help="Kafka bootstrap servers")
    p.add_argument("--hotel-topic", default="hotels")
    p.add_argument("--weather-topic", default="weather")
    p.add_argument("--hotels-dump", help="parquet dump of the hotel topic")
    p.add_argument("--weather-dump", help="parquet dump of the weather topic")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("hotel-stay-tables").getOrCreate()

    def source(dump: str | None, topic: str) -> TopicSource:
        return TopicSource(topic=topic, path=dump) if dump else TopicSource(topic=topic, servers=args.servers)

    paths = publish_tables(
        spark,
        args.bookings,
        source(args.hotels_dump, args.hotel_topic),
        source(args.weather_dump, args.weather_topic),
        args.output,
        args.year,
    )
    for name, path in paths.items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
