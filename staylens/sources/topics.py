"""Message topics as batch or streaming DataFrames.

A topic is read whole, every partition from its earliest to its latest offset, with the standard
topic-source columns. Two kinds of source give the same columns:

* a live Kafka topic (``format("kafka")``), which needs the Spark Kafka connector on the classpath;
* a parquet dump of a topic -- the same seven columns written to files, as an archiving connector
  or a previous snapshot leaves them.

Nothing is decoded, dropped or de-duplicated here; parsing happens in :mod:`staylens.operators.records`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# The columns of a topic read, in order.
TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

TOPIC_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


@dataclass(frozen=True)
class TopicSource:
    """Where a topic comes from: a Kafka topic (``servers`` and ``topic``) or a parquet dump (``path``)."""

    topic: str | None = None
    servers: str | None = None
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (self.path is None) == (self.servers is None):
            raise ValueError("give either Kafka servers and a topic, or the path of a topic dump")
        if self.servers is not None and not self.topic:
            raise ValueError("a Kafka source needs a topic name")


def scan_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Read a whole topic as one batch, earliest to latest offset, all partitions."""
    if source.path is not None:
        return spark.read.schema(TOPIC_SCHEMA).parquet(source.path).select(*TOPIC_COLUMNS)
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", source.servers)
        .option("subscribe", source.topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
    )
    for k, v in source.options.items():
        reader = reader.option(k, v)
    return reader.load().select(*TOPIC_COLUMNS)


def stream_topic(
    spark: SparkSession, source: TopicSource, max_per_trigger: int | None = None
) -> DataFrame:
    """Read a topic as a stream from the earliest offset.

    For Kafka, ``max_per_trigger`` caps offsets per micro-batch (``maxOffsetsPerTrigger``); for a
    dump folder it caps files per micro-batch (``maxFilesPerTrigger``). Either way every message is
    processed; the cap only sets the batch size.
    """
    if source.path is not None:
        reader = spark.readStream.schema(TOPIC_SCHEMA)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        return reader.parquet(source.path).select(*TOPIC_COLUMNS)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", source.servers)
        .option("subscribe", source.topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
    for k, v in source.options.items():
        reader = reader.option(k, v)
    return reader.load().select(*TOPIC_COLUMNS)
