"""Readers and writers: booking CSV folders, message topics, parquet tables and report files."""

from staylens.sources.bookings import BOOKING_COLUMNS, scan_delimited, scan_year_slice, year_slice
from staylens.sources.sinks import (
    new_work_dir,
    read_report_csv,
    shared_checkpoint_dir,
    write_report_csv,
    write_table,
)
from staylens.sources.topics import TOPIC_COLUMNS, TopicSource, scan_topic, stream_topic

__all__ = [
    "BOOKING_COLUMNS",
    "TOPIC_COLUMNS",
    "TopicSource",
    "new_work_dir",
    "read_report_csv",
    "scan_delimited",
    "scan_topic",
    "scan_year_slice",
    "shared_checkpoint_dir",
    "stream_topic",
    "write_report_csv",
    "write_table",
    "year_slice",
]
