"""Hotel-stay analytics on Spark.

The library turns three raw inputs -- booking CSV files partitioned by year, a hotel topic and a
weather topic -- into typed tables, a daily weather table, marked stays and a per-hotel stay report.
Every step is a DataFrame transformation built from Spark's own column expressions, so a whole job
is one lazy plan that Catalyst optimises and adaptive execution re-plans at run time.

Sub-packages:

* ``functions``  -- column expressions: decoding, splitting, lenient numbers and dates, stay classes.
* ``sources``    -- readers and writers: CSV folders, message topics (Kafka or parquet dumps), tables.
* ``operators``  -- DataFrame -> DataFrame steps: parsing, latest-per-key, marking, counting, audits.
* ``plans``      -- jobs over a folder of input tables, and the end-to-end report run.
* ``streaming``  -- Structured Streaming versions of the table builders and the report.
"""

__version__ = "0.1.0"
