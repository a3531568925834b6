"""Writers for reports and tables, and the shared folder for checkpoints and staging."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.bookings import DEFAULT_SEPARATOR


def csv_write_options(sep: str = DEFAULT_SEPARATOR) -> dict[str, str]:
    """Writer options for ``;``-separated reports with a header line in every file."""
    return {
        "sep": sep,
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
    }


def write_report_csv(df: DataFrame, path: str, sep: str = DEFAULT_SEPARATOR) -> None:
    """Write a report as separated text with a header line; fails without writing if ``path`` exists."""
    df.write.mode("errorifexists").options(**csv_write_options(sep)).csv(path)


def read_report_csv(spark: SparkSession, path: str, sep: str = DEFAULT_SEPARATOR) -> DataFrame:
    """Read a written report back, every column as text."""
    return spark.read.options(**csv_write_options(sep), inferSchema="false", multiLine="true").csv(path)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write a table as parquet, optionally partitioned by columns.

    A partitioned write first rebalances rows by the partition columns, so each task writes few
    partition folders instead of one small file into each, and adaptive execution splits a
    partition value that holds a large share of the rows over several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store the path names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints and staged tables go there so that every executor, and a restarted job, can read
    them. It is an error for it to be unset: a machine-local folder does not survive the loss of
    an executor on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        conf_dir = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
            "spark.checkpoint.dir", None
        )
        if not conf_dir:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        sc.setCheckpointDir(conf_dir)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder for one run."""
    return f"{shared_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
