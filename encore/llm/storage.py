"""Tables that a job writes for itself between two of its steps."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

from encore.session import job_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to shared storage and read again.

    The rows are computed once however often they are read, survive a lost
    executor, and have a known size, so that Spark itself can choose between
    a broadcast and a shuffle for a later join. Zstandard keeps texts small.
    """
    spark = df.sparkSession
    folder = job_folder(spark, name)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address and the folder's path in it."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[len("file:") :]
    return fs.FileSystem.from_uri(folder)
