"""Landed CSV lines read as a stream, loaded file by file exactly once.

Each micro-batch runs the batch loader with the micro-batch number as its
batch name: a batch retried after a failure rewrites its own folders, files
committed by earlier batches are skipped, and a file that lands again later
is not loaded twice. A landed file may be spread over several micro-batches: it
is judged again, as a whole, whenever more of its lines arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.plans.ingesting import committed, ingest_batch
from encore.streaming.common import landing_stream, run_until_caught_up


def ingest_landing_stream(
    spark: SparkSession, source: str, target: str, max_files: int | None = None
) -> None:
    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, target, f"s{batch_id:012d}")

    writer = landing_stream(spark, source, max_files).writeStream.foreachBatch(load)
    run_until_caught_up(writer, f"{target}/checkpoint")


def landed_plays(spark: SparkSession, target: str) -> DataFrame:
    return committed(spark, target, "plays")
