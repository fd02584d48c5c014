"""Continuous jobs over the play log read as a stream of arriving files.

Each job is a function of the watched folder and a work folder; the work
folder holds the checkpoint and the sink, so calling the job again resumes
where it stopped and a stop at any point loses and repeats nothing. After a
run, ``*_table`` functions read the current result from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.plays import is_nonpositive, is_valid_play
from encore.operators.plays import aggregate_interactions
from encore.sources.tables import PLAY_COLUMNS
from encore.streaming.common import (
    distinct_arrivals,
    event_time,
    play_stream,
    run_until_caught_up,
    totals_writer,
)

HOUR = "1 hour"


def _add_up_valid(spark: SparkSession, source: str, work: str, totals, max_files: int | None) -> None:
    """Store the ``totals`` of each batch's valid plays that were not received before."""
    stream = play_stream(spark, source, max_files).where(is_valid_play())
    writer = stream.writeStream.foreachBatch(totals_writer(f"{work}/updates", totals, f"{work}/received"))
    run_until_caught_up(writer, f"{work}/checkpoint")


# ------------------------------------------------------------ dedupe


def dedupe_events(spark: SparkSession, source: str, work: str, max_files: int | None = None):
    """Append each distinct row once to a clean play table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        distinct_arrivals(batch, batch_id, f"{work}/clean")

    run_until_caught_up(play_stream(spark, source, max_files).writeStream.foreachBatch(write), f"{work}/checkpoint")


def dedupe_events_table(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(f"{work}/clean").select(*PLAY_COLUMNS)


# ------------------------------------------------------------ interactions


def maintain_interactions(
    spark: SparkSession, source: str, work: str, max_files: int | None = None
):
    """Keep per-(listener, song) totals and latest play time; late rows count fully."""
    _add_up_valid(spark, source, work, aggregate_interactions, max_files)


def interactions_table(spark: SparkSession, work: str) -> DataFrame:
    return aggregate_interactions(spark.read.parquet(f"{work}/updates"))


# ------------------------------------------------------------ song popularity


def _pair_plays(plays: DataFrame) -> DataFrame:
    return plays.groupBy("song_id", "user_id").agg(F.sum("play_count").cast("bigint").alias("play_count"))


def maintain_song_popularity(
    spark: SparkSession, source: str, work: str, max_files: int | None = None
):
    """Running plays per (song, listener); song totals and listener counts follow."""
    _add_up_valid(spark, source, work, _pair_plays, max_files)


def song_popularity_table(spark: SparkSession, work: str) -> DataFrame:
    pairs = _pair_plays(spark.read.parquet(f"{work}/updates"))
    return pairs.groupBy("song_id").agg(
        F.sum("play_count").cast("bigint").alias("play_count"),
        F.count(F.lit(1)).alias("listeners"),
    )


# ------------------------------------------------------------ hourly plays


def _hours_of_listeners(plays: DataFrame) -> DataFrame:
    hours = plays.withColumn("hour", F.date_trunc("hour", F.col("last_played")))
    return hours.groupBy("hour", "user_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("play_count").cast("bigint").alias("plays"),
    )


def maintain_hourly_plays(
    spark: SparkSession, source: str, work: str, max_files: int | None = None
):
    """Plays per hour of play time, with no row dropped for lateness.

    Totals are kept per (hour, listener), which yields exact listener counts.
    """
    _add_up_valid(spark, source, work, _hours_of_listeners, max_files)


def hourly_plays_table(spark: SparkSession, work: str) -> DataFrame:
    rows = spark.read.parquet(f"{work}/updates").groupBy("hour", "user_id").agg(
        F.sum("records").alias("records"), F.sum("plays").alias("plays")
    )
    return rows.groupBy("hour").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("plays").cast("bigint").alias("plays"),
        F.count(F.lit(1)).alias("listeners"),
    ).select(
        F.col("hour").cast("timestamp_ntz").alias("window_start"),
        (F.col("hour").cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "records",
        "plays",
        "listeners",
    )


# ------------------------------------------------------------ watermark windows


def hourly_plays_with_watermark(
    spark: SparkSession,
    source: str,
    work: str,
    lateness: str = "6 hours",
    max_files: int | None = None,
):
    """Hourly plays finalised once the watermark on play time passes them.

    Rows whose play time is older than the watermark when they arrive are
    dropped; each hour is written once, when it can no longer change.
    """
    # One watermark, on play time, serves both the copy check and the windows.
    windows = (
        play_stream(spark, source, max_files)
        .where(is_valid_play())
        .withColumn("played", event_time("last_played"))
        .withWatermark("played", lateness)
        .dropDuplicates([*PLAY_COLUMNS, "played"])
        .groupBy(F.window("played", HOUR))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("play_count").cast("bigint").alias("plays"),
            F.approx_count_distinct("user_id").alias("approx_listeners"),
        )
        .select(
            F.col("window.start").cast("timestamp_ntz").alias("window_start"),
            F.col("window.end").cast("timestamp_ntz").alias("window_end"),
            "records",
            "plays",
            "approx_listeners",
        )
    )
    writer = windows.writeStream.format("parquet").outputMode("append").option(
        "path", f"{work}/windows"
    )
    run_until_caught_up(writer, f"{work}/checkpoint")


def watermark_windows_table(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(f"{work}/windows")


# ------------------------------------------------------------ quality counters


def monitor_quality(
    spark: SparkSession,
    source: str,
    work: str,
    late_after_hours: int = 24,
    max_files: int | None = None,
):
    """Per arrival hour: rows, nulls, non-positive counts, exact copies, late rows.

    Rows are counted per distinct row and arrival hour, read off the stored
    time in whatever time zone the session has. No row is dropped for lateness.
    """
    late = F.timestamp_diff("MICROSECOND", F.col("last_played"), F.col("ingested_at")) > F.lit(
        late_after_hours * 3_600_000_000
    )

    def copies(plays: DataFrame) -> DataFrame:
        hours = plays.withColumn("window_start", F.date_trunc("hour", "ingested_at").cast("timestamp_ntz"))
        rows = hours.groupBy("window_start", *PLAY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        return rows.withColumn("is_late", F.when(F.col("last_played").isNotNull(), late).otherwise(False))

    writer = play_stream(spark, source, max_files).writeStream.foreachBatch(totals_writer(f"{work}/updates", copies))
    run_until_caught_up(writer, f"{work}/checkpoint")


def _null_required():
    return F.col("song_id").isNull() | F.col("play_count").isNull() | F.col("last_played").isNull()


def quality_table(spark: SparkSession, work: str) -> DataFrame:
    log = spark.read.parquet(f"{work}/updates")
    rows = log.groupBy("window_start", *PLAY_COLUMNS, "is_late").agg(F.sum("copies").alias("copies"))
    copies = F.col("copies")
    return rows.groupBy("window_start").agg(
        F.sum(copies).cast("bigint").alias("total_rows"),
        F.sum(F.when(_null_required(), copies).otherwise(0)).cast("bigint").alias(
            "null_required"
        ),
        F.sum(F.when(is_nonpositive(), copies).otherwise(0)).cast("bigint").alias("nonpositive"),
        (F.sum(copies) - F.count(F.lit(1))).cast("bigint").alias("exact_copies"),
        F.sum(F.when(F.col("is_late"), copies).otherwise(0)).cast("bigint").alias("late"),
    )
