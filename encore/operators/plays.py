"""Cleaning, validating, auditing and aggregating the play log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.plays import (
    has_missing_required,
    is_nonpositive,
    is_valid_play,
    null_cells,
)


# Rows of the log that a task compares and adds up, about.
TASK_ROWS = 500_000


def log_parts(events: DataFrame) -> int | None:
    """Tasks that a log needs, or None if the session's number of shuffle partitions will do."""
    parts = -(-events.count() // TASK_ROWS)
    return parts if parts > int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def distinct_rows(events: DataFrame) -> DataFrame:
    """Rows unequal in at least one column; nulls compare equal.

    The aggregate runs partially on the map side, and its shuffle hashes every
    column, so even a heavily repeated listener-song pair spreads over tasks.
    """
    return events.dropDuplicates()


def valid_plays(events: DataFrame, parts: int | None = None) -> DataFrame:
    """Distinct rows that the model can use, compared in ``parts`` tasks if given.

    The row filter runs before the distinct, so invalid rows never reach the
    shuffle. Filtering commutes with a distinct over all columns.
    """
    valid = events.where(is_valid_play())
    return distinct_rows(valid.repartition(parts, *valid.columns) if parts else valid)


def aggregate_interactions(plays: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per (user_id, song_id): summed plays and latest play time, from ``parts`` tasks if given."""
    if parts:
        plays = plays.select("user_id", "song_id", "play_count", "last_played").repartition(parts, "user_id", "song_id")
    return plays.groupBy("user_id", "song_id").agg(
        F.sum("play_count").cast("bigint").alias("play_count"),
        F.max("last_played").alias("last_played"),
    )


def interactions_from_events(events: DataFrame) -> DataFrame:
    """The interactions of a log of any length; a task's memory doesn't grow with it."""
    parts = log_parts(events)
    return aggregate_interactions(valid_plays(events, parts), parts)


def validation_report(events: DataFrame) -> DataFrame:
    """One row judging the typed play log as a whole input.

    Every row counts, copies included. ``reason`` names the first failing
    check in the order missing value, then count not positive.
    """
    counts = events.agg(
        F.count_if(has_missing_required()).cast("bigint").alias("null_required_rows"),
        F.count_if(is_nonpositive()).cast("bigint").alias("nonpositive_rows"),
    )
    return counts.select(
        ((F.col("null_required_rows") == 0) & (F.col("nonpositive_rows") == 0)).alias("passed"),
        F.when(F.col("null_required_rows") > 0, F.lit("missing_value"))
        .when(F.col("nonpositive_rows") > 0, F.lit("not_positive"))
        .alias("reason"),
        "null_required_rows",
        "nonpositive_rows",
    )


def repeated_pairs(events: DataFrame) -> DataFrame:
    """(user_id, song_id) pairs on two or more distinct rows, with that number."""
    return (
        distinct_rows(events)
        .groupBy("user_id", "song_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def quality_audit(events: DataFrame) -> DataFrame:
    """Raw, distinct and duplicate row counts, repeated-pair rows, null cells.

    One chain of aggregates: distinct rows keep their number of copies and
    null cells, pairs sum those, and a final one-row aggregate adds them up.
    Each step aggregates partially before its shuffle.
    """
    columns = events.columns
    rows = events.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "nulls", null_cells(columns)
    )
    per_pair = rows.groupBy("user_id", "song_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("copies").alias("copies"),
        F.sum(F.col("copies") * F.col("nulls")).alias("nulls"),
    )
    totals = per_pair.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("clean_rows"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("rows_in_repeated_pairs"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("missing_values"),
    )
    return totals.select(
        "raw_rows",
        "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("exact_duplicates_removed"),
        "rows_in_repeated_pairs",
        "missing_values",
    )
