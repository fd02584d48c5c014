"""Profiles of the cleaned play log: rankings, matrix shape and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.joins import with_known_size
from encore.operators.ranking import global_rank


def song_totals(interactions: DataFrame) -> DataFrame:
    """Per song: total plays, sum of squared per-listener plays, listeners."""
    return interactions.groupBy("song_id").agg(
        F.sum("play_count").cast("bigint").alias("play_count"),
        F.sum(F.col("play_count") * F.col("play_count")).cast("bigint").alias("sq"),
        F.count(F.lit(1)).alias("listeners"),
    )


def song_popularity(interactions: DataFrame) -> DataFrame:
    """Every played song with its total plays, ranked 1.. by plays then id."""
    totals = interactions.groupBy("song_id").agg(
        F.sum("play_count").cast("bigint").alias("play_count")
    )
    return global_rank(totals, [F.col("play_count").desc(), F.col("song_id").asc()])


def user_volume(interactions: DataFrame) -> DataFrame:
    """Every listener with its total plays, ranked 1.. by plays then id."""
    totals = interactions.groupBy("user_id").agg(
        F.sum("play_count").cast("bigint").alias("play_count")
    )
    return global_rank(totals, [F.col("play_count").desc(), F.col("user_id").asc()])


def matrix_profile(interactions: DataFrame) -> DataFrame:
    """Users, songs, non-zero cells, shape, total plays and density, in one row."""
    stats = interactions.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("song_id").alias("songs"),
        F.count(F.lit(1)).alias("unique_pairs"),
        F.coalesce(F.sum("play_count"), F.lit(0)).cast("bigint").alias("total_plays"),
    )
    cells = F.col("users").cast("double") * F.col("songs").cast("double")
    return stats.select(
        F.col("users").cast("bigint"),
        F.col("songs").cast("bigint"),
        F.col("unique_pairs").cast("bigint"),
        "total_plays",
        F.array(F.col("users").cast("bigint"), F.col("songs").cast("bigint")).alias("matrix_shape"),
        F.coalesce(F.try_divide(F.col("unique_pairs").cast("double"), cells), F.lit(0.0)).alias(
            "matrix_density"
        ),
    )


def distinct_users(interactions: DataFrame) -> DataFrame:
    """Known listeners with their 1-based position in ascending id order."""
    users = interactions.select("user_id").distinct()
    return global_rank(users, [F.col("user_id").asc()], "position")


def song_index(interactions: DataFrame) -> DataFrame:
    """Dense 0-based index of played songs in ascending numeric id order."""
    songs = interactions.select("song_id").distinct()
    ranked = global_rank(songs, [F.col("song_id").asc()], "song_idx")
    return ranked.select("song_id", (F.col("song_idx") - 1).alias("song_idx"))


def user_item_rows(interactions: DataFrame) -> DataFrame:
    """Sparse matrix rows: per listener a map song -> plays, ascending song id."""
    return interactions.groupBy("user_id").agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct("song_id", "play_count")))
        ).alias("plays"),
        F.count(F.lit(1)).alias("n_songs"),
        F.sum("play_count").cast("bigint").alias("total_plays"),
    )


def user_item_wide(interactions: DataFrame, song_ids: list[int]) -> DataFrame:
    """Dense zero-filled matrix: one column per song id given, users ascending."""
    wide = (
        interactions.groupBy("user_id")
        .pivot("song_id", song_ids)
        .agg(F.first("play_count"))
        .na.fill(0)
    )
    return wide.orderBy("user_id")


def play_count_stats(plays: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of play_count."""
    quartiles = F.percentile(F.col("play_count"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = plays.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("play_count").alias("mean"),
        F.stddev_samp("play_count").alias("stddev"),
        F.min("play_count").alias("min_play_count"),
        quartiles.alias("q"),
        F.max("play_count").alias("max_play_count"),
    )
    return stats.select(
        F.col("n").cast("bigint"),
        "mean",
        "stddev",
        F.col("min_play_count").cast("bigint"),
        F.col("q")[0].cast("double").alias("p25"),
        F.col("q")[1].cast("double").alias("p50"),
        F.col("q")[2].cast("double").alias("p75"),
        F.col("max_play_count").cast("bigint"),
    )


def play_count_histogram(plays: DataFrame) -> DataFrame:
    return plays.groupBy("play_count").agg(F.count(F.lit(1)).alias("records"))


def top_songs(interactions: DataFrame, songs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most played songs with their catalogue titles."""
    totals = interactions.groupBy("song_id").agg(
        F.sum("play_count").cast("bigint").alias("play_count")
    )
    top = totals.orderBy(F.col("play_count").desc(), F.col("song_id").asc()).limit(n)
    top = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("play_count").desc(), F.col("song_id").asc())),
    )
    titles = songs.select("song_id", "title").join(
        F.broadcast(top.select("song_id")), "song_id", "left_semi"
    )
    return top.join(titles, "song_id", "left").select(
        F.col("rank").cast("int"), "song_id", "play_count", "title"
    )


def top_users(interactions: DataFrame, n: int = 5) -> DataFrame:
    totals = interactions.groupBy("user_id").agg(
        F.sum("play_count").cast("bigint").alias("play_count")
    )
    top = totals.orderBy(F.col("play_count").desc(), F.col("user_id").asc()).limit(n)
    order = Window.orderBy(F.col("play_count").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "user_id", "play_count")


def daily_volume(plays: DataFrame) -> DataFrame:
    day = F.to_date("last_played").alias("play_date")
    return plays.groupBy(day).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("play_count").cast("bigint").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song_id").alias("songs"),
    )


MICROS_PER_DAY = 86_400_000_000


def arrival_lag(events: DataFrame) -> DataFrame:
    """Rows per whole day between play and arrival, with their share."""
    lag = F.floor(
        F.timestamp_diff("MICROSECOND", F.col("last_played"), F.col("ingested_at"))
        / F.lit(MICROS_PER_DAY)
    ).cast("bigint")
    counts = (
        events.where(F.col("last_played").isNotNull())
        .groupBy(lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    # One row per distinct lag, so the grand total is a small window.
    total = F.sum("records").over(Window.partitionBy())
    return counts.select("lag_days", "records", (F.col("records") / total).alias("share"))


def artist_popularity(interactions: DataFrame, songs: DataFrame) -> DataFrame:
    """Artists ranked by plays of their catalogue songs, with listeners and songs."""
    cells = with_known_size(interactions.select("user_id", "song_id", "play_count"), "cells")
    plays = cells.groupBy("song_id").agg(F.sum("play_count").alias("play_count"))
    totals = plays.join(songs.select("song_id", "artist_id", "artist_name"), "song_id").groupBy("artist_id").agg(
        F.max("artist_name").alias("artist_name"),
        F.sum("play_count").cast("bigint").alias("plays"),
        F.count_distinct("song_id").alias("songs_played"),
    )
    # Only this count needs each listener of each song, and no other value moves with them.
    reached = cells.join(songs.select("song_id", "artist_id"), "song_id").select("artist_id", "user_id").distinct()
    listeners = reached.groupBy(F.col("artist_id").alias("its_artist")).agg(F.count("user_id").alias("listeners"))
    totals = totals.join(listeners, F.col("artist_id").eqNullSafe(F.col("its_artist"))).select(
        "artist_id", "artist_name", "plays", "listeners", "songs_played"
    )
    return global_rank(totals, [F.col("plays").desc(), F.col("artist_id").asc()])


def unplayed_songs(interactions: DataFrame, songs: DataFrame) -> DataFrame:
    played = interactions.select("song_id").distinct()
    return songs.join(played, "song_id", "left_anti").select(
        "song_id", "title", "artist_name", "is_available"
    )


def orphan_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Valid plays of songs missing from the catalogue, per song."""
    catalogue = songs.select("song_id")
    orphans = plays.join(catalogue, "song_id", "left_anti")
    return orphans.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("play_count").cast("bigint").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
    )
