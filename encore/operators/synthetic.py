"""A reproducible cohort of invented listeners whose tastes follow a play log.

The log's most played songs are dealt in turn to taste groups. Each invented
listener belongs to one group and plays all its songs, the group's favourite
most. Listeners of the last group also know the first group's favourite, so the
groups are connected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUPS = 3
GROUP_SONGS = 6
FAVOURITE_PLAYS = 9
BRIDGE_PLAYS = 2
FIRST_DAY = "2023-10-04"
DAYS = 11


def taste_groups(interactions: DataFrame) -> DataFrame:
    """``song_id``, ``taste`` and ``place`` (0: most played) of the top songs."""
    totals = interactions.groupBy("song_id").agg(F.sum("play_count").alias("plays"))
    top = totals.orderBy(F.col("plays").desc(), "song_id").limit(GROUPS * GROUP_SONGS)
    # The window holds the few top songs only.
    turn = F.row_number().over(Window.orderBy(F.col("plays").desc(), "song_id")) - 1
    return top.select("song_id", (turn % GROUPS).alias("taste"), F.floor(turn / GROUPS).alias("place"))


def free_user_ids(events: DataFrame, count: int) -> DataFrame:
    """The ``count`` smallest positive ids that the log doesn't hold, with their ``taste``."""
    taken = events.select("user_id").distinct()
    highest = taken.count() + count
    free = events.sparkSession.range(1, highest + 1).join(taken, F.col("id") == F.col("user_id"), "left_anti")
    chosen = free.orderBy("id").limit(count)
    return chosen.select(
        F.col("id").alias("user_id"), ((F.row_number().over(Window.orderBy("id")) - 1) % GROUPS).alias("taste")
    )


def _drawn(seed: int, purpose: str, choices: int) -> Column:
    """0 up to ``choices`` - 1, the same for the same seed, listener and song."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), "user_id", "song_id"), F.lit(choices)).cast("int")


def synthetic_cohort(events: DataFrame, interactions: DataFrame, n_users: int = 10, seed: int = 42) -> DataFrame:
    """Rows user_id, song_id, play_count, last_played of the cohort."""
    songs = taste_groups(interactions)
    users = free_user_ids(events, n_users)
    own = users.join(songs, "taste").select(
        "user_id",
        "song_id",
        (F.lit(FAVOURITE_PLAYS - 1) - F.col("place") + _drawn(seed, "plays", 3)).alias("play_count"),
    )
    favourite = songs.where("taste = 0 and place = 0").select(F.lit(GROUPS - 1).alias("taste"), "song_id")
    bridges = users.join(favourite, "taste").select("user_id", "song_id", F.lit(BRIDGE_PLAYS).alias("play_count"))
    day = F.date_add(F.lit(FIRST_DAY).cast("date"), _drawn(seed, "day", DAYS))
    return own.unionByName(bridges).select(
        "user_id", "song_id", F.col("play_count").cast("bigint"), day.cast("timestamp_ntz").alias("last_played")
    )


def union_with_origin(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """All play-log rows tagged 'original' together with the cohort tagged 'synthetic'."""
    cols = ["user_id", "song_id", "play_count", "last_played"]
    original = events.select(*cols, F.lit("original").alias("data_origin"))
    synthetic = cohort.select(*cols, F.lit("synthetic").alias("data_origin"))
    return original.unionByName(synthetic)
