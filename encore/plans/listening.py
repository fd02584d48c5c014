"""Jobs over the player's own log: what follows a song, and lists by how fully songs were heard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.joins import with_known_size
from encore.operators.ranking import global_rank
from encore.operators.recommend import check_k
from encore.plans.model import ItemModel
from encore.plans.profiling import VALID_PLAYS_SQL
from encore.plans.recommending import recommend_sql
from encore.sources.tables import read_playbacks, read_songs

# Consecutive playbacks that one task looks at together.
BLOCK_ROWS = 100_000

SESSION_NEXT_SONGS_SQL = """
WITH ordered AS (
  SELECT song_id, LEAD(song_id) OVER s AS next_song_id, LEAD(coalesce(skipped, false)) OVER s AS next_skipped
  FROM playbacks WINDOW s AS (PARTITION BY user_id, session_id ORDER BY started_at, playback_id)
),
steps AS (
  SELECT song_id, next_song_id, COUNT(*) AS steps FROM ordered
  WHERE next_song_id <> song_id AND NOT next_skipped GROUP BY song_id, next_song_id
)
SELECT * FROM (
  SELECT song_id, CAST(ROW_NUMBER() OVER (PARTITION BY song_id ORDER BY steps DESC, next_song_id) AS INTEGER) AS rank,
         next_song_id, steps, CAST(steps / SUM(steps) OVER (PARTITION BY song_id) AS DOUBLE) AS share
  FROM steps
) WHERE rank <= 5"""


def session_steps(playbacks: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``song_id`` and ``next_song_id`` of every step to another song that wasn't skipped.

    Sessions can be of any length. All playbacks are put in one order and cut
    into blocks; the first row of each block also ends the block before it.
    """
    rows = playbacks.select("user_id", "session_id", "started_at", "playback_id", "song_id", "skipped")
    ordered = global_rank(rows, [F.col(name) for name in ("user_id", "session_id", "started_at", "playback_id")])
    block = F.floor(F.col("rank") / block_rows)
    blocks = F.when(F.col("rank") % block_rows == 0, F.array(block - 1, block)).otherwise(F.array(block))
    following = F.lead(F.struct("user_id", "session_id", "song_id", "skipped"))
    steps = ordered.withColumn("block", F.explode(blocks)).withColumn(
        "next", following.over(Window.partitionBy("block").orderBy("rank"))
    )
    same_session = (F.col("next.user_id") == F.col("user_id")) & (F.col("next.session_id") == F.col("session_id"))
    counted = (F.col("next.song_id") != F.col("song_id")) & ~F.coalesce(F.col("next.skipped"), F.lit(False))
    return steps.where(same_session & counted).select("song_id", F.col("next.song_id").alias("next_song_id"))


def session_next_songs(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The songs that listeners most often go on to from each song within a session."""
    check_k(k)
    steps = session_steps(read_playbacks(spark, root)).groupBy("song_id", "next_song_id").agg(F.count("*").alias("steps"))
    steps = with_known_size(steps, "steps")
    totals = steps.groupBy("song_id").agg(F.sum("steps").alias("total"))
    best = Window.partitionBy("song_id").orderBy(F.col("steps").desc(), "next_song_id")
    ranked = steps.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    return ranked.join(totals, "song_id").select(
        "song_id", "rank", "next_song_id", "steps", (F.col("steps") / F.col("total")).alias("share")
    )


COMPLETION_WEIGHTED_RECOMMENDATIONS_SQL = recommend_sql(4, 5, False).replace(
    VALID_PLAYS_SQL,
    """heard AS (
  SELECT p.user_id, p.song_id,
         CASE WHEN s.duration_ms > 0 THEN greatest(0, least(100, floor(100 * p.ms_played / s.duration_ms)))
              WHEN p.skipped THEN 0 ELSE 100 END AS percent
  FROM playbacks p LEFT JOIN songs s USING (song_id)
),
cells AS (
  SELECT user_id, song_id, CAST(SUM(percent) AS BIGINT) AS play_count
  FROM heard GROUP BY user_id, song_id HAVING SUM(percent) > 0
)""",
)


def heard_percentages(playbacks: DataFrame, songs: DataFrame) -> DataFrame:
    """Percent of a song that each listener heard, summed over playbacks, as ``play_count``.

    A song of unknown length counts as heard in full unless it was skipped.
    Songs that a listener never heard a whole percent of are left out.
    """
    lengths = songs.where("duration_ms > 0").select("song_id", "duration_ms")
    part = F.floor(F.lit(100) * F.col("ms_played") / F.col("duration_ms"))
    unknown = F.when(F.col("skipped"), 0).otherwise(100)
    percent = F.when(F.col("duration_ms").isNull(), unknown).otherwise(F.greatest(F.lit(0), F.least(F.lit(100), part)))
    heard = playbacks.join(lengths, "song_id", "left").groupBy("user_id", "song_id")
    return heard.agg(F.sum(percent).cast("bigint").alias("play_count")).where("play_count > 0")


def completion_weighted_recommendations(
    spark: SparkSession, root: str, n_neighbors: int = 5, k: int = 5, score_policy: str = "simple"
) -> DataFrame:
    """Lists for every listener from how fully they heard their songs, as a stored table."""
    heard = heard_percentages(read_playbacks(spark, root), read_songs(spark, root))
    lists = ItemModel(n_neighbors, score_policy=score_policy).fit_interactions(heard).recommend_all(k)
    return with_known_size(lists, "completion-weighted-lists")
