"""Jobs that clean, audit and profile the play log.

Each job takes the session and the folder holding the tables and returns a
DataFrame. The SQL constants state the same results over the raw tables and
serve as independent checks of the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import plays as P
from encore.operators import profile as R
from encore.session import job_folder
from encore.sources.tables import read_play_events, read_songs

# Distinct usable plays, the input of every model-side profile.
VALID_PLAYS_SQL = """
valid AS (
  SELECT DISTINCT user_id, song_id, play_count, last_played, data_origin, device, ingested_at
  FROM play_events
  WHERE song_id IS NOT NULL AND play_count IS NOT NULL AND last_played IS NOT NULL
    AND play_count > 0
),
cells AS (
  SELECT user_id, song_id, CAST(SUM(play_count) AS BIGINT) AS play_count,
         MAX(last_played) AS last_played
  FROM valid GROUP BY user_id, song_id
)"""


def _interactions(spark: SparkSession, root: str) -> DataFrame:
    return P.interactions_from_events(read_play_events(spark, root))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return P.valid_plays(read_play_events(spark, root))


BUILD_INTERACTIONS_SQL = f"WITH {VALID_PLAYS_SQL} SELECT * FROM cells"


def build_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate valid plays per listener and song and store the table."""
    path = job_folder(spark, "interactions")
    _interactions(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


VALIDATE_EVENT_TABLE_SQL = """
WITH c AS (
  SELECT
    CAST(COUNT(*) FILTER (WHERE user_id IS NULL OR song_id IS NULL OR play_count IS NULL
                          OR last_played IS NULL) AS BIGINT) AS null_required_rows,
    CAST(COUNT(*) FILTER (WHERE play_count IS NOT NULL AND play_count <= 0) AS BIGINT)
      AS nonpositive_rows
  FROM play_events
)
SELECT null_required_rows = 0 AND nonpositive_rows = 0 AS passed,
       CASE WHEN null_required_rows > 0 THEN 'missing_value'
            WHEN nonpositive_rows > 0 THEN 'not_positive' END AS reason,
       null_required_rows, nonpositive_rows
FROM c"""


def validate_event_table(spark: SparkSession, root: str) -> DataFrame:
    return P.validation_report(read_play_events(spark, root))


QUALITY_AUDIT_SQL = """
WITH d AS (
  SELECT user_id, song_id, play_count, last_played, data_origin, device, ingested_at,
         COUNT(*) AS copies
  FROM play_events GROUP BY ALL
),
p AS (SELECT user_id, song_id, COUNT(*) AS n FROM d GROUP BY ALL)
SELECT CAST((SELECT COUNT(*) FROM play_events) AS BIGINT) AS raw_rows,
       CAST((SELECT COUNT(*) FROM d) AS BIGINT) AS clean_rows,
       CAST((SELECT COUNT(*) FROM play_events) - (SELECT COUNT(*) FROM d) AS BIGINT)
         AS exact_duplicates_removed,
       CAST((SELECT COALESCE(SUM(n), 0) FROM p WHERE n > 1) AS BIGINT) AS rows_in_repeated_pairs,
       CAST((SELECT SUM((user_id IS NULL)::INT + (song_id IS NULL)::INT
                 + (play_count IS NULL)::INT + (last_played IS NULL)::INT
                 + (data_origin IS NULL)::INT + (device IS NULL)::INT
                 + (ingested_at IS NULL)::INT) FROM play_events) AS BIGINT) AS missing_values"""


def quality_audit(spark: SparkSession, root: str) -> DataFrame:
    return P.quality_audit(read_play_events(spark, root))


DROP_EXACT_DUPLICATES_SQL = """
SELECT DISTINCT user_id, song_id, play_count, last_played, data_origin, device, ingested_at
FROM play_events"""


def drop_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return P.distinct_rows(read_play_events(spark, root))


REPEATED_PAIR_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM play_events)
SELECT user_id, song_id, CAST(COUNT(*) AS BIGINT) AS row_count
FROM d GROUP BY user_id, song_id HAVING COUNT(*) > 1"""


def repeated_pair_rows(spark: SparkSession, root: str) -> DataFrame:
    return P.repeated_pairs(read_play_events(spark, root))


SONG_POPULARITY_SQL = f"""
WITH {VALID_PLAYS_SQL},
t AS (SELECT song_id, CAST(SUM(play_count) AS BIGINT) AS play_count FROM cells GROUP BY 1)
SELECT song_id, play_count,
       CAST(ROW_NUMBER() OVER (ORDER BY play_count DESC, song_id) AS BIGINT) AS rank
FROM t"""


def song_popularity(spark: SparkSession, root: str) -> DataFrame:
    return R.song_popularity(_interactions(spark, root))


USER_VOLUME_SQL = f"""
WITH {VALID_PLAYS_SQL},
t AS (SELECT user_id, CAST(SUM(play_count) AS BIGINT) AS play_count FROM cells GROUP BY 1)
SELECT user_id, play_count,
       CAST(ROW_NUMBER() OVER (ORDER BY play_count DESC, user_id) AS BIGINT) AS rank
FROM t"""


def user_volume(spark: SparkSession, root: str) -> DataFrame:
    return R.user_volume(_interactions(spark, root))


MATRIX_PROFILE_SQL = f"""
WITH {VALID_PLAYS_SQL},
s AS (
  SELECT CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users,
         CAST(COUNT(DISTINCT song_id) AS BIGINT) AS songs,
         CAST(COUNT(*) AS BIGINT) AS unique_pairs,
         CAST(COALESCE(SUM(play_count), 0) AS BIGINT) AS total_plays
  FROM cells
)
SELECT users, songs, unique_pairs, total_plays, [users, songs] AS matrix_shape,
       CASE WHEN users * songs = 0 THEN 0.0
            ELSE unique_pairs::DOUBLE / (users::DOUBLE * songs::DOUBLE) END AS matrix_density
FROM s"""


def matrix_profile(spark: SparkSession, root: str) -> DataFrame:
    return R.matrix_profile(_interactions(spark, root))


DISTINCT_USERS_SQL = f"""
WITH {VALID_PLAYS_SQL}
SELECT user_id, CAST(ROW_NUMBER() OVER (ORDER BY user_id) AS BIGINT) AS position
FROM (SELECT DISTINCT user_id FROM cells)"""


def distinct_users(spark: SparkSession, root: str) -> DataFrame:
    return R.distinct_users(_interactions(spark, root))


SONG_INDEX_SQL = f"""
WITH {VALID_PLAYS_SQL}
SELECT song_id, CAST(ROW_NUMBER() OVER (ORDER BY song_id) - 1 AS BIGINT) AS song_idx
FROM (SELECT DISTINCT song_id FROM cells)"""


def song_index(spark: SparkSession, root: str) -> DataFrame:
    return R.song_index(_interactions(spark, root))


USER_ITEM_MATRIX_ROWS_SQL = f"""
WITH {VALID_PLAYS_SQL}
SELECT user_id,
       MAP(LIST(song_id ORDER BY song_id), LIST(play_count ORDER BY song_id)) AS plays,
       CAST(COUNT(*) AS BIGINT) AS n_songs,
       CAST(SUM(play_count) AS BIGINT) AS total_plays
FROM cells GROUP BY user_id"""


def user_item_matrix_rows(spark: SparkSession, root: str) -> DataFrame:
    return R.user_item_rows(_interactions(spark, root))


def user_item_matrix_wide(spark: SparkSession, root: str) -> DataFrame:
    """Dense matrix, one column per played song in ascending id order.

    The column list is the set of played songs, which the catalogue bounds;
    it is the one value this job brings to the driver.
    """
    interactions = _interactions(spark, root)
    ids = [r[0] for r in interactions.select("song_id").distinct().orderBy("song_id").collect()]
    return R.user_item_wide(interactions, ids)


PLAY_COUNT_SUMMARY_STATS_SQL = f"""
WITH {VALID_PLAYS_SQL}
SELECT CAST(COUNT(*) AS BIGINT) AS n, AVG(play_count) AS mean,
       STDDEV_SAMP(play_count) AS stddev,
       CAST(MIN(play_count) AS BIGINT) AS min_play_count,
       QUANTILE_CONT(play_count, 0.25) AS p25, QUANTILE_CONT(play_count, 0.5) AS p50,
       QUANTILE_CONT(play_count, 0.75) AS p75,
       CAST(MAX(play_count) AS BIGINT) AS max_play_count
FROM valid"""


def play_count_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.play_count_stats(_valid(spark, root))


PLAY_COUNT_HISTOGRAM_SQL = f"""
WITH {VALID_PLAYS_SQL}
SELECT play_count, CAST(COUNT(*) AS BIGINT) AS records FROM valid GROUP BY play_count"""


def play_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    return R.play_count_histogram(_valid(spark, root))


TOP5_SONGS_SQL = f"""
WITH {VALID_PLAYS_SQL},
t AS (SELECT song_id, CAST(SUM(play_count) AS BIGINT) AS play_count FROM cells GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY play_count DESC, song_id) AS rank FROM t)
SELECT CAST(rank AS INTEGER) AS rank, r.song_id, play_count, s.title
FROM r LEFT JOIN songs s USING (song_id) WHERE rank <= 5"""


def top5_songs(spark: SparkSession, root: str) -> DataFrame:
    return R.top_songs(_interactions(spark, root), read_songs(spark, root), 5)


TOP5_USERS_SQL = f"""
WITH {VALID_PLAYS_SQL},
t AS (SELECT user_id, CAST(SUM(play_count) AS BIGINT) AS play_count FROM cells GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY play_count DESC, user_id) AS rank FROM t)
SELECT CAST(rank AS INTEGER) AS rank, user_id, play_count FROM r WHERE rank <= 5"""


def top5_users(spark: SparkSession, root: str) -> DataFrame:
    return R.top_users(_interactions(spark, root), 5)


DAILY_PLAY_VOLUME_SQL = f"""
WITH {VALID_PLAYS_SQL}
SELECT CAST(last_played AS DATE) AS play_date, CAST(COUNT(*) AS BIGINT) AS records,
       CAST(SUM(play_count) AS BIGINT) AS plays,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS listeners,
       CAST(COUNT(DISTINCT song_id) AS BIGINT) AS songs
FROM valid GROUP BY 1"""


def daily_play_volume(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_volume(_valid(spark, root))


ARRIVAL_LAG_PROFILE_SQL = """
WITH l AS (
  SELECT CAST(FLOOR(date_diff('microsecond', last_played, ingested_at) / 86400000000.0)
              AS BIGINT) AS lag_days
  FROM play_events WHERE last_played IS NOT NULL
)
SELECT lag_days, CAST(COUNT(*) AS BIGINT) AS records,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM l GROUP BY lag_days"""


def arrival_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    return R.arrival_lag(read_play_events(spark, root))


ARTIST_POPULARITY_SQL = f"""
WITH {VALID_PLAYS_SQL},
a AS (
  SELECT s.artist_id, MAX(s.artist_name) AS artist_name,
         CAST(SUM(c.play_count) AS BIGINT) AS plays,
         CAST(COUNT(DISTINCT c.user_id) AS BIGINT) AS listeners,
         CAST(COUNT(DISTINCT c.song_id) AS BIGINT) AS songs_played
  FROM cells c JOIN songs s USING (song_id) GROUP BY s.artist_id
)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY plays DESC, artist_id) AS BIGINT) AS rank FROM a"""


def artist_popularity(spark: SparkSession, root: str) -> DataFrame:
    return R.artist_popularity(_interactions(spark, root), read_songs(spark, root))


UNPLAYED_CATALOG_SONGS_SQL = f"""
WITH {VALID_PLAYS_SQL}
SELECT song_id, title, artist_name, is_available FROM songs
WHERE song_id NOT IN (SELECT song_id FROM cells)"""


def unplayed_catalog_songs(spark: SparkSession, root: str) -> DataFrame:
    return R.unplayed_songs(_interactions(spark, root), read_songs(spark, root))


ORPHAN_SONG_EVENTS_SQL = f"""
WITH {VALID_PLAYS_SQL}
SELECT song_id, CAST(COUNT(*) AS BIGINT) AS records, CAST(SUM(play_count) AS BIGINT) AS plays,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS listeners
FROM valid WHERE song_id NOT IN (SELECT song_id FROM songs) GROUP BY song_id"""


def orphan_song_events(spark: SparkSession, root: str) -> DataFrame:
    return R.orphan_plays(_valid(spark, root), read_songs(spark, root))


def with_valid_plays(sql_body: str) -> str:
    """Prefix a query over ``valid`` and ``cells`` with their definitions."""
    return f"WITH {VALID_PLAYS_SQL} {sql_body}"


