"""Jobs of the item-based recommender: similarity, neighbours, lists, serving.

Every job reads the play log from the folder it is given, fits what it needs
and returns a DataFrame. The SQL builders state the same results in DuckDB
SQL as a brute-force check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import recommend as REC
from encore.operators import similarity as SIM
from encore.operators.joins import with_known_size
from encore.operators.plays import interactions_from_events
from encore.operators.profile import song_popularity
from encore.plans.model import FittedItemModel, ItemModel
from encore.plans.profiling import VALID_PLAYS_SQL
from encore.session import job_folder
from encore.sources.tables import read_play_events, read_requests, read_songs

DEFAULT_N = 5
DEFAULT_K = 5

# Sample user of the interactive form: the automated account.
DEFAULT_FORM_USER = 9000000001


def _interactions(spark: SparkSession, root: str) -> DataFrame:
    return interactions_from_events(read_play_events(spark, root))


def _fit(spark: SparkSession, root: str, n_neighbors: int = DEFAULT_N, score_policy="simple"):
    return ItemModel(n_neighbors, "l2", score_policy).fit(read_play_events(spark, root))


# ---------------------------------------------------------------- similarity


def similarity_sql(m: int) -> str:
    """CTEs ``sq``, ``pairs``, ``sims`` and ``nbrs`` (top m) over ``cells``."""
    return f"""
sq AS (SELECT song_id, SUM(play_count * play_count) AS sq FROM cells GROUP BY song_id),
pairs AS (
  SELECT a.song_id, b.song_id AS other_song_id, SUM(a.play_count * b.play_count) AS dot,
         COUNT(*) AS shared_listeners
  FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.song_id <> b.song_id
  GROUP BY a.song_id, b.song_id
),
sims AS (
  SELECT p.song_id, p.other_song_id,
         p.dot::DOUBLE / sqrt(s1.sq::DOUBLE * s2.sq::DOUBLE) AS similarity,
         CAST(p.shared_listeners AS BIGINT) AS shared_listeners
  FROM pairs p JOIN sq s1 ON s1.song_id = p.song_id JOIN sq s2 ON s2.song_id = p.other_song_id
),
nbrs AS (
  SELECT * FROM (
    SELECT song_id, other_song_id AS neighbor_id, similarity,
           CAST(ROW_NUMBER() OVER (PARTITION BY song_id
                ORDER BY round(similarity, 12) DESC, other_song_id) AS INTEGER) AS rank
    FROM sims WHERE similarity > 0
  ) WHERE rank <= {m}
)"""


NORMALIZE_SONG_VECTORS_SQL = f"""
WITH {VALID_PLAYS_SQL},
n AS (SELECT song_id, sqrt(SUM(play_count * play_count)::DOUBLE) AS scale FROM cells GROUP BY 1)
SELECT c.song_id, c.user_id, c.play_count::DOUBLE / n.scale AS weight
FROM cells c JOIN n USING (song_id)"""


def normalize_song_vectors(spark: SparkSession, root: str, norm: str = "l2") -> DataFrame:
    return SIM.normalize_vectors(_interactions(spark, root), norm)


SONG_COSINE_PAIRS_SQL = f"""
WITH {VALID_PLAYS_SQL}, {similarity_sql(0)}
SELECT song_id, other_song_id, similarity, shared_listeners FROM sims"""


def song_cosine_pairs(spark: SparkSession, root: str) -> DataFrame:
    return SIM.cosine_pairs(_interactions(spark, root)).select(
        "song_id", "other_song_id", "similarity", "shared_listeners"
    )


SONG_NEIGHBORS_SQL = f"""
WITH {VALID_PLAYS_SQL}, {similarity_sql(SIM.usable_neighbors(DEFAULT_N))}
SELECT song_id, neighbor_id, rank, similarity FROM nbrs"""


def song_neighbors(spark: SparkSession, root: str, n_neighbors: int = DEFAULT_N) -> DataFrame:
    return SIM.song_neighbors(_interactions(spark, root), n_neighbors)


NEIGHBORS_WITH_CATALOG_SQL = f"""
WITH {VALID_PLAYS_SQL}, {similarity_sql(SIM.usable_neighbors(DEFAULT_N))}
SELECT n.song_id, a.title, a.artist_name, n.neighbor_id, b.title AS neighbor_title,
       b.artist_name AS neighbor_artist, n.rank, n.similarity
FROM nbrs n LEFT JOIN songs a ON a.song_id = n.song_id
LEFT JOIN songs b ON b.song_id = n.neighbor_id"""


def neighbors_with_catalog(spark: SparkSession, root: str) -> DataFrame:
    neighbors = SIM.song_neighbors(_interactions(spark, root), DEFAULT_N)
    songs = read_songs(spark, root).select("song_id", "title", "artist_name")
    left = songs.select("song_id", "title", "artist_name")
    right = songs.select(
        F.col("song_id").alias("neighbor_id"),
        F.col("title").alias("neighbor_title"),
        F.col("artist_name").alias("neighbor_artist"),
    )
    return (
        neighbors.join(left, "song_id", "left")
        .join(right, "neighbor_id", "left")
        .select(
            "song_id",
            "title",
            "artist_name",
            "neighbor_id",
            "neighbor_title",
            "neighbor_artist",
            "rank",
            "similarity",
        )
    )


# ---------------------------------------------------------------- model


FIT_ITEM_MODEL_SQL = f"""
WITH {VALID_PLAYS_SQL}, {similarity_sql(SIM.usable_neighbors(DEFAULT_N))}
SELECT CAST({DEFAULT_N} AS INTEGER) AS n_neighbors, 'l2' AS norm, 'simple' AS score_policy,
       CAST((SELECT COUNT(DISTINCT user_id) FROM cells) AS BIGINT) AS users,
       CAST((SELECT COUNT(DISTINCT song_id) FROM cells) AS BIGINT) AS songs,
       CAST((SELECT COUNT(*) FROM cells) AS BIGINT) AS pairs,
       CAST((SELECT COUNT(*) FROM nbrs) AS BIGINT) AS neighbour_rows,
       CAST(least({DEFAULT_N}, (SELECT COUNT(DISTINCT song_id) FROM cells)) AS INTEGER)
         AS effective_neighbors"""


def fit_item_model(
    spark: SparkSession,
    root: str,
    n_neighbors: int = DEFAULT_N,
    norm: str = "l2",
    score_policy: str = "simple",
) -> DataFrame:
    """Fit and store the model; one row describing what was stored."""
    model = ItemModel(n_neighbors, norm, score_policy).fit(read_play_events(spark, root))
    return model.describe()


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Fit, write to a second folder, load from there and recommend from it."""
    fitted = _fit(spark, root)
    copy = job_folder(spark, "model-copy")
    fitted.save(copy)
    loaded = FittedItemModel.load(spark, copy)
    return loaded.recommend_all(DEFAULT_K)


# ---------------------------------------------------------------- candidates


def recommend_sql(m: int, k: int | str, weighted: bool, users_sql: str | None = None) -> str:
    """Brute-force statement of the lists for every known listener."""
    weight = "ln(1 + c.play_count)" if weighted else "1.0"
    return f"""
WITH {VALID_PLAYS_SQL}, {similarity_sql(m)},
cand AS (
  SELECT c.user_id, n.neighbor_id AS song_id, c.song_id AS seed_song_id, n.similarity,
         c.play_count AS seed_plays, n.similarity * {weight} AS term
  FROM cells c JOIN nbrs n ON n.song_id = c.song_id
  WHERE NOT EXISTS (SELECT 1 FROM cells h WHERE h.user_id = c.user_id AND h.song_id = n.neighbor_id)
),
scores AS (
  SELECT user_id, song_id, SUM(term) AS score, CAST(COUNT(*) AS BIGINT) AS seeds
  FROM cand GROUP BY user_id, song_id
),
personal AS (
  SELECT user_id, CAST(rank AS INTEGER) AS rank, song_id, score, 'personalizado' AS origin
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
               ORDER BY round(score, 9) DESC, song_id) AS rank FROM scores)
  WHERE rank <= {k}
),
pop AS (SELECT song_id, SUM(play_count) AS plays FROM cells GROUP BY song_id),
nocand AS (SELECT DISTINCT user_id FROM cells WHERE user_id NOT IN (SELECT user_id FROM scores)),
fallback AS (
  SELECT user_id, CAST(rank AS INTEGER) AS rank, song_id, plays::DOUBLE AS score,
         'popularidade_sem_candidatos' AS origin
  FROM (SELECT u.user_id, p.song_id, p.plays,
               ROW_NUMBER() OVER (PARTITION BY u.user_id ORDER BY p.plays DESC, p.song_id) AS rank
        FROM nocand u CROSS JOIN pop p
        WHERE NOT EXISTS (SELECT 1 FROM cells h WHERE h.user_id = u.user_id
                          AND h.song_id = p.song_id))
  WHERE rank <= {k}
),
lists AS (SELECT * FROM personal UNION ALL SELECT * FROM fallback)
{users_sql or "SELECT user_id, rank, song_id, score, origin FROM lists"}"""


UNSEEN_CANDIDATES_SQL = recommend_sql(4, 5, False, "SELECT user_id, song_id, seed_song_id, similarity, seed_plays FROM cand")
CANDIDATE_SCORES_SIMPLE_SQL = recommend_sql(4, 5, False, "SELECT user_id, song_id, score, seeds FROM scores")
CANDIDATE_SCORES_WEIGHTED_SQL = recommend_sql(4, 5, True, "SELECT user_id, song_id, score, seeds FROM scores")
TOP_K_PERSONALIZED_SQL = recommend_sql(4, 5, False, "SELECT * FROM personal")
FALLBACK_NO_CANDIDATES_SQL = recommend_sql(4, 5, False, "SELECT * FROM fallback")
RECOMMEND_ALL_USERS_SQL = recommend_sql(4, 5, False)
SAMPLE_RECOMMENDATIONS_SQL = recommend_sql(
    4,
    5,
    False,
    "SELECT * FROM lists WHERE user_id IN "
    "(SELECT DISTINCT user_id FROM cells ORDER BY user_id LIMIT 5)",
)
RECOMMENDATIONS_WITH_CATALOG_SQL = recommend_sql(
    4,
    5,
    False,
    "SELECT l.user_id, l.rank, l.song_id, l.score, l.origin, s.title, s.artist_name, "
    "s.is_available FROM lists l LEFT JOIN songs s USING (song_id)",
)


def unseen_candidates(spark: SparkSession, root: str, n_neighbors: int = DEFAULT_N) -> DataFrame:
    interactions = with_known_size(_interactions(spark, root), "interactions")
    neighbors = SIM.song_neighbors(interactions, n_neighbors)
    return REC.unseen_candidates(interactions, neighbors)


def candidate_scores_simple(spark: SparkSession, root: str) -> DataFrame:
    return REC.candidate_scores(unseen_candidates(spark, root), "simple")


def candidate_scores_weighted(spark: SparkSession, root: str) -> DataFrame:
    return REC.candidate_scores(unseen_candidates(spark, root), REC.WEIGHTED_POLICY)


def top_k_personalized(
    spark: SparkSession,
    root: str,
    k: int = DEFAULT_K,
    n_neighbors: int = DEFAULT_N,
    score_policy: str = "simple",
) -> DataFrame:
    REC.check_k(k)
    scores = REC.candidate_scores(unseen_candidates(spark, root, n_neighbors), score_policy)
    return REC.top_k(scores, k)


# ---------------------------------------------------------------- lists


def recommend_all_users(
    spark: SparkSession,
    root: str,
    n_neighbors: int = DEFAULT_N,
    k: int = DEFAULT_K,
    score_policy: str = "simple",
) -> DataFrame:
    """Lists for every known listener, written to a recommendation table."""
    REC.check_k(k)
    lists = _fit(spark, root, n_neighbors, score_policy).recommend_all(k)
    path = job_folder(spark, "recommendations")
    lists.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fallback_no_candidates(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    model = _fit(spark, root)
    lists = model.recommend_all(k)
    return lists.where(F.col("origin") == REC.FALLBACK_NO_CANDIDATES)


FALLBACK_UNKNOWN_USERS_SQL = f"""
WITH {VALID_PLAYS_SQL},
pop AS (SELECT song_id, SUM(play_count) AS plays,
               ROW_NUMBER() OVER (ORDER BY SUM(play_count) DESC, song_id) AS rank
        FROM cells GROUP BY song_id),
u AS (SELECT DISTINCT user_id FROM rec_requests
      WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM cells))
SELECT u.user_id, CAST(p.rank AS INTEGER) AS rank, p.song_id, p.plays::DOUBLE AS score,
       'popularidade_usuario_desconhecido' AS origin
FROM u CROSS JOIN pop p WHERE p.rank <= 5"""


def fallback_unknown_users(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    interactions = _interactions(spark, root)
    requests = read_requests(spark, root).where(F.col("user_id").isNotNull())
    users = requests.select("user_id").distinct().join(
        interactions.select("user_id").distinct(), "user_id", "left_anti"
    )
    return REC.fallback_unknown(users, song_popularity(interactions), k)


USER_HISTORY_SQL = f"""
WITH {VALID_PLAYS_SQL}
SELECT user_id, song_id, play_count, last_played FROM cells
WHERE user_id IN (SELECT user_id FROM rec_requests WHERE user_id IS NOT NULL)"""


def user_history(spark: SparkSession, root: str) -> DataFrame:
    interactions = _interactions(spark, root)
    asking = read_requests(spark, root).where(F.col("user_id").isNotNull()).select("user_id")
    return interactions.join(asking.distinct(), "user_id", "left_semi")


def recommend_for_user(
    spark: SparkSession, root: str, user_id: int = DEFAULT_FORM_USER, k: int = DEFAULT_K
) -> DataFrame:
    """One listener's list; only the songs that they have heard get neighbours."""
    REC.check_k(k)
    listener = spark.createDataFrame([(int(user_id),)], "user_id bigint")
    model = ItemModel(DEFAULT_N).fit_interactions(_interactions(spark, root), listeners=listener)
    return model.recommend_for(user_id, k)


def sample_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Lists of the five lowest listener ids, as the summary run records."""
    interactions = _interactions(spark, root)
    lowest = with_known_size(interactions.select("user_id").distinct().orderBy("user_id").limit(5))
    return ItemModel(DEFAULT_N).fit_interactions(interactions, listeners=lowest).recommend_users(lowest, DEFAULT_K)


def recommendations_with_catalog(spark: SparkSession, root: str) -> DataFrame:
    lists = _fit(spark, root).recommend_all(DEFAULT_K)
    return REC.with_catalogue(lists, read_songs(spark, root))


# ---------------------------------------------------------------- serving

_VALID_REQUESTS = "user_id IS NOT NULL AND k IS NOT NULL AND k > 0"

SERVE_RECOMMENDATION_REQUESTS_SQL = recommend_sql(
    4,
    f"(SELECT MAX(k) FROM rec_requests WHERE {_VALID_REQUESTS})",
    False,
    f"""
, req AS (SELECT request_id, user_id, k FROM rec_requests WHERE {_VALID_REQUESTS}),
ranked_pop AS (SELECT song_id, plays, ROW_NUMBER() OVER (ORDER BY plays DESC, song_id) AS rank
               FROM pop)
SELECT r.request_id, r.user_id, l.rank, l.song_id, round_even(l.score, 6) AS score, l.origin
FROM req r JOIN lists l ON l.user_id = r.user_id AND l.rank <= r.k
UNION ALL
SELECT r.request_id, r.user_id, CAST(p.rank AS INTEGER), p.song_id,
       round_even(p.plays::DOUBLE, 6), 'popularidade_usuario_desconhecido'
FROM req r JOIN ranked_pop p ON p.rank <= r.k
WHERE r.user_id NOT IN (SELECT user_id FROM cells)""",
)

RECOMMEND_FOR_USER_SQL = recommend_sql(
    4,
    5,
    False,
    f"""
, ranked_pop AS (SELECT song_id, plays, ROW_NUMBER() OVER (ORDER BY plays DESC, song_id) AS rank
               FROM pop)
SELECT rank, song_id, round_even(score, 6) AS score, origin FROM lists
WHERE user_id = {DEFAULT_FORM_USER}
UNION ALL
SELECT CAST(rank AS INTEGER), song_id, round_even(plays::DOUBLE, 6),
       'popularidade_usuario_desconhecido'
FROM ranked_pop WHERE rank <= 5
  AND {DEFAULT_FORM_USER} NOT IN (SELECT user_id FROM cells)""",
)


REQUEST_REASONS = ("missing_user", "missing_k", "bad_k")


def request_problem() -> F.Column:
    return (
        F.when(F.col("user_id").isNull(), F.lit("missing_user"))
        .when(F.col("k").isNull(), F.lit("missing_k"))
        .when(F.col("k") <= 0, F.lit("bad_k"))
    )


def answer_requests(model: FittedItemModel, requests: DataFrame) -> DataFrame:
    """Ranked lists for valid requests, each cut to its own k, scores rounded.

    Lists are computed once per listener at the largest k that this listener
    asks for, then each request keeps its first k rows.
    """
    valid = requests.where(request_problem().isNull()).select("request_id", "user_id", "k")
    lists = REC.round_scores(model.recommend_users(valid, k=None))
    return (
        valid.join(lists, "user_id")
        .where(F.col("rank") <= F.col("k"))
        .select("request_id", "user_id", "rank", "song_id", "score", "origin")
    )


def serve_recommendation_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every valid request; quarantine the rest with a reason."""
    model = _fit(spark, root)
    requests = read_requests(spark, root)
    out = job_folder(spark, "serving")
    requests.where(request_problem().isNotNull()).withColumn(
        "reason", request_problem()
    ).write.mode("overwrite").parquet(f"{out}/quarantine")
    answer_requests(model, requests).write.mode("overwrite").parquet(f"{out}/answers")
    return spark.read.parquet(f"{out}/answers")
