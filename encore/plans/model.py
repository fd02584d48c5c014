"""The item-based model: fit from a play log, store, load and recommend.

A fitted model is three tables and its parameters, all kept as Parquet in one
folder: the interactions (one row per listener and song), song popularity
(total plays and rank) and the neighbour lists. Recommending reads only those
tables, so a loaded model answers exactly like the freshly fitted one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.joins import with_known_size
from encore.operators.plays import interactions_from_events
from encore.operators.profile import song_popularity
from encore.operators.recommend import (
    check_k,
    fallback_unknown,
    recommend_known,
    round_scores,
)
from encore.operators.similarity import check_norm, song_neighbors
from encore.session import job_folder


@dataclass
class ItemModel:
    """Parameters of the item-based recommender.

    ``n_neighbors`` counts the song itself, so n gives n - 1 usable
    neighbours. ``norm`` must be 'l1' or 'l2'; cosine similarity does not
    depend on it, but it is validated and stored. ``score_policy``
    'weighted_log1p' weights each seed by ln(1 + plays); any other value
    scores by plain similarity sums.
    """

    n_neighbors: int = 5
    norm: str = "l2"
    score_policy: str = "simple"

    def fit(self, events: DataFrame, path: str | None = None) -> "FittedItemModel":
        """Fit from a play log: valid, de-duplicated plays summed per pair."""
        check_norm(self.norm)
        return self.fit_interactions(interactions_from_events(events), path)

    def fit_interactions(
        self, interactions: DataFrame, path: str | None = None, listeners: DataFrame | None = None
    ) -> "FittedItemModel":
        """Fit from an interactions table (user_id, song_id, play_count, last_played).

        ``path`` is a new folder. To serve only some ``listeners`` (column
        user_id), neighbours are found for the songs they have heard alone.
        """
        check_norm(self.norm)
        spark = interactions.sparkSession
        home = path or job_folder(spark, "model")
        interactions = _store(interactions, f"{home}/interactions")
        popularity = _store(song_popularity(interactions), f"{home}/popularity")
        songs = None
        if listeners is not None:
            songs = interactions.join(listeners, "user_id", "left_semi").select("song_id").distinct()
        neighbors = _store(
            song_neighbors(interactions, self.n_neighbors, songs=songs), f"{home}/neighbors"
        )
        params = spark.createDataFrame(
            [(int(self.n_neighbors), self.norm, self.score_policy)],
            "n_neighbors int, norm string, score_policy string",
        )
        params.write.parquet(f"{home}/params")
        return FittedItemModel(self, home, interactions, popularity, neighbors)


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class FittedItemModel:
    params: ItemModel
    path: str
    interactions: DataFrame
    popularity: DataFrame
    neighbors: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedItemModel":
        row = spark.read.parquet(f"{path}/params").first()
        params = ItemModel(row["n_neighbors"], row["norm"], row["score_policy"])
        return cls(
            params,
            path,
            spark.read.parquet(f"{path}/interactions"),
            spark.read.parquet(f"{path}/popularity"),
            spark.read.parquet(f"{path}/neighbors"),
        )

    def save(self, path: str) -> "FittedItemModel":
        """Copy the model tables and parameters to a new folder."""
        spark = self.interactions.sparkSession
        for name in ("interactions", "popularity", "neighbors"):
            getattr(self, name).write.parquet(f"{path}/{name}")
        spark.read.parquet(f"{self.path}/params").write.parquet(
            f"{path}/params"
        )
        return FittedItemModel.load(spark, path)

    def describe(self) -> DataFrame:
        """One row: parameters, matrix size, stored neighbour rows, usable slots."""
        p = self.params
        sizes = self.interactions.agg(
            F.count_distinct("user_id").cast("bigint").alias("users"),
            F.count_distinct("song_id").cast("bigint").alias("songs"),
            F.count(F.lit(1)).cast("bigint").alias("pairs"),
        )
        neighbour_rows = self.neighbors.count()
        return sizes.select(
            F.lit(int(p.n_neighbors)).cast("int").alias("n_neighbors"),
            F.lit(p.norm).alias("norm"),
            F.lit(p.score_policy).alias("score_policy"),
            "users",
            "songs",
            "pairs",
            F.lit(neighbour_rows).cast("bigint").alias("neighbour_rows"),
            F.least(F.lit(max(1, int(p.n_neighbors))).cast("bigint"), F.col("songs"))
            .cast("int")
            .alias("effective_neighbors"),
        )

    def recommend_all(self, k: int = 5) -> DataFrame:
        """Top k for every known listener, falling back to unheard popular songs."""
        return recommend_known(
            self.interactions, self.neighbors, self.popularity, check_k(k), self.params.score_policy
        )

    def recommend_users(self, users: DataFrame, k: int | None = 5) -> DataFrame:
        """Lists for the listeners in ``users`` (column user_id), known or not.

        With ``k`` None, the column ``k`` gives each listener's list length; the
        longest counts if a listener is named more than once.
        """
        length = F.col("k") if k is None else F.lit(check_k(k))
        users = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max(length).alias("k"))
        users = with_known_size(users, "listeners")
        history = with_known_size(self.interactions.join(users, "user_id", "left_semi"), "histories")
        known_ids = history.select("user_id").distinct()
        known = users.join(known_ids, "user_id", "left_semi")
        unknown = users.join(known_ids, "user_id", "left_anti")
        lists = recommend_known(
            history, self.neighbors, self.popularity, score_policy=self.params.score_policy, asked=known
        )
        return lists.unionByName(fallback_unknown(unknown, self.popularity))

    def recommend_for(self, user_id: int, k: int = 5) -> DataFrame:
        """One listener's list with scores rounded to six places."""
        spark = self.interactions.sparkSession
        one = spark.createDataFrame([(int(user_id),)], "user_id bigint")
        lists = round_scores(self.recommend_users(one, k))
        return lists.select("rank", "song_id", "score", "origin")
