"""How well lists from past plays foresee the songs that listeners first play later."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.joins import with_known_size
from encore.operators.plays import aggregate_interactions, valid_plays
from encore.operators.recommend import check_k
from encore.plans.model import ItemModel
from encore.sources.tables import read_play_events

DEFAULT_CUTOFF = "2024-03-01 00:00:00"


def list_metrics(lists: DataFrame, wanted: DataFrame, users: int, catalogue: int, k: int) -> DataFrame:
    """Metrics by ``approach`` of ``lists`` against the ``wanted`` songs (user_id, song_id)."""
    marked = lists.join(wanted.withColumn("wanted", F.lit(True)), ["user_id", "song_id"], "left")
    first = F.min(F.when(F.col("wanted"), F.col("rank")))
    each = marked.groupBy("approach", "user_id").agg(F.count("wanted").alias("found"), first.alias("first"))
    totals = each.groupBy("approach").agg(
        F.count("first").alias("hits"), F.sum("found").alias("found"), F.sum(1 / F.col("first")).alias("reciprocal")
    )
    covered = lists.groupBy("approach").agg(F.count_distinct("song_id").alias("covered"))

    def share(part: str, whole: int):
        return (F.coalesce(F.col(part), F.lit(0)) / F.lit(float(max(1, whole)))).cast("double")

    return totals.join(covered, "approach").select(
        "approach",
        F.lit(users).cast("bigint").alias("users_evaluated"),
        "hits",
        share("hits", users).alias("hit_rate_at_k"),
        share("found", users * k).alias("precision_at_k"),
        share("reciprocal", users).alias("mrr_at_k"),
        share("covered", catalogue).alias("catalog_coverage"),
    )


def time_split_backtest(
    spark: SparkSession,
    root: str,
    cutoff: str = DEFAULT_CUTOFF,
    n_neighbors: int = 5,
    k: int = 5,
    score_policy: str = "simple",
) -> DataFrame:
    """Fit on plays before ``cutoff`` and look for later new songs in the lists.

    One row for the neighbour model and one for popularity alone. Listeners who
    first appear after the cutoff get the most played songs from both.
    """
    check_k(k)
    plays = with_known_size(valid_plays(read_play_events(spark, root)), "valid-plays")
    early = F.col("last_played") < F.lit(cutoff).cast("timestamp_ntz")
    model = ItemModel(n_neighbors, score_policy=score_policy).fit_interactions(aggregate_interactions(plays.where(early)))
    later = plays.where(~early).select("user_id", "song_id").distinct()
    new = with_known_size(later.join(model.interactions, ["user_id", "song_id"], "left_anti"), "new-songs")
    listeners = with_known_size(new.select("user_id").distinct(), "listeners")
    models = {"item_neighbors": model, "popularity": replace(model, neighbors=model.neighbors.where(F.lit(False)))}
    lists = None
    for approach, fitted in models.items():
        found = fitted.recommend_users(listeners, k).select(F.lit(approach).alias("approach"), "user_id", "rank", "song_id")
        lists = found if lists is None else lists.unionByName(found)
    catalogue = plays.select("song_id").distinct().count()
    found = list_metrics(with_known_size(lists, "backtest-lists"), new, listeners.count(), catalogue, k)
    both = spark.createDataFrame([(approach,) for approach in models], "approach string")
    return both.join(found, "approach", "left").na.fill(0)
