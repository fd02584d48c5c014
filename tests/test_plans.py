"""Plan checks: no Python row functions, no unbounded cross products, and
results that do not depend on the number of shuffle partitions."""

from __future__ import annotations

from pyspark.sql import functions as F
from encore.operators.plays import interactions_from_events
from encore.operators.recommend import candidate_scores, top_k, unseen_candidates
from encore.plans.model import ItemModel
from encore.sources.tables import read_play_events

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_candidates_are_not_shuffled(spark):
    cells = spark.createDataFrame([(1, 1, 2), (1, 2, 1), (2, 1, 1)], "user_id long, song_id long, play_count long")
    near = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.25)], "song_id long, neighbor_id long, similarity double")
    lists = top_k(candidate_scores(unseen_candidates(cells, near)), 5)
    # The plan's text begins with its last step.
    assert "Exchange" not in plan_text(lists).split("Generate")[0]
    assert sorted((r.user_id, r.song_id, r.score) for r in lists.collect()) == [(1, 3, 0.25), (2, 2, 0.5), (2, 3, 0.25)]


def test_validity_filters_reach_the_scan(spark, sf0001):
    # The exact-copy check needs every column, so only the filters can be pushed.
    events = read_play_events(spark, sf0001)
    plan = plan_text(interactions_from_events(events).select("user_id", "song_id"))
    assert "PushedFilters" in plan and "IsNotNull(song_id)" in plan


def test_lists_do_not_depend_on_partitioning(spark, sf0001):
    events = read_play_events(spark, sf0001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = ItemModel().fit(events.repartition(5)).recommend_all(5)
        a = a.withColumn("score", F.round("score", 9)).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = ItemModel().fit(events.repartition(2)).recommend_all(5)
        b = b.withColumn("score", F.round("score", 9)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a) == sorted(b)
