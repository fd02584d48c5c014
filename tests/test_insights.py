"""Reasons, variety, unplayed songs, sessions, completion and the time split, against SQL and plain Python."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.operators.plays import interactions_from_events, valid_plays
from encore.plans import backtesting, listening
from encore.plans.model import ItemModel
from encore.sources.tables import read_play_events, read_playbacks


def test_steps_across_blocks(spark, sf0001):
    playbacks = read_playbacks(spark, sf0001)
    whole = listening.session_steps(playbacks).groupBy("song_id", "next_song_id").count().collect()
    assert sorted(whole) == sorted(listening.session_steps(playbacks, 3).groupBy("song_id", "next_song_id").count().collect())


def test_time_split_in_plain_python(spark, sf0001):
    events = read_play_events(spark, sf0001)
    cutoff = dt.datetime(2024, 3, 1)
    past = events.where(F.col("last_played") < F.lit(cutoff).cast("timestamp_ntz"))
    heard = {(r.user_id, r.song_id) for r in interactions_from_events(past).collect()}
    plays = valid_plays(events).select("user_id", "song_id", "last_played").collect()
    new = {(r.user_id, r.song_id) for r in plays if r.last_played >= cutoff} - heard
    users = sorted({user for user, _ in new})
    asked = spark.createDataFrame([(user,) for user in users], "user_id long")
    found = {r.approach: r for r in backtesting.time_split_backtest(spark, sf0001).collect()}
    assert set(found) == {"item_neighbors", "popularity"}
    for approach, n in (("item_neighbors", 5), ("popularity", 1)):
        lists = ItemModel(n).fit(past).recommend_users(asked, 5).collect()
        hits = [(r.user_id, r.rank) for r in lists if (r.user_id, r.song_id) in new]
        first = {user: min(rank for u, rank in hits if u == user) for user, _ in hits}
        row = found[approach]
        assert (row.users_evaluated, row.hits) == (len(users), len(first))
        assert row.precision_at_k == pytest.approx(len(hits) / (5 * len(users)))
        assert row.mrr_at_k == pytest.approx(sum(1 / rank for rank in first.values()) / len(users))
        assert row.catalog_coverage == pytest.approx(len({r.song_id for r in lists}) / len({r.song_id for r in plays}))


def test_time_split_without_later_plays(spark, sf0001):
    rows = backtesting.time_split_backtest(spark, sf0001, cutoff="2030-01-01 00:00:00").collect()
    assert sorted(tuple(r) for r in rows) == [("item_neighbors", 0, 0, 0, 0, 0, 0), ("popularity", 0, 0, 0, 0, 0, 0)]
