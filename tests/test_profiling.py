"""Profiling jobs against their SQL statements, on clean and odd tables."""

from __future__ import annotations

import pytest

from encore.operators import plays, profile
from encore.plans import profiling as J
from encore.sources.tables import read_play_events
from tests.compare import assert_same

CASES = [
    (J.build_interactions, J.BUILD_INTERACTIONS_SQL),
    (J.validate_event_table, J.VALIDATE_EVENT_TABLE_SQL),
    (J.quality_audit, J.QUALITY_AUDIT_SQL),
    (J.drop_exact_duplicates, J.DROP_EXACT_DUPLICATES_SQL),
    (J.repeated_pair_rows, J.REPEATED_PAIR_ROWS_SQL),
    (J.song_popularity, J.SONG_POPULARITY_SQL),
    (J.user_volume, J.USER_VOLUME_SQL),
    (J.matrix_profile, J.MATRIX_PROFILE_SQL),
    (J.distinct_users, J.DISTINCT_USERS_SQL),
    (J.song_index, J.SONG_INDEX_SQL),
    (J.user_item_matrix_rows, J.USER_ITEM_MATRIX_ROWS_SQL),
    (J.play_count_summary_stats, J.PLAY_COUNT_SUMMARY_STATS_SQL),
    (J.play_count_histogram, J.PLAY_COUNT_HISTOGRAM_SQL),
    (J.top5_songs, J.TOP5_SONGS_SQL),
    (J.top5_users, J.TOP5_USERS_SQL),
    (J.daily_play_volume, J.DAILY_PLAY_VOLUME_SQL),
    (J.arrival_lag_profile, J.ARRIVAL_LAG_PROFILE_SQL),
    (J.artist_popularity, J.ARTIST_POPULARITY_SQL),
    (J.unplayed_catalog_songs, J.UNPLAYED_CATALOG_SONGS_SQL),
    (J.orphan_song_events, J.ORPHAN_SONG_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql(spark, odd, oracle_odd, job, sql):
    assert_same(job(spark, odd), oracle_odd, sql)


def test_ranks_are_dense_on_larger_table(spark, sf001, oracle_sf001):
    assert_same(J.user_volume(spark, sf001), oracle_sf001, J.USER_VOLUME_SQL)


def test_wide_matrix_matches_rows(spark, sf0001):
    wide = J.user_item_matrix_wide(spark, sf0001)
    rows = {r["user_id"]: r["plays"] for r in J.user_item_matrix_rows(spark, sf0001).collect()}
    songs = [c for c in wide.columns if c != "user_id"]
    assert songs == sorted(songs, key=int)
    got = wide.collect()
    assert [r["user_id"] for r in got] == sorted(rows)
    for r in got[:50]:
        assert {int(s): r[s] for s in songs if r[s]} == rows[r["user_id"]]


def test_long_logs_get_more_tasks(spark, sf0001, monkeypatch):
    events = read_play_events(spark, sf0001)
    few = plays.interactions_from_events(events)
    monkeypatch.setattr(plays, "TASK_ROWS", 100)
    many = plays.interactions_from_events(events)
    assert many.rdd.getNumPartitions() == -(-events.count() // 100) > 8
    assert many.exceptAll(few).isEmpty() and few.exceptAll(many).isEmpty()


def test_artist_counts_add_up_no_listener_twice(spark):
    """Made-up plays; one song has no artist."""
    cells = spark.createDataFrame([(1, 1, 2), (1, 2, 3), (2, 2, 1), (None, 1, 1), (3, 3, 9), (4, 4, 5)], "user_id long, song_id long, play_count long")
    songs = spark.createDataFrame([(1, 7, "a"), (2, 7, "a"), (3, None, "b")], "song_id long, artist_id long, artist_name string")
    found = profile.artist_popularity(cells, songs)
    assert sorted(tuple(row) for row in found.select("rank", "artist_name", "plays", "listeners", "songs_played").collect()) == [
        (1, "b", 9, 1, 1),
        (2, "a", 7, 2, 2),
    ]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
