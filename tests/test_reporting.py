"""The whole-run summary, exports, and the expanded dataset."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from encore.operators.synthetic import synthetic_cohort


def test_cohort_follows_the_most_played_songs(spark):
    """Eighteen songs, song s played 100 - s times, so the ranks are the ids."""
    events = spark.createDataFrame([(u, s, 100 - s) for u, s in zip([2, 4] * 10, range(20))], "user_id long, song_id long, play_count long")
    rows = synthetic_cohort(events, events).collect()
    assert len(rows) == 63
    users = sorted({r.user_id for r in rows})
    assert users == [1, 3, 5, 6, 7, 8, 9, 10, 11, 12]
    for r in rows:
        taste = users.index(r.user_id) % 3
        if r.song_id % 3 == taste:
            assert abs(r.play_count - (9 - r.song_id // 3)) <= 1
        else:
            assert (taste, r.song_id, r.play_count) == (2, 0, 2)
        assert 4 <= r.last_played.day <= 14 and r.last_played.hour == 0
    assert sorted(rows) == sorted(synthetic_cohort(events, events).collect())
