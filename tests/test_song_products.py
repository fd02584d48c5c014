"""Products of song vectors by blocks against the join of all plays."""

from __future__ import annotations

import numpy as np
import pytest

from encore.operators import similarity as SIM
from encore.operators import song_products as SP


@pytest.fixture(scope="module")
def plays(spark):
    """One listener of all songs, one song of all listeners, and twins with equal similarities."""
    rows = [(u, s, 1 + (u * s) % 5) for u in range(40) for s in range(60) if s == 0 or u == 0 or (u * 7 + s) % 11 == 0]
    rows += [(99, s, 2) for s in range(100, 130)]
    return spark.createDataFrame(rows, "user_id long, song_id long, play_count long").cache()


def same(a, b):
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).isEmpty()


@pytest.mark.parametrize("task_cells", [SP.TASK_CELLS, 100])
def test_blocks_give_the_pairs_of_the_join(plays, task_cells):
    joined = SIM.cooccurrence(plays)
    same(joined, SP.song_products(plays, task_cells=task_cells).select(joined.columns))
    asked = joined.where("(song_id + 3 * other_song_id) % 4 = 0").select("song_id", "other_song_id")
    found = SP.chosen_products(plays, asked, task_cells).join(asked, ["song_id", "other_song_id"])
    same(joined.join(asked, ["song_id", "other_song_id"]), found.select(joined.columns))


@pytest.mark.parametrize("task_cells", [SP.TASK_CELLS, 100])
def test_nearest_of_blocks_are_the_nearest_of_all(plays, task_cells):
    every = SIM.cooccurrence(plays).withColumn("similarity", SIM.cosine())
    near = SP.song_products(plays, 3, task_cells)
    same(SIM.top_neighbors(every, 3), SIM.top_neighbors(near, 3))
    blocks = SP.block_count(plays.count(), task_cells)
    assert near.count() <= 3 * blocks * plays.select("song_id").distinct().count()


def test_a_song_gets_its_nearest_once_however_many_blocks_it_meets(plays):
    near = SP.song_products(plays, 3, task_cells=100)
    assert SP.block_count(plays.count(), 100) > 3
    assert near.groupBy("song_id").count().where("count > 3").isEmpty()


def test_neighbours_move_no_row_for_each_product(plays):
    plan = SIM.song_neighbors(plays)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_a_song_is_added_up_over_several_pieces(monkeypatch):
    users, songs = np.arange(200) % 20, np.arange(200) // 20
    vectors = [SP.Vectors([(users, songs + start, songs + 1)]) for start in (0, 50)]
    whole = [np.concatenate(c) for c in zip(*SP.pair_sums(*vectors))]
    monkeypatch.setattr(SP, "PRODUCTS", 7)
    pieces = [np.concatenate(c) for c in zip(*SP.pair_sums(*vectors))]
    assert all(np.array_equal(a, b) for a, b in zip(whole, pieces, strict=True))
    assert len(whole[0]) == 100 and (whole[3] == 20).all()
