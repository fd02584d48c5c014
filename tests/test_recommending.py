"""Recommender jobs against brute-force SQL, plus the model's own guarantees."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.operators import recommend as REC
from encore.operators import similarity as SIM
from encore.plans import recommending as J
from encore.plans.model import FittedItemModel, ItemModel
from encore.plans.recommending import answer_requests
from encore.sources.tables import read_play_events
from tests.compare import assert_same

CASES = [
    (J.normalize_song_vectors, J.NORMALIZE_SONG_VECTORS_SQL),
    (J.song_cosine_pairs, J.SONG_COSINE_PAIRS_SQL),
    (J.song_neighbors, J.SONG_NEIGHBORS_SQL),
    (J.neighbors_with_catalog, J.NEIGHBORS_WITH_CATALOG_SQL),
    (J.unseen_candidates, J.UNSEEN_CANDIDATES_SQL),
    (J.candidate_scores_simple, J.CANDIDATE_SCORES_SIMPLE_SQL),
    (J.candidate_scores_weighted, J.CANDIDATE_SCORES_WEIGHTED_SQL),
    (J.top_k_personalized, J.TOP_K_PERSONALIZED_SQL),
    (J.fallback_no_candidates, J.FALLBACK_NO_CANDIDATES_SQL),
    (J.fallback_unknown_users, J.FALLBACK_UNKNOWN_USERS_SQL),
    (J.user_history, J.USER_HISTORY_SQL),
    (J.recommend_all_users, J.RECOMMEND_ALL_USERS_SQL),
    (J.sample_recommendations, J.SAMPLE_RECOMMENDATIONS_SQL),
    (J.recommendations_with_catalog, J.RECOMMENDATIONS_WITH_CATALOG_SQL),
    (J.recommend_for_user, J.RECOMMEND_FOR_USER_SQL),
    (J.serve_recommendation_requests, J.SERVE_RECOMMENDATION_REQUESTS_SQL),
    (J.model_roundtrip, J.RECOMMEND_ALL_USERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_recommender_matches_sql(spark, odd, oracle_odd, job, sql):
    assert_same(job(spark, odd), oracle_odd, sql, places=9)


def test_lists_match_sql_at_larger_scale(spark, sf001, oracle_sf001):
    assert_same(J.recommend_all_users(spark, sf001), oracle_sf001, J.RECOMMEND_ALL_USERS_SQL)


def test_fit_rejects_unknown_norm(spark, sf0001):
    events = read_play_events(spark, sf0001)
    with pytest.raises(ValueError):
        ItemModel(5, "L2").fit(events)
    with pytest.raises(ValueError):
        J.normalize_song_vectors(spark, sf0001, "max")


def test_k_must_be_positive(spark, sf0001):
    with pytest.raises(ValueError):
        J.recommend_all_users(spark, sf0001, k=0)
    with pytest.raises(ValueError):
        J.recommend_for_user(spark, sf0001, k=-1)


def test_describe_reports_stored_model(spark, sf0001):
    row = J.fit_item_model(spark, sf0001, 7, "l1", "weighted").first()
    assert (row.n_neighbors, row.norm, row.score_policy) == (7, "l1", "weighted")
    assert row.effective_neighbors == min(7, row.songs)
    assert row.neighbour_rows == J.song_neighbors(spark, sf0001, 7).count()


def test_weighted_and_simple_differ_only_in_scores(spark, sf0001):
    model = ItemModel(5).fit(read_play_events(spark, sf0001))
    cands = REC.unseen_candidates(model.interactions, model.neighbors)
    s = REC.candidate_scores(cands, "simple").withColumnRenamed("score", "s")
    w = REC.candidate_scores(cands, "weighted_log1p").withColumnRenamed("score", "w")
    assert s.count() == w.count() == s.join(w, ["user_id", "song_id", "seeds"]).count()


def test_l1_and_l2_vectors_have_unit_norm(spark, sf0001):
    for norm, agg in (("l1", F.sum("weight")), ("l2", F.sqrt(F.sum(F.col("weight") ** 2)))):
        v = J.normalize_song_vectors(spark, sf0001, norm)
        norms = v.groupBy("song_id").agg(agg.alias("n")).collect()
        assert all(abs(r.n - 1.0) < 1e-9 for r in norms)


def test_block_split_gives_same_pairs(spark, sf0001):
    """Splitting heavy listeners into blocks changes no co-occurrence value."""
    events = read_play_events(spark, sf0001)
    model = ItemModel(5).fit(events)
    whole = SIM.cooccurrence(model.interactions, block_rows=10**9)
    split = SIM.cooccurrence(model.interactions, block_rows=3)
    keys = ["song_id", "other_song_id", "dot", "shared_listeners"]
    assert whole.select(keys).exceptAll(split.select(keys)).count() == 0
    assert split.select(keys).exceptAll(whole.select(keys)).count() == 0


def test_loaded_model_equals_fitted(spark, sf0001, tmp_path):
    fitted = ItemModel(4, "l1", "weighted_log1p").fit(read_play_events(spark, sf0001))
    loaded = FittedItemModel.load(spark, fitted.save(str(tmp_path / "m")).path)
    assert loaded.params == fitted.params
    a, b = fitted.recommend_all(3), loaded.recommend_all(3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_each_listener_gets_their_own_list_length(spark):
    plays = [(1, 1, 3), (1, 2, 1), (2, 1, 1), (2, 3, 2), (3, 4, 9)]
    cells = spark.createDataFrame(plays, "user_id long, song_id long, play_count long").selectExpr(
        "*", "timestamp_ntz'2024-01-01 00:00:00' AS last_played"
    )
    model = ItemModel().fit_interactions(cells)
    asked = [(1, 1, 2**31 - 1), (2, 2, 1), (3, 3, 2), (4, 9, 2**31 - 1), (5, 3, 1), (6, None, 1), (7, 1, 0)]
    requests = spark.createDataFrame(asked, "request_id long, user_id long, k int")
    answers = {}
    for r in answer_requests(model, requests).orderBy("request_id", "rank").collect():
        answers.setdefault(r.request_id, []).append(r.song_id)
    assert answers == {1: [3], 2: [2], 3: [1, 3], 4: [4, 1, 3, 2], 5: [1]}
