"""Scoring unheard songs for every listener at once, with popularity fallbacks.

A listener's candidates are the stored neighbours of every song they have
heard, minus the songs they have heard. Lists are cut per listener with a
row-number limit; listeners without any candidate get the most played songs
they have not heard; listeners without plays get the global top k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.joins import with_known_size
from encore.operators.plays import log_parts

PERSONALIZED = "personalizado"
FALLBACK_UNKNOWN_USER = "popularidade_usuario_desconhecido"
FALLBACK_NO_CANDIDATES = "popularidade_sem_candidatos"

WEIGHTED_POLICY = "weighted_log1p"

# Scores equal after rounding to this many places tie.
SCORE_PLACES = 9

# Popular songs kept in one array.
POPULAR_BLOCK = 1000

RECOMMENDATION_COLUMNS = ["user_id", "rank", "song_id", "score", "origin"]


def check_k(k: int) -> int:
    if k is None or int(k) <= 0:
        raise ValueError(f"k must be positive, got {k!r}")
    return int(k)


def is_weighted(score_policy: str) -> bool:
    """Only the exact policy name selects weighting; anything else scores simply."""
    return score_policy == WEIGHTED_POLICY


def unheard_offers(seeds: DataFrame, offers: Column, parts: int | None = None) -> DataFrame:
    """One row for each song offered to a listener, except songs that they have heard.

    ``seeds`` (user_id, seed_song_id, seed_plays) has a row for every song that a
    listener has heard, and ``offers`` gives its list of (song_id, similarity),
    which may be null. ``place`` counts from 0 in that list. Each row moves to its
    listener once, to one of ``parts`` tasks if given, and is unfolded only there.
    So single offers never move, and stay grouped by listener for what follows.
    """
    kept = ["user_id", "seed_song_id", "seed_plays"]
    listened = seeds.select(*kept, offers.alias("offers")).repartition(*[parts] if parts else [], "user_id")
    # The heard song itself comes before its list.
    heard = F.struct(F.col("seed_song_id").alias("song_id"), F.lit(None).cast("double").alias("similarity"))
    every = F.posexplode(F.concat(F.array(heard), F.coalesce("offers", F.array()))).alias("at", "offer")
    known = F.min("at").over(Window.partitionBy("user_id", "song_id")) == 0
    return (
        listened.select(*kept, every)
        .select(*kept, "at", "offer.*")
        .withColumn("known", known)
        .where(~F.col("known"))
        .select("user_id", "song_id", "seed_song_id", "similarity", "seed_plays", (F.col("at") - 1).alias("place"))
    )


def unseen_candidates(interactions: DataFrame, neighbors: DataFrame) -> DataFrame:
    """(user, candidate, seed) rows: neighbours of heard songs not heard themselves.

    Neighbour lists are already cut, so removing heard songs afterwards may
    leave a listener few or no rows. ``interactions`` is read twice, so it should
    be stored.
    """
    seeds = interactions.select(
        "user_id", F.col("song_id").alias("seed_song_id"), F.col("play_count").alias("seed_plays")
    )
    offer = F.struct(F.col("neighbor_id").alias("song_id"), "similarity")
    lists = neighbors.groupBy(F.col("song_id").alias("seed_song_id")).agg(F.collect_list(offer).alias("offers"))
    listened = seeds.join(lists, "seed_song_id", "left")
    return unheard_offers(listened, F.col("offers"), log_parts(interactions)).drop("place")


def candidate_scores(candidates: DataFrame, score_policy: str = "simple") -> DataFrame:
    """Sum of seed similarities per (user, candidate), optionally log-weighted."""
    term = F.col("similarity")
    if is_weighted(score_policy):
        term = term * F.log1p(F.col("seed_plays").cast("double"))
    return candidates.groupBy("user_id", "song_id").agg(
        F.sum(term).alias("score"), F.count(F.lit(1)).alias("seeds")
    )


def ranked_candidates(scores: DataFrame) -> DataFrame:
    """Every candidate with its rank per listener, by rounded score, then song id."""
    order = [F.round(F.col("score"), SCORE_PLACES).desc(), F.col("song_id").asc()]
    w = Window.partitionBy("user_id").orderBy(*order)
    return scores.select(
        "user_id",
        F.row_number().over(w).alias("rank"),
        "song_id",
        F.col("score").cast("double").alias("score"),
        F.lit(PERSONALIZED).alias("origin"),
    )


def top_k(scores: DataFrame, k: int) -> DataFrame:
    """The k best candidates per listener."""
    return ranked_candidates(scores).where(F.col("rank") <= check_k(k))


def _with_length(users: DataFrame, k: int | None) -> DataFrame:
    """``user_id`` and list length ``k``, the same for all or each listener's own."""
    return users.select("user_id", F.col("k") if k is None else F.lit(check_k(k)).alias("k"))


def popular_blocks(popularity: DataFrame, *within: Column) -> DataFrame:
    """The ranked songs in arrays of POPULAR_BLOCK, numbered from 0 by ``block``."""
    entry = F.struct("rank", "song_id", "play_count")
    number = F.floor((F.col("rank") - 1) / POPULAR_BLOCK).cast("int").alias("block")
    return popularity.groupBy(*within, number).agg(F.array_sort(F.collect_list(entry)).alias("popular"))


def offer_popular(users: DataFrame, last: str, popularity: DataFrame, within: str | None = None) -> DataFrame:
    """Each row of ``users`` with each of its first ``last`` popular songs.

    Adds ``rank``, ``song_id`` and ``play_count``. Everyone slices the first block
    of songs, which has a fixed size and so is sent to all tasks. Only rows that
    ask for more meet the later blocks. With ``within``, a field of both the
    listener's and the song's id, each listener is offered the songs that share it.
    """
    shared = [] if within is None else [F.col("song_id")[within].alias("shared")]
    blocks = popular_blocks(popularity, *shared)
    keys = ["block"] + ["shared"] * len(shared)
    columns = users.columns
    users = users.select("*", *[F.col("user_id")[within].alias("shared") for _ in shared])
    near = users.withColumn("block", F.when(F.col(last) > 0, 0)).join(F.broadcast(blocks.where("block = 0")), keys)
    near = near.select(*columns, F.inline(F.slice("popular", F.lit(1), F.col(last).cast("int"))))
    wanted = F.sequence(F.lit(1), F.ceil(F.col(last) / POPULAR_BLOCK).cast("int") - 1)
    more = users.where(F.col(last) > POPULAR_BLOCK).withColumn("block", F.explode(wanted))
    more = more.join(blocks.where("block > 0"), keys).select(*columns, F.inline("popular"))
    return near.unionByName(more.where(F.col("rank") <= F.col(last)))


def fallback_unknown(users: DataFrame, popularity: DataFrame, k: int | None = None) -> DataFrame:
    """Every listener in ``users`` gets the global top k songs.

    Without ``k``, each listener's own column ``k`` counts.
    """
    wanted = _with_length(users, k).select("user_id", F.least("k", F.lit(popularity.count())).alias("last"))
    return offer_popular(wanted, "last", popularity).select(
        "user_id",
        F.col("rank").cast("int").alias("rank"),
        "song_id",
        F.col("play_count").cast("double").alias("score"),
        F.lit(FALLBACK_UNKNOWN_USER).alias("origin"),
    )


def fallback_unheard(
    users: DataFrame,
    interactions: DataFrame,
    popularity: DataFrame,
    k: int | None = None,
    within: str | None = None,
) -> DataFrame:
    """Known listeners in ``users`` get the k most played songs they have not heard.

    Without ``k``, each listener's own column ``k`` counts. A listener with h
    songs finds the answer among the first k + h popular songs, so each listener
    is offered only those (see ``offer_popular``, also for ``within``).
    """
    users = _with_length(users, k)
    history = interactions.join(users, "user_id").select("user_id", "song_id", "k")
    sizes = history.groupBy("user_id", "k").agg(F.count(F.lit(1)).alias("heard"))
    wanted = sizes.select(
        "user_id", "k", F.least(F.col("heard") + F.col("k"), F.lit(popularity.count())).alias("last")
    )
    offered = offer_popular(wanted, "last", popularity, within).join(
        history.select("user_id", "song_id"), ["user_id", "song_id"], "left_anti"
    )
    w = Window.partitionBy("user_id").orderBy(F.col("rank").asc())
    return (
        offered.withColumn("slot", F.row_number().over(w))
        .where(F.col("slot") <= F.col("k"))
        .select(
            "user_id",
            F.col("slot").cast("int").alias("rank"),
            "song_id",
            F.col("play_count").cast("double").alias("score"),
            F.lit(FALLBACK_NO_CANDIDATES).alias("origin"),
        )
    )


def recommend_known(
    interactions: DataFrame,
    neighbors: DataFrame,
    popularity: DataFrame,
    k: int = 5,
    score_policy: str = "simple",
    asked: DataFrame | None = None,
    within: str | None = None,
) -> DataFrame:
    """One list per listener with plays: personalised, else popularity fallback.

    ``asked`` (user_id, k) names listeners with plays and gives each their own
    list length instead of ``k``. ``within`` names a field of all ids, such as a
    day; listeners then get only songs that share theirs.

    Personal lists are stored, so that candidates are built once.
    """
    scores = candidate_scores(unseen_candidates(interactions, neighbors), score_policy)
    if asked is None:
        personal = top_k(scores, k)
        users = _with_length(interactions.select("user_id").distinct(), k)
    else:
        users = _with_length(asked, None)
        personal = ranked_candidates(scores).join(users, "user_id").where(F.col("rank") <= F.col("k")).drop("k")
    personal = with_known_size(personal, "personal-lists")
    without = with_known_size(users.join(personal.select("user_id").distinct(), "user_id", "left_anti"), "without-list")
    return personal.unionByName(fallback_unheard(without, interactions, popularity, within=within))


def with_catalogue(recommendations: DataFrame, songs: DataFrame) -> DataFrame:
    """Attach title, artist and availability of each recommended song."""
    meta = songs.select("song_id", "title", "artist_name", "is_available")
    return recommendations.join(meta, "song_id", "left").select(
        *RECOMMENDATION_COLUMNS, "title", "artist_name", "is_available"
    )


def round_scores(recommendations: DataFrame, places: int = 6) -> DataFrame:
    """Scores rounded half-to-even, as shown to listeners."""
    return recommendations.withColumn("score", F.bround("score", places))
