"""Song vectors, exact cosine similarity and nearest neighbours.

A song's vector holds its summed plays per listener, and the interactions
table is already that vector in sparse long form. All songs are compared by
blocks (see ``song_products``), which moves no row for each listener of a pair.
For some songs, a self-join of the interactions on the listener is enough. It
builds one row for each pair of songs that a listener played, so heavy listeners
are split (see ``cooccurrence``) to keep any one join task bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.joins import with_known_size
from encore.operators.profile import song_totals
from encore.operators.song_products import song_products

NORMS = ("l1", "l2")

# Rows of one listener that one join task pairs with each other at most.
DEFAULT_BLOCK_ROWS = 2048
BLOCK_ROWS_CONF = "encore.cooccurrence.blockRows"

SIDE_KEYS = ["user_id", "left_block", "right_block"]

# Similarities equal after rounding to this many places tie.
SIMILARITY_PLACES = 12


def check_norm(norm: str) -> str:
    if norm not in NORMS:
        raise ValueError(f"norm must be 'l1' or 'l2', got {norm!r}")
    return norm


def normalize_vectors(interactions: DataFrame, norm: str = "l2") -> DataFrame:
    """Scale each song's per-listener plays to unit L1 or L2 norm."""
    check_norm(norm)
    totals = song_totals(interactions)
    scale = F.col("play_count") if norm == "l1" else F.sqrt(F.col("sq").cast("double"))
    scales = with_known_size(totals.select("song_id", scale.alias("scale")))
    return interactions.join(scales, "song_id").select(
        "song_id",
        "user_id",
        (F.col("play_count").cast("double") / F.col("scale")).alias("weight"),
    )


def _block_rows(df: DataFrame, block_rows: int | None) -> int:
    if block_rows:
        return block_rows
    value = df.sparkSession.conf.get(BLOCK_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BLOCK_ROWS


def cooccurrence(
    interactions: DataFrame, block_rows: int | None = None, songs: DataFrame | None = None
) -> DataFrame:
    """Per ordered song pair sharing a listener: exact dot product and listeners.

    Output: song_id, other_song_id, dot (bigint), shared_listeners, and the
    two songs' sums of squares sq, other_sq, carried through the join so no
    join follows the pair aggregation.

    A listener with more than ``block_rows`` songs is split into b blocks by a
    hash of the song; each side is replicated over the other side's blocks,
    and the join key includes both block numbers. Each pair is produced once,
    and one join key pairs at most about block_rows x block_rows rows.

    ``songs`` (column song_id) limits the first song of the pairs, and with it
    the work, to some songs.
    """
    sq = song_totals(interactions).select("song_id", "sq")
    cells = interactions.select("user_id", "song_id", F.col("play_count").alias("c")).join(with_known_size(sq), "song_id")
    left, right = both_sides(cells, block_rows)
    # Each unordered pair is built and summed once (lower id first), then
    # mirrored, which halves the join output and the aggregation shuffle.
    wanted = F.col("song_id") < F.col("other_song_id")
    if songs is not None:
        left = left.join(songs.select("song_id"), "song_id", "left_semi")
        wanted = F.col("song_id") != F.col("other_song_id")
    pairs = left.join(right, SIDE_KEYS).where(wanted)
    half = pairs.groupBy("song_id", "other_song_id").agg(
        F.sum(F.col("c") * F.col("other_c")).cast("bigint").alias("dot"),
        F.count(F.lit(1)).alias("shared_listeners"),
        F.max("sq").alias("sq"),
        F.max("other_sq").alias("other_sq"),
    )
    if songs is not None:
        return half.select("song_id", "other_song_id", "dot", "shared_listeners", "sq", "other_sq")
    return mirrored(half, "dot", "shared_listeners")


def both_sides(cells: DataFrame, block_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``cells`` (user_id, song_id, ...) twice, to be joined on SIDE_KEYS into pairs of songs.

    On the second side all names but the listener's start with ``other_``.
    Listeners with more than ``block_rows`` songs are split into blocks, as
    ``cooccurrence`` describes.
    """
    block = _block_rows(cells, block_rows)
    degree = cells.groupBy("user_id").agg(F.count(F.lit(1)).alias("songs"))
    heavy = degree.where(F.col("songs") > block).select(
        "user_id", F.ceil(F.col("songs") / F.lit(block)).cast("int").alias("blocks")
    )
    names = [name for name in cells.columns if name != "user_id"]
    dealt = (
        cells.join(with_known_size(heavy), "user_id", "left")
        .withColumn("blocks", F.coalesce(F.col("blocks"), F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("song_id"), F.col("blocks")).cast("int"))
    )
    spread = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("user_id", *names, F.col("block").alias("left_block"), spread.alias("right_block"))
    others = [F.col(name).alias(f"other_{name}") for name in names]
    right = dealt.select("user_id", *others, spread.alias("left_block"), F.col("block").alias("right_block"))
    return left, right


def mirrored(half: DataFrame, *same: str) -> DataFrame:
    """Both directions of each pair (song_id, other_song_id, sq, other_sq) with the columns ``same``."""
    columns = ["song_id", "other_song_id", "sq", "other_sq"]
    swapped = ["other_song_id", "song_id", "other_sq", "sq"]
    # Both directions come from one row, so the pair join runs once.
    directions = F.array(
        *[F.struct(*[F.col(x).alias(name) for x, name in zip(order, columns)]) for order in (columns, swapped)]
    )
    return half.select(F.explode(directions).alias("p"), *same).select(
        "p.song_id", "p.other_song_id", *same, "p.sq", "p.other_sq"
    )


def cosine(dot: str = "dot", sq: str = "sq", other_sq: str = "other_sq"):
    """dot / sqrt(sq x other_sq), with the squares multiplied as doubles."""
    return F.col(dot).cast("double") / F.sqrt(
        F.col(sq).cast("double") * F.col(other_sq).cast("double")
    )


def cosine_pairs(
    interactions: DataFrame, block_rows: int | None = None, songs: DataFrame | None = None
) -> DataFrame:
    """Every ordered pair of songs with a shared listener and its cosine."""
    co = song_products(interactions) if songs is None else cooccurrence(interactions, block_rows, songs)
    return co.select(
        "song_id",
        "other_song_id",
        cosine().alias("similarity"),
        "shared_listeners",
        "dot",
        "sq",
        "other_sq",
    )


def neighbor_order():
    return [
        F.round(F.col("similarity"), SIMILARITY_PLACES).desc(),
        F.col("neighbor_id").asc(),
    ]


def top_neighbors(pairs: DataFrame, keep: int) -> DataFrame:
    """Each song's ``keep`` most similar other songs, ranked 1..keep.

    A literal row-number limit lets the planner cut every partition to
    ``keep`` rows per song before the shuffle to the song key.
    """
    if keep <= 0:
        return pairs.select(
            "song_id",
            F.col("other_song_id").alias("neighbor_id"),
            F.lit(0).alias("rank"),
            "similarity",
        ).where(F.lit(False))
    ranked = pairs.where(F.col("similarity") > 0).select(
        "song_id", F.col("other_song_id").alias("neighbor_id"), "similarity"
    )
    w = Window.partitionBy("song_id").orderBy(*neighbor_order())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= keep)
        .select("song_id", "neighbor_id", F.col("rank").cast("int"), "similarity")
    )


def usable_neighbors(n_neighbors: int) -> int:
    """Neighbour slots left once the song itself has taken one."""
    return max(1, int(n_neighbors)) - 1


def song_neighbors(
    interactions: DataFrame,
    n_neighbors: int = 5,
    block_rows: int | None = None,
    songs: DataFrame | None = None,
) -> DataFrame:
    """Nearest other songs of every song, or of those in ``songs``."""
    keep = usable_neighbors(n_neighbors)
    if songs is None and keep:
        return top_neighbors(song_products(interactions, keep), keep)
    return top_neighbors(cosine_pairs(interactions, block_rows, songs), keep)
