"""Products of all song vectors, summed where they are built.

A pair of songs gets one product from each listener of both, so there are far
more products than plays. They would not fit a shuffle. Instead, songs are dealt
into blocks, whose packed plays are stored once. Each task reads one block and,
one after the other, those that it meets. It adds up the products of a few songs
at a time and returns finished pairs, or only the nearest songs. So no play is
shuffled for each block that it meets, and no product moves at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.joins import with_known_size

# Plays (one for each listener and song) that a task holds at most, on average.
TASK_CELLS = 8_000_000
# Smaller tables get fewer plays to a block, so that all cores have work.
LEAST_CELLS, PARALLEL_BLOCKS = 20_000, 12
# Plays that a block meets in one task, about 5 bytes each while packed.
STREAMED_CELLS = 25_000_000
# Plays packed at once, products added up at once, and pairs sorted at once.
PACKED_CELLS = 500_000
PRODUCTS = 1_000_000
PAIRS = 1_000_000
# Rows returned at once.
RETURNED = 100_000
# Steps between similarities 0 and 1 that count as different, see SIMILARITY_PLACES.
STEPS = 10**12
# A similarity this close to the middle of two steps may be rounded to either.
UNSURE = 1e-3

PAIR_SCHEMA = "song_id long, other_song_id long, dot long, shared_listeners long, sq long, other_sq long"
NEAREST_SCHEMA = "song_id long, other_song_id long, similarity double"
CELL_COLUMNS = ["user_id", "song_id", "play_count"]
ASKED_COLUMNS = ["met", "song_id", "other_song_id"]


def block_count(cells: int, task_cells: int = TASK_CELLS) -> int:
    """Blocks of songs for so many plays."""
    return max(-(-2 * cells // task_cells), min(PARALLEL_BLOCKS, -(-cells // LEAST_CELLS)), 1)


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, all their first bytes first, which compresses well."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: pa.Scalar, n: int) -> np.ndarray:
    data = pa.decompress(packed.as_buffer(), 8 * n, codec="zstd")
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def unpacked_rows(batch: pa.RecordBatch, names: list[str], before: str = "") -> Iterator[tuple[np.ndarray, ...]]:
    """The columns ``names`` that each row of ``batch`` holds packed."""
    columns = [batch[before + name] for name in names]
    for row, n in enumerate(batch[f"{before}n"].to_pylist()):
        yield tuple(_unpacked(column[row], n) for column in columns)


def packed_rows(rows: DataFrame, names: list[str]) -> DataFrame:
    """One row for each ``block``, which packs all values of each column into one binary.

    ``n`` is their number. Values are packed before they move, ordered by song.
    """

    def pack(blocks: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
        order = np.lexsort((columns[names.index("song_id")], blocks))
        blocks = blocks[order]
        firsts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
        packed = [pa.array([_packed(part) for part in np.split(c[order], firsts[1:])], pa.binary()) for c in columns]
        sizes = np.diff(np.append(firsts, len(blocks)))
        return pa.RecordBatch.from_arrays([pa.array(blocks[firsts]), pa.array(sizes), *packed], names=["block", "n", *names])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= PACKED_CELLS:
                yield pack(*_columns(held, names))
                held, size = [], 0
        if size:
            yield pack(*_columns(held, names))

    def whole(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [row for batch in batches for row in unpacked_rows(batch, names)]
        columns = [np.concatenate(column) for column in zip(*found)]
        yield pack(np.full(len(columns[0]), key[0].as_py(), np.int32), columns)

    schema = "block int, n long, " + ", ".join(f"{name} binary" for name in names)
    longs = rows.select("block", *[F.col(name).cast("long").alias(name) for name in names])
    return longs.mapInArrow(parts, schema).groupBy("block").applyInArrow(whole, schema)


def _columns(batches: list[pa.RecordBatch], names: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    table = pa.Table.from_batches(batches)
    return table["block"].to_numpy(), [table[name].to_numpy() for name in names]


class Vectors:
    """The vectors of one block's songs, as plays in the order of their songs."""

    def __init__(self, parts: list[tuple[np.ndarray, ...]]):
        """``parts`` hold listeners, songs and plays."""
        user, song, plays = (np.concatenate(column) for column in zip(*parts))
        order = np.argsort(song, kind="stable")
        song = song[order]
        self.users, self.plays = user[order], plays[order]
        new = np.ones(len(song), bool)
        new[1:] = song[1:] != song[:-1]
        first = np.flatnonzero(new)
        self.ids = song[first]
        self.songs = np.cumsum(new, dtype=np.int32) - np.int32(1)
        self.squares = np.add.reduceat(self.plays * self.plays, first)


def pair_sums(left: Vectors, right: Vectors) -> Iterator[tuple[np.ndarray, ...]]:
    """Pairs with a shared listener: both songs' places, dot product and listeners.

    All pairs of a left song come together. If both blocks are one, each pair
    comes once.
    """
    # Its songs are in order already.
    order = np.argsort(right.users, kind="stable")
    users, songs, plays = right.users[order], right.songs[order], right.plays[order]
    if left is right:
        start = np.empty(len(order), np.int64)
        start[order] = np.arange(1, len(order) + 1)
    else:
        start = np.searchsorted(users, left.users)
    lengths = np.searchsorted(users, left.users, "right") - start
    met = np.flatnonzero(lengths)
    start, lengths, own, counts = start[met], lengths[met], left.songs[met], left.plays[met]
    ends = np.cumsum(lengths)
    width = max(1, len(right.ids))
    held = [np.zeros(0, np.int64)] * 3
    a = 0
    while a < len(met):
        before = ends[a] - lengths[a]
        b = max(a + 1, int(np.searchsorted(ends, before + PRODUCTS, "right")))
        times = lengths[a:b]
        at = np.repeat(start[a:b] - (ends[a:b] - times - before), times) + np.arange(ends[b - 1] - before)
        keys = np.concatenate([held[0], np.repeat(own[a:b].astype(np.int64) * width, times) + songs[at]])
        dots = np.concatenate([held[1], np.repeat(counts[a:b], times) * plays[at]])
        shared = np.concatenate([held[2], np.ones(len(at), np.int64)])
        by_key = np.argsort(keys)
        keys = keys[by_key]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sums = [keys[first], np.add.reduceat(dots[by_key], first), np.add.reduceat(shared[by_key], first)]
        # The last song may have more listeners to come.
        done = len(first) if b == len(met) else int(np.searchsorted(sums[0], int(own[b]) * width))
        held = [column[done:] for column in sums]
        mine, other = np.divmod(sums[0][:done], width)
        real = slice(None) if left is not right else mine != other
        yield mine[real], other[real], sums[1][:done][real], sums[2][:done][real]
        a = b


class Nearest:
    """The ``keep`` most similar other songs of each song of one block, found piece by piece.

    Equal similarities go by the lower id. Those whose rounding is unsure are
    kept beside the others.
    """

    def __init__(self, ids: np.ndarray, keep: int):
        self.ids, self.keep = ids, keep
        # The lowest step that can still be among the nearest.
        self.least = np.zeros(len(ids), np.int64)
        self.kept, self.unsure, self.new = [], [], 0

    def add(self, songs: np.ndarray, others: np.ndarray, similarity: np.ndarray) -> None:
        exact = similarity * STEPS
        steps = np.rint(exact).astype(np.int64)
        near = np.flatnonzero((similarity > 0) & (steps + 1 >= self.least[songs]))
        sure = np.abs(exact[near] % 1 - 0.5) > UNSURE
        for found, rows in ((self.kept, near[sure]), (self.unsure, near[~sure])):
            found.append((songs[rows], others[rows], similarity[rows], steps[rows]))
        self.new += len(near)
        if self.new > PAIRS:
            self._cut()

    def _cut(self) -> None:
        songs, others, similarity, steps = (np.concatenate(column) for column in zip(*self.kept))
        # First by similarity alone, which leaves few rows to be sorted by id too.
        order = np.lexsort((-steps, songs)) if len(self.ids) >= 1 << 22 else np.argsort((songs << 41) - steps)
        place = _places(songs[order])
        last = order[place == self.keep - 1]
        self.least[songs[last]] = steps[last]
        rows = np.flatnonzero(steps >= self.least[songs])
        rows = rows[np.lexsort((others[rows], -steps[rows], songs[rows]))]
        rows = rows[_places(songs[rows]) < self.keep]
        self.kept = [(songs[rows], others[rows], similarity[rows], steps[rows])]
        self.new = 0

    def rows(self) -> Iterator[tuple[np.ndarray, ...]]:
        """``song_id``, ``other_song_id`` and ``similarity``."""
        if self.kept:
            self._cut()
        for songs, others, similarity, steps in self.kept + self.unsure:
            near = steps + 1 >= self.least[songs]
            yield self.ids[songs[near]], others[near], similarity[near]


def _places(groups: np.ndarray) -> np.ndarray:
    """Each row's place in its run of equal values, from 0."""
    first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])[: len(groups)])
    return np.arange(len(groups)) - np.repeat(first, np.diff(np.append(first, len(groups))))


def _pair_rows(left: Vectors, right: Vectors, keys: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Both directions of all pairs, or of those with one of the ``keys``."""
    for mine, other, dot, shared in pair_sums(left, right):
        if keys is not None:
            asked = np.isin(mine * len(right.ids) + other, keys)
            mine, other, dot, shared = mine[asked], other[asked], dot[asked], shared[asked]
        a, b = (left.ids[mine], left.squares[mine]), (right.ids[other], right.squares[other])
        yield a[0], b[0], dot, shared, a[1], b[1]
        yield b[0], a[0], dot, shared, b[1], a[1]


def _add_nearest(nearest: Nearest, left: Vectors, right: Vectors) -> None:
    for mine, other, dot, _ in pair_sums(left, right):
        squares = left.squares[mine].astype(np.float64) * right.squares[other].astype(np.float64)
        similarity = dot.astype(np.float64) / np.sqrt(squares)
        nearest.add(mine, right.ids[other], similarity)
        if left is right:
            nearest.add(other, left.ids[mine], similarity)


def _block(song: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.col(song).cast("long")), F.lit(blocks)).cast("int")


def _leads(block: Column, other: Column) -> Column:
    """Whether ``block`` comes first where the two meet. Each block leads about half of the others."""
    return F.when((block + other) % 2 == 0, block <= other).otherwise(block > other)


def song_blocks(interactions: DataFrame, task_cells: int) -> tuple[DataFrame, int, int]:
    """The packed plays of each block of songs in shared storage, and the numbers of blocks and plays."""
    cells = with_known_size(interactions.select(*CELL_COLUMNS).dropna(), "cells")
    n = cells.count()
    blocks = block_count(n, task_cells)
    packed = packed_rows(cells.withColumn("block", _block("song_id", blocks)), CELL_COLUMNS)
    return with_known_size(packed, "song-blocks"), blocks, n


def _meetings(left: DataFrame, right: DataFrame, blocks: int, cells: int, once: bool) -> DataFrame:
    """Each block of ``left`` beside each of ``right``, or with ``once`` each two blocks in one order.

    Every task reads the blocks it needs from storage, so none is shuffled for
    each block that it meets. All that a block meets in a task come in turn.
    """
    others = right.toDF(*[f"other_{name}" for name in right.columns]).coalesce(-(-cells // STREAMED_CELLS) or 1)
    wanted = _leads(F.col("block"), F.col("other_block")) if once else F.lit(True)
    return left.repartitionByRange(blocks, "block").hint("shuffle_replicate_nl").join(others, wanted)


def _met_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Vectors, Vectors]]:
    """Each row of ``batches`` with the vectors of its two blocks."""
    number = left = None
    for batch in batches:
        for at in range(len(batch)):
            row = batch.slice(at, 1)
            if row["block"][0].as_py() != number:
                number = row["block"][0].as_py()
                left = Vectors(list(unpacked_rows(row, CELL_COLUMNS)))
            same = row["other_block"][0].as_py() == number
            yield row, left, left if same else Vectors(list(unpacked_rows(row, CELL_COLUMNS, "other_")))


def _returned(found: Iterable[tuple[np.ndarray, ...]], schema: str) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in schema.split(", ")]
    for columns in found:
        for at in range(0, len(columns[0]), RETURNED):
            yield pa.RecordBatch.from_arrays([pa.array(c[at : at + RETURNED]) for c in columns], names=names)


def song_products(interactions: DataFrame, keep: int | None = None, task_cells: int = TASK_CELLS) -> DataFrame:
    """Every ordered pair of songs with a shared listener, as PAIR_SCHEMA says.

    With ``keep``, only pairs that can be among a song's ``keep`` most similar,
    as NEAREST_SCHEMA says: those that each task finds for its songs.
    """
    packed, blocks, cells = song_blocks(interactions, task_cells)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, left, right in _met_vectors(batches):
            yield from _returned(_pair_rows(left, right), PAIR_SCHEMA)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        songs = found = None
        for _, left, right in _met_vectors(batches):
            if left is not songs:
                if found:
                    yield from _returned(found.rows(), NEAREST_SCHEMA)
                songs, found = left, Nearest(left.ids, keep)
            _add_nearest(found, left, right)
        if found:
            yield from _returned(found.rows(), NEAREST_SCHEMA)

    met = _meetings(packed, packed, blocks, cells, once=keep is None)
    return met.mapInArrow(pairs, PAIR_SCHEMA) if keep is None else met.mapInArrow(nearest, NEAREST_SCHEMA)


def chosen_products(interactions: DataFrame, chosen: DataFrame, task_cells: int = TASK_CELLS) -> DataFrame:
    """The pairs of ``song_products`` that ``chosen`` (song_id, other_song_id) names, in both directions.

    ``chosen`` may name a pair in one direction or both, but not twice in one.
    """
    packed, blocks, cells = song_blocks(interactions, task_cells)
    own, other = _block("song_id", blocks), _block("other_song_id", blocks)
    leads = _leads(own, other)
    asked = chosen.select(
        F.when(leads, own).otherwise(other).alias("block"),
        F.when(leads, other).otherwise(own).alias("met"),
        "song_id",
        "other_song_id",
    )
    asked = packed_rows(asked, ASKED_COLUMNS).toDF("block", *[f"asked_{name}" for name in ("n", *ASKED_COLUMNS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking = None
        for row, left, right in _met_vectors(batches):
            if left is not asking:
                asking, (met, *pair) = left, next(unpacked_rows(row, ASKED_COLUMNS, "asked_"))
            here = met == row["other_block"][0].as_py()
            if here.any():
                songs, others = (column[here] for column in pair)
                keys = np.unique(np.concatenate([_keys(left, right, songs, others), _keys(left, right, others, songs)]))
                yield from _returned(_pair_rows(left, right, keys), PAIR_SCHEMA)

    asking = with_known_size(packed.join(asked, "block"), "asked-products")
    return _meetings(asking, packed, blocks, cells, once=True).mapInArrow(run, PAIR_SCHEMA)


def _keys(left: Vectors, right: Vectors, songs: np.ndarray, others: np.ndarray) -> np.ndarray:
    """A number for each pair of a left and a right song; other pairs are left out."""
    known = np.isin(songs, left.ids) & np.isin(others, right.ids)
    return np.searchsorted(left.ids, songs[known]) * len(right.ids) + np.searchsorted(right.ids, others[known])
