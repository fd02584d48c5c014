"""Near copies of texts by weighted MinHash over five-word shingles.

Shingles weigh their count in the text times their inverse document frequency.
Improved consistent weighted sampling draws samples that two texts share with a
probability equal to their weighted Jaccard similarity. Texts that share a band
of samples are candidates, and each candidate link is checked on the full
shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.memory import released
from encore.llm.shingles import ShingleHasher, small_batches
from encore.llm.storage import written
from encore.operators.joins import spread_join

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Sums of weights may fall short of an exact similarity by this much.
ROUNDING = 1e-9
BANDS = 16
BAND_SAMPLES = 4
# When a link is checked, shingles in fewer than this share of texts all weigh the
# same. The share is high so that a large group of near copies isn't pulled apart by
# its own size. Samples are drawn with all weights as they are.
COMMON_SHARE = 0.5
HIGHEST_WEIGHT = 1 + math.log(1 / COMMON_SHARE)
COUNTER_BITS = 20
COUNTERS = 1 << COUNTER_BITS
# Parts of the counters that tasks add up.
COUNTER_PARTS = 64
DRAWS = 65_536
# Bits of the filter that finds candidate texts where they are read.
FILTER_BITS = 1 << 23
# Shingles handled at once while sampling.
CHUNK = 200_000
# About how many shingles and texts of one bucket are compared with another such block.
BLOCK_SHINGLES = 20_000
BLOCK_TEXTS = 128


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))


def text_frequencies(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, int]:
    """In how many texts each shingle is, by the first bits of its hash, and the number of texts.

    Shingles whose hashes begin alike share one of COUNTERS counters. So the table
    has the same size for any number of texts, and a rare shingle counts as one
    in about a text's mean length / COUNTERS of all texts.
    """
    texts = docs.select(F.col(text).cast("string").alias("text")).where("text is not null")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(COUNTERS, np.int64)
        for _, shingles, lengths in _sorted_shingles(batches):
            new = np.ones(len(shingles), bool)
            new[1:] = shingles[1:] != shingles[:-1]
            new[np.cumsum(lengths) - lengths] = True
            sums += np.bincount(_counter(shingles[new]), minlength=COUNTERS)
        parts = sums.reshape(COUNTER_PARTS, -1)
        used = np.flatnonzero(parts.any(axis=1))
        sent = pa.array([parts[part].tobytes() for part in used], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(used), sent], names=["part", "sums"])

    def total(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(np.frombuffer(row.as_buffer(), np.int64) for batch in batches for row in batch["sums"])
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([sums.tobytes()])], names=["part", "sums"])

    schema = "part long, sums binary"
    found = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), np.int64)
    for row in texts.mapInArrow(add_up, schema).groupBy("part").applyInArrow(total, schema).collect():
        found[row["part"]] = np.frombuffer(row["sums"], np.int64)
    return found.ravel(), texts.count()


def _counter(shingles: np.ndarray) -> np.ndarray:
    """The first bits of 64-bit hashes, or of their upper 32 bits."""
    return (shingles >> (8 * shingles.itemsize - COUNTER_BITS)) & (COUNTERS - 1)


class Weights:
    """The inverse document frequency weight of every shingle."""

    def __init__(self, frequencies: np.ndarray, texts: int):
        self.table = (1 + np.log(max(texts, 1) / np.clip(frequencies, 1, max(texts, 1)))).astype(np.float32)

    def limited(self) -> Weights:
        """The same weights, but at most HIGHEST_WEIGHT."""
        result = copy(self)
        result.table = np.minimum(self.table, np.float32(HIGHEST_WEIGHT))
        return result

    def of(self, shingles: np.ndarray) -> np.ndarray:
        return self.table[_counter(shingles)].astype(np.float64)

    def similarity(self, a: np.ndarray, b: np.ndarray) -> float:
        """Weighted Jaccard similarity of two texts given by their shingles."""
        every, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        idf = self.of(every)
        left = np.bincount(place[: len(a)], minlength=len(every)) * idf
        right = np.bincount(place[len(a) :], minlength=len(every)) * idf
        return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


class Sampler:
    """Consistent weighted samples, combined into band hashes."""

    def __init__(self, weights: Weights, bands: int = BANDS, band_samples: int = BAND_SAMPLES):
        self.weights, self.bands, self.band_samples = weights, bands, band_samples
        rng = np.random.default_rng(11)
        self.r = rng.gamma(2, 1, DRAWS)
        self.log_c = np.log(rng.gamma(2, 1, DRAWS))
        self.beta = rng.random(DRAWS)
        self.mix = rng.integers(1, 2**63, bands * band_samples, dtype=np.uint64) | np.uint64(1)

    def bands_of(self, shingles: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Band hashes, one row per text; ``shingles`` holds each text's sorted shingles in turn."""
        owner = np.repeat(np.arange(len(lengths)), lengths)
        new = np.ones(len(shingles), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
        at = np.flatnonzero(new)
        times = np.diff(np.append(at, len(shingles)))
        distinct = shingles[at]
        log_weight = np.log(times * self.weights.of(distinct))
        first = np.searchsorted(owner[at], np.arange(len(lengths)))
        hashes = distinct.view(np.uint64)
        result = np.zeros((len(lengths), self.bands), np.uint64)
        for k, factor in enumerate(self.mix):
            draw = ((hashes * factor) >> np.uint64(48)).astype(np.int64)
            r, beta = self.r[draw], self.beta[draw]
            level = np.floor(log_weight / r + beta)
            log_a = self.log_c[draw] - r * (level - beta + 1)
            # The smallest value names its shingle's draw and level, so it is the sample.
            sample = np.minimum.reduceat(log_a, first).view(np.uint64)
            band = result[:, k // self.band_samples]
            band[:] = (band ^ sample) * np.uint64(0x9E3779B97F4A7C15)
            band ^= band >> np.uint64(29)
        return result.view(np.int64)


def _sorted_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches without the texts that have no word, each text's shingles sorted, and their numbers."""
    hasher = ShingleHasher(SHINGLE_WORDS)
    for batch in small_batches(batches):
        shingles, lengths = hasher.shingles(batch.column("text"))
        shingles = shingles.view(np.int64)
        ends = np.cumsum(lengths)
        for start, end in zip(ends - lengths, ends):
            shingles[start:end].sort()
        yield batch.filter(pa.array(lengths > 0)), shingles, lengths[lengths > 0]


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values))


def band_texts(texts: DataFrame, weights: Weights) -> DataFrame:
    """``key``, ``digest`` and the band hashes of every text with a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(weights)
        for batch, shingles, lengths in _sorted_shingles(batches):
            ends = np.append(0, np.cumsum(lengths))
            start = 0
            while start < len(batch):
                # As many texts as fit a chunk, one at least.
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + CHUNK, "right")) - 1)
                bands = sampler.bands_of(shingles[ends[start] : ends[stop]], lengths[start:stop])
                rows = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays(
                    [rows["key"], rows["digest"], _lists(bands.ravel(), np.full(len(bands), bands.shape[1]))],
                    names=["key", "digest", "bands"],
                )
                start = stop

    kind = texts.schema["key"].dataType.simpleString()
    return texts.select("key", F.md5("text").alias("digest"), "text").mapInArrow(
        lambda batches: released(run(batches)), f"key {kind}, digest string, bands array<bigint>"
    )


def _slot(key: str = "key") -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))


def key_filter(keys: DataFrame) -> np.ndarray:
    """A Bloom filter of the column ``key``: true in the slot of every key.

    It has the same size for any number of keys. With very many, more texts pass
    that aren't wanted, which costs work but changes nothing.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (_slot() % 64).cast("int"))
    words = keys.groupBy(F.floor(_slot() / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    filled = np.zeros(FILTER_BITS // 64, np.int64)
    filled[words["word"].to_numpy()] = words["bits"].to_numpy()
    return np.unpackbits(filled.astype("<i8").view(np.uint8), bitorder="little").astype(bool)


def shingle_texts(texts: DataFrame, weights: Weights, wanted: np.ndarray) -> DataFrame:
    """``key``, sorted shingles and their total weight for the texts that pass the filter ``wanted``.

    Shingles keep the upper 32 bits of their hash, enough to compare two texts.
    """
    packed = np.packbits(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passing = np.unpackbits(packed).astype(bool)
        found = (batch.filter(pa.array(passing[batch["slot"].to_numpy()])) for batch in batches)
        for batch, shingles, lengths in _sorted_shingles(batch for batch in found if len(batch)):
            totals = np.add.reduceat(weights.of(shingles), np.cumsum(lengths) - lengths) if len(lengths) else []
            yield pa.RecordBatch.from_arrays(
                [batch["key"], _lists((shingles >> 32).astype(np.int32), lengths), pa.array(totals, pa.float64())],
                names=["key", "shingles", "weight"],
            )

    kind = texts.schema["key"].dataType.simpleString()
    rows = texts.select("key", "text", _slot().alias("slot"))
    return rows.mapInArrow(
        lambda batches: released(run(batches)), f"key {kind}, shingles array<int>, weight double"
    )


def verify_links(pairs: DataFrame, texts: DataFrame, weights: Weights, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose weighted Jaccard similarity reaches ``similarity``."""
    left = texts.select(F.col("key").alias("a"), F.col("shingles").alias("left"))
    right = texts.select(F.col("key").alias("b"), F.col("shingles").alias("right"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [batch.column("left"), batch.column("right")]
            near = [
                weights.similarity(*(np.asarray(side[i].values) for side in sides)) >= similarity - ROUNDING
                for i in range(len(batch))
            ]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.join(right, "b").join(left, "a").mapInArrow(run, f"a {kind}, b {kind}")


class Block:
    """Some texts of a bucket, with their shingles in one array."""

    def __init__(self, texts: pa.StructArray):
        lists = texts.field("shingles")
        self.keys, self.components = texts.field("key"), texts.field("component")
        self.places, self.totals = texts.field("place").to_numpy(), texts.field("weight").to_numpy()
        self.shingles = lists.flatten().to_numpy()
        self.owners = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())

    def counts(self, shingles: np.ndarray) -> np.ndarray:
        """How often each text, by row, holds each of the sorted ``shingles``."""
        at = np.minimum(np.searchsorted(shingles, self.shingles), len(shingles) - 1)
        known = shingles[at] == self.shingles
        cells = self.owners[known] * len(shingles) + at[known]
        return np.bincount(cells, minlength=len(self.keys) * len(shingles)).reshape(len(self.keys), -1)


def links_between(
    leaders: Block, others: Block, weights: Weights, similarity: float, before: int, now: int
) -> Iterator[tuple[int, int]]:
    """Links that connect components, as positions in both blocks.

    Texts with a place from ``before`` up to ``now`` lead. Each is compared with
    the texts of a later place that are not in its component yet.
    """
    common = np.intersect1d(leaders.shingles, others.shingles)
    if not len(common):
        return
    idf = weights.of(common)
    own, theirs = leaders.counts(common), others.counts(common)
    components = pa.concat_arrays([leaders.components, others.components])
    labels = components.dictionary_encode().indices.to_numpy().copy()
    its_labels, labels_there = labels[: len(own)], labels[len(own) :]
    for i in np.flatnonzero((leaders.places >= before) & (leaders.places < now)):
        rest = np.flatnonzero((others.places > leaders.places[i]) & (labels_there != its_labels[i]))
        held = np.flatnonzero(own[i])
        shared = np.minimum(theirs[np.ix_(rest, held)], own[i, held]) @ idf[held]
        near = rest[shared >= (similarity - ROUNDING) * (leaders.totals[i] + others.totals[rest] - shared)]
        for j in near:
            if labels_there[j] != its_labels[i]:
                yield int(i), int(j)
                labels[labels == labels_there[j]] = its_labels[i]


def link_blocks(members: DataFrame, weights: Weights, similarity: float, before: int, now: int) -> DataFrame:
    """Links ``a``, ``b`` between components inside buckets, led by places from ``before`` up to ``now``.

    Members of a bucket travel in blocks, and block meets block. So a large
    bucket moves each text a few times, not once for every text it is compared with.
    """
    sizes = members.groupBy("bucket").agg(
        F.ceil(F.greatest(F.sum(F.size("shingles")) / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_TEXTS)).alias("blocks")
    )
    texts = F.collect_list(F.struct("key", "component", "place", "weight", "shingles"))
    blocks = written(
        members.join(sizes, "bucket")
        .groupBy("bucket", F.floor(F.col("place") / (F.col("size") + 1) * F.col("blocks")).alias("block"))
        .agg(texts.alias("texts"), F.min("place").alias("low"), F.max("place").alias("high")),
        "blocks",
    )
    leading = blocks.where((F.col("high") >= before) & (F.col("low") < now)).select(
        "bucket", F.col("block").alias("its_block"), F.col("texts").alias("leaders")
    )
    met = blocks.join(leading, "bucket").where("block >= its_block").select("leaders", "texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for led, texts in zip(batch.column("leaders"), batch.column("texts")):
                leaders, others = Block(led.values), Block(texts.values)
                found = list(links_between(leaders, others, weights, similarity, before, now))
                a, b = zip(*found) if found else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [leaders.keys.take(pa.array(a, pa.int64())), others.keys.take(pa.array(b, pa.int64()))],
                    names=["a", "b"],
                )

    kind = members.schema["key"].dataType.simpleString()
    return met.mapInArrow(run, f"a {kind}, b {kind}")


def link_candidates(buckets: DataFrame, texts: DataFrame, weights: Weights, similarity: float) -> DataFrame:
    """``node`` and ``component`` of the texts linked inside ``buckets``.

    ``buckets`` has the columns ``bucket`` and ``key``. Not all pairs of a
    bucket are compared. In each round some members lead: they are compared
    with those later members that they aren't yet connected to. The one that
    shares its bands with most other texts, most likely the original, leads
    first; then about 64 members, and so on until the bucket is connected or
    all have led. So a large group of copies is done after the first round, and
    no link between unconnected texts is left out.
    """
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    reach = buckets.join(sizes, "bucket").groupBy("key").agg(F.sum("n").alias("reach"))
    turn = F.shiftrightunsigned(F.xxhash64("bucket", "key"), 11) / float(2**53)
    members = buckets.join(reach, "key").select("bucket", "key", turn.alias("turn"), (-F.col("reach")).alias("rank"))
    members = written(members.select("bucket", "key", "turn", F.struct("rank", "turn").alias("order")), "buckets")
    firsts = members.groupBy("bucket").agg(F.min_by("key", "order").alias("leader"))
    pairs = (
        members.join(firsts, "bucket")
        .where("key != leader")
        .select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b"))
        .distinct()
    )
    links = verify_links(pairs, texts.select("key", "shingles"), weights, similarity)
    labels = connected_components(links)
    before, now = 1, 64
    while True:
        tagged = members.join(labels, F.col("key") == F.col("node"), "left").withColumn(
            "component", F.coalesce("component", "key")
        )
        # The first has met all others, so two members have nothing left to compare.
        unconnected = (
            tagged.groupBy("bucket")
            .agg(
                F.min("component").alias("low"),
                F.max("component").alias("high"),
                F.min("order").alias("first"),
                F.count(F.lit(1)).alias("size"),
            )
            .where(f"low < high and size > 2 and size + 1 > {before}")
            .drop("low", "high")
        )
        left = written(
            tagged.join(unconnected, "bucket")
            .where("order != first")
            .select("bucket", "key", "component", "size", (1 + F.col("turn") * F.col("size")).alias("place")),
            "unconnected",
        )
        if left.where(F.col("place") >= before).isEmpty():
            return labels
        links = link_blocks(left.join(texts, "key"), weights, similarity, before, now)
        labels = connected_components(
            links.union(labels.select(F.col("node").alias("a"), F.col("component").alias("b")))
        )
        before, now = now, now * 64


def group_near_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """``key`` and ``class_id``, the smallest key among the text's copies.

    Equal texts share a class, and so do texts joined by a chain of links of at
    least ``similarity``. A text that is null or has no word is a class of its
    own. Each input row gives one output row.
    """
    texts = _texts(docs, key, text)
    weights = Weights(*text_frequencies(docs, text))
    checking = weights.limited()
    # One text stands for all that equal it.
    banded = written(band_texts(texts, weights), "banded-texts")
    distinct = banded.groupBy("digest").agg(F.min("key").alias("first"))
    entries = banded.join(distinct, banded["key"] == distinct["first"], "left_semi").select(
        "key", F.posexplode("bands").alias("band", "value")
    )
    entries = written(entries.select("key", F.xxhash64("band", "value").alias("bucket")), "bands")
    shared = entries.groupBy("bucket").count().where("count > 1").select("bucket")
    buckets = written(entries.join(shared, "bucket"), "shared-bands")
    candidates = written(shingle_texts(texts, checking, key_filter(buckets)), "candidate-texts")
    labels = link_candidates(buckets, candidates, checking, similarity)
    classes = distinct.join(labels, F.col("first") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first").alias("class_id")
    )
    rows = written(texts.select("key", F.md5("text").alias("digest")), "digests")
    # A text may have very many copies.
    return spread_join(rows, classes, ["digest"], "key", "left").select(
        F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id")
    )
