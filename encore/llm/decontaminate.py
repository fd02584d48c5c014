"""Finding benchmark passages in training text, with some words replaced.

Spaced seeds look at fixed positions of a short window of words and ignore the
others, so a replaced word at an ignored position does not hide a copy. Seed
hashes of the benchmark are joined with those of every document, and each hit
is checked word by word along its alignment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import written

# 1: the word must agree; 0: it is ignored. However the replaced words of an
# overlap that counts are spread, one of these masks fits between them.
MASKS = ("111011", "11001011", "11111", "101111", "111101", "110111")
# A shorter item must be copied without any change.
LENIENT_WORDS = 10
# Shortest overlap that counts, and what a replaced word costs inside one.
MIN_OVERLAP = 13
MISMATCH = -3
# More than any stretch can score.
OUT_OF_REACH = 2**40
# Words of benchmark text handled in one pass; more text takes more passes.
BLOCK_WORDS = 2_000_000
WORD = re.compile(r"\w+")

FOUND = "doc_start long, item_start long, n_words long, n_equal long"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class Benchmark:
    """The seeds of a block of benchmark items, sorted by hash."""

    def __init__(self, items: list, texts: list[str | None]):
        self.vocabulary: dict[str, int] = {}
        rows = []
        for text in texts:
            rows.append([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)])
        self.items = items
        self.lengths = np.array([len(row) for row in rows], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)]).astype(np.int64)
        self.tokens = np.array([w for row in rows for w in row], np.int64)
        rng = np.random.default_rng(7)
        self.factors = rng.integers(1, 2**62, (len(MASKS), max(map(len, MASKS))), dtype=np.int64) * 2 + 1
        owner = np.repeat(np.arange(len(rows)), self.lengths)
        hashes, places = [], []
        for mask in range(len(MASKS)):
            found, at = self.seeds(self.tokens, mask)
            inside = owner[at] == owner[at + len(MASKS[mask]) - 1] if len(at) else np.zeros(0, bool)
            hashes.append(found[inside])
            places.append(at[inside])
        self.seed_hashes, self.seed_places = [], []
        for found, at in zip(hashes, places):
            order = np.argsort(found, kind="stable")
            self.seed_hashes.append(found[order])
            self.seed_places.append(at[order])

    def seeds(self, tokens: np.ndarray, mask: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes under one mask, and the places they start at.

        Token 0 is a word outside the benchmark; a seed that looks at one
        cannot match and is left out.
        """
        count = len(tokens) - len(MASKS[mask]) + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        looked_at = [i for i, bit in enumerate(MASKS[mask]) if bit == "1"]
        known = tokens > 0
        at = np.arange(count)
        for i in looked_at:
            at = at[known[at + i]]
        total = np.zeros(len(at), np.int64)
        with np.errstate(over="ignore"):
            for i in looked_at:
                total += tokens[at + i] * self.factors[mask, i]
        return total, at

    def overlaps(self, text: str | None) -> list[tuple[int, int, int, int, int]]:
        """(item, place in text, place in item, words, equal words), best one per item."""
        get = self.vocabulary.get
        tokens = np.array([get(w, 0) for w in words_of(text)], np.int64)
        shifts = []
        for mask in range(len(MASKS)):
            hashes, at = self.seeds(tokens, mask)
            low = np.searchsorted(self.seed_hashes[mask], hashes, "left")
            many = np.searchsorted(self.seed_hashes[mask], hashes, "right") - low
            if not many.any():
                continue
            hit = np.repeat(np.arange(len(hashes)), many)
            nth = np.arange(len(hit)) - np.repeat(np.cumsum(many) - many, many)
            place = self.seed_places[mask][low[hit] + nth]
            item = np.searchsorted(self.starts, place, "right") - 1
            shifts.append(np.stack([item, at[hit] - (place - self.starts[item])], axis=1))
        best: dict[int, tuple[int, int, int, int, int]] = {}
        for item, shift in np.unique(np.concatenate(shifts), axis=0) if shifts else ():
            found = self._verify(tokens, int(item), int(shift))
            if found and found[3] > best.get(found[0], (0,) * 5)[3]:
                best[found[0]] = found
        return list(best.values())

    def _verify(self, tokens: np.ndarray, item: int, shift: int) -> tuple[int, int, int, int, int] | None:
        """The best-scoring overlap of one item laid over the text at ``shift``.

        Only stretches that are long enough compete: a shorter one inside may
        score higher, but doesn't make the whole any less of a copy.
        """
        length = int(self.lengths[item])
        low, high = max(0, -shift), min(length, len(tokens) - shift)
        own = self.tokens[self.starts[item] + low : self.starts[item] + high]
        least = min(MIN_OVERLAP, length)
        if high - low < least:
            return None
        equal = own == tokens[low + shift : high + shift]
        if length < LENIENT_WORDS and not equal.all():
            return None
        run = np.concatenate([[0], np.cumsum(np.where(equal, 1, MISMATCH))])
        # A stretch begins and ends with an equal word.
        before = np.where(equal, run[:-1], OUT_OF_REACH)[: len(equal) - least + 1]
        gain = np.where(equal, run[1:], -OUT_OF_REACH)[least - 1 :] - np.minimum.accumulate(before)
        last = len(gain) - 1 - int(gain[::-1].argmax())
        if gain[last] >= 0:
            start, end = int(before[: last + 1].argmin()), last + least
        elif len(equal) == length and run[-1] >= 0:
            start, end = 0, length
        else:
            return None
        return item, low + shift + start, low + start, end - start, int(equal[start:end].sum())


def _blocks(benchmark: DataFrame, key: str, text: str, block_words: int) -> Iterator[tuple[Benchmark, bool]]:
    """The benchmark in blocks that fit one task's memory, and whether there are several."""
    items = benchmark.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    words = items.agg(F.sum(F.length("text") / 4)).first()[0] or 0
    blocks = int(words // block_words) + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block).collect()
        if rows:
            yield Benchmark([row["key"] for row in rows], [row["text"] for row in rows]), blocks > 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Documents that hold benchmark passages, one row per document and item.

    Returns ``key``, ``item_key``, where the longest overlap starts in each (in
    words), its length and its equal words. An overlap has at least 13 words,
    or the whole item if that is shorter; in it, each replaced word must be
    paid for by three equal ones. It begins and ends with an equal word, unless
    it is the whole item. Case, punctuation and white space are ignored. Items of
    under ten words must be copied without any change; those of under five are
    ordinary phrases and are never reported. Null and empty texts match nothing; an empty benchmark
    gives no rows. Every word of every document is searched; a benchmark of
    more than ``block_words`` is searched in several passes.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    types = source.schema["key"].dataType.simpleString(), benchmark.schema[item_key].dataType
    schema = f"key {types[0]}, item {types[1].simpleString()}, {FOUND}"

    def search(block: Benchmark, item_type: pa.DataType):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [
                    (row, *overlap)
                    for row, value in enumerate(batch.column("text"))
                    for overlap in block.overlaps(value.as_py())
                ]
                rows, items, *numbers = zip(*found) if found else [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key").take(pa.array(rows, pa.int64())),
                        pa.array([block.items[i] for i in items], item_type),
                        *(pa.array(column, pa.int64()) for column in numbers),
                    ],
                    names=names,
                )

        return run

    names = ["key", "item", "doc_start", "item_start", "n_words", "n_equal"]
    item_type = _arrow_type(benchmark, item_key)
    result = docs.sparkSession.createDataFrame([], schema)
    for block, several in _blocks(benchmark, item_key, item_text, block_words):
        found = source.mapInArrow(search(block, item_type), schema)
        # Once its rows are written, a block leaves the driver's memory.
        result = result.unionByName(written(found, "passages") if several else found)
    return result.withColumnsRenamed({"key": key, "item": item_key})


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    return df.select(column).limit(0).toArrow().schema.field(0).type
