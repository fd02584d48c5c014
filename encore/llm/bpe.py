"""Byte-pair encoding and decoding of whole texts, exact at any length.

A long text is halved down to short parts, wherever the cuts fall, and the parts
are encoded together in parallel. Going back up the tree, a window around each
join is encoded again and widened until it agrees with both sides, which gives
the tokens of the unsplit text. This needs no white space, so it also holds for
base64, minified code and scripts without spaces.

The tokenizer must lower-case A-Z and separate tokens at white space and around
punctuation. So short texts, which don't gain from halving, are split there, and
each different piece is encoded once per task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from encore.llm.memory import released
from encore.llm.shingles import small_batches

# Longest text whose pieces between spaces are encoded on their own.
LONG_CHARS = 65_536
# Longest part of a longer text that is encoded in one go.
LEAF_CHARS = 4_096
# Tokens on each side of a join in its first window, and those that must agree.
FIRST_WINDOW = 16
AGREEING = 4
# Words of letters that no normalizer changes, and the end of a word with punctuation.
PLAIN_WORD = "^[a-zß-öø-ÿ]+$"
CLOSED_WORD = "([a-zß-öø-ÿ])([.,:;!?]+) "
# New words that are encoded as one line.
LINE_WORDS = 1_000
# Threads of a worker's tokenizer. More hardly help while all cores have tasks, and each keeps memory of its own.
THREADS = 2
# New pieces that are encoded at once. Each takes the tokenizer up to a kilobyte.
LEARNT_PIECES = 8_000
# Pieces, and ids of pieces, that a task remembers before it forgets them all.
REMEMBERED_PIECES = 300_000
REMEMBERED_IDS = 4_000_000


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of ``path`` with truncation and padding off."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Tokens:
    """Token ids with their character ranges in the whole text."""

    def __init__(self, ids: list[int], ranges: list[tuple[int, int]]):
        self.ids, self.ranges = ids, ranges

    @classmethod
    def of(cls, encoding, start: int) -> Tokens:
        return cls(encoding.ids, [(a + start, b + start) for a, b in encoding.offsets])


def _clean_start(tokens: Tokens, at: int) -> int:
    """The nearest index at or before ``at`` where a token starts its own character."""
    while 0 < at < len(tokens.ids) and tokens.ranges[at][0] < tokens.ranges[at - 1][1]:
        at -= 1
    return at


def _clean_end(tokens: Tokens, at: int) -> int:
    while 0 < at < len(tokens.ids) and tokens.ranges[at][0] < tokens.ranges[at - 1][1]:
        at += 1
    return at


def _join(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens, start: int, end: int) -> Tokens:
    """Tokens of ``text[start:end]`` from those of its two parts."""
    size = FIRST_WINDOW
    while True:
        a = _clean_start(left, max(0, len(left.ids) - size))
        b = _clean_end(right, min(len(right.ids), size))
        first = left.ranges[a][0] if a else start
        last = right.ranges[b - 1][1] if b < len(right.ids) else end
        window = Tokens.of(tokenizer.encode(text[first:last], add_special_tokens=False), first)
        agree_left = a == 0 or (
            window.ids[:AGREEING] == left.ids[a : a + AGREEING]
            and window.ranges[:AGREEING] == left.ranges[a : a + AGREEING]
        )
        agree_right = b == len(right.ids) or (
            window.ids[-AGREEING:] == right.ids[b - AGREEING : b]
            and window.ranges[-AGREEING:] == right.ranges[b - AGREEING : b]
        )
        if agree_left and agree_right:
            return Tokens(
                left.ids[:a] + window.ids + right.ids[b:],
                left.ranges[:a] + window.ranges + right.ranges[b:],
            )
        size *= 2


def encode_unsplit(tokenizer: Tokenizer, text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Token ids of one long text by tree concatenation."""
    bounds = [0, len(text)]
    while max(b - a for a, b in zip(bounds, bounds[1:])) > leaf_chars:
        middles = [(a + b) // 2 for a, b in zip(bounds, bounds[1:])]
        bounds = sorted({*bounds, *middles})
    spans = list(zip(bounds, bounds[1:]))
    leaves = tokenizer.encode_batch([text[a:b] for a, b in spans], add_special_tokens=False)
    level = [(a, b, Tokens.of(leaf, a)) for (a, b), leaf in zip(spans, leaves)]
    while len(level) > 1:
        pairs = zip(level[::2], level[1::2])
        joined = [(a, d, _join(tokenizer, text, x, y, a, d)) for (a, _, x), (_, d, y) in pairs]
        level = joined + level[len(joined) * 2 :]
    return level[0][2].ids


class Encoder:
    """Encodes texts by their pieces between spaces, remembering those it has met.

    Texts of over LONG_CHARS characters are halved instead, as a whole. So are
    those that may hold a special token, which lower-casing could create.
    """

    def __init__(self, tokenizer: Tokenizer):
        suffix = tokenizer.model.end_of_word_suffix
        if not suffix:
            raise ValueError("the tokenizer must mark the ends of words")
        self.tokenizer = tokenizer
        self.ends_word = np.array([tokenizer.id_to_token(i).endswith(suffix) for i in range(tokenizer.get_vocab_size())])
        # Lower-case words need no normalizer and no search for punctuation.
        self.words = Tokenizer.from_str(tokenizer.to_str())
        self.words.normalizer = normalizers.Sequence([])
        steps = [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        self.words.pre_tokenizer = pre_tokenizers.Sequence(steps)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, pieces: pa.Array) -> None:
        """Encode new pieces and number them."""
        plain = pc.match_substring_regex(pieces, PLAIN_WORD)
        words, others = pieces.filter(plain).to_pylist(), pieces.filter(pc.invert(plain)).to_pylist()
        lines = [" ".join(words[i : i + LINE_WORDS]) for i in range(0, len(words), LINE_WORDS)]
        found = [e.ids for e in self.words.encode_batch_fast(lines, add_special_tokens=False)]
        found += [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
        ends = np.cumsum(lengths)
        in_words = int(ends[len(lines) - 1]) if lines else 0
        ends = np.concatenate([np.flatnonzero(self.ends_word[ids[:in_words]]) + 1, ends[len(lines) :]])
        self.known.update(zip(chain(words, others), range(len(self.known), len(self.known) + len(pieces))))
        self.ends = np.concatenate([self.ends, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in turn, and the number of ids of each.

        They equal those of the tokenizer itself. A null text has none.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.or_(pc.greater(pc.utf8_length(texts), LONG_CHARS), pc.match_substring(texts, "<|"))
        # Those texts are encoded one by one, and the runs of others between them together.
        parts, at = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))], 0
        for row in [*np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist(), len(texts)]:
            if row > at:
                parts.append(self._encode_pieces(texts.slice(at, row - at)))
            if row < len(texts):
                ids = np.array(encode_unsplit(self.tokenizer, texts[row].as_py()), np.uint32)
                parts.append((ids, np.array([len(ids)])))
            at = row + 1
        return tuple(np.concatenate(column) for column in zip(*parts))

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # In this order, as ascii_lower garbles a slice of a longer array.
        lowered = pc.ascii_lower(pc.replace_substring(texts, "\n", " "))
        split = pc.split_pattern(pc.replace_substring_regex(lowered, CLOSED_WORD, r"\1 \2 "), " ")
        coded = pc.list_flatten(split).dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_PIECES or len(self.ids) > REMEMBERED_IDS:
            self._forget()
        new = [piece for piece in pieces if piece not in self.known]
        for at in range(0, len(new), LEARNT_PIECES):
            self._learn(pa.array(new[at : at + LEARNT_PIECES], pa.large_string()))
        places = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[coded.indices.to_numpy()]
        lengths = np.diff(self.ends)[places]
        before = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.repeat(self.ends[places] - before[:-1], lengths) + np.arange(before[-1])]
        bounds = before[np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))]
        return ids, np.diff(bounds)


class Decoder:
    """Decodes token ids, special tokens included."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        # Without a decoder of its own, a tokenizer joins the tokens with spaces.
        self.tokens = None
        if tokenizer.decoder is None:
            self.tokens = pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())])

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The text of each row; ``ids`` holds the ids of all rows in turn."""
        bounds = np.append(0, np.cumsum(lengths))
        if self.tokens is None:
            rows = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
            return pa.array(self.tokenizer.decode_batch(rows, skip_special_tokens=False), pa.string())
        rows = pa.LargeListArray.from_arrays(pa.array(bounds), self.tokens.take(pa.array(ids)))
        return pc.binary_join(rows, " ")


def packed(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The ids of each row as little-endian unsigned 32-bit integers."""
    offsets = np.append(0, 4 * np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])


def _shipped(tokenizer_path: str) -> str:
    """Where this executor has the tokenizer's file that Spark sent to it."""
    return SparkFiles.get(tokenizer_path.rsplit("/", 1)[-1])


def encode_texts(
    docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", decode: bool = False
) -> DataFrame:
    """Encode every whole text: ``key``, ``ids`` and, if asked, ``decoded``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    A null or empty text gives no ids and an empty decoded text. Each input row
    gives one output row. The tokenizer's file is sent to the executors with the
    job.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Read when the tokenizer first runs in this worker.
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        encoder = Encoder(load_tokenizer(_shipped(tokenizer_path)))
        decoder = Decoder(encoder.tokenizer) if decode else None
        for batch in small_batches(batches):
            ids, lengths = encoder.encode(batch.column("text"))
            columns = [batch.column("key"), packed(ids, lengths)]
            if decode:
                columns.append(decoder.decode(ids, lengths))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["key", "ids", "decoded"] if decode else ["key", "ids"]
    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, ids binary" + (", decoded string" if decode else "")
    return source.mapInArrow(lambda batches: released(run(batches)), schema).withColumnRenamed("key", key)


def decode_ids(
    encoded: DataFrame, tokenizer_path: str, key: str = "doc_id", ids: str = "ids"
) -> DataFrame:
    """Decode packed token ids to text: ``key``, ``decoded``. Null ids give an empty text."""
    encoded.sparkSession.sparkContext.addFile(tokenizer_path)
    source = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(load_tokenizer(_shipped(tokenizer_path)))
        for batch in small_batches(batches, "ids"):
            found = pc.fill_null(batch.column("ids"), b"")
            lengths = pc.binary_length(found).to_numpy() // 4
            ids = np.frombuffer(b"".join(found.to_pylist()), "<u4")
            yield pa.RecordBatch.from_arrays([batch.column("key"), decoder.decode(ids, lengths)], names=["key", "decoded"])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, decoded string").withColumnRenamed("key", key)
