"""Language identification by words first, character n-grams second.

A word that the model knows scores its log frequency in each language. An
unknown word falls back to its longest character n-grams that the model
knows: five characters, then four, and so on down to one. The language with
the highest total wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.memory import released

UNDETERMINED = "und"
LONGEST_GRAM = 5
WORD = re.compile(r"[^\W\d_]+")
# Words remembered per task before the memory is emptied.
REMEMBERED_WORDS = 300_000


@dataclass
class Scores:
    """Log scores of ``entries``, each a row of ``table`` with one column for each language, the best at 0."""

    entries: pa.Array
    table: np.ndarray

    def rows(self) -> dict[str, int]:
        return dict(zip(self.entries.to_pylist(), range(len(self.entries))))


@dataclass
class LanguageModel:
    """Scores of words and of character n-grams, packed as Spark sends them to every task."""

    languages: list[str]
    words: Scores
    grams: Scores


class WordScorer:
    """Looks up words in a model."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.words, self.grams = model.words.rows(), model.grams.rows()

    def scores(self, word: str) -> np.ndarray | None:
        """Log score of one lower-case word in each language, best one at 0.

        None if the model knows neither the word nor any of its characters.
        """
        known = self.words.get(word)
        if known is not None:
            return self.model.words.table[known]
        padded = f"<{word}>"
        for size in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            # Alone, the marks of a word's ends say nothing about the word.
            within = padded if size > 1 else word
            found = [
                self.grams[gram]
                for gram in (within[i : i + size] for i in range(len(within) - size + 1))
                if gram in self.grams
            ]
            if found:
                return self.model.grams.table[found].mean(axis=0)
        return None


def _log_shares(counts: pa.Table, languages: list[str]) -> Scores:
    """Smoothed log frequency of each entry per language, shifted to a best of 0."""
    entries = counts["entry"].combine_chunks().dictionary_encode()
    table = np.zeros((len(entries.dictionary), len(languages)))
    position = pc.index_in(counts["lang"], pa.array(languages, pa.string()))
    table[entries.indices.to_numpy(), position.to_numpy()] = counts["n"].to_numpy()
    logs = np.log((table + 0.5) / (1 + table.sum(axis=0)))
    return Scores(entries.dictionary, logs - logs.max(axis=1, keepdims=True, initial=-np.inf))


def fit_language_model(
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    max_documents: int = 5_000,
    min_share: float = 2e-6,
) -> LanguageModel:
    """Learn word and n-gram frequencies from labelled documents.

    About ``max_documents`` labelled rows of each language are used, chosen by
    a hash, and all rows of a language that has no more. So a rare language is
    learned however large the table. An entry is kept if it makes up at least
    ``min_share`` of its language's words (or n-grams), so each language keeps
    at most ``1 / min_share`` entries and the model's size has a bound. Rows
    without text or language teach nothing; without any labelled row the model
    knows no language.
    """
    rows = labelled.select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")
    ).where("text is not null and lang is not null")
    large = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_documents).collect()
    if large:
        shares = F.create_map(*[F.lit(value) for row in large for value in (row["lang"], max_documents / row["n"])])
        # The text is hashed too, as keys may be null or repeated.
        place = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "key", "text"), 11) / float(2**53)
        rows = rows.where(place < F.coalesce(shares[F.col("lang")], F.lit(1.0)))
    words = (
        rows.select(
            "lang",
            F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("entry"),
        )
        .groupBy("lang", "entry")
        .agg(F.count(F.lit(1)).alias("n"))
        .persist()
    )
    padded = F.concat(F.lit("<"), F.col("entry"), F.lit(">"))
    grams = (
        words.withColumn("padded", padded)
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GRAM))))
        .where(F.length("padded") >= F.col("size"))
        .withColumn("at", F.explode(F.expr("sequence(1, length(padded) - size + 1)")))
        .groupBy("lang", "size", F.expr("substring(padded, at, size)").alias("entry"))
        .agg(F.sum("n").alias("n"))
    )
    try:
        frequent = [_frequent(words, ["lang"], min_share), _frequent(grams, ["lang", "size"], min_share)]
    finally:
        words.unpersist()
    languages = sorted({lang for counts in frequent for lang in counts["lang"].unique().to_pylist()})
    return LanguageModel(languages, *[_log_shares(counts, languages) for counts in frequent])


def _frequent(counts: DataFrame, within: list[str], min_share: float) -> pa.Table:
    """The entries that make up at least ``min_share`` of all, as compact columns instead of one object each."""
    totals = counts.groupBy(*within).agg(F.sum("n").alias("total"))
    return (
        counts.join(totals, within)
        .where(F.col("n") >= min_share * F.col("total"))
        .select("lang", "entry", "n")
        .toArrow()
    )


def _classify(model: LanguageModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[str, int] = {}
    scorer = WordScorer(model)
    # The last column is 1 for words that the model can score.
    table = np.zeros((1024, len(model.languages) + 1), np.float32)

    def row_of(word: str) -> int:
        nonlocal table
        at = len(seen)
        if at == len(table):
            table = np.concatenate([table, np.zeros_like(table)])
        scores = scorer.scores(word)
        table[at] = 0 if scores is None else np.append(scores, 1)
        seen[word] = at
        return at

    for batch in batches:
        predicted, scores = [], []
        for text in batch.column("text"):
            words = WORD.findall((text.as_py() or "").lower())
            if len(seen) > REMEMBERED_WORDS:
                seen.clear()
            rows = [seen[w] if w in seen else row_of(w) for w in words]
            *total, known = table[rows].sum(axis=0, dtype=np.float64)
            if not known:
                lettered = model.languages and any(c.isalpha() for word in words for c in word)
                predicted.append(model.languages[0] if lettered else UNDETERMINED)
                scores.append(0.0)
                continue
            total = np.array(total)
            best = int(total.argmax())
            predicted.append(model.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(predicted, pa.string()), pa.array(scores, pa.float64())],
            names=["key", "lang_pred", "score"],
        )


def identify_language(
    docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Predict the language of every whole text: ``key``, ``lang_pred``, ``score``.

    ``score`` is the winner's share of the likelihood, 0 to 1. A text that is
    null, empty or without letters is ``und`` with score 0, and so is every text
    if the model knows no language. Equal totals go to the first language in
    alphabetical order. So does a text of which the model knows no character,
    such as one in an unseen script, but with score 0. Each input row gives one
    output row.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(
        lambda batches: released(_classify(model, batches)), f"key {kind}, lang_pred string, score double"
    ).withColumnRenamed("key", key)
