"""Grouping the spelling variants of words over all documents.

Two words are near if they differ by one inserted, deleted or replaced letter.
Then their letter multisets, seen as binary vectors, differ in one place if one
word is longer, and in two places otherwise. So the letters of the alphabet are
dealt into four groups, and near words agree wholly in the letters of some of
these groups: in two groups or more if they are equally long, in one half of the
groups if not. Each word lists a signature for every such choice of groups, and
words that share one are candidates. One changed letter also leaves the first or
the last half of a word as it was, so that half goes into the signature. Every
candidate pair is then checked.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import written

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS = 7
MIN_COUNT = 2
# How much more frequent a word must be than its variant.
RATIO = 10
GROUPS = 4
# What a word is in a pair: one of two equally long ones, the shorter or the longer.
EQUAL, SHORTER, LONGER = 0, 1, 2


def words_of(text: str | Column) -> Column:
    """The runs of letters of a text in turn, with A-Z lower-cased."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0))


def count_words(
    docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """``word`` and its number ``n``, for words of enough letters that occur often enough."""
    words = docs.select(F.explode(words_of(text)).alias("word")).where(F.length("word") >= min_letters)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def letter_groups(words: DataFrame) -> list[str]:
    """The letters of all words, dealt into groups of about equal use."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''")
    # One row for each letter of the alphabet in use.
    counts = letters.groupBy("letter").count().orderBy(F.desc("count"), "letter").collect()
    groups, loads = [""] * GROUPS, [0] * GROUPS
    for letter, count in counts:
        least = loads.index(min(loads))
        groups[least] += letter
        loads[least] += count
    return groups


def signatures(words: DataFrame, groups: list[str]) -> DataFrame:
    """``role``, ``signature``, ``word`` and ``n`` for every signature of every word."""
    alphabet = "".join(groups)
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    parts = [
        F.translate("letters", "".join(letter for letter in alphabet if letter not in group), "").alias(f"group{i}")
        for i, group in enumerate(groups)
    ]
    names = [f"group{i}" for i in range(len(groups))]
    # Equally long words may differ in two groups, others in one only.
    two = list(combinations(names, len(groups) - 2))
    halves = [names[: len(names) // 2], names[len(names) // 2 :]]
    entries = []
    for role, choices in ((EQUAL, two), (SHORTER, halves), (LONGER, halves)):
        # Both words of a pair name the length of the shorter one.
        length = F.length("word") - int(role == LONGER)
        half = F.floor(length / 2).cast("int")
        ends = F.substring("word", F.lit(1), half), F.substring("word", F.length("word") - half + 1, half)
        for end, kept in enumerate(ends):
            for choice in choices:
                same = [F.lit(min(role, SHORTER)), F.lit(end), F.lit("+".join(choice)), length, kept]
                entries.append(F.struct(F.lit(role).alias("role"), F.xxhash64(*same, *choice).alias("signature")))
    rows = words.withColumn("letters", letters).select("word", "n", *parts)
    return rows.select(F.inline(F.array(*entries)), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of near words with their counts: ``a``, ``n_a``, ``b``, ``n_b``, each pair once."""
    entries = signatures(words, letter_groups(words))
    left = entries.select("signature", F.col("role").alias("role_a"), F.col("word").alias("a"), F.col("n").alias("n_a"))
    right = entries.select("signature", F.col("role").alias("role_b"), F.col("word").alias("b"), F.col("n").alias("n_b"))
    # One expression over both roles: a filter on either side alone would keep Spark
    # from using the same shuffle for both.
    roles = F.col("role_a") * 3 + F.col("role_b")
    fitting = (roles == SHORTER * 3 + LONGER) | (roles == EQUAL) & (F.col("a") < F.col("b"))
    pairs = left.join(right, "signature").where(fitting & (F.levenshtein("a", "b", 1) == 1))
    return pairs.select("a", "n_a", "b", "n_b").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached by following ``form`` from word to word.

    Each round doubles the distance covered. A form is many times as frequent as
    its word, so chains are short and have no loops.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(
            roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots"
        )
        roots = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame,
    text: str = "text",
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
    ratio: int = RATIO,
) -> DataFrame:
    """Every word of all documents with the more frequent word it is a variant of.

    Words are runs of Latin letters, with A-Z lower-cased, of at least
    ``min_letters`` letters and ``min_count`` occurrences. ``form`` is the most
    frequent near word, the first in code-point order of equally frequent ones, if
    it is at least ``ratio`` times as frequent; else null. ``root`` is the last
    word reached by following forms. Also returns the word's count ``n``, the
    number of near words ``n_near`` and the form's count ``form_n``. Null texts
    have no words; without any word the result is empty.
    """
    words = written(count_words(docs, text, min_letters, min_count), "words")
    pairs = near_words(words)
    directions = F.array(
        F.struct(F.col("a").alias("word"), "n_a", F.col("b").alias("other"), F.col("n_b").alias("other_n")),
        F.struct(F.col("b").alias("word"), F.col("n_b").alias("n_a"), F.col("a").alias("other"), F.col("n_a").alias("other_n")),
    )
    best = F.min(F.struct((-F.col("other_n")).alias("order"), "other"))
    found = (
        pairs.select(F.inline(directions))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"), F.first("n_a").alias("own"))
        .select(
            "word",
            "n_near",
            F.when(-F.col("best.order") >= ratio * F.col("own"), F.col("best")).alias("best"),
        )
        .select("word", "n_near", F.col("best.other").alias("form"), (-F.col("best.order")).alias("form_n"))
    )
    found = written(found, "variants")
    roots = follow_forms(found.where("form is not null"))
    return (
        words.join(found, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
