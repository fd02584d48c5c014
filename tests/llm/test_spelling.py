"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from encore.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts, min_letters=7, min_count=2, ratio=10):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = Counter(w.translate(lower) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in words.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= ratio * words[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {w: (forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}


def check(spark, texts, **settings):
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, word int")
    got = spelling_variants(docs, **settings).collect()
    assert {row["word"]: tuple(row)[1:] for row in got} == brute_force(texts, **settings)
    return got


def test_equals_comparison_of_all_pairs(spark):
    # Made up: words of few letters, so that many are near each other or anagrams.
    rng = random.Random(4)
    stems = ["".join(rng.choices("abcdeéÀ", k=rng.randint(6, 11))) for _ in range(60)]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([2, 30, 400])
        for _ in range(12):
            at = rng.randrange(len(stem))
            edits = [stem[:at] + stem[at + 1 :], stem[:at] + rng.choice("abcß") + stem[at:]]
            edits.append(stem[:at] + rng.choice("abcß") + stem[at + 1 :])
            words += [rng.choice(edits)] * rng.choice([1, 2, 3, 40])
    # A chain of forms.
    words += ["abcabcabc"] * 2 + ["abcabcabcd"] * 30 + ["abcabcabcde"] * 400
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    found = check(spark, [*texts, None, "", "12 ... 7"])
    assert sum(row["form"] is not None for row in found) > 50
    assert any(row["root"] not in (row["word"], row["form"]) for row in found)


def test_ties_case_and_short_words(spark):
    texts = ["Letters " * 30, "lettera " * 30, "letterz letterz", "LETTERS×", "abcd " * 9, "aaaaaaaa aaaaaaaa " + "aaaaaaa " * 20]
    found = {row["word"]: row["form"] for row in check(spark, texts)}
    assert found["letterz"] == "lettera" and found["aaaaaaaa"] == "aaaaaaa" and "abcd" not in found


def test_no_words(spark):
    assert check(spark, [None, "", "a b c"]) == []
