"""Operators on documents: exact results on small rows, odd ones included."""

from __future__ import annotations

import os
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from encore.llm.bpe import LEARNT_PIECES, Encoder, encode_texts, encode_unsplit
from encore.llm.decontaminate import Benchmark, find_contamination
from encore.llm.jobs import word_tokenizer
from encore.llm.language import fit_language_model, identify_language
from encore.llm.near_copies import Weights, group_near_copies, text_frequencies
from encore.llm.quality import host_verdicts, judge_documents, measure_texts
from encore.llm.sharding import shard_documents
from encore.llm.shingles import ShingleHasher

WORDS = [f"w{i * 7919 % 9973}" for i in range(400)]
TEXT = " ".join(WORDS)
ODD = [None, "", " \n ", "one", "a b c d e", "x" * 20_000, "á́ ß İ ǅ 漢字", TEXT, TEXT, "tab\tand\x0bfeed\r\n"]
SCHEMA = "doc_id long, text string, source string, kept string, n int, key string"


def docs(spark, texts, source=lambda i: "a"):
    """Documents with extra columns whose names clash with those the operators use."""
    return spark.createDataFrame([(i, t, source(i), "k", 1, "z") for i, t in enumerate(texts)], SCHEMA)


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    again = {i + k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(5)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)


def test_measures_equal_plain_python(spark):
    texts = [*ODD, "a b c d e a b c d e", "a a a a a a a", "x\nx\n\n x\n#*|", "a b c d e f " * 30]
    for row in measure_texts(docs(spark, texts)).collect():
        assert tuple(row)[1:] == measured(texts[row["doc_id"]])


def test_failing_host_loses_its_good_documents(spark):
    good = " ".join(WORDS[:50])
    texts = [good + f" {i}" if i % 10 == 0 or i >= 100 else "short" for i in range(200)]
    rows = judge_documents(docs(spark, texts, lambda i: None if i < 100 else f"h{i % 3}")).collect()
    assert {r["doc_id"] for r in rows if r["kept"]} == set(range(100, 200))


def test_small_host_is_judged_mildly(spark):
    judged = spark.createDataFrame([("big", i < 20) for i in range(1000)] + [("one", True)], "h string, base_failed boolean")
    rates = {r["__host"]: r for r in host_verdicts(judged, "h").collect()}
    assert rates["one"]["rate"] < 0.6 and rates["big"]["host_kept"]


def test_tokens_equal_the_tokenizers(spark):
    tokenizer = Tokenizer.from_file(word_tokenizer())
    for row in encode_texts(docs(spark, ODD), word_tokenizer(), decode=True).collect():
        ids = tokenizer.encode(ODD[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("alphabet", ["ab", "thean", "a'st!", "é́e", "1a漢-", "!?'s", "<|endoftext|>"])
def test_tree_concatenation_is_exact(alphabet):
    tokenizer = Tokenizer.from_file(word_tokenizer())
    rng = np.random.default_rng(3)
    for length in (100, 1_000, 5_000):
        text = "".join(rng.choice(list(alphabet), length))
        assert encode_unsplit(tokenizer, text, 40) == tokenizer.encode(text, add_special_tokens=False).ids


def test_languages_of_unseen_words(spark):
    # Made-up vocabularies of two languages.
    rows = [(i, "the thing that thinks" if i % 2 else "der ding das denkt", "en" if i % 2 else "de") for i in range(40)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["thinking things", "denkend ding", None, "", "123 !", "the", "ქართული"]
    found = {r["doc_id"]: r for r in identify_language(docs(spark, texts), model).collect()}
    assert [found[i]["lang_pred"] for i in range(6)] == ["en", "de", "und", "und", "und", "en"]
    # Letters that the model has never seen still get a language, at score 0.
    assert (found[6]["lang_pred"], found[6]["score"]) == ("de", 0)
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_language_model_takes_little_memory(spark):
    # Made-up words, all different.
    words = " ".join("".join(chr(97 + n // 26**i % 26) for i in range(4)) for n in range(30_000))
    labelled = spark.createDataFrame([(1, words, "en")], "doc_id long, text string, lang string")
    tracemalloc.start()
    try:
        fit_language_model(labelled)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 20_000_000


def test_rare_language_is_learned_from_a_large_table(spark):
    # Made-up vocabularies; two of 3,000 documents are in the rare language.
    rows = [(i, f"the thing {i}", "en") for i in range(2998)] + [(i, "der ding das", "de") for i in range(2998, 3000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(labelled, max_documents=20)
    assert model.languages == ["de", "en"]
    found = identify_language(docs(spark, ["das ding", "the thing"]), model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {0: "de", 1: "en"}


def test_no_labels_give_no_language(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = fit_language_model(empty)
    assert {r["lang_pred"] for r in identify_language(docs(spark, ["word"]), model).collect()} == {"und"}


def changed(words, places):
    return " ".join(f"new{i}" if i in places else w for i, w in enumerate(words))


def test_near_copies_share_a_class(spark):
    texts = [*ODD, changed(WORDS, {5, 200}), changed(WORDS, {90}), changed(WORDS, set(range(0, 400, 8)))]
    classes = {r["doc_id"]: r["class_id"] for r in group_near_copies(docs(spark, texts)).collect()}
    assert len(classes) == len(texts)
    first = ODD.index(TEXT)
    assert {i for i, c in classes.items() if c == first} == {first, first + 1, len(ODD), len(ODD) + 1}
    assert all(c == i for i, c in classes.items() if c != first)


def test_each_shingle_weighs_by_the_texts_that_hold_it(spark):
    texts = [f"{'a b c d e' if i % 4 == 0 else f'v{i} w x y z'}" for i in range(80)] + ["a b c d e a b c d e", None]
    weights = Weights(*text_frequencies(docs(spark, texts)))
    shingles, _ = ShingleHasher(5).shingles(pa.array(["a b c d e", "v1 w x y z"]))
    assert np.allclose(weights.of(shingles.view(np.int64)), 1 + np.log([81 / 21, 81]))
    assert np.array_equal(weights.of(shingles.view(np.int64) >> 32 << 32), weights.of((shingles.view(np.int64) >> 32).astype(np.int32)))


def test_group_around_one_original(spark):
    """Copies that are near the original but not near each other."""
    texts = [changed(WORDS, {k + j * 57 for j in range(7)}) for k in range(20)] + [TEXT]
    texts = [t.replace("new", f"new{i}x") for i, t in enumerate(texts)]
    texts += [" ".join(f"{i}o{j}" for j in range(50)) for i in range(40)]
    classes = {r["doc_id"]: r["class_id"] for r in group_near_copies(docs(spark, texts)).collect()}
    assert {classes[i] for i in range(21)} == {0}
    assert all(classes[i] == i for i in range(21, 61))


def test_passages_with_replaced_words_are_found(spark):
    item = WORDS[:40]
    texts = [
        *ODD[:7],
        " ".join([*WORDS[200:260], *item, *WORDS[300:350]]),
        " ".join(WORDS[200:260]) + " " + changed(item, {6, 19, 33}).upper(),
        " ".join(WORDS[100:200] + WORDS[:10]),
    ]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "a b c")], "item_id long, text string")
    found = {r["doc_id"]: r for r in find_contamination(docs(spark, texts), items).collect()}
    assert set(found) == {7, 8}
    assert (found[7]["doc_start"], found[7]["n_words"], found[7]["n_equal"]) == (60, 40, 40)
    assert (found[8]["n_words"], found[8]["n_equal"]) == (40, 37)
    blocks = find_contamination(docs(spark, texts), items, block_words=10)
    assert {r["doc_id"] for r in blocks.collect()} == {7, 8}
    assert find_contamination(docs(spark, texts), items.limit(0)).isEmpty()


@pytest.mark.parametrize("length", [13, 15, 20])
def test_short_item_is_found_whichever_word_is_replaced(length):
    item = WORDS[:length]
    block = Benchmark([1], [" ".join(item)])
    for place in range(length):
        text = " ".join([*WORDS[200:230], changed(item, {place}), *WORDS[300:330]])
        [(_, start, own_start, n_words, n_equal)] = block.overlaps(text)
        assert start - own_start == 30 and n_words >= 13 and n_equal >= length - 4


@pytest.mark.parametrize("length,replaced", [(10, 2), (13, 3), (14, 3), (16, 4)])
def test_item_is_found_whichever_words_are_replaced(length, replaced):
    words = [f"w{i}" for i in range(length)]
    item = Benchmark(["a"], [" ".join(words)])
    for places in combinations(range(length), replaced):
        text = ["other"] * 3 + ["new" if i in places else word for i, word in enumerate(words)] + ["text"] * 3
        assert len(item.overlaps(" ".join(text))) == 1, places


def test_items_of_few_words_must_be_copied_exactly():
    item = Benchmark(["a", "b"], ["one two three four five six", "ten of us"])
    assert len(item.overlaps("So: one two three four five six. And ten of us!")) == 1
    assert item.overlaps("one two three new five six") == []


def test_short_overlap_is_no_passage():
    block = Benchmark([1], [" ".join(WORDS[:40])])
    assert not block.overlaps(" ".join([*WORDS[200:230], *WORDS[10:22], *WORDS[300:330]]))
    assert block.overlaps(" ".join([*WORDS[200:230], *WORDS[10:23], *WORDS[300:330]])) == [(0, 30, 10, 13, 13)]


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    texts = [None, ""] + ["same text"] * 300 + [f"{i} " * (i % 50 + 1) for i in range(3000)]
    rows = shard_documents(docs(spark, texts), 4, carry=("source",)).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == len(texts) and len(sizes) == 4
    assert sizes.max() / sizes.min() < 1.05
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert shard_documents(docs(spark, texts).limit(0), 4).isEmpty()


def test_one_text_fills_most_shards(spark):
    rows = shard_documents(docs(spark, ["hot"] * 900 + [str(i) for i in range(300)]), 4).toPandas()
    counts = rows.groupby("shard").size()
    assert counts.max() < 1.3 * counts.min() and rows["doc_id"].nunique() == 1200


def test_all_stages_run_on_odd_tables(spark, odd):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    assert os.environ["TOKENIZER_DIR"]
    result = corpus_pipeline.run(spark, odd)
    assert result.columns == ["doc_id", "n_tokens", "ids"] and 500 < result.count() < 1000


def test_new_words_are_encoded_a_few_at_a_time(monkeypatch):
    """So a text of many different words doesn't take much memory at once."""
    tokenizer = Tokenizer.from_file(word_tokenizer())
    encoder, learn, sizes = Encoder(tokenizer), Encoder._learn, []
    monkeypatch.setattr(Encoder, "_learn", lambda self, pieces: (sizes.append(len(pieces)), learn(self, pieces)))
    texts = [" ".join(f"w{i}" for i in range(at, at + 9_000)) for at in (0, 9_000)]
    ids, lengths = encoder.encode(pa.array(texts))
    assert max(sizes) <= LEARNT_PIECES < sum(sizes) == 18_000
    whole = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.tolist() == whole[0] + whole[1] and lengths.tolist() == [len(x) for x in whole]
