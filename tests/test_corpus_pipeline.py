"""Stages of the document pipeline on small made-up tables."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string"
ENGLISH, GERMAN = "the thing that thinks", "der ding das denkt"


def ids(df):
    return sorted(row["doc_id"] for row in df.collect())


def test_documents_with_letters_stay_without_labels(spark):
    texts = [ENGLISH, GERMAN, "漢字", "12 !", "", None]
    docs = spark.createDataFrame([(i, t, None, "a") for i, t in enumerate(texts)], SCHEMA)
    assert ids(corpus_pipeline.known_language(spark, docs, "")) == [0, 1, 2]


@pytest.mark.parametrize("languages", [["en"], ["de", "en"]])
def test_texts_of_unknown_or_undecided_language_go(spark, languages):
    labelled = {"en": ENGLISH + " so", "de": GERMAN + " so"}
    rows = [(i, labelled[lang], lang, "a") for lang in languages for i in range(len(lang) * 100)]
    rows += [(1000, "漢字", None, "a"), (1001, "thinking", None, "a")]
    kept = ids(corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), ""))
    assert 1000 not in kept and 1001 in kept and len(kept) == len(rows) - 1


def test_equal_scores_are_undecided(spark):
    # Both languages have the same number of words and share one of them.
    rows = [(i, "so abc" if i % 2 else "so xyz", "en" if i % 2 else "de", "a") for i in range(2)]
    rows += [(7, "so", None, "a"), (8, "abc", None, "a")]
    assert ids(corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "")) == [0, 1, 8]


LONG = " ".join(f"w{i * 7919 % 9973}" for i in range(60))
OTHER = " ".join(f"v{i * 7919 % 9973}" for i in range(60))


def kept_rows(spark, stage, rows, folder=""):
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in rows], SCHEMA)
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)


def test_one_row_stays_of_each_class(spark):
    rows = [(1, LONG), (1, LONG), (None, LONG), (0, LONG + " end"), (None, OTHER), (None, OTHER), (1, "alone here")]
    expected = [(0, LONG + " end"), (1, "alone here"), (None, OTHER)]
    assert kept_rows(spark, corpus_pipeline.one_of_each, rows) == expected


def test_rows_are_rejected_one_by_one(spark, tmp_path):
    """Null ids are rejected too, and a shared id does not take a clean text along."""
    good = [(1, LONG), (2, LONG), (None, LONG)]
    assert kept_rows(spark, corpus_pipeline.known_language, [*good, (1, "12"), (None, "12")]) == good
    assert kept_rows(spark, corpus_pipeline.good_quality, [*good, (1, "short"), (None, "short")]) == good
    spark.createDataFrame([(1, OTHER)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = kept_rows(spark, corpus_pipeline.free_of_benchmarks, [*good, (1, OTHER), (None, OTHER)], str(tmp_path))
    assert found == good
