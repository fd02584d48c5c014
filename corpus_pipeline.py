"""From raw documents to training tokens in five stages.

Each stage works on all documents that the one before it kept. What a stage
rejects is gone; the last stage returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.bpe import encode_texts
from encore.llm.decontaminate import find_contamination
from encore.llm.jobs import held_out, word_tokenizer
from encore.llm.language import UNDETERMINED, fit_language_model, identify_language
from encore.llm.near_copies import group_near_copies
from encore.llm.quality import judge_documents
from encore.llm.storage import written
from encore.sources.tables import read_table

ROW = "__row"
# Shares of the likelihood may exceed exactly equal ones by this factor.
ROUNDING = 1e-9


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in each row.

    A doc_id may be null or repeated, so stages decide by this number. It is
    written with the rows, as Spark could number them differently a second time.
    """
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents of the numbered rows that are not in ``rejected``.

    The rejected numbers are written first, so that Spark knows their size and
    sends them to the documents if they are few.
    """
    return rows.join(written(rejected.select(ROW), "rejected"), ROW, "left_anti").drop(ROW)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents whose language can't be determined.

    These have no letters, or none that the model knows, or fit all languages
    equally well. Without any label to learn from, all documents with letters stay.
    """
    model = fit_language_model(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Any text fits the only language of a model, unless none of it is known.
    chance = (1 + ROUNDING) / len(model.languages) if len(model.languages) > 1 else 0
    unclear = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") <= chance)
    rows = _numbered(docs)
    return _without(rows, identify_language(rows, model, key=ROW).where(unclear))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that fail the quality rules, and those of failing hosts."""
    rows = _numbered(docs)
    return _without(rows, judge_documents(rows, keep=(ROW,)).where(~F.col("kept")))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies, the one with the smallest id.

    A null id comes last. Of rows with the same id, the first stays.
    """
    rows = _numbered(docs)
    classes = group_near_copies(rows, key=ROW).join(rows.select(ROW, "doc_id"), ROW)
    classes = written(classes, "classes")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    kept = classes.groupBy("class_id").agg(F.min(order)[ROW].alias(ROW))
    return _without(rows, classes.join(kept, ROW, "left_anti"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that hold a passage of a benchmark."""
    rows = _numbered(docs)
    return _without(rows, find_contamination(rows, read_table(spark, sf_dir, "benchmark"), key=ROW))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document (little-endian, 32 bits each) and their number."""
    encoded = encode_texts(docs, word_tokenizer())
    return encoded.select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", known_language),
    ("quality rules", good_quality),
    ("near-copy removal", one_of_each),
    ("benchmark decontamination", free_of_benchmarks),
    ("encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each one's result before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
