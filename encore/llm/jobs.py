"""Queries over whole tables of documents, pages and conversations.

Each takes the session and the folder of tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.bpe import encode_texts
from encore.llm.chat import format_windows, read_windows
from encore.llm.clusters import cluster_vectors
from encore.llm.decontaminate import find_contamination
from encore.llm.language import fit_language_model, identify_language
from encore.llm.near_copies import group_near_copies
from encore.llm.page_text import extract_text
from encore.llm.quality import judge_documents
from encore.llm.sharding import shard_documents
from encore.llm.storage import written
from encore.llm.token_files import in_key_order, read_token_files, write_token_files
from encore.llm.url_filter import Rule, filter_urls
from encore.llm.warc import archive_folder, read_archives, write_archives
from encore.session import job_folder
from encore.sources.tables import read_table

URL_RULES = [
    Rule("net/", "block"),
    Rule("example.net/en/", "allow"),
    Rule("example.com/de/", "block"),
    Rule("org/fr/", "allow"),
]
# The id that ends each document in token files.
END_OF_DOCUMENT = 1
HELD_OUT_FOLD = 1
FOLDS = 3


def word_tokenizer() -> str:
    """The tokenizer file that the encoding jobs use, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(key: str = "doc_id"):
    """True for the third of documents that no language model learns from.

    Documents without an id are never held out.
    """
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))), F.lit(FOLDS)) == HELD_OUT_FOLD


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document's text and whether it is kept."""
    return judge_documents(read_table(spark, sf_dir, "documents"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document and digests of its ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    return encode_texts(docs, word_tokenizer(), decode=True).select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Position, number and checksum of every document's token ids, as read back from token files."""
    encoded = encode_texts(in_key_order(read_table(spark, sf_dir, "documents")), word_tokenizer())
    closed = encoded.select("doc_id", F.concat("ids", F.lit(END_OF_DOCUMENT.to_bytes(4, "little"))).alias("ids"))
    folder = job_folder(spark, "tokens")
    return read_token_files(write_token_files(closed, folder), folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of every usable embedding, with the spread of its cluster and of all."""
    found = cluster_vectors(read_table(spark, sf_dir, "embeddings"))
    # One row for each cluster.
    spread = found.members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    rows = [(row["cluster"], row["inertia"], found.centroids.digest(row["cluster"])) for row in spread]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, centroid_sha256 string")
    total = F.lit(sum(row["inertia"] for row in spread)).cast("bigint")
    return found.members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the overlap."""
    return find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, by a model of two thirds of them."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return identify_language(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    return group_near_copies(read_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, sf_dir, "pages"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed, by rule or by learned score."""
    return filter_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def conversation_digests(conversations: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Turns and loss text of every conversation as read back from its formatted windows."""
    windows = written(format_windows(conversations, tokenizer=tokenizer), "chat-windows")
    turns = F.array_sort(F.collect_list(F.struct("n", "role", "text", "loss_text")))
    read = read_windows(windows).groupBy("conv_id").agg(turns.alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.concat_ws("", F.transform("turns", lambda t: t["loss_text"]))
    sizes = windows.groupBy(F.col("conv_id").alias("sized")).agg(F.sum(F.length("formatted")).alias("formatted_chars"))
    return read.join(sizes, F.col("conv_id").eqNullSafe(F.col("sized"))).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, in 16 shards of near-equal bytes."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    return shard_documents(docs, 16, carry=("text_crc32",)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as read back from the archives it was written to."""
    folder = archive_folder(spark)
    archives = write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_archives(archives, folder).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
