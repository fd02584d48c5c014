"""Web archives (WARC) in Zstandard frames with a shared dictionary.

A dictionary is built from archived records and put at the start of every
archive, in a skippable frame that other readers pass over. Each record is then
a frame of its own, so that it can be read alone and still compresses well.
Pages with equal content are stored once; later ones refer to the first.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import open_folder, written
from encore.operators.joins import spread_join
from encore.session import job_folder

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 110_000
# Text given to dictionary training, about a hundred times the dictionary.
SAMPLE_BYTES = 8_000_000
SAMPLE_PAGE_CHARS = 64_000
# Uncompressed bytes after which a task begins another archive.
ARCHIVE_BYTES = 1_000_000_000
LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
# Extension headers: the page's key and that of the page it refers to. Null keys have none.
KEY, FIRST_KEY = "Page-Key", "Refers-To-Page-Key"


def build_dictionary(pages: DataFrame, html: str = "html", sample_bytes: int = SAMPLE_BYTES) -> bytes:
    """A Zstandard dictionary from a sample of pages spread over the whole table.

    About ``sample_bytes`` of text are used. Pages are picked by a hash of their
    number, so that copies of a common page are picked one by one. Without
    enough text to learn from, the dictionary is empty.
    """
    texts = pages.select("number", F.col(html).alias("html")).where("length(html) > 0")
    total = texts.agg(F.sum(F.least(F.length("html"), F.lit(SAMPLE_PAGE_CHARS)))).first()[0] or 0
    share = int(1_000_000 * min(1.0, sample_bytes / max(1, total)))
    picked = texts.where(F.pmod(F.xxhash64("number"), F.lit(1_000_000)) < share)
    rows = picked.select(F.substring("html", 1, SAMPLE_PAGE_CHARS).alias("html")).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [row["html"].encode() for row in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _page_record(number: int, key, url: str | None, html: str | None, digest: str, first: dict | None, date: str) -> bytes:
    payload = (html or "").encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Record-ID": f"<{RECORD_ID}{number}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="/:?#[]@!$&'()*+,;=%~") if url else f"{RECORD_ID}{number}",
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
    }
    if key is not None:
        headers[KEY] = quote(str(key))
    if first is None:
        return _record("response", headers, head.encode() + payload)
    headers |= {"WARC-Refers-To": f"<{RECORD_ID}{first['number']}>", "WARC-Profile": REVISIT_PROFILE}
    if first["key"] is not None:
        headers[FIRST_KEY] = quote(str(first["key"]))
    return _record("revisit", headers, head.encode())


class _Archive:
    """One archive being written; it gets its name when it is complete."""

    def __init__(self, folder: str, name: str, attempt: int, dictionary: bytes):
        self.files, path = open_folder(folder)
        self.name, self.final, self.part = name, f"{path}/{name}", f"{path}/.{name}.{attempt}"
        self.out = self.files.open_output_stream(self.part)
        self.size = self.records = 0
        data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=data)
        if dictionary:
            self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
        self.out.write(self.compressor.compress(_record("warcinfo", {"WARC-Filename": name}, b"")))

    def add(self, record: bytes) -> None:
        self.out.write(self.compressor.compress(record))
        self.size += len(record)
        self.records += 1

    def close(self) -> tuple[str, int]:
        self.out.close()
        self.files.move(self.part, self.final)
        return self.name, self.records


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write every page as a record; returns ``archive`` and ``n_records``.

    ``folder`` must be reachable by all executors. Of pages with equal content
    of at least ``min_revisit_bytes``, the one with the smallest key is stored
    whole and the others refer to it; null keys come last, and of equal keys
    the first row. Every row gets a record of its own, repeated rows and null
    keys included. A null page has empty content. A null URL is replaced by the
    record's own name. Archives that a failed task left unfinished are not in
    the result.
    """
    content = F.coalesce(F.col(html).cast("string"), F.lit(""))
    # Keys may repeat or be null, so rows are told apart by a number, which is written with them.
    rows = written(
        pages.select(
            F.monotonically_increasing_id().alias("number"),
            F.col(key).alias("key"),
            F.col(url).cast("string").alias("url"),
            content.alias("html"),
            F.sha1(content).alias("digest"),
        ),
        "pages",
    )
    dictionary = build_dictionary(rows)
    copies = written(
        rows.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "number")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first"),
        "equal-pages",
    )
    # A page with very many copies is dealt out over tasks.
    linked = spread_join(rows, copies, ["digest"], "number", "left").select(
        "number", "key", "url", "html", "digest", F.when(F.col("first.number") != F.col("number"), F.col("first")).alias("first")
    )
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        done, archive = [], None
        for batch in batches:
            for row in zip(*(batch[name] for name in ("number", "key", "url", "html", "digest", "first"))):
                if archive is None:
                    name = f"pages-{task.partitionId():06d}-{len(done):04d}.warc.zst"
                    archive = _Archive(folder, name, task.taskAttemptId(), dictionary)
                archive.add(_page_record(*(value.as_py() for value in row), date))
                if archive.size >= archive_bytes:
                    done.append(archive.close())
                    archive = None
        if archive is not None:
            done.append(archive.close())
        names, counts = zip(*done) if done else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(counts, pa.int64())], names=["archive", "n_records"]
        )

    return written(linked.mapInArrow(run, "archive string, n_records long"), "archives")


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of one open archive, in order."""
    start = source.read(8)
    data = None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
        data = zstandard.ZstdCompressionDict(source.read(struct.unpack("<I", start[4:])[0]))
    else:
        source.seek(0)
    reader = zstandard.ZstdDecompressor(dict_data=data).stream_reader(source, read_across_frames=True)
    records = io.BufferedReader(reader, 1 << 20)
    while line := records.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a record's start: {line[:40]!r}")
        headers = {}
        while line := records.readline().strip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = records.read(int(headers["Content-Length"]))
        records.read(4)
        yield headers, block


def read_archives(archives: DataFrame, folder: str, key_type: str = "bigint", payload: bool = False) -> DataFrame:
    """The pages in ``archives`` (as ``write_archives`` returned them).

    Returns ``key``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and, if asked, ``payload`` (null for a page
    that refers to another). Stored content that doesn't match its digest is an
    error.
    """

    def rows_of(name: str) -> Iterator[tuple]:
        files, path = open_folder(folder)
        with files.open_input_file(f"{path}/{name}") as source:
            for headers, block in read_archive(source):
                if headers["WARC-Type"] == "warcinfo":
                    continue
                head, _, body = block.partition(b"\r\n\r\n")
                length = int(head.rpartition(b"Content-Length: ")[2])
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                whole = headers["WARC-Type"] == "response"
                if whole and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
                    raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {name}")
                key, first = (unquote(headers[name]) if name in headers else None for name in (KEY, FIRST_KEY))
                row = (key, headers["WARC-Target-URI"], length, digest, headers["WARC-Type"], first)
                yield (*row, body if whole else None) if payload else row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["archive"].to_pylist():
                rows, size = [], 0
                for row in rows_of(name):
                    rows.append(row)
                    size += 200 + (len(row[-1] or b"") if payload else 0)
                    if size > 32_000_000:
                        yield _batch(rows, payload)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, payload)

    schema = "key string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    found = archives.select("archive").repartition("archive").mapInArrow(run, schema + ", payload binary" * payload)
    return found.withColumns({name: F.col(name).cast(key_type) for name in ("key", "refers_to")})


def _batch(rows: list[tuple], payload: bool) -> pa.RecordBatch:
    text = pa.string()
    types = [text, text, pa.int64(), text, text, text] + [pa.binary()] * payload
    names = ["key", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * payload
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def archive_folder(spark) -> str:
    """A fresh folder for archives on the shared storage of this session."""
    return job_folder(spark, "warc")
