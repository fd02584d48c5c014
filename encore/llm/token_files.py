"""Token files: each document's ids in Zstandard frames of their own.

A file holds the frames of its documents in order, then a skippable frame with
a directory of the documents, then a skippable frame with a seek table: the
compressed size, size and checksum of every frame. This is the seekable format
of Zstandard, so any Zstandard tool can unpack a whole file. A reader that wants
a few documents takes the two tables from the file's end and unpacks only the
frames of those.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import open_folder, written

DIRECTORY_FRAME = 0x184D2A50
SEEK_TABLE_FRAME = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
# Bit of the descriptor that says that every frame has a checksum.
CHECKSUMS = 0x80
FOOTER = struct.Struct("<IBI")
HEADER = struct.Struct("<II")
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
# A longer document takes several frames.
FRAME_BYTES = 64 << 20
# Token bytes after which a task begins another file.
FILE_BYTES = 1 << 30
# Bytes of ids that a reader returns at once.
BATCH_BYTES = 16 << 20
ID_BYTES = 4
LEVEL = 3


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFile:
    """One file being written; it gets its name when it is complete."""

    def __init__(self, folder: str, name: str, attempt: int, key_type: pa.DataType):
        self.files, path = open_folder(folder)
        self.name, self.final, self.part = name, f"{path}/{name}", f"{path}/.{name}.{attempt}"
        self.out = self.files.open_output_stream(self.part)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL)
        self.key_type, self.keys = key_type, []
        self.frames, self.bytes, self.entries = [], [], []
        self.size = 0

    def _write(self, frame: bytes, content: bytes) -> None:
        self.out.write(frame)
        self.entries.append((len(frame), len(content), _checksum(content)))

    def add(self, key, ids: bytes, frame_bytes: int = FRAME_BYTES) -> None:
        """Append one document's packed ids."""
        for at in range(0, len(ids), frame_bytes):
            part = ids[at : at + frame_bytes]
            self._write(self.compressor.compress(part), part)
        self.keys.append(key)
        self.frames.append(-(-len(ids) // frame_bytes))
        self.bytes.append(len(ids))
        self.size += len(ids)

    def close(self) -> None:
        columns = [pa.array(self.keys, self.key_type), pa.array(self.frames, pa.int64()), pa.array(self.bytes, pa.int64())]
        directory = pa.RecordBatch.from_arrays(columns, names=["key", "frames", "bytes"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, directory.schema) as writer:
            writer.write_batch(directory)
        self._write(_skippable(DIRECTORY_FRAME, sink.getvalue().to_pybytes()), b"")
        table = np.array(self.entries, ENTRY).tobytes() + FOOTER.pack(len(self.entries), CHECKSUMS, SEEKABLE)
        self.out.write(_skippable(SEEK_TABLE_FRAME, table))
        self.out.close()
        self.files.move(self.part, self.final)


def _skippable(magic: int, data: bytes) -> bytes:
    return HEADER.pack(magic, len(data)) + data


class TokenReader:
    """Reads single documents of an open token file by their place in it."""

    def __init__(self, source: pa.NativeFile):
        self.source, end = source, source.size()
        frames, descriptor, magic = FOOTER.unpack(self._read(end - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE or not descriptor & CHECKSUMS:
            raise ValueError("not a token file")
        table_bytes = frames * ENTRY.itemsize
        self.entries = np.frombuffer(self._read(end - FOOTER.size - table_bytes, table_bytes), ENTRY)
        self.frame_at = np.append(0, np.cumsum(self.entries["compressed"], dtype=np.int64)).tolist()
        directory = self._read(self.frame_at[-2], self.frame_at[-1] - self.frame_at[-2])
        self.directory = pa.ipc.open_stream(directory[HEADER.size :]).read_all().combine_chunks()
        self.first = np.append(0, np.cumsum(self.directory["frames"].to_numpy())).tolist()
        self.decompressor = zstandard.ZstdDecompressor()

    def _read(self, at: int, size: int) -> bytes:
        return self.source.read_at(size, at)

    def document(self, place: int) -> bytes:
        """The packed ids of the document at ``place``. Damaged content is an error."""
        low, high = self.first[place], self.first[place + 1]
        data = self._read(self.frame_at[low], self.frame_at[high] - self.frame_at[low])
        parts, at = [], 0
        for compressed, size, checksum in self.entries[low:high].tolist():
            part = self.decompressor.decompress(data[at : at + compressed], max_output_size=size)
            if len(part) != size or _checksum(part) != checksum:
                raise ValueError(f"damaged document at place {place}")
            parts.append(part)
            at += compressed
        return b"".join(parts)


def in_key_order(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents in ascending order of ``key`` over all partitions, null keys first.

    Spark looks at the rows twice to find even ranges. So order documents before
    they are encoded, which keeps their order, and not after. Rows of equal keys
    are ordered by their text.
    """
    order = [F.col(key), F.crc32(F.coalesce(F.col(text).cast("binary"), F.lit(b""))), F.col(text)]
    return docs.repartitionByRange(*order[:2]).sortWithinPartitions(*order)


def write_token_files(
    tokens: DataFrame, folder: str, key: str = "doc_id", ids: str = "ids", file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write packed token ids in the order they come in; returns an index of the documents.

    ``ids`` holds 32-bit ids; null counts as none. ``folder`` must be reachable by
    all executors. The index has one row per input row: ``key``, ``file``,
    ``place`` (in the file) and ``start``, the number of ids in all documents
    before it. Files that a failed task left unfinished are not in the index.
    """
    rows = tokens.select(F.col(key).alias("key"), F.coalesce(F.col(ids), F.lit(b"")).alias("ids"))
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        number, out = 0, None
        for batch in batches:
            places = []
            for document, value in zip(batch["key"].to_pylist(), batch["ids"]):
                if out is None:
                    name = f"tokens-{task.partitionId():08d}-{number:06d}.zst"
                    out = TokenFile(folder, name, task.taskAttemptId(), batch["key"].type)
                places.append((out.name, len(out.keys), out.size // ID_BYTES))
                packed_ids = value.as_py()
                out.add(document, packed_ids)
                places[-1] += (len(packed_ids) // ID_BYTES,)
                if out.size >= file_bytes:
                    out.close()
                    number, out = number + 1, None
            columns = [pa.array(c, t) for c, t in zip(zip(*places), (pa.string(), *[pa.int64()] * 3))]
            if columns:
                yield pa.RecordBatch.from_arrays([batch["key"], *columns], names=names)
        if out is not None:
            out.close()

    names = ["key", "file", "place", "inside", "n_tokens"]
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, file string, place long, inside long, n_tokens long"
    index = written(rows.mapInArrow(run, schema), "token-index")
    # One row per file, so one task can add up their sizes.
    sizes = index.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written(sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset")), "offsets")
    return index.join(offsets, "file").select(
        F.col("key").alias(key), "file", "place", (F.col("offset") + F.col("inside")).alias("start")
    )


def read_token_files(documents: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """The documents of some or all rows of an index: ``key``, ``start``, ``ids``.

    Only the frames of these documents are read and unpacked, about one task to
    each file.
    """
    rows = documents.select("file", "place", "start")
    files_wanted = rows.select("file").distinct().count()
    rows = rows.repartition(max(1, files_wanted), "file").sortWithinPartitions("file", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        name = reader = None
        for batch in batches:
            found, size = [], 0
            for file, place, start in zip(*(batch[c].to_pylist() for c in ("file", "place", "start"))):
                if file != name:
                    name, reader = file, TokenReader(files.open_input_file(f"{path}/{file}"))
                ids = reader.document(place)
                found.append((reader.directory["key"][place].as_py(), start, ids))
                size += len(ids)
                if size > BATCH_BYTES:
                    yield _batch(found, reader)
                    found, size = [], 0
            if found:
                yield _batch(found, reader)

    def _batch(found: list[tuple], reader: TokenReader) -> pa.RecordBatch:
        types = [reader.directory["key"].type, pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=["key", "start", "ids"])

    kind = documents.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, start long, ids binary").withColumnRenamed("key", key)
