"""Token files: exact round trips, single documents and damaged content."""

from __future__ import annotations

import numpy as np
import pytest
import zstandard

from encore.llm.storage import open_folder
from encore.llm.token_files import TokenReader, in_key_order, read_token_files, write_token_files


def packed(ids):
    return np.array(ids, "<u4").tobytes()


# Made up: null and repeated ids, an empty and a null document, one of many ids.
DOCUMENTS = [(3, [1, 2]), (None, [9]), (1, []), (7, None), (3, [5]), (2, list(range(50_000))), (-4, [49_407] * 9)]


@pytest.fixture
def stored(spark, tmp_path):
    rows = [(key, None if ids is None else packed(ids), "extra") for key, ids in DOCUMENTS]
    tokens = in_key_order(spark.createDataFrame(rows, "doc_id long, ids binary, start string"), text="ids")
    folder = f"file://{tmp_path}/tokens"
    return write_token_files(tokens, folder, file_bytes=1_000), folder


def test_round_trip_keeps_order_and_positions(stored):
    index, folder = stored
    rows = sorted(read_token_files(index, folder).collect(), key=lambda row: (row["start"], len(row["ids"])))
    assert [row["doc_id"] for row in rows if row["ids"]] == [None, -4, 2, 3, 3]
    assert sorted((str(row["doc_id"]), bytes(row["ids"])) for row in rows) == sorted(
        (str(key), packed(ids or [])) for key, ids in DOCUMENTS
    )
    at = 0
    for row in rows:
        assert row["start"] == at
        at += len(row["ids"]) // 4


def test_reads_only_the_documents_asked_for(stored):
    index, folder = stored
    found = read_token_files(index.where("doc_id = 2"), folder).collect()
    assert [bytes(row["ids"]) for row in found] == [packed(range(50_000))]


def test_long_documents_take_several_frames_and_damage_is_found(stored):
    from encore.llm.token_files import TokenFile
    import pyarrow as pa

    folder = stored[1]
    out = TokenFile(folder, "long.zst", 0, pa.string())
    data = np.random.default_rng(1).bytes(1_000)
    out.add("a", data, frame_bytes=300)
    out.add("b", b"\1\0\0\0")
    out.close()
    files, path = open_folder(folder)
    with files.open_input_file(f"{path}/long.zst") as source:
        reader = TokenReader(source)
        assert len(reader.entries) == 6 and reader.document(0) == data and reader.document(1) == b"\1\0\0\0"
        whole = source.read_at(source.size(), 0)
    # Any tool for Zstandard unpacks the ids of the whole file.
    assert zstandard.ZstdDecompressor().stream_reader(whole, read_across_frames=True).read() == data + b"\1\0\0\0"
    broken = bytearray(whole)
    broken[30] ^= 255
    with files.open_output_stream(f"{path}/broken.zst") as target:
        target.write(bytes(broken))
    with files.open_input_file(f"{path}/broken.zst") as source, pytest.raises((ValueError, zstandard.ZstdError)):
        TokenReader(source).document(0)


def test_no_documents(spark, tmp_path):
    folder = f"file://{tmp_path}/none"
    index = write_token_files(spark.createDataFrame([], "doc_id long, ids binary"), folder)
    assert index.count() == 0 and read_token_files(index, folder).count() == 0
