"""Main text of web pages, by their markup and by comparing neighbouring pages.

Pages of one site repeat menus, notices and adverts. Each page is paired with
the page of the same host whose URL path is nearest, their text lines are
aligned by longest common subsequence, and shared lines are deleted. Markup that
names its purpose takes precedence: lines in a marked article stay even if
another page repeats them, and lines in marked furniture always go.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.html_blocks import ARTICLE, OPEN, read_blocks
from encore.llm.storage import written
from encore.llm.url_filter import url_parts
from encore.operators.ranking import global_rank


def shared_lines(lines: list, other: list) -> list[int]:
    """Places in ``lines`` of a longest common subsequence with ``other``."""
    start = 0
    while start < min(len(lines), len(other)) and lines[start] == other[start]:
        start += 1
    end = 0
    while end < min(len(lines), len(other)) - start and lines[-1 - end] == other[-1 - end]:
        end += 1
    places = defaultdict(list)
    for j in range(len(other) - end - 1, start - 1, -1):
        places[other[j]].append(j)
    # The longest rising run of matching places: the lowest end of each length so far.
    ends: list[int] = []
    chains: list[tuple | None] = []
    for i in range(start, len(lines) - end):
        for j in places.get(lines[i], ()):
            at = bisect_left(ends, j)
            chain = (i, chains[at - 1] if at else None)
            if at == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[at], chains[at] = j, chain
    middle, chain = [], chains[-1] if chains else None
    while chain:
        middle.append(chain[0])
        chain = chain[1]
    return [*range(start), *reversed(middle), *range(len(lines) - end, len(lines))]


def nearest_of(path: str, *others: dict | None) -> dict | None:
    """The page whose path has the longest common start with ``path``; the first of equals."""
    found = [page for page in others if page]
    return max(found, key=lambda page: len(commonprefix([path, page["path"]])), default=None)


def neighbours(lines: DataFrame) -> DataFrame:
    """Each page with the pages ``before`` and ``after`` it in its host, by path.

    In the order of paths, one of these two has the longest common start with
    the page's own path. They are null where the host has no such page.
    """
    ranked = numbered = global_rank(lines, [F.col("host"), F.col("path"), F.col("row")])
    for name, step in (("before", 1), ("after", -1)):
        beside = numbered.select((F.col("rank") + step).alias("rank"), F.struct("host", "path", "lines").alias(name))
        other = F.when(F.col(f"{name}.host") == F.col("host"), F.col(name))
        ranked = ranked.join(beside, "rank", "left").withColumn(name, other)
    return ranked.select("row", "path", "lines", "before", "after")


def repeated_lines(parsed: DataFrame) -> DataFrame:
    """``row`` and ``repeated``, the places of blocks that the nearest page shares.

    Pages without such blocks are left out.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, lines, *others in zip(*(batch[name].to_pylist() for name in ("path", "lines", "before", "after"))):
                other = nearest_of(path, *others)
                found.append(shared_lines(lines, other["lines"]) if other else [])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(found, pa.list_(pa.int32()))], names=["row", "repeated"])

    host, path = url_parts(F.col("url"))
    lines = parsed.select(
        "row", host.alias("host"), path.alias("path"), F.transform("blocks", lambda block: F.xxhash64(block)).alias("lines")
    )
    return neighbours(lines).mapInArrow(align, "row long, repeated array<int>").where(F.size("repeated") > 0)


def main_text(blocks: list[str], places: list[int], repeated: list[int] | None) -> tuple[str, int]:
    """The page's text and the number of lines deleted because a neighbour has them.

    If the page marks an article, that is its text. Otherwise it is what
    stands outside marked furniture and is not repeated. A neighbour that holds
    all lines of the page is a copy, which doesn't tell anything about them.
    """
    marked = ARTICLE in places
    shared = set(repeated or ()) if len(repeated or ()) < len(blocks) else set()
    wanted = [i for i, place in enumerate(places) if place == (ARTICLE if marked else OPEN)]
    kept = [i for i in wanted if marked or i not in shared]
    deleted = sum(places[i] != ARTICLE for i in shared)
    return "\n\n".join(blocks[i] for i in kept), deleted


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url``, ``text``, ``n_chars`` and ``n_repeated`` of every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line. ``n_repeated`` counts the
    lines outside a marked article that the nearest page shares. A null or
    empty page has an empty text. Pages without a URL are compared with each
    other. Each input row gives one output row.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, places = zip(*(read_blocks(page.as_py()) for page in batch["html"])) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in ("row", "key", "url")), pa.array(blocks, pa.list_(pa.string())), pa.array(places, pa.list_(pa.int32()))],
                names=["row", "key", "url", "blocks", "places"],
            )

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("blocks", "places", "repeated"))
            texts, counts = zip(*map(main_text, *columns)) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["url"], pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                names=["key", "url", "text", "n_repeated"],
            )

    # Keys may repeat or be null, so pages are told apart by a number, which is written with them.
    rows = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).alias("key"),
        F.col(url).cast("string").alias("url"),
        F.col(html).cast("string").alias("html"),
    )
    kind = rows.schema["key"].dataType.simpleString()
    parsed = written(
        rows.mapInArrow(read, f"row long, key {kind}, url string, blocks array<string>, places array<int>"), "page-blocks"
    )
    found = parsed.join(written(repeated_lines(parsed), "repeated-lines"), "row", "left")
    return found.drop("row").mapInArrow(clean, f"key {kind}, url string, text string, n_repeated long").select(
        F.col("key").alias(key), "url", "text", F.length("text").cast("bigint").alias("n_chars"), "n_repeated"
    )
