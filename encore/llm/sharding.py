"""Shards of near-equal size by a histogram sort.

Rows are ordered by a hash of their text, then by a hash of their key. To find
the keys that split this order into equal parts, the exact bytes below many
candidate boundaries are counted in one pass, and the candidates around each
target are refined in further passes until the boundary is close enough. Only
then are the rows exchanged, once. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import written

# Hexadecimal digits of the order key: in all, of the text's hash, in the first
# histogram, and added by each refinement.
KEY_DIGITS = 32
TEXT_DIGITS = 16
FIRST_DIGITS = 3
MORE_DIGITS = 2
# Allowed distance of a boundary from its target, as a share of a part.
TOLERANCE = 0.001
# Allowed distance if it keeps a group of equal texts in one shard.
GROUP_TOLERANCE = 0.02
# Sorts after every key that begins with the prefix before it.
AFTER = "~"


@dataclass(frozen=True)
class Splitter:
    """The first key of a part, and the number of rows before it."""

    key: str
    rows_before: int


def _order_key(text: Column, key: Column) -> Column:
    digits = [F.lpad(F.hex(h), 16, "0") for h in (F.xxhash64(text), F.xxhash64(F.lit("key"), key))]
    return F.concat(*digits)


def find_splitters(rows: DataFrame, parts: int) -> list[Splitter]:
    """Boundaries that split ``rows`` (``order_key``, ``size``) into ``parts`` of equal size.

    At most ``16 ** FIRST_DIGITS`` counts reach the driver in the first pass, and
    256 for each unfinished boundary in the later ones.
    """
    found: dict[int, Splitter] = {}
    # Targets still open, by the prefix that holds them: bytes and rows before it.
    open_at: dict[str, tuple[int, int]] = {"": (0, 0)}
    targets: dict[str, list[int]] = {"": list(range(1, parts))}
    total, digits, depth = None, FIRST_DIGITS, 0
    while targets:
        inside = rows if depth == 0 else rows.where(F.substring("order_key", 1, depth).isin(list(targets)))
        counted = (
            inside.groupBy(F.substring("order_key", 1, depth + digits).alias("prefix"))
            .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
            .orderBy("prefix")
            .collect()
        )
        if total is None:
            total = sum(row["size"] for row in counted)
            if not total:
                return []
        inside_of: dict[str, list] = {}
        for row in counted:
            inside_of.setdefault(row["prefix"][:depth], []).append(row)
        waiting: dict[str, list[int]] = {}
        starts: dict[str, tuple[int, int]] = {}
        for parent, wanted in targets.items():
            before, n_before = open_at[parent]
            children = inside_of[parent]
            for row in children:
                end = before + row["size"]
                last = row is children[-1]
                while wanted and (wanted[0] * total / parts < end or last):
                    i = wanted.pop(0)
                    to_start, to_end = i * total / parts - before, end - i * total / parts
                    allowed = TOLERANCE if depth + digits < TEXT_DIGITS else GROUP_TOLERANCE
                    close = min(to_start, to_end) <= allowed * total / parts
                    if close or row["n"] == 1 or depth + digits >= KEY_DIGITS:
                        found[i] = (
                            Splitter(row["prefix"], n_before)
                            if to_start <= to_end
                            else Splitter(row["prefix"] + AFTER, n_before + row["n"])
                        )
                    else:
                        waiting.setdefault(row["prefix"], []).append(i)
                        starts[row["prefix"]] = (before, n_before)
                before, n_before = end, n_before + row["n"]
        targets, open_at = waiting, starts
        depth, digits = depth + digits, MORE_DIGITS
        digits = min(digits, (TEXT_DIGITS if depth < TEXT_DIGITS else KEY_DIGITS) - depth)
    return [found[i] for i in sorted(found)]


def _part_of(rows: DataFrame, splitters: list[Splitter]) -> DataFrame:
    """Adds ``part``: the number of splitters at or below the row's key.

    The splitters are looked up by the key's first digits, so a row is only
    compared with those that share them.
    """
    lookup, below = [], 0
    for prefix in (f"{i:0{FIRST_DIGITS}X}" for i in range(16**FIRST_DIGITS)):
        inside = []
        while below + len(inside) < len(splitters) and splitters[below + len(inside)].key < prefix + AFTER:
            inside.append(splitters[below + len(inside)].key)
        lookup.append((prefix, below, inside))
        below += len(inside)
    table = rows.sparkSession.createDataFrame(lookup, "first string, below int, inside array<string>")
    # The lookup has 16 ** FIRST_DIGITS rows whatever the input.
    return (
        rows.withColumn("first", F.substring("order_key", 1, FIRST_DIGITS))
        .join(F.broadcast(table), "first", "left")
        .withColumn(
            "part", F.col("below") + F.size(F.filter("inside", lambda key: key <= F.col("order_key")))
        )
        .drop("first", "below", "inside")
    )


def shard_documents(
    docs: DataFrame,
    shards: int = 16,
    key: str = "doc_id",
    text: str = "text",
    carry: tuple[str, ...] = (),
    parts_per_shard: int | None = None,
) -> DataFrame:
    """Every row with its ``size``, ``shard`` and ``slot``, and the columns ``carry``.

    ``size`` is the text's UTF-8 bytes plus 1 (a null text has none). Shards get
    near-equal sizes; slots number a shard's rows from 0 without gaps. Equal
    texts stay in one shard unless that would unbalance it. A shard is sorted in
    ``parts_per_shard`` parts, as many as there are shuffle partitions unless
    given, so no task handles a whole shard. An empty table gives no rows.
    """
    spark = docs.sparkSession
    if parts_per_shard is None:
        parts_per_shard = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    rows = docs.select(
        F.col(key).alias("key"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        _order_key(F.col(text), F.col(key)).alias("order_key"),
        F.struct(F.lit(0).alias("none"), *carry).alias("carried"),
    )
    splitters = find_splitters(written(rows.select("order_key", "size"), "order-keys"), shards * parts_per_shard)
    starts = [0, *(splitter.rows_before for splitter in splitters)]
    offsets = [n - starts[i - i % parts_per_shard] for i, n in enumerate(starts)]
    inside = Window.partitionBy("part").orderBy("order_key", "key")
    slot = F.get(F.lit(offsets), F.col("part")) + F.row_number().over(inside) - 1
    return _part_of(rows, splitters).select(
        F.col("key").alias(key),
        "size",
        *[F.col(f"carried.{name}") for name in carry],
        F.floor(F.col("part") / parts_per_shard).cast("int").alias("shard"),
        slot.cast("bigint").alias("slot"),
    )
