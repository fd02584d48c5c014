"""Conversations as training windows of a bounded number of tokens.

Prefix sums of the turns' token counts choose where windows begin and end, so
that no turn is cut. Each window opens with the system turn and some of the
turns before it. Only assistant texts that no earlier window has trained on are
under the loss mask.

The template marks turns with control strings. The same strings inside a text
are broken by a backslash after their first character and can be restored
exactly.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.bpe import encode_texts
from encore.llm.storage import written

BUDGET_TOKENS = 1_024
HISTORY_TOKENS = 256
# Control strings: a turn's role follows OPEN up to BODY, its text ends at CLOSE.
OPEN, BODY, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
CONTROL_START = r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """The text with a backslash inside each control string and each backslash doubled."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, CONTROL_START, r"$1\\")


def unescape(text: str) -> str:
    """Undoes ``escape``: every backslash stands for the character after it."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def count_tokens(text: Column) -> Column:
    """Words and punctuation marks, an estimate of a tokenizer's count."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]"))


def plan_windows(tokens: list[int], system: bool, budget: int, history: int) -> list[tuple[int, int, int]]:
    """Windows over turns of these token counts: first turn shown, first new turn, end.

    All but the first window also show turn 0 if that is a ``system`` turn, and
    up to ``history`` tokens of the whole turns before the new ones. Only a window
    with a single new turn may hold more than ``budget`` tokens, and it shows no
    history then.
    """
    total = [0, *accumulate(tokens)]
    windows, start = [], 0
    while start < len(tokens):
        opening = 1 if system and start else 0
        room = budget - total[opening]
        spare = max(0, min(history, room - tokens[start]))
        shown = max(opening, bisect_left(total, total[start] - spare, 0, start))
        end = max(start + 1, bisect_right(total, total[shown] + room) - 1)
        windows.append((shown, start, end))
        start = end
    return windows


def _window_turns(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """``key``, ``window``, ``n`` and ``new`` of every turn that a window shows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (sizes, system) in enumerate(zip(batch["tokens"].to_pylist(), batch["system"].to_pylist())):
                rows = [
                    (i, window, n + 1, n >= start)
                    for window, (shown, start, end) in enumerate(plan_windows(sizes, system, budget, history))
                    for n in [*([0] if system and start else []), *range(shown, end)]
                ]
                at, *columns = zip(*rows)
                kinds = (pa.int64(), pa.int32(), pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(at)), *map(pa.array, columns, kinds)], names=["key", "window", "n", "new"]
                )

    # Only the numbers of a conversation's tokens meet here, not its texts.
    sizes = F.transform(F.array_sort(F.collect_list(F.struct("n", "tokens"))), lambda t: t["tokens"])
    counts = turns.groupBy("key").agg(
        sizes.alias("tokens"), F.bool_or((F.col("n") == 1) & (F.col("role") == "system")).alias("system")
    )
    kind = turns.schema["key"].dataType.simpleString()
    return counts.mapInArrow(run, f"key {kind}, window long, n int, new boolean")


def format_windows(
    conversations: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    budget: int = BUDGET_TOKENS,
    history: int = HISTORY_TOKENS,
    tokenizer: str | None = None,
) -> DataFrame:
    """One row per window of every conversation.

    Returns ``key``, ``window``, ``n_tokens``, ``formatted``, ``loss_spans`` and ``turn_numbers``.

    Turns are taken in the order of ``turn`` (null first; ties by role, then
    text). A window holds whole turns of at most ``budget`` tokens, its system
    turn and history included; only a single new turn may exceed that. A first
    turn with the role ``system`` is repeated in every window, and so are the
    latest turns before it, up to ``history`` tokens. Tokens are those of the
    turns as formatted, by the ``tokenizer`` file if given, else words and
    punctuation marks. ``loss_spans`` lists start and length, in characters of
    ``formatted``, of the assistant texts trained on in this window: each text
    of the conversation once. Null roles and texts are empty. Repeated rows are
    turns of their own, and rows without a key are one conversation.
    """
    turns = conversations.select(
        # Null keys are equal within a struct.
        F.struct(F.col(key).alias("id")).alias("key"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        escape(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("text"),
    )
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(BODY))
    line = F.concat(head, "text", F.lit(CLOSE))
    if tokenizer:
        source = turns.select(F.struct("*").alias("turn"), line.alias("line"))
        encoded = encode_texts(source, tokenizer, key="turn", text="line")
        turns = encoded.select("turn.*", (F.length("ids") / 4).cast("bigint").alias("tokens"))
    else:
        turns = turns.withColumn("tokens", count_tokens(line).cast("bigint"))
    order = Window.partitionBy("key").orderBy("turn", "role", "text")
    turns = written(turns.withColumn("n", F.row_number().over(order)), "turns")
    rows = _window_turns(turns, budget, history).join(turns, ["key", "n"])
    lined = rows.select(
        "key",
        "window",
        "tokens",
        F.struct(
            "n",
            line.alias("line"),
            F.length(head).alias("skip"),
            F.length("text").alias("length"),
            (F.col("new") & (F.col("role") == "assistant")).alias("trained"),
        ).alias("turn"),
    )
    grouped = lined.groupBy("key", "window").agg(
        F.array_sort(F.collect_list("turn")).alias("turns"), F.sum("tokens").alias("n_tokens")
    )
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.length(t["line"])).alias("at"),
            F.when(
                t["trained"],
                F.concat(
                    done["spans"],
                    F.array(F.struct((done["at"] + t["skip"]).alias("start"), t["length"].alias("length"))),
                ),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return grouped.select(
        F.col("key.id").alias(key),
        "window",
        "n_tokens",
        F.concat_ws("", F.transform("turns", lambda t: t["line"])).alias("formatted"),
        spans.alias("loss_spans"),
        F.transform("turns", lambda t: t["n"]).alias("turn_numbers"),
    )


def read_windows(windows: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns in formatted windows: ``key``, ``n``, ``role``, ``text``, ``loss_text``.

    Each turn is returned once, with its text unescaped, in whatever window it
    is new. ``loss_text`` is its text under the loss mask, null for turns that
    are not trained on.
    """
    marker = re.compile(re.escape(OPEN) + "(.*?)" + re.escape(BODY) + "(.*?)" + re.escape(CLOSE), re.DOTALL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, turns = [], []
            columns = (batch[name].to_pylist() for name in ("formatted", "loss_spans", "turn_numbers"))
            for i, (formatted, spans, numbers) in enumerate(zip(*columns)):
                trained = {span["start"]: span["length"] for span in spans}
                for n, turn in zip(numbers, marker.finditer(formatted), strict=True):
                    start = turn.start(2)
                    loss = None
                    if start in trained:
                        loss = unescape(formatted[start : start + trained[start]])
                    rows.append(i)
                    turns.append((n, unescape(turn[1]), unescape(turn[2]), loss))
            numbers, *texts = zip(*turns) if turns else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"].take(pa.array(rows, pa.int64())),
                    pa.array(numbers, pa.int64()),
                    *(pa.array(column, pa.string()) for column in texts),
                ],
                names=["key", "n", "role", "text", "loss_text"],
            )

    kind = windows.schema[key].dataType.simpleString()
    source = windows.select(F.col(key).alias("key"), "formatted", "loss_spans", "turn_numbers")
    read = source.mapInArrow(run, f"key {kind}, n long, role string, text string, loss_text string")
    once = read.groupBy("key", "n").agg(
        F.max("role").alias("role"), F.max("text").alias("text"), F.max("loss_text").alias("loss_text")
    )
    return once.withColumnRenamed("key", key)
