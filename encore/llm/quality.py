"""Quality rules on documents, backed by a verdict on their host.

Each document is measured and tested on its own. The failures are then
counted by host, each host's failure rate is shrunk towards the rate of all
hosts by a beta prior fitted to them, and a host whose shrunk rate is too
high loses its remaining documents as well. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import written

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# A host is rejected if more than this share of its documents is expected to fail.
MAX_HOST_RATE = 0.5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measure_texts(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the text's measures, one row per input row.

    Words are runs of characters other than the six ASCII white-space
    characters. ``word_chars`` are the code points in words, ``n_symbols`` the
    characters of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal
    an earlier line, and ``n_repeat_words`` the words inside five-word windows
    that occur twice or more, first occurrences included. A null or empty text
    has 0 everywhere.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: _without(line, SPACES) != "")
    base = docs.select(
        *keep,
        F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda word: word != "").alias("__words"),
        F.length(_without(whole, SPACES)).cast("bigint").alias("word_chars"),
        (F.length(whole) - F.length(_without(whole, SYMBOLS))).cast("bigint").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
    )
    last = F.size("__words") - WINDOW_WORDS
    windows = F.when(
        last >= 0,
        F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.xxhash64(*[F.get("__words", i + k) for k in range(WINDOW_WORDS)]),
        ),
    )
    hashed = base.select(
        *keep,
        F.size("__words").cast("bigint").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        windows.alias("__windows"),
    )
    return hashed.select(
        *keep,
        *MEASURES[:-1],
        F.when(
            F.size(F.array_distinct("__windows")) < F.size("__windows"), _repeated_words("__windows")
        )
        .otherwise(0)
        .cast("bigint")
        .alias("n_repeat_words"),
    )


def _repeated_words(windows: str) -> Column:
    """Words covered by the windows whose hash occurs more than once.

    Sorting the windows by hash puts equal ones side by side. The starts of
    the repeated ones, sorted again, each cover up to the next start.
    """
    order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    padded_left = F.concat(F.array(F.lit(None).cast("bigint")), F.array_sort(windows))
    neighbours = F.zip_with(
        order,
        padded_left,
        lambda x, before: F.struct(x["h"].alias("h"), x["i"].alias("i"), (x["h"] == before).alias("again")),
    )
    following = F.slice(neighbours, F.lit(2), F.size(windows))
    marked = F.zip_with(
        F.slice(neighbours, F.lit(1), F.size(windows)),
        following,
        lambda x, after: F.when(
            F.coalesce(x["again"], F.lit(False)) | F.coalesce(after["again"], F.lit(False)), x["i"]
        ),
    )
    starts = F.array_sort(F.filter(marked, lambda i: i.isNotNull()))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda done, i: F.struct(
            (done["n"] + F.least(F.lit(WINDOW_WORDS), i - done["last"])).alias("n"), i.alias("last")
        ),
        lambda done: done["n"],
    )


def fails_base_rules(
    min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT
) -> Column:
    """True for too few words or too many repeated ones."""
    return (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )


def host_verdicts(
    judged: DataFrame, host: str, failed: str = "base_failed", max_rate: float = MAX_HOST_RATE
) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate, ``host_kept``.

    The prior's mean is the failure rate of all documents. Its strength comes
    from how far the hosts' own rates spread beyond chance (method of moments),
    between 1 and 1,000 documents, so a host with few documents keeps a rate near the
    common one. A null host counts as one host.
    """
    hosts = written(
        judged.groupBy(F.col(host).alias("__host")).agg(
            F.count(F.lit(1)).alias("n_docs"), F.sum(F.col(failed).cast("bigint")).alias("n_failed")
        ),
        "host-failures",
    )
    totals = hosts.agg(
        F.sum("n_docs").alias("n"), F.sum("n_failed").alias("failed"), F.count(F.lit(1)).alias("hosts")
    ).first()
    if not totals["n"]:
        return hosts.select("*", F.lit(0.0).alias("rate"), F.lit(True).alias("host_kept"))
    mean = totals["failed"] / totals["n"]
    spread = hosts.agg(
        F.sum(F.col("n_docs") * F.pow(F.col("n_failed") / F.col("n_docs") - mean, 2)).alias("between"),
        F.sum(F.col("n_docs") * F.col("n_docs")).alias("squares"),
    ).first()
    strength = _prior_strength(mean, totals["n"], totals["hosts"], spread["between"], spread["squares"])
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.select("*", rate.alias("rate"), (rate <= max_rate).alias("host_kept"))


def _prior_strength(mean: float, n: int, hosts: int, between: float, squares: float) -> float:
    """Documents that the beta prior is worth."""
    chance = mean * (1 - mean)
    room = n - squares / n
    if chance == 0 or hosts < 2 or room <= 0:
        return 1_000.0
    variance = (between - (hosts - 1) * chance) / room
    return min(1_000.0, max(1.0, chance / variance - 1)) if variance > 0 else 1_000.0


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    max_host_rate: float = MAX_HOST_RATE,
) -> DataFrame:
    """``keep``, the measures, ``base_failed`` and ``kept`` for every input row.

    A document is kept if it passes the base rules and its host is kept.
    """
    measured = (
        measure_texts(docs.select(*keep, F.col(host).alias("__host"), F.col(text).alias("__text")),
                      "__text", (*keep, "__host"))
        .withColumn("base_failed", fails_base_rules())
    )
    judged = written(measured, "measured-texts")
    verdicts = host_verdicts(judged, "__host", max_rate=max_host_rate)
    rejected = verdicts.where(~F.col("host_kept")).select(
        F.col("__host").alias("__rejected"), F.lit(True).alias("__host_failed")
    )
    return judged.join(rejected, F.col("__host").eqNullSafe(F.col("__rejected")), "left").select(
        *keep,
        *MEASURES,
        "base_failed",
        (~F.col("base_failed") & F.col("__host_failed").isNull()).alias("kept"),
    )
