"""URL filtering by rules and by character language models.

Rules name hosts and path prefixes to allow or block. URLs that no rule covers
are scored by two character models, one of accepted and one of rejected URLs.
The difference of their log-likelihoods per character is compared with a
threshold that is calibrated on URLs kept out of the models.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 0 is the start and end of a URL; digits share a symbol, and so do all other characters.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./-"
OTHER = len(ALPHABET) + 1
SYMBOLS = OTHER + 1
LONGEST_CONTEXT = 3
CALIBRATION_FOLDS = 5
SCORE_BINS = 400
SCORE_RANGE = 4.0


@dataclass(frozen=True)
class Rule:
    """``host/path`` to ``allow`` or ``block``, for the host and its subdomains."""

    text: str
    verdict: str

    @property
    def host(self) -> str:
        return self.text.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.text.partition("/")[2]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null."""
    fits = F.coalesce(
        *[
            F.when(
                ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
                F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")),
            )
            for rule in sorted(rules, key=lambda rule: len(rule.text), reverse=True)
        ],
        F.lit(None).cast("struct<rule:string,verdict:string>"),
    )
    return fits


def _symbol_table() -> np.ndarray:
    table = np.full(256, OTHER, np.int64)
    for i, character in enumerate(ALPHABET, 1):
        table[ord(character)] = table[ord(character.upper())] = i
    table[ord("0") : ord("9") + 1] = ALPHABET.index("0") + 1
    return table


def _contexts(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every character and URL end: the code of it and the characters before it; its URL."""
    data, lengths, table = [], [], _symbol_table()
    start = b"\0" * LONGEST_CONTEXT
    for url in urls.to_pylist():
        text = (url or "").encode()
        data.append(start + text + b"\0")
        lengths.append(len(text) + 1)
    joined = np.frombuffer(b"".join(data), np.uint8)
    symbols = np.where(joined == 0, 0, table[joined])
    lengths = np.array(lengths, np.int64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(owner)) + (owner + 1) * LONGEST_CONTEXT
    codes = np.zeros(len(at), np.int64)
    for back in range(LONGEST_CONTEXT, -1, -1):
        codes = codes * SYMBOLS + symbols[at - back]
    return codes, owner


def _log_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of each character after each context of the longest length.

    A context's counts are mixed with the estimate of the context one shorter,
    which weighs as much as the number of different characters seen there
    (Witten-Bell smoothing). So a context counts as far as it has been seen.
    """
    shape = (SYMBOLS,) * (LONGEST_CONTEXT + 1)
    grams = counts.reshape(shape)
    estimate = np.full(SYMBOLS, 1 / SYMBOLS)
    for length in range(LONGEST_CONTEXT + 1):
        seen = grams.sum(axis=tuple(range(LONGEST_CONTEXT - length))) if length < LONGEST_CONTEXT else grams
        kinds = np.maximum((seen > 0).sum(axis=-1, keepdims=True), 1)
        estimate = (seen + kinds * estimate) / (seen.sum(axis=-1, keepdims=True) + kinds)
    return np.log(estimate).astype(np.float32).ravel()


@dataclass
class UrlModel:
    """Log-likelihood ratio by character and context, and the least accepted score."""

    ratio: np.ndarray | None
    threshold: float = 0.0

    def scores(self, urls: pa.Array) -> np.ndarray:
        """Mean log-likelihood ratio per character; above 0 is more like accepted URLs."""
        if self.ratio is None:
            return np.zeros(len(urls))
        codes, owner = _contexts(urls)
        total = np.bincount(owner, self.ratio[codes], minlength=len(urls))
        return total / np.maximum(np.bincount(owner, minlength=len(urls)), 1)


def _count_characters(labelled: DataFrame) -> dict[bool, np.ndarray]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, SYMBOLS ** (LONGEST_CONTEXT + 1)), np.int64)
        for batch in batches:
            codes, owner = _contexts(batch["url"])
            accepted = batch["accepted"].to_numpy(zero_copy_only=False).astype(np.int64)[owner]
            np.add.at(sums, (accepted, codes), 1)
        accepted, codes = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(accepted == 1), pa.array(codes), pa.array(sums[accepted, codes])],
            names=["accepted", "code", "n"],
        )

    counted = labelled.mapInArrow(count, "accepted boolean, code long, n long")
    result = {}
    # At most SYMBOLS ** (LONGEST_CONTEXT + 1) rows for each class, whatever the input.
    table = counted.groupBy("accepted", "code").agg(F.sum("n").alias("n")).toArrow()
    accepted, codes, n = (table[name].to_numpy() for name in ("accepted", "code", "n"))
    for label in (True, False):
        own = accepted == label
        if own.any():
            result[label] = np.bincount(codes[own], n[own], minlength=SYMBOLS ** (LONGEST_CONTEXT + 1))
    return result


def _calibrate(model: UrlModel, labelled: DataFrame) -> float:
    """The threshold that best separates held-out URLs, both classes counting alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = (model.scores(batch["url"]) / SCORE_RANGE + 1) * SCORE_BINS / 2
            bins = np.clip(place, 0, SCORE_BINS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["accepted"], pa.array(bins)], names=["accepted", "bin"])

    counts = np.zeros((2, SCORE_BINS))
    for row in labelled.mapInArrow(run, "accepted boolean, bin long").groupBy("accepted", "bin").count().collect():
        counts[int(row["accepted"]), row["bin"]] = row["count"]
    if not counts.sum(axis=1).all():
        return 0.0
    share = counts / counts.sum(axis=1, keepdims=True)
    # Right decisions if everything from bin i on is accepted.
    right = np.append(0, share[0].cumsum()) + np.append(share[1][::-1].cumsum()[::-1], 0)
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float((best[len(best) // 2] * 2 / SCORE_BINS - 1) * SCORE_RANGE)


def fit_url_model(labelled: DataFrame) -> UrlModel:
    """Learn from ``url`` and the boolean ``accepted``.

    All rows count: four fifths for the character models and one fifth, chosen
    by a hash of the URL, for the threshold. Null URLs are left out. Without
    examples of both classes every URL scores 0, which is accepted.
    """
    rows = labelled.select("url", "accepted").where("url is not null and accepted is not null")
    fold = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS))
    counts = _count_characters(rows.where(fold != 0))
    if len(counts) < 2:
        return UrlModel(None)
    model = UrlModel(_log_model(counts[True]) - _log_model(counts[False]))
    model.threshold = _calibrate(model, rows.where(fold == 0))
    return model


def filter_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row.

    A rule fits its host and all subdomains if the path starts with the rule's;
    the longest fitting rule decides. The URLs that rules decide are the
    examples from which the verdicts on all others are learned. A null URL is
    judged like an empty one. Host and path are empty without ``://``.
    """
    host, path = url_parts(F.col("url"))
    parts = (
        pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"))
        .withColumns({"host": host, "path": path})
        .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    )
    model = fit_url_model(
        parts.where("match is not null").select("url", (F.col("match.verdict") == "allow").alias("accepted"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch["url"])
            learned = pa.array(np.where(scores >= model.threshold, "allow", "block"), pa.string())
            verdict = pa.compute.coalesce(batch["verdict"], learned)
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in ("key", "host", "path", "rule")), verdict, pa.array(scores)],
                names=["key", "host", "path", "rule", "verdict", "score"],
            )

    kind = parts.schema["key"].dataType.simpleString()
    schema = f"key {kind}, host string, path string, rule string, verdict string, score double"
    rows = parts.select("key", "url", "host", "path", "match.rule", "match.verdict")
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
