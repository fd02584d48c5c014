"""Headed CSV event logs: read by column name, validate as a whole, type, dedupe.

A log needs the columns user_id, song_id, play_count and last_played, matched
by name in any order; other columns (such as data_origin) are kept. The whole
input is rejected with ``ValueError`` on the first failing check, in order:
missing columns, missing values, unparsable dates, unparsable numbers, counts
not above zero. Numbers are decimal numerals truncated toward zero, so 2.7
counts as 2 and 0.5 as 0 (and fails). Rows equal in every column are then
dropped once typed; other repeats of a listener-song pair stay for summing.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.parsing import (
    MISSING_TOKENS,
    is_bad_number,
    is_bad_time,
    is_missing,
    parse_integer,
    parse_time,
    present,
)
from encore.operators.plays import quality_audit
from encore.sources.tables import PLAY_COLUMNS

REQUIRED = ["user_id", "song_id", "play_count", "last_played"]
TIMES = ["last_played", "ingested_at"]
NUMERIC = ["user_id", "song_id", "play_count"]


def _layouts(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Files by header line. Empty files have none."""
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    first = (
        lines.select("value", "_metadata.file_path", F.monotonically_increasing_id().alias("line"))
        .where("_metadata.file_block_start = 0")
        .groupBy("file_path")
        .agg(F.min_by("value", "line").alias("header"))
    )
    layouts: dict[str, list[str]] = {}
    for row in first.collect():
        layouts.setdefault(row["header"], []).append(unquote(row["file_path"]))
    return layouts


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every column of the headed CSV file(s) at ``path`` as text.

    Files may order their columns differently: each value goes to the column
    that its own file's header names, and columns that a file lacks are null.
    Quoted text may hold commas, doubled quotes and line breaks. A file without
    a required column is an error.
    """
    table = None
    for header, files in sorted(_layouts(spark, path).items()):
        missing = sorted(set(REQUIRED) - set(next(csv.reader([header]))))
        if missing:
            raise ValueError(f"missing required columns: {missing}")
        part = spark.read.csv(files, header=True, inferSchema=False, multiLine=True, escape='"')
        table = part if table is None else table.unionByName(part, allowMissingColumns=True)
    if table is None:
        raise ValueError(f"missing required columns: {sorted(REQUIRED)}")
    return table


def play_log_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The CSV file(s) at ``path`` as a typed play log, one row per line.

    Nothing is rejected or dropped here. Missing-value tokens and values that
    don't parse become null; other text stays as it is.
    """
    text = read_events_csv(spark, path)
    columns = []
    for name in PLAY_COLUMNS:
        value = F.col(name) if name in text.columns else F.lit(None).cast("string")
        if name in NUMERIC:
            value = parse_integer(value)
        elif name in TIMES:
            value = present(value).try_cast("timestamp_ntz")
        else:
            # White space counts here: a text of spaces is a text.
            value = F.when(~F.lower(value).isin(MISSING_TOKENS), value)
        columns.append(value.alias(name))
    return text.select(*columns)


def typed_events(text: DataFrame) -> DataFrame:
    """Parse the required columns; optional columns keep their text, missing as null."""
    missing = sorted(set(REQUIRED) - set(text.columns))
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    any_missing = F.lit(False)
    for name in REQUIRED:
        any_missing = any_missing | is_missing(F.col(name))
    # One aggregate holds every check; the first non-zero count decides.
    checks = text.agg(
        F.count_if(any_missing).alias("missing"),
        F.count_if(is_bad_time(F.col("last_played"))).alias("bad_date"),
        F.count_if(
            is_bad_number(F.col("user_id"))
            | is_bad_number(F.col("song_id"))
            | is_bad_number(F.col("play_count"))
        ).alias("bad_number"),
        F.count_if(parse_integer(F.col("play_count")) <= 0).alias("not_positive"),
    ).first()
    if checks["missing"]:
        raise ValueError(f"{checks['missing']} rows miss a required value")
    if checks["bad_date"]:
        raise ValueError(f"{checks['bad_date']} rows have an unparsable last_played")
    if checks["bad_number"]:
        raise ValueError(f"{checks['bad_number']} rows have an unparsable id or play_count")
    if checks["not_positive"]:
        raise ValueError(f"{checks['not_positive']} rows have play_count not above zero")
    extras = [c for c in text.columns if c not in REQUIRED]
    return text.select(
        *[parse_integer(F.col(c)).alias(c) for c in NUMERIC],
        parse_time(F.col("last_played")).alias("last_played"),
        *[present(F.col(c)).alias(c) for c in extras],
    )


def load_and_validate(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The clean, typed, de-duplicated log and its one-row quality audit."""
    typed = typed_events(read_events_csv(spark, path))
    return typed.dropDuplicates(), quality_audit(typed)
