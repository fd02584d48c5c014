"""Rows that arrive late, again or in parts are neither lost nor wrongly loaded."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest

from encore.functions.parsing import parse_integer
from encore.plans import ingesting as ING

START = datetime(2024, 1, 10, 8, 30)


def totals(df):
    return {(r.user_id, r.song_id): r.play_count for r in df.collect()}


def test_a_file_in_two_parts_is_judged_whole(spark):
    schema = "source_file string, line_no long, user_id string, song_id string, play_count string, last_played string, data_origin string"
    line = lambda file, n, count: (file, n, "1", str(n), count, "2024-01-01", None if n % 2 else "x")
    target = tempfile.mkdtemp()
    ING.ingest_batch(spark.createDataFrame([line("bad", 2, "1"), line("good", 2, "1")], schema), target)
    ING.ingest_batch(spark.createDataFrame([line("bad", 3, "0.9999999999"), line("good", 3, "2.9")], schema), target)
    reports = {r.source_file: r for r in ING.committed(spark, target, "reports").collect()}
    assert (reports["bad"].status, reports["bad"].reason) == ("rejected", "not_positive")
    assert (reports["good"].clean_rows, reports["good"].missing_values) == (2, 1)
    loaded = ING.committed(spark, target, "plays").collect()
    assert sorted((r.source_file, r.play_count) for r in loaded) == [("good", 1), ("good", 2)]


def test_only_digits_before_the_point_count(spark):
    texts = ["0.9999999999", "-0.9999999999", ".5", "+7.", "12", "99999999999999999999", "1e5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_integer(df["t"])).collect()] == [0, 0, 0, 7, 12, None, None]
