"""Landed CSV rows: parsing, per-line checks and per-file verdicts.

Each landed line carries its file name and line number, and lines equal in
those two are copies of one line (a file can land twice). A file is accepted
only as a whole: one failing line rejects it, and the reason is the first
check, in the fixed order, that fails anywhere in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.parsing import (
    CHECK_ORDER,
    is_bad_number,
    is_bad_time,
    is_missing,
    parse_integer,
    parse_time,
    present,
)

REQUIRED = ["user_id", "song_id", "play_count", "last_played"]
NUMERIC = ["user_id", "song_id", "play_count"]
PARSED = ["user_id", "song_id", "play_count", "last_played", "data_origin"]


def distinct_lines(landing: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); re-landed copies collapse."""
    return landing.dropDuplicates(["source_file", "line_no"])


def _first_field(fields: list[str], test) -> Column:
    out = F.lit(None).cast("string")
    for name in reversed(fields):
        out = F.when(test(F.col(name)), F.lit(name)).otherwise(out)
    return out


def line_checks(lines: DataFrame) -> DataFrame:
    """Adds the parsed values, the first failing check and its field.

    Keeps the landed text in ``raw_*`` columns.
    """
    missing_field = _first_field(REQUIRED, is_missing)
    bad_number_field = _first_field(NUMERIC, is_bad_number)
    parsed_count = parse_integer(F.col("play_count"))
    error = (
        F.when(missing_field.isNotNull(), F.lit("missing_value"))
        .when(is_bad_time(F.col("last_played")), F.lit("bad_date"))
        .when(bad_number_field.isNotNull(), F.lit("bad_number"))
        .when(parsed_count <= 0, F.lit("not_positive"))
    )
    field = (
        F.when(missing_field.isNotNull(), missing_field)
        .when(is_bad_time(F.col("last_played")), F.lit("last_played"))
        .when(bad_number_field.isNotNull(), bad_number_field)
        .when(parsed_count <= 0, F.lit("play_count"))
    )
    return lines.select(
        "source_file",
        "line_no",
        parse_integer(F.col("user_id")).alias("user_id"),
        parse_integer(F.col("song_id")).alias("song_id"),
        parsed_count.alias("play_count"),
        parse_time(F.col("last_played")).alias("last_played"),
        present(F.col("data_origin")).alias("data_origin"),
        error.alias("error"),
        field.alias("field"),
        F.col("user_id").alias("raw_user_id"),
        F.col("song_id").alias("raw_song_id"),
        F.col("play_count").alias("raw_play_count"),
        F.col("last_played").alias("raw_last_played"),
        F.col("data_origin").alias("raw_data_origin"),
    )


def coerce_lines(landing: DataFrame) -> DataFrame:
    checked = line_checks(distinct_lines(landing))
    return checked.select("source_file", "line_no", *PARSED, "error")


def rejected_lines(landing: DataFrame) -> DataFrame:
    """Failing lines with reason, field and that field's landed text."""
    checked = line_checks(distinct_lines(landing)).where(F.col("error").isNotNull())
    raw = F.coalesce(
        *[F.when(F.col("field") == name, F.col(f"raw_{name}")) for name in REQUIRED]
    )
    return checked.select(
        "source_file",
        "line_no",
        F.col("error").alias("reason"),
        "field",
        raw.alias("raw_value"),
    )


def _check_rank() -> Column:
    out = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(CHECK_ORDER))):
        out = F.when(F.col("error") == name, F.lit(i)).otherwise(out)
    return out


def file_verdicts(checked: DataFrame) -> DataFrame:
    """Per file: status, reason, line count and data_origin gaps.

    ``checked`` is the output of ``line_checks`` over distinct lines.
    """
    names = F.array(*[F.lit(n) for n in CHECK_ORDER])
    per_file = checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.min(_check_rank()).alias("worst"),
        # A file that is null on every line has no such column, so nothing is missing.
        F.when(
            F.count("raw_data_origin") > 0, F.count_if(is_missing(F.col("raw_data_origin")))
        )
        .otherwise(0)
        .alias("missing_values"),
    )
    return per_file.select(
        "source_file",
        F.when(F.col("worst").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias(
            "status"
        ),
        F.when(F.col("worst").isNotNull(), F.element_at(names, F.col("worst") + 1)).alias("reason"),
        F.col("raw_rows").cast("bigint"),
        F.col("missing_values").cast("bigint"),
    )


def clean_plays(checked: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Distinct parsed plays of accepted files, with their file name."""
    accepted = verdicts.where(F.col("status") == "accepted").select("source_file")
    return (
        checked.join(accepted, "source_file", "left_semi")
        .select("source_file", *PARSED)
        .dropDuplicates()
    )


def file_report(checked: DataFrame, verdicts: DataFrame, clean: DataFrame) -> DataFrame:
    """Verdicts with clean, duplicate and repeated-pair counts of accepted files."""
    per_pair = clean.groupBy("source_file", "user_id", "song_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = per_pair.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("clean_rows"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("rows_in_repeated_pairs"),
    )
    accepted = F.col("status") == "accepted"
    return verdicts.join(counts, "source_file", "left").select(
        "source_file",
        "status",
        "reason",
        "raw_rows",
        F.when(accepted, F.col("clean_rows")).alias("clean_rows"),
        F.when(accepted, F.col("raw_rows") - F.col("clean_rows")).alias(
            "exact_duplicates_removed"
        ),
        F.when(accepted, F.col("rows_in_repeated_pairs")).alias("rows_in_repeated_pairs"),
        F.when(accepted, F.col("missing_values")).alias("missing_values"),
    )
