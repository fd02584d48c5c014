"""Day-by-day maintenance of the interactions table.

Batches are calendar days of arrival (``ingested_at``). The interactions
table is kept as merge-on-read: each merged day writes its own aggregated
delta folder (overwrite, so merging a day twice changes nothing), and a
commit log names the merged days. The current table sums the committed
deltas per (listener, song), taking the latest play time; ``compact`` folds
them into a new base so reads stay cheap as days accumulate. Exact copies
share their arrival time, hence their day, so per-day de-duplication equals
de-duplication of the whole log.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from encore.operators.plays import valid_plays
from encore.session import job_folder
from encore.sources.tables import read_play_events


def _day():
    return F.to_date("ingested_at")


LOG_SCHEMA = "day date, kind string, version string"


def _log(spark: SparkSession, target: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{target}/log")
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def merged_rows(spark: SparkSession, target: str) -> dict:
    """Rows of the log that each merged day held when it was last merged."""
    deltas = _log(spark, target).where("kind = 'delta'")
    latest = deltas.groupBy("day").agg(F.max(F.col("version").cast("bigint")).alias("n"))
    return {r["day"]: r["n"] for r in latest.collect()}


def merged_days(spark: SparkSession, target: str) -> list:
    return sorted(merged_rows(spark, target))


def merge_days(events: DataFrame, target: str, days: list | None = None) -> list:
    """Merge arrival days that have rows not yet merged; returns them.

    A day is merged anew, as a whole, if it has grown since. ``days`` limits the
    work to some days.
    """
    spark = events.sparkSession
    done = merged_rows(spark, target)
    counted = events.groupBy(_day().alias("day")).count().collect()
    found = {r["day"]: r["count"] for r in counted if days is None or r["day"] in days}
    todo = sorted(day for day, rows in found.items() if done.get(day) != rows)
    if not todo:
        return []
    # The range on the stored time lets the scan skip older files and row groups.
    start, end = (F.lit(str(day)).cast("timestamp_ntz") for day in (todo[0], todo[-1] + timedelta(days=1)))
    batch = events.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end) & _day().isin(todo))
    delta = (
        valid_plays(batch)
        .withColumn("day", _day())
        .groupBy("day", "user_id", "song_id")
        .agg(
            F.sum("play_count").cast("bigint").alias("play_count"),
            F.max("last_played").alias("last_played"),
        )
    )
    delta.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "day"
    ).parquet(f"{target}/deltas")
    _append_log(spark, target, [(day, "delta", str(found[day])) for day in todo])
    return todo


def _append_log(spark: SparkSession, target: str, rows: list) -> None:
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/log")


def _base(spark: SparkSession, target: str) -> tuple[set, DataFrame | None]:
    """Days folded into the newest base that still holds, and its rows.

    A base is out of date once one of its days has been merged again.
    """
    merged = merged_rows(spark, target)
    bases: dict[str, dict] = {}
    for row in _log(spark, target).where("kind like 'base %'").collect():
        bases.setdefault(row["kind"].removeprefix("base "), {})[row["day"]] = int(row["version"])
    valid = {name: days for name, days in bases.items() if all(merged[d] == n for d, n in days.items())}
    if not valid:
        return set(), None
    name = max(valid, key=lambda name: len(valid[name]))
    return set(valid[name]), spark.read.parquet(f"{target}/base/{name}")


def current_interactions(spark: SparkSession, target: str) -> DataFrame:
    """The merged table: a base plus the deltas of all days outside it."""
    folded, base = _base(spark, target)
    days = [d for d in merged_days(spark, target) if d not in folded]
    parts = [] if base is None else [base]
    if days:
        deltas = spark.read.parquet(f"{target}/deltas").where(F.col("day").isin(days)).drop("day")
        parts.append(deltas.select("user_id", "song_id", "play_count", "last_played"))
    if not parts:
        return spark.createDataFrame(
            [], "user_id bigint, song_id bigint, play_count bigint, last_played timestamp_ntz"
        )
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy("user_id", "song_id").agg(
        F.sum("play_count").cast("bigint").alias("play_count"),
        F.max("last_played").alias("last_played"),
    )


def compact(spark: SparkSession, target: str) -> None:
    """Fold every merged day into a new base and record which days it holds."""
    merged = merged_rows(spark, target)
    if not merged:
        return
    name = uuid.uuid4().hex
    current_interactions(spark, target).write.parquet(f"{target}/base/{name}")
    _append_log(spark, target, [(day, f"base {name}", str(rows)) for day, rows in merged.items()])


def upsert_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Merge the whole log day by day into a stored table and read it back."""
    target = job_folder(spark, "upsert")
    merge_days(read_play_events(spark, root), target)
    compact(spark, target)
    return current_interactions(spark, target)
