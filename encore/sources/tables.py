"""Readers for the tables the jobs consume.

Every table is one Parquet dataset named ``<root>/<name>.parquet``. Readers
select the documented columns by name, so the scan reads only those and a
reordered or widened file still maps correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAY_COLUMNS = [
    "user_id",
    "song_id",
    "play_count",
    "last_played",
    "data_origin",
    "device",
    "ingested_at",
]

LANDING_COLUMNS = [
    "source_file",
    "line_no",
    "user_id",
    "song_id",
    "play_count",
    "last_played",
    "data_origin",
]

SONG_COLUMNS = [
    "song_id",
    "title",
    "artist_id",
    "artist_name",
    "album",
    "genre",
    "duration_ms",
    "release_date",
    "is_available",
    "explicit",
]

REQUEST_COLUMNS = ["request_id", "user_id", "k", "requested_at", "channel"]

CONFIG_COLUMNS = ["config_id", "n_neighbors", "k", "norm", "score_policy", "created_at"]

RUN_COLUMNS = [
    "run_id",
    "experiment_name",
    "run_name",
    "status",
    "start_time",
    "end_time",
    "params",
    "metrics",
    "tags",
]

PLAYBACK_COLUMNS = [
    "playback_id",
    "user_id",
    "session_id",
    "song_id",
    "started_at",
    "ms_played",
    "skipped",
    "list_variant",
]

TABLE_COLUMNS = {
    "play_events": PLAY_COLUMNS,
    "landing_rows": LANDING_COLUMNS,
    "songs": SONG_COLUMNS,
    "rec_requests": REQUEST_COLUMNS,
    "model_configs": CONFIG_COLUMNS,
    "tracked_runs": RUN_COLUMNS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table, keeping its documented columns in order."""
    df = spark.read.parquet(table_path(root, name))
    columns = TABLE_COLUMNS.get(name)
    return df.select(*columns) if columns else df


def read_play_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "play_events")


def read_landing_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_rows")


def read_songs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "songs")


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rec_requests")


def read_configs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_configs")


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracked_runs")


def read_playbacks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "playbacks").select(*PLAYBACK_COLUMNS)
