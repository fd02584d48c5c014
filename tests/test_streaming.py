"""Streams and day batches: final results equal the batch statements, also
when the input arrives in several files and the job stops in between."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.plans import incremental as INC
from encore.plans import ingesting as ING
from encore.plans import profiling as PR
from encore.sources.tables import read_landing_rows, read_play_events
from encore.streaming import landing as SL
from encore.streaming import plays as SP


def land_in_parts(spark, events, folder, parts):
    """Write the log as ``parts`` files in arrival order; returns their paths."""
    order = Window.orderBy("ingested_at", "user_id")
    ranked = events.withColumn("part", F.ntile(parts).over(order))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i:03d}"
        ranked.where(F.col("part") == i).drop("part").write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, paths, watched, upto):
    for p in paths[:upto]:
        name = p.rsplit("/", 1)[1]
        spark.read.parquet(p).write.mode("ignore").parquet(f"{watched}/{name}")


def test_landing_stream_loads_accepted_files_once(spark, sf0001, tmp_path):
    landing = read_landing_rows(spark, sf0001)
    watched = str(tmp_path / "landing")
    files = sorted(r[0] for r in landing.select("source_file").distinct().collect())
    half = files[: len(files) // 2]
    landing.where(F.col("source_file").isin(half)).write.parquet(f"{watched}/a")
    target = str(tmp_path / "target")
    SL.ingest_landing_stream(spark, watched, target)
    # The whole table lands later, the first half again among it.
    landing.write.parquet(f"{watched}/b")
    SL.ingest_landing_stream(spark, watched, target)
    SL.ingest_landing_stream(spark, watched, target)
    got = SL.landed_plays(spark, target)
    batch_target = str(tmp_path / "batch")
    ING.ingest_landing(landing, batch_target)
    want = ING.committed(spark, batch_target, "plays")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_day_merges_are_idempotent(spark, sf0001, tmp_path):
    events = read_play_events(spark, sf0001)
    days = sorted(r[0] for r in events.select(F.to_date("ingested_at")).distinct().collect())
    target = str(tmp_path / "upsert")
    INC.merge_days(events, target, days[:10])
    INC.merge_days(events, target, days[5:12])
    INC.compact(spark, target)
    INC.merge_days(events, target)
    INC.merge_days(events, target)
    got = INC.current_interactions(spark, target)
    want = PR.build_interactions(spark, sf0001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streams_keep_rows_and_totals_in_storage(spark, sf0001, tmp_path):
    """No job remembers its rows in the memory of executors, however long the log is."""
    for run in (SP.maintain_interactions, SP.maintain_song_popularity, SP.maintain_hourly_plays, SP.dedupe_events):
        work = str(tmp_path / run.__name__)
        run(spark, f"{sf0001}/play_events.parquet", work)
        assert not (tmp_path / run.__name__ / "checkpoint" / "state").exists()


def test_copies_in_later_files_count_once(spark, tmp_path):
    """The rows are made up; some have no play time, song or arrival time."""
    day = "2024-01-0%d 10:00:00"
    rows = [(u, u % 3 or None, 2, day % (1 + u % 5), None, "web", day % (6 + u % 3) if u % 7 else None) for u in range(40)]
    schema = "user_id long, song_id long, play_count long, last_played string, data_origin string, device string, ingested_at string"
    plays = spark.createDataFrame(rows, schema)
    plays = plays.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("last_played", "ingested_at")})
    watched, hourly, clean = (str(tmp_path / name) for name in ("watched", "hourly", "clean"))
    for part in (plays.where("user_id < 25"), plays, plays.where("user_id > 10")):
        part.coalesce(1).write.mode("append").parquet(watched)
        SP.maintain_hourly_plays(spark, watched, hourly, 1)
        SP.dedupe_events(spark, watched, clean, 1)
    assert SP.hourly_plays_table(spark, hourly).agg(F.sum("records"), F.sum("plays")).first()[:] == (26, 52)
    assert SP.dedupe_events_table(spark, clean).count() == 40
