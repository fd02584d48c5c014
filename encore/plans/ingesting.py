"""Loading landed CSV batches into a typed plays table, exactly once per file.

Target folder layout:

- ``plays/batch=<id>/``      clean rows of accepted files, with source_file
- ``quarantine/batch=<id>/`` rejected files with their reason
- ``reports/batch=<id>/``    the per-file report of that batch
- ``commits/``               one row per loaded file: source_file, batch, status

A batch writes its data folders first and its commit rows last. Readers see
only batches named in ``commits``, so a batch that stopped half way is
invisible and its files are taken again by the next run. Lines already loaded
are skipped, so a file that lands twice is loaded once. If more lines of a loaded
file arrive, the whole file is judged again and its new verdict replaces the old.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from encore.operators import landing as L
from encore.session import job_folder
from encore.sources.tables import read_landing_rows

COMMIT_SCHEMA = "source_file string, batch string, status string, n_lines bigint"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def committed_files(spark: SparkSession, target: str) -> DataFrame:
    return _read_or_empty(spark, f"{target}/commits", COMMIT_SCHEMA)


def _latest(commits: DataFrame) -> DataFrame:
    """The batch that holds each file whole: the one that saw the most of its lines."""
    return commits.groupBy("source_file").agg(F.max_by("batch", F.struct("n_lines", "batch")).alias("batch"))


def committed(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Rows of ``plays``, ``quarantine`` or ``reports`` from each file's latest committed batch."""
    try:
        data = spark.read.parquet(f"{target}/{table}")
    except AnalysisException:
        return None
    latest = _latest(committed_files(spark, target))
    return data.join(latest, ["source_file", "batch"], "left_semi").drop("batch")


def ingest_batch(lines: DataFrame, target: str, batch: str | None = None) -> DataFrame:
    """Judge and load the not yet committed files among ``lines``.

    Returns the per-file report of this batch (empty if nothing was new).
    ``batch`` names the batch; a re-run under the same name overwrites that
    batch's folders, so a retried micro-batch writes nothing twice.
    """
    spark = lines.sparkSession
    batch = batch or uuid.uuid4().hex
    # A retried batch must not see its own earlier commit rows.
    done = _latest(committed_files(spark, target).where(F.col("batch") != batch))
    checked = L.line_checks(L.distinct_lines(lines))
    try:
        staged = spark.read.parquet(f"{target}/staging").join(done, ["source_file", "batch"], "left_semi")
    except AnalysisException:
        staged = None
    if staged is not None:
        known = staged.select(checked.columns)
        fresh = checked.join(known, ["source_file", "line_no"], "left_anti")
        # A file that gets more lines is judged again with all of them.
        grown = known.join(fresh.select("source_file").distinct(), "source_file", "left_semi")
        checked = fresh.unionByName(grown)
    staging = f"{target}/staging/batch={batch}"
    # Written under a name of its own first, since it may read what it replaces.
    part = f"{target}/incoming/{batch}-{uuid.uuid4().hex}"
    checked.write.parquet(part)
    spark.read.parquet(part).write.mode("overwrite").parquet(staging)
    checked = spark.read.parquet(staging)

    verdicts = L.file_verdicts(checked)
    clean = L.clean_plays(checked, verdicts)
    clean.write.mode("overwrite").parquet(f"{target}/plays/batch={batch}")
    plays = spark.read.parquet(f"{target}/plays/batch={batch}")
    report = L.file_report(checked, verdicts, plays)
    report.write.mode("overwrite").parquet(f"{target}/reports/batch={batch}")
    report = spark.read.parquet(f"{target}/reports/batch={batch}")
    report.where(F.col("status") == "rejected").select("source_file", "reason").write.mode(
        "overwrite"
    ).parquet(f"{target}/quarantine/batch={batch}")

    # Commit last: one small file naming every file this batch loaded.
    report.select(
        "source_file", F.lit(batch).alias("batch"), "status", F.col("raw_rows").alias("n_lines")
    ).coalesce(1).write.mode("append").parquet(f"{target}/commits")
    return report


def ingest_landing(landing: DataFrame, target: str) -> DataFrame:
    """One batch run; returns the report of every file committed so far."""
    ingest_batch(landing, target)
    return committed(landing.sparkSession, target, "reports")


# Trimmed text of each field, null for the missing-value tokens.
_LANDED_SQL = r"""
d AS (SELECT DISTINCT ON (source_file, line_no) * FROM landing_rows),
t AS (
  SELECT source_file, line_no,
    user_id AS raw_user_id, song_id AS raw_song_id, play_count AS raw_play_count,
    last_played AS raw_last_played, data_origin AS raw_data_origin,
    CASE WHEN lower(trim(user_id)) IN ('', 'na', 'n/a', 'null', 'nan') THEN NULL
         ELSE trim(user_id) END AS u,
    CASE WHEN lower(trim(song_id)) IN ('', 'na', 'n/a', 'null', 'nan') THEN NULL
         ELSE trim(song_id) END AS s,
    CASE WHEN lower(trim(play_count)) IN ('', 'na', 'n/a', 'null', 'nan') THEN NULL
         ELSE trim(play_count) END AS c,
    CASE WHEN lower(trim(last_played)) IN ('', 'na', 'n/a', 'null', 'nan') THEN NULL
         ELSE trim(last_played) END AS lp,
    CASE WHEN lower(trim(data_origin)) IN ('', 'na', 'n/a', 'null', 'nan') THEN NULL
         ELSE trim(data_origin) END AS o
  FROM d
),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(u, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(regexp_replace(u, '\..*$', ''), '^[+-]?$', '0') AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(regexp_replace(s, '\..*$', ''), '^[+-]?$', '0') AS BIGINT) END AS song_id,
    CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(regexp_replace(c, '\..*$', ''), '^[+-]?$', '0') AS BIGINT) END AS play_count,
    CASE WHEN regexp_full_match(lp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(lp AS TIMESTAMP) END AS last_played
  FROM t
),
e AS (
  SELECT *,
    CASE WHEN u IS NULL OR s IS NULL OR c IS NULL OR lp IS NULL THEN 'missing_value'
         WHEN last_played IS NULL THEN 'bad_date'
         WHEN user_id IS NULL OR song_id IS NULL OR play_count IS NULL THEN 'bad_number'
         WHEN play_count <= 0 THEN 'not_positive' END AS error
  FROM p
)"""

COERCE_LANDING_ROWS_SQL = f"""
WITH {_LANDED_SQL}
SELECT source_file, line_no, user_id, song_id, play_count, last_played, o AS data_origin, error
FROM e"""

REJECTED_ROWS_REPORT_SQL = f"""
WITH {_LANDED_SQL},
f AS (
  SELECT *, CASE
    WHEN error = 'missing_value' THEN CASE WHEN u IS NULL THEN 'user_id' WHEN s IS NULL THEN 'song_id'
                                           WHEN c IS NULL THEN 'play_count' ELSE 'last_played' END
    WHEN error = 'bad_date' THEN 'last_played'
    WHEN error = 'bad_number' THEN CASE WHEN user_id IS NULL THEN 'user_id'
                                        WHEN song_id IS NULL THEN 'song_id' ELSE 'play_count' END
    WHEN error = 'not_positive' THEN 'play_count' END AS field
  FROM e WHERE error IS NOT NULL
)
SELECT source_file, line_no, error AS reason, field,
  CASE field WHEN 'user_id' THEN raw_user_id WHEN 'song_id' THEN raw_song_id
             WHEN 'play_count' THEN raw_play_count ELSE raw_last_played END AS raw_value
FROM f"""

INGEST_LANDING_FILES_SQL = f"""
WITH {_LANDED_SQL},
v AS (
  SELECT source_file, COUNT(*) AS raw_rows,
    CASE WHEN bool_or(error = 'missing_value') THEN 'missing_value'
         WHEN bool_or(error = 'bad_date') THEN 'bad_date'
         WHEN bool_or(error = 'bad_number') THEN 'bad_number'
         WHEN bool_or(error = 'not_positive') THEN 'not_positive' END AS reason,
    CASE WHEN COUNT(raw_data_origin) > 0 THEN COUNT(*) FILTER (WHERE o IS NULL) ELSE 0 END
      AS missing_values
  FROM e GROUP BY source_file
),
c AS (SELECT DISTINCT source_file, user_id, song_id, play_count, last_played, o FROM e),
pp AS (SELECT source_file, user_id, song_id, COUNT(*) AS n FROM c GROUP BY ALL),
cc AS (SELECT source_file, SUM(n) AS clean_rows, COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS rep
       FROM pp GROUP BY source_file)
SELECT v.source_file, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
  reason, CAST(raw_rows AS BIGINT) AS raw_rows,
  CAST(CASE WHEN reason IS NULL THEN clean_rows END AS BIGINT) AS clean_rows,
  CAST(CASE WHEN reason IS NULL THEN raw_rows - clean_rows END AS BIGINT)
    AS exact_duplicates_removed,
  CAST(CASE WHEN reason IS NULL THEN rep END AS BIGINT) AS rows_in_repeated_pairs,
  CAST(CASE WHEN reason IS NULL THEN missing_values END AS BIGINT) AS missing_values
FROM v LEFT JOIN cc USING (source_file)"""


def coerce_landing_rows(spark: SparkSession, root: str) -> DataFrame:
    return L.coerce_lines(read_landing_rows(spark, root))


def rejected_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return L.rejected_lines(read_landing_rows(spark, root))


def ingest_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Validate, load and quarantine every landed file; the per-file report."""
    target = job_folder(spark, "landing")
    return ingest_landing(read_landing_rows(spark, root), target)


ACCEPTED_PLAYS_SQL = f"""
WITH {_LANDED_SQL},
v AS (SELECT source_file, bool_or(error IS NOT NULL) AS rejected FROM e GROUP BY source_file)
SELECT DISTINCT e.source_file, user_id, song_id, play_count, last_played, o AS data_origin
FROM e JOIN v USING (source_file) WHERE NOT v.rejected"""
