"""Landed CSV rows: parsing rules, per-file verdicts and exactly-once loading."""

from __future__ import annotations

import datetime as dt

import pytest

from encore.operators import landing as L
from encore.plans import ingesting as J
from encore.sources.tables import read_landing_rows
from tests.compare import assert_same

CASES = [
    (J.coerce_landing_rows, J.COERCE_LANDING_ROWS_SQL),
    (J.rejected_rows_report, J.REJECTED_ROWS_REPORT_SQL),
    (J.ingest_landing_files, J.INGEST_LANDING_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_landing_matches_sql(spark, odd, oracle_odd, job, sql):
    assert_same(job(spark, odd), oracle_odd, sql)


@pytest.mark.parametrize("job,sql", CASES[2:], ids=["ingest_sf001"])
def test_landing_matches_sql_sf001(spark, sf001, oracle_sf001, job, sql):
    assert_same(job(spark, sf001), oracle_sf001, sql)


LANDING_SCHEMA = (
    "source_file string, line_no bigint, user_id string, song_id string, "
    "play_count string, last_played string, data_origin string"
)


def lines(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_text_rules(spark):
    # Made-up landed lines covering each parsing rule.
    rows = [
        ("a.csv", 2, " 7 ", "10", "2.7", "2023-10-05", "original"),
        ("a.csv", 3, "7", "11", "-0.7", "2023-10-05 10:11:12", ""),
        ("a.csv", 4, "NA", "11", "3", "2023-10-05", None),
        ("a.csv", 5, "7", "11", "1,5", "2023-10-05", None),
        ("a.csv", 6, "7", "11", "3", "2023-13-45", None),
        ("a.csv", 7, "7", "abc", "3", "31/02/2024", None),
        ("a.csv", 8, "7", "11", "0.5", "2024-02-29", None),
        ("a.csv", 9, "7", "11", "3", "2023-02-29", None),
        ("a.csv", 10, "7", "11", "Null", "20231005", None),
    ]
    got = {r.line_no: r for r in L.coerce_lines(lines(spark, rows)).collect()}
    assert (got[2].user_id, got[2].play_count, got[2].error) == (7, 2, None)
    assert got[2].last_played == dt.datetime(2023, 10, 5)
    assert (got[3].play_count, got[3].error, got[3].data_origin) == (0, "not_positive", None)
    assert got[3].last_played == dt.datetime(2023, 10, 5, 10, 11, 12)
    assert got[4].error == "missing_value"
    assert got[5].error == "bad_number"
    assert got[6].error == "bad_date"
    assert got[7].error == "bad_date"
    assert got[8].error == "not_positive"
    assert got[9].error == "bad_date"
    assert got[10].error == "missing_value"
    report = {r.line_no: r for r in L.rejected_lines(lines(spark, rows)).collect()}
    assert (report[4].field, report[4].raw_value) == ("user_id", "NA")
    assert (report[7].field, report[7].raw_value) == ("last_played", "31/02/2024")
    assert 2 not in report


def test_restart_and_relanding_load_each_file_once(spark, sf0001, tmp_path):
    target = str(tmp_path / "landing")
    landing = read_landing_rows(spark, sf0001)
    first = J.ingest_landing(landing, target)
    plays = J.committed(spark, target, "plays")
    before = plays.count()
    # A second run over the same landed rows finds every file committed.
    assert J.ingest_batch(landing, target).count() == 0
    assert J.committed(spark, target, "plays").count() == before
    assert first.count() == landing.select("source_file").distinct().count()
    accepted = first.where("status = 'accepted'").agg({"clean_rows": "sum"}).first()[0]
    assert accepted == before


def test_half_written_batch_is_invisible(spark, sf0001, tmp_path):
    target = str(tmp_path / "landing")
    landing = read_landing_rows(spark, sf0001)
    files = [r[0] for r in landing.select("source_file").distinct().orderBy("source_file").collect()]
    part = landing.where(landing.source_file.isin(files[:3]))
    # A batch that wrote its plays but stopped before its commit.
    L.clean_plays(*_checked(part)).write.parquet(f"{target}/plays/batch=stopped")
    J.ingest_landing(landing, target)
    full = str(tmp_path / "fresh")
    J.ingest_landing(landing, full)
    a = J.committed(spark, target, "plays")
    b = J.committed(spark, full, "plays")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _checked(df):
    checked = L.line_checks(L.distinct_lines(df))
    return checked, L.file_verdicts(checked)
