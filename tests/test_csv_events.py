"""Headed CSV logs: whole-input validation in order, typing and the audit."""

from __future__ import annotations

import csv
import hashlib

import pytest
from encore.sources.csv_events import load_and_validate, play_log_from_csv

# The sixteen-event dataset as landed: user, song, plays, date, origin.
ROWS = [
    ("1", "101", "5", "2023-10-01"), ("1", "102", "3", "2023-10-02"),
    ("1", "103", "2", "2023-10-03"), ("1", "104", "6", "2023-10-03"),
    ("1", "106", "4", "2023-10-02"), ("2", "101", "4", "2023-10-01"),
    ("2", "104", "6", "2023-10-02"), ("2", "105", "1", "2023-10-03"),
    ("2", "101", "7", "2023-10-03"), ("2", "104", "2", "2023-10-03"),
    ("3", "106", "7", "2023-10-01"), ("3", "107", "3", "2023-10-02"),
    ("3", "108", "2", "2023-10-03"), ("3", "103", "3", "2023-10-01"),
    ("3", "104", "4", "2023-10-02"), ("3", "105", "1", "2023-10-03"),
]
HEADER = ["user_id", "song_id", "play_count", "last_played", "data_origin"]


def write(tmp_path, rows, header=HEADER, name="log.csv"):
    path = tmp_path / name
    with open(path, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(header)
        w.writerows(rows)
    return str(path)


def tagged(rows=ROWS):
    return [list(r) + ["original"] for r in rows]


def audit_of(spark, path):
    clean, audit = load_and_validate(spark, path)
    return clean, audit.first()


def test_clean_log(spark, tmp_path):
    clean, a = audit_of(spark, write(tmp_path, tagged()))
    assert (a.raw_rows, a.clean_rows, a.exact_duplicates_removed) == (16, 16, 0)
    assert (a.rows_in_repeated_pairs, a.missing_values) == (4, 0)
    assert clean.agg({"play_count": "sum"}).first()[0] == 60


def test_reordered_columns_read_the_same(spark, tmp_path):
    order = [3, 0, 4, 2, 1]
    rows = [[r[i] for i in order] for r in tagged()]
    clean, _ = audit_of(spark, write(tmp_path, rows, [HEADER[i] for i in order]))
    base, _ = audit_of(spark, write(tmp_path, tagged(), name="base.csv"))
    assert sorted(clean.select(*HEADER).collect()) == sorted(base.select(*HEADER).collect())


@pytest.mark.parametrize(
    "change,message",
    [
        (lambda r: r.__setitem__(2, ""), "miss a required"),
        (lambda r: r.__setitem__(0, "NA"), "miss a required"),
        (lambda r: r.__setitem__(3, "2023-13-45"), "last_played"),
        (lambda r: r.__setitem__(0, "abc"), "id or play_count"),
        (lambda r: r.__setitem__(2, "0"), "not above zero"),
        (lambda r: r.__setitem__(2, "-1"), "not above zero"),
        (lambda r: r.__setitem__(2, "0.5"), "not above zero"),
    ],
)
def test_bad_values_reject_the_input(spark, tmp_path, change, message):
    rows = tagged()
    change(rows[0])
    with pytest.raises(ValueError, match=message):
        load_and_validate(spark, write(tmp_path, rows))


def test_missing_column_is_named(spark, tmp_path):
    rows = [[r[0], r[1], r[3], r[4]] for r in tagged()]
    header = ["user_id", "song_id", "last_played", "data_origin"]
    with pytest.raises(ValueError, match="play_count"):
        load_and_validate(spark, write(tmp_path, rows, header))


def test_fraction_truncates(spark, tmp_path):
    rows = tagged()
    rows[0][2] = "2.7"
    clean, _ = audit_of(spark, write(tmp_path, rows))
    assert clean.where("user_id = 1 AND song_id = 101").first().play_count == 2


def test_copies_and_origins(spark, tmp_path):
    _, a = audit_of(spark, write(tmp_path, tagged() + [tagged()[0]]))
    assert (a.raw_rows, a.clean_rows, a.exact_duplicates_removed, a.rows_in_repeated_pairs) == (
        17, 16, 1, 4)
    other = list(ROWS[0]) + ["synthetic"]
    _, b = audit_of(spark, write(tmp_path, tagged() + [other], name="b.csv"))
    assert (b.raw_rows, b.clean_rows, b.exact_duplicates_removed, b.rows_in_repeated_pairs) == (
        17, 17, 0, 6)
    rows = tagged()
    rows[5][4] = ""
    _, c = audit_of(spark, write(tmp_path, rows, name="c.csv"))
    assert c.missing_values == 1


def test_files_with_different_headers_align(spark, tmp_path):
    write(tmp_path, [("1", "101", "5", "2023-10-01", "a,\n\"b\" ")], name="first file.csv")
    write(tmp_path, [("2023-10-02 01:02:03.000004", "7", "102", "2")], ["last_played", "play_count", "song_id", "user_id"], "b.csv")
    rows = sorted(play_log_from_csv(spark, str(tmp_path)).collect())
    assert [(r.user_id, r.song_id, r.play_count, r.data_origin) for r in rows] == [
        (1, 101, 5, 'a,\n"b" '), (2, 102, 7, None)]
    assert rows[1].last_played.microsecond == 4
    write(tmp_path, [("1", "2")], ["user_id", "song_id"], "c.csv")
    with pytest.raises(ValueError, match="'last_played', 'play_count'"):
        play_log_from_csv(spark, str(tmp_path))


def test_text_of_spaces_stays(spark, tmp_path):
    lines = ["user_id,song_id,play_count,last_played,device", '1,2,3,2024-01-01,"  "', "1,2,3,2024-01-01,N/A", "1,2,3,2024-01-01,"]
    (tmp_path / "log.csv").write_text("\n".join(lines))
    found = play_log_from_csv(spark, str(tmp_path)).collect()
    assert sorted((r.device or "" for r in found)) == ["", "", "  "]
