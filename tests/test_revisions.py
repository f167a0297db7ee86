"""Merging revised counts, their versions, and estimates of final counts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from epiweek.operators import reports as R
from epiweek.operators import revisions as V
from epiweek.plans import loads, surveillance
from epiweek.schemas import OCCURRENCES, REPORT_FILES
from epiweek.sources.warehouse import Warehouse

UTC = dt.timezone.utc
WEEK = dt.timedelta(days=7)


def report(week: dt.date, cells: dict[str, str]) -> bytes:
    """A made-up report file of one week."""
    head = f"Weekly cases, Non-U.S. Residents week ending {week:%B} {week.day}, {week.year}\n" + "x\n" * 6
    return (head + "".join(f"{area}\t{cell}\n" for area, cell in cells.items())).encode("latin-1")


def tables(spark, folder, files, history=()):
    rows = [(i, "j", f"j/{i}_table{code}.txt", bytearray(body), at) for i, code, body, at in files]
    spark.createDataFrame(rows, REPORT_FILES).write.parquet(f"{folder}/report_files.parquet")
    spark.createDataFrame(list(history), OCCURRENCES).write.parquet(f"{folder}/occurrences.parquet")
    return str(folder)


W1, W2 = dt.date(2024, 1, 6), dt.date(2024, 1, 13)
T = dt.datetime(2024, 1, 8, tzinfo=UTC)


def test_latest_counts_replace_all_rows_of_their_key(spark, tmp_path):
    files = [(1, 370, report(W1, {"Maine": "5", "Ohio": "-", "Utah": "1,234"}), T + WEEK),
             (2, 370, report(W1, {"Maine": "9", "Iowa": " 3 "}), T),
             (3, 370, report(W1, {"Iowa": "4", "Iowa ": "6"}), T)]
    history = [("370", "Maine", 1, W1), ("370", "Maine", 2, W1), ("370", "Ohio", 7, W1), ("370", "Ohio", 7, W1),
               ("370", "maine", 8, W1), ("370", "Maine", 8, W2)]
    folder, wh = tables(spark, tmp_path / "t", files, history), str(tmp_path / "wh")
    want = sorted([("370", "Maine", 5, W1, 1), ("370", "Iowa", 6, W1, 3), ("370", "Ohio", 7, W1, None), ("370", "Ohio", 7, W1, None),
                   ("370", "maine", 8, W1, None), ("370", "Maine", 8, W2, None)], key=str)
    for _ in range(2):  # the second merge reads and replaces what the first wrote
        assert sorted(map(tuple, loads.apply_revisions(spark, folder, wh).collect()), key=str) == want
    staging = loads.staging_table(spark.createDataFrame([], OCCURRENCES), Warehouse(spark, wh))
    assert sorted(map(tuple, staging.read().collect()), key=str) == [w[:4] for w in want]
    assert loads.weekly_ingest(spark, folder, wh).count() == 1  # Utah, whose count was unreadable


def test_merging_in_parts_equals_merging_at_once(spark, tmp_path):
    new, old = (1, 370, report(W1, {"Maine": "5"}), T + WEEK), (2, 370, report(W1, {"Maine": "9", "Iowa": "1"}), T)
    wh = str(tmp_path / "wh")
    loads.apply_revisions(spark, tables(spark, tmp_path / "new", [new]), wh)
    merged = loads.apply_revisions(spark, tables(spark, tmp_path / "old", [old]), wh).collect()
    assert sorted((r.Region, r.Current_Week_Occurrence_Count, r.file_id) for r in merged) == [("Iowa", 1, 2), ("Maine", 5, 1)]


def test_versions_end_where_the_next_begins(spark, tmp_path):
    counts = ["5", "5", "-", "7", "5"]
    files = [(i, 370, report(W1, {"Maine": c}), T + i * WEEK) for i, c in enumerate(counts)]
    files.append((9, 370, report(W1, {"Maine": "8"}), T + 4 * WEEK))  # same time, larger file_id
    rows = surveillance.count_versions(spark, tables(spark, tmp_path / "t", files)).orderBy("version").collect()
    at = lambda i: (T + i * WEEK).replace(tzinfo=None)
    assert [(r.version, r.Current_Week_Occurrence_Count, r.valid_from, r.valid_to, r.n_reports) for r in rows] == [
        (1, 5, at(0), at(3), 2), (2, 7, at(3), at(4), 1), (3, 8, at(4), None, 1)]


def plain_nowcast(reports, as_of, horizon):
    """``reports``: key -> sorted (time, count).  Sums over every age in loops."""
    midnight = lambda d: dt.datetime(d.year, d.month, d.day, tzinfo=UTC)
    keys = {k: v for k, v in reports.items() if midnight(k[2]) <= as_of and v[0][0] <= as_of}
    age = {k: (as_of - midnight(k[2])) // WEEK for k in keys}
    known = lambda k, j: next((c for t, c in reversed(keys[k]) if t <= as_of - (age[k] - j) * WEEK), None)

    def growth(disease, j):
        both = [(known(k, j), known(k, j + 1)) for k in keys if k[0] == disease and j + 1 <= age[k] and known(k, j) is not None]
        before = sum(a for a, _ in both)
        return sum(b for _, b in both) / before if before > 0 else 1.0

    out = {}
    for k in keys:
        factor = 1.0
        for j in range(age[k], horizon):
            factor *= growth(k[0], j)
        out[k] = (age[k], known(k, age[k]), pytest.approx(factor), pytest.approx(known(k, age[k]) * factor))
    return out


def test_nowcast_equals_plain_loops(spark):
    rng, as_of = random.Random(3), dt.datetime(2024, 6, 1, 12, tzinfo=UTC)
    reports, rows = {}, []
    for disease in ("1", "2"):
        for region in "abc":
            for w in range(-3, 26):
                day = dt.date(2024, 6, 1) - w * WEEK
                times = sorted({dt.datetime(day.year, day.month, day.day, tzinfo=UTC) + dt.timedelta(hours=rng.choice([0, 12, 60, 168, 180, 700, 2000]))
                                for _ in range(rng.randint(1, 4))})
                reports[disease, region, day] = [(t, rng.randint(0, 9)) for t in times]
    for i, (key, found) in enumerate(reports.items()):
        rows += [(i, t, 0, *key[:2], c, key[2]) for t, c in found]
    df = spark.createDataFrame(rows, "file_id long, fetched_at timestamp, line_no int, Disease string, Region string, "
                                     "Current_Week_Occurrence_Count long, Date date")
    got = V.nowcast_counts(V.count_versions(df), as_of, 8).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == plain_nowcast(reports, as_of, 8)


def test_printed_totals(spark):
    body = lambda total: report(W1, {"New England": "9", "Maine": "5", "Ohio": "-", "Utah": "1,234"}) + total
    bodies = [b"Total\t1,239\n", b" Total \t7\nTotal\t8\n", b"Totals\t5\n", b"Total\tN\n", b"Total\n"]
    rows = [(i, "j", "j/table1.txt", bytearray(body(t)), T) for i, t in enumerate(bodies)]
    df = spark.createDataFrame([*rows, (9, "j", "j/table1.txt", bytearray(b""), T)], REPORT_FILES)
    got = R.report_total_audit(R.scan_reports(df)).orderBy("file_id").collect()
    assert [(r.parsed_total, r.n_unread, r.printed_total, r.difference) for r in got] == [
        (5, 2, 1239, 1234), (5, 2, 7, 2), (5, 2, None, None), (5, 2, None, None), (5, 2, None, None)]


def test_manifest_of_later_years_and_repeated_codes(spark):
    rows = R.report_manifest(spark, [370, 370, 5], [2023, 2024, 2025, 2024], "2024-01-17").collect()
    assert len(rows) == 2 * 54
    assert {(r.year, r.week) for r in rows if r.year > 2023} == {(2024, 1), (2024, 2)}
    assert {r.file_name for r in rows if r.code == 5 and r.year == 2024} == {"2024_week01_table05.txt", "2024_week02_table05.txt"}
    assert R.report_manifest(spark, [], [2023]).count() == 0
