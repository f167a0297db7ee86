"""Report parsing on hand-built files, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epiweek.operators import reports as R
from epiweek.schemas import REPORT_FILES

# A made-up weekly report: header lines, a subtotal, odd cells and a footer.
GOOD = (
    "Weekly cases, Non-U.S. Residents week ending January 06, 2024\n"
    "filler\nfiller\nfiller\n"
    "Example disease §; Current week\n"
    "filler\n"
    "Ignored\t99\n"
    "New England\t12\n"
    "Maine\t5\t40\n"
    "Vermont\t-\n"
    " Ohio \t 7 \n"
    "Texas\t1,234\n"
    "Utah\t\t9\n"
    "Iowa\t\n"
    "New York City\t3\n"
    "\n"
    "Total\t27\n"
    "Totals by area\t27\n"
    "A footnote with no tab\n"
)

TS = dt.datetime(2024, 1, 8, 12, 0)


def files_df(spark, rows):
    data = [(i, job, path, bytearray(body.encode("latin-1")), TS)
            for i, (job, path, body) in enumerate(rows)]
    return spark.createDataFrame(data, REPORT_FILES)


def test_good_report_parses_to_expected_rows(spark):
    df = files_df(spark, [("job1", "job1/2024_week01_table370.txt", GOOD)])
    rows = R.parse_reports(R.scan_reports(df)).collect()
    got = {(r.Region, r.Current_Week_Occurrence_Count) for r in rows}
    assert got == {("Maine", 5), ("Vermont", 0), ("Ohio", 7), ("Texas", 0), ("Utah", 0),
                   ("New York City", 3)}
    assert {r.Disease for r in rows} == {"370"}
    assert {r.Date for r in rows} == {dt.date(2024, 1, 6)}
    assert sum(r.Current_Week_Occurrence_Count for r in rows) == 15


def test_bad_files_yield_no_rows_and_never_fail(spark):
    lines = GOOD.split("\n")
    variants = [
        ("j", "j/2024_week01_tableX.txt", GOOD),                          # no code
        ("j", "j/2024_week01_table370.txt", "\n".join(lines[:4])),        # 4 lines
        ("j", "j/2024_week01_table370.txt", "x\n" + GOOD),                # date on line 1
        ("j", "j/2024_week01_table370.txt", GOOD.replace("January 06", "Jan 6")),
        ("j", "j/2024_week01_table370.txt", GOOD.replace("January 06", "February 30")),
        ("j", "j/2024_week01_table370.txt", ""),                          # empty body
    ]
    df = files_df(spark, variants)
    assert R.parse_reports(R.scan_reports(df)).count() == 0
    reasons = [r.reason for r in R.valid_reports(R.scan_reports(df)).orderBy("file_id").collect()]
    assert reasons == ["no_code", "too_short", "no_date", "no_date", "no_date", "too_short"]


def test_line_splitting_follows_python_rules(spark):
    body = "a\r\nb\rc\x0bd\x0ce\x1cf\x1dg\x1eh\x85i\n"
    df = files_df(spark, [("j", "j/t.txt", body), ("j", "j/u.txt", "x\n\n"),
                          ("j", "j/v.txt", "")])
    got = [r.lines for r in R.scan_reports(df).orderBy("file_id").collect()]
    assert got == [body.splitlines(), "x\n\n".splitlines(), []]


def test_month_name_any_case_and_crlf(spark):
    body = GOOD.replace("January", "jANUARY").replace("\n", "\r\n")
    df = files_df(spark, [("j", "j/2024_week01_table55.txt", body)])
    rows = R.parse_reports(R.scan_reports(df)).collect()
    assert len(rows) == 6
    assert {r.Disease for r in rows} == {"55"}


def test_report_rows_keep_raw_cells(spark):
    df = files_df(spark, [("job1", "job1/2024_week01_table370.txt", GOOD)])
    rows = {r.region: r for r in R.report_rows(R.scan_reports(df)).collect()}
    assert rows["Ohio"].cell == " 7"
    assert rows["New England"].n_fields == 2
    assert "Iowa" not in rows and "Total" not in rows
    assert rows["Maine"].line_no == 8


def test_disease_name_from_line_four(spark):
    df = files_df(spark, [("job1", "job1/2024_week01_table370.txt", GOOD)])
    row = R.report_disease_names(R.scan_reports(df)).first()
    assert row.disease_name == "Example disease §"
    assert row.Disease == "370"


def test_lenient_count_cases(spark):
    from epiweek.functions.text import lenient_count

    cells = ["5", " 7 ", "-", "N", "U", "", "1.0", "1,234", "+3", "-2", "1_000", " 8"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(lenient_count("c")).collect()]
    assert got == [5, 7, 0, 0, 0, 0, 0, 0, 3, -2, 0, 8]


def test_late_and_replayed_reports(spark):
    rows = [("j1", "j1/2024_week01_table370.txt", GOOD),
            ("j2", "j2/2024_week01_table370.txt", GOOD.replace("Maine\t5", "Maine\t6"))]
    df = files_df(spark, rows)
    late = R.late_reports(R.scan_reports(df), max_days=1).collect()
    assert {r.days_late for r in late} == {2}
    rep = R.replayed_reports(df).collect()
    assert [(r.file_name, r.n_jobs, r.n_bodies) for r in rep] == [
        ("2024_week01_table370.txt", 2, 2)]


def test_manifest_weeks(spark):
    m = R.report_manifest(spark, [370], [2023, 2024], dt.date(2024, 3, 1))
    counts = {r.year: r.n for r in m.groupBy("year").agg(F.count("*").alias("n")).collect()}
    assert counts == {2023: 52, 2024: 8}
    names = {r.file_name for r in m.collect()}
    assert "2024_week01_table370.txt" in names
    first_week = R.report_manifest(spark, [5], [2024], dt.date(2024, 1, 3))
    assert first_week.count() == 0
