"""Weekly report files: decode, validate and parse into typed rows.

A report file is one row (file_id, job_id, path, body bytes, fetched_at).
Everything here is a narrow, per-row plan (decode, split, posexplode,
regular expressions): no shuffle and no Python worker, so parsing scales with
the number of files and runs inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiweek.functions.dates import utc_date
from epiweek.operators.plan_utils import keep_where, spread_rows
from epiweek.functions.text import (code_from_path, decode_latin1, exact_count, is_count,
                                    lenient_count, split_lines, strip, week_ending_date)

# National and census-division subtotals of a report, as it prints them;
# dropping them keeps area sums from double counting.
SUBTOTAL_LABELS = [
    "U.S. Residents, excluding U.S. Territories",
    "New England",
    "Middle Atlantic",
    "East North Central",
    "West North Central",
    "South Atlantic",
    "East South Central",
    "West South Central",
    "Mountain",
    "Pacific",
    "U.S. Territories",
    "Non-U.S. Residents",
    "Total",
]

# Disease codes the weekly download requests.
PRODUCTION_CODES = [250, 350, 354, 370, 392, 550, 560, 1122, 1130, 1140]

FIRST_DATA_LINE = 7
MIN_LINES = 5


def scan_reports(files: DataFrame, job_id: str | None = None) -> DataFrame:
    """Report files of one job (or all) as ISO-8859-1 lines.

    Returns file_id, job_id, path, lines (plus fetched_at for later steps).
    """
    if job_id is not None:
        files = files.filter(F.col("job_id") == F.lit(job_id))
    files = spread_rows(files)
    return files.select("file_id", "job_id", "path",
                        split_lines(decode_latin1("body")).alias("lines"),
                        "fetched_at")


def _checked(scanned: DataFrame) -> DataFrame:
    code = code_from_path("path")
    n_lines = F.size("lines")
    date = week_ending_date(F.get(F.col("lines"), 0))
    reason = (F.when(code.isNull(), F.lit("no_code"))
              .when(n_lines < MIN_LINES, F.lit("too_short"))
              .when(date.isNull(), F.lit("no_date")))
    return scanned.select("*", code.alias("Disease"), date.alias("Date"),
                          reason.alias("reason"))


def valid_reports(scanned: DataFrame) -> DataFrame:
    """Every file with valid flag and the first failing check as reason.

    Checks in order: 'no_code' (no 'table<digits>' in the path), 'too_short'
    (under 5 lines), 'no_date' (line 0 lacks a real week-ending date).
    """
    c = _checked(scanned)
    return c.select("file_id", c.reason.isNull().alias("valid"), "reason", "Disease", "Date")


def checked_reports(scanned: DataFrame) -> DataFrame:
    """Scanned files with Disease, Date and reason columns added."""
    return _checked(scanned)


def _line_records(keep_subtotals: bool) -> Column:
    """Candidate data lines of a file as an array of structs (line_no,
    region, cell, n_fields, count), built with array functions so each
    file's lines are processed where the file is, in one projection."""
    tail = F.slice("lines", FIRST_DATA_LINE + 1,
                   F.greatest(F.size("lines") - FIRST_DATA_LINE, F.lit(0)))

    # Each step is its own array, so that a line is stripped and split once.
    def split(line):
        return F.struct((~line.startswith("Total")).alias("keep"), F.split(strip(line), "\t", -1).alias("fields"))

    def record(x, i):
        return F.struct(x["keep"].alias("keep"), F.lit(None).cast("string").alias("reason"),
                        (i + FIRST_DATA_LINE).cast("int").alias("line_no"),
                        strip(F.get(x["fields"], 0)).alias("Region"), F.get(x["fields"], 1).alias("cell"),
                        F.size(x["fields"]).alias("n_fields"))

    def kept(r):
        keep = r["keep"] & (r["n_fields"] >= 2)
        return keep if keep_subtotals else keep & ~r["Region"].isin(SUBTOTAL_LABELS)

    return F.filter(F.transform(F.transform(tail, split), record), kept)


def _valid_lines(scanned: DataFrame, keep_subtotals: bool) -> DataFrame:
    c = _checked(scanned)
    records = F.when(F.col("reason").isNull(), _line_records(keep_subtotals))
    return c.select("file_id", "job_id", "path", "Disease", "Date", "fetched_at",
                    F.explode(records).alias("r"))


def report_rows(scanned: DataFrame) -> DataFrame:
    """Candidate data lines of valid files, before subtotal removal.

    From line 7 on, a line is kept unless it is blank once stripped, starts
    with 'Total' before stripping, or has under two tab fields once stripped.
    Columns: file_id, job_id, Disease, Date, line_no, region, cell, n_fields.
    """
    return _valid_lines(scanned, True).select(
        "file_id", "job_id", "Disease", "Date", "fetched_at", "r.line_no",
        F.col("r.Region").alias("region"), "r.cell", "r.n_fields")


def parse_reports(scanned: DataFrame) -> DataFrame:
    """Typed rows of every valid report: one per kept data line.

    Columns: file_id, job_id, path, fetched_at, line_no, Disease, Region,
    Current_Week_Occurrence_Count, Date.  A bad file yields no rows and
    never fails the run.
    """
    return _valid_lines(scanned, False).select(
        "file_id", "job_id", "path", "fetched_at", "r.line_no", "Disease", "r.Region",
        lenient_count(F.col("r.cell")).alias("Current_Week_Occurrence_Count"), "Date")


def reported_counts(scanned: DataFrame) -> DataFrame:
    """The parsed rows whose count field is an integer.

    Markers for missing reports ('-', 'U') and grouped numbers report nothing,
    while ``parse_reports`` reads them as 0.
    """
    rows = _valid_lines(scanned, False).select(
        "file_id", "fetched_at", "r.line_no", "Disease", "r.Region",
        exact_count(F.col("r.cell")).alias("Current_Week_Occurrence_Count"), "Date")
    return rows.filter(F.col("Current_Week_Occurrence_Count").isNotNull())


def report_total_audit(scanned: DataFrame) -> DataFrame:
    """Each valid file's parsed counts beside the total that it prints.

    All figures of a file come from its own array of lines, so the bodies are
    read once and nothing is shuffled.  ``printed_total`` is null when no line
    is headed 'Total' or its count is no integer.
    """
    c = keep_where(_checked(scanned), F.col("reason").isNull())
    cells = F.transform(_line_records(False), lambda r: r["cell"])
    tail = F.slice("lines", FIRST_DATA_LINE + 1,
                   F.greatest(F.size("lines") - FIRST_DATA_LINE, F.lit(0)))
    fields = F.transform(tail, lambda line: F.split(line, "\t", -1))
    total = F.get(F.filter(fields, lambda f: strip(F.get(f, 0)) == "Total"), 0)
    rows = c.select(
        "file_id", "Disease", "Date",
        F.aggregate(cells, F.lit(0).cast("bigint"), lambda n, x: n + lenient_count(x)).alias("parsed_total"),
        F.size(F.filter(cells, lambda x: ~is_count(x))).cast("bigint").alias("n_unread"),
        exact_count(F.replace(F.get(total, 1), F.lit(","), F.lit(""))).alias("printed_total"))
    return rows.withColumn("difference", F.col("printed_total") - F.col("parsed_total"))


def report_disease_names(scanned: DataFrame) -> DataFrame:
    """Disease name printed on line 4 (text before ';', stripped) per file
    with at least 5 lines, beside the code from the file name."""
    return (keep_where(scanned, F.size("lines") >= MIN_LINES)
            .select("file_id", code_from_path("path").alias("Disease"),
                    strip(F.substring_index(F.get(F.col("lines"), 4), ";", 1))
                    .alias("disease_name")))


def late_reports(scanned: DataFrame, max_days: int = 14) -> DataFrame:
    """Valid files fetched more than ``max_days`` after their week ended."""
    c = _checked(scanned)
    days = F.datediff(utc_date("fetched_at"), F.col("Date")).cast("int")
    late = keep_where(c, F.col("reason").isNull() & (days > max_days))
    return late.select("file_id", "job_id", "Disease", "Date", "fetched_at",
                       days.alias("days_late"))


def file_name(path: str | Column) -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def replayed_reports(files: DataFrame) -> DataFrame:
    """File names landed by more than one job, with how many distinct bodies.

    Bodies are compared by SHA-256 so the shuffle carries 64-character
    digests instead of whole files.
    """
    return (files.select(file_name("path").alias("file_name"), "job_id",
                         F.sha2("body", 256).alias("digest"), "fetched_at")
            .groupBy("file_name")
            .agg(F.countDistinct("job_id").alias("n_jobs"),
                 F.countDistinct("digest").alias("n_bodies"),
                 F.min("fetched_at").alias("first_fetched"),
                 F.max("fetched_at").alias("last_fetched"))
            .filter(F.col("n_jobs") > 1))


def report_manifest(spark, codes: list[int] | None = None,
                    years: list[int] | None = None,
                    as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Expected report files: code x year x week with their file names.

    A year before as_of's has weeks 1-52; as_of's own year has weeks 1 to its
    ISO week minus one (none in ISO week 1); later years have none.  Codes and
    years given twice count once.  File names follow
    ``<year>_week<ww>_table<code>.txt`` with two-digit minimums.
    """
    codes = sorted(set(PRODUCTION_CODES if codes is None else codes))
    years = sorted(set([2023, 2024] if years is None else years))
    if as_of is None:
        as_of = F.current_date()
    elif not isinstance(as_of, Column):
        as_of = F.to_date(F.lit(str(as_of)))
    grid = (spark.createDataFrame([(int(c),) for c in codes], "code bigint")
            .select("code", F.explode(F.array(*[F.lit(int(y)) for y in years]).cast("array<int>")).alias("year"))
            .select("code", "year", F.explode(F.sequence(F.lit(1), F.lit(52))).alias("week")))
    last_week = (F.when(F.col("year") < F.year(as_of), 52)
                 .when(F.col("year") == F.year(as_of), F.weekofyear(as_of) - 1).otherwise(0))
    return (grid.filter(F.col("week") <= last_week)
            .select("code", "year", F.col("week").cast("int").alias("week"),
                    F.format_string("%d_week%02d_table%02d.txt", "year", "week", "code")
                    .alias("file_name")))


def missing_reports(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Expected files that no job has landed under that exact file name."""
    landed = (files.filter(F.col("path").contains("/"))
              .select(file_name("path").alias("file_name")).distinct())
    return manifest.join(landed, "file_name", "left_anti").select(
        "code", "year", "week", "file_name")


def parse_with_quarantine(scanned: DataFrame) -> DataFrame:
    """Data rows of valid files and one record per invalid file, in one pass.

    Each file becomes an array of records: its kept data lines, or a single
    quarantine record carrying the reason.  Exploding that array lets a job
    write the batch rows and the quarantine log from one read of the
    bodies.  Columns: file_id, job_id, path, fetched_at, reason (null for
    data rows), line_no, Disease, Region, Current_Week_Occurrence_Count, Date.
    """
    c = _checked(scanned)
    flagged = F.array(F.struct(F.lit(True).alias("keep"), F.col("reason").alias("reason"),
                               F.lit(None).cast("int").alias("line_no"),
                               F.lit(None).cast("string").alias("Region"),
                               F.lit(None).cast("string").alias("cell"),
                               F.lit(None).cast("int").alias("n_fields")))
    records = F.when(F.col("reason").isNull(), _line_records(False)).otherwise(flagged)
    out = c.select("file_id", "job_id", "path", "fetched_at", "Disease", "Date",
                   F.explode(records).alias("r"))
    return out.select("file_id", "job_id", "path", "fetched_at", "r.reason", "r.line_no",
                      "Disease", "r.Region",
                      F.when(F.col("r.reason").isNull(), lenient_count(F.col("r.cell")))
                      .alias("Current_Week_Occurrence_Count"), "Date")
