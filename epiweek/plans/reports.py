"""Jobs over the landed report files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweek.functions import ids
from epiweek.functions.dates import utc_date
from epiweek.operators import reports as R
from epiweek.plans.common import table, warehouse_for


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "report_files")


def scan_reports(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    """Report files of one job, or all jobs, as ISO-8859-1 lines.

    Selecting a job that has no files is an error rather than an empty
    result, so a mistyped job id cannot pass silently.
    """
    scanned = R.scan_reports(_files(spark, tables_dir), job_id)
    if job_id is not None and scanned.limit(1).count() == 0:
        raise FileNotFoundError(f"no report files for job {job_id!r}")
    return scanned.select("file_id", "job_id", "path", "lines")


def valid_reports(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Valid and quarantined files with the reason a file yields no rows.

    Quarantined files are also written, with their reason, to the
    ``quarantine`` table of the run.
    """
    wh = warehouse_for(spark, "valid_reports", warehouse)
    checked = R.checked_reports(R.scan_reports(_files(spark, tables_dir)))
    quarantined = R.keep_where(checked, F.col("reason").isNotNull()).select(
        "file_id", "job_id", "path", "reason", "fetched_at")
    wh.overwrite(quarantined, "quarantine")
    return checked.select("file_id", F.col("reason").isNull().alias("valid"), "reason",
                          "Disease", "Date")


def report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate data lines of valid files before subtotal removal."""
    rows = R.report_rows(R.scan_reports(_files(spark, tables_dir)))
    return rows.select("file_id", "line_no", "region", "cell", "n_fields")


def parse_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed (Disease, Region, count, Date) rows of every landed report."""
    parsed = R.parse_reports(R.scan_reports(_files(spark, tables_dir)))
    return parsed.select("file_id", "line_no", "Disease", "Region",
                         "Current_Week_Occurrence_Count", "Date")


def report_disease_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease name on line 4 of each report, beside the code of its path."""
    return R.report_disease_names(R.scan_reports(_files(spark, tables_dir)))


def late_reports(spark: SparkSession, tables_dir: str, max_days: int = 14) -> DataFrame:
    """Valid files fetched more than ``max_days`` days after their week ended."""
    return R.late_reports(R.scan_reports(_files(spark, tables_dir)), max_days)


def replayed_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports downloaded by several jobs and whether their bodies changed."""
    return R.replayed_reports(_files(spark, tables_dir))


def report_total_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed counts of every valid report beside the total printed in it."""
    return R.report_total_audit(R.scan_reports(_files(spark, tables_dir)))


def _last_fetch(files: DataFrame) -> dt.date | None:
    return files.agg(F.max(utc_date("fetched_at"))).first()[0]


def report_manifest(spark: SparkSession, tables_dir: str, codes: list[int] | None = None,
                    years: list[int] | None = None,
                    as_of: str | dt.date | None = None) -> DataFrame:
    """Weekly report files expected up to ``as_of``, by default the UTC date
    of the latest fetch."""
    return R.report_manifest(spark, codes, years, as_of or _last_fetch(_files(spark, tables_dir)))


def missing_reports(spark: SparkSession, tables_dir: str, codes: list[int] | None = None,
                    years: list[int] | None = None,
                    as_of: str | dt.date | None = None) -> DataFrame:
    """Expected weekly files that no job has landed yet.

    ``as_of`` defaults to the UTC date of the latest fetch, so the report
    asks what should have landed by the last download.
    """
    files = _files(spark, tables_dir)
    manifest = R.report_manifest(spark, codes, years, as_of or _last_fetch(files))
    return R.missing_reports(manifest, files)


def job_run_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run time, token, validity and model id derived from each job id."""
    jobs = _files(spark, tables_dir).select("job_id").distinct()
    run_ts = ids.job_run_ts("job_id")
    token = ids.job_token("job_id")
    return jobs.select(
        "job_id", run_ts.alias("run_ts"), token.alias("token"),
        (run_ts.isNotNull() & ids.is_uuid(token)).alias("valid"),
        F.when(run_ts.isNotNull() & token.isNotNull(), ids.model_id(run_ts, token))
        .alias("model_id"))


# Expected-result SQL (DuckDB dialect) for the report-file audits.

JOB_RUN_IDS_SQL = """
WITH j AS (SELECT DISTINCT job_id FROM report_files),
     p AS (SELECT job_id,
                  CASE WHEN regexp_full_match(substr(job_id, 1, 15), '[0-9]{8}_[0-9]{6}')
                       THEN try_strptime(substr(job_id, 1, 15), '%Y%m%d_%H%M%S') END AS run_ts,
                  CASE WHEN regexp_matches(job_id, '^[^_]*_[^_]*_')
                       THEN regexp_extract(job_id, '^[^_]*_[^_]*_(.*)$', 1) END AS token
           FROM j)
SELECT job_id, run_ts, token,
       run_ts IS NOT NULL AND coalesce(regexp_full_match(token,
         '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
         AS valid,
       CASE WHEN run_ts IS NOT NULL AND token IS NOT NULL
            THEN strftime(run_ts, '%Y%m%d%H%M') || '-' || token END AS model_id
FROM p
"""

REPLAYED_REPORTS_SQL = """
SELECT regexp_extract(path, '[^/]*$') AS file_name, count(DISTINCT job_id) AS n_jobs,
       count(DISTINCT body) AS n_bodies, min(fetched_at) AS first_fetched,
       max(fetched_at) AS last_fetched
FROM report_files GROUP BY 1 HAVING count(DISTINCT job_id) > 1
"""

REPORT_MANIFEST_SQL = """
WITH a AS (SELECT CAST(max(fetched_at AT TIME ZONE 'UTC') AS DATE) AS as_of FROM report_files),
     m AS (SELECT c.code, y.year, CAST(w.week AS INTEGER) AS week
           FROM (VALUES (250), (350), (354), (370), (392), (550), (560), (1122), (1130), (1140))
                AS c(code),
                (VALUES (2023), (2024)) AS y(year),
                range(1, 53) AS w(week), a
           WHERE w.week <= CASE WHEN y.year = year(a.as_of) THEN weekofyear(a.as_of) - 1
                                WHEN y.year < year(a.as_of) THEN 52 ELSE 0 END)
SELECT CAST(code AS BIGINT) AS code, CAST(year AS INTEGER) AS year, week,
       printf('%d_week%02d_table%02d.txt', year, week, code) AS file_name
FROM m
"""

MISSING_REPORTS_SQL = f"""
SELECT * FROM ({REPORT_MANIFEST_SQL})
WHERE file_name NOT IN (SELECT regexp_extract(path, '[^/]*$') FROM report_files
                        WHERE contains(path, '/'))
"""
