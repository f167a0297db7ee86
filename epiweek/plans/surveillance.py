"""Jobs on the counts themselves: revisions, clean history, incidence and
outbreaks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweek.operators import outbreaks as O
from epiweek.operators import reports as R
from epiweek.operators import revisions as V
from epiweek.operators import series as S
from epiweek.operators.plan_utils import bounded_broadcast
from epiweek.plans.common import table, warehouse_for
from epiweek.plans.dimensions import LOAD_CENSUS_SQL, build_census

DEFAULT_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def count_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every reported count, with the time that it held."""
    return V.count_versions(R.reported_counts(R.scan_reports(table(spark, tables_dir, "report_files"))))


def nowcast_counts(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   horizon: int = 26, warehouse: str | None = None) -> DataFrame:
    """Expected final counts of all weeks known at ``as_of``.

    Counts younger than ``horizon`` weeks are scaled by the growth that
    counts of the disease had at that age."""
    wh = warehouse_for(spark, "nowcast_counts", warehouse)
    wh.overwrite(count_versions(spark, tables_dir), "count_versions")
    return V.nowcast_counts(wh.read("count_versions"), as_of, horizon)


def clean_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One count per disease, area and week; the history stays unchanged."""
    return S.clean_history(table(spark, tables_dir, "occurrences"))


def _alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = table(spark, tables_dir, "occurrences").groupBy("Disease", "Region", "Date").agg(F.sum(S.COUNT).alias("value"))
    return O.seasonal_alerts(series)


def outbreak_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-week totals beside the limit set by the same season in the five
    years before."""
    return _alerts(spark, tables_dir).drop("cases_before", "cases_through")


def outbreak_register(spark: SparkSession, tables_dir: str, max_gap: int = 28) -> DataFrame:
    """Outbreaks: alerts of one disease and area at most ``max_gap`` days apart."""
    return O.outbreaks(_alerts(spark, tables_dir), max_gap)


def annual_incidence(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Yearly cases per 100,000 people for every disease and state.

    Counts are summed before they meet the census figures, so one row per
    disease, area and year is joined, not the history."""
    census = build_census(spark, tables_dir, warehouse_for(spark, "annual_incidence", warehouse))
    yearly = (table(spark, tables_dir, "occurrences")
              .groupBy("Disease", F.col("Region").alias("State"), F.year("Date").alias("year"))
              .agg(F.sum(S.COUNT).cast("bigint").alias("cases")))
    people = F.col("Total_Population")
    rate = F.when(people > 0, F.col("cases") * 100_000.0 / people)
    return yearly.join(bounded_broadcast(census.select("State", "Total_Population")), "State").select(
        "Disease", "State", "year", "cases", "Total_Population", rate.alias("rate_per_100k"))


# Expected-result SQL (DuckDB dialect).

CLEAN_HISTORY_SQL = r"""
WITH t AS (SELECT Disease, Date, Current_Week_Occurrence_Count AS n,
                  regexp_replace(Region, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS area FROM occurrences),
     spelled AS (SELECT lower(area) AS k, area, row_number() OVER (PARTITION BY lower(area) ORDER BY count(*) DESC, area) AS i
                 FROM t GROUP BY area)
SELECT Disease, s.area AS Region, Date, max(n) AS Current_Week_Occurrence_Count,
       count(*) AS n_rows, count(DISTINCT n) AS n_counts
FROM t JOIN spelled s ON lower(t.area) = s.k AND s.i = 1
GROUP BY ALL
"""

OUTBREAK_ALERTS_SQL = """
WITH s AS (SELECT Disease, Region, Date, sum(Current_Week_Occurrence_Count) AS v FROM occurrences GROUP BY ALL),
     f AS (SELECT Disease, Region, min(Date) AS first FROM s GROUP BY ALL),
     r AS (SELECT s.* FROM s JOIN f USING (Disease, Region) WHERE first <= Date - 1869),
     o AS (SELECT 0 AS k, 0 AS days UNION ALL
           SELECT k, 364 * k - 28 * j FROM (VALUES (1), (2), (3), (4), (5)) a(k), (VALUES (-1), (0), (1)) b(j)),
     t AS (SELECT r.Disease, r.Region, r.Date, o.k, o.days,
                  coalesce(sum(s.v), 0) AS total
           FROM r CROSS JOIN o LEFT JOIN s ON s.Disease = r.Disease AND s.Region = r.Region
                AND s.Date BETWEEN r.Date - CAST(o.days AS INTEGER) - 27 AND r.Date - CAST(o.days AS INTEGER)
           GROUP BY ALL),
     e AS (SELECT Disease, Region, Date, max(total) FILTER (k = 0) AS current_total,
                  avg(total) FILTER (k > 0) AS expected,
                  avg(total) FILTER (k > 0) + 2 * stddev_samp(total) FILTER (k > 0) AS upper_limit
           FROM t GROUP BY ALL)
SELECT Disease, Region, Date, CAST(current_total AS BIGINT) AS current_total, expected, upper_limit,
       current_total > upper_limit AS alert
FROM e
"""

OUTBREAK_REGISTER_SQL = f"""
WITH s AS (SELECT Disease, Region, Date, sum(Current_Week_Occurrence_Count) AS v FROM occurrences GROUP BY ALL),
     a AS (SELECT *, CASE WHEN Date - lag(Date) OVER w <= 28 THEN 0 ELSE 1 END AS new
           FROM ({OUTBREAK_ALERTS_SQL}) WHERE alert WINDOW w AS (PARTITION BY Disease, Region ORDER BY Date)),
     n AS (SELECT *, sum(new) OVER (PARTITION BY Disease, Region ORDER BY Date) AS i FROM a),
     b AS (SELECT Disease, Region, min(Date) AS start_date, max(Date) AS end_date, count(*) AS n_alerts,
                  max(current_total) AS peak_total, arg_max(Date, (current_total, -datediff('day', DATE '1970-01-01', Date))) AS peak_date
           FROM n GROUP BY Disease, Region, i)
SELECT b.*, CAST(sum(s.v) AS BIGINT) AS cases
FROM b JOIN s ON s.Disease = b.Disease AND s.Region = b.Region AND s.Date BETWEEN start_date - 27 AND end_date
GROUP BY ALL
"""

ANNUAL_INCIDENCE_SQL = f"""
SELECT Disease, State, CAST(year(Date) AS INTEGER) AS year, CAST(sum(Current_Week_Occurrence_Count) AS BIGINT) AS cases,
       Total_Population, CASE WHEN Total_Population > 0
                              THEN sum(Current_Week_Occurrence_Count) * 100000.0 / Total_Population END AS rate_per_100k
FROM occurrences JOIN ({LOAD_CENSUS_SQL}) ON Region = State
GROUP BY Disease, State, year(Date), Total_Population
"""
