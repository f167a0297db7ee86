"""Alerts for unusual four-week totals, and the outbreaks that they form.

A series' four-week total is compared with the totals of the same season in
the five years before.  All totals are range frames over one sorted partition
per series: no self-join, one shuffle, and later weeks change no earlier row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["Disease", "Region"]
TOTAL_DAYS = 28
# Days between a total and its counterparts: five years of 52 weeks, each with
# the total four weeks earlier and four weeks later.
SEASON_OFFSETS = [364 * k - 28 * j for k in range(1, 6) for j in (-1, 0, 1)]
# Days to the earliest week that these totals cover.
BASELINE_DAYS = max(SEASON_OFFSETS) + TOTAL_DAYS - 7


def seasonal_alerts(series: DataFrame) -> DataFrame:
    """Rows of ``series`` (Disease, Region, Date, value) whose whole baseline
    lies within the series, with their totals, limits and alerts.

    ``cases_before`` and ``cases_through`` sum the series up to the start and
    to the end of the row's own four weeks.  The alert is decided in whole
    numbers: with S and Q the sum and the sum of squares of n totals, the
    total t exceeds mean + 2 deviations when nt > S and
    (n - 1)(nt - S)² > 4n(nQ - S²).
    """
    day = F.datediff("Date", F.lit("1970-01-01").cast("date"))
    days = Window.partitionBy(*SERIES).orderBy("day")

    def total(offset: int):
        frame = days.rangeBetween(-offset - TOTAL_DAYS + 1, -offset)
        return F.coalesce(F.sum("value").over(frame), F.lit(0))

    def upto(offset: int):
        return F.coalesce(F.sum("value").over(days.rangeBetween(Window.unboundedPreceding, -offset)), F.lit(0))

    rows = series.withColumn("day", day).select(
        *SERIES, "Date", "day", total(0).alias("current_total"), F.array(*[total(o) for o in SEASON_OFFSETS]).alias("baseline"),
        F.min("day").over(days.rangeBetween(Window.unboundedPreceding, 0)).alias("first_day"),
        upto(TOTAL_DAYS).alias("cases_before"), upto(0).alias("cases_through"))
    rows = rows.filter(F.col("day") - F.col("first_day") >= BASELINE_DAYS)
    exact, n = "decimal(38,0)", len(SEASON_OFFSETS)
    summed = F.aggregate("baseline", F.lit(0).cast("bigint"), lambda s, x: s + x)
    squares = F.aggregate("baseline", F.lit(0).cast(exact), lambda s, x: (s + x.cast("decimal(18,0)") * x.cast("decimal(18,0)")).cast(exact))
    rows = rows.withColumn("S", summed).withColumn("Q", squares)
    square = lambda c: (c.cast("decimal(18,0)") * c.cast("decimal(18,0)")).cast(exact)
    spread = (F.col("Q") * n - square(F.col("S"))).cast(exact)
    above = F.col("current_total") * n - F.col("S")
    mean = F.col("S") / n
    return rows.select(
        *SERIES, "Date", "current_total", mean.alias("expected"),
        (mean + 2 * F.sqrt(spread.cast("double") / (n * (n - 1)))).alias("upper_limit"),
        ((above > 0) & (square(above) * (n - 1) > spread * (4 * n))).alias("alert"), "cases_before", "cases_through")


def outbreaks(alerts: DataFrame, max_gap: int = 28) -> DataFrame:
    """Alerts at most ``max_gap`` days apart joined into outbreaks.

    Cases are the series' sum through the last alert less the sum before the
    first alert's four weeks, so weeks without an alert count as well."""
    in_order = Window.partitionBy(*SERIES).orderBy("Date")
    gap = F.datediff("Date", F.lag("Date").over(in_order))
    rows = alerts.filter("alert").withColumn("new", F.when(gap <= max_gap, 0).otherwise(1))
    rows = rows.withColumn("outbreak", F.sum("new").over(in_order))
    peak = F.struct("current_total", (-F.datediff("Date", F.lit("1970-01-01").cast("date"))).alias("earlier"))
    return rows.groupBy(*SERIES, "outbreak").agg(
        F.min("Date").alias("start_date"), F.max("Date").alias("end_date"), F.count("*").alias("n_alerts"),
        F.max("current_total").alias("peak_total"), F.max_by("Date", peak).alias("peak_date"),
        (F.max_by("cases_through", "Date") - F.min_by("cases_before", "Date")).alias("cases")).drop("outbreak")
