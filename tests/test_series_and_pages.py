"""Series splits and page tables on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
from epiweek.operators import series as S

SATURDAYS = [dt.date(2024, 1, 6) + dt.timedelta(days=7 * i) for i in range(52)]


def national(spark):
    return spark.createDataFrame([("370", d, i + 1) for i, d in enumerate(SATURDAYS)],
                                 "Disease string, Date date, Total_Occurrences bigint")


def test_holdout_boundaries(spark):
    tune = S.holdout_split(national(spark), 3, "tune").collect()
    train = S.holdout_split(national(spark), 3, "train").collect()
    assert {r.cutoff for r in tune} == {dt.date(2024, 9, 28)}
    assert sum(r.split == "train" for r in tune) == 38
    assert sum(r.split == "train" for r in train) == 39


def test_holdout_clamps_month_end(spark):
    df = spark.createDataFrame([("1", dt.date(2024, 5, 31), 1)],
                               "Disease string, Date date, Total_Occurrences bigint")
    assert S.holdout_split(df, 3, "train").first().cutoff == dt.date(2024, 2, 29)


PAGE = """<html><body><table><tr><td>nav</td></tr></table></body></html>"""
TABLE_PAGE = """<html><body>
<TABLE border=1><thead><tr><th>Reporting Area</th><th>Current week</th>
<th>Previous 52 weeks Max &dagger;</th><th>Cum YTD 2023 †</th><th>Cum YTD 2024 †</th></tr></thead>
<tr><td> Maine </td><td>1,234</td><td>&nbsp;</td><td>5</td><td>7</td></tr>
<tr><td>A &amp; B</td><td><b>-</b></td><td>12</td><td>1e2</td><td>N</td></tr>
</TABLE><table><tr><th>x</th></tr><tr><td>y</td></tr></table></body></html>"""
