"""Hand-written report files (made up for the test) and the rows they stand
for."""

from __future__ import annotations

import datetime as dt

import pytest

from epiweek.operators import reports as R
from tests.test_reports import files_df

HEAD = "Cases, Non-U.S. Residents week ending {}\na\nb\nc\nRed fever; x\nd\ne\n"
SUBTOTALS = ["U.S. Residents, excluding U.S. Territories", "U.S. Territories", "Non-U.S. Residents", "Total",
             "New England", "Middle Atlantic", "East North Central", "West North Central", "South Atlantic",
             "East South Central", "West South Central", "Mountain", "Pacific"]
PATH = "job/2024_week09_table370.txt"

# path, body, and the expected (line, code, area, count, date)
EXAMPLES = {
    "leap day, any case": (PATH, HEAD.format("FEBRUARY 29, 2024") + "Ohio\t3", [(7, "370", "Ohio", 3, dt.date(2024, 2, 29))]),
    "impossible date": (PATH, HEAD.format("February 30, 2024") + "Ohio\t3", []),
    "short month name": (PATH, HEAD.format("Feb 24, 2024") + "Ohio\t3", []),
    "no table number": ("job/week09.txt", HEAD.format("March 2, 2024") + "Ohio\t3", []),
    "first table number": ("table12/x_table9.txt", HEAD.format("March 2, 2024") + "Ohio\t3", [(7, "12", "Ohio", 3, dt.date(2024, 3, 2))]),
    "subtotals": (PATH, HEAD.format("March 2, 2024") + "".join(f"{x}\t9\n" for x in SUBTOTALS) + "Pacifica\t1\n",
                  [(20, "370", "Pacifica", 1, dt.date(2024, 3, 2))]),
    "counts": (PATH, HEAD.format("March 2, 2024") + "A\t+7\nB\t-2\nC\t1.0\nD\t1,234\nE\tU\nF\t 8\xa0\nG\t\t5\n",
               [(7 + i, "370", area, n, dt.date(2024, 3, 2)) for i, (area, n) in enumerate(
                   [("A", 7), ("B", -2), ("C", 0), ("D", 0), ("E", 0), ("F", 8), ("G", 0)])]),
    "line ends": (PATH, HEAD.format("March 2, 2024").replace("\n", "\r\n") + "A\t1\fB\t2\x85\r\n Totals\t3\rTotals\t4\nalone\n",
                  [(7, "370", "A", 1, dt.date(2024, 3, 2)), (8, "370", "B", 2, dt.date(2024, 3, 2)), (10, "370", "Totals", 3, dt.date(2024, 3, 2))]),
    "four lines": (PATH, "Non-U.S. Residents week ending March 2, 2024\na\nb\nc", []),
    "empty": (PATH, "", []),
}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = R.parse_reports(R.scan_reports(files_df(spark, [("job", path, body) for path, body, _ in EXAMPLES.values()])))
    return rows.select("file_id", "line_no", "Disease", "Region", "Current_Week_Occurrence_Count", "Date").collect()


@pytest.mark.parametrize("name", EXAMPLES)
def test_example(parsed, name):
    number = list(EXAMPLES).index(name)
    assert sorted(tuple(r)[1:] for r in parsed if r.file_id == number) == EXAMPLES[name][2]
