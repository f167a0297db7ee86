"""Text cleanup as Column expressions.

Report files come from a system that split lines and stripped fields the
way Python's ``str.splitlines`` and ``str.strip`` do, so the expressions here
reproduce those rules with Spark's regular expressions instead of a Python
UDF: parsing stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python treats as white space (str.isspace): ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, space, \x85, no-break space and
# the Unicode space separators.
WHITESPACE = ("[\\t\\n\\u000B\\f\\r\\u001C-\\u001F \\u0085\\u00A0\\u1680"
              "\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]")

# Line boundaries of str.splitlines within ISO-8859-1 text: \r\n as one break,
# then \n, \r, \v, \f, \x1c, \x1d, \x1e and \x85.
LINE_BREAK = "\\r\\n|[\\n\\r\\u000B\\f\\u001C\\u001D\\u001E\\u0085\\u2028\\u2029]"



def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same white space as literal characters, for btrim.
WHITESPACE_CHARS = ("\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space, no-break space included."""
    return F.btrim(col_(c), F.lit(WHITESPACE_CHARS))


def ascii_strip(c: str | Column) -> Column:
    """Remove leading and trailing ASCII white space only."""
    return F.btrim(col_(c), F.lit(" \t\n\r\f\u000b"))


def decode_latin1(body: str | Column) -> Column:
    """Bytes to text; every byte maps to one character and none fails."""
    return F.decode(col_(body), "ISO-8859-1")


def split_lines(text: str | Column) -> Column:
    """Split text into lines; a trailing break gives no extra empty line and
    empty text gives no lines."""
    parts = F.split(col_(text), LINE_BREAK, -1)
    return F.slice(parts, 1, F.size(parts) - (F.element_at(parts, -1) == "").cast("int"))


def first_match(c: str | Column, pattern: str, group: int = 1) -> Column:
    """The group of the first match, or null when the pattern does not occur."""
    return F.nullif(F.regexp_extract(col_(c), pattern, group), F.lit(""))


def code_from_path(path: str | Column) -> Column:
    """Disease code: the digits that follow the first 'table<digits>' in a path."""
    return first_match(path, "(?U)table(\\d+)")


def is_count(cell: str | Column) -> Column:
    """Whether a cell is an optionally signed ASCII integer once stripped."""
    return F.coalesce(strip(cell).rlike("^[+-]?[0-9]+\\z"), F.lit(False))


def exact_count(cell: str | Column) -> Column:
    """A count cell as bigint, or null when it is no integer."""
    return F.when(is_count(cell), strip(cell).try_cast("bigint"))


def lenient_count(cell: str | Column) -> Column:
    """A count cell as bigint: a signed ASCII integer once stripped, else 0.

    Not-reported markers ('-', 'N', 'U'), empty cells, decimals and
    comma-grouped numbers all become 0.
    """
    return F.coalesce(exact_count(cell), F.lit(0).cast("bigint"))


# Full English month names, in calendar order, as report headers print them.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december"]

WEEK_ENDING = ("(?U)Non-U\\.S\\. Residents week ending (\\w+) (\\d{1,2}), (\\d{4})")


def week_ending_date(line: str | Column) -> Column:
    """Date of 'Non-U.S. Residents week ending <Month> <d>, <yyyy>' in a line.

    Only the first occurrence counts.  The month must be a full name in any
    case and the day must exist in that month (February 30 gives null).
    """
    c = col_(line)
    month_name = F.lower(F.regexp_extract(c, WEEK_ENDING, 1))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), month_name)
    day = F.regexp_extract(c, WEEK_ENDING, 2)
    year = F.regexp_extract(c, WEEK_ENDING, 3)
    day_i = day.try_cast("int")
    year_i = year.try_cast("int")
    text = F.format_string("%04d-%02d-%02d", year_i, month.cast("int"), day_i)
    ok = (month > 0) & (day_i >= 1) & (day_i <= 31) & (year_i >= 1)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def is_json(text: Column) -> Column:
    """Whether ``text`` is one JSON value and nothing else.

    Spark's JSON functions read the first value and ignore what follows it.
    Inside an array, text after the value breaks the array or lengthens it.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((alone == 1) & (followed == 2), F.lit(False))
