"""Fill-in-the-middle training texts.

A text is cut at two random ranks into prefix, middle and suffix, and the
parts are put in another order behind marker strings, so that a model learns
to write what stands between two texts.  Ranks count units, which are code
points, words or lines; a skip list over the units of a text turns both ranks
into places in the text.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweek.session import ship_package
from epiweek.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Where a unit begins, other than at the start of the text.
WORDS, LINES = r"(?<=\s)\S", r"(?<=\n)[\s\S]"
SPAN = 32


class SkipList:
    """The units of a text with express lanes above them.

    A link of a lane passes up to SPAN links of the lane below and carries how
    many units and how many code points that makes."""

    def __init__(self, sizes: np.ndarray):
        """``sizes`` are the code points of each unit."""
        self.lanes = [(np.broadcast_to(np.int64(1), len(sizes)), sizes)]
        while len(self.lanes[-1][0]) > SPAN:
            firsts = np.arange(0, len(self.lanes[-1][0]), SPAN)
            self.lanes.append(tuple(np.add.reduceat(widths, firsts) for widths in self.lanes[-1]))

    def code_points_before(self, rank: int) -> int:
        """Code points of the first ``rank`` units: follow each lane as far as
        its units stay within the rank, then go down."""
        link = passed = 0
        for units, points in reversed(self.lanes):
            link *= SPAN
            ahead = np.cumsum(units[link:link + SPAN])
            steps = int(np.searchsorted(ahead, rank, side="right"))
            if steps:
                rank -= int(ahead[steps - 1])
                passed += int(points[link:link + steps].sum())
                link += steps
        return passed


def unit_sizes(text: str, unit_start: str | None) -> np.ndarray:
    """Code points of each unit; without a pattern every code point is one."""
    if unit_start is None:
        return np.broadcast_to(np.int64(1), len(text))
    starts = {0, *(m.start() for m in re.finditer(unit_start, text))} if text else ()
    return np.diff(sorted(starts), append=len(text)) if text else np.zeros(0, np.int64)


def cut_places(text: Column, one: Column, two: Column, unit_start: str | None) -> Column:
    """Number of units, and the code points before the two cuts, whose ranks
    are the given random numbers modulo the number of places to cut."""

    @F.pandas_udf("n long, low long, high long")
    def run(texts: pd.Series, ones: pd.Series, twos: pd.Series) -> pd.DataFrame:
        rows = []
        for t, a, b in zip(texts, ones, twos, strict=True):
            sizes = unit_sizes(t, unit_start)
            units, n = SkipList(sizes), len(sizes)
            low, high = sorted((a % (n + 1), b % (n + 1)))
            rows.append((n, units.code_points_before(low), units.code_points_before(high)))
        return pd.DataFrame(rows, columns=["n", "low", "high"])

    return run(text, one, two)


def random_numbers(key: Column, seed: int) -> list[Column]:
    """Four 32-bit numbers, the same in every run, from a digest of the seed
    and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit_start: str | None = None,
                   percent: int = 90, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output) for every row.

    ``percent`` of the texts are transformed: of these, the form 'spm' puts
    the suffix first in ``suffix_first_percent``, and 'psm' the prefix in the
    others.  The rest stays 'plain', as do empty texts and texts that hold a
    marker; their numbers of characters are null.  ``n`` counts units, which
    are code points unless ``unit_start`` is WORDS, LINES or a pattern of your
    own.  Null texts count as empty.  Rows of one id are cut by the same
    random numbers; a null id counts as an empty one.
    """
    text, (one, two, three, four) = F.coalesce(text_col, F.lit("")), random_numbers(F.col(id_col), seed)
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), cut_places(text, one, two, unit_start).alias("cut"),
                       three.alias("three"), four.alias("four"))
    form = (F.when((F.col("text") == "") | marked | (F.col("three") % 100 >= percent), "plain")
            .when(F.col("four") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    low, high = F.col("cut.low").cast("int"), F.col("cut.high").cast("int")
    prefix, middle = F.substring("text", F.lit(1), low), F.substring("text", low + 1, high - low)
    suffix = F.substring("text", high + 1, F.char_length("text"))
    rows = rows.withColumn("form", form)
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.col("text")))
    cut = F.col("form") != "plain"
    return rows.select(F.col("id").alias(id_col), F.col("cut.n").alias("n"), "form", F.when(cut, F.col("cut.low")).alias("prefix_chars"),
                       F.when(cut, F.col("cut.high") - F.col("cut.low")).alias("middle_chars"), output.alias("output"))


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), start, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(output))


def transformed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's fill-in-the-middle text."""
    ship_package(spark)
    rows = fill_in_middle(read_table(spark, tables_dir, "documents"))
    restored = restore_text(F.col("output"), F.col("form"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))
