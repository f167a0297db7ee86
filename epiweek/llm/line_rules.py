"""Quality rules for documents: limits on repetition inside a text, and removal
of lines that many documents of one host share."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweek.llm.common import BROADCAST_ROWS, small_side, written
from epiweek.session import ship_package
from epiweek.sources.tables import read_table

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A line in more different texts of one host than this is boilerplate there.
MAX_TEXTS_PER_LINE = 50
# A document is depleted if boilerplate holds more than this part of its words.
MAX_BOILERPLATE = 0.8

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
NOT_FIRST = SPACES + bytes(range(0x80, 0xC0))
_POWERS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(WINDOW)], np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that occur at least twice."""
    if len(words) <= WINDOW:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - WINDOW + 1
    windows = sum(codes[k:k + n] * _POWERS[k] for k in range(WINDOW))
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    at = order[np.r_[same, False] | np.r_[False, same]]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[at] += 1
    edges[at + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def examine(text: bytes | None) -> tuple:
    """Counts of one text."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return (len(words), len(text.translate(None, NOT_FIRST)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def line_key(line: bytes) -> bytes:
    """Hash of a line without regard to case and spacing; empty if it is blank."""
    own = line.split()
    return blake2b(b" ".join(own).lower(), digest_size=8).digest() if own else b""


def hashes(text: bytes | None) -> tuple:
    """A hash of one text, and those of its distinct lines."""
    text = text or b""
    return (int.from_bytes(blake2b(text, digest_size=8).digest(), "little", signed=True),
            np.frombuffer(b"".join(set(map(line_key, text.split(b"\n")))), "<i8"))


def without_lines(text: bytes, removed: np.ndarray) -> bytes:
    """The text without the lines that have one of these hashes."""
    keys = {int(k).to_bytes(8, "little", signed=True) for k in removed}
    return b"\n".join(line for line in text.split(b"\n") if line_key(line) not in keys)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_hashes(text: Column) -> Column:
    """:func:`hashes` as a struct column; a null text counts as empty."""
    @F.pandas_udf("text_hash long, lines array<long>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([hashes(t) for t in batch], columns=["text_hash", "lines"])

    return run(text.cast("binary"))


def counts_and_rest(text: Column, removed: Column) -> Column:
    """:func:`examine` as a struct column, with the text that is left without
    the ``removed`` lines and its words.  Where ``removed`` is null, ``rest``
    is null and all words are left."""
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", rest binary, words_left long")
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, lines in batches:
            rows = []
            for t, gone in zip(texts, lines, strict=True):
                counts = examine(t)
                rest = None if gone is None else without_lines(t, gone)
                rows.append((*counts, rest, counts[0] if rest is None else len(rest.split())))
            yield pd.DataFrame(rows, columns=[*COUNTS, "rest", "words_left"])

    return run(text.cast("binary"), removed)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    max_texts_per_line: int = MAX_TEXTS_PER_LINE, max_boilerplate: float = MAX_BOILERPLATE) -> DataFrame:
    """Counts, verdict and text without boilerplate for every document.

    Lines that more than ``max_texts_per_line`` different texts of the host
    contain are cut out of the text; copies of one text count once.
    ``boilerplate_words``: words in these lines.  ``base_failed``: the whole
    text has fewer than 20 words, or more than 30 % of them in repeated
    windows.  ``kept``: neither failed nor depleted, which a document is if it
    has fewer than 20 words left or lost more than ``max_boilerplate`` of them.
    A null text counts as empty and stays null, a null host is a host of its own.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                       F.col(text_col).alias("text"))
    found = written(docs.select("id", "host", text_hashes(F.col("text")).alias("f")).select("id", "host", "f.*"), "line-rules")
    texts = found.groupBy("host", "text_hash").agg(F.first("lines").alias("lines"))
    common = (texts.select("host", F.explode("lines").alias("line")).groupBy("host", "line").count()
              .where(F.col("count") > max_texts_per_line).select("host", "line"))
    places = written(found.select("id", "host", F.explode("lines").alias("line"))
                     .join(small_side(common), ["host", "line"]), "boilerplate")
    removed = places.groupBy("id", "host").agg(F.collect_list("line").alias("removed"))
    # Texts are only shuffled if the lines to cut are too many to broadcast.
    if places.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        removed = F.broadcast(removed)
    judged = (docs.join(removed, ["id", "host"], "left")
              .select("id", "text", counts_and_rest(F.col("text"), F.col("removed")).alias("f")).select("id", "text", "f.*"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (judged.select(F.col("id").alias(id_col), *COUNTS, failed.alias("base_failed"),
                          (F.col("n_words") - F.col("words_left")).alias("boilerplate_words"), "words_left",
                          F.coalesce(F.col("rest").cast("string"), "text").alias("text"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("words_left") >= MIN_WORDS)
                        & (F.col("boilerplate_words") <= max_boilerplate * F.col("n_words")))
            .drop("words_left"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules over all documents, with their source as host."""
    ship_package(spark)
    judged = judge_documents(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "boilerplate_words", "text")
