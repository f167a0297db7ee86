"""Histogram gradient-boosted trees over statistics of whole documents."""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweek.llm.common import cached_model
from epiweek.llm.labelled import held_out, training_rows
from epiweek.session import ship_package
from epiweek.sources.tables import read_table

# The trees are fitted on at most so many labelled texts of at most so many
# bytes each; scoring always reads every text whole.
TRAINING_TEXTS = 30_000
TRAINING_TEXT_BYTES = 1_000_000
BINS = 64

STATISTICS = ("bytes", "words", "word_bytes", "upper", "digits", "marks", "symbols", "non_ascii", "lines",
              "repeated_lines", "repeated_line_bytes", "distinct_words", "top_word", "repeated_pairs",
              "longest_word", "shouts", "bars", "full_stops")

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = b"!\"'(),-.:;?[]{}/\\_`@^~="
_SYMBOLS = b"#*$%&|<>+"
_HIGH = bytes(range(128, 256))


def statistics(text: bytes | None) -> list[float]:
    """The values named in STATISTICS, for the whole text; a null text counts
    as empty.  Shares are relative to the text's bytes, words or lines."""
    text = text or b""
    size, words = len(text), text.split()
    share = lambda chars: (size - len(text.translate(None, chars))) / max(1, size)
    n = max(1, len(words))
    counts = Counter(words)
    lines = [x for x in text.split(b"\n") if x]
    kinds = set(lines)
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [np.log1p(size), np.log1p(len(words)), size / n, share(_UPPER), share(_DIGITS), share(_MARKS),
            share(_SYMBOLS), share(_HIGH), np.log1p(len(lines)), 1 - len(kinds) / max(1, len(lines)),
            1 - sum(map(len, kinds)) / max(1, sum(map(len, lines))), len(counts) / n,
            max(counts.values(), default=0) / n, 1 - pairs / max(1, len(words) - 1) if len(words) > 1 else 0.0,
            max(map(len, counts), default=0), text.count(b"!") / n, text.count(b" | ") / n, text.count(b".") / n]


class BoostedTrees:
    """Trees of a fixed depth, stored level by level in flat arrays: the
    children of node i are 2i+1 and 2i+2, so a walk is plain indexing."""

    def __init__(self, trees: int = 80, depth: int = 5, rate: float = 0.12, ridge: float = 1.0, least: float = 5.0):
        self.trees, self.depth, self.rate, self.ridge, self.least = trees, depth, rate, ridge, least

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        n, width = x.shape
        prior = np.clip(y.mean() if n else 0.5, 0.01, 0.99)
        self.start = float(np.log(prior / (1 - prior)))
        inner = (1 << self.depth) - 1
        self.feature = np.zeros((self.trees, inner), np.int64)
        self.cut = np.full((self.trees, inner), np.inf)
        self.leaf = np.zeros((self.trees, inner + 1))
        if not n:
            return self
        edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
        binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)])
        total = np.full(n, self.start)
        for t in range(self.trees):
            p = 1 / (1 + np.exp(-total))
            slope, curve = p - y, np.maximum(p * (1 - p), 1e-6)
            node = np.zeros(n, np.int64)
            for level in range(self.depth):
                first, size = (1 << level) - 1, 1 << level
                at = (node - first) * BINS
                best, choice = np.full(size, 1e-6), np.zeros((size, 2), np.int64) - 1
                for f in range(width):
                    g, h = (np.bincount(at + binned[f], v, size * BINS).reshape(size, BINS).cumsum(1) for v in (slope, curve))
                    gr, hr = g[:, -1:] - g, h[:, -1:] - h
                    gain = g**2 / (h + self.ridge) + gr**2 / (hr + self.ridge) - g[:, -1:] ** 2 / (h[:, -1:] + self.ridge)
                    gain[(h < self.least * 0.1) | (hr < self.least * 0.1)] = 0
                    gain[:, len(edges[f]):] = 0
                    top = gain.argmax(1)
                    better = gain[np.arange(size), top] > best
                    best[better] = gain[np.arange(size), top][better]
                    choice[better] = np.c_[np.full(size, f), top][better]
                for k in np.flatnonzero(choice[:, 0] >= 0):
                    f, b = choice[k]
                    self.feature[t, first + k], self.cut[t, first + k] = f, edges[f][b]
                node = self._down(t, node, x)
            leaf = node - inner
            g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, curve))
            self.leaf[t] = -self.rate * g / (h + self.ridge)
            total += self.leaf[t][leaf]
        return self

    def _down(self, t: int, node: np.ndarray, x: np.ndarray) -> np.ndarray:
        right = x[np.arange(len(x)), self.feature[t, node]] > self.cut[t, node]
        return 2 * node + 1 + right

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for t in range(self.trees):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = self._down(t, node, x)
            total += self.leaf[t][node - self.feature.shape[1]]
        return 1 / (1 + np.exp(-total))


def document_statistics(text: Column) -> Column:
    """:func:`statistics` as an array column."""

    @F.pandas_udf("array<double>")
    def run(batch: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in batch])

    return run(text.cast("binary"))


def train(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> bytes:
    """Fit the trees; returns their stored form.  Only the statistics of the
    sampled texts reach the driver.  Without labels every score is 0.5."""
    rows = training_rows(docs, labels, "quality", max_texts, TRAINING_TEXT_BYTES)
    rows = rows.select("doc_id", "label", document_statistics(F.col("text")).alias("x")).orderBy("doc_id").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(STATISTICS))
    return pickle.dumps(BoostedTrees().fit(x, rows["label"].to_numpy(float)))


def quality_score(text: Column, model: bytes) -> Column:
    """Quality of each whole text from 0 to 1; a null text counts as empty."""

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trees = cached_model("quality", model, pickle.loads)
        for batch in batches:
            yield pd.Series(trees.score(np.array([statistics(t) for t in batch], float).reshape(-1, len(STATISTICS))))

    return run(text.cast("binary"))


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document; predicted good from ``threshold`` on."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
