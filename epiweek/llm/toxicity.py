"""A convolutional text classifier for toxicity, trained in numpy.

A word is hashed into an embedding table twice, whole and by its first
letters, so that inflected forms share what is learnt.  Filters of several widths slide
over the whole text, the maximum of each filter over all positions is kept,
and a logistic unit gives the score.  Since a filter is linear before its
maximum, scoring looks up precomputed products of embeddings and filters.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweek.llm.common import bounded_slices, cached_model, small_side
from epiweek.llm.labelled import held_out, training_rows
from epiweek.session import ship_package
from epiweek.sources.tables import read_table

BUCKETS = 1 << 15
STEM_BYTES = 4
WIDTHS = (1, 2, 3)
MAX_CACHED_WORDS = 200_000
# The classifier is fitted on at most so many labelled texts of at most so
# many bytes each; scoring always reads every text whole.
TRAINING_TEXTS = 8_000
TRAINING_TEXT_BYTES = 20_000
# Thresholds are multiples of one part in so many.
STEPS = 40

# Letters, digits and non-ASCII bytes in lower case; the rest separates words.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class WordHasher:
    """Bucket numbers of the words of texts and of their stems; bucket 0 is
    padding, and stems have the upper half of the table."""

    def __init__(self):
        self.cache: dict[bytes, int] = {}
        self.half = BUCKETS // 2

    def __call__(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """All bucket numbers end to end (words, 2), each text with paddings at its end
        for the widest filter (so that even an empty text fills it), and the start of each text."""
        if len(self.cache) > MAX_CACHED_WORDS:
            self.cache.clear()
        cut = [t.translate(TO_WORDS).split() if t else [] for t in texts]
        for w in set().union(*cut).difference(self.cache):
            stem = self.half + zlib.crc32(w[:STEM_BYTES]) % self.half
            self.cache[w] = (1 + zlib.crc32(w) % (self.half - 1)) * BUCKETS + stem
        find, pad = self.cache.__getitem__, max(WIDTHS)
        sizes = np.array([len(words) + pad for words in cut])
        starts = np.cumsum(sizes) - sizes
        flat = np.zeros(sizes.sum(), np.int64)
        for start, words in zip(starts.tolist(), cut, strict=True):
            flat[start:start + len(words)] = np.fromiter(map(find, words), np.int64, len(words))
        return np.stack([flat // BUCKETS, flat % BUCKETS], axis=1), starts


class TextCnn:
    def __init__(self, dim: int = 12, filters: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.02, (BUCKETS, dim)).astype(np.float32)
        self.embedding[0] = 0
        self.taps = [rng.normal(0, (w * dim) ** -0.5, (w, dim, filters)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros((len(WIDTHS), filters), np.float32)
        self.out = rng.normal(0, 0.3, len(WIDTHS) * filters).astype(np.float32)
        self.offset = np.zeros(1, np.float32)
        self.products: list[list[np.ndarray]] | None = None

    def _pool(self, words, starts):
        """Maximum of each filter over each text (before the rectifier).  Windows
        start at words only, or they would reach into the next text; an empty
        text has one window of paddings."""
        outside = words[:, 0] == 0
        outside[starts] = False
        outside = np.flatnonzero(outside)
        pooled = []
        for taps, products in zip(self.taps, self.products, strict=True):
            total = products[0][words[:, 0]]
            total += products[0][words[:, 1]]
            for j in range(1, len(taps)):
                total[:-j] += products[j][words[j:, 0]]
                total[:-j] += products[j][words[j:, 1]]
            total[outside] = -np.inf
            pooled.append(total)
        return pooled, [np.maximum.reduceat(p, starts) for p in pooled]

    def prepare(self) -> "TextCnn":
        self.products = [[self.embedding @ tap for tap in taps] for taps in self.taps]
        return self

    def without_products(self) -> "TextCnn":
        self.products = None
        return self

    def score(self, words, starts) -> np.ndarray:
        _, top = self._pool(words, starts)
        features = np.maximum(np.concatenate([t + b for t, b in zip(top, self.bias, strict=True)], axis=1), 0)
        return 1 / (1 + np.exp(-np.clip(features @ self.out + self.offset, -30, 30).astype(np.float64)))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 5, rate: float = 0.1,
            batch: int = 64, seed: int = 11) -> "TextCnn":
        """Adagrad on the logistic loss, over ``epochs`` passes or at least 400
        batches.  Through the maximum, a text moves
        only the words that each filter picked."""
        rng = np.random.default_rng(seed)
        params = [self.embedding, *self.taps, self.bias, self.out, self.offset]
        squares = [np.full_like(p, 1e-3) for p in params]

        def step(k, grad, rows=None):
            where = slice(None) if rows is None else rows
            squares[k][where] += grad * grad
            params[k][where] -= rate * grad / np.sqrt(squares[k][where])

        prior = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
        self.offset[0] = np.log(prior / (1 - prior))
        n_filters = self.bias.shape[1]
        for _ in range(max(epochs, 400 * batch // max(1, len(texts)))):
            order = rng.permutation(len(texts))
            for begin in range(0, len(order), batch):
                part = order[begin:begin + batch]
                own = [texts[i] for i in part]
                sizes = np.array([len(t) for t in own])
                starts, words = np.cumsum(sizes) - sizes, np.concatenate(own)
                used, local = np.unique(words, return_inverse=True)
                local = local.reshape(-1, 2)
                vectors = self.embedding[used]
                self.products = [[vectors @ tap for tap in taps] for taps in self.taps]
                pooled, top = self._pool(local, starts)
                raw = np.concatenate([t + b for t, b in zip(top, self.bias, strict=True)], axis=1)
                features = np.maximum(raw, 0)
                error = (1 / (1 + np.exp(-np.clip(features @ self.out + self.offset, -30, 30))) - labels[part]) / len(part)
                back = (error[:, None] * self.out * (raw > 0)).astype(np.float32)
                moved = np.zeros_like(vectors)
                grads = []
                for k, taps in enumerate(self.taps):
                    own_back = back[:, k * n_filters:(k + 1) * n_filters]
                    # The first position of each text where the filter has its maximum.
                    picked = np.empty(own_back.shape, np.int64)
                    for i, (a, n) in enumerate(zip(starts, sizes, strict=True)):
                        picked[i] = a + pooled[k][a:a + n].argmax(axis=0)
                    grad = np.zeros_like(taps)
                    for j in range(len(taps)):
                        at = picked + j
                        inside = at < len(local)
                        ids = local[np.minimum(at, len(local) - 1)]
                        g = own_back * inside
                        for half in (ids[..., 0], ids[..., 1]):
                            grad[j] += np.einsum("nfd,nf->df", vectors[half], g)
                            np.add.at(moved, half, g[:, :, None] * taps[j].T[None])
                    grads.append(grad)
                step(0, moved, used)
                for k, grad in enumerate(grads):
                    step(1 + k, grad)
                step(len(self.taps) + 1, back.sum(axis=0).reshape(self.bias.shape))
                step(len(self.taps) + 2, features.T @ error.astype(np.float32))
                step(len(self.taps) + 3, np.array([error.sum()], np.float32))
                self.embedding[0] = 0
        return self


def calibrate(scored: DataFrame, least: int = 30) -> dict:
    """For each language of the (lang, score, label) rows the threshold with the
    best F1; languages with fewer than ``least`` toxic texts have none."""
    bins = (scored.where(F.col("lang").isNotNull()).groupBy("lang", F.floor(F.col("score") * STEPS).cast("int").alias("bin"))
            .agg(F.count("*").alias("n"), F.sum("label").alias("toxic")))
    out = {}
    for row in (bins.groupBy("lang").agg(F.sum("toxic").alias("toxic"), F.collect_list(F.struct("bin", "n", "toxic")).alias("bins"))
                .where(F.col("toxic") >= least).toLocalIterator()):
        counts = np.zeros((STEPS + 1, 2), np.int64)
        for b in row.bins:
            counts[b.bin] = b.n, b.toxic
        # From each step up: texts that reach it, and toxic ones among them.
        reached, hits = counts[::-1].cumsum(axis=0)[::-1].T
        grid = np.arange(STEPS // 10, STEPS - STEPS // 10 + 1)
        f1 = 2 * hits[grid] / (reached[grid] + row.toxic)
        best = grid[np.isclose(f1, f1.max())] / STEPS
        out[row.lang] = float(best[np.abs(best - 0.5).argmin()])
    return out


def train(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> tuple[bytes, dict]:
    """Fit the classifier; returns its stored form and the thresholds by
    language.  A fifth of the sample is kept from the weights; it and all
    labelled texts beyond the sample set the thresholds, except for the
    held-out fold.  Without labelled texts every score is 0.5."""
    rows = training_rows(docs, labels, "toxic", max_texts, TRAINING_TEXT_BYTES)
    hasher, texts, y, seen = WordHasher(), [], [], []
    for i, row in enumerate(rows.orderBy("doc_id").toLocalIterator()):
        if i % 5:
            texts.append(hasher([row.text.encode()])[0].astype(np.int32))
            y.append(row.label)
            seen.append((row.doc_id,))
    model = pickle.dumps(TextCnn().fit(texts, np.array(y, np.float32)).without_products())
    learnt = docs.sparkSession.createDataFrame(seen, docs.select("doc_id").schema)
    unseen = (labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
              .join(F.broadcast(learnt), "doc_id", "left_anti").select("doc_id", F.col("toxic").cast("int").alias("label")))
    scored = (docs.select("doc_id", "lang", "text").join(small_side(unseen), "doc_id")
              .select("lang", "label", toxicity_score(F.col("text"), model).alias("score")))
    return model, calibrate(scored)


def toxicity_score(text: Column, model: bytes) -> Column:
    """Score of each whole text from 0 to 1; a null text counts as empty."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cnn = cached_model("toxicity", sent.value, lambda data: pickle.loads(data).prepare())
        hasher = cached_model("toxicity words", b"", lambda _: WordHasher())
        for batch in batches:
            for a, b in bounded_slices(batch):
                yield pd.Series(cnn.score(*hasher(batch.iloc[a:b].tolist())))

    return run(text.cast("binary"))


def is_toxic(score: Column, lang: Column, thresholds: dict) -> Column:
    """Whether a score reaches the threshold of its language (0.5 unless one
    was calibrated)."""
    rule = F.lit(0.5)
    for name, threshold in sorted(thresholds.items()):
        rule = F.when(lang == name, F.lit(threshold)).otherwise(rule)
    return score >= rule


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdicts of every document."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents")
    model, thresholds = train(docs, read_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", "lang", held_out(F.col("doc_id")).alias("held_out"),
                        toxicity_score(F.col("text"), model).alias("score"))
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                    is_toxic(F.col("score"), F.col("lang"), thresholds).alias("over_language_threshold")))
