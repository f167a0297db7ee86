"""Removal of benchmark passages from training texts.

The test items become one generalised suffix automaton over their words.
Each training text streams through it; the state gives the longest run of
words, ending at the current one, that occurs in some item.  Where that run
holds a whole window of an item, its words are marked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweek.llm.common import bounded_slices, forget_models, small_side, written
from epiweek.session import ship_package
from epiweek.sources.tables import read_table

WINDOW = 13
# Words of test items in one automaton, which takes just under a kilobyte a word
# in each Python worker.  More items make further automata.
WORDS_PER_AUTOMATON = 250_000
MIN_SHARE = 0.05

# Words are runs of ASCII letters, digits and non-ASCII bytes, in lower case.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
IN_WORDS = np.array([b != 32 for b in TO_WORDS])


class ItemAutomaton:
    """Generalised suffix automaton of the word sequences of test items."""

    def __init__(self, items: list[tuple[object, bytes]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = []
        for item, text in items:
            words = text.translate(TO_WORDS).split()
            if words:
                ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
                sequences.append((item, ids))
                last = 0
                for w in ids:
                    last = self._extend(last, w)
        self.shortest = min((min(len(ids), window) for _, ids in sequences), default=0)
        # State of each window -> its length -> the items that have it.
        self.windows: dict[int, dict[int, set]] = {}
        for item, ids in sequences:
            size = min(len(ids), window)
            for end in range(size, len(ids) + 1):
                state = 0
                for w in ids[end - size:end]:
                    state = self.next[state][w]
                self.windows.setdefault(state, {}).setdefault(size, set()).add(item)
        # Nearest state on the suffix path, itself included, that ends a window.
        self.nearest = [-1] * len(self.next)
        for s in sorted(range(len(self.next)), key=self.length.__getitem__):
            self.nearest[s] = s if s in self.windows else self.nearest[self.link[s]] if s else -1

    def _states(self, ids: list[int]) -> Iterator[tuple[int, int]]:
        """The state and the length of the longest match after each word."""
        state = matched = 0
        for w in ids:
            while state and w not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if w in self.next[state]:
                state, matched = self.next[state][w], matched + 1
            else:
                state = matched = 0
            yield state, matched

    def _split(self, p: int, w: int, q: int) -> int:
        clone = len(self.next)
        self.next.append(dict(self.next[q]))
        self.link.append(self.link[q])
        self.length.append(self.length[p] + 1)
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = clone
            p = self.link[p]
        self.link[q] = clone
        return clone

    def _extend(self, last: int, w: int) -> int:
        if (q := self.next[last].get(w)) is not None:
            return q if self.length[q] == self.length[last] + 1 else self._split(last, w, q)
        new = len(self.next)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        p = last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][w]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, w, q)
        return new

    def match(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Positions of words inside item windows, and the items found.

        Only stretches of words that all occur in items, and that are long
        enough for the shortest window, are streamed."""
        find = self.vocabulary.get
        ids = np.fromiter((find(w, 0) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.r_[0, ids != 0, 0]))
        hits, items = np.zeros(len(words) + 1, np.int64), set()
        for a, b in edges.reshape(-1, 2).tolist():
            if b - a < self.shortest:
                continue
            for i, (state, matched) in enumerate(self._states(ids[a:b].tolist()), a + 1):
                at = self.nearest[state]
                while at > 0:
                    for size, found in self.windows[at].items():
                        if size <= matched:
                            hits[i - size] += 1
                            hits[i] -= 1
                            items |= found
                    at = self.nearest[self.link[at]]
        return np.flatnonzero(np.cumsum(hits[:-1]) > 0), items


def item_automata(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                  window: int = WINDOW) -> Iterator[ItemAutomaton]:
    """Automata over the given test set, one at a time, each of a bounded
    number of words (a longer item has its own).  Items without words are
    left out."""
    items, size = [], 0
    rows = benchmark.select(F.col(id_col), F.col(text_col).cast("binary")).dropna()
    for item, text in rows.toLocalIterator():
        words = len(bytes(text).translate(TO_WORDS).split())
        if items and size + words > WORDS_PER_AUTOMATON:
            yield ItemAutomaton(items, window)
            items, size = [], 0
        items.append((item, bytes(text)))
        size += words
    if items:
        yield ItemAutomaton(items, window)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                       min_share: float = MIN_SHARE) -> DataFrame:
    """What each text shares with the test items.

    Returns each row of ``docs`` as a struct ``doc``, beside a struct ``found``:
    ``n_words``, ``n_hit`` (words inside an occurring window), ``items`` (ids
    found, sorted as text), ``contaminated`` (hits make up ``min_share`` of the
    words or more) and ``kept`` (the text without the characters from the first
    to the last word of each hit run).  A null text has no words and stays null.

    Workers hold one automaton at a time.  For a test set of several, the texts
    are read once for each, and only the hits are written in between.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    text = F.col("doc")[text_col].cast("binary")
    context = docs.sparkSession.sparkContext
    earlier, sent = [], None
    for automaton in item_automata(benchmark):
        if sent:
            # Equal texts have equal hits, so a digest of the text serves as key.
            hits = rows.select(F.md5(text).alias("digest"), _hits_of(sent)(text).alias("f")).where("size(f.hits) > 0")
            earlier.append(written(hits.dropDuplicates(["digest"]).select("digest", "f.*"), "hits"))
            sent.destroy()
        sent = context.broadcast(automaton)
    none = [F.array().cast(t).alias(c) for c, t in (("hits", "array<int>"), ("items", "array<string>"))]
    if earlier:
        merged = reduce(DataFrame.union, earlier).groupBy("digest").agg(
            *[F.flatten(F.collect_list(c)).alias(c) for c in ("hits", "items")])
        rows = rows.withColumn("digest", F.md5(text)).join(small_side(written(merged, "hits")), "digest", "left")
        none = [F.coalesce(c, n).alias(c) for c, n in zip(("hits", "items"), none, strict=True)]
    return rows.select("doc", _summary_of(sent, min_share)(text, *none).alias("found"))


def _hits_of(sent: Broadcast):
    @F.pandas_udf("hits array<int>, items array<string>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forget_models()
        for batch in batches:
            texts = batch.tolist()
            found = [sent.value.match((t or b"").translate(TO_WORDS).split()) for a, b in bounded_slices(texts) for t in texts[a:b]]
            yield pd.DataFrame({"hits": [h for h, _ in found], "items": [sorted(map(str, i)) for _, i in found]})

    # Else the filter on its result would run it a second time.
    return run.asNondeterministic()


def _summary_of(sent: Broadcast | None, min_share: float):
    @F.pandas_udf("n_words long, n_hit long, items array<string>, contaminated boolean, kept string")
    def run(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        forget_models()
        automaton = sent.value if sent else ItemAutomaton([])
        for batch, hits, items in batches:
            texts = batch.tolist()
            rows = [_examine(texts[i], automaton, hits.iloc[i], items.iloc[i], min_share)
                    for a, b in bounded_slices(texts) for i in range(a, b)]
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "contaminated", "kept"])

    return run


def _examine(text: bytes | None, automaton: ItemAutomaton, known_hits: np.ndarray, known_items: np.ndarray,
             min_share: float) -> tuple:
    if text is None:
        return 0, 0, [], False, None
    words = text.translate(TO_WORDS).split()
    hit, items = automaton.match(words)
    if len(known_hits):
        hit = np.union1d(hit, known_hits)
    items = {*map(str, items), *known_items}
    kept = text
    if len(hit):
        inside = IN_WORDS[np.frombuffer(text, np.uint8)]
        edges = np.flatnonzero(np.diff(np.r_[False, inside, False].view(np.int8))).reshape(-1, 2)
        runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
        ends = [0, *(x for r in runs for x in (edges[r[0], 0], edges[r[-1], 1])), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))
    contaminated = len(hit) > 0 and len(hit) >= min_share * len(words)
    return len(words), len(hit), sorted(items), contaminated, kept.decode("utf-8", "replace")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in windows of benchmark items."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, tables_dir, "benchmark")).select(
        "doc.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), "found.contaminated")
