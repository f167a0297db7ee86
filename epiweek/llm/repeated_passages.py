"""Removal of passages that an earlier document already has.

A passage is any string of 50 bytes.  Every such window is filed under the
least hash among its 16-byte substrings, so equal windows meet under one key
wherever they stand, and neighbouring windows mostly share a key and travel
as one piece of text.  Only keys of two or more documents are followed up.
Tasks build run-length compressed indexes of the pieces of their keys and
stream the pieces through them: matches of 50 bytes or more that an earlier
document has are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiweek.llm.common import bounded_slices, forget_models, small_side, written
from epiweek.llm.hashing import BASE, INVERSE, mix, powers
from epiweek.llm.run_index import RunIndex
from epiweek.session import ship_package
from epiweek.sources.tables import read_table

MATCH = 50
GRAM = 16
# Longer runs of windows with one key, as periodic texts have, are cut.
PIECE_WINDOWS = 200


def window_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one key, over all texts: number of
    the text, first window, last window, and key."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < MATCH:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    sums = np.cumsum(np.r_[np.uint64(0), (data + np.uint64(1)) * powers(BASE, len(data))])
    least = mix((sums[GRAM:] - sums[:-GRAM]) * powers(INVERSE, len(data))[:len(data) - GRAM + 1])
    width, step = MATCH - GRAM + 1, 1
    while 2 * step <= width:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    if step < width:
        least = np.minimum(least[:step - width], least[width - step:])
    # Runs end where the key changes, where a text begins, and behind its last window.
    starts = np.cumsum(sizes) - sizes
    ends = starts + np.maximum(sizes - MATCH + 1, 0)
    edge = np.zeros(len(data) + 1, bool)
    edge[1:len(least)] = least[1:] != least[:-1]
    edge[starts] = edge[ends] = edge[-1] = True
    edges = np.flatnonzero(edge)
    first, last = edges[:-1], edges[1:] - 1
    text = np.searchsorted(starts, first, side="right") - 1
    inside = first < ends[text]
    text, first, last = text[inside], first[inside], last[inside]
    keys = mix(least[first]).view(np.int64)
    count = (last - first) // PIECE_WINDOWS + 1
    part = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    text, keys = np.repeat(text, count), np.repeat(keys, count)
    first = np.repeat(first, count) + part * PIECE_WINDOWS
    last = np.minimum(np.repeat(last, count), first + PIECE_WINDOWS - 1)
    return text, first - starts[text], last - starts[text], keys


def window_keys(text: Column) -> Column:
    """The distinct keys of all windows of a text."""

    @F.pandas_udf("array<long>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_models()
        for batch in batches:
            texts, out = batch.tolist(), []
            for a, b in bounded_slices(texts):
                number, _, _, keys = window_runs(texts[a:b])
                out += [np.unique(k) for k in np.split(keys, np.searchsorted(number, np.arange(1, b - a)))]
            yield pd.Series(out, dtype=object)

    return run(text)


def shared_pieces(text: Column, shared: Column) -> Column:
    """The runs of windows under the given keys: key, start, and text."""

    @F.pandas_udf("keys array<long>, starts array<long>, pieces array<binary>")
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        forget_models()
        for batch, wanted in batches:
            texts, rows = batch.tolist(), []
            for a, b in bounded_slices(texts):
                number, first, last, keys = window_runs(texts[a:b])
                cuts = np.searchsorted(number, np.arange(b - a + 1))
                for i in range(a, b):
                    own = slice(cuts[i - a], cuts[i - a + 1])
                    use = np.flatnonzero(np.isin(keys[own], wanted.iloc[i]))
                    starts = first[own][use]
                    rows.append((keys[own][use], starts, [texts[i][s:e + MATCH] for s, e in
                                                          zip(starts.tolist(), last[own][use].tolist(), strict=True)]))
            yield pd.DataFrame(rows, columns=["keys", "starts", "pieces"])

    return run(text, shared)


def repeated_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream (key, id, start, piece), sorted by key and id, and return the
    parts (id, a, b) made of windows that a smaller id has as well.

    The different pieces of about a megabyte form one index.  Earlier indexes
    are held as long as the key that they end with goes on."""
    earlier, last_key = [], None
    for batch in (whole.slice(a, b - a) for whole in batches for a, b in bounded_slices(whole.column("piece").to_pylist())):
        keys, ids, starts = (batch.column(c).to_numpy() for c in ("key", "id", "start"))
        numbers: dict[bytes, int] = {}
        number = np.array([numbers.setdefault(p, len(numbers)) for p in batch.column("piece").to_pylist()])
        pieces = list(numbers)
        owner = ids[np.unique(number, return_index=True)[1]]
        index = RunIndex(pieces, owner, MATCH)
        _, earliest = index.stream(pieces)
        if keys[0] != last_key:
            earlier = []
        going_on = pieces[:number[keys == keys[0]].max() + 1]
        for known in earlier:
            _, before = known.stream(going_on)
            earliest[:len(before)] = np.minimum(earliest[:len(before)], before)
        last_key = keys[-1]
        earlier = [*(earlier if last_key == keys[0] else []), index]

        sizes = np.array([len(p) for p in pieces])
        begins = np.cumsum(sizes + 1) - sizes - 1
        piece, a, b = matched_spans(earliest < np.repeat(owner, sizes + 1), begins)
        # A piece that an earlier document has goes whole, others by their spans.
        whole, own = np.flatnonzero(ids > owner[number]), np.flatnonzero(ids == owner[number])
        low = np.searchsorted(piece, number[own])
        count = np.searchsorted(piece, number[own], side="right") - low
        row, span = np.repeat(own, count), np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        columns = (np.r_[ids[whole], ids[row]], np.r_[starts[whole], starts[row] + a[span]],
                   np.r_[starts[whole] + sizes[number[whole]], starts[row] + b[span]])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "a", "b"])


def matched_spans(matched: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece number, start and end of the bytes under each run of matched
    windows; pieces begin at ``begins``."""
    at = np.flatnonzero(matched)
    first, last = at[np.diff(at, prepend=-2) != 1], at[np.diff(at, append=-2) != 1]
    piece = np.searchsorted(begins, first, side="right") - 1
    return piece, first - begins[piece], last - begins[piece] + MATCH


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of the documents with bytes to remove: the maximal spans
    [a, b) of the UTF-8 text that are covered by 50-byte strings which also
    start in a document with a smaller id.

    Ids are integers; a repeated row counts once.  Null, empty and short texts have no spans.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).where(F.octet_length("text") >= MATCH)
    # Of equal texts all but the first are repeats from end to end.
    digests = texts.select("id", F.octet_length("text").alias("size"), F.md5("text").alias("digest"))
    equal = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("id").alias("n")).where("n > 1").drop("n")
    copies = written(digests.join(small_side(equal), "digest").where("id > first").select("id", "size").distinct(), "copies")
    texts = texts.join(small_side(copies.select("id")), "id", "left_anti")

    keys = texts.select("id", F.explode(window_keys(F.col("text"))).alias("key"))
    own = Window.partitionBy("key")
    shared = (keys.withColumns({"least": F.min("id").over(own), "most": F.max("id").over(own)}).where("least < most")
              .groupBy("id").agg(F.collect_list("key").alias("shared")))
    found = texts.join(shared, "id").select("id", shared_pieces(F.col("text"), F.col("shared")).alias("p"))
    rows = found.select("id", F.explode(F.arrays_zip("p.keys", "p.starts", "p.pieces")).alias("p")).select(
        F.col("p.keys").alias("key"), "id", F.col("p.starts").alias("start"), F.col("p.pieces").alias("piece"))
    parts = rows.repartition("key").sortWithinPartitions("key", "id", "start").mapInArrow(repeated_parts, "id long, a long, b long")
    spans = parts.groupBy("id").agg(merge_spans(F.collect_list(F.struct("a", "b"))).alias("spans"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.col("size").cast("long").alias("b")))
    return written(spans.union(copies.select("id", whole)), "repeats")


def merge_spans(spans: Column) -> Column:
    """Sort spans and join those that overlap or touch."""
    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last.a.alias("a"), F.greatest(last.b, span.b).alias("b"))))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).b >= span.a), joined).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<a: long, b: long>>"), add)


def without_spans(text: bytes, spans) -> bytes:
    """The bytes outside the spans, in order."""
    edges = [0, *(x for s in spans for x in (s["a"], s["b"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def keep_rest(text: Column, spans: Column) -> Column:
    """``text`` without its spans, as binary."""

    @F.pandas_udf("binary")
    def run(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_spans(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    return run(text.cast("binary"), spans)


def keep_characters(text: Column, spans: Column) -> Column:
    """As :func:`keep_rest`, as text: characters that a span cuts go whole."""

    def inside(data: bytes, at: int) -> bool:
        return at < len(data) and data[at] & 0xC0 == 0x80

    def widened(data: bytes, span) -> dict[str, int]:
        a, b = span["a"], span["b"]
        while inside(data, a):
            a -= 1
        while inside(data, b):
            b += 1
        return {"a": a, "b": b}

    @F.pandas_udf("string")
    def run(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_spans(t, [widened(t, x) for x in s]).decode() for t, s in zip(texts, spans, strict=True)], dtype=object)

    return run(text.cast("binary"), spans)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that repeat an earlier one, and a digest of
    what is left."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = docs.join(small_side(find_repeats(docs).withColumnRenamed("id", "doc_id")), "doc_id", "left")
    rows = rows.withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<a: long, b: long>>")))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.b - s.a)
    return rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2(keep_rest(F.col("text"), F.col("spans")), 256).alias("kept_sha256"))
