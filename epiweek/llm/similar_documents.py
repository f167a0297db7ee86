"""Documents that share most of their word sequences, by a join on parity
sketches.

A document is the set of its distinct word n-grams.  The hash range is cut
into parts, and the XOR of the hashes in a part is its sketch.  Every n-gram
that only one of two documents has changes one part at most, so the number of
differing parts bounds the symmetric difference from below.  Similar sets
have a bounded difference for their size; with more parts than that, some
parts must be equal.

Two documents that agree in so many parts still share one if each leaves out
all but one of that number, the same for both by a common order.  The parts
that most documents have come last in that order, so passages that many
unrelated documents share bring none of them together.  What is left is joined
within size bands, and the sets of the candidates are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiweek.llm.common import Scratch, bounded_slices, forget_models, small_side, written
from epiweek.llm.components import connected_components
from epiweek.llm.hashing import mix, shingle_sets
from epiweek.session import ship_package
from epiweek.sources.tables import read_table

BAND_RATIO = 1.5
# Documents and n-grams that one task compares at a time with as many others.
BLOCK_DOCS = 1_000
BLOCK_SHINGLES = 1_000_000
# Sizes in one block of a large group differ by this factor at most.
SIZE_STEP = 1.1
# Texts of about so many bytes are worked on at a time.
SLICE = 1 << 18
_COLUMNS = 4096


@cache
def size_band(band: int, percent: int) -> tuple[int, int, int, int]:
    """Smallest size, smallest size of the next band, number of parts, and
    the largest difference of a similar pair whose smaller set is in it."""
    first = -(-percent // (100 - percent))
    low, high = (math.ceil(first * BAND_RATIO ** b) for b in (band, band + 1))
    differ = (100 - percent) * (high - 1) // percent
    return low, high, differ + differ // 4 + 3, differ


def part_keys(shingles: np.ndarray, band: int, percent: int) -> tuple[np.ndarray, int]:
    """Join keys of the parts of one set in one band, and how many of them
    may be left out.

    Empty parts give no key.  Where a set has so many of them that only empty
    parts might be equal, the hashes are scrambled and cut once more."""
    _, _, parts, differ = size_band(band, percent)
    limits = np.array([(i << 64) // parts for i in range(parts)], np.uint64)
    keys, level = [], 0
    while True:
        own = shingles if not level else np.sort(mix(shingles + np.uint64(level)))
        starts = np.searchsorted(own, limits)
        full = np.flatnonzero(np.diff(starts, append=len(own)))
        place = mix(full.astype(np.uint64) + np.uint64((band << 48) + (level << 32)))
        keys.append(mix(np.bitwise_xor.reduceat(own, starts[full]) + place))
        if len(full) > differ:
            return np.concatenate(keys), 0 if level else len(full) - differ - 1
        level += 1


def sketch(shingles: np.ndarray, percent: int) -> tuple:
    """Size, two independent hashes of the whole set, and for each band its
    join keys and how many may be left out."""
    n = len(shingles)
    keys = []
    first = size_band(0, percent)[0]
    if n >= first:
        band = int(math.log(n / first, BAND_RATIO))
        band += (n >= size_band(band, percent)[1]) - (n < size_band(band, percent)[0])
        keys.append(part_keys(shingles, band, percent))
        if band and percent * n <= 100 * (size_band(band, percent)[0] - 1):
            keys.append(part_keys(shingles, band - 1, percent))
    whole = int(shingles.sum()), int(np.bitwise_xor.reduce(mix(shingles + np.uint64(1 << 60))))
    return (n, *np.array(whole, np.uint64).view(np.int64).tolist(), [k.view(np.int64) for k, _ in keys], [spare for _, spare in keys])


def sketches(text: Column, words: int, percent: int) -> Column:
    @F.pandas_udf("n long, set_a long, set_b long, keys array<array<long>>, spare array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forget_models()
        for batch in batches:
            for a, b in bounded_slices(batch, SLICE):
                rows = [sketch(s, percent) for s in shingle_sets([t or b"" for t in batch.iloc[a:b]], words)]
                yield pd.DataFrame(rows, columns=["n", "set_a", "set_b", "keys", "spare"])

    return run(text.cast("binary"))


def shingle_bytes(text: Column, words: int) -> Column:
    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_models()
        for batch in batches:
            for a, b in bounded_slices(batch, SLICE):
                yield pd.Series([s.tobytes() for s in shingle_sets([t or b"" for t in batch.iloc[a:b]], words)], dtype=object)

    return run(text.cast("binary"))


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs whose intersection is at least ``percent`` of
    their union, from products of membership matrices."""
    sizes = np.array([len(s) for s in sets])
    member = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    use = shared[column]
    member, column = member[use], number[column[use]]
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        block = np.zeros((len(sets), _COLUMNS), np.float32)
        block[member[a:b], column[a:b] - first] = 1
        common += block @ block.T
    union = sizes[:, None] + sizes[None] - common
    return 100 * common >= percent * union


def least_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the least row that it reaches."""
    root = np.arange(len(linked))
    while True:
        new = np.array([root[row].min(initial=i) for i, row in enumerate(linked)])
        new = np.minimum(new, new[root])
        if (new == root).all():
            return root
        root = new


def candidates(sketched: DataFrame, scratch: Scratch) -> DataFrame:
    """Edges (a, b) that connect all documents which might be similar.

    ``sketched`` has id, keys and spare.  A key is one edge for each of its
    documents, to the least of them."""
    bands = sketched.select("id", F.posexplode(F.arrays_zip("keys", "spare")).alias("band", "own"))
    keys = bands.select("id", "band", "own.spare", F.explode("own.keys").alias("key"))
    common = keys.groupBy("key").agg(F.count("*").alias("docs")).where("docs > 1")
    # Most parts have one document: both sides are too large to broadcast.
    shared = scratch.written(keys.join(common.hint("merge"), "key"), "shared-parts")
    # The most frequent parts of a document are left out, as far as it can spare them.
    order = Window.partitionBy("id", "band").orderBy(F.desc("docs"), F.desc("key"))
    kept = shared.withColumn("place", F.row_number().over(order)).where("place > spare").select("id", "key")
    least = kept.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    return kept.join(small_side(least), "key").where("id > least").select("id", "least").distinct().toDF("a", "b")


def comparison_blocks(groups: DataFrame, percent: int) -> DataFrame:
    """(id, root, block, blocks): documents of each group in blocks of bounded
    size, and the blocks of the group that each has to be compared with.

    ``groups`` has id, root and n.  Similar sets differ little in size, so a
    large group is cut by size and then by a hash of the id, and a document
    only meets blocks with sizes near its own."""
    full = lambda docs, shingles: F.floor(F.greatest((docs - 1) / BLOCK_DOCS, (shingles - 1) / BLOCK_SHINGLES)) + 1
    totals = groups.groupBy("root").agg(full(F.count("*"), F.sum("n")).alias("whole"))
    size = F.when(F.col("whole") == 1, 0).otherwise(F.floor(F.log("n") / math.log(SIZE_STEP)))
    sized = groups.join(small_side(totals), "root").select("id", "root", "n", size.cast("int").alias("size"))
    cuts = sized.groupBy("root", "size").agg(full(F.count("*"), F.sum("n")).cast("int").alias("cuts"), F.min("n").alias("low"), F.max("n").alias("high"))
    sizes = cuts.groupBy("root").agg(F.collect_list(F.struct("size", "cuts", "low", "high")).alias("sizes"))
    near = F.filter("sizes", lambda r: (r.low * percent <= F.col("n") * 100) & (F.col("n") * percent <= r.high * 100))
    number = lambda size, cut: size.cast("long") * (1 << 32) + cut
    blocks = F.flatten(F.transform(near, lambda r: F.transform(F.sequence(F.lit(0), r.cuts - 1), lambda cut: number(r["size"], cut))))
    own = F.filter("sizes", lambda r: r["size"] == F.col("size"))[0]
    block = number(F.col("size"), F.pmod(F.xxhash64("id"), own.cuts))
    return sized.join(small_side(sizes), "root").select("id", "root", block.alias("block"), blocks.alias("blocks"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                   percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) for every row.

    Two documents are linked if their sets of ``words``-word n-grams overlap
    by ``percent`` of their union or more; ``component_id`` is the least id
    that a document reaches over links.  A document without words (null text
    included) is linked with nothing.  Ids are integers and not null; a row
    that is repeated is returned as often.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scratch = Scratch(docs.sparkSession, "similar-documents")
    found = scratch.written(docs.select("id", sketches(F.col("text"), words, percent).alias("s")).select("id", "s.*"), "sketches")
    sizes = scratch.written(found.select("id", "n"), "sizes")

    # Equal sets are one class, which its least document stands for.
    same = ["n", "set_a", "set_b"]
    classes = (found.where("n > 0").groupBy(*same).agg(F.min("id").alias("first"), F.max("id").alias("last"))
               .where("first < last").drop("last"))
    copies = written(found.select("id", *same).join(small_side(classes), same).where("id > first").select("id", "first").distinct(), "copies")
    firsts = found.select("id", "keys", "spare").join(small_side(copies.select("id")), "id", "left_anti")

    groups = connected_components(candidates(firsts, scratch))
    scratch.remove("sketches", "shared-parts")
    groups = small_side(groups.union(groups.select("root", "root").distinct()))
    blocks = written(comparison_blocks(sizes.join(groups, "id").distinct(), percent), "blocks")
    sets = docs.join(small_side(blocks), "id").select("id", "root", "block", "blocks", shingle_bytes(F.col("text"), words).alias("set"))
    other = F.explode("blocks").alias("other")
    sets = sets.select("id", "root", "block", "set", other).select(
        "id", "root", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "set")

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id")
        ids = pdf["id"].to_numpy()
        root = least_linked(similar_pairs([np.frombuffer(s, np.uint64) for s in pdf["set"]], percent))
        return pd.DataFrame({"a": ids, "b": ids[root]})[ids > ids[root]]

    links = sets.groupBy("root", "one", "two").applyInPandas(compare, "a long, b long")
    linked = connected_components(links)
    moved = copies.join(linked.withColumnRenamed("id", "first"), "first", "left").select("id", F.coalesce("root", "first").alias("root"))
    roots = linked.union(moved)
    return (sizes.join(roots, "id", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id")))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word sequences."""
    ship_package(spark)
    return similar_groups(read_table(spark, tables_dir, "documents"), words=3, percent=90)
