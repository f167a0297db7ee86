"""A training mix that takes its sources in given proportions.

Every source gets a target number of words.  Where that is more than it has,
all its documents are taken whole as often as they fit, and a sample fills the
rest.  Documents are sampled in Pareto order: random odds divided by the odds
of inclusion, smallest first, until the words of the sample are complete.
That makes the sample's size fixed although chances differ between sources
and, if wished, between documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiweek.llm.common import small_side, written
from epiweek.session import ship_package
from epiweek.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Pareto ranks are cut into ranges until the one in which a sample ends holds
# at most so many documents of its source.
EDGE_DOCS = 10_000
RANK_BITS, STEP_BITS = 52, 13
# Exchanges that bring the words of a sample nearer to their target.
EXCHANGES = 100


def source_targets(sources: DataFrame, max_copies: int) -> DataFrame:
    """Adds ``target`` to rows (source_size, weight), one for each source.

    The targets add up to all words and follow the weights, except where a
    source would be taken more than ``max_copies`` times; the others share
    what it leaves.  Sources are few: one task compares them."""
    limit = F.col("source_size") * max_copies
    # In order of the limit for each unit of weight, the sources at their limit
    # come first, and the share of the others is the greatest that any start gives.
    order = Window.orderBy(limit / F.col("weight"), "number")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shares = sources.withColumn("share", left / weights)
    share = F.max("share").over(everything)
    return shares.withColumn("target", F.least(limit.cast("double"), F.col("weight") * share)).drop("share")


def pareto_rank(key: Column, chance: Column, seed: int) -> Column:
    """Random odds over odds of inclusion as a whole number: the quotient q is
    kept as q / (1 + q), which orders alike, in RANK_BITS bits."""
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 12) + 0.5) / float(1 << 52)
    here, there = random * (1 - chance), (1 - random) * chance
    return F.least(F.floor(here / (here + there) * float(1 << RANK_BITS)), F.lit((1 << RANK_BITS) - 1))


def sample_ends(ranked: DataFrame, wanted: DataFrame) -> DataFrame:
    """(number, low, high, left) for each source: documents with ranks below
    ``low`` are in the sample, and those in [low, high) have to give ``left``
    more words.

    ``ranked`` has number, rank and size; ``wanted`` number, left and docs."""
    ends = wanted.select("number", F.lit(0).cast("long").alias("low"), F.lit(1 << RANK_BITS).alias("high"), "left", "docs")
    for bits in range(RANK_BITS - STEP_BITS, -1, -STEP_BITS):
        if not ends.where(F.col("docs") > EDGE_DOCS).limit(1).count():
            break
        inside = ranked.join(F.broadcast(ends), "number").where("docs > %d AND rank >= low AND rank < high" % EDGE_DOCS)
        part = F.shiftright(F.col("rank") - F.col("low"), bits)
        sums = inside.groupBy("number", "low", "left", part.alias("part")).agg(F.sum("size").alias("size"), F.count("*").alias("docs"))
        order = Window.partitionBy("number").orderBy("part")
        before = F.sum("size").over(order) - F.col("size")
        sums = sums.withColumn("before", before).where("before <= left")
        last = sums.groupBy("number", "low", "left").agg(F.max(F.struct("part", "before", "docs")).alias("end"))
        low = F.col("low") + F.shiftleft("end.part", bits)
        finer = last.select("number", low.alias("low"), (low + (1 << bits)).alias("high"),
                            (F.col("left") - F.col("end.before")).alias("left"), "end.docs")
        ends = written(ends.where(F.col("docs") <= EDGE_DOCS).unionByName(finer), "sample-ends")
    return ends


def complete_sample(edge: pd.DataFrame) -> pd.DataFrame:
    """Ranks (number, rank) that complete the sample of one source.

    They are taken in order up to the one that no longer fits.  Then documents
    in the sample are exchanged for others, or for none, as long as that
    brings its words nearer to the wanted number."""
    edge = edge.sort_values("rank")
    sizes = edge["size"].to_numpy()
    taken = np.cumsum(sizes) <= edge["left"].iloc[0]
    gap = int(edge["left"].iloc[0]) - int(sizes[taken].sum())
    for _ in range(EXCHANGES):
        # The last place stands for no document.
        inside, outside = np.r_[np.flatnonzero(taken), -1], np.r_[np.flatnonzero(~taken), -1]
        given, offered = np.r_[sizes, 0][inside], np.r_[sizes, 0][outside]
        order = np.argsort(offered, kind="stable")
        at = np.searchsorted(offered[order], given + gap)
        choice = np.stack([order[np.maximum(at - 1, 0)], order[np.minimum(at, len(order) - 1)]])
        rest = np.abs(gap + given - offered[choice])
        side, i = np.unravel_index(rest.argmin(), rest.shape)
        if rest[side, i] >= abs(gap):
            break
        gap += int(given[i] - offered[choice[side, i]])
        for place, state in ((inside[i], False), (outside[choice[side, i]], True)):
            if place >= 0:
                taken[place] = state
    return edge.loc[taken, ["number", "rank"]]


def mix_sources(docs: DataFrame, weight: Column, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
                preference: Column | None = None, max_copies: int = 3, seed: int = 1) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (of its source) and
    ``copies``, how often the mix takes the document.

    ``weight`` is an expression over ``source`` and ``number``, the rank of
    the source by name, null last, from 1.  ``preference`` makes documents of
    a source more or less likely; copies beyond the certain ones follow it.
    A null size counts as 0.  Rows that repeat an id within a source are taken
    equally often.  Columns of ``docs`` with the names of the new ones are
    replaced.  The table is read several times: store sizes before.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("string").alias("id"), F.col(source_col).alias("source"),
                       F.coalesce(size_col, F.lit(0)).cast("long").alias("size"),
                       (F.lit(1.0) if preference is None else preference.cast("double")).alias("preference"))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"),
                                         F.try_divide(F.sum(F.col("size") * F.col("preference")), F.sum("size").cast("double")).alias("usual"))
    sources = sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    sources = source_targets(sources.withColumn("weight", weight.cast("double")), max_copies)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = sources.withColumn("whole", whole).withColumn("left", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
    sources = small_side(written(sources.withColumnRenamed("source", "name"), "sources"))

    chance = F.try_divide(F.col("left") * F.col("preference"), F.col("source_size") * F.col("usual"))
    chance = F.least(F.greatest(F.coalesce(chance, F.lit(0.0)), F.lit(1e-9)), F.lit(1 - 1e-9))
    ranked = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn("rank", pareto_rank(F.col("id"), chance, seed))
    ranks = ranked.select("number", "rank", "size")
    ends = small_side(sample_ends(ranks, sources.select("number", "left", "docs")))
    edge = ranks.join(ends, "number").where("rank >= low AND rank < high AND left > 0")
    edge = edge.groupBy("number", "rank", "left").agg(F.sum("size").alias("size"))
    last = written(edge.groupBy("number").applyInPandas(complete_sample, "number int, rank long"), "sample")
    last = small_side(last.withColumn("last", F.lit(1)))
    copies = F.col("whole") + (F.col("rank") < F.col("low")).cast("int") + F.coalesce("last", F.lit(0))
    mixed = ranked.join(ends.select("number", "low"), "number").join(last, ["number", "rank"], "left")
    mixed = mixed.select("row", "source_size", "target", copies.cast("int").alias("copies"))
    new = ["source_size", "target", "copies"]
    return mixed.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in new], *new)


def repeated(mix: DataFrame) -> DataFrame:
    """The rows of a mix, each as often as its ``copies`` say."""
    return mix.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each, with the weights 1, 2
    and 3 for the sources in turn."""
    ship_package(spark)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs = written(read_table(spark, tables_dir, "documents").select("doc_id", "source", size.alias("size")), "sizes")
    mix = mix_sources(docs, (F.col("number") - 1) % 3 + 1)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
