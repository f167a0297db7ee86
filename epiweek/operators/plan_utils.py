"""Small plan helpers: size-checked broadcast, spreading rows over the
cores, and filters that stay where the rows are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension may have and still be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000
# Most (Disease, Date) pairs a batch may touch before the staging side is no
# longer pre-filtered with a broadcast semi join.
PREFILTER_MAX_PAIRS = 5_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    The count runs once on the (small, usually just written) side; beyond the
    bound the plan falls back to a shuffle join chosen by Catalyst and AQE.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_rows(rows: DataFrame) -> DataFrame:
    """Give every core rows to work on.

    A folder of many files already reads as many partitions; a few large
    Parquet files with one row group each read as a few partitions, which
    would leave most cores idle during heavy per-row work (decoding report
    bodies, parsing pages).  In that case the rows are spread round-robin.
    """
    if rows.isStreaming:
        return rows
    want = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < want:
        return rows.repartition(want)
    return rows


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, evaluated where the rows are.

    A plain filter on columns derived from heavy per-row work may be pushed
    by the optimizer below ``spread_rows``, back onto the few scan tasks;
    expressing it as the explode of a one-element array keeps the work on
    every core.
    """
    flag = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.select("*", flag.alias("_keep")).drop("_keep")
