"""Insert-only loads into the staging history.

The staging history keeps every row ever loaded and never updates one: a
batch row is appended only when its (Disease, Region, Date) key is absent.
Jobs conceptually run one after another, so a key first seen in job A and
again in later job B is appended from A only.  Rather than loop over jobs,
the whole set of pending batches is resolved in one plan:

1. drop batch rows whose key is already in staging (left anti join);
2. among the rest, keep rows of the earliest job holding each key
   (a window over the key, ordered by the job's position).

Both steps partition by the key, so the window reuses the join's shuffle.
All rows of the winning job that share a key land, equal or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiweek.operators.plan_utils import PREFILTER_MAX_PAIRS, bounded_broadcast
from epiweek.schemas import KEY


def staging_keys_for(staging: DataFrame, batch: DataFrame) -> DataFrame:
    """Staging keys restricted to the (Disease, Date) pairs of a batch.

    A weekly batch touches a few years of weeks, while the staging history
    holds all of them: filtering staging map-side against the batch's pairs
    keeps the shuffle proportional to the batch, not the history.
    """
    pairs = batch.select("Disease", "Date").distinct()
    pairs = bounded_broadcast(pairs, PREFILTER_MAX_PAIRS)
    return staging.select(*KEY).join(pairs, ["Disease", "Date"], "left_semi")


def insert_new(batch: DataFrame, staging: DataFrame,
               order_cols: list[str] | None = None) -> DataFrame:
    """Rows of ``batch`` to append to ``staging``.

    ``order_cols`` give each batch row its job's position (ascending); when
    given, a new key is taken from the earliest job that carries it.  The
    earliest position is a window over the key, which finds the rows already
    dealt out and sorted by the anti join.
    """
    existing = staging_keys_for(staging, batch)
    fresh = batch.join(existing, KEY, "left_anti")
    if not order_cols:
        return fresh
    order = F.struct(*[F.col(c) for c in order_cols])
    first = F.min(order).over(Window.partitionBy(*KEY))
    return fresh.withColumn("_first", first).filter(order == F.col("_first")).drop("_first")


def job_positions(rows: DataFrame, by: str = "fetched_at") -> DataFrame:
    """Order of each job: its earliest ``by`` value, ties by job_id.

    One row per job, so it is small next to the rows; it is broadcast behind
    a size check.
    """
    jobs = rows.groupBy("job_id").agg(F.min(by).alias("job_started"))
    return bounded_broadcast(jobs)


def seed_dictionary(seeds: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Seed rows whose disease_code is not in the dictionary yet.

    Existing codes keep their labels; repeated new seed rows are all kept.
    """
    codes = dictionary.select("disease_code").distinct()
    return seeds.join(codes, "disease_code", "left_anti").select("disease_code", "disease_label")


def require_not_null(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected); rejected rows list failing columns."""
    failing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    tagged = df.withColumn("_failing", failing)
    accepted = tagged.filter(F.size("_failing") == 0).drop("_failing")
    rejected = tagged.filter(F.size("_failing") > 0).withColumnRenamed("_failing", "failing_columns")
    return accepted, rejected
