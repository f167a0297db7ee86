"""Evaluate web captures against dated block lists.

A list changes over time: hosts are added and removed.  Each dated entry
holds until the next one for the same list and host, which makes it a
validity interval.  A capture is judged by the entries that were in force
when it was fetched, for its host and all parent domains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiweek.llm.common import small_side

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)"


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without a final dot; null if it has none."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, HOST, 1)), r"\.+$", "")
    return F.when(host != "", host)


def parent_domains(host: Column) -> Column:
    """The host itself and every domain above it, e.g. a.b.c, b.c and c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list, host, valid_from, valid_to) of all spans in which a host is on
    a list; ``valid_to`` is null while it still is.

    ``entries`` has list, host, action ('add' or 'remove') and listed_at.
    Rows with a null among these are left out; of an addition and a removal
    at the same moment the removal counts.
    """
    changes = (entries.select("list", F.lower("host").alias("host"), "listed_at", F.col("action") == "remove")
               .toDF("list", "host", "listed_at", "gone").dropna()
               .groupBy("list", "host", "listed_at").agg(F.max("gone").alias("gone")))
    order = Window.partitionBy("list", "host").orderBy("listed_at")
    return (changes.withColumn("valid_to", F.lead("listed_at").over(order)).where(~F.col("gone"))
            .select("list", "host", F.col("listed_at").alias("valid_from"), "valid_to"))


def evaluate_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id") -> DataFrame:
    """For every capture the lists that named its host, or a domain above
    it, at the moment of fetching.

    ``captures`` has an id, url and fetched_at.  Returns the id, host,
    fetched_at, lists (sorted) and blocked.  A capture without a host or time
    is on no list.  A repeated id gets the lists of all its rows.
    """
    rows = captures.select(F.col(id_col).alias("id"), host_of(F.col("url")).alias("host"), "fetched_at")
    named = rows.dropna().select("id", "fetched_at", F.explode(parent_domains(F.col("host"))).alias("host"))
    spans = small_side(validity_intervals(entries))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = named.join(spans, "host").where(active).groupBy("id").agg(F.sort_array(F.collect_set("list")).alias("lists"))
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return (rows.join(found, "id", "left")
            .select(F.col("id").alias(id_col), "host", "fetched_at", lists.alias("lists"), (F.size(lists) > 0).alias("blocked")))
