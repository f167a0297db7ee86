from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from epiweek.llm import source_mixing as sm


def plain_targets(sizes, weights, most=3):
    """Share words by weight; what a source cannot take goes to the others."""
    target, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    left = float(sum(sizes.values()))
    while left > 1e-6 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            target[s] += left * weights[s] / total
        over = {s for s in open_ if target[s] >= most * sizes[s]}
        left = sum(target[s] - most * sizes[s] for s in over)
        target.update((s, float(most * sizes[s])) for s in over)
        open_ -= over
    return target


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 9) for r in rows], "doc_id long, source string, size long, id string, copies int")


@pytest.mark.parametrize("edge", [5, 10_000])
def test_sources_come_near_their_targets(spark, rng, monkeypatch, edge):
    monkeypatch.setattr(sm, "EDGE_DOCS", edge)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", "d", None, "é", "z"]), rng.choice([1, 5, 60, 900])) for i in range(3000)]
    rows += [(9000, "tiny", 7), (9001, "none", 0), (9002, "none", None), (9003, "a", 40_000 if edge > 5 else 900)]
    mix = sm.mix_sources(table(spark, rows), (F.col("number") - 1) % 3 + 1).collect()
    assert sorted(r.doc_id for r in mix) == sorted(r[0] for r in rows)
    sizes, taken = collections.Counter(), collections.Counter()
    for r in mix:
        sizes[r.source] += r.size or 0
        taken[r.source] += (r.size or 0) * r.copies
        assert 0 <= r.copies <= 3
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    target = plain_targets(sizes, {s: 1 + i % 3 for i, s in enumerate(order)})
    for r in mix:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source]
    for s in sizes:
        assert abs(taken[s] - target[s]) <= (1 if edge > 5 else 450), s  # at the end of a sample, half a document


def test_chances_follow_the_preference(spark):
    rows = [(i, "a" if i % 3 else "b", 10) for i in range(6000)]
    mix = sm.mix_sources(table(spark, rows), F.when(F.col("source") == "a", 1).otherwise(3),
                         preference=F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0))
    share = {(r.source, r.even): r.copies for r in mix.groupBy("source", (F.col("doc_id") % 2 == 0).alias("even")).agg(F.avg("copies").alias("copies")).collect()}
    assert 2 < share["a", True] / share["a", False] < 4  # 1500 words of 40000: chances of 0.56 and 0.19
    assert mix.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] == 60_000


def test_reruns_and_repeated_rows_agree(spark):
    rows = [(i % 50, "a" if i % 50 < 30 else "b", 1 + i % 50) for i in range(200)]
    runs = [sorted((r.doc_id, r.copies) for r in sm.mix_sources(table(spark, rows).repartition(n), F.lit(1)).collect()) for n in (2, 5)]
    assert runs[0] == runs[1] and len(runs[0]) == 200
    assert len(set(runs[0])) == 50
    assert sm.repeated(sm.mix_sources(table(spark, rows), F.lit(1))).count() == sum(c for _, c in runs[0])


def test_no_documents(spark):
    assert sm.mix_sources(table(spark, []), F.lit(1)).count() == 0
    assert {r.copies for r in sm.mix_sources(table(spark, [(1, None, 0)]), F.lit(1)).collect()} == {0}
