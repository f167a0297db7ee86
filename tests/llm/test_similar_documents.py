from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from epiweek.llm import similar_documents as sd
from epiweek.llm.common import Scratch
from epiweek.llm.components import connected_components
from epiweek.llm.hashing import shingle_sets


def plain_set(text, k):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute_force(rows, k, percent):
    sets = {i: plain_set(t, k) for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        before = dict(root)
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return {i: (len(sets[i]), root[i]) for i in sets}


def changed(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_shingles(rng):
    texts = ["".join(rng.choice("aB é\n\t") for _ in range(rng.randint(0, 40))) for _ in range(300)]
    for k in (1, 3, 5):
        got = shingle_sets([t.encode() for t in texts], k)
        assert [len(s) for s in got] == [len(plain_set(t, k)) for t in texts]


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_key(rng, percent):
    for _ in range(1500):
        n = rng.choice([rng.randint(4, 40), rng.randint(40, 900)])
        union = [f"w{rng.random()}" for _ in range(n)]
        differ = n * (100 - percent) // 100
        cut = rng.randint(0, differ)
        a, b = union[cut:], union[:cut] + union[differ:]
        first, second = (sd.sketch(shingle_sets([" ".join(x).encode()], 1)[0], percent) for x in (a, b))
        # Every document may leave out its greatest keys: an order that both share.
        left = [{k for keys, spare in zip(s[3], s[4], strict=True) for k in sorted(keys.tolist())[:len(keys) - spare]} for s in (first, second)]
        assert differ == 0 or left[0] & left[1]


def test_groups_equal_comparing_all_pairs(spark, documents, rng, monkeypatch):
    monkeypatch.setattr(sd, "BLOCK_DOCS", 7)
    rows = [(i, None if i == 0 else "" if i == 1 else " \n") for i in range(3)]
    for size in (1, 2, 3, 12, 30, 30, 150):
        words = [f"base{size}x{j}" for j in range(size)]
        rows += [(len(rows) + k, changed(rng, words, rng.randint(0, max(1, size // 12)))) for k in range(22)]
    rows += [(1000 + i, t) for i, t in rows[3:60:4]] + [(2000, "LONG text " * 3000), (2001, "long TEXT " * 3001)]
    # Each text is a little longer than the one before, so links cross many sizes.
    rows += [(3000 + i, " ".join(f"grow{j}" for j in range(60 + 6 * i))) for i in range(40)]
    found = sd.similar_groups(documents(rows), words=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 3, 90)


def test_a_common_passage_brings_no_texts_together(spark, documents, rng):
    passage = " ".join(f"common{i}" for i in range(40))
    text = lambda: " ".join(f"w{rng.random()}" for _ in range(rng.randint(50, 60)))
    rows = [(i, f"{text()} {passage} {text()}") for i in range(2000)]
    rows += [(3000 + i, rows[i][1] + " end") for i in range(0, 60, 2)]
    docs = documents(rows).select(F.col("doc_id").alias("id"), sd.sketches(F.col("text"), 5, 80).alias("s")).select("id", "s.*")
    groups = connected_components(sd.candidates(docs, Scratch(spark, "test")))
    sizes = [r["count"] for r in groups.groupBy("root").count().collect()]
    assert len(sizes) >= 30 and sum(sizes) < 100  # of 2030 texts
    found = {r.doc_id: r.component_id for r in sd.similar_groups(documents(rows)).collect()}
    assert found == {i: i for i, _ in rows[:2000]} | {3000 + i: i for i in range(0, 60, 2)}


def test_repeated_rows_are_returned_as_often(spark, documents, rng):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, text), (2, text), (3, text + " end"), (3, text + " end"), (4, None), (4, None)]
    found = sorted((r.doc_id, r.component_id) for r in sd.similar_groups(documents(rows)).collect())
    assert found == [(1, 1), (1, 1), (2, 1), (2, 1), (3, 1), (3, 1), (4, 4), (4, 4)]


def test_no_documents(spark, documents):
    assert sd.similar_groups(documents([])).count() == 0


def test_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(60, 50), (50, 60), (70, 70)], "a long, b long")
    roots = {r.id: r.root for r in connected_components(edges).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {60: 50}
