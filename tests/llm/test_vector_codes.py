from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from epiweek.llm import vector_codes as vc


def plain_codes(rows, parts, entries, rounds):
    """Lloyd's algorithm in plain loops over whole numbers."""
    rows = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows)
    width = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v in rows[:entries]] for p in range(parts)]
    choose = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for _, v in rows:
                members.setdefault(choose(cut(v, p), book)[1], []).append(cut(v, p))
            for i, own in members.items():
                book[i] = [sum(c) // len(own) for c in zip(*own)]
    found = [(i, [choose(cut(v, p), books[p]) for p in range(parts)]) for i, v in rows]
    return sorted((i, "".join(f"{c:02x}" for _, c in f), sum(d for d, _ in f)) for i, f in found), books


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", 0) for i, v in rows], "vec_id long, embedding array<float>, id string, entry int")


def test_equals_plain_loops(spark, rng):
    near = lambda: [rng.choice([-0.5, 0.0, 0.25]) + rng.gauss(0, 0.02) for _ in range(8)]
    sound = [(i, np.float32(near()).tolist()) for i in range(3, 300)]
    sound += [(400 + i, sound[7][1]) for i in range(150)] + [(5, sound[2][1]), (5, sound[2][1])]  # a hot vector, repeated rows
    odd = [(0, None), (1, [0.0] * 7 + [float("nan")]), (2, [float("inf")] + [0.0] * 7), (900, [None] + [0.0] * 7), (901, []), (902, [0.0] * 4)]
    for entries in (16, 256):
        coded, books = vc.compress(vectors(spark, sound + odd), entries=entries)
        want, plain = plain_codes(sound, 4, entries, 4)
        got = coded.select("row.vec_id", "code", "error").collect()
        assert sorted(tuple(r) for r in got) == want
        assert [b.tolist() for b in books] == plain
    by_id = dict(sound)
    for r in got[:20]:
        whole = np.floor(1024 * np.array(by_id[r.vec_id])) + 0.5
        assert round(((1024 * vc.decode(r.code, books) - whole) ** 2).sum()) == r.error


def test_large_components_stay_exact(rng):
    parts = np.array([[rng.randrange(-2 ** 27, 2 ** 27) for _ in range(4)] for _ in range(200)])
    entries = parts[:20] + np.array([1, 0, 0, 0])
    best, error = vc.nearest(parts, entries)
    for x, b, e in zip(parts.tolist(), best.tolist(), error.tolist()):
        assert (e, b) == min((sum((p - q) ** 2 for p, q in zip(x, y)), i) for i, y in enumerate(entries.tolist()))


def test_no_vectors(spark):
    for rows in ([], [(1, None)]):
        coded, _ = vc.compress(vectors(spark, rows))
        assert coded.select(F.col("row.vec_id"), "code", "error").count() == 0
