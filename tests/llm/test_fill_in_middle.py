from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from epiweek.llm import fill_in_middle as fim


def plain_transform(key, text, percent=90, suffix_first=20):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or re.search("<[PSM]>", text) or three % 100 >= percent:
        return n, "plain", None, None, text
    low, high = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if four % 100 < suffix_first:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_slicing(spark, documents, rng):
    texts = ["".join(rng.choice("ab <>PSMé\n\U0001f600\x00") for _ in range(rng.choice([1, 3, 40, 70, 2000]))) for _ in range(300)]
    rows = list(enumerate([None, "", "a", "<", "x<M>y", "<<S", "long é " * 200_000, *texts])) + [(5, "again"), (5, "again")]
    out = fim.fill_in_middle(documents(rows)).withColumn("restored", fim.restore_text(F.col("output"), F.col("form"))).collect()
    got = sorted((r.doc_id, r.n, r.form, r.prefix_chars or 0, r.middle_chars or 0, r.output) for r in out)
    want = sorted((i, n, form, low or 0, size or 0, o) for i, t in rows for n, form, low, size, o in [plain_transform(i, t)])
    assert got == want
    assert sorted((r.doc_id, r.restored) for r in out) == sorted((i, t or "") for i, t in rows)
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    assert all((r.prefix_chars is None) == (r.form == "plain") for r in out)


def test_cuts_between_words_and_lines(spark, documents):
    rows = [(i, f"  one two\n\nthree  {i} \nfour") for i in range(40)] + [(50, " "), (51, None)]
    for unit, inner in ((fim.WORDS, r"\s$"), (fim.LINES, r"\n$")):
        out = fim.fill_in_middle(documents(rows), unit_start=unit, percent=100, suffix_first_percent=0).where("doc_id < 50").collect()
        for r in out:
            prefix, suffix, middle = re.fullmatch("(?s)<P>(.*)<S>(.*)<M>(.*)", r.output).groups()
            assert prefix + middle + suffix == rows[r.doc_id][1]
            assert not prefix or re.search(inner, prefix) or prefix == rows[r.doc_id][1]
        assert {r.n for r in out} == {6 if unit == fim.WORDS else 4}  # white space before the first word is a unit


def test_skip_list_finds_every_rank(rng):
    import numpy as np

    for n in (0, 1, 31, 32, 33, 1024, 1025, 40_000):
        sizes = np.array([rng.randint(0, 9) for _ in range(n)], np.int64)
        units, before = fim.SkipList(sizes), np.r_[0, np.cumsum(sizes)]
        for rank in {0, n, *(rng.randint(0, n) for _ in range(50))}:
            assert units.code_points_before(rank) == before[rank]


def test_no_documents(spark, documents):
    assert fim.fill_in_middle(documents([])).count() == 0
