from __future__ import annotations

import re

from pyspark.sql import functions as F

from epiweek.llm import decontamination
from epiweek.llm.decontamination import ItemAutomaton, find_contamination

WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(bytes(b + 32 if 65 <= b <= 90 else b for b in text))


def brute_force(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        n = min(window, len(own))
        windows = {tuple(own[j:j + n]) for j in range(len(own) - n + 1)} if n else set()
        for j in range(len(words) - n + 1):
            if tuple(words[j:j + n]) in windows:
                hit.update(range(j, j + n))
                found.add(item)
    return sorted(hit), found


def test_automaton_equals_comparing_all_windows(rng):
    for _ in range(1500):
        items = [(i, " ".join(rng.choice("abc") for _ in range(rng.randint(0, 9))).encode()) for i in range(4)]
        text = " ".join(rng.choice("abcD") for _ in range(rng.randint(0, 30))).encode()
        positions, found = ItemAutomaton(items, 4).match(words_of(text))
        assert (positions.tolist(), found) == brute_force(text, items, 4)


def test_texts(spark, documents, monkeypatch):
    passage = " ".join(f"word{i}" for i in range(20))
    bench = spark.createDataFrame([(1, passage), (2, "Two words"), (3, None), (4, ""), (1, passage)], "item_id long, text string")
    texts = ["A start, " + passage.upper() + ". The end", None, "", "nothing here", "say two, WORDS!", "x " * 2000 + passage]
    docs = documents(list(enumerate(texts)))

    def result():
        return [r.found for r in find_contamination(docs, bench).orderBy("doc.doc_id").collect()]

    rows = result()
    assert [r.n_hit for r in rows] == [20, 0, 0, 0, 2, 20]
    assert [r["items"] for r in rows] == [["1"], [], [], [], ["2"], ["1"]]
    assert [r.contaminated for r in rows] == [True, False, False, False, True, False]
    assert rows[0].kept == "A start, . The end"
    assert rows[1].kept is None and rows[3].kept == "nothing here"
    monkeypatch.setattr(decontamination, "WORDS_PER_AUTOMATON", 1)
    assert result() == rows
    # Passages of several items in one text, which is there twice.
    docs = documents([(1, f"{passage} and two words"), (2, f"{passage} and two words"), (2, None)])
    rows = result()
    assert [(r.n_hit, r["items"]) for r in rows if r.n_words] == [(22, ["1", "2"])] * 2 and len(rows) == 3


def test_without_items_nothing_is_found(spark, documents):
    bench = spark.createDataFrame([], "item_id long, text string")
    docs = documents([(1, "some text"), (2, None)]).withColumn("found", F.lit(7))
    rows = find_contamination(docs, bench).orderBy("doc.doc_id").collect()
    assert [(r.doc.found, r.found.n_words, r.found.n_hit, r.found.kept) for r in rows] == [(7, 2, 0, "some text"), (7, 0, 0, None)]
