from __future__ import annotations

import re

from epiweek.llm.line_rules import examine, judge_documents


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(bool(x.strip(" \t\r\x0b\x0c")) and x in lines[:i] for i, x in enumerate(lines)), len(inside))


def test_counts_equal_plain_counting(rng):
    for _ in range(400):
        text = "".join(rng.choice("ab é#|\n \t ") for _ in range(rng.randint(0, 120)))
        assert examine(text.encode())[:5] == brute_force(text)


def test_boilerplate_depletes_documents(spark, documents):
    line = " ".join(f"menu{i}" for i in range(30))
    own = lambda i: " ".join(f"own{i}x{j}" for j in range(25))
    rows = [(i, f"{line}\ntail {i}") for i in range(8)] + [(100 + i, own(i) + "\n" + line.upper()) for i in range(3)]
    rows += [(200 + i, own(99)) for i in range(9)] + [(300, None), (301, ""), (302, "few words")]
    judged = {r.doc_id: r for r in judge_documents(documents(rows), max_texts_per_line=5).collect()}
    assert len(judged) == len(rows)
    assert not any(judged[i].kept for i in range(8))
    assert all(judged[i].kept and judged[i].boilerplate_words == 30 for i in range(100, 103))
    assert all(judged[200 + i].kept for i in range(9))  # copies of one text count once
    assert all(judged[i].base_failed and not judged[i].kept for i in (300, 301, 302))
    elsewhere = documents(rows[:8]).unionByName(documents(rows[8:11], source=None))
    kept = judge_documents(elsewhere, max_texts_per_line=8).where("kept").count()
    assert kept == 11
    assert judge_documents(documents([])).count() == 0


def test_boilerplate_is_cut_out_of_the_text(spark, documents):
    own = lambda i, n: " ".join(f"own{i}x{j}" for j in range(n))
    rows = [(i, f"Home | About  us é\n\n{own(i, 25)}\nhome | about us é\n end") for i in range(6)]
    rows += [(10, "home | About us é\n" + own(10, 17)), (11, own(11, 30) + "\n"), (12, None)]
    judged = {r.doc_id: r for r in judge_documents(documents(rows), max_texts_per_line=6).collect()}
    assert all(judged[i].text == f"\n{own(i, 25)}\n end" and judged[i].boilerplate_words == 10 for i in range(6))
    assert all(judged[i].kept for i in range(6))
    # 22 words, of which 17 are left: too few, though most of the text is its own.
    assert judged[10].text == own(10, 17) and not judged[10].base_failed and not judged[10].kept
    assert judged[11].text == rows[7][1] and judged[11].kept and judged[12].text is None
