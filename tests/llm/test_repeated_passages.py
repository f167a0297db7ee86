from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epiweek.llm.repeated_passages import MATCH, find_repeats, keep_characters, repeated_parts, without_spans


def brute_force(rows):
    """Spans of each text covered by windows of texts with a smaller id."""
    seen, out = {}, {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        windows = [data[k:k + MATCH] for k in range(len(data) - MATCH + 1)]
        covered = {j for k, w in enumerate(windows) if w in seen for j in range(k, k + MATCH)}
        seen |= dict.fromkeys(windows)
        spans = []
        for j in sorted(covered):
            if spans and spans[-1][1] == j:
                spans[-1][1] = j + 1
            else:
                spans.append([j, j + 1])
        if spans:
            out[i] = [tuple(s) for s in spans]
    return out


def test_spans_equal_comparing_all_windows(spark, documents, rng):
    passages = ["".join(rng.choice("abcdé f") for _ in range(n)) for n in (44, 49, 50, 51, 80, 300)] + ["=" * 120, "ab" * 70]
    rows = [(0, None), (1, ""), (2, "short")]
    for i in range(3, 90):
        parts = []
        for _ in range(rng.randint(1, 5)):
            parts.append("".join(rng.choice("abcdé f") for _ in range(rng.randint(0, 40))))
            passage = rng.choice(passages)
            parts.append(passage[rng.choice([0, 0, 3]):])
        rows.append((i, "".join(parts)))
    rows += [(200 + k, t) for k, t in enumerate([rows[5][1]] * 4 + ["short"])] + [(300, "x" * 60_000), (301, "x" * 55)]
    found = {r.id: [(s.a, s.b) for s in r.spans] for r in find_repeats(documents(rows)).collect()}
    assert found == brute_force(rows)


@pytest.mark.parametrize("rows_a_batch", [1, 3, 100])
def test_a_key_may_span_batches(rng, rows_a_batch):
    passages = ["".join(rng.choice("abcd") for _ in range(80)) for _ in range(2)]  # keys have no string in common
    texts = [(i, passages[i > 1][rng.randint(0, 20):rng.randint(60, 80)] + rng.choice("xy") * rng.randint(0, 9)) for i in range(12)]
    rows = [{"key": key, "id": i, "start": 0, "piece": text.encode()} for key, part in enumerate((texts[:2], texts[2:])) for i, text in part]
    batches = [pa.RecordBatch.from_pylist(rows[k:k + rows_a_batch]) for k in range(0, 12, rows_a_batch)]
    covered = {}
    for part in (r for batch in repeated_parts(iter(batches)) for r in batch.to_pylist()):
        covered.setdefault(part["id"], set()).update(range(part["a"], part["b"]))
    expected = brute_force(texts[:2]) | brute_force(texts[2:])
    assert covered == {i: {j for a, b in spans for j in range(a, b)} for i, spans in expected.items()}


def test_repeated_rows_count_once(spark, documents):
    text = "".join(chr(97 + i * i % 26) for i in range(90))
    rows = [(1, text), (1, text), (2, text), (2, text), (3, "x" + text), (3, "x" + text)]
    found = sorted((r.id, [tuple(s) for s in r.spans]) for r in find_repeats(documents(rows)).collect())
    assert found == [(2, [(0, 90)]), (3, [(1, 91)])]


def test_cut_characters_go_whole(spark):
    df = spark.createDataFrame([("a\ufffdé\U0001f600b", [(5, 9)]), ("éé", [(1, 3)]), ("", [])], "text string, spans array<struct<a: long, b: long>>")
    assert [r[0] for r in df.select(keep_characters(F.col("text"), F.col("spans"))).collect()] == ["a\ufffdb", "", ""]


def test_no_documents(documents):
    assert find_repeats(documents([])).count() == 0


def test_rest():
    assert without_spans(b"0123456789", [{"a": 0, "b": 2}, {"a": 5, "b": 6}]) == b"2346789"
    assert without_spans(b"01", []) == b"01"
