"""The run-length index against a search of every string in every text."""

import numpy as np
import pytest

from epiweek.llm.run_index import NOWHERE, RunIndex


def longest(text, texts):
    return next((n for n in range(min(64, len(text)), 0, -1) if any(text[:n] in t for t in texts)), 0)


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_matching_statistics_and_earliest_documents(letters):
    draw = np.random.default_rng(letters)
    parts = [bytes(draw.integers(97, 97 + letters, n, np.uint8)) for n in (1, 7, 30, 45, 70)]
    texts = [b"".join(parts[i] for i in draw.integers(0, 5, 3)) for _ in range(12)]
    others = [b"".join(parts[i] for i in draw.integers(0, 5, 4)) + b"z" + parts[3] for _ in range(8)] + [b"", b"z"]
    ids = draw.permutation(12)
    index = RunIndex(texts, ids, 50)
    for stream in (texts, others):
        lengths, earliest = index.stream(stream)
        at = 0
        for text in stream:
            for i in range(len(text)):
                assert lengths[at + i] == longest(text[i:], texts)
                holders = [d for d, t in zip(ids, texts, strict=True) if len(text) - i >= 50 and text[i:i + 50] in t]
                assert earliest[at + i] == min(holders, default=NOWHERE)
            at += len(text) + 1
