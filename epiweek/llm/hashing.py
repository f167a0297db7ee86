"""Hashes of words and word sequences of many texts at once, equal in every
worker."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_IS_SPACE = np.array([chr(b) in " \t\n\r\x0b\x0c" for b in range(256)])
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(steps)
    return known[:n]


def forget_powers() -> None:
    """Let the powers go that long texts have left behind."""
    _POWERS.clear()


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts end to end (A-Z in lower case, cut at
    ASCII white space), and the number of words of each text."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]).lower(), np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum((data + np.uint64(1)) * powers(BASE, len(data)))
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * powers(INVERSE, len(data))[starts])
    limits = np.cumsum([1 + len(t) for t in texts])
    return hashes, np.diff(np.searchsorted(starts, limits), prepend=0)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``size`` words.
    A text of fewer words is one run; one without words has none."""
    hashes, counts = word_hashes(texts)
    n = len(hashes)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs[:n - k] += hashes[k:] * np.uint64(2 * k + 3) ** np.uint64(5)
    runs = mix(runs)
    out, start = [], 0
    for count in counts.tolist():
        if count >= size:
            out.append(np.unique(runs[start:start + count - size + 1]))
        else:
            own = hashes[start:start + count]
            out.append(mix(np.array([int((own * powers(BASE, 8)[1:1 + count]).sum()) + count], np.uint64))[:count])
        start += count
    return out
