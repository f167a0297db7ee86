"""Run-length compressed index of a collection of short texts.

The rotations of the collection are sorted by their first 72 bytes, and the
bytes before them form its Burrows-Wheeler transform, kept as runs of equal
bytes with the text positions of each run's two ends.  A text streams through
from right to left: while the byte before the current row is the next one of
the text, the match grows; otherwise it moves to the nearest run of that byte,
above or below, whose sampled end has more in common with the text.
"""

from __future__ import annotations

import numpy as np

DEPTH = 64
# No UTF-8 text holds this byte.
SEPARATOR = b"\xff"
# Three ranks among so many rotations fit into one 64-bit sorting key.
MAX_BYTES = 1 << 21
NOWHERE = np.iinfo(np.int64).max


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts end to end, each with a separator after it, their sizes, and
    the positions of the separators."""
    sizes = np.array([len(t) for t in texts])
    return np.frombuffer(SEPARATOR.join([*texts, b""]), np.uint8), sizes, np.cumsum(sizes + 1) - 1


def windows_from(data: np.ndarray) -> np.ndarray:
    """The 64 bytes from every position on, the data taken as a ring."""
    return np.lib.stride_tricks.sliding_window_view(np.resize(data, len(data) + DEPTH), DEPTH)


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct keys."""
    order = np.argsort(keys)
    ranks, ordered = np.empty(len(keys), np.uint64), keys[order]
    ranks[order] = np.cumsum(np.diff(ordered, prepend=ordered[:1]) != 0)
    return ranks


def sort_rotations(data: np.ndarray, match: int) -> tuple[np.ndarray, np.ndarray]:
    """Rotations sorted by 72 bytes, and for each a number that stands for its
    first ``match`` bytes (48 to 72)."""
    keys = data.astype(np.uint64)
    for size in (1, 2, 4):
        keys = (keys << np.uint64(8 * size)) | np.roll(keys, -size)

    def three(ranks, second, third):
        scale = ranks.max() + np.uint64(1)
        return (ranks * scale + np.roll(ranks, -second)) * scale + np.roll(ranks, -third)

    ranks = dense_ranks(three(dense_ranks(keys), 8, 16))
    return np.argsort(three(ranks, 24, 48)), three(ranks, 24, match - 24)


class RunIndex:
    """Index of ``texts``, where text i belongs to document ``ids[i]``; finds
    strings of ``match`` bytes (48 to 64).  The texts and one separator for
    each hold MAX_BYTES at most."""

    def __init__(self, texts: list[bytes], ids: np.ndarray, match: int):
        data, sizes, _ = join_texts(texts)
        if len(data) > MAX_BYTES:
            raise ValueError(f"{len(data)} bytes are too many for one index")
        rows, strings = sort_rotations(data, match)
        self.match, self.windows = match, windows_from(data)
        before = data[rows - 1]
        changes = np.r_[True, before[1:] != before[:-1]]
        first, self.run_of = np.flatnonzero(changes), np.cumsum(changes, dtype=np.int32) - 1
        self.start = np.r_[first, len(data)]
        self.byte = before[first]
        self.first_at, self.last_at = rows[first], rows[self.start[1:] - 1]
        # Runs by byte: the rows that their bytes lead to follow each other.
        self.by_byte = np.argsort(self.byte, kind="stable")
        self.places = self.byte[self.by_byte].astype(np.int64) * len(first) + self.by_byte
        lengths = np.diff(self.start)[self.by_byte]
        # How far a row of the run is from the row that its byte leads to.
        self.shift = np.empty(len(first), np.int32)
        self.shift[self.by_byte] = np.cumsum(lengths) - lengths - self.start[self.by_byte]
        # Rows that begin with the same string, and its earliest document.
        strings = strings[rows]
        changes = np.r_[True, strings[1:] != strings[:-1]]
        self.group_of = np.cumsum(changes, dtype=np.int32) - 1
        self.earliest = np.minimum.reduceat(np.repeat(ids, sizes + 1)[rows], np.flatnonzero(changes))

    def _nearest(self, byte, run, ahead, length):
        """Run, row and remaining match after moving to a run of ``byte``;
        ``ahead`` is the text behind that byte."""
        place = np.searchsorted(self.places, byte.astype(np.int64) * len(self.byte) + run)
        above = self.by_byte[np.maximum(place - 1, 0)]
        below = self.by_byte[np.minimum(place, len(self.byte) - 1)]

        def common(runs, at):
            differ = ahead != self.windows[at]
            shared = np.where(differ.any(1), differ.argmax(1), DEPTH)
            return np.where(self.byte[runs] == byte, np.minimum(shared, length), -1)

        up, down = common(above, self.last_at[above]), common(below, self.first_at[below])
        use = up >= down
        return np.where(use, above, below), np.where(use, self.start[above + 1] - 1, self.start[below]), np.maximum(up, down)

    def stream(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For every byte of the joined texts the length of the longest match
        from there on (64 at most), and the earliest document that has the
        string of ``match`` bytes from there, or NOWHERE."""
        data, sizes, ends = join_texts(texts)
        ahead = windows_from(data)
        lengths, rows = np.zeros(len(data), np.uint8), np.zeros(len(data), np.int32)
        order = np.argsort(-sizes, kind="stable")
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
        ends = ends[order]
        row, length = np.zeros(len(texts), np.int32), np.zeros(len(texts), np.uint8)
        for step, n in enumerate(active.tolist(), 1):
            at, row, length = ends[:n] - step, row[:n], length[:n]
            byte = data[at]
            run = self.run_of[row]
            lost = np.flatnonzero(self.byte[run] != byte)
            run[lost], row[lost], length[lost] = self._nearest(byte[lost], run[lost], ahead[at[lost] + 1], length[lost])
            row += self.shift[run]
            length = np.minimum(length + 1, DEPTH)
            lengths[at], rows[at] = length, row
        return lengths, np.where(lengths >= self.match, self.earliest[self.group_of[rows]], NOWHERE)
