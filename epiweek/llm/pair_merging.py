"""Byte-pair merging of many sequences at once in flat numpy arrays.

All sequences lie end to end in one symbol array.  Each round finds the
lowest pair rank of every sequence with a segmented minimum, merges the
leftmost pairs of that rank in all sequences together, compacts the arrays,
and retires sequences without a pair.  The result equals merging one pair at
a time: where a merge creates a pair that would have to go first, the later
merges of that sequence wait for the next round.
"""

from __future__ import annotations

import numpy as np

_NONE = np.int64(1) << 62
_LOW = np.int64((1 << 32) - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """Hash table from a pair of symbols to its rank and merged symbol."""

    def __init__(self, left, right, rank, merged, n_symbols: int):
        self.n_symbols = np.int64(n_symbols)
        keys = np.asarray(left, np.int64) * self.n_symbols + np.asarray(right, np.int64)
        values = (np.asarray(rank, np.int64) << 32) | np.asarray(merged, np.int64)
        bits = max(4, int(4 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, _NONE, np.int64)
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == -1)
            _, first = np.unique(slots[free], return_index=True)
            put = free[first]
            self.keys[slots[put]], self.values[slots[put]] = keys[put], values[put]
            rest = np.ones(len(keys), bool)
            rest[put] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) & self.mask

    def _slots(self, keys):
        return ((keys.view(np.uint64) * _MIX) >> self.shift).astype(np.int64)

    def find(self, left, right):
        """Rank and merged symbol packed in one integer; _NONE if no pair."""
        keys = left * self.n_symbols + right
        slots = self._slots(keys)
        seen = self.keys[slots]
        out = np.where(seen == keys, self.values[slots], _NONE)
        open_ = np.flatnonzero((seen != keys) & (seen != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            seen = self.keys[slots[open_]]
            hit = seen == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (seen != -1)]
        return out


def _pairs_at(at, symbols, seq, table: PairTable):
    """Packed values of the pairs that start at the positions ``at``."""
    out = np.full(len(at), _NONE, np.int64)
    inner = np.flatnonzero((at >= 0) & (at + 1 < len(symbols)))
    inner = inner[seq[at[inner]] == seq[at[inner] + 1]]
    out[inner] = table.find(symbols[at[inner]], symbols[at[inner] + 1])
    return out


def _merges_in_order(at, best, value, symbols, seq, table: PairTable):
    """Of several merges in one sequence, those up to the first that creates
    a pair of the same or a lower rank."""
    own = seq[at]
    many = np.zeros(len(at), bool)
    many[1:] |= own[1:] == own[:-1]
    many[:-1] |= own[1:] == own[:-1]
    if not many.any():
        return at
    idx = np.flatnonzero(many)
    p, merged = at[idx], value[at] & _LOW
    rank = best[idx]
    before = np.maximum(p - 1, 0)
    left = symbols[before].copy()
    follows = np.flatnonzero((idx > 0) & (at[np.maximum(idx - 1, 0)] == p - 2))
    left[follows] = merged[idx[follows] - 1]
    after = np.minimum(p + 2, len(symbols) - 1)
    early = (p > 0) & (seq[before] == own[idx]) & (table.find(left, merged[idx]) >> 32 <= rank)
    early |= (p + 2 < len(symbols)) & (seq[after] == own[idx]) & (table.find(merged[idx], symbols[after]) >> 32 <= rank)
    stop = np.zeros(len(at), np.int64)
    stop[idx] = early
    passed = np.cumsum(stop) - stop
    first = np.r_[True, own[1:] != own[:-1]]
    base = passed[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]
    return at[passed == base]


def merge_all(symbols, lengths, table: PairTable):
    """Merge every sequence until no pair is left.

    ``symbols`` holds the sequences end to end, ``lengths`` their sizes
    (zero is allowed).  Returns the merged symbols and lengths likewise.
    """
    symbols = np.asarray(symbols, np.int64).copy()
    seq = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    done_symbols, done_seq = [symbols[:0]], [seq[:0]]
    value = _pairs_at(np.arange(len(symbols)), symbols, seq, table)
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, seq[1:] != seq[:-1]])
        sizes = np.diff(np.r_[starts, len(seq)])
        best = np.repeat(np.minimum.reduceat(value, starts) >> 32, sizes)
        live = best < _NONE >> 32
        if not live.all():
            done_symbols.append(symbols[~live])
            done_seq.append(seq[~live])
            symbols, seq, value, best = symbols[live], seq[live], value[live], best[live]
            if not len(symbols):
                break
        at = np.flatnonzero(value >> 32 == best)
        order = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
        at = at[(order - run) % 2 == 0]
        at = _merges_in_order(at, best[at], value, symbols, seq, table)
        symbols[at] = value[at] & _LOW
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, seq, value = symbols[keep], seq[keep], value[keep]
        at -= np.arange(len(at))
        changed = np.concatenate([at, at[at > 0] - 1])
        value[changed] = _pairs_at(changed, symbols, seq, table)
    seq = np.concatenate(done_seq)
    order = np.argsort(seq, kind="stable")
    return np.concatenate(done_symbols)[order], np.bincount(seq, minlength=len(lengths))
