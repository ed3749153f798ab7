"""Fixed-length windows over long sequences, named so that equal windows share a name.

A sequence is an array of 64-bit symbol names (bytes or words).  Names of longer
strings are built from the names of their parts at later offsets: the string of
``2m`` symbols at ``p`` is named by the names of the ``m`` symbols at ``p`` and
at ``p + m``, so all strings of one length are named in a handful of vector
passes.

Shuffling a name for every position would multiply the input.  ``anchored_runs``
therefore picks one *anchor* per stretch: each window is owned by the smallest
named ``q``-gram inside it, a choice that depends on the window's content only,
so equal windows have the same anchor at the same offset.  Consecutive windows
with one anchor form a run, and a run is described by two names:

* ``bucket``  - the anchor's ``q``-gram; equal windows always share it;
* ``context`` - everything the run's windows cover; runs that share it are equal
  window by window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

U64 = np.uint64
_MULTIPLIERS = np.random.default_rng(20210104).integers(1, 2**63, 64, dtype=np.uint64) * U64(2) + U64(1)
_LOW32 = U64(0xFFFFFFFF)


class Runs(NamedTuple):
    """Runs of windows that share an anchor; ``start`` counts symbols of the sequence given."""

    bucket: np.ndarray
    context: np.ndarray
    start: np.ndarray
    length: np.ndarray


def combine(left: np.ndarray, right: np.ndarray, level: int) -> np.ndarray:
    """Names of concatenations, from the names of both parts."""
    out = left * _MULTIPLIERS[level]
    out += right
    out ^= out >> U64(29)
    return out


def string_names(symbols: np.ndarray, length: int, also: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Names of the strings of ``length`` (and of ``also``) symbols at every position that has one."""
    powers = {1: symbols}
    size = 1
    while size * 2 <= max(length, also):
        half = powers[size]
        powers[size * 2] = combine(half[:-size], half[size:], size.bit_length()) if len(half) > size else half[:0]
        size *= 2

    def named(want: int) -> np.ndarray:
        n = len(symbols) - want + 1
        if n <= 0 or want <= 0:
            return symbols[:0]
        done, out = 0, None
        for part in sorted(powers, reverse=True):
            if want - done >= part:
                piece = powers[part][done:done + n]
                out = piece if out is None else combine(out, piece, 32 + part.bit_length())
                done += part
        return out

    return named(length), named(also)


def window_starts(ends: np.ndarray, total: int, length: int) -> np.ndarray:
    """Starts of the windows that lie inside one document each; ``ends`` are the documents' ends."""
    inside = np.ones(total, dtype=bool)
    begin = 0
    for end in ends.tolist():
        inside[max(begin, end - length + 1):end] = False
        begin = end
    return np.flatnonzero(inside)


def blocks(ends: np.ndarray, length: int, size: int = 1 << 16):
    """Cut a batch into slices of about ``size`` symbols that hold every window once.

    Yields ``(begin, end, ends inside)``.  Documents stay whole unless they are
    longer than ``size``; the slices of those overlap by ``length - 1`` symbols.
    """
    begin, held, last = 0, [], 0
    for end in ends.tolist():
        if end - last > size:
            if held:
                yield begin, last, np.array(held) - begin
            while end - last > size:
                yield last, last + size, np.array([size])
                last += size - length + 1
            yield last, end, np.array([end - last])
            begin, held = end, []
        else:
            held.append(end)
            if end - begin >= size:
                yield begin, end, np.array(held) - begin
                begin, held = end, []
        last = end
    if held:
        yield begin, last, np.array(held) - begin


def anchored_runs(symbols: np.ndarray, ends: np.ndarray, length: int, gram: int) -> Runs:
    """Runs of the windows of ``length`` symbols, anchored on ``gram`` symbols.

    A run has at most ``length - gram + 1`` windows, so those at its two ends cover it.
    """
    starts = window_starts(ends, len(symbols), length)
    if not len(starts):
        none = np.empty(0, dtype=np.uint64)
        return Runs(none, none, none.astype(np.int64), none.astype(np.int64))
    names, grams = string_names(symbols, length, gram)
    smallest = (grams & ~_LOW32) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - gram + 1, 1
    while span * 2 <= width:
        smallest = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    if width > span:
        smallest = np.minimum(smallest[:len(smallest) - (width - span)], smallest[width - span:])
    owner = (smallest[starts] & _LOW32).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (np.diff(starts) != 1)]))
    count = np.diff(np.append(first, len(starts)))
    begin, anchor = starts[first], owner[first]
    shape = ((anchor - begin) * 4096 + count).astype(np.uint64)
    bucket = grams[anchor]
    # an anchor that fills its window already names all of it
    context = bucket if gram == length else combine(combine(names[begin], names[begin + count - 1], 62), shape, 63)
    return Runs(bucket, context, begin, count)


def covered(starts: np.ndarray, counts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window: ``counts`` windows begin at each of ``starts`` on."""
    edges = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + counts - 1 + length, size), -1)
    return np.cumsum(edges[:-1]) > 0
