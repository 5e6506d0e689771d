"""Arrow text batches as NumPy arrays: bytes, words, shingles and rolling hashes.

Everything here works on a whole slice of documents at once, so no Python object is
made per word. Memory is about 50 bytes per byte of a slice; a slice holds
``SLICE_BYTES`` of text, or one document if that is longer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class TextSlice(NamedTuple):
    """Rows ``first`` to ``last`` of a batch; document i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order; those of document i are ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at a time, so what is made from a batch takes little memory."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES, even: bool = False) -> Iterator[TextSlice]:
    """UTF-8 bytes of a text column, a bounded slice at a time. A null text is empty.

    With ``even``, a slice never parts rows 2k and 2k + 1.
    """
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        last += even and last % 2
        yield TextSlice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


class RollingHash:
    """64-bit polynomial hashes of any byte ranges of a slice, from one running sum."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> RollingHash:
        size = len(data) + 1
        if len(self.powers) < size:
            steps = np.full(size, _BASE, np.uint64)
            steps[0] = 1
            self.powers = np.cumprod(steps)
            steps[1:] = pow(_BASE, -1, 1 << 64)
            self.inverses = np.cumprod(steps)
        self.sums = np.zeros(size, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[: size - 1], out=self.sums[1:])
        return self

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[starts[i]:ends[i]]``."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of every ``length`` consecutive bytes."""
        return mixed((self.sums[length:] - self.sums[:-length]) * self.inverses[: len(self.sums) - length])


def find_words(text: TextSlice, inside: np.ndarray | None = None) -> Words:
    """Maximal runs of the bytes marked ``inside``, by document.

    Without marks, all bytes count but spaces and the ASCII controls 9 to 13.
    """
    data, offsets = text.data, text.offsets
    if inside is None:
        inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.concatenate([[False], inside]), np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return Words(starts, ends, np.searchsorted(starts, offsets))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words and the document bounds in them.

    A document with fewer words, but at least one, has its whole sequence as its only
    shingle. Repeated shingles are kept.
    """
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(n)])
    first = np.repeat(bounds[:-1] - out_bounds[:-1], n) + np.arange(out_bounds[-1])
    length = np.repeat(np.minimum(counts, size), n)
    total = length.astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        total = total * _MIX[0] + np.where(k < length, padded[first + k], np.uint64(0))
    return mixed(total), out_bounds


def window_minima(hashes: np.ndarray, width: int, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least hash of every ``width`` consecutive ones, as runs of windows with the same least hash.

    ``whole`` marks the windows that count (those inside one document). Returns the least
    hash, the first window and the number of windows of each run. Equal stretches of
    text have equal least hashes, wherever they stand.
    """
    least, span = hashes, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    n = max(0, len(hashes) - width + 1)
    least = np.minimum(least[:n], least[width - span : width - span + n])
    places = np.flatnonzero(whole[:n])
    new = np.ones(len(places), bool)
    new[1:] = (least[places[1:]] != least[places[:-1]]) | (places[1:] != places[:-1] + 1)
    runs = np.flatnonzero(new)
    return least[places[runs]], places[runs], np.diff(np.append(runs, len(places)))


def find_in_window(hashes: np.ndarray, wanted: np.ndarray, start: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """First place of each wanted hash in the ``width`` places from ``start`` on, or back from there."""
    found = np.full(len(wanted), -1)
    left = np.arange(len(wanted))
    for k in range(width):
        hit = hashes[start[left] + k * step] == wanted[left]
        found[left[hit]] = start[left[hit]] + k * step
        left = left[~hit]
    return found
