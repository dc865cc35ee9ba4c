"""Word positions and substring hashes of whole Arrow text columns, in numpy.

Texts stay in their Arrow buffer.  A polynomial hash over prefix sums gives the
64-bit hash of any byte range at a constant cost per range, so word, n-gram and
affix hashes need no Python strings.  Work goes in slices of about one megabyte
of text, which bounds the memory of a task whatever the batch holds; only a
single longer text is handled in one slice.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = [0x20, *range(0x09, 0x0E)]


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry membership table; both ends of each range are included."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


VISIBLE = ~np.isin(np.arange(256), _SPACE)
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_CASELESS = _EXACT[LOWER]
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS.get("up", ())) < n:
        n = max(n, SLICE_BYTES + 1024)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


@dataclass
class Slice:
    """Some whole rows of a text column: row ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    bounds: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The rows of a string column in order, a bounded number of bytes at a time (null counts as empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield Slice(row, bounds[row:end + 1] - bounds[row], raw[bounds[row]:bounds[end]])
        row = end


@dataclass
class Words:
    """Words of a slice in text order: byte range, row, and each row's first word."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray  # rows + 1 entries


def words(part: Slice, members: np.ndarray = VISIBLE) -> Words:
    """Maximal runs of the given bytes; a run never crosses two texts."""
    inside = members[part.data]
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    before[part.bounds] = False
    start = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    after[part.bounds] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    first = np.searchsorted(start, part.bounds)
    first[-1] = len(start)
    return Words(start, end, np.repeat(np.arange(part.rows), np.diff(first)), first)


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, exact: bool = False) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` ranges; A-Z count as a-z unless ``exact``.  Starts must ascend."""
    values = _EXACT if exact else _CASELESS
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        base = start[at]
        to = max(at + 1, int(np.searchsorted(start, base + SLICE_BYTES)))
        stop = int(end[at:to].max())
        up, down = _powers(stop - base + 1)
        sums = np.zeros(stop - base + 1, np.uint64)
        np.cumsum(values[data[base:stop]] * up[:stop - base], out=sums[1:])
        out[at:to] = (sums[end[at:to] - base] - sums[start[at:to] - base]) * down[start[at:to] - base]
        at = to
    return mix(out)


def range_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """``range_hashes`` of one text part for many sets of ranges, in any order if the part is a usual slice."""
    if len(data) > 2 * SLICE_BYTES:
        return lambda start, end: range_hashes(data, start, end)
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CASELESS[data] * up[:len(data)], out=sums[1:])
    return lambda start, end: mix((sums[end] - sums[start]) * down[start])


def rolling(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every ``k`` consecutive values, in order (``len - k + 1`` of them)."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, k):
        out = mix(out * np.uint64(_BASE) + hashes[i:i + n])
    return out


def row_grams(found: Words, hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``k`` consecutive words inside one row, and the index of each one's first word."""
    grams = rolling(hashes, k)
    if not len(grams):
        return grams, np.empty(0, np.int64)
    keep = np.flatnonzero(found.row[:len(grams)] == found.row[k - 1:])
    return grams[keep], keep
