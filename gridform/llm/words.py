"""Fast word and shingle hashes for whole Arrow batches of texts.

Splitting hundreds of gigabytes of text into Python strings costs more than
any operator does with the words. These helpers work on the UTF-8 bytes of a
batch instead: numpy finds the word boundaries and hashes every word in a few
vector steps. A word is a run of bytes other than white space
(`[^\\x20\\x09-\\x0D]+`); case folding, where asked for, covers A-Z only.

Hashes are 64 bits wide and the same on every machine, so they can be
compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once: the working arrays take about 40 times this.
CHUNK_BYTES = 1 << 19

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_BASE = 0xD6E8FEB86659FD93

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# The value of each byte in a hash, never zero; with folded case, A-Z count as a-z.
_VALUES = np.arange(1, 257, dtype=np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[ord("A") : ord("Z") + 1] += np.uint64(32)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next batch."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, CHUNK_BYTES + 1)
        table = np.full(size, _U(base))
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hash values evenly over 64 bits (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_chunks(
    batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row bounds) for runs of rows of at most `limit` bytes.

    Row i of the run is `bytes[bounds[i]:bounds[i + 1]]`; a null text counts
    as empty. One text longer than `limit` forms a run of its own.
    """
    texts = batch.column(column).cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        cut = bounds[first : last + 1]
        yield first, raw[cut[0] : cut[-1]], cut - cut[0]
        first = last


@dataclass
class Words:
    """The words of a run of texts, in order.

    `hashes`, `starts` and `ends` (byte positions) have one entry a word;
    the words of segment i are those from `bounds[i]` to `bounds[i + 1]`.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class SpanHashes:
    """Hashes of any spans of `data` (bytes or small whole numbers), each in constant time."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        self._sums = np.zeros(len(data) + 1, _U)
        sums = self._sums[1:]
        if data.dtype == np.uint8:
            np.take(_FOLDED if fold_case else _VALUES, data, out=sums, mode="clip")
        else:
            np.add(data, 1, out=sums, casting="unsafe")
        sums *= _power_table(_BASE, len(data))
        np.cumsum(sums, out=sums)
        self._back = _power_table(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the unbroken runs of true values; none spans two segments."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    turns = np.empty(len(inside) + 1, bool)
    turns[0], turns[-1] = inside[0], inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=turns[1:-1])
    turns = np.flatnonzero(turns)
    starts, ends = turns[::2], turns[1::2]
    # Where a segment begins inside a run, the run ends and another starts.
    inner = bounds[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(inside))])
    inner = inner[inside[inner] & inside[inner - 1]]
    if len(inner):
        starts, ends = np.sort(np.concatenate([starts, inner])), np.sort(np.concatenate([ends, inner]))
    return starts, ends


def split_words(data: np.ndarray, bounds: np.ndarray, fold_case: bool = False) -> Words:
    """Words of the segments of `data` that `bounds` delimits; none spans two segments."""
    starts, ends = runs(~IS_SPACE[data], bounds)
    return Words(SpanHashes(data, fold_case).of(starts, ends), starts, ends, np.searchsorted(starts, bounds))


def shingle_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Hash of every `width` words in a row; with fewer words, of the whole sequence.

    Windows at the end of one text run into the next when `words` holds
    several texts; `shingles_of` cuts them off.
    """
    n = max(len(words) - width + 1, 0)
    out = np.zeros(n, _U)
    for j in range(width):
        out = out * _U(_SHINGLE_BASE) + words[j : j + n]
    return mix(out)


def shingle_sets(words: Words, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each segment, one array a segment."""
    rolled = shingle_hashes(words.hashes, width)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= width:
            found = np.sort(rolled[a : b - width + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            yield shingle_hashes(words.hashes[a:b], b - a)
        else:
            yield words.hashes[:0]
