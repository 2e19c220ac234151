"""Passages that repeat the same words over and over.

A run is a stretch of words that repeats with its smallest period at least `REPEATS`
times, is at least `SHORTEST` words long, and cannot be extended on either side.

Periods are looked for one range at a time, each from `low + 1` to half as much again.
At such a scale the text is read as overlapping grams, long enough to hold every period
of the range. The gram with the smallest hash of each window is a minimizer. Inside a
run the windows repeat, and so do their minimizers, exactly one period apart; grams that
long never repeat sooner. So each run shows up as two equal minimizers in a row with a
distance in the range, and comparing words around them gives its exact ends. Periods of
up to `DIRECT` words are too short for windows; there, words are compared at each lag.

The work for a text grows with its length times its logarithm. Texts are read whole, a
few hundred kilobytes of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .storage import bound_batches
from .words import SpanHashes, split_words, text_chunks

SHORTEST = 24
REPEATS = 3
DIRECT = 8  # SHORTEST // REPEATS: up to here the least length does not depend on the period

RUN_TYPE = StructType([StructField(name, LongType(), False) for name in ("start", "length", "period")])
_ARROW_RUN = pa.struct([pa.field(name, pa.int64(), False) for name in ("start", "length", "period")])


def _equal_stretch(words: np.ndarray, at: int, lag: int, first: int, last: int) -> tuple[int, int]:
    """The unbroken stretch around `at` whose words equal those `lag` further on, within `first` to `last`."""
    end, step = at, 64
    while end < last - lag:
        stop = min(end + step, last - lag)
        differs = words[end:stop] != words[end + lag : stop + lag]
        if differs.any():
            end += int(differs.argmax())
            break
        end, step = stop, 2 * step
    start, step = at, 64
    while start > first:
        stop = max(start - step, first)
        differs = (words[stop:start] != words[stop + lag : start + lag])[::-1]
        if differs.any():
            start -= int(differs.argmax())
            break
        start, step = stop, 2 * step
    return start, end


def _direct_scans(words: np.ndarray, bounds: np.ndarray, found: dict[tuple[int, int], int]) -> None:
    """Add the runs with periods of at most DIRECT words."""
    inner = bounds[1:-1]
    for lag in range(1, min(DIRECT, len(words) - 1) + 1):
        same = np.zeros(len(words) - lag + 2, bool)
        np.equal(words[:-lag], words[lag:], out=same[1:-1])
        for back in range(1, lag + 1):
            # A word compared with one of the next text.
            place = inner - back
            same[place[(place >= 0) & (place < len(words) - lag)] + 1] = False
        turns = np.flatnonzero(same[1:] != same[:-1])
        starts, ends = turns[::2], turns[1::2]
        long = ends - starts >= SHORTEST - lag
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            found.setdefault((start, end + lag), lag)


def _minimizers(grams: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest gram of each window, the first one where several are equal."""
    place_bits = np.uint64((1 << len(grams).bit_length()) - 1)
    least = (grams & ~place_bits) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: len(least) - (window - width)], least[window - width :])
    places = (least & place_bits).astype(np.int64)
    return places[np.concatenate(([True], places[1:] != places[:-1]))]


def _seeded_runs(words: np.ndarray, bounds: np.ndarray, found: dict[tuple[int, int], int]) -> None:
    """Add the runs with periods of more than DIRECT words."""
    firsts, sizes = bounds[:-1], np.diff(bounds)
    texts, spans = None, None
    low = DIRECT
    while True:
        long = sizes >= REPEATS * (low + 1)
        if not long.any():
            return
        if texts is None or not long.all():
            # Texts too short for the scale drop out; `starts` are those of the others in `texts`.
            firsts, sizes = firsts[long], sizes[long]
            texts = np.concatenate([words[a : a + n] for a, n in zip(firsts.tolist(), sizes.tolist())])
            starts = np.concatenate(([0], np.cumsum(sizes)))
            spans = SpanHashes(texts)
        high = low * 3 // 2
        window = 2 * (low + 1) + 1 - high
        begin = np.arange(len(texts) - high + 1)
        places = _minimizers(spans.of(begin, begin + high), window)
        hashes = spans.of(places, places + high)
        order = np.argsort(hashes, kind="stable")
        places, hashes = places[order], hashes[order]
        lags = np.diff(places)
        seeds = np.flatnonzero((hashes[1:] == hashes[:-1]) & (lags > low) & (lags <= high))
        covered: dict[int, int] = {}
        for lag, at in sorted(zip(lags[seeds].tolist(), places[seeds].tolist())):
            text = int(np.searchsorted(starts, at, "right")) - 1
            if at < covered.get(lag, -1) or at + lag >= starts[text + 1]:
                continue
            start, end = _equal_stretch(texts, at, lag, int(starts[text]), int(starts[text + 1]))
            covered[lag] = end
            if end - start >= (REPEATS - 1) * lag:
                shift = int(firsts[text] - starts[text])
                found.setdefault((start + shift, end + lag + shift), lag)
        low = high


def runs_of(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(start, end, period) of every run, by start, then period; no run spans two texts.

    `words` are the word hashes of several texts in a row, the text i from `bounds[i]`
    to `bounds[i + 1]`. Shorter periods are found first, and a stretch keeps the first.
    """
    found: dict[tuple[int, int], int] = {}
    if len(words) >= SHORTEST:
        _direct_scans(words, bounds, found)
        _seeded_runs(words, bounds, found)
    rows = sorted((start, period, end) for (start, end), period in found.items())
    return np.array(rows, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _collapsed(data: np.ndarray, words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each text joined by single spaces: (bytes, text bounds)."""
    starts, ends = words.starts[kept], words.ends[kept]
    bounds = np.searchsorted(np.flatnonzero(kept), words.bounds)
    spaced = np.ones(len(starts), bool)
    spaced[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = False
    sizes = ends - starts + spaced
    written = np.concatenate(([0], np.cumsum(sizes)))
    # White space follows every word but the last, so its first byte can serve as the space.
    change = np.zeros(len(data) + 2, np.int8)
    change[starts] += 1
    change[ends + spaced] -= 1
    copy = np.append(data, np.uint8(0x20))
    copy[ends[spaced]] = 0x20
    return copy[np.cumsum(change[:-1], dtype=np.int8) > 0], written[bounds]


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, cut in text_chunks(batch):
            words = split_words(data, cut)
            runs = runs_of(words.hashes, words.bounds)
            owner = np.searchsorted(words.bounds, runs[:, 0], "right") - 1
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 1], -1)
            text, bounds = _collapsed(data, words, np.cumsum(change[:-1]) == 0)
            fields = [runs[:, 0] - words.bounds[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
            structs = pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(_ARROW_RUN))
            offsets = np.searchsorted(owner, np.arange(len(cut)))
            texts = pa.LargeStringArray.from_buffers(len(cut) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(text))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, len(cut) - 1),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), structs),
                    texts.cast(pa.string()),
                ],
                names=["doc_id", "runs", "collapsed"],
            )


def collapse_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for each row of `documents` (doc_id, text).

    `runs` lists start, length and period in words, the first word being 0, by start and
    then period. `collapsed` is the text without the repeats: a word goes if it lies in a
    run, but not in its first period; the others are joined by single spaces.

    A null text, like an empty one, has no runs and collapses to an empty text. Rows that
    repeat are answered each by itself, null ids too. Other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    schema = StructType(
        [documents.schema["doc_id"], StructField("runs", ArrayType(RUN_TYPE, False), False), StructField("collapsed", StringType(), False)]
    )
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_read_texts, schema)
