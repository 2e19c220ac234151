"""Lines that repeat across a corpus, exactly or nearly.

An exact set-similarity join. A line is the set of its runs of five words
(lower-cased A-Z), and two lines match when the Jaccard similarity of their sets
is at least `SHARE`. Of matching lines the first stays, in the order of doc_id and
line number; every line that matches an earlier one goes. A line of fewer than five
words has no such runs. It matches only the same words again, and only if it is long:
paragraphs of scripts without spaces are one word, while short lines repeat by chance
in ordinary prose and are left alone.

1. Each line gets a key of its word sequence, so copies count as one line from
   here on, and the corpus-wide frequency of every token is estimated with a fixed
   table of counters.
2. The tokens of a line are ordered by rarity. Two lines can only match if they
   share one of the first `n - ceil(SHARE * n) + 1` (prefix filter), are of similar
   size (length filter) and have enough tokens left after the shared one
   (positional filter). A signature of 128 bits, each the parity of the tokens that
   fall on it, differs in no more bits than two sets differ in tokens, which rules
   out most of the rest, long lines that quote the same passage included. What passes is joined into candidate groups. The order
   decides how many candidates there are, never which lines match. The lists of
   lines under a token are dealt out by token and size, so a long one spreads over
   many tasks.
3. The lines of candidate groups are read again and compared on full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .components import components
from .near_duplicates import block_pairs, spanning_links
from .storage import FILTER_SLOTS, bound_batches, in_filter, packed_filter
from .words import Words, shingle_hashes, shingle_sets, split_words, text_chunks

TOKEN_WORDS = 5
# Matching lines share at least 4 of 5 tokens.
SHARE = (4, 5)
# Bytes from which a line of fewer words counts: about 15 Chinese or Thai characters.
LONG_BYTES = 45
# Enough counters that a token shared by hundreds of lines stands out among 10^9 others.
COUNTERS = 1 << 18
# Lines of one block of a candidate group.
BLOCK_LINES = 16384
# Lines under one token of which every pair is compared. In longer lists, up to BLOCK_LINES,
# a line that was joined to a group is not compared with the rest of it.
PAIRED_LINES = 512
# Rows of the lists that a task holds at once.
PIECE_ROWS = 1 << 19
_POSTING = ["token", "shape", "key", "signature", "odd_signature"]
_LINK = ["a", "b", "token", "shape"]
_U = np.uint64
_LINES = 1 << 20


class Lines:
    """The lines of a run of texts: their row, number, key and tokens."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        breaks = np.flatnonzero(data == 10) + 1
        starts = np.sort(np.concatenate([bounds[:-1], breaks]))
        self.starts, self.ends = starts, np.append(starts[1:], len(data))
        self.row = np.repeat(np.arange(len(bounds) - 1), np.bincount(np.searchsorted(bounds[1:-1], breaks - 1, "right"), minlength=len(bounds) - 1) + 1)
        self.number = np.arange(len(starts)) - np.searchsorted(self.row, self.row)
        words = split_words(data, np.append(starts, len(data)), fold_case=True)
        count = np.diff(words.bounds)
        reach = np.zeros(len(starts), np.int64)
        some = np.flatnonzero(count)
        reach[some] = words.ends[words.bounds[1:][some] - 1] - words.starts[words.bounds[:-1][some]]
        self.long = np.flatnonzero((count >= TOKEN_WORDS) | (reach >= LONG_BYTES))
        self.key = self._keys(words)[self.long]
        rolled = shingle_hashes(words.hashes, TOKEN_WORDS)
        owner = np.repeat(np.arange(len(starts)), np.diff(words.bounds))
        whole = owner[: len(rolled)] == owner[TOKEN_WORDS - 1 :] if len(rolled) else np.zeros(0, bool)
        self.tokens = rolled[whole]
        # Position in `long` of the line that each token belongs to, in order.
        place = np.zeros(len(starts), np.int64)
        place[self.long] = np.arange(len(self.long))
        self.owner = place[owner[: len(rolled)][whole]]

    @staticmethod
    def _keys(words: Words) -> np.ndarray:
        """A hash of each line's word sequence."""
        place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
        mixed = (words.hashes ^ (place.astype(_U) * _U(0x9E3779B97F4A7C15))) * _U(0xD6E8FEB86659FD93)
        mixed ^= mixed >> _U(32)
        sums = np.concatenate((np.zeros(1, _U), np.cumsum(mixed * _U(0xD6E8FEB86659FD93), dtype=_U)))
        return sums[words.bounds[1:]] - sums[words.bounds[:-1]]


def is_long(line: Column) -> Column:
    """Whether a line is long enough to be compared with others."""
    bare = F.btrim(line, F.lit(" \t\n\v\f\r"))
    return (F.octet_length(bare) >= LONG_BYTES) | (F.size(F.split(bare, r"[\x20\x09-\x0D]+")) >= TOKEN_WORDS)


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each line; at the end one for each counter of tokens."""
    counts = np.zeros(COUNTERS, np.int64)
    names = ["doc_id", "line", "key", "counter", "tokens"]
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for first, data, bounds in text_chunks(batch):
            lines = Lines(data, bounds)
            counts += np.bincount((lines.tokens % _U(COUNTERS)).astype(np.int64), minlength=COUNTERS)
            n = len(lines.long)
            columns = [ids[first + lines.row[lines.long]], lines.number[lines.long], lines.key.view(np.int64)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], names)
    used = np.flatnonzero(counts)
    none = pa.nulls(len(used), pa.int64())
    yield pa.RecordBatch.from_arrays([none, none, none, pa.array(used), pa.array(counts[used])], names)


def frequency_levels(counters: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """One byte a counter, in steps of two per cent around the average, so that a frequent token shows among many rare ones."""
    counts = np.zeros(COUNTERS)
    counts[counters] = tokens
    average = max(counts.mean(), 1.0)
    return np.clip(32 * np.log2(np.maximum(counts, 1) / average) + 32, 0, 255).astype(np.uint8)


def rarest_tokens(lines: Lines, frequency: np.ndarray) -> tuple[np.ndarray, ...]:
    """(token, position in `long`, tokens of the line, place of the token, both halves of the signature) for the prefix of each line.

    `frequency` has one byte a counter. A token is its frequency byte, then 36 bits of its hash.
    """
    found = []
    for low in range(0, len(lines.long), _LINES):
        a, b = np.searchsorted(lines.owner, [low, low + _LINES])
        tokens = lines.tokens[a:b]
        common = frequency[(tokens % _U(COUNTERS)).astype(np.int64)].astype(_U)
        ranked = np.sort(((lines.owner[a:b] - low).astype(_U) << _U(44)) | (common << _U(36)) | (tokens >> _U(28)))
        ranked = ranked[np.concatenate((np.ones(min(1, len(ranked)), bool), ranked[1:] != ranked[:-1]))]
        line = (ranked >> _U(44)).astype(np.int64)
        size = np.bincount(line)
        bit, odd, first = _U(1) << (ranked & _U(63)), ranked >> _U(6) & _U(1), np.cumsum(size) - size
        halves = [np.bitwise_xor.reduceat(bit * half, first) if len(size) else np.zeros(0, _U) for half in (odd ^ _U(1), odd)]
        place = np.arange(len(line)) - first[line]
        size = size[line]
        kept = place <= size - -(-size * SHARE[0] // SHARE[1])
        found.append((ranked[kept] & _U((1 << 44) - 1), line[kept] + low, size[kept], place[kept], *(half[line[kept]] for half in halves)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 6


def _prefixes(frequency: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_chunks(batch):
                lines = Lines(data, bounds)
                token, line, size, place, *halves = rarest_tokens(lines, frequency)
                once = np.zeros(len(lines.long), bool)
                once[np.unique(lines.key, return_index=True)[1]] = True
                kept = once[line]
                columns = [token[kept], lines.key[line[kept]], (size[kept] << 32) | place[kept], *(half[kept] for half in halves)]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["token", "key", "shape", "signature", "odd_signature"])

    return run


def _join(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the groups of a[i] and b[i]. `group` holds the smallest member of each entry's group."""
    while len(a := a[apart := group[a] != group[b]]):
        b = b[apart]
        np.minimum.at(group, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
        while (group[group] != group).any():
            group[:] = group[group]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The rows of `_POSTING` as columns of an array, about PIECE_ROWS at a time."""
    held, n = [], 0
    for batch in batches:
        held.append(np.stack([np.asarray(column, np.int64) for column in batch.columns]))
        n += batch.num_rows
        if n >= PIECE_ROWS:
            yield np.concatenate(held, axis=1)
            held, n = [], 0
    if n:
        yield np.concatenate(held, axis=1)


def _links(rows: np.ndarray, cut: int) -> pa.RecordBatch:
    """Joins the lines under each token that may match, and links each with the first of its group.

    In a list of more than BLOCK_LINES, and in that of the token `cut`, of which other
    lines are elsewhere, neighbours by size are joined unseen instead.
    """
    same = rows[0, 1:] == rows[0, :-1]
    token, shape, key, *halves = rows[:, np.concatenate((same, [False])) | np.concatenate(([False], same))] if len(same) else rows[:, :0]
    size, place = shape >> 32, shape & 0xFFFFFFFF
    first = np.searchsorted(token, token)
    length = np.searchsorted(token, token, "right") - first
    unseen = (length > BLOCK_LINES) | (token == cut)
    long = ~unseen & (length > PAIRED_LINES)
    keys, line = np.unique(key, return_inverse=True)
    group = np.arange(len(keys))

    def likely(a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
        both = size[a] + size[b]
        left = np.minimum(size[a] - place[a], size[b] - place[b])
        differ = sum(np.bitwise_count((half[a] ^ half[b]).view(_U)).astype(np.int64) for half in halves)
        return (left * sum(SHARE) >= SHARE[0] * both) & (differ * sum(SHARE) <= (SHARE[1] - SHARE[0]) * both)

    a = np.flatnonzero(~long)
    for step in range(1, PAIRED_LINES):
        a = a[a < len(token) - step]
        # Later lines of a list are larger, so the first one too large ends the search.
        a = a[(token[a] == token[a + step]) & (SHARE[1] * size[a] >= SHARE[0] * size[a + step])]
        if not len(a):
            break
        kept = unseen[a] | likely(a, a + step)
        _join(group, line[a[kept]], line[a[kept] + step])
        if step == 1:
            a = a[~unseen[a]]
    for start in np.unique(first[long]).tolist():
        near = spanning_links(int(length[start]), lambda i, rest: likely(start + i, start + rest))
        ends = start + np.array(near, np.int64).reshape(-1, 2)
        _join(group, line[ends[:, 0]], line[ends[:, 1]])
    joined = np.flatnonzero(group != np.arange(len(group)))
    none = pa.nulls(len(joined), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(keys[joined]), pa.array(keys[group[joined]]), none, none], _LINK)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of lines that may match, from rows sorted by token, shape and key.

    The lists of the first and the last token may go on in other tasks. Their ends
    here follow as rows (a, null, token, shape), for `_links_between`.
    """
    rest, ends, cut = None, [], -1
    for piece in _pieces(batches):
        if not ends:
            rest, ends, cut = piece[:, :0], [piece[:, 0]], piece[0, 0]
        rows = np.concatenate((rest, piece), axis=1)
        rows = rows[:, np.concatenate(([True], (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)))]
        last = np.searchsorted(rows[0], rows[0, -1])
        if rows.shape[1] - last > BLOCK_LINES:
            # A list this long is linked by neighbours, so its last line stands for it from here on.
            yield _links(rows, cut)
            rest, cut = rows[:, -1:], rows[0, -1]
        else:
            yield _links(rows[:, :last], cut)
            rest = rows[:, last:]
    if ends:
        yield _links(rest, rest[0, 0])
        token, shape, key = np.stack([ends[0], rest[:, -1]], axis=1)[:3]
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.nulls(2, pa.int64()), pa.array(token), pa.array(shape)], _LINK)


def _links_between(ends: DataFrame) -> DataFrame:
    """Links (a, b) between the parts of a list that lie in several tasks."""
    own = Window.partitionBy("token").orderBy("shape", "a")
    size, after = F.shiftright("shape", 32), F.shiftright("next_shape", 32)
    return (
        ends.withColumn("b", F.lead("a").over(own))
        .withColumn("next_shape", F.lead("shape").over(own))
        .where(SHARE[1] * size >= SHARE[0] * after)
        .select("a", "b")
    )


def _line_texts(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()  # a line that fills a task's texts leaves it once
        for batch in batches:
            for _, data, bounds in text_chunks(batch):
                lines = Lines(data, bounds)
                keys, at = np.unique(lines.key, return_index=True)
                asked = in_filter(wanted, (keys % _U(FILTER_SLOTS)).astype(np.int64))
                new = {key: i for key, i in zip(keys[asked].tolist(), at[asked].tolist()) if key not in sent}
                sent.update(new)
                at = np.array(list(new.values()), np.int64)
                spans = zip(lines.starts[lines.long[at]].tolist(), lines.ends[lines.long[at]].tolist())
                texts = pa.array([data[a:b].tobytes() for a, b in spans], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(lines.key[at].view(np.int64)), texts], ["key", "text"])

    return run


def _earliest_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, doc_id, line) of the earliest line in the block that matches an entry, if it comes before it."""
    for batch in batches:
        for k in range(batch.num_rows):
            rows = batch.column("members")[k].values
            doc, line, key = (np.asarray(rows.field(c), np.int64) for c in ("doc_id", "line", "key"))
            order = np.lexsort((line, doc))
            doc, line, key = doc[order], line[order], key[order]
            texts = rows.field("text").take(pa.array(order)).to_pylist()
            data = np.frombuffer(b"".join(texts), np.uint8)
            sets = list(shingle_sets(split_words(data, np.cumsum([0, *map(len, texts)]), fold_case=True), TOKEN_WORDS))
            size = np.array(list(map(len, sets)))
            _, token, lines = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            holder = np.repeat(np.arange(len(sets)), size)[np.argsort(token, kind="stable")]
            begins, ends = np.cumsum(lines) - lines, np.cumsum(size)
            found, match = [], []
            for i in range(1, len(sets)):
                own = token[ends[i] - size[i] : ends[i]]
                own = own[lines[own] > 1]
                many = lines[own]
                at = np.arange(many.sum()) + np.repeat(begins[own] - (np.cumsum(many) - many), many)
                both = np.bincount(holder[at], minlength=i)[:i]
                near = SHARE[1] * both >= SHARE[0] * (size[i] + size[:i] - both)
                if near.any():
                    found.append(i)
                    match.append(np.argmax(near))
            columns = [key[found], doc[match], line[match]] if found else [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "doc_id", "line"])


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, removed) for each document with lines that match an earlier one.

    `removed` lists their numbers, from 0, in ascending order. `documents` needs
    doc_id and text; other columns are ignored. A null or empty text has no lines.
    Rows that repeat a doc_id are one document, so their lines don't remove each
    other. Rows without a doc_id take no part.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    scanned = stored(texts.mapInArrow(_line_keys, "doc_id bigint, line bigint, key bigint, counter bigint, tokens bigint"), "lines")
    lines = scanned.where("key IS NOT NULL").select("doc_id", "line", "key")
    counts = scanned.where("counter IS NOT NULL").groupBy("counter").agg(F.sum("tokens").alias("tokens")).toPandas()
    frequency = frequency_levels(counts["counter"].to_numpy(np.int64), counts["tokens"].to_numpy(float))

    links = stored(
        texts.mapInArrow(_prefixes(frequency), "token bigint, key bigint, shape bigint, signature bigint, odd_signature bigint")
        .select(*_POSTING)
        .repartitionByRange("token", "shape", "key")
        .sortWithinPartitions("token", "shape", "key")
        .mapInArrow(_candidates, "a bigint, b bigint, token bigint, shape bigint"),
        "line-links",
    )
    pairs = links.where("token IS NULL").select("a", "b").union(_links_between(links.where("token IS NOT NULL")))
    candidates = stored(components(pairs), "line-candidates").withColumnRenamed("node", "key")
    firsts = stored(lines.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies")), "first-lines")

    slots = candidates.select((F.col("key").bitwiseAND(FILTER_SLOTS - 1)).cast("int").alias("slot"))
    placed = block_pairs(candidates.select("component", "key", F.col("key").alias("member_id"), F.lit(1).alias("lines")), "component", "lines", BLOCK_LINES)
    matches = (
        texts.mapInArrow(_line_texts(packed_filter(slots)), "key bigint, text binary")
        .dropDuplicates(["key"])
        .join(placed.join(firsts, "key"), "key")
        .groupBy("component", "one", "two")
        .agg(F.collect_list(F.struct("first.doc_id", "first.line", "key", "text")).alias("members"))
        .select("members")
        .mapInArrow(_earliest_matches, "key bigint, doc_id bigint, line bigint")
        .groupBy("key")
        .agg(F.min(F.struct("doc_id", "line")).alias("match"))
    )
    earliest = (
        firsts.join(matches, "key", "left")
        .where("copies > 1 OR match IS NOT NULL")
        .select("key", F.least("first", F.coalesce("match", "first")).alias("earliest"))
    )
    return (
        lines.join(earliest, "key")
        .where("struct(doc_id, line) > earliest")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("line")).alias("removed"))
    )


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """`documents` without the lines that match an earlier one; all rows and columns stay.

    A document of which nothing is left has an empty text.
    """
    name = "_removed_lines"
    removed = repeated_lines(documents).select(F.col("doc_id").alias("_document"), F.col("removed").alias(name))
    rest = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains(name, i.cast("bigint")))
    return (
        documents.join(removed, documents["doc_id"].cast("bigint") == F.col("_document"), "left")
        .withColumn("text", F.when(F.col(name).isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")))
        .select(*documents.columns)
    )
