"""Quality rules as a short-circuit cascade.

Every document is measured once (`MEASURES`). The rules that follow look only at
documents no earlier rule has rejected, so their order decides what the filter
costs: a sample shows how long each rule takes and how many documents it rejects,
and the rule with the most rejections per second goes first. The verdict is the
same in any order.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import IS_SPACE, SpanHashes, Words, shingle_hashes, split_words, text_chunks

REPEAT_WORDS = 5
SAMPLE_ROWS = 2000
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_LETTER = _UPPER.copy()
_LETTER[ord("a") : ord("z") + 1] = True
_LETTER[0x80:] = True  # every character beyond ASCII counts as a letter
_CONTINUES = np.zeros(256, bool)
_CONTINUES[0x80:0xC0] = True


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each segment."""
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _seen_before(owner: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(equal to an earlier value of its owner, equal to any other value of its owner)."""
    order = np.lexsort((value, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (value[order][1:] == value[order][:-1])
    later, any_other = np.zeros(len(value), bool), np.zeros(len(value), bool)
    later[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return later, any_other


class Texts:
    """A run of texts as bytes, with what several rules need worked out once."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, chosen: np.ndarray) -> Texts:
        sizes = np.diff(self.bounds)
        return Texts(self.data[np.repeat(chosen, sizes)], np.concatenate(([0], np.cumsum(sizes[chosen]))))

    @cached_property
    def words(self) -> Words:
        return split_words(self.data, self.bounds)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words.bounds)

    @cached_property
    def line_bounds(self) -> np.ndarray:
        """Start of every line of every text, and the end of the last."""
        return np.union1d(np.flatnonzero(self.data == 10) + 1, self.bounds)

    def measures(self) -> dict[str, np.ndarray]:
        """MEASURES of each text."""
        owner = np.repeat(np.arange(len(self)), self.n_words)
        starts = self.line_bounds[:-1]
        ends = self.line_bounds[1:] - (self.data[self.line_bounds[1:] - 1] == 10) if len(starts) else starts
        filled = np.diff(np.searchsorted(self.words.starts, self.line_bounds)) > 0
        line_text = np.searchsorted(self.bounds, starts, "right") - 1
        lines = SpanHashes(self.data).of(starts[filled], ends[filled])
        again, _ = _seen_before(line_text[filled], lines)

        windows = shingle_hashes(self.words.hashes, REPEAT_WORDS)
        whole = owner[: len(windows)] == owner[REPEAT_WORDS - 1 :] if len(windows) else np.zeros(0, bool)
        at = np.flatnonzero(whole)
        _, repeated = _seen_before(owner[at], windows[at])
        steps = np.zeros(len(owner) + REPEAT_WORDS, np.int64)
        np.add.at(steps, at[repeated], 1)
        np.add.at(steps, at[repeated] + REPEAT_WORDS, -1)
        covered = np.cumsum(steps)[: len(owner)] > 0
        return {
            "n_words": self.n_words,
            "word_chars": _per_text(~IS_SPACE[self.data] & ~_CONTINUES[self.data], self.bounds),
            "n_symbols": _per_text(_SYMBOL[self.data], self.bounds),
            "n_dup_lines": np.bincount(line_text[filled][again], minlength=len(self)),
            "n_repeat_words": np.bincount(owner[covered], minlength=len(self)),
        }


@dataclass(frozen=True)
class Rule:
    """`rejects` marks the texts to drop, given the texts and their measures."""

    name: str
    rejects: Callable[[Texts, dict[str, np.ndarray]], np.ndarray]


def _word_length(texts: Texts, m: dict[str, np.ndarray]) -> np.ndarray:
    """Words of 2 to 15 characters on average."""
    return (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])


def _symbols(texts: Texts, m: dict[str, np.ndarray]) -> np.ndarray:
    """More than one symbol in ten words."""
    return 10 * m["n_symbols"] > m["n_words"]


def _repeated_lines(texts: Texts, m: dict[str, np.ndarray]) -> np.ndarray:
    """More than two lines, and three in ten, repeat an earlier one."""
    n = np.diff(np.searchsorted(texts.line_bounds, texts.bounds))
    return (m["n_dup_lines"] > 2) & (10 * m["n_dup_lines"] > 3 * n)


def _shouting(texts: Texts, m: dict[str, np.ndarray]) -> np.ndarray:
    """More than three characters in ten are capitals."""
    return 10 * _per_text(_UPPER[texts.data], texts.bounds) > 3 * m["word_chars"]


def _wordless(texts: Texts, m: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than half of the words hold a letter."""
    letters = np.concatenate(([0], np.cumsum(_LETTER[texts.data], dtype=np.int64)))
    with_letter = letters[texts.words.ends] > letters[texts.words.starts]
    return 10 * _per_text(with_letter, texts.words.bounds) < 5 * m["n_words"]


def _exclaimed(texts: Texts, m: dict[str, np.ndarray]) -> np.ndarray:
    """More than three exclamation or question marks in ten words."""
    marks = (texts.data == ord("!")) | (texts.data == ord("?"))
    return 10 * _per_text(marks, texts.bounds) > 3 * m["n_words"]


def _stutter(texts: Texts, m: dict[str, np.ndarray]) -> np.ndarray:
    """More than three words in ten equal the word before them."""
    same = np.zeros(len(texts.words.hashes), bool)
    same[1:] = texts.words.hashes[1:] == texts.words.hashes[:-1]
    return 10 * _per_text(same, texts.words.bounds) > 3 * m["n_words"]


RULES = (
    Rule("word_length", _word_length),
    Rule("symbols", _symbols),
    Rule("repeated_lines", _repeated_lines),
    Rule("shouting", _shouting),
    Rule("wordless", _wordless),
    Rule("exclaimed", _exclaimed),
    Rule("stutter", _stutter),
)


def base_failed(m: dict[str, np.ndarray]) -> np.ndarray:
    """Too short, or too much of the text repeats itself."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def rule_costs(documents: DataFrame, rules: Sequence[Rule] = RULES, rows: int = SAMPLE_ROWS) -> dict[str, tuple[float, float]]:
    """Seconds a text and share of rejected texts of each rule, on about `rows` sampled rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_chunks(batch):
                measures = Texts(data, bounds).measures()
                for rule in rules:
                    texts = Texts(data, bounds)
                    began = time.perf_counter()
                    rejected = int(rule.rejects(texts, measures).sum())
                    spent = time.perf_counter() - began
                    yield pa.RecordBatch.from_pylist([{"rule": rule.name, "seconds": spent, "rejected": rejected, "texts": len(texts)}])

    total = documents.count()
    if not total:
        return {}
    sample = documents.select("text").sample(min(1.0, rows / total), seed=0)
    sums = (
        sample.mapInArrow(run, "rule string, seconds double, rejected bigint, texts bigint")
        .groupBy("rule")
        .agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"), F.sum("texts").alias("texts"))
    )
    return {r["rule"]: (r["seconds"] / r["texts"], r["rejected"] / r["texts"]) for r in sums.collect()}


def ordered_rules(rules: Sequence[Rule], costs: dict[str, tuple[float, float]]) -> list[Rule]:
    """The rule that rejects most per second first; rules without an estimate last."""

    def gain(rule: Rule) -> float:
        seconds, rejected = costs.get(rule.name, (1.0, 0.0))
        return rejected / max(seconds, 1e-12)

    return sorted(rules, key=gain, reverse=True)


def judge_quality(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(doc_id, MEASURES, base_failed, kept) for every row of `documents` (doc_id, text).

    `n_words` and `word_chars` count words and their characters; `n_symbols`
    counts `#*$%&|<>`; `n_dup_lines` lines with a word that equal an earlier line
    of the text; `n_repeat_words` the words in runs of five that occur at least
    twice in it. A document is kept if it passes the base rule and every rule of
    `rules`. A null or empty text has no words and fails. Rows are judged one by
    one, so repeated rows repeat their verdict. Other columns are ignored.
    """
    cascade = ordered_rules(rules, rule_costs(documents, rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_chunks(batch):
                texts = Texts(data, bounds)
                measures = texts.measures()
                failed = base_failed(measures)
                alive = np.flatnonzero(~failed)
                left = texts.take(~failed)
                for rule in cascade:
                    if not len(alive):
                        break
                    passed = ~rule.rejects(left, {k: v[alive] for k, v in measures.items()})
                    if not passed.all():
                        alive, left = alive[passed], left.take(passed)
                kept = np.zeros(len(texts), bool)
                kept[alive] = True
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(texts)),
                        *(pa.array(measures[k].astype(np.int64)) for k in MEASURES),
                        pa.array(failed),
                        pa.array(kept),
                    ],
                    ["doc_id", *MEASURES, "base_failed", "kept"],
                )

    result = T.StructType(
        [
            documents.schema["doc_id"],
            *(T.StructField(k, T.LongType()) for k in MEASURES),
            T.StructField("base_failed", T.BooleanType()),
            T.StructField("kept", T.BooleanType()),
        ]
    )
    return documents.select("doc_id", "text").mapInArrow(run, result)
