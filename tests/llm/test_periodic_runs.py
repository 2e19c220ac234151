"""Runs of repeated words against a plain scan of every period."""

import random

import numpy as np
import pytest

from gridform.llm.periodic_runs import collapse_runs, runs_of


def plain_runs(words):
    """(start, length, period) of every run, by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(24, 3 * period):
                found.setdefault((start, at + period), period)
            at += at == start
    return sorted((start, end - start, period) for (start, end), period in found.items())


def plain_collapse(words):
    dropped = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def random_words(rng):
    """Made-up words with periodic passages of many periods, some of them nested."""
    words = []
    while rng.random() < 0.8:
        if rng.random() < 0.6:
            unit = [f"w{rng.randint(0, rng.choice([1, 2, 30]))}" for _ in range(rng.choice([1, 2, 3, 8, 9, 12, 13, 18, 19, 28, 41, 62]))]
            words += (unit * 6)[: rng.randint(len(unit), 5 * len(unit) + 3)]
        else:
            words += [f"w{rng.randint(0, 50)}" for _ in range(rng.randint(0, 20))]
    return words


def test_same_as_trying_every_period(spark):
    rng = random.Random(7)
    texts = {i: random_words(rng) for i in range(300)}
    # Made-up gaps: any mix of white space, also around the text.
    rows = [(i, rng.choice(["", " \n"]) + rng.choice([" ", "\t\x0b", "\n \r"]).join(w) + rng.choice(["", "\f"])) for i, w in texts.items()]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 300
    for row in found:
        words = texts[row["doc_id"]]
        assert [tuple(r) for r in row["runs"]] == plain_runs(words)
        assert row["collapsed"] == plain_collapse(words)


def test_long_period_in_a_very_long_text():
    rng = np.random.default_rng(3)
    noise, unit = rng.integers(1, 1 << 60, 250_000), rng.integers(1, 1 << 60, 41_337)
    words = np.concatenate([noise, unit, unit, unit, noise[:50]]).astype(np.uint64)
    assert runs_of(words, np.array([0, len(words)])).tolist() == [[250_000, 250_000 + 3 * 41_337, 41_337]]


def test_odd_rows_and_clashing_columns(spark):
    same = " ".join(["a b"] * 20)
    rows = [(1, None, "x", 0), (2, "", "x", 0), (3, " \n ", "x", 0), (None, same, "x", 0), (4, same, "x", 0), (4, same, "y", 1), (5, "é", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int")
    found = sorted(collapse_runs(docs).collect(), key=str)
    runs = [(0, 40, 2)]
    want = [(None, runs, "a b"), (1, [], ""), (2, [], ""), (3, [], ""), (4, runs, "a b"), (4, runs, "a b"), (5, [], "é")]
    assert sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found), key=str) == sorted(want, key=str)
    assert collapse_runs(docs.limit(0)).collect() == []


@pytest.mark.parametrize("bounds", [[0], [0, 0], [0, 0, 5, 5]])
def test_few_words(bounds):
    assert len(runs_of(np.arange(bounds[-1], dtype=np.uint64), np.array(bounds))) == 0
