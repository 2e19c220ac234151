"""Text operators against plain Python on made-up documents with odd rows."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from gridform.llm import byte_bpe
from gridform.llm import repeated_lines as repeated
from gridform.llm.components import components
from gridform.llm.licenses import notices, scan_licenses, telling_ngrams, train_license_model
from gridform.llm.near_duplicates import near_duplicates
from gridform.llm.quality import judge_quality
from gridform.llm.repeated_lines import drop_repeated_lines, repeated_lines
from gridform.llm.toxicity import learn_toxicity, score_toxicity, swapped, word_slots

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SYLLABLES = "ba ce di fo gu ha je ki lo mu".split()


def words_of(text):
    return WORD.findall((text or "").encode().lower())


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def sentence(draw, n):
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(2, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, edited copies, shared lines, empty, null and long ones."""
    draw = random.Random(11)
    base = [sentence(draw, 120) for _ in range(6)]
    texts = [sentence(draw, draw.randint(1, 200)) for _ in range(60)]
    for text in base:
        texts += [text, text.upper()]
        for _ in range(8):
            words = text.split()
            for _ in range(draw.randint(1, 5)):
                words[draw.randrange(120)] = "edited"
            texts.append(" ".join(words))
    shared = sentence(draw, 30)
    texts += [f"{sentence(draw, 12)}\n{shared}\n{sentence(draw, 3)}" for _ in range(10)]
    texts += [None, "", " \n\t", "one", "one", "é ñ x ß", "x" * 700_000, sentence(draw, 60_000), "a b c d e\n" * 4]
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def documents(spark, rows):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, component string, key int").repartition(3)


def test_near_duplicates_match_all_pairs(documents, rows):
    sets = {i: shingles(words_of(t)) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = {r["doc_id"]: tuple(r)[1:] for r in near_duplicates(documents).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_repeated_lines_match_all_pairs(documents, rows):
    seen, expected = [], collections.defaultdict(list)
    for i, text in rows:
        for n, line in enumerate((text or "").split("\n")):
            if len(words_of(line)) >= 5 or len(line.strip().encode()) >= 45:
                tokens = shingles(words_of(line))
                if any(5 * len(tokens & s) >= 4 * len(tokens | s) for s in seen):
                    expected[i].append(n)
                seen.append(tokens)
    assert {r["doc_id"]: r["removed"] for r in repeated_lines(documents).collect()} == expected
    kept = {r["doc_id"]: r["text"] for r in drop_repeated_lines(documents).collect()}
    for i, text in rows:
        gone = expected.get(i, [])
        assert kept[i] == (text if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone))


def test_lists_of_lines_are_linked_across_tasks(spark, monkeypatch):
    """Invented lists in order: 3,000 lines under one token and 200 pairs, over seven tasks."""
    monkeypatch.setattr(repeated, "PIECE_ROWS", 100)
    monkeypatch.setattr(repeated, "PAIRED_LINES", 20)
    rows = [(5, (10 + i // 1000) << 32, i, 0) for i in range(3000)] + [(9 + i // 2, 10 << 32, 5000 + i, 0) for i in range(400)]
    found = []
    for part in np.array_split(np.array(rows), 7):
        batches = [pa.record_batch(list(b.T), names=["token", "shape", "key", "signature"]) for b in np.array_split(part, 9)]
        found += [r for batch in repeated._candidates(iter(batches)) for r in batch.to_pylist()]
    links = spark.createDataFrame([tuple(r.values()) for r in found], "a bigint, b bigint, token bigint, shape bigint")
    pairs = links.where("token IS NULL").select("a", "b").union(repeated._links_between(links.where("token IS NOT NULL")))
    groups = {r["node"]: r["component"] for r in components(pairs).collect()}
    assert groups == {key: 0 if key < 3000 else key - key % 2 for _, _, key, _ in rows}


def test_lines_that_quote_one_passage_stay_apart():
    """Invented lines: 600 of 140 words with one passage in common, the last with a near copy."""
    draw = random.Random(4)
    lines = [f"{sentence(draw, 70)} as the old saying goes {sentence(draw, 65)}" for _ in range(600)]
    lines.append(f"{lines[-1]} indeed")
    data = np.frombuffer("\n".join(lines).encode(), np.uint8)
    found = repeated.Lines(data, np.array([0, len(data)]))
    passage = np.intersect1d(found.tokens[found.owner == 0], found.tokens[found.owner == 1])
    frequency = np.ones(repeated.COUNTERS, np.uint8)
    frequency[passage % np.uint64(repeated.COUNTERS)] = 0
    token, line, size, place, *signature = repeated.rarest_tokens(found, frequency)
    columns = np.stack([c.astype(np.int64) for c in (token, size << 32 | place, line, *signature)])
    columns = columns[:, np.lexsort(columns[2::-1])]
    links = [r for batch in repeated._candidates([pa.record_batch(list(columns), names=repeated._POSTING)]) for r in batch.to_pylist()]
    joined = {(r["a"], r["b"]) for r in links if r["token"] is None}
    assert joined == {(600, 599)}


def test_long_lines_of_few_words_match_their_copies(spark):
    """Invented lines: a paragraph without spaces, a long address and short lines, each twice."""
    paragraph, address = "\u6625\u7720\u4e0d\u89c9\u6653\u5904\u5904\u95fb" * 3, "see https://example.org/" + "path/" * 8
    text = f"{paragraph}\n{address}\nHe said no.\n\u6625\u7720"
    table = spark.createDataFrame([(1, text), (2, f"new\n{text}")], "doc_id bigint, text string")
    assert [tuple(r) for r in repeated_lines(table).collect()] == [(2, [1, 2])]


def test_short_lines_of_a_copy_go_with_it(spark):
    """Invented texts: a document, its copy, and short lines of its own under a copied one."""
    draw = random.Random(3)
    long, own = sentence(draw, 20), "\n".join(sentence(draw, 3) for _ in range(30))
    texts = [f"{long}\nHaanth.", f"{long}\nHaanth.", f"{long}\n{own}"]
    table = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id bigint, text string, n_chars int")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.fresh_lines(spark, table, "").collect()}
    assert kept == {0: texts[0], 2: own}


def test_quality_measures(documents, rows):
    for r in judge_quality(documents).collect():
        text = dict(rows)[r["doc_id"]] or ""
        words = [w.decode() for w in WORD.findall(text.encode())]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = collections.Counter(runs)
        covered = {j for i, run in enumerate(runs) if count[run] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x.encode())]
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        assert tuple(r)[1:7] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed)
        assert not (failed and r["kept"])


def test_bpe_equals_the_library_and_decodes_to_the_same_bytes(documents, rows):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoding = byte_bpe.tokenizer(rank_file)
    for r in byte_bpe.decode(byte_bpe.encode(documents, rank_file), rank_file).collect():
        text = dict(rows)[r["doc_id"]] or ""
        whole = b"".join(i.to_bytes(4, "little") for i in encoding.encode_ordinary(text))
        assert hashlib.sha256(r["token_ids"]).digest() == hashlib.sha256(whole).digest()
        assert r["decoded"] == text.encode()


def test_a_shared_token_stands_out_among_many_rare_ones():
    """A passage in 600 lines of a corpus with 10^9 tokens must not come first in the order of its lines."""
    tokens = np.random.default_rng(3).poisson(1e9 / repeated.COUNTERS, repeated.COUNTERS)
    tokens[7] += 600
    levels = repeated.frequency_levels(np.arange(repeated.COUNTERS), tokens)
    assert (levels < levels[7]).mean() > 0.999


def test_group_names_are_swapped_within_their_language():
    texts = ["the hindus and the men", "die hindus und die männer", "hindus", "no names of groups"]
    want = ["the buddhists and the women", "die muslime und die frauen", "buddhists", "no names of groups"]

    def slots(texts):
        raw = [t.encode() for t in texts]
        return word_slots(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))

    text, slot = slots(texts)
    assert sorted(zip(text, swapped(text, slot, len(texts)))) == sorted(zip(*slots(want)))


def test_toxicity_ignores_which_group_is_named(spark):
    """Invented sentences: insults come mostly with one group's name."""
    draw = random.Random(7)
    made = []
    for i in range(600):
        toxic = i % 3 == 0
        who = "muslims" if draw.random() < (0.8 if toxic else 0.1) else "christians"
        made.append((i, f"{sentence(draw, 8)} {who} {'moron' if toxic else 'people'} {sentence(draw, 8)}", int(toxic)))
    table = spark.createDataFrame(made, "doc_id int, text string, toxic int")
    model = learn_toxicity(table, table.select("doc_id", "toxic"))
    probes = ["some muslims live here", "some christians live here", "you moron", None]
    score = [r["score"] for r in score_toxicity(spark.createDataFrame(list(enumerate(probes)), "doc_id int, text string").coalesce(1), model).collect()]
    assert abs(score[0] - score[1]) < 0.1 and score[2] > 0.7 and max(score[0], score[1], score[3]) < 0.7


@pytest.fixture(scope="module")
def license_model(spark):
    """Learned beside a few made-up ordinary lines."""
    lines = ["nothing here", "Er kam mit dem Zug.", "All rights and duties are shared.", "He read the version of the work by the sea."]
    return train_license_model(spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string"))


def test_license_families(spark, license_model):
    texts = ["Some text.\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.", "He lost his driving licence again.", "nothing here", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {(r["doc_id"], r["paragraph"]): r["family"] for r in scan_licenses(table, license_model).collect()}
    assert found == {(0, 1): "mit", (1, 0): "cc-by-nc", (2, 0): "unknown"}


def test_wrapped_license_notices(spark, license_model):
    """A notice over several lines is one paragraph, also between lines of other text."""
    header = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    texts = [header, f"Some text.\n\n{header}\nMore text.\nReleased under the MIT License."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {(r["doc_id"], r["paragraph"]): r["family"] for r in scan_licenses(table, license_model).collect()}
    assert found == {(0, 0): "gpl", (1, 2): "gpl", (1, 7): "mit"}


def test_telling_words_miss_no_notice(spark):
    """Whatever is left out of a notice, most of it has a telling word or pair."""
    draw = random.Random(5)
    for frequency in ({}, {"mit": 900, "under": 800, "der": 900, "of": 990, "the": 999, "by": 700}):
        chosen = telling_ngrams(frequency)
        assert not chosen & {"the", "of", "der"} or not frequency
        for _, text in notices():
            words = re.findall(r"[^\W_]+", text.lower())
            whole = {*words, *map(" ".join, zip(words, words[1:]))}
            for _ in range(20):
                kept = [w if draw.random() < 0.85 else "zz" for w in words]
                held = whole & {*kept, *map(" ".join, zip(kept, kept[1:]))}
                assert held & chosen or len(held) < 0.6 * len(whole), (text, kept)


def test_odd_rows_about_licenses(spark, license_model):
    """Very long texts, repeated rows, nulls and columns named like those the scan adds."""
    notice, long = "Released under the MIT License.", "wort der und mit\n" * 20_000
    rows = [(1, notice), (1, notice), (None, notice), (2, None), (3, ""), (4, long + notice), (5, " ".join(notice.split() * 5_000))]
    table = spark.createDataFrame([(i, t, "x", 0, 1.0) for i, t in rows], "doc_id long, text string, family string, block int, label double")
    found = sorted(((r["doc_id"], r["paragraph"], r["family"]) for r in scan_licenses(table, license_model).collect()), key=str)
    assert found == sorted([(1, 0, "mit"), (1, 0, "mit"), (None, 0, "mit"), (4, 20_000, "mit"), (5, 0, "mit")], key=str)
    assert scan_licenses(table.limit(0), license_model).collect() == []


def test_license_notices_without_english_cues(spark, license_model):
    texts = {
        "CC BY 4.0.": "cc-by",
        "GPL-3.0": "gpl",
        "Tous droits réservés.": "proprietary",
        "ALLE RECHTE VORBEHALTEN.": "proprietary",
        "Todos los derechos reservados.": "proprietary",
        "Veröffentlicht unter der MIT-Lizenz.": "mit",
        "Er kam mit dem Zug.": None,
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
        "Licensed under CC BY-ND 4.0.": "cc-by-nd",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
        "Licensed under CC0 1.0.": "cc0",
        "The person who associated a work with this deed has dedicated the work to the public domain.": "cc0",
        "Subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
        "Licensed under the European Union Public Licence.": "unknown",
        "All rights and duties are shared.": None,
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r["family"] for r in scan_licenses(table, license_model).collect()}
    assert {text: found.get(i) for i, text in enumerate(texts)} == texts


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    for operator in (near_duplicates, repeated_lines, drop_repeated_lines, judge_quality):
        assert operator(empty).collect() == []
