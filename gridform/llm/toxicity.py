"""Toxicity scores that do not depend on which group a text mentions.

A logistic regression over the words of a text, with counterfactual
regularisation: every labelled text that mentions a group is compared with a copy
that names another group instead, and any change of the score is penalised. So the
weights of group names stay equal, and a neutral mention of a group that happens to
be insulted often is not taken for an insult.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import SpanHashes, runs, text_chunks

# Names of groups of people in each language; a term is swapped for the next of its row.
IDENTITY_TERMS = {
    "en": (
        ("women", "men"),
        ("woman", "man"),
        ("girls", "boys"),
        ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
        ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
        ("gay", "lesbian", "bisexual", "straight", "transgender"),
        ("black", "white", "asian", "latino", "african", "european"),
        ("immigrants", "natives", "refugees"),
    ),
    "de": (("frauen", "männer"), ("muslime", "christen", "juden", "hindus")),
    "fr": (("femmes", "hommes"), ("musulmans", "chrétiens", "juifs", "hindous")),
    "es": (("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos", "hindúes")),
}
# Frequent words that tell in which of these languages a text is written.
COMMON_WORDS = {
    "en": "the and of to is that for with are this",
    "de": "der die und das ist nicht ein mit den sind",
    "fr": "le les et des est une dans que pour sont",
    "es": "el los y las es una en que para son",
}
# Labelled texts that the classifier is fitted on, at most about this many.
TRAINING_TEXTS = 20_000
SLOTS = 1 << 18
LEAST_TEXTS = 3
SPARSITY = 2e-3
FAIRNESS = 10.0
STEPS = 200
MOST_STRETCH = 4.0

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def word_slots(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of each distinct word of each text, as two arrays."""
    starts, ends = runs(_LETTER[data], bounds)
    slots = (SpanHashes(data, fold_case=True).of(starts, ends) % np.uint64(SLOTS)).astype(np.int64)
    text = np.searchsorted(bounds, starts, "right") - 1
    return np.divmod(np.unique(text * SLOTS + slots), SLOTS)


def _slots(words: Sequence[str]) -> list[int]:
    raw = [np.frombuffer(word.encode(), np.uint8) for word in words]
    return [int(word_slots(r, np.array([0, len(r)]))[1][0]) for r in raw]


def swapped(text: np.ndarray, slot: np.ndarray, texts: int, terms: Mapping[str, Sequence[Sequence[str]]] = IDENTITY_TERMS) -> np.ndarray:
    """`slot` with the names of groups swapped; other words keep their own slot.

    A text is swapped by the terms of the language of which it has the most common
    words, or of the first language if several have as many.
    """
    common = [np.bincount(text[np.isin(slot, _slots(COMMON_WORDS[language].split()))], minlength=texts) for language in terms]
    spoken = np.argmax(common, axis=0)[text]
    swap = np.tile(np.arange(SLOTS), (len(terms), 1))
    for k, rows in enumerate(terms.values()):
        for row in rows:
            slots = _slots(row)
            swap[k, slots] = np.roll(slots, -1)
    return swap[spoken, slot]


@dataclass
class ToxicityModel:
    """The weight of each word slot, and the score of a text without known words (as log odds)."""

    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        text, slot = word_slots(data, bounds)
        return 1 / (1 + np.exp(-(self.bias + np.bincount(text, self.weights[slot], len(bounds) - 1))))


def fit(text: np.ndarray, slot: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Fit on the distinct words (text, slot) of labelled texts, by accelerated proximal gradient steps."""
    n = len(toxic)
    other = swapped(text, slot, n)
    changed = other != slot
    pair, gone, come = text[changed], slot[changed], other[changed]
    frequent = np.bincount(slot, minlength=SLOTS) >= LEAST_TEXTS
    frequent[gone] = frequent[come] = True
    text, slot = text[frequent[slot]], slot[frequent[slot]]
    used, column = np.unique(np.concatenate([slot, gone, come]), return_inverse=True)
    column, gone, come = np.split(column, [len(slot), len(slot) + len(gone)])

    weights = ahead = np.zeros(len(used))
    bias = bias_ahead = 0.0
    # Both labels weigh the same in total, so a score of one half lies between them.
    weight = np.where(toxic > 0, 0.5 / max(toxic.sum(), 1), 0.5 / max(n - toxic.sum(), 1))
    # Rare words need larger steps than frequent ones.
    share = np.bincount(column, weight[text], len(used))
    moved = (np.bincount(gone, minlength=len(used)) + np.bincount(come, minlength=len(used))) / n
    words = max(np.bincount(text, minlength=n).max(initial=1), 1)
    step = 4 / (np.sqrt(words * share.sum()) * np.sqrt(share + 1e-9) + 1 + 16 * FAIRNESS * moved * words)
    for k in range(STEPS):
        score = 1 / (1 + np.exp(-(bias_ahead + np.bincount(text, ahead[column], n))))
        error = (score - toxic) * weight
        slope = np.bincount(column, error[text], len(used))
        drift = np.bincount(pair, ahead[come] - ahead[gone], n)[pair] * 2 * FAIRNESS / n
        slope += np.bincount(come, drift, len(used)) - np.bincount(gone, drift, len(used))
        new = ahead - step * slope
        new = np.sign(new) * np.maximum(np.abs(new) - step * SPARSITY, 0)
        new_bias = bias_ahead - error.sum()
        speed = k / (k + 3)
        ahead, bias_ahead = new + speed * (new - weights), new_bias + speed * (new_bias - bias)
        weights, bias = new, new_bias
    # The penalties shrink the scores towards one half; stretch them to fit the labels again.
    odds, stretch, shift = bias + np.bincount(text, weights[column], n), 1.0, 0.0
    for _ in range(STEPS):
        error = (1 / (1 + np.exp(-(stretch * odds + shift))) - toxic) * weight
        stretch = min(stretch - (error * odds).sum(), MOST_STRETCH)
        shift -= error.sum()
    full = np.zeros(SLOTS)
    full[used] = stretch * weights
    return ToxicityModel(full, float(stretch * bias + shift))


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of `labels` (doc_id, toxic) on the texts of `documents` (doc_id, text).

    Labels that are null or name no document are ignored, and rows that repeat count
    as often as they stand there. Without any label, every text scores one half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_chunks(batch):
                text, slot = word_slots(data, bounds)
                ends = np.searchsorted(text, np.arange(len(bounds))).astype(np.int32)
                slots = pa.ListArray.from_arrays(pa.array(ends), pa.array(slot.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(first, len(slots)), slots], ["toxic", "slots"])

    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    total = known.count()
    chosen = known.sample(min(1.0, TRAINING_TEXTS / total), seed=0) if total else known
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "toxic")
        .mapInArrow(run, "toxic int, slots array<int>")
        .toArrow()
        .combine_chunks()
    )
    if not rows.num_rows:
        return ToxicityModel(np.zeros(SLOTS), 0.0)
    slots = rows.column("slots").combine_chunks()
    sizes = np.diff(np.asarray(slots.offsets))
    return fit(np.repeat(np.arange(len(sizes)), sizes), np.asarray(slots.flatten()).astype(np.int64), np.asarray(rows.column("toxic"), float))


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted) for every row of `documents` (doc_id, text).

    `predicted` is 1 if the score reaches `threshold`. A null or empty text gets the
    score of a text without known words. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_chunks(batch):
                score = model.scores(data, bounds)
                columns = [batch.column("doc_id").slice(first, len(score)), pa.array(score), pa.array((score >= threshold).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    result = [documents.schema["doc_id"], T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return documents.select("doc_id", "text").mapInArrow(run, T.StructType(result))
