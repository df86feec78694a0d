"""Toxicity scores: logistic regression over hashed words, word pairs and skip-grams.

The model is fitted with FTRL-proximal: every weight has a learning rate of its own, and the L1
penalty keeps weights at zero until their feature has earned one. The few weights that remain
are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.llm.text_arrays import Texts, hash_spans, mix, slices, split_words

HASH_BITS = 20
SAMPLE_ROWS = 8000  # labelled documents to fit on, at most
EPOCHS = 6
TOXIC_WEIGHT = 3.0  # toxic documents are rare, so each counts for several

# Words are runs of ASCII letters and non-ASCII characters, so that punctuation doesn't hide one.
_SEPARATORS = np.ones(256, dtype=bool)
_SEPARATORS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class Ftrl:
    """FTRL-proximal for features that are present or absent."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0

    def __post_init__(self):
        self.z = np.zeros((1 << HASH_BITS) + 1)  # the last one is the intercept, without a penalty
        self.n = np.zeros((1 << HASH_BITS) + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        l1 = np.where(at == 1 << HASH_BITS, 0.0, self.l1)
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2))

    def learn(self, features: np.ndarray, label: int) -> None:
        at = np.append(features, 1 << HASH_BITS)
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        gradient *= TOXIC_WEIGHT if label else 1.0
        root = np.sqrt(self.n[at])
        self.n[at] += gradient * gradient
        self.z[at] += gradient - (np.sqrt(self.n[at]) - root) / self.alpha * w


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text index, feature) of every word, pair of neighbours and pair with one word between."""
    words = split_words(texts, _SEPARATORS)
    hashes = hash_spans(texts, words.start, words.end)
    owner = np.repeat(np.arange(len(texts)), words.counts)
    found, owners = [hashes], [owner]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        found.append(mix(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:])[same])
        owners.append(owner[gap:][same])
    return np.concatenate(owners), (np.concatenate(found) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _by_text(texts: Texts) -> Iterator[np.ndarray]:
    owner, feature = features(texts)
    keys = np.unique((owner << HASH_BITS) | feature)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << HASH_BITS)
    for i in range(len(texts)):
        yield keys[bounds[i]: bounds[i + 1]] & ((1 << HASH_BITS) - 1)


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [f for texts in slices(batch.column(2)) for f in _by_text(texts)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.list_(pa.int64()))],
                                         names=["place", "label", "features"])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [r for b in batches for r in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), (np.array(x.as_py(), dtype=np.int64) for x in b.column(2)))]
    rows.sort(key=lambda r: r[0])
    if not rows:
        return
    model = Ftrl()
    for _ in range(EPOCHS):
        for _, label, found in rows:
            model.learn(found, label)
    weights = model.weights(np.arange((1 << HASH_BITS) + 1))
    kept = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], names=["feature", "weight"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[int, float]:
    """Weights by feature, learned from ``labels`` (doc_id, toxic) joined with ``documents`` (doc_id, text).

    At most ``sample_rows`` labelled rows are used, picked by a hash of their id; one task holds
    them. Rows without an id or label are left out. Without any row the model is empty.
    """
    place = F.xxhash64("doc_id").alias("place")
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("label"), place)
              .orderBy("place", "doc_id", "label").limit(sample_rows))
    sample = documents.select("doc_id", "text").join(chosen, "doc_id").select("place", "label", "text")
    found = sample.mapInArrow(_featurise, "place long, label int, features array<long>")
    return {r[0]: r[1] for r in found.repartition(1).mapInArrow(_fit, "feature long, weight double").collect()}


def score_toxicity(documents: DataFrame, weights: dict[int, float]) -> DataFrame:
    """(doc_id, toxicity): a probability for every row's whole text. Null and empty texts get the
    score of a text without features; an empty model gives 0.5 to all."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(1 << HASH_BITS)
        intercept = shared.value.get(1 << HASH_BITS, 0.0)
        for feature, weight in shared.value.items():
            if feature < 1 << HASH_BITS:
                dense[feature] = weight
        for batch in batches:
            sums = []
            for texts in slices(batch.column(1)):
                owner, feature = features(texts)
                used = dense[feature] != 0
                keys = np.unique((owner[used] << HASH_BITS) | feature[used])
                sums.append(np.bincount(keys >> HASH_BITS, weights=dense[keys & ((1 << HASH_BITS) - 1)], minlength=len(texts)))
            total = np.clip(np.concatenate([*sums, np.empty(0)]) + intercept, -35, 35)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-total)))], names=["doc_id", "toxicity"])

    rows = documents.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(score, rows.selectExpr("doc_id", "0D toxicity").schema)
