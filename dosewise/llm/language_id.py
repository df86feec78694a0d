"""Language identification with character language models.

Per language an interpolated Kneser-Ney model over runs of four characters is fitted on a
bounded sample of labelled documents. It is stored as sorted arrays of packed characters with
their bits, so its size follows the runs of each language alone. A text gets the language whose model gives it the lowest cross-entropy
per character. Each language's limit of plausible cross-entropy is calibrated on documents that
the model wasn't fitted on; texts beyond it are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
ORDER = 4
DISCOUNT = 0.75
SAMPLE_DOCUMENTS = 1500  # labelled documents per language, about; a fifth of them calibrates the rejection

_BITS = np.uint64(16)  # per character; rarer planes of Unicode share codes, which costs no accuracy to speak of
_letters: np.ndarray | None = None


def _is_letter() -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    return _letters


def characters(text: str) -> np.ndarray:
    """Lower-case letters of a text as numbers; whatever stands between words is one space.
    Without a letter the result is empty."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _is_letter()[codes]
    if not letter.any():
        return np.empty(0, dtype=np.uint64)
    codes = np.where(letter, codes & 0xFFFF, 32)
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint64)
    return codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]


def packed_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct runs of ORDER characters packed in 64 bits, their counts)."""
    padded = np.concatenate([np.full(ORDER - 2, 32, dtype=np.uint64), codes])
    n = len(padded) - ORDER + 1
    runs = np.zeros(n, dtype=np.uint64)
    for i in range(ORDER):
        runs = (runs << _BITS) | padded[i: i + n]
    runs.sort()
    first = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
    return runs[first], np.diff(np.append(first, n))


def _known(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in the sorted keys, whether it is there)."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """Interpolated Kneser-Ney probabilities, in bits, of a run's last character after the others."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        counted = []
        for length in range(ORDER, 0, -1):
            counted.append((runs, counts.astype(np.float64)))
            shorter = runs & np.uint64((1 << (16 * (length - 1))) - 1)
            runs, counts = np.unique(shorter, return_counts=True)  # in how many places a run continues another
        self.levels = []  # from full runs to single characters: (runs, bits), (contexts, bits of going on without the first character)
        for runs, counts in reversed(counted):
            context, at, kinds = np.unique(runs >> _BITS, return_inverse=True, return_counts=True)
            total = np.bincount(at, weights=counts)
            rest = DISCOUNT * kinds / total
            share = (counts - DISCOUNT) / total[at] + rest[at] * np.exp2(-self.bits(runs))
            self.levels.insert(0, (runs, -np.log2(share), context, -np.log2(rest)))

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """A run that the model doesn't know costs what its end costs, and the step to it."""
        out, open_ = np.zeros(len(runs)), np.arange(len(runs))
        for level, (known, bits, contexts, rest) in enumerate(self.levels):
            length = len(self.levels) - level
            suffix = runs[open_] & np.uint64((1 << (16 * length)) - 1) if length < ORDER else runs[open_]
            at, found = _known(known, suffix)
            out[open_[found]] += bits[at[found]]
            open_, suffix = open_[~found], suffix[~found]
            if not len(open_):
                return out
            at, found = _known(contexts, suffix >> _BITS)
            out[open_[found]] += rest[at[found]]
        out[open_] += 16
        return out


@dataclass
class LanguageModel:
    languages: list[str]
    models: list[KneserNey]
    limits: np.ndarray = field(default_factory=lambda: np.empty(0))

    def entropies(self, codes: np.ndarray) -> np.ndarray:
        """Bits per character under each language."""
        runs, counts = packed_runs(codes)
        return np.array([counts @ model.bits(runs) for model in self.models]) / counts.sum()

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, confidence from 0 to 1, accepted)."""
        codes = characters(text or "")
        if not len(codes) or not self.models:
            return UNKNOWN, 0.0, False
        bits = self.entropies(codes)
        best = int(np.argmin(bits))
        score = 1 / np.exp2(-np.minimum((bits - bits[best]) * min(len(codes), 40), 500)).sum()
        limit = self.limits[best] + 6 / np.sqrt(len(codes))  # short texts vary more
        return self.languages[best], float(score), bool(bits[best] <= limit)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            codes = characters(text or "")
            if len(codes):
                runs, counts = packed_runs(codes)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), pa.array(runs.view(np.int64)), pa.array(counts)],
                                                 names=["lang", "run", "n"])


def fit_language_model(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, seed: int = 5) -> LanguageModel:
    """Fit on ``labelled`` (text, lang): about ``sample_documents`` rows of each language, picked by a
    hash of the text, of which four in five, and one at least, give the counts. Rows without a
    text or language are left out; without any, every text is rejected."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 40)) / float(1 << 40)
    rows = labelled.where("text is not null and lang is not null").select("lang", "text", draw.alias("draw"))
    share = F.least(F.lit(1.0), F.lit(float(sample_documents)) / F.count(F.lit(1)))
    lettered = F.min(F.when(F.regexp_like("text", F.lit(r"\p{L}")), F.col("draw")))  # a text that can be counted
    sizes = rows.groupBy("lang").agg(share.alias("share"), F.greatest(0.8 * share, F.coalesce(lettered, F.lit(0.0))).alias("fitted"))
    found = sizes.collect()  # one row per language
    if not found:
        return LanguageModel([], [])
    bounds = [F.struct(F.lit(r["share"]).alias("share"), F.lit(r["fitted"]).alias("fitted")) for r in found]
    of_language = F.element_at(F.create_map(*[x for r, limit in zip(found, bounds) for x in (F.lit(r["lang"]), limit)]), F.col("lang"))
    sample = rows.withColumn("of", of_language).where("draw < of.share or draw <= of.fitted")
    table = (sample.where("draw <= of.fitted").select("lang", "text").mapInArrow(_counts, "lang string, run long, n long")
             .groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow())
    langs, runs, counts = (table.column(i).to_numpy() for i in range(3))
    names, models = sorted(set(langs)), []
    for name in names:
        of = runs[langs == name].view(np.uint64)
        order = np.argsort(of)
        models.append(KneserNey(of[order], counts[langs == name][order]))
    model = LanguageModel(names, models, np.full(len(names), np.inf))
    if not models:
        return model
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def own_entropy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, bits = [], []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                codes = characters(text)
                if len(codes) >= 20 and name in shared.value.languages:
                    lang.append(name)
                    bits.append(float(shared.value.entropies(codes)[shared.value.languages.index(name)]))
            yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(bits, pa.float64())], names=["lang", "bits"])

    held = sample.where("draw > of.fitted").select("lang", "text").mapInArrow(own_entropy, "lang string, bits double")
    limits = {r[0]: r[1] for r in held.groupBy("lang").agg(F.max("bits")).collect()}
    usual = max(limits.values(), default=np.inf)  # for languages with too few documents to tell
    model.limits = np.array([limits.get(name, usual) + 1.0 for name in names])
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with lang_pred, score (0 to 1) and accepted.

    Whole texts are scored. A text that is null or has no letter gets 'und' and isn't accepted.
    Columns of those names in the input are replaced; ``documents`` needs a column text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = [c for c in documents.columns if c.lower() not in ("lang_pred", "score", "accepted")]
    rows = documents.select(*names)
    at = names.index("text")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(at)]
            lang, score, accepted = zip(*found) if found else ((), (), ())
            new = [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*names, "lang_pred", "score", "accepted"])

    schema = rows.selectExpr("*", "'' lang_pred", "0D score", "true accepted").schema
    return rows.mapInArrow(identify, schema)
