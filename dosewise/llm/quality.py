"""Quality rules with a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per
failed rule, so that a policy (a named set of rules) is one bitwise test, a new policy needs no
second look at the texts, and what a rule costs is counted from the bits alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.text_arrays import WHITESPACE, Texts, Words, gram_hashes, hash_spans, mix, slices, split_words

REPEAT_WORDS = 8  # window in which repetition is looked for

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_BREAK = np.zeros(256, dtype=bool)
_BREAK[0x0A] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# Bit i of the ledger is the i-th rule. Append new rules; never reorder, stored ledgers rely on it.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repetition": "100 * n_repeat_words > 30 * n_words",
    "symbols": "2 * n_symbols > n_words",
    "long_words": "word_chars > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "duplicate_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
}

POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repetition"),
    "web-1": ("few_words", "repetition", "symbols", "long_words", "short_words", "duplicate_lines"),
}


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _line_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those among them that equal an earlier line of the text."""
    lines: Words = split_words(texts, _BREAK)
    inked = np.concatenate([[0], np.cumsum(~WHITESPACE[texts.data], dtype=np.int64)])
    full = inked[lines.end] > inked[lines.start]
    owner = np.repeat(np.arange(len(texts)), lines.counts)[full]
    keys = mix(hash_spans(texts, lines.start[full], lines.end[full], fold_case=False) ^ mix(owner.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    n = np.bincount(owner, minlength=len(texts))
    return n, n - np.bincount(owner[first], minlength=len(texts))


def _repeated_words(texts: Texts, words: Words) -> np.ndarray:
    """Words that lie in a window of REPEAT_WORDS words found twice or more in the text."""
    owner = np.repeat(np.arange(len(texts)), words.counts)
    hashes = hash_spans(texts, words.start, words.end, fold_case=False)
    grams = gram_hashes(hashes, REPEAT_WORDS)
    start = np.flatnonzero(owner[: len(grams)] == owner[len(owner) - len(grams):])
    keys = mix(grams[start] ^ mix(owner[start].astype(np.uint64)))
    _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
    start = start[counts[at] > 1]
    change = np.zeros(len(owner) + 1, dtype=np.int64)
    change[start] += 1
    np.subtract.at(change, start + REPEAT_WORDS, 1)
    return np.bincount(owner[np.cumsum(change)[:-1] > 0], minlength=len(texts))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for texts in slices(batch.column(1)):
            words = split_words(texts)
            ink = ~WHITESPACE[texts.data] & ((texts.data & 0xC0) != 0x80)  # first bytes of characters in words
            parts.append(np.stack([words.counts, _per_text(ink, texts.offsets), _per_text(_SYMBOL[texts.data], texts.offsets),
                                   *_line_counts(texts), _repeated_words(texts, words)]))
        table = np.concatenate(parts, axis=1) if parts else np.empty((len(MEASURES), 0), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(row.astype(np.int64)) for row in table]], names=["doc_id", *MEASURES])


def mask(rules: tuple[str, ...]) -> int:
    """The ledger bits of some rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def quality_ledger(documents: DataFrame) -> DataFrame:
    """Per document row: doc_id, the measurements and ``failures``, a bit for each failed rule.

    Null, empty and blank texts have no words and fail "few_words". Other columns are ignored.
    """
    rows = documents.select("doc_id", F.col("text").cast("string"))
    schema = rows.selectExpr("doc_id", *[f"0L {m}" for m in MEASURES]).schema
    bits = [F.when(F.expr(test), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, test in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return rows.mapInArrow(_measure, schema).withColumn("failures", total)


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """(rule, failed, only): how many documents fail each rule of the policy, and how many fail no
    other of its rules, so would stay without it. Counted from at most 2**rules bit patterns."""
    used = mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(used)).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]]))
    hit = F.col("r.bit").bitwiseAND(F.col("bits")) != 0
    return patterns.withColumn("r", rules).groupBy("r.rule").agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("r.bit") == F.col("bits"), F.col("count")).otherwise(0)).alias("only"))
