"""Periodic runs: stretches of a text that repeat the same few words over and over.

The words of many texts form one sequence, which is recompressed: repeats of one symbol become
a block, then neighbouring symbols become pairs, in turns, until each text is a single symbol.
The rules that come out are a run-length grammar. Equal stretches of words are parsed alike
except near their ends, so two places are compared by climbing the grammar while their symbols
agree and descending where they differ, a few steps for each level. That tells how far the
text goes on alike after (or before) both places.

A run of period q keeps repeating over a known number of words, so for each q a grid of places
hits every run. Each grid place that starts like the place q words later is extended both ways
by the grammar, which gives the whole run exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.text_arrays import gram_hashes, hash_spans, mix, slices, split_words

REPEATS = 4  # a run holds its period at least so often,
SHORTEST = 6  # and so many words
CANDIDATES_AT_ONCE = 1 << 20


@dataclass
class Level:
    """One round: its symbols, how far each reaches in its block (or whether it may end a pair),
    and for each symbol the one of the next level that holds it."""

    symbols: np.ndarray
    left: np.ndarray | None  # blocks: symbols from here to the end of the block
    done: np.ndarray | None  # blocks: symbols from the block's start to here
    ends: np.ndarray | None  # pairs: may only stand second
    parent: np.ndarray
    first: np.ndarray  # of each symbol of the next level

    def mirrored(self) -> Level:
        """The same round for the reversed sequence."""
        flip = lambda x: None if x is None else x[::-1]
        size, last = len(self.symbols), np.append(self.first[1:], len(self.symbols)) - 1
        ends = None if self.ends is None else ~self.ends[::-1]
        return Level(self.symbols[::-1], flip(self.done), flip(self.left), ends, len(self.first) - 1 - self.parent[::-1], size - 1 - last[::-1])


def _blocks(symbols: np.ndarray, names: int) -> tuple[Level, np.ndarray, int]:
    first = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
    length = np.diff(np.append(first, len(symbols)))
    done = np.arange(len(symbols)) - np.repeat(first, length) + 1
    above, long = symbols[first], np.flatnonzero(length > 1)
    if len(long):
        rules, rule = np.unique(above[long] * (len(symbols) + 1) + length[long], return_inverse=True)
        above[long] = names + rule
        names += len(rules)
    parent = np.repeat(np.arange(len(first)), length)
    return Level(symbols, np.repeat(length, length) - done + 1, done, None, parent, first), above, names


def _pairs(symbols: np.ndarray, names: int, turn: int) -> tuple[Level, np.ndarray, int]:
    # A random half of all symbols may only stand first in a pair, the others second.
    ends = (mix(symbols.view(np.uint64) + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(63)).astype(bool)
    pair = np.flatnonzero(~ends[:-1] & ends[1:] & (symbols[:-1] >= 0) & (symbols[1:] >= 0))
    starts = np.ones(len(symbols), dtype=bool)
    starts[pair + 1] = False
    first = np.flatnonzero(starts)
    above, parent = symbols[first], np.cumsum(starts) - 1
    if len(pair):
        rules, rule = np.unique(symbols[pair] * names + symbols[pair + 1], return_inverse=True)
        above[parent[pair]] = names + rule
        names += len(rules)
    return Level(symbols, None, None, ends, parent, first), above, names


class Grammar:
    """The recompressed sequence. Symbols below zero are borders: each stands once and joins no rule."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        names, turn = int(symbols.max(initial=0)) + 1, 0
        while ((symbols[1:] >= 0) & (symbols[:-1] >= 0)).any():
            level, symbols, names = _blocks(symbols, names) if turn % 2 == 0 else _pairs(symbols, names, turn)
            self.levels.append(level)
            turn += 1
        self.top = symbols
        self.size = len(self.levels[0].symbols) if self.levels else len(symbols)
        self._reversed = [level.mirrored() for level in self.levels]

    def alike_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on (places differ, a border follows both)."""
        return _alike(self.levels, self.top, a, b)

    def alike_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols up to and with ``a`` equal those up to ``b``."""
        return _alike(self._reversed, self.top[::-1], self.size - 1 - a, self.size - 1 - b)


def _alike(levels: list[Level], top: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x, y = a.copy(), b.copy()
    height = np.zeros(len(a), dtype=np.int64)  # the level at which the symbols of a query differ
    going = np.arange(len(a))
    for h, level in enumerate(levels):
        p, q = x[going], y[going]
        same = level.symbols[p] == level.symbols[q]
        going, p, q = going[same], p[same], q[same]
        if level.ends is None:  # go to the end of the shorter rest of a block; the next symbols differ unless both end
            n, m = level.left[p], level.left[q]
            whole, step = n == m, np.minimum(n, m)
        else:  # a symbol that can't start a pair is passed; after it, or before any other, both places start alike
            whole, step = np.ones(len(p), dtype=bool), level.ends[p].astype(np.int64)
        x[going], y[going] = p + step, q + step
        going = going[whole]
        x[going], y[going] = level.parent[x[going]], level.parent[y[going]]
        height[going] = h + 1
        if not len(going):
            break
    else:
        same = going[top[x[going]] == top[y[going]]]  # whole texts: borders follow
        x[same] += 1
        y[same] += 1
    for h in range(int(height.max(initial=0)), 0, -1):
        level, down = levels[h - 1], np.flatnonzero(height >= h)
        p, q = level.first[x[down]], level.first[y[down]]
        step = (level.symbols[p] == level.symbols[q]).astype(np.int64)
        if level.ends is None:
            step *= np.minimum(level.left[p], level.left[q])
        x[down], y[down] = p + step, q + step
    return x - a


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, by text, start and period.

    ``words`` are names (any integers) of the words of all texts, ``bounds`` each text's first
    word (plus the end). A run keeps its smallest period for at least ``REPEATS`` periods and
    ``SHORTEST`` words, and no neighbouring word continues it.
    """
    counts = np.diff(bounds)
    texts = len(counts)
    text = np.repeat(np.arange(texts), counts)
    names = np.full(len(words) + texts + 1, -1, dtype=np.int64)  # a border before each text and one at the end
    place = np.arange(len(words)) + text + 1
    names[place] = np.unique(words, return_inverse=True)[1]
    borders = names < 0
    names[borders] = -1 - np.arange(texts + 1)
    begin = bounds[:-1] + np.arange(texts) + 1  # where each text begins in the sequence
    start_of = gram_hashes(names.view(np.uint64), 3)  # a run is alike for three words at least from some grid place on

    # Every (text, period), with its number of grid places.
    periods = np.where(counts >= SHORTEST, counts // REPEATS, 0)
    owner = np.repeat(np.arange(texts), periods)
    period = np.arange(len(owner)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    alike = np.maximum(SHORTEST, REPEATS * period) - period  # consecutive places of a run that equal those one period later
    grid = (alike + 1) // 2
    places = -(-(counts[owner] - period) // grid)
    ends = np.cumsum(places)
    hits = []
    at = 0
    while at < len(owner):
        before = ends[at] - places[at]
        to = max(at + 1, int(np.searchsorted(ends, before + CANDIDATES_AT_ONCE, side="right")))
        own = np.repeat(np.arange(at, to), places[at:to])
        i = begin[owner[own]] + (np.arange(len(own)) - (ends - places)[own] + before) * grid[own]
        j = np.minimum(i + period[own], len(start_of) - 1)
        hit = np.flatnonzero(start_of[np.minimum(i, len(start_of) - 1)] == start_of[j])
        hits.append((i[hit], own[hit]))
        at = to
    if not hits or not sum(len(i) for i, _ in hits):
        return np.empty((0, 4), dtype=np.int64)

    i, own = (np.concatenate(x) for x in zip(*hits))
    grammar = Grammar(names)
    runs = []
    for at in range(0, len(i), CANDIDATES_AT_ONCE):
        a, q, t = i[at: at + CANDIDATES_AT_ONCE], period[own[at: at + CANDIDATES_AT_ONCE]], owner[own[at: at + CANDIDATES_AT_ONCE]]
        after, back = grammar.alike_after(a, a + q), grammar.alike_before(a - 1, a + q - 1)
        length = back + after + q
        long = length >= np.maximum(SHORTEST, REPEATS * q)
        runs.append(np.unique(np.stack([t, a - back - begin[t], length, q], axis=1)[long], axis=0))
    runs = np.concatenate(runs)
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), dtype=bool)  # multiples of a period give the same stretch
    first[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, text) to (id, n_words, runs, collapsed), a slice of texts at a time."""
    for batch in batches:
        for texts in slices(batch.column(1)):
            words = split_words(texts)
            hashes = hash_spans(texts, words.start, words.end, fold_case=False)
            runs = find_runs(hashes.view(np.int64), words.bounds)
            first = words.bounds[runs[:, 0]] + runs[:, 1]
            covered = np.zeros(len(hashes) + 1, dtype=np.int64)  # by how many runs, after their first period
            np.add.at(covered, first + runs[:, 3], 1)
            np.add.at(covered, first + runs[:, 2], -1)
            kept = np.cumsum(covered)[:-1] == 0
            collapsed = []
            for i in range(len(texts)):
                own = texts.data[texts.offsets[i]: texts.offsets[i + 1]].tobytes().split()
                keep = kept[words.bounds[i]: words.bounds[i + 1]]
                collapsed.append(b" ".join(own if keep.all() else [own[w] for w in np.flatnonzero(keep)]))
            offsets = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
            spans = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(runs[:, c])) for c in (1, 2, 3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first_row, len(texts)), pa.array(words.counts), pa.ListArray.from_arrays(pa.array(offsets), spans),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``documents``: doc_id, n_words, ``runs`` (array of start, length and period, in words)
    and ``collapsed``, the text with only the first period of each run, words joined by single spaces.

    Words are split at ASCII white space and compared exactly. Null and empty texts have no words
    and no runs. Repeated rows give repeated results, and other columns are ignored.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(_describe, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run with most repeats of its period; among equals the first one, then the one of the shorter period."""
    ranked = F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r.alias("run")))
    return F.array_max(ranked)["run"]
