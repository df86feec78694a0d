"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random
import re

import numpy as np

from dosewise.llm.periodic_runs import Grammar, find_runs, periodic_runs, strongest_run


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing all words with those one period later."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(6, 4 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def periodic_words(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.choice([0, 1, 5, 6, 7, 30, 150]))]
    if words and rng.random() < 0.7:
        start, period = rng.randrange(len(words)), rng.randint(1, max(1, len(words) // 5))
        for i in range(start, rng.randint(start, len(words))):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(7)
    for _ in range(150):
        texts = [periodic_words(rng) for _ in range(rng.randint(0, 10))]
        bounds = np.cumsum([0, *map(len, texts)])
        found = find_runs(np.array([w for t in texts for w in t], dtype=np.int64), bounds)
        assert [tuple(r) for r in found.tolist()] == [(i, *r) for i, t in enumerate(texts) for r in plain_runs(t)]


def test_grammar_tells_how_far_places_are_alike():
    rng = np.random.default_rng(3)
    for kinds in (1, 2, 5):
        words = np.concatenate([[-1], rng.integers(0, kinds, 200), [-2], rng.integers(0, kinds, 100), [-3]])
        a, b = rng.integers(0, len(words), (2, 500))
        a, b = a[a != b], b[a != b]
        grammar = Grammar(words)
        after, before = grammar.alike_after(a, b), grammar.alike_before(a, b)
        for i, j, n, m in zip(a.tolist(), b.tolist(), after.tolist(), before.tolist()):
            assert (words[i: i + n] == words[j: j + n]).all() and words[i + n] != words[j + n]
            assert (words[i - m + 1: i + 1] == words[j - m + 1: j + 1]).all() and words[i - m] != words[j - m]


def test_documents_with_odd_rows(spark):
    texts = [None, "", " \n", "one", "go go go go go go", "Go go Go go Go go\tGo  go end", "a b " * 9, "x " + "la di da\n" * 5 + "é é é é é é é", "w " * 30000]
    rows = [(i, t, "r", 1) for i, t in enumerate(texts)] + [(None, texts[4], "r", 1)] * 2
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int"))
    found = found.withColumn("top", strongest_run(found.runs)).collect()
    assert len(found) == len(rows)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[4 if row["doc_id"] is None else row["doc_id"]] or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert row["n_words"] == len(words) and [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row["top"] == (min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else None)
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
