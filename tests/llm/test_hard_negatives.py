"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dosewise.llm import hard_negatives
from dosewise.llm.hard_negatives import Components, exact_scores, mine_hard_negatives


@pytest.mark.parametrize(("components", "size"), [(64, 100), (1, 5), (3000, 2**20), (5, 2**29), (1, 2**31), (4, 2**33)])
def test_scores_are_exact(components, size):
    rng = np.random.default_rng(components)
    a, b = (rng.integers(-size, size, (n, components)) for n in (30, 20))
    want = np.clip(a.astype(object) @ b.T.astype(object), -(2**63) + 1, 2**63 - 1)
    assert (exact_scores(Components(a.astype(float)), Components(b.astype(float))).astype(object) == want).all()


def plain_search(rows: list[tuple], every: int) -> list[tuple]:
    used = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i, label, v in used:
        if i % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, other, w in used)
        for score, p, _ in [s for s in scored if s[2] == label and s[1] != i][:5]:
            near = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            out += [(i, p, rank + 1, n, -score, -s) for rank, (s, n, _) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [hard_negatives.BLOCK_BYTES, 900])
def test_negatives_equal_a_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    rng = random.Random(4)
    rows = [(i, rng.choice("abbbc"), [rng.choice((0.0, 0.01, 0.5, 0.25, -0.3)) for _ in range(6)]) for i in range(300)]  # many ties
    odd = [(300, None, [1.0] * 6), (305, "a", None), (310, "a", [1.0, None]), (315, "a", [math.nan]), (320, "b", [math.inf]),
           (325, "b", []), (330, "c", [0.5, 0.5]), (None, "a", [1.0] * 6), (335, "alone", [0.5] * 6), rows[0], rows[1]]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], "vec_id long, label string, embedding array<double>, score int, slot string")
    found = mine_hard_negatives(table.repartition(3), F.col("vec_id") % 5 == 0)
    want = plain_search(rows + odd, 5)
    assert sorted(tuple(r) for r in found.collect()) == want and len(want) > 300


def test_without_anchors_there_are_no_negatives(spark):
    table = spark.createDataFrame([(1, 1, [1.0])], "vec_id long, label int, embedding array<float>")
    assert mine_hard_negatives(table, F.col("vec_id") == 2).count() == mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(True)).count() == 0
