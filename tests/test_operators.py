"""Generic operators against brute-force Python on generated rows (odd rows included:
null keys, empty and space-padded keys, repeated rows, one hot key)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dosewise.operators.aggregates import count_order, rank_rows, top_k
from dosewise.operators.dedup import dedup_keep_first

KEYS = st.sampled_from(["a", "b", "", " a", "A", None, "hot", "hot", "hot"])
ROWS = st.lists(st.tuples(KEYS, st.sampled_from(["x", "y", None])), min_size=0, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=5))
def test_keep_first_is_the_lowest_order_row(spark, rows, parts):
    data = [(i * 7 % 101 + 1000 * (i % 3), k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "_ord long, k string, v string").repartition(parts)
    got = sorted(tuple(r) for r in dedup_keep_first(df, "k").collect())
    best = {}
    for o, k, v in data:
        if k is not None and (k not in best or o < best[k][0]):
            best[k] = (o, k, v)
    assert got == sorted(best.values())


@SETTINGS
@given(counts=st.lists(st.integers(min_value=1, max_value=6), min_size=0, max_size=30),
       parts=st.integers(min_value=1, max_value=6))
def test_rank_rows_numbers_1_to_n_in_order(spark, counts, parts):
    data = [(f"k{i:02d}" if i % 5 else None, c) for i, c in enumerate(counts)]
    df = spark.createDataFrame(data, "label string, total long")
    ranked = rank_rows(df, count_order("total", "label"), partitions=parts).collect()
    got = sorted((r.posicao, r.label, r.total) for r in ranked)
    expected = sorted(data, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert got == [(i + 1, lab, tot) for i, (lab, tot) in enumerate(expected)]


@SETTINGS
@given(counts=st.lists(st.integers(min_value=1, max_value=4), min_size=0, max_size=25),
       k=st.integers(min_value=1, max_value=12))
def test_top_k_keeps_exactly_min_k_groups(spark, counts, k):
    data = [(f"k{i:02d}", c) for i, c in enumerate(counts)]
    df = spark.createDataFrame(data, "label string, total long")
    got = [tuple(r) for r in top_k(df, "label", k).collect()]
    expected = sorted(data, key=lambda r: (-r[1], r[0]))[:k]
    assert got == expected


def test_hot_key_keeps_one_row_per_task_before_the_shuffle(spark):
    df = spark.createDataFrame([(i, "hot" if i % 10 else f"k{i}") for i in range(1000)], "_ord long, k string")
    plan = dedup_keep_first(df, "k")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_keep_first_deals_whole_rows_out_before_it_sorts_them(spark):
    df = spark.createDataFrame([(2, "a", "late"), (1, "a", None), (1, "a", None), (3, None, "x"), (4, "", "y")], "_ord long, k string, v string")
    found = dedup_keep_first(df, "k")
    assert sorted(tuple(r) for r in found.collect()) == [(1, "a", None), (4, "", "y")]
    assert found.columns == df.columns
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert any("hashpartitioning(k#" in line and ", __at#" in line for line in plan.split("\n"))
