"""Loads: publish atomically, refuse empty input, never publish broken keys, merge = full refresh."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from dosewise.model import WAREHOUSE
from dosewise.plans import load
from dosewise.session import new_work_dir
from dosewise.sources.warehouse import EmptyInputError, KeyViolationError, Warehouse
from fixtures import edge_records


def _snapshot(wh):
    return {n: sorted(map(tuple, df.collect()), key=str) for n, df in wh.tables().items()}


def test_refresh_twice_equals_once_and_replaces(spark):
    root = new_work_dir(spark, "t-refresh")
    raw = edge_records(spark)
    m1 = {r.tabela: r.linhas for r in load.full_refresh(raw, root).collect()}
    first = _snapshot(Warehouse(spark, root))
    m2 = {r.tabela: r.linhas for r in load.full_refresh(raw, root).collect()}
    assert m1 == m2 and m1["Aplicacao"] == 10 and len(m1) == 20
    assert _snapshot(Warehouse(spark, root)) == first


def test_empty_input_keeps_old_tables(spark):
    root = new_work_dir(spark, "t-empty")
    raw = edge_records(spark)
    load.full_refresh(raw, root)
    version = Warehouse(spark, root).current_version()
    with pytest.raises(EmptyInputError):
        load.full_refresh(raw.limit(0), root)
    assert Warehouse(spark, root).current_version() == version


def test_broken_keys_are_not_published(spark):
    root = new_work_dir(spark, "t-broken")
    raw = edge_records(spark)
    load.full_refresh(raw, root)
    wh = Warehouse(spark, root)
    version = wh.current_version()
    state = {s.name: load.table_state(raw, s) for s in WAREHOUSE}
    state["Paciente"] = state["Paciente"].unionByName(state["Paciente"].where("id = 'p1'"))
    with pytest.raises(KeyViolationError):
        wh.publish(state, ["_ord"])
    assert wh.current_version() == version and wh.table("Paciente").where("id = 'p1'").count() == 1


@pytest.mark.parametrize("cutoff", [0, 3, 7, 12])
def test_merge_equals_full_refresh(spark, cutoff):
    raw = edge_records(spark)
    full_root, merge_root = new_work_dir(spark, "t-full"), new_work_dir(spark, "t-merge")
    load.full_refresh(raw, full_root)
    before = raw.where(F.col("_ord") < cutoff)
    if not before.isEmpty():
        load.full_refresh(before, merge_root)
    load.merge_load(raw.where(F.col("_ord") >= cutoff), merge_root)
    merged = _snapshot(Warehouse(spark, merge_root))
    assert merged == _snapshot(Warehouse(spark, full_root))
    load.merge_load(raw.where(F.col("_ord") >= cutoff), merge_root)
    assert _snapshot(Warehouse(spark, merge_root)) == merged


def test_repartitioning_and_repeats_change_nothing(spark):
    raw = edge_records(spark)
    a, b = new_work_dir(spark, "t-a"), new_work_dir(spark, "t-b")
    load.full_refresh(raw, a)
    shuffled = raw.unionByName(raw.withColumn("_ord", F.col("_ord") + 1000)).repartition(7, F.rand(seed=3))
    load.full_refresh(shuffled, b)
    assert _snapshot(Warehouse(spark, a)) == _snapshot(Warehouse(spark, b))
