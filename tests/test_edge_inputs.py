"""Inputs that are almost valid, and loads at the edges of their range. All texts are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from dosewise import jobs
from dosewise.functions import parse_age, weekday_number
from dosewise.functions.json import is_array, is_object
from dosewise.operators import joins
from dosewise.plans import load, normalize
from dosewise.session import new_work_dir
from dosewise.sources.warehouse import ConcurrentLoadError, Warehouse


@pytest.mark.parametrize(("text", "kind"), [
    ("{}", "object"), (' \n{"a": 1}\t', "object"), ('{"a": 1}<html>', None), ("{} {}", None), ("{},1", None), ("{", None), ("", None), (None, None),
    ("[]", "array"), ("\n\t[{}]\n", "array"), ("[{}] junk", None), ("[],[]", None), ("[", None), ("1", None),
])
def test_only_whole_json_values_count(spark, text, kind):
    row = spark.createDataFrame([(text,)], "t string").select(F.coalesce(is_object(F.col("t")), F.lit(False)), F.coalesce(is_array(F.col("t")), F.lit(False))).first()
    assert tuple(row) == (kind == "object", kind == "array")


def test_dates_and_ages_allow_nothing_around_them(spark):
    rows = [("2025-01-05 23:30\n", "12.0000000000000000001"), ("2025-01-05 23:30", "12.000000000000000000000"), ("2025-01-05\n", "1.5")]
    got = spark.createDataFrame(rows, "d string, a string").select(weekday_number("d"), parse_age("a")).collect()
    assert [tuple(r) for r in got] == [(None, None), ("0", 12), (None, None)]


def test_merge_job_at_any_cutoff(spark, odd):
    expected = sorted(map(tuple, jobs.full_refresh(spark, odd).collect()))
    orders = spark.read.parquet(f"{odd}/dose_records.parquet").agg(F.min("_ord"), F.max("_ord")).first()
    for cutoff in (orders[0], orders[1] + 1):
        assert sorted(map(tuple, jobs.incremental_merge_load(spark, odd, cutoff).collect())) == expected


def test_published_tables_equal_the_single_builders(spark, odd):
    raw, root = spark.read.parquet(f"{odd}/dose_records.parquet"), new_work_dir(spark, "t-published")
    load.full_refresh(raw, root)
    for name, table in Warehouse(spark, root).tables().items():
        built = normalize.build(raw, name)
        assert sorted(map(str, table.collect())) == sorted(map(str, built.collect())), name


def test_a_load_that_started_from_an_old_version_is_refused(spark, odd, monkeypatch):
    raw, root = spark.read.parquet(f"{odd}/dose_records.parquet"), new_work_dir(spark, "t-conflict")
    load.full_refresh(raw, root)
    current = Warehouse(spark, root).current_version()
    seen = iter([None, current])  # the second load starts before the first one publishes
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "current_version", lambda self: next(seen))
        with pytest.raises(ConcurrentLoadError):
            load.full_refresh(raw, root)
    assert Warehouse(spark, root).current_version() == current


def test_doses_are_not_shuffled_by_facility(spark, odd):
    tables = [spark.read.parquet(f"{odd}/wh_{t}.parquet") for t in ("aplicacao", "estabelecimento", "municipio")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "60000")
    try:
        plan = joins.join_facility_municipality(*tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(estabelecimento_fk" not in plan


def test_stream_of_a_folder_equals_the_batch(spark):
    t0 = dt.datetime(2026, 1, 5)
    body = lambda *docs: json.dumps({"doses_aplicadas_pni": [{"codigo_documento": d} for d in docs]})
    rows = [(r, p, 200, body(f"{r}-{p}"), t0) for r in range(90) for p in range(2)]
    folder = new_work_dir(spark, "t-folder")
    pages = spark.createDataFrame(rows, "run_id bigint, page int, status int, body string, fetched_at timestamp")
    pages.repartition(3).write.parquet(f"{folder}/feed_pages.parquet")
    got = {(r.run_id, r.page, r.codigo_documento) for r in jobs.stream_feed_ingest(spark, folder).collect()}
    assert got == {(r, p, f"{r}-{p}") for r in range(90) for p in range(2)}
