"""Snapshots and sinks: exact round trips, append semantics, rejected array files.
Record values and file texts here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from dosewise.model import FLAT_SCHEMA, PACIENTE
from dosewise.plans import load
from dosewise.session import new_work_dir
from dosewise.sources import snapshot
from dosewise.sources.warehouse import table_sink
from fixtures import flat_records

ODD_TEXT = [
    (1, "007", "Coxa ", "São José", "x" * 50_000),
    (2, "", "  ", "Cárie", None),
    (3, None, "BELO HORIZONTE", "line\nbreak \"quoted\"", "tab\there"),
]
FIELDS = ("_ord", "codigo_documento", "descricao_local_aplicacao", "nome_municipio_paciente", "nome_razao_social_estabelecimento")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_json_lines_round_trip_is_exact_and_stable(spark):
    records = flat_records(spark, ODD_TEXT, FIELDS)
    first = f"{new_work_dir(spark, 't-snap')}/a"
    snapshot.write_json_lines(records, first, ["_ord"])
    back = snapshot.read_json_lines(spark, first, FLAT_SCHEMA)
    assert _rows(back) == _rows(records)
    second = f"{new_work_dir(spark, 't-snap')}/b"
    snapshot.write_json_lines(back, second, ["_ord"])
    assert _rows(snapshot.read_json_lines(spark, second, FLAT_SCHEMA)) == _rows(records)
    text = "".join(r.value for r in spark.read.text(first).collect())
    assert "São José" in text and '"codigo_paciente":null' in text.replace(" ", "")


def test_snapshot_write_replaces_the_previous_one(spark):
    path = f"{new_work_dir(spark, 't-snap')}/s"
    snapshot.write_json_lines(flat_records(spark, ODD_TEXT, FIELDS), path, ["_ord"])
    snapshot.write_json_lines(flat_records(spark, ODD_TEXT[:1], FIELDS), path, ["_ord"])
    assert snapshot.read_json_lines(spark, path, FLAT_SCHEMA).count() == 1


def test_table_sink_appends_by_name(spark):
    rows = spark.createDataFrame(
        [("p1", 40, "F", "x"), ("p1", 40, "F", "x"), ("p2", None, None, "y")],
        "id string, idade int, sexo string, extra string",
    ).withColumn("cep", F.lit("01234")).withColumn("nacionalidade", F.lit(None).cast("string")) \
        .withColumn("raca_cor_fk", F.lit("1")).withColumn("municipio_fk", F.lit("m1")) \
        .withColumn("etnia_indigena_fk", F.lit(None).cast("string"))
    path = f"{new_work_dir(spark, 't-sink')}/Paciente"
    back = table_sink(rows, PACIENTE, path)
    assert back.columns == list(PACIENTE.columns) and back.count() == 3
    assert back.where("id = 'p1'").first().cep == "01234"
    assert table_sink(rows, PACIENTE, path).count() == 6
    with pytest.raises(KeyError):
        table_sink(rows.drop("cep"), PACIENTE, path)


def test_array_files_reject_what_is_not_an_array(spark):
    good = json.dumps([{"codigo_documento": "d1", "numero_idade_paciente": 34}, {"codigo_documento": "d2"}],
                      ensure_ascii=False, indent=2)
    files = spark.createDataFrame([
        (1, "a.json", dt.datetime(2026, 1, 1), good),
        (2, "b.json", dt.datetime(2026, 1, 1), "[]"),
        (3, "c.json", dt.datetime(2026, 1, 1), good[:40]),
        (4, "d.json", dt.datetime(2026, 1, 1), '{"codigo_documento": "d9"}'),
    ], "file_id bigint, file_name string, written_at timestamp, content string")
    recs = snapshot.scan_array_files(files).collect()
    assert [(r.file_id, r.pos, r.codigo_documento, r.numero_idade_paciente) for r in recs] == [
        (1, 0, "d1", "34"), (1, 1, "d2", None)]
    assert sorted(r.file_id for r in snapshot.rejected_array_files(files).collect()) == [3, 4]


def test_feed_snapshot_reports_failed_runs_and_saves_none_of_their_records(spark):
    t0 = dt.datetime(2026, 1, 5)
    good = json.dumps({"doses_aplicadas_pni": [{"codigo_documento": "a"}]})
    responses = spark.createDataFrame([
        (1, 0, 200, good, t0), (1, 1, 200, "<html>", t0),
        (2, 0, 200, good, t0), (2, 1, 500, "", t0),
    ], "run_id bigint, page int, status int, body string, fetched_at timestamp")
    path = f"{new_work_dir(spark, 't-feed')}/snapshot"
    runs = {r.run_id: r.failed for r in load.feed_snapshot(responses, path).collect()}
    assert runs == {1: True, 2: False}
    assert [(r.run_id, r.page, r.pos) for r in load.read_feed_snapshot(spark, path).collect()] == [(2, 0, 0)]


def test_array_files_read_from_storage(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "one.json").write_text(json.dumps([{"codigo_documento": "d1"}, {"codigo_documento": "d2"}], indent=2))
    (folder / "two.json").write_text("[\n  {\"codigo_documento\": \"d3\"")
    files = snapshot.read_array_files(spark, str(folder))
    assert files.count() == 2
    recs = snapshot.scan_array_files(files).collect()
    assert sorted(r.codigo_documento for r in recs) == ["d1", "d2"]
    assert snapshot.rejected_array_files(files).count() == 1


def test_snapshot_files_are_packed_and_of_bounded_length(spark, monkeypatch):
    monkeypatch.setattr(snapshot, "FILE_RECORDS", 100)
    rows = spark.range(0, 250, 1, 1).select(F.col("id").alias("_ord"), F.lit("São José").alias("nome"))
    path = f"{new_work_dir(spark, 't-snap')}/packed"
    snapshot.write_json_lines(rows, path, ["_ord"])
    back = snapshot.read_json_lines(spark, path, rows.schema)
    assert len(back.inputFiles()) == 3 and all(f.endswith(".json.gz") for f in back.inputFiles())
    assert _rows(back) == _rows(rows)
