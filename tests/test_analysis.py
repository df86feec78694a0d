"""Corrections, conflicts, trends, recalls, flows and drop-out on small rows with hand-derived answers.

Every value is made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from dosewise.plans import analysis, normalize
from fixtures import flat_records

FIELDS = (
    "_ord", "codigo_documento", "data_vacina", "codigo_paciente", "codigo_vacina", "descricao_vacina", "codigo_lote_vacina",
    "codigo_cnes_estabelecimento", "nome_fantasia_estalecimento", "codigo_municipio_paciente", "nome_municipio_paciente",
    "codigo_municipio_estabelecimento", "nome_municipio_estabelecimento", "codigo_sistema_origem", "descricao_sistema_origem",
)
ROWS = [
    (0, "a", "2025-01-01", "p1", "v1", "Gripe", "L1", "e1", "Posto", "m1", "ALFA", "m2", "Beta", "s1", "Um"),
    (1, "b", "2025-01-01T23:30-03:00", "p1", "v1", "Gripe ", "L1", "e1", "Posto", "m1", "ALFA", "m2", "Beta", "s1", "um"),
    (2, "c", "2025-01-02", "p1", "v1", "Gripe", "L1", "e2", None, "m1", "ALFA", "m1", "Alfa", "s2", None),
    (3, "a", "2025-01-09", "p1", "v1", "Gripe", None, "e1", "Posto", "m1", "ALFA", "m2", "Beta", "s1", "Um"),
    (4, "a", "2025-01-09", "p1", "v1", "Gripe", None, "e1", "Posto", "m1", "ALFA", "m2", "Beta", "s1", "Um"),
    (5, "d", "2024-12-31", "p2", "v1", "Gripe", "L1", "e1", "Posto", "m2", "BETA", "m2", "Beta", "s1", "Um"),
    (6, "e", "sem data", None, None, None, "", None, None, None, None, None, None, None, None),
    (7, "f", "2025-12-31", "p2", None, None, None, "e3", "Vazio", "m2", "BETA", None, None, None, None),
]


@pytest.fixture(scope="module")
def raw(spark):
    return flat_records(spark, ROWS, FIELDS)


@pytest.fixture(scope="module")
def tables(raw):
    return normalize.build_all(raw)


def _set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(map(repr, rows)))
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows}


def test_corrections_compare_with_the_record_before(raw):
    assert _set(analysis.correction_log(raw)) == {
        ("a", 3, "data_vacina", "2025-01-01", "2025-01-09"), ("a", 3, "codigo_lote_vacina", "L1", None)}


def test_conflicts_name_the_kept_description(raw):
    assert _set(analysis.description_conflicts(raw)) == {
        ("Vacina", "v1", "Gripe", 5, True), ("Vacina", "v1", "Gripe ", 1, False),
        ("SistemaOrigem", "s1", "Um", 4, True), ("SistemaOrigem", "s1", "um", 1, False),
        ("Municipio", "m1", "ALFA", 5, True), ("Municipio", "m1", "Alfa", 1, False),
        ("Municipio", "m2", "BETA", 2, True), ("Municipio", "m2", "Beta", 5, False)}


def test_trend_has_every_day_and_looks_back_into_december(tables):
    rows = {(r.vacina_fk, r.dia): r for r in analysis.daily_dose_trend(tables["Aplicacao"]).collect()}
    assert len(rows) == 2 * 365
    first, second, eighth = (rows["v1", dt.date(2025, 1, d)] for d in (1, 2, 8))
    assert (first.doses, first.media_7d, first.acumulado) == (1, 2 / 7, 1)
    assert (second.doses, second.media_7d, second.acumulado) == (2, 4 / 7, 3)
    assert (eighth.doses, eighth.media_7d, eighth.acumulado) == (0, 2 / 7, 3)
    assert rows[None, dt.date(2025, 12, 31)].acumulado == 1
    assert analysis.daily_dose_trend(tables["Aplicacao"], 2023).count() == 0


def test_double_registrations_share_patient_vaccine_and_day(tables):
    assert _set(analysis.double_registered_doses(tables["Aplicacao"])) == {("p1", "v1", dt.date(2025, 1, 2), ("b", "c"), 2, 2)}


def test_recall_list_keeps_every_dose_with_a_lot(tables):
    got = _set(analysis.lot_recall_list(tables["Aplicacao"], tables["Estabelecimento"], tables["Municipio"]))
    assert got == {
        ("v1", "L1", "e1", "Posto", "BETA", 3, 2, dt.date(2024, 12, 31), dt.date(2025, 1, 2)),
        ("v1", "L1", "e2", None, "ALFA", 1, 1, dt.date(2025, 1, 2), dt.date(2025, 1, 2)),
        (None, "", None, None, None, 1, 0, None, None)}


def test_flows_share_out_each_home(tables):
    got = _set(analysis.patient_flows(tables["Aplicacao"], tables["Paciente"], tables["Estabelecimento"], tables["Municipio"]))
    assert got == {("m1", "ALFA", "m2", "BETA", 2, 1, 2 / 3), ("m1", "ALFA", "m1", "ALFA", 1, 1, 1 / 3),
                   ("m2", "BETA", "m2", "BETA", 1, 1, 1.0)}


def test_dropout_counts_days_not_doses(tables):
    assert _set(analysis.vaccine_dropout(tables["Aplicacao"], tables["Vacina"])) == {("v1", "Gripe", 2, 1, 0.5, 1.0)}


def test_decoded_doses_lose_no_dose(tables):
    rows = {r.id: r for r in analysis.decoded_doses(tables).collect()}
    assert sorted(rows) == ["a", "b", "c", "d", "e", "f"]
    a, e = rows["a"], rows["e"]
    assert (a.municipio_paciente, a.municipio_estabelecimento, a.vacina, a.sistema_origem, a.lote) == ("ALFA", "BETA", "Gripe", "Um", "L1")
    assert {c for c in e.asDict() if e[c] is not None} == {"id", "data_aplicacao", "lote"}


def test_no_records_give_no_rows(spark):
    none = flat_records(spark, [], FIELDS)
    t = normalize.build_all(none)
    for result in (analysis.correction_log(none), analysis.description_conflicts(none), analysis.daily_dose_trend(t["Aplicacao"]),
                   analysis.double_registered_doses(t["Aplicacao"]), analysis.vaccine_dropout(t["Aplicacao"], t["Vacina"])):
        assert result.isEmpty()


def test_conflicts_are_counted_without_a_sort_of_all_occurrences(raw):
    plan = analysis.description_conflicts(raw)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
