"""The normaliser and the six reports on the hand-built edge-case feed."""

from __future__ import annotations

from dosewise.model import WAREHOUSE
from dosewise.plans import normalize, reports
from fixtures import BH, edge_records


def _tables(spark):
    return normalize.build_all(edge_records(spark))


def test_row_counts(spark):
    t = _tables(spark)
    counts = {n: df.count() for n, df in t.items()}
    assert counts.pop("Aplicacao") == 10
    assert counts.pop("Paciente") == 9
    assert counts.pop("Estabelecimento") == 5
    assert counts.pop("Municipio") == 4
    assert counts.pop("LocalAplicacao") == 5
    assert set(counts.values()) == {0} and len(counts) == 15
    assert [s.name for s in WAREHOUSE] == list(t)


def test_first_row_wins(spark):
    t = _tables(spark)
    p = {r.id: r.idade for r in t["Paciente"].collect()}
    assert p["p1"] == 11 and p["p2"] == 40 and p["p8"] is None and "p9" in p
    d2 = t["Aplicacao"].where("id = 'd2'").first()
    assert d2.data_aplicacao == "2025-01-06" and d2.paciente_fk == "p1"
    sites = {r.codigo: r.descricao for r in t["LocalAplicacao"].collect()}
    assert sites["L1"] == "Deltoide" and sites["L4"] is None


def test_patient_role_beats_earlier_facility_role(spark):
    m = {r.codigo: r.nome for r in _tables(spark)["Municipio"].collect()}
    assert m == {"m1": BH, "m2": "BOM JESUS", "m3": "BOM JESUS", "m4": "MANAUS"}


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_reports(spark):
    t = _tables(spark)
    a, p, e, m, lk = t["Aplicacao"], t["Paciente"], t["Estabelecimento"], t["Municipio"], t["LocalAplicacao"]
    assert _rows(reports.doses_by_age_band(a, p)) == [
        ("Adultos (18-59)", 3), ("Adolescentes (12-17)", 2), ("Crianças (0-11)", 2), ("Idosos (60+)", 1),
        ("Não Informado", 1)]
    assert _rows(reports.doses_by_age_band(a, p, BH, e, m)) == [
        ("Crianças (0-11)", 2), ("Adultos (18-59)", 1), ("Não Informado", 1)]
    assert _rows(reports.doses_by_weekday(a, e, m)) == [
        ("Segunda", 3), ("Domingo", 1), ("Quarta", 1), ("Sexta", 1), ("Sábado", 1), (None, 1)]
    assert _rows(reports.doses_by_weekday(a, e, m, BH)) == [("Segunda", 2), ("Domingo", 1), ("Sexta", 1), (None, 1)]
    assert _rows(reports.top_municipalities(a, e, m)) == [(BH, 5), ("BOM JESUS", 2), ("MANAUS", 1)]
    assert _rows(reports.top_body_sites(a, lk)) == [("Deltoide", 4), ("Coxa", 2)]


def test_top_k_cuts_without_ties(spark):
    t = _tables(spark)
    assert _rows(reports.top_municipalities(t["Aplicacao"], t["Estabelecimento"], t["Municipio"], k=2)) == [
        (BH, 5), ("BOM JESUS", 2)]
    assert _rows(reports.top_body_sites(t["Aplicacao"], t["LocalAplicacao"], k=1)) == [("Deltoide", 4)]


def test_per_municipality_reports_agree_with_city_variants(spark):
    t = _tables(spark)
    a, p, e, m = t["Aplicacao"], t["Paciente"], t["Estabelecimento"], t["Municipio"]
    by_city = reports.age_band_by_municipality(a, p, e, m)
    for city in (BH, "BOM JESUS", "MANAUS"):
        one = {(r[0], r[1]) for r in reports.doses_by_age_band(a, p, city, e, m).collect()}
        assert one == {(r.faixa_etaria, r.total_aplicacoes) for r in by_city.where(by_city.municipio == city).collect()}
    wk = reports.weekday_by_municipality(a, e, m)
    total = {}
    for r in wk.collect():
        total[r.dia_semana] = total.get(r.dia_semana, 0) + r.total_aplicacoes
    assert total == {r[0]: r[1] for r in reports.doses_by_weekday(a, e, m).collect()}


def test_reports_use_no_python_and_no_cartesian_product(spark):
    t = _tables(spark)
    suite = reports.report_suite(t["Aplicacao"], t["Paciente"], t["Estabelecimento"], t["Municipio"],
                                 t["LocalAplicacao"])
    plan = suite._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
